"""Physical plans: no Python in the hot path, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from dates import RUN, dates_for
from spendlens import jobs

LAZY_JOBS = [
    "meta_spend_leads",
    "meta_ads_daily_latest",
    "ads_overview",
    "google_spend_leads",
    "budget_tracker_full",
    "client_kpis",
    "rolling_client_kpis",
    "location_metrics",
    "property_daily_event_counts",
    "leads_and_spend_latest_mapping",
    "attribution_match_rates",
    "client_daily_events",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_cartesian(spark, small_root, name):
    job = getattr(jobs, name)
    plan = plan_text(job(spark, small_root, **dates_for(job)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_date_filter_reaches_the_scan(spark, small_root):
    plan = plan_text(jobs.ads_overview(spark, small_root, RUN))
    assert "PushedFilters: [IsNotNull(date_start), GreaterThanOrEqual(date_start,2024-12-01)" in plan


def test_projection_is_pruned(spark, small_root):
    plan = plan_text(jobs.property_daily_event_counts(spark, small_root))
    assert "ReadSchema: struct<dataset_name:string,event_date:string,event_name:string>" in plan


def test_traffic_source_fields_are_pruned(spark, small_root):
    df = jobs.meta_spend_leads(spark, small_root, RUN)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    wanted = (
        "ReadSchema: struct<dataset_name:string,event_date:string,event_name:string,"
        "collected_traffic_source:struct<manual_campaign_name:string,manual_medium:string,manual_content:string>>"
    )
    assert wanted in plan


def test_google_report_skips_the_unused_traffic_field(spark, small_root):
    df = jobs.google_spend_leads(spark, small_root, RUN)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    wanted = (
        "collected_traffic_source:struct<manual_campaign_id:string,manual_campaign_name:string,"
        "manual_source:string,manual_content:string>>"
    )
    assert wanted in plan


def test_kpis_read_only_the_days_of_their_windows(spark, small_root):
    plan = plan_text(jobs.client_kpis(spark, small_root, RUN))
    assert "GreaterThanOrEqual(event_date,20250101)" in plan
    assert "GreaterThanOrEqual(date_start,2025-01-01)" in plan

"""Reports published as views answer SQL exactly as the DataFrame jobs do."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendlens import jobs


def test_views_match_jobs(spark, small_root):
    names = jobs.publish_reports(spark, small_root, ("meta_spend_leads", "campaign_spend"))
    assert {"ad_insights", "web_events", "meta_spend_leads", "campaign_spend"} <= set(names)
    raw = spark.read.parquet(f"{small_root}/ad_insights.parquet").count()
    assert spark.sql("SELECT count(*) AS n FROM ad_insights").first()["n"] == raw
    by_sql = spark.sql(
        "SELECT cgid, sum(total_spend) AS s FROM meta_spend_leads GROUP BY cgid"
    ).collect()
    by_df = (
        jobs.meta_spend_leads(spark, small_root).groupBy("cgid").agg(F.sum("total_spend").alias("s")).collect()
    )
    assert sorted(by_sql, key=str) == sorted(by_df, key=str)


def test_view_filters_reach_the_scan(spark, small_root):
    jobs.publish_reports(spark, small_root, ())
    plan = spark.sql(
        "SELECT campaign_name FROM ad_insights WHERE date_start >= DATE '2025-01-01'"
    )._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_start), GreaterThanOrEqual(date_start" in plan
    assert "ReadSchema: struct<campaign_name:string,date_start:date>" in plan

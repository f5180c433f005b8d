"""Hand-worked cases of reports over clients' months.  Clients, ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from dates import RUN
from spendlens import jobs
from spendlens.plans import attribution, clients, crm, google_ads, scorecard, spend_checks
from test_cases import TS, event, insight, make

SINCE = dt.date(2024, 11, 1)


def snapshot(day, item="1", name="Clinic", updated=None, **attributes):
    cells = [{"id": key, "text": value} for key, value in attributes.items()]
    return dict(id=item, name=name, extracted_at=dt.datetime(2025, 1, day), updated_at=updated, column_values=json.dumps(cells))


def test_a_value_that_returns_starts_a_new_row(spark):
    rows = [
        snapshot(1, status="Active"),
        snapshot(2, status="Active"),
        snapshot(3, status="Paused"),
        snapshot(4, name="Clinic B", text25="CG001"),  # the status is absent
        snapshot(5, name="Clinic B", status="Active"),
        snapshot(5, name="Old", status="Paused", updated=dt.datetime(2024, 1, 1)),  # has an update time, so it counts
        dict(snapshot(6), column_values="[]"),
        dict(snapshot(7), column_values=None),
    ]
    found = clients.client_change_history(make(spark, "board_snapshots", rows))
    assert found.select("attribute").distinct().count() == 22
    status = found.filter("attribute = 'client_status'").orderBy("valid_from").collect()
    day = lambda n: dt.datetime(2025, 1, n)
    assert [tuple(r)[3:] for r in status] == [
        ("Active", day(1), day(3), 2), ("Paused", day(3), day(4), 1), (None, day(4), day(5), 1), ("Paused", day(5), None, 1),
    ]
    assert {r["client_name"] for r in status} == {"Old"}


def test_outcomes_without_an_ad_id_share_a_row(spark):
    hook = dict(measurement_id="G-1", received_at=TS)
    hooks = [
        dict(hook, event_name="subscribe_form_meta_ghl", ad_id="a1"),
        dict(hook, event_name="subscribe_form_meta_ghl", ad_id="a1"),  # delivered again
        dict(hook, event_name="subscribe_call_meta_ghl", ad_id="a1"),
        dict(hook, event_name="appt_show_ghl", ad_id="a1"),
        dict(hook, event_name="subscribe_appt_booked_ghl", ad_id=None),
        dict(hook, event_name="subscribe_appt_booked_ghl", ad_id=""),
        dict(hook, event_name="appt_noshow_ghl", ad_id="a9"),
    ]
    later = TS + dt.timedelta(days=1)
    ads = [insight(), insight(spend=12.0, extracted_at=later), insight(ad_id="", spend=3.0), insight(ad_id="a2", spend=None)]
    found = crm.crm_ad_outcomes(make(spark, "crm_webhooks", hooks), make(spark, "ad_insights", ads)).collect()
    assert {r["ad_id"]: tuple(r)[1:] for r in found} == {
        "a1": ("c1", 12.0, 2, 0, 1, 0, 0, 6.0, 12.0),
        None: ("c1", 3.0, 0, 2, 0, 0, 0, 0.0, 0.0),
        "a9": (None, 0.0, 0, 0, 0, 1, 0, 0.0, 0.0),
        "a2": ("c1", 0.0, 0, 0, 0, 0, 0, 0.0, 0.0),
    }


def test_property_counts_for_the_client_of_its_month(spark):
    columns = ["id", "cg_id", "client_name", "report_month_date", "extracted_at", *scorecard.BUDGETS]
    kinds = "string, string, string, date, timestamp, bigint, bigint, bigint".split(", ")
    ids = ["google_ad_id", "ga4_property_id", "gmb_location_id"]
    schema = ", ".join(map(" ".join, zip([*columns, *ids], [*kinds, "string", "string", "string"], strict=True)))
    december, january = dt.date(2024, 12, 1), dt.date(2025, 1, 1)
    mapping = spark.createDataFrame(
        [
            ("1", "CG001", "One", december, TS, 9, 5, 4, "12-3", "P1", "L1"),
            ("1", "CG001", "One", january, TS, 9, 5, 4, "12-3", None, "L1"),
            ("2", " cg02", "Two", december, TS, 0, 0, 0, "123", "P2", None),
            ("2", " cg02", "Two", january, TS, 0, 0, 0, None, "P1", "L1"),
            ("3", "no key", "Three", january, TS, 0, 0, 0, "123", "P1", "L1"),
        ],
        schema,
    )
    form = "subscribe_form_meta_ghl"
    events = attribution.parsed_events(make(spark, "web_events", [event("P1", form)] * 2 + [event("P1", form, day="20250105")]))
    google = [
        dict(customer_id=123, segments_date=day, campaign_name=name, metrics_cost_micros=cost)
        for day, name, cost in [(december, "CG1 a", 1_000_000), (december, "cg002", 2_000_000), (december, None, 500_000), (january, "other", 4_000_000)]
    ]
    ads = make(spark, "ad_insights", [insight(campaign_name="cg0001 x", impressions=0)])
    listed = make(spark, "location_daily", [dict(location_id="L1", date=january, CALL_CLICKS=3, WEBSITE_CLICKS=None)])
    found = scorecard.client_scorecard_monthly(mapping, ads, make(spark, "google_ad_stats", google), events, listed)
    spend = ["meta_spend", "google_spend", "meta_leads", "meta_cpl", "google_cpl", "call_clicks", "website_clicks"]
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.select("cgid", "report_month", *spend).collect()} == {
        ("CG1", december): (10.0, 1.5, 2, 5.0, 0.0, 0, 0),
        ("CG1", january): (0.0, 4.0, 0, 0.0, 0.0, 3, 0),
        ("CG2", december): (0.0, 2.5, 0, 0.0, 0.0, 0, 0),
        ("CG2", january): (0.0, 0.0, 1, 0.0, 0.0, 3, 0),
    }


@pytest.fixture
def no_google(spark):
    mapping = spark.createDataFrame([], "cg_id string, google_ad_id string")
    return make(spark, "google_ad_stats", []), mapping


def test_source_costs_add_up_to_the_spend(spark, no_google):
    def lead(source, campaign=" cg026 - spring"):
        return dict(event("P1", "subscribe_form_meta_ghl", campaign), collected_traffic_source=(None, campaign, source, None, None))

    leads = [lead("b"), lead("a"), lead(None), lead("b", "unknown")]
    current = spark.createDataFrame([("CG026", "P1")], "cg_id string, ga4_property_id string")
    ads = make(spark, "ad_insights", [insight(spend=0.01), insight(ad_id="a2", campaign_name="CG026 quiet", spend=2.5)])
    events = attribution.parsed_events(make(spark, "web_events", leads))
    found = spend_checks.lead_source_costs(events, ads, *no_google, current, SINCE).collect()
    assert {(r["campaign_name"], r["source"]): (r["leads"], r["cost_micros"]) for r in found} == {
        ("cg026 - spring", "(no source)"): (1, 3334),
        ("cg026 - spring", "a"): (1, 3333),
        ("cg026 - spring", "b"): (1, 3333),
        ("unknown", "b"): (1, 0),
        ("cg026 quiet", None): (0, 2_500_000),
    }


def test_outages_reach_from_event_to_event(spark):
    ads = make(spark, "ad_insights", [insight(date_start=dt.date(2024, 12, n), spend=1.0) for n in (3, 4, 8, 10, 20)])
    events = [event("P1", "page_view", day=f"202412{n:02d}") for n in (1, 4, 9, 15, 16)]
    current = spark.createDataFrame([("CG026", "P1"), ("CG027", "")], "cg_id string, ga4_property_id string")
    google = spark.createDataFrame([], "cg_id string, date_spend date, google_ads_actual_spend double")
    found = spend_checks.tracking_outages(attribution.parsed_events(make(spark, "web_events", events)), ads, google, current, SINCE)
    day = lambda n: dt.date(2024, 12, n)
    assert [tuple(r)[2:] for r in found.orderBy("first_date").collect()] == [
        (day(3), day(3), 1, 1, 1.0, day(4)), (day(5), day(8), 4, 1, 1.0, day(9)),
        (day(10), day(14), 5, 1, 1.0, day(15)), (day(17), day(20), 4, 1, 1.0, None),
    ]


def test_reported_spend_is_explained(spark):
    later = TS + dt.timedelta(days=1)
    ads = [
        insight(),
        insight(spend=12.0, extracted_at=later),  # restated: both versions are reported, the later one was charged
        insight(ad_id="a2", campaign_name="no key", spend=5.0),
        insight(ad_id="a3", impressions=0, spend=0.5),
    ]
    december = dt.date(2024, 12, 1)
    daily = spark.createDataFrame([(december, 22.0)], "report_month date, total_spend double")
    google = spark.createDataFrame([], "report_month date, google_ads_actual_spend double")
    stats = [dict(customer_id=1, segments_date=december, metrics_cost_micros=1_005_000)] * 2
    mapping = spark.createDataFrame([], "cg_id string, google_ad_id string")
    found = spend_checks.spend_reconciliation(make(spark, "ad_insights", ads), make(spark, "google_ad_stats", stats), mapping, daily, google, SINCE)
    assert {r["channel"]: tuple(r)[2:] for r in found.collect()} == {
        "meta": (17.5, 5.0, 0.5, 10.0, 22.0),
        "google": (1.01, 1.01, 0.0, 0.0, 0.0),
    }


def test_dealt_google_spend_adds_up_to_the_micro(spark):
    """Three ads meet two sources; another ad has no leads, another lead no ad."""
    stats = [
        dict(customer_id=11, segments_date=dt.date(2025, 1, 5), campaign_id=1, campaign_name="C", ad_group_name=group, ad_group_ad_ad_name=ad,
             metrics_cost_micros=micros, metrics_impressions=7, metrics_clicks=1)
        for group, ad, micros in (("G", "x", 1_000_001), ("G", "y", 5), ("G", None, -3), ("alone", "z", 9))
    ]
    mapping = spark.createDataFrame([("CG1", "1-1")], "cg_id string, google_ad_id string")
    current = spark.createDataFrame([("CG1", "p1", "Clinic", 5)], "cg_id string, ga4_property_id string, client_name string, google_monthly_ad_budget int")
    traffic = "struct<manual_campaign_id:string,manual_campaign_name:string,manual_content:string,manual_source:string>"
    lead = google_ads.GHL[0]
    events = [("p1", dt.date(2025, 1, 5), lead, ("1", "C", group, source)) for group, source in [("G", "s1")] * 4 + [("G", "s2"), ("other", "s1")]]
    events = spark.createDataFrame(events, f"property_id string, event_date_as_date date, event_name string, collected_traffic_source {traffic}")
    stats = make(spark, "google_ad_stats", stats)
    pairs = google_ads.google_spend_leads(events, stats, mapping, current).collect()
    dealt = google_ads.google_spend_leads(events, stats, mapping, current, additive=True).collect()
    assert len(pairs) == len(dealt) == 3 * 2 + 2
    micros = [round(r["total_spend"] * 1e6) for r in dealt]
    assert sum(micros) == 1_000_001 + 5 - 3 + 9 and sum(r[lead] for r in dealt) == 6
    assert sorted(round(r["total_spend"] * 1e6) for r in dealt if r["ad_name"] == "x") == [500_000, 500_001]
    assert sum(r["total_impressions"] for r in dealt) == 28 and sum(r["total_clicks"] for r in dealt) == 4
    assert {(r["ad_name"], r["source"], r["avg_cpc"]) for r in pairs} == {(r["ad_name"], r["source"], r["avg_cpc"]) for r in dealt}


def test_dealt_google_spend_equals_the_daily_spend(spark, small_root):
    report = jobs.google_spend_leads(spark, small_root, RUN, additive=True).agg({"total_spend": "sum"}).first()[0]
    daily = jobs.google_daily_spend(spark, small_root, RUN).agg({"google_ads_actual_spend": "sum"}).first()[0]
    assert report == pytest.approx(daily, abs=1e-6) and daily > 0

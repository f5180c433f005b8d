"""Hand-worked cases: small made-up inputs whose expected results are worked out by hand.

All client keys, names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from spendlens.functions import columns as C
from spendlens.operators.relational import carry_forward
from spendlens.plans import attribution, board_sync, clients, crm, kpis, listings, meta_ads
from spendlens.sources.tables import SCHEMAS

TS = dt.datetime(2025, 1, 10, 12, 0, 0)


def make(spark, name, rows):
    """A frame of input ``name`` from dicts; missing columns are NULL."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    cols = empty.columns
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], empty.schema)


def names_dim(spark, pairs):
    return spark.createDataFrame(pairs, "cg_id string, client_name string")


def insight(**kw):
    row = dict(
        table_suffix="clinic_cg026_ads_insights", account_id="act_1", account_name="Clinic", campaign_id="c1",
        campaign_name="CG026 - Spring", adset_id="s1", adset_name="Set", ad_id="a1", ad_name="Ad",
        date_start=dt.date(2024, 12, 5), spend=10.0, impressions=100, clicks=5, reach=90, unique_clicks=4,
        extracted_at=TS,
    )
    row.update(kw)
    return row


def test_restated_ad_day_counts_each_version(spark):
    rows = [
        insight(),
        insight(extracted_at=TS + dt.timedelta(days=1)),
        insight(spend=12.0, extracted_at=TS + dt.timedelta(days=2)),
    ]
    ads = make(spark, "ad_insights", rows)
    dim = names_dim(spark, [("CG026", "Clinic A")])
    summed = meta_ads.meta_ads_daily(ads, dim, dt.date(2025, 3, 1), dt.date(2024, 11, 1)).collect()
    latest = meta_ads.meta_ads_daily_latest(ads, dim, dt.date(2025, 3, 1), dt.date(2024, 11, 1)).collect()
    assert [r.total_spend for r in summed] == [22.0]
    assert [r.total_spend for r in latest] == [12.0]
    assert summed[0].client_name == "Clinic A"


def test_key_with_two_board_names_repeats_rows(spark):
    ads = make(spark, "ad_insights", [insight()])
    dim = names_dim(spark, [("CG026", "Clinic A"), ("CG026", "Clinic A (old)")])
    out = meta_ads.meta_ads_daily(ads, dim, dt.date(2025, 3, 1), dt.date(2024, 11, 1))
    assert sorted(r.client_name for r in out.collect()) == ["Clinic A", "Clinic A (old)"]


def event(prop, name, campaign="CG026 - Spring", adset="Set", ad="Ad", day="20241205"):
    return dict(
        dataset_name=f"analytics_{prop}", table_name=f"events_{day}", event_date=day, event_timestamp=TS,
        event_name=name, user_pseudo_id="u1",
        collected_traffic_source=(None, campaign, "facebook", adset, ad), landed_at=TS,
    )


def current(spark, rows):
    return spark.createDataFrame(rows, "cg_id string, ga4_property_id string, client_name string, ars string, client_status string")


def meta_daily_rows(spark, rows):
    from spendlens.plans.meta_ads import META_DAILY_COLUMNS

    ddl = (
        "cgid string, account_id string, account_name string, client_name string, campaign_id string, "
        "campaign_name string, adset_id string, adset_name string, ad_id string, ad_name string, report_month date, "
        "date_spend date, total_spend double, total_impressions bigint, total_clicks bigint, avg_cpc double, "
        "avg_cpm double, avg_ctr double, total_reach bigint, total_unique_clicks bigint, row_added_date date, "
        "table_suffix string"
    )
    base = {c: None for c in META_DAILY_COLUMNS}
    return spark.createDataFrame([tuple({**base, **r}[c] for c in META_DAILY_COLUMNS) for r in rows], ddl)


def test_shared_property_multiplies_counts(spark):
    events = attribution.parsed_events(make(spark, "web_events", [event("P1", "subscribe_form_meta_ghl")]))
    cur = current(spark, [("CG001", "P1", "One", "Rep", "Active"), ("CG002", "P1", "Two", "Rep", "Active")])
    empty = meta_daily_rows(spark, [])
    shared = attribution.spend_leads(events, empty, cur, multiply_shared=True).collect()
    once = attribution.spend_leads(events, empty, cur, multiply_shared=False).collect()
    assert sorted((r.cgid, r.subscribe_form_meta_ghl) for r in shared) == [("CG001", 2), ("CG002", 2)]
    assert sorted((r.cgid, r.subscribe_form_meta_ghl) for r in once) == [("CG001", 1), ("CG002", 1)]


def test_missing_names_meet_their_defaults_and_case_differs(spark):
    events = attribution.parsed_events(
        make(
            spark,
            "web_events",
            [event("P1", "subscribe_form_meta_ghl", ad=None), event("P1", "page_view", campaign="spring")],
        )
    )
    cur = current(spark, [("CG001", "P1", "One", "Rep", "Active")])
    spend = meta_daily_rows(
        spark,
        [
            dict(cgid="CG001", client_name="One", date_spend=dt.date(2024, 12, 5), campaign_name="CG026 - Spring",
                 adset_name="Set", ad_name=None, total_spend=10.0, total_impressions=1, total_clicks=1),
            dict(cgid="CG001", client_name="One", date_spend=dt.date(2024, 12, 5), campaign_name="Spring",
                 adset_name="Set", ad_name="Ad", total_spend=5.0, total_impressions=1, total_clicks=1),
        ],
    )
    out = attribution.spend_leads(events, spend, cur).collect()
    by_key = sorted((r.campaign_name, r.ad_name, r.subscribe_form_meta_ghl, r.total_spend) for r in out)
    assert by_key == [
        ("CG026 - Spring", "(no ad)", 1, 10.0),
        ("Spring", "Ad", 0, 5.0),
        ("spring", "Ad", 0, 0.0),
    ]


def test_months_without_attributes_are_carried(spark):
    def snap(month, values, ts_day=5):
        return dict(
            id="I1", name="Clinic", updated_at=None,
            extracted_at=dt.datetime(2025, month, ts_day, 9, 0, 0), column_values=values,
        )

    rows = [
        snap(1, json.dumps([{"id": "text25", "text": "CG001"}, {"id": "numbers", "text": "100.9"}])),
        snap(2, "[]"),
        snap(3, json.dumps([{"id": "text25", "text": "CG001"}, {"id": "numbers", "text": ""}])),
    ]
    snaps = make(spark, "board_snapshots", rows)
    hist = clients.item_history(snaps).orderBy("report_month").collect()
    assert [(r.report_month, r.monthly_ad_budget) for r in hist] == [("2025-01", 100), ("2025-03", 0)]
    rolled = clients.budget_rollup(snaps, dt.date(2025, 4, 1)).orderBy("report_month").collect()
    assert [(r.report_month, r.monthly_ad_budget) for r in rolled] == [
        ("2025-01", 100), ("2025-02", 100), ("2025-03", 0), ("2025-04", 0)
    ]


def test_carry_forward_equals_theta_join_and_rank(spark):
    rng = random.Random(7)
    rows = []
    for item in range(30):
        for month in rng.sample(range(1, 13), rng.randint(1, 5)):
            rows.append((f"I{item}", f"2024-{month:02d}", rng.randint(0, 999)))
    df = spark.createDataFrame(rows, "id string, report_month string, v int")
    got = sorted(tuple(r) for r in carry_forward(df, "id", "report_month", "2024-03", "2024-11").collect())
    expected = []
    for m in range(3, 12):
        month = f"2024-{m:02d}"
        for item in {r[0] for r in rows}:
            older = [r for r in rows if r[0] == item and r[1] <= month]
            if older:
                best = max(older, key=lambda r: r[1])
                expected.append((item, month, best[2]))
    assert got == sorted(expected)


def test_kpis_take_the_least_name_per_window(spark):
    report = spark.createDataFrame(
        [
            ("CG001", "Alpha", dt.date(2025, 2, 28), 1, 0, 0, 10.0),
            ("CG001", "Beta", dt.date(2025, 2, 28), 3, 0, 0, 5.0),
        ],
        "cgid string, client_name string, report_date date, subscribe_survey_meta_ghl bigint, "
        "subscribe_form_meta_ghl bigint, subscribe_chat_fbfunnel_ghl bigint, total_spend double",
    )
    row = kpis.client_kpis(report, dt.date(2025, 2, 28)).collect()[0]
    assert (row.fb_spend_30_days, row.fb_leads_2_days, row.fb_cpl_7_days) == (10.0, 1, 10.0)
    assert row.fb_last_month_spend == 0.0


def test_kpi_windows():
    w = kpis.kpi_windows(dt.date(2024, 3, 1))
    assert w["d2"] == (dt.date(2024, 2, 29), dt.date(2024, 3, 1))
    assert w["d7"][0] == dt.date(2024, 2, 24)
    assert w["d30"][0] == dt.date(2024, 2, 1)
    assert w["mtd"] == (dt.date(2024, 3, 1), dt.date(2024, 3, 1))
    assert w["last_month"] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_payload_omits_null_and_keeps_empty(spark):
    hooks = make(
        spark,
        "crm_webhooks",
        [dict(measurement_id="G-TEST", event_name="subscribe_form_meta_ghl", ga_client_id="GA1.1.5.6",
              utm_source=None, utm_term="", received_at=TS)],
    )
    row = crm.measurement_payloads(hooks).collect()[0]
    body = json.loads(row.body)
    params = body["events"][0]["params"]
    assert body["client_id"] == "5.6" and row.client_id == "5.6"
    assert "source" not in params and params["term"] == "" and params["engagement_time_msec"] == "100"


def test_board_items_skip_error_pages_and_filter_groups(spark):
    def item(item_id, group, key):
        cells = [("text25", key)] if key is not None else []
        return (item_id, f"Item {item_id}", (group, group) if group else None, cells)

    page_ok = ((([(("c1", [item("3", "topics", '"CG003"'), item("2", "group_mkx0c7", '"CG002"'),
                             item("1", None, '"CG001"'), item("4", "topics", '""'), item("5", "topics", "12")]),)]),), None)
    page_err = (None, ["rate limited"])
    pages = spark.createDataFrame([page_ok, page_err], SCHEMAS["board_pages"])
    items = board_sync.board_items(pages)
    assert sorted((r.item_id, r.cg_id) for r in items.collect()) == [
        ("1", "CG001"), ("2", "CG002"), ("3", "CG003"), ("4", None), ("5", None)
    ]
    eligible = board_sync.eligible_board_items(items).collect()
    assert [r.item_id for r in eligible] == ["3"]


def response(location, fetched, points):
    series = {}
    for metric, (y, m, d), value in points:
        series.setdefault(metric, []).append(((y, m, d), value))
    return (location, fetched, [([(metric, (vals,)) for metric, vals in series.items()],)])


def test_bad_value_fails_location_and_impossible_dates_are_skipped(spark):
    fetched = dt.datetime(2025, 2, 27, 4, 0, 0)
    responses = spark.createDataFrame(
        [
            response("100", fetched, [("CALL_CLICKS", (2025, 2, 30), "5"), ("CALL_CLICKS", (2025, 2, 20), "7")]),
            response("200", fetched, [("CALL_CLICKS", (2025, 2, 20), "x")]),
        ],
        SCHEMAS["listing_responses"],
    )
    locs = spark.createDataFrame(
        [("9", "100", "A", "S1", True), ("9", "200", "B", None, True)],
        "account_id string, location_id string, location_title string, store_code string, is_verified boolean",
    )
    rows = listings.location_metrics(locs, responses, dt.datetime(2025, 3, 1, 4, 0, 0)).collect()
    assert [(r.location_id, str(r.date), r.CALL_CLICKS, r.store_id) for r in rows] == [("100", "2025-02-20", 7, "S1")]
    report = {r.location_id: r.status for r in listings.location_load_report(locs, responses, listings.location_metrics(
        locs, responses, dt.datetime(2025, 3, 1, 4, 0, 0))).collect()}
    assert report == {"100": "success", "200": "Insert failed"}


def test_latest_fetch_wins_and_last_point_counts(spark):
    early, late = dt.datetime(2025, 2, 20, 4), dt.datetime(2025, 2, 21, 4)
    responses = spark.createDataFrame(
        [
            response("100", early, [("WEBSITE_CLICKS", (2025, 2, 15), "1"), ("CALL_CLICKS", (2025, 2, 14), "4")]),
            response("100", late, [("WEBSITE_CLICKS", (2025, 2, 15), "2"), ("WEBSITE_CLICKS", (2025, 2, 15), "3"),
                                   ("UNKNOWN_METRIC", (2025, 2, 16), "9")]),
        ],
        SCHEMAS["listing_responses"],
    )
    locs = spark.createDataFrame(
        [("9", "100", "A", "", True)],
        "account_id string, location_id string, location_title string, store_code string, is_verified boolean",
    )
    rows = listings.location_metrics(locs, responses, dt.datetime(2025, 3, 1, 4)).orderBy("date").collect()
    got = [(str(r.date), r.WEBSITE_CLICKS, r.CALL_CLICKS, r.store_code) for r in rows]
    assert got == [
        ("2025-02-14", 0, 4, "unknown_store"),
        ("2025-02-15", 3, 0, "unknown_store"),
        ("2025-02-16", 0, 0, "unknown_store"),
    ]


def test_stale_items(spark):
    snaps = make(
        spark,
        "board_snapshots",
        [
            dict(id="I1", name="Old", extracted_at=dt.datetime(2025, 1, 2, 10)),
            dict(id="I1", name="Older", extracted_at=dt.datetime(2024, 12, 2, 10)),
            dict(id="I2", name="Fresh", extracted_at=dt.datetime(2025, 2, 25, 10)),
        ],
    )
    out = clients.stale_board_items(snaps, dt.date(2025, 3, 1)).collect()
    assert [(r.id, r.name, r.days_since) for r in out] == [("I1", "Old", 58)]


def test_sync_summary_statuses(spark):
    items = spark.createDataFrame(
        [("1", "topics", "CG001"), ("2", "topics", "CG002"), ("3", "group_mkx0c7", "CG001"), ("4", "topics", None),
         ("5", "topics", "CG009")],
        "item_id string, group_id string, cg_id string",
    )
    kp = spark.createDataFrame([("CG001",), ("CG002",)], "cgid string")
    cells = [c for c, _ in board_sync.config.KPI_CELLS]
    receipts = spark.createDataFrame(
        [("1", c, 200, False) for c in cells] + [("2", cells[0], 500, None), ("2", cells[0], 200, None)],
        SCHEMAS["cell_receipts"],
    )
    out = {r.item_id: (r.status, r.cells_delivered) for r in board_sync.sync_summary(items, kp, receipts).collect()}
    assert out == {
        "1": ("success", 9), "2": ("failed", 1), "3": ("filtered_out", 0), "4": ("no_cgid", 0), "5": ("no_data", 0)
    }
    summary = board_sync.sync_run_summary(board_sync.sync_summary(items, kp, receipts)).collect()[0]
    assert summary.success_rate == 0.25


def test_cell_values_are_json_text(spark):
    items = spark.createDataFrame([("1", "A", "topics", "CG001")], "item_id string, item_name string, group_id string, cg_id string")
    kp = spark.createDataFrame(
        [("CG001", dt.date(2025, 2, 28), 1, 12, 30, 33.33, 10.0, 1234.5, 12000000.0, 0.0)],
        "cgid string, as_of_date date, fb_leads_2_days bigint, fb_leads_7_days bigint, fb_leads_30_days bigint, "
        "fb_cpl_7_days double, fb_cpl_30_days double, fb_mtd_spend double, fb_last_month_spend double, "
        "fb_spend_30_days double",
    )
    out = {r.column_id: r.value for r in board_sync.board_cell_updates(items, kp, "B1").collect()}
    assert out["numeric9"] == '"12"'
    assert out["numbers27"] == '"1234.50"'
    assert out["numbers04"] == '"12000000.00"'
    assert out["date_mkwars37"] == '{"date":"2025-02-28"}'
    assert len(out) == 9


def test_rolling_kpis_fill_calendar(spark):
    report = spark.createDataFrame(
        [("CG001", "A", dt.date(2025, 2, 1), 2, 0, 0, 10.0), ("CG001", "B", dt.date(2025, 2, 5), 1, 0, 0, 5.0)],
        "cgid string, client_name string, report_date date, subscribe_survey_meta_ghl bigint, "
        "subscribe_form_meta_ghl bigint, subscribe_chat_fbfunnel_ghl bigint, total_spend double",
    )
    out = {str(r.report_date): r for r in kpis.rolling_client_kpis(report, dt.date(2025, 2, 1), dt.date(2025, 2, 10)).collect()}
    assert len(out) == 10
    assert (out["2025-02-05"].leads_7d, out["2025-02-05"].spend_7d) == (3, 15.0)
    assert (out["2025-02-08"].leads_7d, out["2025-02-08"].spend_7d) == (1, 5.0)
    assert out["2025-02-05"].cpl_7d == 5.0


def test_flat_locations_default_title_and_flag(spark):
    pages = spark.createDataFrame(
        [("accounts/9", None, [("locations/100", "", None, None), ("locations/200", "B", "S2", (True,))]),
         ("accounts/8", None, None)],
        SCHEMAS["listing_locations"],
    )
    out = sorted(tuple(r) for r in listings.listing_locations_flat(pages).collect())
    assert out == [("9", "100", "Unknown", None, False), ("9", "200", "B", "S2", True)]
    assert [r.location_id for r in listings.eligible_locations(listings.listing_locations_flat(pages)).collect()] == ["200"]


def test_event_report_agency_rows(spark):
    from spendlens.plans import events

    reports = make(
        spark,
        "event_reports",
        [
            dict(property_id="P1", streamName="CG001 - Web", eventName="e", startDate=dt.date(2025, 1, 5), eventCount=2,
                 sessions=1, totalUsers=1, activeUsers=1, eventCountPerUser=2.0),
            dict(property_id="P2", streamName="\tcg002 web", eventName="e", startDate=dt.date(2025, 1, 5), eventCount=3,
                 sessions=1, totalUsers=1, activeUsers=1, eventCountPerUser=4.0),
        ],
    )
    out = events.event_report_rollup(reports, dt.date(2025, 3, 1)).collect()
    agency = [r for r in out if r.level == "Agency"][0]
    assert (agency.total_event_count, agency.avg_event_count_per_user) == (5, 3.0)
    assert sorted((r.cgid or "") for r in out if r.level == "Client") == ["", "CG001"]


def test_materialised_spend_partition_column(spark, tmp_path):
    from spendlens.sources import sinks

    ads = make(spark, "ad_insights", [insight(), insight(date_start=dt.date(2025, 1, 3))])
    daily = meta_ads.meta_ads_daily(ads, names_dim(spark, []), dt.date(2025, 3, 1), dt.date(2024, 11, 1))
    written = sinks.materialize(daily, str(tmp_path / "t"), ("report_month",), ("cgid",))
    assert written.count() == 2
    assert sorted(p.name for p in (tmp_path / "t").iterdir() if p.name.startswith("report_month")) == [
        "report_month=2024-12-01", "report_month=2025-01-01"
    ]
    assert written.filter(F.col("report_month") == F.lit(dt.date(2025, 1, 1))).count() == 1


def test_long_keys_values_and_texts_stay_whole(spark):
    digits, long_text = "9" * 20, "x" * 2_000_000
    row = spark.range(1).select(
        C.key_numeric(F.lit(f"CG00{digits}")).alias("key"),
        C.key_token(F.lit("CG014\u00a0- Shop")).alias("token"),
        F.length(C.strip_prefix(F.lit("act_" + long_text), "act_")).alias("account"),
        F.length(C.analytics_client_id(F.lit("GA1.1." + long_text))).alias("client"),
    ).first()
    assert tuple(row) == (f"CG{digits}", "CG014", 2_000_000, 2_000_000)


@pytest.mark.parametrize("statuses, expected", [(["success", "no_data"], "success"), (["no_data"], "partial_success")])
def test_run_status(spark, statuses, expected):
    report = spark.createDataFrame([(str(i), 0, s) for i, s in enumerate(statuses)], "location_id string, rows_written long, status string")
    assert listings.load_run_status(report).first()["status"] == expected

"""Source freshness on small hand-built tables with gaps, NULL days and bad day text."""

from __future__ import annotations

import datetime as dt

from spendlens.plans import coverage


def test_freshness_counts_gaps_and_ignores_bad_days(spark):
    d = dt.date
    ts = dt.datetime
    ads = spark.createDataFrame(
        [
            (d(2025, 1, 1), ts(2025, 1, 2, 3)),
            (d(2025, 1, 1), ts(2025, 1, 2, 3)),
            (d(2025, 1, 4), ts(2025, 1, 9, 1)),
            (None, ts(2025, 1, 10, 0)),
        ],
        "date_start date, extracted_at timestamp",
    )
    web = spark.createDataFrame(
        [("20250102", ts(2025, 1, 3)), ("20250230", ts(2025, 3, 2)), ("20250103", None)],
        "event_date string, landed_at timestamp",
    )
    google = spark.createDataFrame([(d(2025, 2, 1),)], "segments_date date")
    rows = {r.source: r for r in coverage.source_freshness({"ad_insights": ads, "web_events": web, "google_ad_stats": google}).collect()}
    assert set(rows) == {"ad_insights", "web_events", "google_ad_stats"}
    a = rows["ad_insights"]
    assert (a.rows, a.first_day, a.last_day, a.days_with_data, a.missing_days) == (4, d(2025, 1, 1), d(2025, 1, 4), 2, 2)
    assert a.last_arrival == ts(2025, 1, 10, 0)
    w = rows["web_events"]
    # February 30 does not parse, so it is no data day; its arrival still counts.
    assert (w.rows, w.first_day, w.last_day, w.days_with_data, w.missing_days) == (3, d(2025, 1, 2), d(2025, 1, 3), 2, 0)
    assert w.last_arrival == ts(2025, 3, 2)
    g = rows["google_ad_stats"]
    assert (g.rows, g.days_with_data, g.missing_days, g.last_arrival) == (1, 1, 0, None)

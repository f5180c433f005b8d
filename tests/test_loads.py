"""Incremental loads and upserts: guards, idempotence and partition rewrites."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dates import RUN
from spendlens import jobs
from spendlens.plans import listings, rollups
from spendlens.sources import sinks
from spendlens.sources.tables import LOCATION_DAILY_COLUMNS, SCHEMAS, read_table
from spendlens.streaming.jobs import start_location_stream


def test_daily_load_skips_a_loaded_day(spark, small_root, tmp_path):
    web = read_table(spark, small_root, "web_events")
    target, audit = str(tmp_path / "events"), str(tmp_path / "audit")
    first = rollups.rollup_daily(spark, web, target, audit, dt.date(2025, 3, 1)).count()
    shard_rows = web.filter(F.col("table_name") == "events_20250228").count()
    assert first == shard_rows > 0
    again = rollups.rollup_daily(spark, web, target, audit, dt.date(2025, 3, 1)).count()
    assert again == 0
    assert rollups.read_events(spark, target).count() == shard_rows
    log = spark.read.parquet(audit)
    assert log.filter(F.col("status") == "SKIPPED").count() == 1
    assert log.filter(F.col("status") == "SKIPPED").first().dataset_name is None
    datasets = web.filter(F.col("table_name") == "events_20250228").select("dataset_name").distinct().count()
    assert log.filter(F.col("status") == "SUCCESS").count() == datasets


def test_daily_load_without_shards_logs_a_skip(spark, small_root, tmp_path):
    web = read_table(spark, small_root, "web_events")
    out = rollups.rollup_daily(spark, web, str(tmp_path / "e"), str(tmp_path / "a"), dt.date(2030, 1, 1))
    assert out.count() == 0
    assert spark.read.parquet(str(tmp_path / "a")).first().status == "SKIPPED"


def test_backfill_loads_each_day_once(spark, small_root, tmp_path):
    web = read_table(spark, small_root, "web_events")
    target = str(tmp_path / "events")
    days = [dt.date(2025, 2, 20) + dt.timedelta(days=k) for k in range(5)]
    first = rollups.rollup_backfill(spark, web, target, str(tmp_path / "a1"), days)
    loaded = rollups.read_events(spark, target).count()
    expected = web.filter(F.col("table_name").isin([f"events_{d:%Y%m%d}" for d in days])).count()
    assert first.filter(F.col("status") == "SUCCESS").select("run_date").distinct().count() >= 1
    assert loaded <= expected
    second = rollups.rollup_backfill(spark, web, target, str(tmp_path / "a2"), days)
    assert second.filter(F.col("status") == "SUCCESS").count() == 0
    assert rollups.read_events(spark, target).count() == loaded


def test_property_guard_picks_up_late_shards(spark, small_root, tmp_path):
    web = read_table(spark, small_root, "web_events")
    target, audit = str(tmp_path / "events"), str(tmp_path / "audit")
    cutoff = dt.datetime(2025, 1, 15)
    first = rollups.rollup_by_property(spark, rollups.visible_at(web, cutoff), target, audit, cutoff.date())
    first_shards = {(r.property_id, r.table_name) for r in first.collect()}
    visible = rollups.visible_at(web, cutoff).select("dataset_name", "table_name").distinct().count()
    assert len(first_shards) == visible
    second = rollups.rollup_by_property(spark, web, target, audit, dt.date(2025, 3, 1))
    second_shards = {(r.property_id, r.table_name) for r in second.collect()}
    assert second_shards and not second_shards & first_shards
    third = rollups.rollup_by_property(spark, web, target, audit, dt.date(2025, 3, 2))
    assert third.count() == 0
    loaded = rollups.read_events(spark, target).count()
    expected = sum(r.rows_loaded for r in first.collect()) + sum(r.rows_loaded for r in second.collect())
    assert loaded == expected


def test_upsert_replaces_inserts_and_is_idempotent(spark, tmp_path):
    schema = SCHEMAS["location_daily"]
    base = {c: None for c in LOCATION_DAILY_COLUMNS}
    ts = dt.datetime(2025, 3, 1, 4)

    def row(loc, day, clicks):
        r = dict(base, store_id="S", account_id="1", location_id=loc, is_verified=True, date=day,
                 CALL_CLICKS=clicks, load_timestamp=ts)
        return tuple(r[c] for c in LOCATION_DAILY_COLUMNS)

    d1, d2 = dt.date(2025, 2, 1), dt.date(2025, 2, 2)
    target = str(tmp_path / "t")
    spark.createDataFrame([row("A", d1, 1), row("B", d1, 1), row("C", d2, 5)], schema).write.partitionBy(
        "date"
    ).parquet(target)
    updates = spark.createDataFrame([row("A", d1, 9), row("D", d1, 3)], schema)
    for _ in range(2):
        sinks.upsert_partitions(spark, target, updates, ["location_id", "date"], "date", LOCATION_DAILY_COLUMNS)
        got = sorted(
            (r.location_id, str(r.date), r.CALL_CLICKS)
            for r in spark.read.schema(schema).parquet(target).collect()
        )
        assert got == [("A", "2025-02-01", 9), ("B", "2025-02-01", 1), ("C", "2025-02-02", 5), ("D", "2025-02-01", 3)]


def test_upsert_refuses_two_updates_of_one_key(spark, tmp_path):
    target, columns = str(tmp_path / "t"), ["k", "day", "v"]
    rows = spark.createDataFrame([(1, "a", 1)], "k int, day string, v int")
    sinks.upsert_partitions(spark, target, rows, ["k", "day"], "day", columns)
    twice = spark.createDataFrame([(1, "a", 2), (1, "a", 3)], rows.schema)
    with pytest.raises(ValueError, match="k, day"):
        sinks.upsert_partitions(spark, target, twice, ["k", "day"], "day", columns)
    assert [tuple(r) for r in spark.read.schema(rows.schema).parquet(target).select(*columns).collect()] == [(1, "a", 1)]


def test_late_fetches_never_replace_newer_ones(spark, small_root, tmp_path):
    """Responses that land newest first give the same table as one batch over all of them."""
    i = jobs.Inputs(spark, small_root, RUN)
    responses, locations = i.table("listing_responses"), i.eligible_locations()
    months = [r[0] for r in responses.select(F.date_format("fetched_at", "yyyy-MM")).distinct().collect()]
    landing, target = str(tmp_path / "landing"), str(tmp_path / "daily")
    i.table("location_daily").write.partitionBy("date").parquet(target)
    assert len(months) > 1
    for month in sorted(months, reverse=True):
        late = responses.filter(F.date_format("fetched_at", "yyyy-MM") == month)
        late.repartition(2, "location_id", "fetched_at").write.mode("append").parquet(landing)
        start_location_stream(spark, landing, target, str(tmp_path / "progress"), locations, RUN.load_time, 1).awaitTermination()
    batch = str(tmp_path / "batch")
    i.table("location_daily").write.partitionBy("date").parquet(batch)
    expected = jobs.location_daily_upsert(spark, small_root, batch, RUN)
    found = spark.read.schema(SCHEMAS["location_daily"]).parquet(target).select(*LOCATION_DAILY_COLUMNS)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_required_columns_are_checked(spark):
    df = spark.createDataFrame([("x", None)], "store_id string, location_id string")
    checked = listings.check_required(df, ("location_id",))
    try:
        checked.collect()
    except Exception as e:
        assert "location_id" in str(e)
    else:
        raise AssertionError("a NULL required column must fail")


def test_backfill_rejects_an_inverted_range(spark, small_root):
    try:
        jobs.location_metrics_backfill(spark, small_root, "unused", start=dt.date(2025, 1, 2), end=dt.date(2025, 1, 1))
    except ValueError:
        return
    raise AssertionError("start after end must be rejected")


def test_daily_listing_load_upserts_the_window(spark, small_root, tmp_path):
    target = str(tmp_path / "location_daily")
    read_table(spark, small_root, "location_daily").write.partitionBy("date").parquet(target)
    updates = jobs.listing_daily_load(spark, small_root, target, RUN)
    days = {r.date for r in updates.select("date").distinct().collect()}
    assert days <= {dt.date(2025, 2, 21) + dt.timedelta(days=k) for k in range(7)}
    after = spark.read.schema(SCHEMAS["location_daily"]).parquet(target)
    joined = updates.alias("u").join(after.alias("t"), ["location_id", "date"])
    assert joined.filter(F.col("u.CALL_CLICKS") != F.col("t.CALL_CLICKS")).count() == 0
    assert joined.count() == updates.count()

"""Loads over stored tables: what fails alone, what heals on the next run, and what stays untouched."""

from __future__ import annotations

import dataclasses
import datetime as dt
import threading
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dates import RUN
from spendlens import jobs
from spendlens.plans import meta_ads, refresh, rollups, shard_loads
from spendlens.plans.attribution import parsed_events
from spendlens.sources import sinks, versions
from spendlens.sources.tables import read_table

DAYS = ("events_20250226", "events_20250227", "events_20250228")


def rows_of(df) -> Counter:
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture
def exported(spark, small_root, tmp_path):
    """The shards of three days, in folders."""
    web = read_table(spark, small_root, "web_events").filter(F.col("table_name").isin(*DAYS)).cache()
    web.write.partitionBy("dataset_name", "table_name").parquet(str(tmp_path / "shards"))
    return web


def status(spark, tables) -> Counter:
    return Counter(r["status"] for r in spark.read.parquet(f"{tables}/audit").collect())


def test_broken_shard_fails_alone_and_heals(spark, exported, tmp_path):
    shards, target, audit = str(tmp_path / "shards"), str(tmp_path / "events"), str(tmp_path / "audit")
    folder = next((tmp_path / "shards").glob("*/*"))
    names = [part.split("=")[1] for part in folder.parts[-2:]]
    file = next(folder.glob("*.parquet"))
    whole = file.read_bytes()
    file.write_bytes(b"no parquet")  # made up: an upload that broke off
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert not shard_loads.load_new_shards(spark, shards, target, audit, RUN.today)
    others = exported.filter((F.col("dataset_name") != names[0]) | (F.col("table_name") != names[1]))
    assert rows_of(rollups.read_events(spark, target)) == rows_of(parsed_events(others))
    failed = spark.read.parquet(audit).filter("status = 'FAILED'").collect()
    assert [(r["dataset_name"], r["table_name"]) for r in failed] == [tuple(names)]
    file.write_bytes(whole)
    assert shard_loads.load_new_shards(spark, shards, target, audit, RUN.today)
    assert rows_of(rollups.read_events(spark, target)) == rows_of(parsed_events(exported))


def test_half_written_load_is_completed(spark, exported, tmp_path):
    target = str(tmp_path / "events")
    sinks.append(parsed_events(exported).filter("event_name > 'p'"), target, shard_loads.PARTITION)
    for _ in range(2):  # without an entry in the log a shard counts as not loaded; the second run finds nothing to do
        assert shard_loads.load_new_shards(spark, str(tmp_path / "shards"), target, str(tmp_path / "audit"), RUN.today)
        assert rows_of(rollups.read_events(spark, target)) == rows_of(parsed_events(exported))
    log = spark.read.parquet(str(tmp_path / "audit"))
    assert log.count() == exported.select("dataset_name", "table_name").distinct().count()


def test_repair_names_each_problem_once(spark, small_root, tmp_path):
    events = parsed_events(read_table(spark, small_root, "web_events").filter(F.col("table_name").isin(*DAYS))).cache()
    counts = {tuple(r)[:2]: r["count"] for r in events.groupBy("dataset_name", "table_name").count().collect()}
    large = sorted((s for s in counts if counts[s] > 1), key=str)
    missing, half, twice, changed = large[:4]

    def part(shard):
        return events.filter((F.col("dataset_name") == shard[0]) & (F.col("table_name") == shard[1]))

    stored = events.exceptAll(part(missing)).exceptAll(part(half).limit(1)).unionByName(part(twice)).exceptAll(part(changed))
    stored = stored.unionByName(part(changed).withColumn("user_pseudo_id", F.lit("made up")))
    target, audit = str(tmp_path / "events"), str(tmp_path / "audit")
    sinks.overwrite_partitioned(stored, target, shard_loads.PARTITION)
    found = shard_loads.repair_shards(spark, events, target, audit, str(tmp_path / "first"), RUN.today).collect()
    n = counts
    assert sorted(map(tuple, found)) == sorted([
        (*missing, "missing", 0, n[missing]), (*half, "incomplete", n[half] - 1, n[half]),
        (*twice, "surplus", 2 * n[twice], n[twice]), (*changed, "changed", n[changed], n[changed]),
    ])
    assert rows_of(rollups.read_events(spark, target)) == rows_of(events)
    assert shard_loads.repair_shards(spark, events, target, audit, str(tmp_path / "second"), RUN.today).isEmpty()
    assert spark.read.parquet(audit).count() == 4


def test_refresh_stores_what_the_reports_return(spark, small_root, exported, tmp_path):
    tables, shards = str(tmp_path / "tables"), str(tmp_path / "shards")
    earlier = read_table(spark, small_root, "web_events").filter(~F.col("table_name").isin(*DAYS))
    sinks.overwrite_partitioned(parsed_events(earlier), f"{tables}/events", shard_loads.PARTITION)
    first = {r["table_name"]: r for r in jobs.reporting_refresh(spark, small_root, shards, tables, RUN).collect()}
    assert {r["status"] for r in first.values()} == {"SUCCESS"} and len(first) == 7
    assert first["events"]["rows"] == read_table(spark, small_root, "web_events").count()
    assert rows_of(versions.current(spark, f"{tables}/meta_spend_leads")) == rows_of(jobs.meta_spend_leads(spark, small_root, RUN))

    # An input is gone: the table built from it fails and keeps its rows, and no event is loaded again.
    broken = tmp_path / "broken"
    broken.mkdir()
    for table in Path(small_root).glob("*.parquet"):
        (broken / table.name).symlink_to(table)
    (broken / "google_ad_stats.parquet").unlink()
    second = {r["table_name"]: r for r in jobs.reporting_refresh(spark, str(broken), shards, tables, RUN).collect()}
    assert {name for name, r in second.items() if r["status"] == "FAILED"} == {"google_daily_spend"}
    assert {name: r["rows"] for name, r in second.items()} == {name: r["rows"] for name, r in first.items()}
    assert status(spark, tables)["FAILED"] == 1


def test_independent_tables_are_built_at_the_same_time(spark, tmp_path):
    both_started = threading.Barrier(2, timeout=60)

    def build():
        both_started.wait()
        return spark.range(3)

    def fail():
        return spark.read.parquet(str(tmp_path / "missing"))

    builds = {"one": build, "two": build, "broken": fail}
    outcomes = refresh.replace_tables(spark, builds, str(tmp_path))
    assert {name: status for name, (status, _) in outcomes.items()} == {"one": "SUCCESS", "two": "SUCCESS", "broken": "FAILED"}
    assert versions.current(spark, str(tmp_path / "two")).count() == 3


def test_reports_can_read_stored_tables_only(spark, small_root, tmp_path):
    tables = str(tmp_path / "tables")
    jobs.reporting_refresh(spark, small_root, str(tmp_path / "none"), tables, RUN)
    stored = dataclasses.replace(RUN, tables=tables)
    report = jobs.budget_tracker_full(spark, str(tmp_path / "no raw tables"), stored)
    assert rows_of(report) == rows_of(jobs.budget_tracker_full(spark, small_root, RUN))


def test_restatements_rewrite_only_their_months(spark, small_root, tmp_path):
    target, since = str(tmp_path / "daily"), dt.datetime(2025, 2, 15)
    insights = read_table(spark, small_root, "ad_insights")
    mapping = jobs.Inputs(spark, small_root, RUN).mapping()
    known = insights.filter(F.col("extracted_at") < F.lit("2025-02-15").cast("timestamp"))
    sinks.materialize(meta_ads.meta_ads_daily(known, mapping, RUN.today, RUN.since), target, ["report_month"])
    files = {path.name for path in Path(target).glob("*/*.parquet")}
    changes = jobs.ads_restatement_refresh(spark, small_root, target, since, RUN).collect()
    whole = meta_ads.meta_ads_daily(insights, mapping, RUN.today, RUN.since)
    assert rows_of(spark.read.schema(whole.schema).parquet(target)) == rows_of(whole)
    touched = {f"report_month={r['report_month']}" for r in changes}
    for month in Path(target).glob("report_month=*"):
        assert (month.name not in touched) == all(f.name in files for f in month.glob("*.parquet"))
    again = jobs.ads_restatement_refresh(spark, small_root, target, since, RUN).collect()
    assert changes and all(r["rows_before"] == r["rows_after"] and r["spend_change"] == 0 for r in again)
    assert rows_of(spark.read.schema(whole.schema).parquet(target)) == rows_of(whole)

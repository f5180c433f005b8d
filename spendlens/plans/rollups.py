"""Event-shard loads into one date-partitioned event table, with an audit log.

Exported events land as one shard per property and day.  The daily load
appends yesterday's shards unless that day is already present; the backfill
does the same for a range of days in one set-based append; the property
guard decides per property and shard so that late shards still load.
Loaded rows keep every exported column and gain ``property_id`` and
``event_date_as_date``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from spendlens.functions import columns as C
from spendlens.plans.attribution import parsed_events
from spendlens.plans.events import shard_date
from spendlens.sources import sinks
from spendlens.sources.tables import SCHEMAS

EVENT_PARTITION = "event_date_as_date"

AUDIT_SCHEMA = StructType(
    [
        StructField("run_date", DateType()),
        StructField("dataset_name", StringType()),
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("message", StringType()),
    ]
)


def event_table_schema(spark: SparkSession) -> StructType:
    base = spark.createDataFrame([], SCHEMAS["web_events"])
    return parsed_events(base).schema


def read_events(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_or_empty(spark, target, event_table_schema(spark))


def shard_name(day: _dt.date) -> str:
    return f"events_{day:%Y%m%d}"


def _append_events(rows: DataFrame, target: str) -> None:
    sinks.append(rows, target, [EVENT_PARTITION], ["property_id", "event_timestamp"])


def rollup_daily(spark: SparkSession, web_events: DataFrame, target: str, audit: str, run_date: _dt.date) -> DataFrame:
    """Append yesterday's shards unless that day is already in the target.

    Logs one ``SUCCESS`` row per dataset, or one ``SKIPPED`` row with a NULL
    dataset when the day is present or no shard exists.  A load that fails leaves a
    ``FAILED`` row and raises its error.  Returns the rows appended by this run.
    """
    day = run_date - _dt.timedelta(days=1)
    table = shard_name(day)
    shard = parsed_events(web_events.filter(F.col("table_name") == F.lit(table)))
    present = read_events(spark, target).filter(F.col(EVENT_PARTITION) == F.lit(day)).limit(1).count() > 0
    exists = shard.limit(1).count() > 0
    if present or not exists:
        reason = "day already loaded" if present else "no shards found"
        log = spark.createDataFrame(
            [(run_date, None, table, "SKIPPED", f"{day:%Y-%m-%d}: {reason}")], AUDIT_SCHEMA
        )
        sinks.append(log, audit)
        return shard.limit(0)
    try:
        _append_events(shard, target)
    except Exception as error:
        message = f"{day:%Y-%m-%d}: {type(error).__name__}"
        sinks.append(spark.createDataFrame([(run_date, None, table, "FAILED", message)], AUDIT_SCHEMA), audit)
        raise
    log = (
        shard.groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.lit(run_date).alias("run_date"),
            "dataset_name",
            F.lit(table).alias("table_name"),
            F.lit("SUCCESS").alias("status"),
            F.concat(F.lit("loaded "), F.col("_n").cast("string"), F.lit(" rows")).alias("message"),
        )
    )
    sinks.append(log, audit)
    return read_events(spark, target).filter(F.col("table_name") == F.lit(table))


def _days_to_load(
    spark: SparkSession, shards: DataFrame, target: str, days: Sequence[_dt.date]
) -> tuple[list[_dt.date], list[_dt.date]]:
    """Resolve which days a day-by-day run in ascending order would load.

    A day is skipped when the target, including rows appended for earlier days
    of the same run, already holds that event date, or when it has no shard.
    Only a per-day summary travels to the driver: the set of in-range event
    dates each shard day carries (at most ``len(days)`` squared values).
    """
    lo, hi = min(days), max(days)
    present = (
        read_events(spark, target)
        .filter(F.col(EVENT_PARTITION).between(F.lit(lo), F.lit(hi)))
        .select(EVENT_PARTITION)
        .distinct()
    )
    carried = (
        shards.filter(F.col("_day").between(F.lit(lo), F.lit(hi)))
        .groupBy("_day")
        .agg(
            F.collect_set(
                F.when(F.col(EVENT_PARTITION).between(F.lit(lo), F.lit(hi)), F.col(EVENT_PARTITION))
            ).alias("dates")
        )
    )
    loaded_dates = {r[0] for r in present.collect()}
    shard_dates = {r["_day"]: set(r["dates"]) for r in carried.collect()}
    load, skip = [], []
    for d in sorted(set(days)):
        if d in loaded_dates or d not in shard_dates:
            skip.append(d)
            continue
        load.append(d)
        loaded_dates |= shard_dates[d]
    return load, skip


def rollup_backfill(
    spark: SparkSession,
    web_events: DataFrame,
    target: str,
    audit: str,
    days: Sequence[_dt.date],
    run_date: _dt.date | None = None,
) -> DataFrame:
    """Load a list or range of days, each at most once, in one append.

    Returns the audit rows of this run: one ``SUCCESS`` row per loaded day and
    dataset (``day_rows`` counts the day's rows over all datasets) and one
    ``SKIPPED`` row per skipped day.
    """
    wanted_shards = web_events.filter(F.col("table_name").isin([shard_name(day) for day in days]))
    shards = parsed_events(wanted_shards).withColumn("_day", shard_date(F.col("table_name")))
    load, skip = _days_to_load(spark, shards, target, days)
    day_schema = StructType([StructField("_day", DateType())])
    wanted = spark.createDataFrame([(d,) for d in load], day_schema)
    rows = shards.join(F.broadcast(wanted), "_day", "left_semi")
    if load:
        _append_events(rows.drop("_day"), target)
    per_dataset = rows.groupBy("_day", "dataset_name", "table_name").agg(F.count(F.lit(1)).alias("_n"))
    success = per_dataset.withColumn(
        "day_rows", F.sum("_n").over(Window.partitionBy("_day"))
    ).select(
        F.col("_day").alias("run_date"),
        "dataset_name",
        "table_name",
        F.lit("SUCCESS").alias("status"),
        F.col("day_rows").cast("long").alias("day_rows"),
    )
    skipped = spark.createDataFrame([(d,) for d in skip], day_schema).select(
        F.col("_day").alias("run_date"),
        F.lit(None).cast("string").alias("dataset_name"),
        F.lit(None).cast("string").alias("table_name"),
        F.lit("SKIPPED").alias("status"),
        F.lit(0).cast("long").alias("day_rows"),
    )
    result = success.unionByName(skipped)
    stamp = run_date or max(days)
    log = result.select(
        F.lit(stamp).alias("run_date"),
        "dataset_name",
        "table_name",
        "status",
        F.concat(
            F.date_format("run_date", "yyyy-MM-dd"), F.lit(": "), F.col("day_rows").cast("string"), F.lit(" rows")
        ).alias("message"),
    )
    sinks.append(log, audit)
    return result


def rollup_by_property(
    spark: SparkSession, web_events: DataFrame, target: str, audit: str, run_date: _dt.date
) -> DataFrame:
    """Load every visible shard whose property and shard day the target lacks.

    The daily guard, refined per property: a shard of property P and day D is
    loaded when the target holds no row of P that came from a shard of day D.
    Keying on the loaded rows' shard day (not their event date, which can
    differ) means a loaded shard never loads again, while a late property's
    shard loads on the next run.  The guard reads the target as it was when
    the run started.  Returns one row per shard loaded by this run with its
    row count.
    """
    shards = parsed_events(web_events).withColumn("_shard_day", shard_date(F.col("table_name")))
    loaded = (
        read_events(spark, target)
        .select(F.col("property_id").alias("_p"), shard_date(F.col("table_name")).alias("_d"))
        .filter(F.col("_p").isNotNull() & F.col("_d").isNotNull())
        .distinct()
    )
    guard = (shards["property_id"] == loaded["_p"]) & (shards["_shard_day"] == loaded["_d"])
    pending = shards.join(loaded, guard, "left_anti")
    skipped = shards.join(loaded, guard, "left_semi").select("dataset_name", "table_name", "property_id").distinct()
    staged = sinks.materialize(pending.drop("_shard_day"), f"{audit}_staged_{run_date:%Y%m%d}")
    _append_events(staged, target)
    counts = staged.groupBy("dataset_name", "table_name", "property_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    log = counts.select(
        F.lit(run_date).alias("run_date"),
        "dataset_name",
        "table_name",
        F.lit("SUCCESS").alias("status"),
        F.concat(F.lit("loaded "), F.col("rows_loaded").cast("string"), F.lit(" rows")).alias("message"),
    ).unionByName(
        skipped.select(
            F.lit(run_date).alias("run_date"),
            "dataset_name",
            "table_name",
            F.lit("SKIPPED").alias("status"),
            F.lit("shard of this property and day already loaded").alias("message"),
        )
    )
    sinks.append(log, audit)
    return counts


def property_guard_report(loaded_shards: DataFrame) -> DataFrame:
    """Shards loaded by one guarded run: property, shard day and rows appended."""
    return loaded_shards.select(
        "property_id", shard_date(F.col("table_name")).alias("shard_date"), F.col("rows_loaded").cast("long")
    )


def visible_at(web_events: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Rows that had landed by ``cutoff`` (UTC)."""
    return web_events.filter(F.col("landed_at") <= C.utc_timestamp(cutoff))

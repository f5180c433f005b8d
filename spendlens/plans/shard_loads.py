"""Repeatable event loads: a shard is always replaced as a whole.

A shard is one property's export of one day.  A load that broke off, or ran twice, leaves
nothing to clean up: running it again replaces the shard.  The event table has one partition
for each exported day, so a new day is simply written, and a late shard rewrites its day.
"""

from __future__ import annotations

import datetime as _dt

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.attribution import parsed_events
from spendlens.plans.rollups import AUDIT_SCHEMA, read_events
from spendlens.sources import sinks
from spendlens.sources.shards import read_shards, shard_folders

SHARD = ["dataset_name", "table_name"]
PARTITION = ["table_name"]
SORTED_BY = ["dataset_name", "event_timestamp"]


def replace_shards(events: DataFrame, shards: DataFrame, target: str) -> None:
    """Make ``events`` the rows of ``shards`` in the event table at ``target``; all other shards keep theirs."""
    days = [row["table_name"] for row in shards.select("table_name").distinct().collect()]
    stored = read_events(events.sparkSession, target).filter(F.col("table_name").isin(days))
    others = stored.join(shards, SHARD, "left_anti").select(*events.columns)
    if others.isEmpty():
        sinks.replace_partitions(events, target, PARTITION, SORTED_BY)
    else:
        sinks.rewrite_partitions(others.unionByName(events), target, PARTITION, SORTED_BY)


def error_text(error: Exception) -> str:
    """The first line of an error, short enough for an audit log."""
    return (str(error).strip().splitlines() or [type(error).__name__])[0][:500]


def load_new_shards(spark: SparkSession, folder: str, target: str, audit: str, run_date: _dt.date) -> bool:
    """Load the shards in ``folder`` that the audit log doesn't show as loaded; False if any failed.

    All are loaded in one job.  If it fails, each half is tried alone, and so on, until the
    unreadable shards are known; they are logged as ``FAILED`` and tried again by the next run.
    """
    done = sinks.read_or_empty(spark, audit, AUDIT_SCHEMA).filter("status = 'SUCCESS' and dataset_name is not null")
    loaded = {tuple(row) for row in done.select(*SHARD).distinct().collect()}  # names only
    found = shard_folders(spark, folder)
    waiting, failed = [sorted(found.keys() - loaded)], False
    while waiting:
        shards = waiting.pop()
        if not shards:
            continue
        try:
            events = parsed_events(read_shards(spark, [found[shard] for shard in shards]))
            replace_shards(events, spark.createDataFrame(shards, "dataset_name string, table_name string"), target)
            rows = {(r["dataset_name"], r["table_name"]): r["count"] for r in events.groupBy(*SHARD).count().collect()}
            log = [(run_date, *shard, "SUCCESS", f"loaded {rows.get(shard, 0)} rows") for shard in shards]
        except (PySparkException, Py4JError) as error:
            if len(shards) > 1:
                waiting += [shards[: len(shards) // 2], shards[len(shards) // 2 :]]
                continue
            log, failed = [(run_date, *shards[0], "FAILED", error_text(error))], True
        sinks.append(spark.createDataFrame(log, AUDIT_SCHEMA).coalesce(1), audit)
    return not failed


def _contents(events: DataFrame, columns: list[str], suffix: str) -> DataFrame:
    """Rows of each shard, and a sum of their hashes, which doesn't depend on their order."""
    return events.groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias(f"sum_{suffix}")
    )


def repair_shards(
    spark: SparkSession, exported: DataFrame, target: str, audit: str, report: str, run_date: _dt.date
) -> DataFrame:
    """Replace each shard whose stored rows differ from ``exported`` (parsed events), repeats counting.

    Writes one row per replaced shard to ``report``, returns them and logs them in
    ``audit``: ``problem`` is ``missing``, ``incomplete``, ``surplus`` or ``changed``.  Intact
    shards are not touched, nor are stored ones that are no longer exported.  The
    contents are compared anew each time, so a run that broke off is completed by the next.
    """
    columns = exported.columns
    stored = _contents(read_events(spark, target), columns, "before")
    before = F.coalesce(F.col("rows_before"), F.lit(0))
    problem = (
        F.when(before == 0, "missing")
        .when(before < F.col("rows_after"), "incomplete")
        .when(before > F.col("rows_after"), "surplus")
        .when(F.col("sum_before") != F.col("sum_after"), "changed")
    )
    compared = _contents(exported, columns, "after").join(stored, SHARD, "left")
    differing = compared.select(*SHARD, problem.alias("problem"), before.alias("rows_before"), "rows_after")
    # Written before anything is replaced: afterwards the shards would compare as equal.
    broken = sinks.materialize(differing.filter(F.col("problem").isNotNull()), report)
    if not broken.isEmpty():
        shards = broken.select(*SHARD)
        replace_shards(exported.join(shards, SHARD, "left_semi").select(*columns), shards, target)
        message = F.concat("problem", F.lit(": "), "rows_before", F.lit(" rows replaced by "), "rows_after")
        log = broken.select(F.lit(run_date).alias("run_date"), *SHARD, F.lit("REPLACED").alias("status"), message.alias("message"))
        sinks.append(log, audit)
    return broken

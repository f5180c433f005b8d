"""The stored tables of a reporting refresh: replaced one by one, audited and summed up."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans.rollups import AUDIT_SCHEMA, read_events
from spendlens.plans.shard_loads import error_text
from spendlens.sources import sinks, versions

#: The date column and the spend columns of each stored table.
STORED_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "events": ("event_date_as_date", ()),
    "client_mapping": ("report_month_date", ()),
    "meta_ads_daily": ("date_spend", ("total_spend",)),
    "google_daily_spend": ("date_spend", ("google_ads_actual_spend",)),
    "meta_spend_leads": ("report_date", ("total_spend",)),
    "leads_and_spend": ("event_date", ("total_spend",)),
    "budget_tracker_full": ("date_spend", ("meta_actual_spend", "google_ads_actual_spend")),
}


def replace_tables(
    spark: SparkSession, builds: dict[str, Callable[[], DataFrame]], tables: str
) -> dict[str, tuple[str, str]]:
    """Store what each of ``builds`` gives as the new version of its table; status and message by table name.

    The tables must not depend on each other: they are built at the same time, so that
    one fills the cores that the last tasks of another leave idle.
    """

    @inheritable_thread_target(spark)
    def replace(name: str) -> tuple[str, str]:
        try:
            versions.publish(builds[name](), f"{tables}/{name}")
            return "SUCCESS", "replaced"
        except (PySparkException, Py4JError) as error:
            return "FAILED", error_text(error)

    with ThreadPoolExecutor(len(builds)) as pool:
        started = {name: pool.submit(replace, name) for name in builds}
        return {name: outcome.result() for name, outcome in started.items()}


def log_tables(spark: SparkSession, outcomes: dict[str, tuple[str, str]], tables: str, run_date: _dt.date) -> None:
    """Add the outcomes of :func:`replace_tables` to the audit log, which takes one writer at a time."""
    rows = [(run_date, None, name, status, message) for name, (status, message) in outcomes.items()]
    sinks.append(spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1), f"{tables}/audit")


def stored_tables(spark: SparkSession, tables: str, status: dict[str, str]) -> DataFrame:
    """Rows, first and last date and total spend of every stored table, with the ``status`` of its last load."""

    def summary(name: str) -> DataFrame:
        day, spends = STORED_TABLES[name]
        table = read_events(spark, f"{tables}/events") if name == "events" else versions.current(spark, f"{tables}/{name}")
        if table is None:
            table = spark.createDataFrame([], ", ".join([f"{day} date", *(f"{spend} double" for spend in spends)]))
        exact = [F.coalesce(F.col(spend), F.lit(0)).cast("decimal(28,6)") for spend in spends]
        total = F.sum(reduce(lambda a, b: a + b, exact)) if exact else F.lit(None)
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            total.cast("double").alias("total_spend"),
            F.lit(status[name]).alias("status"),
        )

    return reduce(DataFrame.unionByName, map(summary, STORED_TABLES))

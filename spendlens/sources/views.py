"""Publish raw tables and reports as session views, so SQL users can query them by name.

Views are lazy: registering one runs nothing.  A query over a view is planned
together with the report behind it, so Catalyst still prunes columns and
pushes filters into the Parquet scans of the raw tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.tables import SCHEMAS, read_table


def register_views(reports: Mapping[str, DataFrame], global_scope: bool = False) -> list[str]:
    """Register each DataFrame under its name; returns the names (global ones live in ``global_temp``)."""
    for name, df in reports.items():
        if global_scope:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return sorted(reports)


def register_raw_tables(spark: SparkSession, root: str, names: Iterable[str] = tuple(SCHEMAS)) -> list[str]:
    """Register the raw input tables under ``root`` with their declared schemas."""
    return register_views({name: read_table(spark, root, name) for name in names})

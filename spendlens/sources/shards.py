"""Families of same-shaped tables stored one folder per table.

Exports land as one folder per table: event shards as
``<root>/analytics_<property>/events_<yyyyMMdd>/`` and ad insights as
``<root>/<slug>_<key>_ads_insights/``.  The readers here scan a whole family
(or the days asked for) in one multi-path Parquet scan and recover each
row's table name from ``_metadata.file_path``, so no per-table query or
union is built.  Hive-style folders (``dataset_name=analytics_1/table_name=events_20250101``)
are read the same way.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.sources.tables import SCHEMAS

_DATASET = r"(?:dataset_name=)?(analytics_[^/]+)"
_TABLE = r"(?:table_name=)?(events_\d{8})"
_SHARD_PATH = _DATASET + "/" + _TABLE + "/"


def _existing(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """The glob patterns that match at least one path (a scan of nothing is an empty family)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for pattern in patterns:
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        statuses = path.getFileSystem(conf).globStatus(path)
        if statuses is not None and len(statuses) > 0:
            found.append(pattern)
    return found


def _event_columns() -> StructType:
    full = StructType.fromDDL(SCHEMAS["web_events"])
    return StructType([f for f in full.fields if f.name not in ("dataset_name", "table_name")])


def shard_patterns(root: str, days: Iterable[_dt.date] | None = None) -> list[str]:
    """Glob patterns of the event shards under ``root``, optionally limited to some days."""
    base = root.rstrip("/")
    if days is None:
        return [f"{base}/*analytics_*/*events_*"]
    return [f"{base}/*analytics_*/*events_{d:%Y%m%d}" for d in sorted(set(days))]


def shard_folders(spark: SparkSession, root: str, days: Iterable[_dt.date] | None = None) -> dict[tuple[str, str], str]:
    """The folder of every event shard under ``root`` (or those of ``days``), by dataset and table name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for pattern in shard_patterns(root, days):
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        for status in path.getFileSystem(conf).globStatus(path) or ():
            folder = status.getPath().toString()
            if names := re.search(_SHARD_PATH, f"{folder}/"):
                found[names[1], names[2]] = folder
    return found


def read_shards(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Rows of the event shards in ``folders``, in one scan, with ``dataset_name`` and ``table_name``."""
    schema = _event_columns()
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
    path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(path, _SHARD_PATH, 1).alias("dataset_name"),
        F.regexp_extract(path, _SHARD_PATH, 2).alias("table_name"),
        *schema.fieldNames(),
    )


def scan_event_shards(spark: SparkSession, root: str, days: Iterable[_dt.date] | None = None) -> DataFrame:
    """Rows of all event shards (or those of ``days``) with ``dataset_name`` and ``table_name``.

    Listing is limited to the wanted days' folders, so a daily load lists one
    day, not the whole history.  Returns an empty frame when no shard exists.
    """
    schema = _event_columns()
    patterns = _existing(spark, shard_patterns(root, days))
    columns = ["dataset_name", "table_name", *schema.fieldNames()]
    if not patterns:
        empty = spark.createDataFrame([], StructType.fromDDL(SCHEMAS["web_events"]))
        return empty.select(*columns)
    return read_shards(spark, patterns)


def discover_shards(spark: SparkSession, root: str, days: Iterable[_dt.date] | None = None) -> DataFrame:
    """Distinct (dataset_name, table_name) of the shards present, from file paths only."""
    patterns = _existing(spark, shard_patterns(root, days))
    if not patterns:
        return spark.createDataFrame([], "dataset_name string, table_name string")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(*patterns).select("path")
    return files.select(
        F.regexp_extract("path", _SHARD_PATH, 1).alias("dataset_name"),
        F.regexp_extract("path", _SHARD_PATH, 2).alias("table_name"),
    ).filter((F.col("dataset_name") != "") & (F.col("table_name") != "")).distinct()


def scan_suffix_tables(spark: SparkSession, root: str, suffix: str, schema: str | StructType, name_col: str) -> DataFrame:
    """All tables under ``root`` whose folder name ends with ``suffix``, one scan.

    ``name_col`` receives each row's folder name (for ad insights,
    ``<slug>_<key>_ads_insights`` as ``table_suffix``).
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = [f for f in struct.fields if f.name != name_col]
    patterns = _existing(spark, [f"{root.rstrip('/')}/*{suffix}"])
    if not patterns:
        return spark.createDataFrame([], struct)
    df = spark.read.schema(StructType(fields)).option("recursiveFileLookup", "true").parquet(*patterns)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:[^/=]+=)?([^/=]*" + suffix + r")/", 1)
    return df.select(folder.alias(name_col), *[f.name for f in fields]).select(*struct.fieldNames())

"""Writers: whole-table replacement, appends, partition upserts and outbound tables.

All writers are plain DataFrame writes of Parquet.  The upsert rewrites only the
partitions its updates touch, through a staging folder it creates itself, so a
rerun with the same updates leaves the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (its success marker or any Parquet part)."""
    if not path_exists(spark, path):
        return False
    fs, jpath = _fs(spark, path)
    return len(fs.listStatus(jpath)) > 0


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created earlier in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def materialize(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the table at ``path`` whole, partitioned and clustered.

    Rows are range-partitioned on the partition columns and clustering keys and
    sorted within each task, so each output partition is written by few tasks and
    its files carry tight min/max statistics for the clustering keys.
    """
    out = clustered(df, [*partition_by, *cluster_by])
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def clustered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows range-partitioned and sorted on ``keys``, for derived tables.

    Each task holds a contiguous key range, so files carry tight min/max
    statistics and each output partition is written by few tasks.  The range
    bounds come from a sample of the input; use it where that input follows a
    shuffle, so the sample rereads only the last stage.
    """
    if not keys:
        return df
    return df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)


def balanced(df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> DataFrame:
    """Rows grouped by their output partition for a partitioned write, without a sampling pass.

    The rebalance hint hash-partitions on the partition columns, and adaptive
    execution splits a partition value too large for one task and merges small
    ones, so each task writes into few partition folders and a busy day still
    spreads over several tasks.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Append rows to the table at ``path``, grouped by partition and sorted on ``sort_by`` within it."""
    writer = balanced(df, partition_by, sort_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` whole from a raw scan, grouped by partition without sampling."""
    balanced(df, partition_by, sort_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace, each as a whole, the partitions of the table at ``path`` that ``df`` has rows of; others stay untouched."""
    balanced(df, partition_by, sort_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def rewrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Like :func:`replace_partitions`, for rows that are read from the same table.

    A job cannot overwrite the files it reads, so the rows go to a staging folder first.
    """
    spark, staging = df.sparkSession, f"{path.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    balanced(df, partition_by, sort_by).write.partitionBy(*partition_by).parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging).select(*df.columns)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    remove_own_folder(spark, staging)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    if has_data(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def upsert_partitions(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    columns: Sequence[str],
    newest_by: str | None = None,
) -> None:
    """Replace-or-insert ``updates`` into the Parquet table at ``target`` by ``keys``.

    Target rows whose key has an update are replaced by the update; all other
    rows stay; nothing is deleted.  Only partitions that receive updates are
    rewritten.  With ``newest_by``, an update that is older in this column than
    the row it would replace is left out, so updates may arrive in any order.
    The updates are computed once; more than one for a key is a ``ValueError``,
    and the table stays as it was.
    """
    order = [k for k in keys if k != partition_col]
    exists, staging = has_data(spark, target), f"{target.rstrip('/')}/_updates_{uuid.uuid4().hex}"
    updates = updates.select(*columns)
    try:
        updates.write.parquet(staging)
        staged = spark.read.schema(updates.schema).parquet(staging)
        if not staged.groupBy(*keys).count().filter("count > 1").isEmpty():
            raise ValueError(f"several updates share one key of {', '.join(keys)}")
        if not exists:
            append(staged, target, [partition_col], order)
            return
        current = spark.read.schema(updates.schema).parquet(target).select(*columns)
        in_touched = current.join(staged.select(partition_col).distinct(), partition_col, "left_semi")
        if newest_by:
            known = in_touched.groupBy(*keys).agg(F.max(newest_by).alias("_known"))
            older = F.coalesce(F.col(newest_by) < F.col("_known"), F.col("_known").isNotNull())
            staged = staged.join(known, list(keys), "left").filter(~older).select(*columns)
        kept = in_touched.join(staged.select(*keys), list(keys), "left_anti")
        rewrite_partitions(kept.select(*columns).unionByName(staged), target, [partition_col], order)
    finally:
        remove_own_folder(spark, staging)


def write_outbox(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write outbound rows (cell updates, event payloads) for a separate sender."""
    df.write.mode(mode).parquet(path)

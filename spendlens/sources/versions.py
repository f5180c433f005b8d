"""Tables replaced as a whole, one folder per version.

A new version becomes current when its write has succeeded.  Until then, and for good if it
fails, readers get the version before.  Old versions stay until whoever owns the folder
removes them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` as the new version of the table at ``path``."""
    now = _dt.datetime.now(_dt.timezone.utc)
    df.write.parquet(f"{path}/version={now:%Y%m%dT%H%M%S%f}")


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None if it has none."""
    complete = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = complete.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(complete)
    versions = [status.getPath().getParent().toString() for status in found or ()]
    return spark.read.parquet(max(versions)) if versions else None

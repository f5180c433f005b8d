"""Structured Streaming versions of the incremental loads.

Each stream reads Parquet files as they land, applies the same transforms as
the batch job and keeps its progress in a checkpoint folder, so a stopped
and restarted query neither loses nor repeats input.  Scheduled runs use
``availableNow``: process what has landed, then stop.  None of the streams
holds keyed state, so none needs a watermark; late files are simply new input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlens.plans.attribution import parsed_events
from spendlens.plans.crm import measurement_payloads
from spendlens.plans.listings import REQUIRED_COLUMNS, check_required, location_metrics
from spendlens.plans.rollups import EVENT_PARTITION
from spendlens.sources import sinks
from spendlens.sources.tables import LOCATION_DAILY_COLUMNS, SCHEMAS


def _source(spark: SparkSession, name: str, folder: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def start_payload_stream(
    spark: SparkSession,
    landing: str,
    outbox: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Forward CRM webhooks landing in ``landing`` as measurement payload rows.

    Stateless and append-only: every delivery is forwarded once, repeats
    included.  The file sink commits each batch with the checkpoint, which
    makes the outbox exactly-once across restarts.
    """
    stream = measurement_payloads(_source(spark, "crm_webhooks", landing, max_files_per_batch))
    return (
        stream.writeStream.format("parquet")
        .option("path", outbox)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_event_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load event shard files into a date-partitioned event table as they land.

    The target is the stream's own table: the file sink's commit log decides
    which files belong to it, so batch loads must write elsewhere.
    """
    stream = parsed_events(_source(spark, "web_events", landing, max_files_per_batch))
    return (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(EVENT_PARTITION)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_location_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    locations: DataFrame,
    load_time: _dt.datetime,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Turn each batch of arriving performance responses into daily rows and merge them.

    ``foreachBatch`` runs the batch plan and the partition upsert; the merge is
    idempotent, so a batch replayed after a failure writes the same rows.
    The target keeps each row's ``fetched_at``, so the latest fetch wins in whatever
    order files land; rows without one give way to any fetch.  Responses of a
    location that were fetched at the same moment belong in one file.
    """
    columns = [*LOCATION_DAILY_COLUMNS, "fetched_at"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = check_required(location_metrics(locations, batch, load_time, with_fetch_time=True), REQUIRED_COLUMNS)
        sinks.upsert_partitions(batch.sparkSession, target, rows, ["location_id", "date"], "date", columns, "fetched_at")

    return (
        _source(spark, "listing_responses", landing, max_files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

"""Data checks: source values no mapping row claims, and how fresh and complete each input is."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import columns as C


def unmapped_sources(
    web_events: DataFrame, insights: DataFrame, location_daily: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Properties, spend keys and listing locations that no mapping row claims.

    ``source_rows`` counts the input rows carrying each value.  The three
    checks are anti-joins against small distinct sets of the mapping.
    """

    def unclaimed(kind: str, values: DataFrame, claimed_col: str) -> DataFrame:
        claimed = mapping.select(F.col(claimed_col).alias("source_id")).filter(F.col("source_id").isNotNull()).distinct()
        counted = values.filter(F.col("source_id").isNotNull()).groupBy("source_id").agg(
            F.count(F.lit(1)).alias("source_rows")
        )
        return counted.join(claimed, "source_id", "left_anti").select(
            F.lit(kind).alias("kind"), "source_id", "source_rows"
        )

    props = web_events.select(C.property_id("dataset_name").alias("source_id"))
    keys = insights.select(C.key_clean("campaign_name").alias("source_id"))
    locs = location_daily.select(F.col("location_id").alias("source_id"))
    return (
        unclaimed("property", props, "ga4_property_id")
        .unionByName(unclaimed("meta_key", keys, "cg_id"))
        .unionByName(unclaimed("location", locs, "gmb_location_id"))
    )


# Per input table: the column holding the day each row's data belongs to (and
# its format, if text), and the column recording when the row arrived (None
# where the table records no arrival time).
FRESHNESS_SOURCES: dict[str, tuple[str, str | None, str | None]] = {
    "ad_insights": ("date_start", None, "extracted_at"),
    "google_ad_stats": ("segments_date", None, None),
    "web_events": ("event_date", "yyyyMMdd", "landed_at"),
    "event_reports": ("startDate", None, None),
    "board_snapshots": ("extracted_at", None, "extracted_at"),
    "listing_responses": ("fetched_at", None, "fetched_at"),
    "location_daily": ("date", None, "load_timestamp"),
    "crm_webhooks": ("received_at", None, "received_at"),
}


def source_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per input table: rows, first and last data day, missing days, last arrival.

    ``missing_days`` counts the days between the first and last data day that
    hold no row.  Each table is one global aggregate, partially aggregated in
    every task; the distinct days are at most one per calendar day.
    """
    parts = []
    for name, (day_col, day_format, arrival) in FRESHNESS_SOURCES.items():
        if name not in tables:
            continue
        day = F.try_to_date(F.col(day_col), day_format) if day_format else F.to_date(F.col(day_col))
        arrived = F.col(arrival) if arrival else F.lit(None).cast("timestamp")
        agg = tables[name].select(day.alias("_day"), arrived.alias("_arrival")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("_day").alias("first_day"),
            F.max("_day").alias("last_day"),
            F.count_distinct("_day").alias("days_with_data"),
            F.max("_arrival").alias("last_arrival"),
        )
        parts.append(agg.select(F.lit(name).alias("source"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    span = F.datediff(F.col("last_day"), F.col("first_day")) + 1
    return out.select(
        "source",
        "rows",
        "first_day",
        "last_day",
        "days_with_data",
        F.coalesce(span - F.col("days_with_data"), F.lit(0)).cast("long").alias("missing_days"),
        "last_arrival",
    )

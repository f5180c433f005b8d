"""Web-event reports: shard inventory, wide daily counts and report-row rollups.

Exported events arrive as one shard per property and day.  These plans count
tracked events per property and day, roll pre-counted report rows up to
client and agency level, and place event counts beside ad totals per client
and day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import count_events

TRACKED = [*config.GTM_EVENTS, *config.GHL_EVENTS]


def property_daily_event_counts(events: DataFrame) -> DataFrame:
    """One row per property and event day: one count per tracked name and a total.

    ``events`` are parsed web events; rows whose date does not parse are dropped.
    """
    return (
        events.filter(F.col("event_date_as_date").isNotNull())
        .groupBy("property_id", F.col("event_date_as_date").alias("event_date"))
        .agg(*count_events(TRACKED), F.count(F.lit(1)).alias("total_events"))
    )


def shard_inventory(web_events: DataFrame) -> DataFrame:
    """One row per exported shard (dataset and daily table) with its extent."""
    return (
        web_events.groupBy("dataset_name", "table_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min(C.parse_yyyymmdd("event_date")).alias("first_event_date"),
            F.max(C.parse_yyyymmdd("event_date")).alias("last_event_date"),
        )
        .select(
            "dataset_name",
            "table_name",
            C.property_id("dataset_name").alias("property_id"),
            shard_date(F.col("table_name")).alias("shard_date"),
            "rows",
            "first_landed_at",
            "last_landed_at",
            "first_event_date",
            "last_event_date",
        )
    )


def shard_date(table_name):
    """The day of a shard table named ``events_<yyyyMMdd>``."""
    return C.parse_yyyymmdd(F.regexp_extract(table_name, r"(\d{8})$", 1))


def late_shards(web_events: DataFrame) -> DataFrame:
    """Shards whose first rows landed after the day their daily load would run."""
    inv = web_events.groupBy("dataset_name", "table_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    day = shard_date(F.col("table_name"))
    due = F.date_add(day, 1)
    return (
        inv.select(
            C.property_id("dataset_name").alias("property_id"),
            day.alias("shard_date"),
            "landed_at",
            F.datediff(F.to_date("landed_at"), due).cast("int").alias("days_late"),
            "rows",
        )
        .filter(F.col("days_late") > 0)
    )


def event_report_rollup(reports: DataFrame, today: _dt.date, months_back: int = 3) -> DataFrame:
    """Trailing months of pre-counted report rows per property, stream, client and event.

    Agency rows sum the client rows per event and day and average their means.
    """
    start = F.add_months(F.lit(today), -months_back)
    rows = reports.filter((F.col("startDate") >= start) & (F.col("startDate") <= F.lit(today)))
    client = rows.groupBy(
        "property_id",
        F.col("streamName").alias("stream_name"),
        C.key_token(F.col("streamName")).alias("cgid"),
        F.col("eventName").alias("event_name"),
        F.col("startDate").alias("event_date"),
    ).agg(
        F.sum("eventCount").alias("total_event_count"),
        F.sum("sessions").alias("total_sessions"),
        F.sum("totalUsers").alias("total_users"),
        F.sum("activeUsers").alias("total_active_users"),
        F.avg("eventCountPerUser").alias("avg_event_count_per_user"),
    )
    agency = client.groupBy("event_name", "event_date").agg(
        F.lit(None).cast("string").alias("property_id"),
        F.lit(None).cast("string").alias("stream_name"),
        F.lit(None).cast("string").alias("cgid"),
        F.sum("total_event_count").alias("total_event_count"),
        F.sum("total_sessions").alias("total_sessions"),
        F.sum("total_users").alias("total_users"),
        F.sum("total_active_users").alias("total_active_users"),
        F.avg("avg_event_count_per_user").alias("avg_event_count_per_user"),
    )
    both = client.withColumn("level", F.lit("Client")).unionByName(agency.withColumn("level", F.lit("Agency")))
    return both.select(
        "property_id",
        "stream_name",
        "cgid",
        "event_name",
        C.month_start("event_date").alias("report_month"),
        "event_date",
        "total_event_count",
        "total_sessions",
        "total_users",
        "total_active_users",
        "avg_event_count_per_user",
        "level",
    )


def client_daily_summary(rollup: DataFrame, overview: DataFrame, key_style: str = "numeric") -> DataFrame:
    """Per client and day: report-based leads and appointments beside ad totals.

    ``rollup`` is :func:`event_report_rollup`, ``overview`` the ads overview.
    Every client-day found in either input gets a row.  Leads are the report
    lead events; sessions and users cover those events only.  Missing
    measures stay NULL; the stream name falls back to ``Not fetched``.  With
    ``key_style="numeric"`` stream keys (``CG026``) are read as the ads
    overview's zero-stripped keys (``CG26``) so that both sides meet;
    ``"as_is"`` compares the keys unchanged.
    """
    cl = rollup.filter((F.col("level") == "Client") & F.col("cgid").isNotNull())
    if key_style == "numeric":
        cl = cl.withColumn("cgid", F.coalesce(C.key_numeric(C.key_clean("cgid")), F.col("cgid")))
    ads = overview.filter((F.col("level") == "Client") & F.col("client_key").isNotNull())
    leads = (
        cl.filter(F.col("event_name").isin(*config.REPORT_LEADS))
        .groupBy("cgid", F.col("event_date").alias("report_date"))
        .agg(
            F.sum("total_event_count").alias("total_leads"),
            F.sum("total_sessions").alias("total_sessions"),
            F.sum("total_users").alias("total_users"),
            F.sum("total_active_users").alias("total_active_users"),
            F.avg("avg_event_count_per_user").alias("avg_event_count_per_user"),
        )
    )
    appts = (
        cl.filter(F.col("event_name").isin("subscribe_appt_request_gtm", "subscribe_appt_booked_ghl"))
        .groupBy("cgid", F.col("event_date").alias("report_date"))
        .agg(
            F.sum(F.when(F.col("event_name") == "subscribe_appt_request_gtm", F.col("total_event_count")).otherwise(0)).alias(
                "appt_request_gtm_count"
            ),
            F.sum(F.when(F.col("event_name") == "subscribe_appt_booked_ghl", F.col("total_event_count")).otherwise(0)).alias(
                "appt_booked_ghl_count"
            ),
        )
    )
    ad_days = ads.groupBy(F.col("client_key").alias("cgid"), "report_date").agg(
        F.max("account_name").alias("account_name"),
        F.sum("total_spend").alias("total_spend"),
        F.sum("total_impressions").alias("total_impressions"),
        F.sum("total_clicks").alias("total_clicks"),
        F.avg("avg_cpc").alias("avg_cpc"),
        F.avg("avg_cpm").alias("avg_cpm"),
        F.avg("avg_ctr").alias("avg_ctr"),
        F.sum("total_reach").alias("total_reach"),
        F.sum("total_unique_clicks").alias("total_unique_clicks"),
    )
    streams = cl.groupBy("cgid").agg(F.max("stream_name").alias("_stream"), F.max("property_id").alias("property_id"))
    accounts = ads.filter(F.col("account_name").isNotNull()).groupBy(F.col("client_key").alias("cgid")).agg(
        F.max("account_name").alias("_account")
    )
    spine = (
        cl.select("cgid", F.col("event_date").alias("report_date"))
        .unionByName(ads.select(F.col("client_key").alias("cgid"), "report_date"))
        .distinct()
    )
    joined = (
        spine.join(leads, ["cgid", "report_date"], "left")
        .join(appts, ["cgid", "report_date"], "left")
        .join(ad_days, ["cgid", "report_date"], "left")
        .join(streams, "cgid", "left")
        .join(accounts, "cgid", "left")
    )
    has_fact = (
        F.col("total_leads").isNotNull() | F.col("appt_booked_ghl_count").isNotNull() | F.col("total_spend").isNotNull()
    )
    return joined.select(
        "property_id",
        F.coalesce(F.col("_stream"), F.lit("Not fetched")).alias("stream_name"),
        F.coalesce(F.col("account_name"), F.col("_account")).alias("account_name"),
        "cgid",
        F.when(has_fact, C.month_start("report_date")).alias("report_month"),
        "report_date",
        "total_leads",
        "appt_request_gtm_count",
        "appt_booked_ghl_count",
        "total_sessions",
        "total_users",
        "total_active_users",
        "avg_event_count_per_user",
        "total_spend",
        "total_impressions",
        "total_clicks",
        "avg_cpc",
        "avg_cpm",
        "avg_ctr",
        "total_reach",
        "total_unique_clicks",
    )


def client_daily_events(events: DataFrame, insights: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per client and event day: 43 tracked counts, raw ad totals and mean source rates.

    Each client uses its greatest mapped property id; only days with events
    appear.  Ad totals use the raw campaign key and every extraction; a NULL
    source rate counts as 0 in the means.  ``debug_row_count`` is the number of
    rows of the client.
    """
    props = (
        mapping.filter(F.col("cg_id").isNotNull())
        .groupBy("cg_id")
        .agg(F.max("ga4_property_id").alias("property_id"))
        .filter(F.col("property_id").isNotNull())
    )
    counts = (
        events.filter(F.col("event_date_as_date").isNotNull())
        .groupBy("property_id", F.col("event_date_as_date").alias("report_date"))
        .agg(*count_events(TRACKED), F.count(F.lit(1)).alias("total_events"))
        .join(props, "property_id", "inner")
    )
    ads = (
        insights.withColumn("cg_id", C.key_raw("campaign_name"))
        .filter(F.col("cg_id").isNotNull())
        .groupBy("cg_id", F.col("date_start").alias("report_date"))
        .agg(
            F.sum(C.money("spend")).cast("double").alias("total_spend"),
            F.sum("impressions").alias("total_impressions"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("reach").alias("total_reach"),
            F.sum("unique_clicks").alias("total_unique_clicks"),
            F.avg(F.coalesce(F.col("cpc"), F.lit(0.0))).alias("avg_cpc"),
            F.avg(F.coalesce(F.col("cpm"), F.lit(0.0))).alias("avg_cpm"),
            F.avg(F.coalesce(F.col("ctr"), F.lit(0.0))).alias("avg_ctr"),
        )
    )
    joined = counts.join(ads, ["cg_id", "report_date"], "left")
    zero_cols = ["total_spend", "total_impressions", "total_clicks", "total_reach", "total_unique_clicks",
                 "avg_cpc", "avg_cpm", "avg_ctr"]
    return joined.select(
        "cg_id",
        "property_id",
        C.month_start("report_date").alias("report_month"),
        "report_date",
        *TRACKED,
        "total_events",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in zero_cols],
        F.count(F.lit(1)).over(Window.partitionBy("cg_id")).alias("debug_row_count"),
    )

"""CRM webhooks: measurement payloads for the analytics collector, delivery counts and outcomes per ad.

Each CRM workflow delivery becomes one outbound payload row.  Bodies are built
with ``to_json`` over a struct, which omits NULL fields, so an absent
parameter is left out while an empty one is sent as ``""``.  The collector's
API secret is never part of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import latest
from spendlens.plans.meta_ads import AD_IDS

# Payload parameter name for each webhook column; five lose their ``utm_`` prefix.
PAYLOAD_PARAMS: tuple[tuple[str, str], ...] = (
    ("source", "utm_source"),
    ("medium", "utm_medium"),
    ("campaign", "utm_campaign"),
    ("term", "utm_term"),
    ("content", "utm_content"),
    ("campaign_id", "campaign_id"),
    ("appointment_id", "appointment_id"),
    ("page_location", "page_location"),
    ("page_referrer", "page_referrer"),
    ("fbclid", "fbclid"),
    ("session_source", "session_source"),
    ("ad_id", "ad_id"),
    ("ad_group_id", "ad_group_id"),
)

PAYLOAD_COLUMNS = ("measurement_id", "event_name", "client_id", "body", "received_at")


def measurement_payloads(webhooks: DataFrame) -> DataFrame:
    """One payload row per delivery, repeats kept."""
    client_id = C.analytics_client_id("ga_client_id")
    params = F.struct(
        *[F.col(src).alias(name) for name, src in PAYLOAD_PARAMS],
        F.lit(config.ENGAGEMENT_TIME_MSEC).alias("engagement_time_msec"),
    )
    body = F.to_json(
        F.struct(
            client_id.alias("client_id"),
            F.array(F.struct(F.col("event_name").alias("name"), params.alias("params"))).alias("events"),
        ),
        {"ignoreNullFields": "true"},
    )
    return webhooks.select(
        "measurement_id", "event_name", client_id.alias("client_id"), body.alias("body"), "received_at"
    )


def crm_event_counts(webhooks: DataFrame) -> DataFrame:
    """Daily deliveries per stream and event, with and without exact repeats."""
    all_cols = [F.col(c) for c in webhooks.columns]
    has_client = F.col("ga_client_id").isNotNull() & (F.col("ga_client_id") != "")
    return webhooks.groupBy(
        "measurement_id", F.to_date("received_at").alias("received_date"), "event_name"
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*all_cols)).alias("distinct_deliveries"),
        F.count_if(has_client).alias("with_client_id"),
    )


def crm_ad_outcomes(webhooks: DataFrame, insights: DataFrame) -> DataFrame:
    """Spend, leads and appointments per Meta ad, matched by the ad id that the CRM recorded.

    A webhook delivered again (equal in every column) counts once, and of each ad-day's
    extractions the latest does.  Outcomes and spend without an ad id share one row with
    a NULL id, so the totals equal those of the inputs.  Both sides are summed per ad
    before they meet, so that row is no hot spot.
    """
    name = F.col("event_name")
    ad_id = F.when(F.col("ad_id") != "", F.col("ad_id")).alias("ad_id")
    appointments = list(config.APPOINTMENT_EVENTS.values())
    outcomes = (
        webhooks.distinct()
        .groupBy(ad_id)
        .agg(
            F.count_if(name.startswith("subscribe_") & ~name.isin(*appointments)).alias("leads"),
            *[F.count_if(name == event).alias(outcome) for outcome, event in config.APPOINTMENT_EVENTS.items()],
        )
    )
    spend = (
        latest(insights, [*AD_IDS, "date_start"], [F.col("extracted_at").desc(), F.col("spend").desc_nulls_last()])
        .groupBy(ad_id)
        .agg(F.sum(C.money("spend")).alias("_spend"), F.max("campaign_id").alias("campaign_id"))
    )
    counts = ["leads", *config.APPOINTMENT_EVENTS]
    both = outcomes.unionByName(spend, allowMissingColumns=True).groupBy("ad_id")
    ads = both.agg(
        F.max("campaign_id").alias("campaign_id"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("double").alias("spend"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
    )
    return ads.select(
        "ad_id",
        "campaign_id",
        "spend",
        *counts,
        F.coalesce(C.safe_divide(F.col("spend"), F.col("leads")), F.lit(0.0)).alias("cost_per_lead"),
        F.coalesce(C.safe_divide(F.col("spend"), F.col("shown")), F.lit(0.0)).alias("cost_per_show"),
    )

"""Checks between spend and what it bought: charged against reported, per lead source, and untracked days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import latest
from spendlens.plans.google_ads import attributed_stats
from spendlens.plans.meta_ads import AD_IDS, latest_campaign_spend

#: Leads that a campaign's spend is divided among, by ad channel.
LEAD_EVENTS: dict[str, tuple[str, ...]] = {
    "meta": ("subscribe_survey_meta_ghl", "subscribe_form_meta_ghl"),
    "google": ("subscribe_survey_google_ghl", "subscribe_form_google_ghl"),
}


def _cents(micros: Column) -> Column:
    """Whole micros as an amount rounded to cents."""
    return F.round(micros.cast("decimal(28,6)") / 1_000_000, 2).cast("decimal(20,2)")


def _micros(amount: str) -> Column:
    """A currency amount as whole micros."""
    return F.round(F.coalesce(F.col(amount), F.lit(0)).cast("decimal(22,8)") * 1_000_000, 0).cast("long")


def spend_reconciliation(
    insights: DataFrame,
    google_stats: DataFrame,
    mapping: DataFrame,
    meta_daily: DataFrame,
    google_daily: DataFrame,
    since: _dt.date,
) -> DataFrame:
    """Per ad channel and month, why reported spend differs from what was charged.

    Charged is each Meta ad-day's latest extraction and each distinct Google row.
    Unclaimed spend belongs to no client; excluded spend has a client but no impressions.
    What remains, ``repeated_spend``, is what the reports count again: restatements,
    repeated rows, several names of one client and shared accounts.
    """
    spend = _micros("spend")
    charged = latest(
        insights.filter(F.col("date_start") >= F.lit(since)),
        [*AD_IDS, "date_start"],
        [F.col("extracted_at").desc(), *[F.col(c).desc_nulls_last() for c in ("spend", "impressions", "campaign_name")]],
    )
    has_key = C.key_clean("campaign_name").isNotNull()
    seen = F.coalesce(F.col("impressions"), F.lit(0)) > 0
    meta = charged.groupBy(C.month_start("date_start").alias("report_month")).agg(
        F.sum(spend).alias("charged"),
        F.sum(F.when(~has_key, spend).otherwise(0)).alias("unclaimed"),
        F.sum(F.when(has_key & ~seen, spend).otherwise(0)).alias("excluded"),
    )
    distinct = google_stats.distinct()
    cost = F.coalesce(F.col("metrics_cost_micros"), F.lit(0))
    google_month = C.month_start("segments_date").alias("report_month")
    # Rows of several clients appear once each here, so only the unclaimed ones are summed.
    unclaimed = attributed_stats(distinct, mapping, "left").filter(F.col("cg_id").isNull())
    google = (
        distinct.groupBy(google_month)
        .agg(F.sum(cost).alias("charged"))
        .join(unclaimed.groupBy(google_month).agg(F.sum(cost).alias("unclaimed")), "report_month", "left")
        .withColumn("excluded", F.lit(0))
    )
    reported = (
        meta_daily.groupBy("report_month")
        .agg(F.sum(_micros("total_spend")).alias("reported"))
        .withColumn("channel", F.lit("meta"))
        .unionByName(
            google_daily.groupBy("report_month")
            .agg(F.sum(_micros("google_ads_actual_spend")).alias("reported"))
            .withColumn("channel", F.lit("google"))
        )
    )
    both = meta.withColumn("channel", F.lit("meta")).unionByName(google.withColumn("channel", F.lit("google")))
    amounts = ("charged", "unclaimed", "excluded", "reported")
    months = both.join(reported, ["channel", "report_month"], "left").select(
        "channel", "report_month", *[_cents(F.coalesce(F.col(a), F.lit(0))).alias(a) for a in amounts]
    )
    repeated = F.col("reported") - F.col("charged") + F.col("unclaimed") + F.col("excluded")
    return months.select(
        "channel",
        "report_month",
        F.col("charged").cast("double").alias("charged_spend"),
        F.col("unclaimed").cast("double").alias("unclaimed_spend"),
        F.col("excluded").cast("double").alias("excluded_spend"),
        repeated.cast("double").alias("repeated_spend"),
        F.col("reported").cast("double").alias("reported_spend"),
    )


def _campaign(name: Column) -> Column:
    return F.lower(C.utrim(F.coalesce(name, F.lit("")))).alias("campaign_name")


def lead_source_costs(
    events: DataFrame, insights: DataFrame, google_stats: DataFrame, mapping: DataFrame, current: DataFrame, since: _dt.date
) -> DataFrame:
    """Each campaign's daily spend, divided among the traffic sources of its leads to the exact micro.

    A source gets its share of the leads, rounded down; the micros left over go one each to
    the largest remainders (ties: the smallest source), so costs add up to the spend.
    A campaign without leads keeps its spend in one row without a source; leads without
    spend cost nothing.  ``events`` are parsed web events, counted per property first.
    """
    campaign = ["channel", "cgid", "report_date", "campaign_name"]
    meta = latest_campaign_spend(insights, since).select(
        F.lit("meta").alias("channel"),
        "cgid",
        F.col("date_spend").alias("report_date"),
        _campaign(F.col("campaign_name")),
        _micros("spend").alias("micros"),
    )
    google = attributed_stats(google_stats, mapping).select(
        F.lit("google").alias("channel"),
        F.col("cg_id").alias("cgid"),
        F.col("segments_date").alias("report_date"),
        _campaign(F.col("campaign_name")),
        F.col("metrics_cost_micros").alias("micros"),
    )
    spend = meta.unionByName(google).groupBy(*campaign).agg(F.sum("micros").alias("micros"))

    source = F.col("collected_traffic_source")
    channel = F.when(F.col("event_name").isin(*LEAD_EVENTS["meta"]), "meta").otherwise("google")
    wanted = [name for names in LEAD_EVENTS.values() for name in names]
    counted = (
        events.filter(F.col("event_name").isin(*wanted) & F.col("event_date_as_date").isNotNull())
        .groupBy(
            "property_id",
            channel.alias("channel"),
            F.col("event_date_as_date").alias("report_date"),
            _campaign(source["manual_campaign_name"]),
            F.coalesce(source["manual_source"], F.lit(config.NO_SOURCE)).alias("source"),
        )
        .agg(F.count(F.lit(1)).alias("leads"))
    )
    clients = current.select(F.col("ga4_property_id").alias("property_id"), F.col("cg_id").alias("cgid"))
    leads = counted.join(clients, "property_id").select(*campaign, "source", "leads")

    whole = Window.partitionBy(*campaign)
    exact = F.col("micros").cast("decimal(19,0)") * F.col("leads").cast("decimal(19,0)")
    shares = (
        spend.join(leads, campaign, "full")
        .fillna(0, ["micros", "leads"])
        .withColumn("total", F.greatest(F.sum("leads").over(whole), F.lit(1)))
        .withColumn("exact", F.when(F.col("leads") > 0, exact).otherwise(F.col("micros") * F.col("total")))
        .withColumn("remainder", F.col("exact") % F.col("total"))
        .withColumn("share", ((F.col("exact") - F.col("remainder")) / F.col("total")).cast("long"))
        .withColumn("left_over", F.col("micros") - F.sum("share").over(whole))
    )
    place = F.row_number().over(whole.orderBy(F.col("remainder").desc(), F.col("source")))
    cost = F.col("share") + (place <= F.col("left_over")).cast("long")
    return shares.select(*campaign, "source", "leads", cost.alias("cost_micros"))


def tracking_outages(
    events: DataFrame, insights: DataFrame, google_daily: DataFrame, current: DataFrame, since: _dt.date
) -> DataFrame:
    """Runs of days on which a client's ads ran but its web property recorded no event at all.

    A run reaches from one day with events to the next, within the client's first and last
    day of spend; days without spend do not break it, and runs without spend are left out.
    ``resumed_on`` is the property's next day with events, NULL if there is none.  ``events``
    are parsed web events; they shrink to distinct days before anything is joined.
    """
    clients = current.filter(F.col("ga4_property_id") != "").select(
        F.col("cg_id").alias("cgid"), F.col("ga4_property_id").alias("property_id")
    )
    meta = latest_campaign_spend(insights, since).select("cgid", "date_spend", _micros("spend").alias("micros"))
    google = google_daily.select(F.col("cg_id").alias("cgid"), "date_spend", _micros("google_ads_actual_spend").alias("micros"))
    spend = meta.unionByName(google).groupBy("cgid", F.col("date_spend").alias("day")).agg(F.sum("micros").alias("micros"))
    spend = spend.filter(F.col("micros") > 0).join(clients, "cgid").withColumn("tracked", F.lit(False))
    tracked = (
        events.select("property_id", F.col("event_date_as_date").alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
        .join(clients, "property_id")
        .withColumns({"micros": F.lit(0).cast("long"), "tracked": F.lit(True)})
    )
    days = spend.unionByName(tracked).groupBy("cgid", "property_id", "day").agg(
        F.sum("micros").alias("micros"), F.max("tracked").alias("tracked")
    )
    client = Window.partitionBy("cgid")
    in_order = client.orderBy("day")
    event_day, spend_day = F.when(F.col("tracked"), F.col("day")), F.when(F.col("micros") > 0, F.col("day"))
    silent = days.select(
        "*",
        F.min(spend_day).over(client).alias("first_spend"),
        F.max(spend_day).over(client).alias("last_spend"),
        F.max(event_day).over(in_order).alias("before"),
        F.min(event_day).over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("resumed_on"),
    ).filter(~F.col("tracked"))
    runs = silent.groupBy("cgid", "property_id", "before", "resumed_on", "first_spend", "last_spend").agg(
        F.count(F.lit(1)).alias("spend_days"), (F.sum("micros") / 1e6).alias("spend")
    )
    first = F.greatest(F.date_add("before", 1), F.col("first_spend"))
    last = F.least(F.date_sub("resumed_on", 1), F.col("last_spend"))
    return runs.withColumns({"first_date": first, "last_date": last}).select(
        "cgid",
        "property_id",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("long").alias("silent_days"),
        "spend_days",
        "spend",
        "resumed_on",
    )

"""Monthly client scorecard: both ad channels, leads, appointments and listing activity.

Each fact is summed per month and its own id first (client key, ads account, property or
location).  Those small tables then meet the mapping rows valid in the same month, so a
property that moves to another client counts for each client in its own months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import latest
from spendlens.plans.meta_ads import all_keyed_insights, latest_versions

BUDGETS = ("monthly_ad_budget", "fb_monthly_ad_budget", "google_monthly_ad_budget")

EVENT_TOTALS: dict[str, tuple[str, ...]] = {
    "meta_leads": config.KPI_LEADS,
    "google_leads": ("subscribe_survey_google_ghl", "subscribe_form_google_ghl"),
    "booked": (config.APPOINTMENT_EVENTS["booked"],),
    "shown": (config.APPOINTMENT_EVENTS["shown"],),
}

LISTING_TOTALS: dict[str, str] = {
    "call_clicks": "CALL_CLICKS",
    "website_clicks": "WEBSITE_CLICKS",
    "direction_requests": "BUSINESS_DIRECTION_REQUESTS",
}


def _key(name: str) -> Column:
    return C.key_numeric(C.key_clean(name))


def _google_spend(stats: DataFrame, clients: DataFrame) -> DataFrame:
    """Cost per client and month; on an account of several clients, only named or unnamed campaigns of each."""
    account = F.replace(F.col("google_ad_id"), F.lit("-"), F.lit(""))
    accounts = clients.select("cgid", "report_month", account.alias("account"))
    owners = accounts.groupBy("report_month", "account").agg(F.count(F.lit(1)).alias("owners"))
    costs = stats.groupBy(
        F.col("customer_id").cast("string").alias("account"),
        C.month_start("segments_date").alias("report_month"),
        _key("campaign_name").alias("campaign_key"),
        (F.coalesce("campaign_name", F.lit("")) == "").alias("unnamed"),
    ).agg(F.sum("metrics_cost_micros").alias("micros"))
    claimed = (F.col("owners") == 1) | F.col("unnamed") | (F.col("campaign_key") == F.col("cgid"))
    return (
        accounts.join(owners, ["report_month", "account"])
        .join(costs, ["report_month", "account"])
        .filter(claimed)
        .groupBy("cgid", "report_month")
        .agg((F.sum("micros") / 1e6).alias("google_spend"))
    )


def client_scorecard_monthly(
    mapping: DataFrame, insights: DataFrame, google_stats: DataFrame, events: DataFrame, location_daily: DataFrame
) -> DataFrame:
    """One row per client key and report month of ``mapping``; ``events`` are parsed web events.

    Keys compare without case, outer white space and leading zeros.  Of several board items
    with one key the latest extraction gives the name, budgets and ids.  An ad-day's latest
    extraction counts, and totals without data are 0.
    """
    clients = latest(
        mapping.select(
            _key("cg_id").alias("cgid"),
            F.col("report_month_date").alias("report_month"),
            *["id", "extracted_at", "client_name", *BUDGETS, "google_ad_id", "ga4_property_id", "gmb_location_id"],
        ).filter(F.col("cgid").isNotNull()),
        ["cgid", "report_month"],
        [F.col("extracted_at").desc(), F.col("id").asc()],
    )
    meta = (
        latest_versions(all_keyed_insights(insights))
        .groupBy(C.key_numeric("cgid").alias("cgid"), C.month_start("date_start").alias("report_month"))
        .agg(F.sum(C.money("spend")).cast("double").alias("meta_spend"))
    )
    wanted = sorted({name for names in EVENT_TOTALS.values() for name in names})
    counted = (
        events.filter(F.col("event_name").isin(*wanted))
        .groupBy(F.col("property_id").alias("ga4_property_id"), C.month_start("event_date_as_date").alias("report_month"))
        .agg(*[F.count_if(F.col("event_name").isin(*names)).alias(total) for total, names in EVENT_TOTALS.items()])
    )
    listed = location_daily.groupBy(
        F.col("location_id").alias("gmb_location_id"), C.month_start("date").alias("report_month")
    ).agg(*[F.sum(metric).alias(total) for total, metric in LISTING_TOTALS.items()])
    joined = (
        clients.join(meta, ["cgid", "report_month"], "left")
        .join(_google_spend(google_stats, clients), ["cgid", "report_month"], "left")
        .join(counted, ["ga4_property_id", "report_month"], "left")
        .join(listed, ["gmb_location_id", "report_month"], "left")
        .fillna(0, ["meta_spend", "google_spend", *EVENT_TOTALS, *LISTING_TOTALS])
    )
    cost_per = {
        f"{channel}_cpl": F.coalesce(C.safe_divide(F.col(f"{channel}_spend"), F.col(f"{channel}_leads")), F.lit(0.0))
        for channel in ("meta", "google")
    }
    return joined.withColumns(cost_per).select(
        "cgid",
        "report_month",
        "client_name",
        *BUDGETS,
        *["meta_spend", "google_spend", "meta_leads", "google_leads", "meta_cpl", "google_cpl", "booked", "shown"],
        *LISTING_TOTALS,
    )

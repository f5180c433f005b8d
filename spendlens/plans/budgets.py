"""Budget trackers: daily Meta and Google spend beside each client's monthly budgets.

Spend is daily and budgets are monthly, so trackers repeat a month's budget on
each of its spend days.  Client keys differ in case between sources; spend
and budgets meet on the lower-cased key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import latest

TRACKER_COLUMNS = (
    "cg_id",
    "client_name",
    "monday_updated_at",
    "monday_extracted_at",
    "report_month",
    "date_spend",
    "fb_monthly_ad_budget",
    "monthly_ad_budget",
    "google_monthly_ad_budget",
    "meta_actual_spend",
    "google_ads_actual_spend",
    "data_status",
    "debug_cgid_issue",
    "debug_date_spend_issue",
)

BUDGETS = ("fb_monthly_ad_budget", "monthly_ad_budget", "google_monthly_ad_budget")


def _blend(meta: DataFrame, google: DataFrame) -> DataFrame:
    """Full join of daily Meta and Google spend on lower key and day; Meta's spelling wins."""
    m = meta.alias("m")
    g = google.alias("g")
    cond = (F.lower(F.col("m.cgid")) == F.lower(F.col("g.cg_id"))) & (F.col("m.date_spend") == F.col("g.date_spend"))
    return m.join(g, cond, "full").select(
        F.coalesce(F.col("m.cgid"), F.col("g.cg_id")).alias("cg_id"),
        F.coalesce(F.col("m.date_spend"), F.col("g.date_spend")).alias("date_spend"),
        F.col("m.meta_client_name").alias("meta_client_name"),
        F.col("m.meta_actual_spend").alias("meta_actual_spend"),
        F.col("g.google_ads_actual_spend").alias("google_ads_actual_spend"),
    )


def _status(meta: F.Column, google: F.Column, has_spend: F.Column) -> F.Column:
    return (
        F.when((F.coalesce(meta, F.lit(0.0)) > 0) | (F.coalesce(google, F.lit(0.0)) > 0), F.lit("Data Present"))
        .when(has_spend, F.lit("Spend Data Missing"))
        .otherwise(F.lit("No Spend Data"))
    )


def budget_tracker_full(meta_daily: DataFrame, google_daily: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily spend of both channels beside the month's budgets, with data-status flags.

    Rows: every spend day, and every budget month without spend (dated its
    first day, flagged ``CGID Missing in Spend Data``).
    """
    meta = meta_daily.groupBy("cgid", "date_spend").agg(
        F.sum(C.money("total_spend")).cast("double").alias("meta_actual_spend"),
        F.max("client_name").alias("meta_client_name"),
    )
    spend = _blend(meta, google_daily.select("cg_id", "date_spend", "google_ads_actual_spend"))
    budgets = latest(
        mapping.filter(F.col("cg_id").isNotNull()),
        ["cg_id", "report_month_date"],
        [F.col("updated_at").desc_nulls_last(), F.col("extracted_at").desc(), F.col("id").asc()],
    ).select(
        F.col("cg_id").alias("b_cg_id"),
        F.col("report_month_date").alias("b_month"),
        F.col("client_name").alias("b_client_name"),
        F.col("updated_at").alias("monday_updated_at"),
        F.col("extracted_at").alias("monday_extracted_at"),
        *BUDGETS,
    )
    s = spend.withColumn("_month", C.month_start("date_spend")).withColumn("_spend_row", F.lit(True))
    cond = (F.lower(s["cg_id"]) == F.lower(budgets["b_cg_id"])) & (s["_month"] == budgets["b_month"])
    joined = s.join(budgets, cond, "full")
    has_spend = F.coalesce(F.col("_spend_row"), F.lit(False))
    meta_s = F.coalesce(F.col("meta_actual_spend"), F.lit(0.0))
    google_s = F.coalesce(F.col("google_ads_actual_spend"), F.lit(0.0))
    return joined.select(
        F.coalesce(F.col("cg_id"), F.col("b_cg_id")).alias("cg_id"),
        F.coalesce(F.col("b_client_name"), F.col("meta_client_name"), F.lit(config.UNKNOWN_CLIENT)).alias(
            "client_name"
        ),
        "monday_updated_at",
        "monday_extracted_at",
        F.coalesce(F.col("_month"), F.col("b_month")).alias("report_month"),
        F.coalesce(F.col("date_spend"), F.col("b_month")).alias("date_spend"),
        *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b) for b in BUDGETS],
        meta_s.alias("meta_actual_spend"),
        google_s.alias("google_ads_actual_spend"),
        _status(F.col("meta_actual_spend"), F.col("google_ads_actual_spend"), has_spend).alias("data_status"),
        F.when(~has_spend, F.lit("CGID Missing in Spend Data")).alias("debug_cgid_issue"),
        F.lit(None).cast("string").alias("debug_date_spend_issue"),
    )


def budget_pacing_monthly(tracker: DataFrame) -> DataFrame:
    """Monthly spend of both channels against the month's budget per client."""
    agg = tracker.groupBy("cg_id", "report_month").agg(
        F.max("monthly_ad_budget").alias("monthly_ad_budget"),
        F.max("fb_monthly_ad_budget").alias("fb_monthly_ad_budget"),
        F.max("google_monthly_ad_budget").alias("google_monthly_ad_budget"),
        F.sum(C.money("meta_actual_spend")).alias("_meta"),
        F.sum(F.col("google_ads_actual_spend")).alias("google_spend"),
        F.count_if((F.col("meta_actual_spend") > 0) | (F.col("google_ads_actual_spend") > 0)).alias("spend_days"),
    )
    meta = F.col("_meta").cast("double")
    total = meta + F.col("google_spend")
    return agg.select(
        "cg_id",
        "report_month",
        "monthly_ad_budget",
        "fb_monthly_ad_budget",
        "google_monthly_ad_budget",
        meta.alias("meta_spend"),
        "google_spend",
        total.alias("total_spend"),
        (C.safe_divide(total, F.col("monthly_ad_budget")) * 100.0).alias("budget_used_pct"),
        "spend_days",
    )


def budget_tracker(
    insights: DataFrame,
    google_daily: DataFrame,
    rollup: DataFrame,
    today: _dt.date,
    months_back: int = 3,
) -> DataFrame:
    """Monthly budgets beside daily raw Meta spend and Google spend.

    Meta spend is read straight from the extractions (every extraction counts,
    raw key) over the trailing months; Google spend has no date filter.  Each
    spend month gets a zero default budget so spend without a board record
    still shows; a real board row always wins over the default.  Budget months
    without any spend keep their month and have no spend day.
    """
    start = F.add_months(F.lit(today), -months_back)
    raw = C.key_raw("campaign_name")
    meta = (
        insights.filter((F.col("date_start") >= start) & (F.col("date_start") <= F.lit(today)))
        .withColumn("cgid", raw)
        .filter(F.col("cgid").isNotNull())
        .groupBy("cgid", F.col("date_start").alias("date_spend"))
        .agg(F.sum(C.money("spend")).cast("double").alias("meta_actual_spend"))
        .withColumn("meta_client_name", F.lit(None).cast("string"))
    )
    spend = _blend(meta, google_daily.select("cg_id", "date_spend", "google_ads_actual_spend")).withColumn(
        "_month", C.month_start("date_spend")
    )
    real = rollup.filter(F.col("cg_id").isNotNull()).select(
        "cg_id",
        F.to_date("report_month", "yyyy-MM").alias("_month"),
        "client_name",
        "updated_at",
        "extracted_at",
        "id",
        *BUDGETS,
        F.lit(1).alias("_real"),
    )
    defaults = spend.select("cg_id", "_month").distinct().select(
        "cg_id",
        "_month",
        F.lit(None).cast("string").alias("client_name"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("extracted_at"),
        F.lit(None).cast("string").alias("id"),
        *[F.lit(0).cast("long").alias(b) for b in BUDGETS],
        F.lit(0).alias("_real"),
    )
    budgets = latest(
        real.unionByName(defaults).withColumn("_key", F.lower("cg_id")),
        ["_key", "_month"],
        [
            F.col("_real").desc(),
            F.col("updated_at").desc_nulls_last(),
            F.col("extracted_at").desc_nulls_last(),
            F.col("id").asc_nulls_last(),
            F.col("cg_id").asc(),
        ],
    ).select(
        F.col("_key").alias("b_key"),
        F.col("cg_id").alias("b_cg_id"),
        F.col("_month").alias("b_month"),
        F.col("client_name").alias("b_client_name"),
        F.col("updated_at").alias("monday_updated_at"),
        F.col("extracted_at").alias("monday_extracted_at"),
        *BUDGETS,
    )
    s = spend.withColumn("_spend_row", F.lit(True))
    cond = (F.lower(s["cg_id"]) == budgets["b_key"]) & (s["_month"] == budgets["b_month"])
    joined = s.join(budgets, cond, "full")
    has_spend = F.coalesce(F.col("_spend_row"), F.lit(False))
    return joined.select(
        F.coalesce(F.col("cg_id"), F.col("b_cg_id")).alias("cg_id"),
        F.col("b_client_name").alias("client_name"),
        "monday_updated_at",
        "monday_extracted_at",
        F.coalesce(F.col("_month"), F.col("b_month")).alias("report_month"),
        F.col("date_spend"),
        *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b) for b in BUDGETS],
        F.coalesce(F.col("meta_actual_spend"), F.lit(0.0)).alias("meta_actual_spend"),
        F.coalesce(F.col("google_ads_actual_spend"), F.lit(0.0)).alias("google_ads_actual_spend"),
        _status(F.col("meta_actual_spend"), F.col("google_ads_actual_spend"), has_spend).alias("data_status"),
    )

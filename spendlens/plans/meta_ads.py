"""Meta ad spend: deduplicated daily spend per ad, trailing overviews and data checks.

Extractions land the same ad-day several times, mostly unchanged and sometimes
restated.  The daily table keeps every distinct version of an ad-day (a
restatement adds to the total); the ``latest`` variant keeps only the newest
extraction.  Campaign names carry the client key, with inconsistent case,
padding and zeros, so several key readings exist side by side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import columns as C
from spendlens.operators.relational import ad_rates, latest

MEASURES = ("spend", "impressions", "clicks", "reach", "unique_clicks")

META_DAILY_COLUMNS = (
    "cgid",
    "account_id",
    "account_name",
    "client_name",
    "campaign_id",
    "campaign_name",
    "adset_id",
    "adset_name",
    "ad_id",
    "ad_name",
    "report_month",
    "date_spend",
    "total_spend",
    "total_impressions",
    "total_clicks",
    "avg_cpc",
    "avg_cpm",
    "avg_ctr",
    "total_reach",
    "total_unique_clicks",
    "row_added_date",
    "table_suffix",
)

AD_IDS = ("account_id", "campaign_id", "adset_id", "ad_id")


def keyed_insights(insights: DataFrame, since: _dt.date) -> DataFrame:
    """Rows from ``since`` with impressions and a clean client key (``cgid``).

    NULL measures count as 0.  The filters sit before deduplication: they
    decide which versions of an ad-day compete.
    """
    measures = [F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES]
    others = [c for c in insights.columns if c not in MEASURES]
    return (
        insights.filter(F.col("date_start") >= F.lit(since))
        .select(*others, *measures)
        .filter(F.col("impressions") > 0)
        .withColumn("cgid", C.key_clean("campaign_name"))
        .filter(F.col("cgid").isNotNull())
    )


def all_keyed_insights(insights: DataFrame) -> DataFrame:
    """Rows of any date with a clean client key (``cgid``), also without impressions; NULL measures count as 0."""
    measures = {m: F.coalesce(F.col(m), F.lit(0)) for m in MEASURES}
    return insights.withColumns({**measures, "cgid": C.key_clean("campaign_name")}).filter(F.col("cgid").isNotNull())


def distinct_versions(keyed: DataFrame) -> DataFrame:
    """One row per ad-day and distinct measure tuple, names from the latest extraction."""
    return latest(
        keyed,
        [*AD_IDS, "date_start", *MEASURES],
        [
            F.col("extracted_at").desc(),
            F.col("campaign_name").desc_nulls_last(),
            F.col("adset_name").desc_nulls_last(),
            F.col("ad_name").desc_nulls_last(),
            F.col("account_name").desc_nulls_last(),
            F.col("table_suffix").desc_nulls_last(),
        ],
    )


def latest_versions(keyed: DataFrame) -> DataFrame:
    """One row per ad-day: the latest extraction (ties: greatest spend)."""
    return latest(
        keyed,
        [*AD_IDS, "date_start"],
        [
            F.col("extracted_at").desc(),
            F.col("spend").desc(),
            F.col("impressions").desc(),
            F.col("clicks").desc(),
            F.col("reach").desc(),
            F.col("unique_clicks").desc(),
            F.col("campaign_name").desc_nulls_last(),
            F.col("adset_name").desc_nulls_last(),
            F.col("ad_name").desc_nulls_last(),
            F.col("table_suffix").desc_nulls_last(),
        ],
    )


def _daily_sums(versions: DataFrame, today: _dt.date) -> DataFrame:
    grouped = versions.groupBy(
        "cgid",
        "account_id",
        "account_name",
        "campaign_id",
        C.utrim("campaign_name").alias("campaign_name"),
        "adset_id",
        C.utrim("adset_name").alias("adset_name"),
        "ad_id",
        C.utrim("ad_name").alias("ad_name"),
        F.col("date_start").alias("date_spend"),
    ).agg(
        F.sum(C.money("spend")).alias("_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("reach").alias("total_reach"),
        F.sum("unique_clicks").alias("total_unique_clicks"),
        F.max("table_suffix").alias("table_suffix"),
    )
    spend = F.round(F.col("_spend"), 2).cast("double")
    return grouped.select(
        "*",
        spend.alias("total_spend"),
        *ad_rates(spend, F.col("total_clicks"), F.col("total_impressions")),
        C.month_start("date_spend").alias("report_month"),
        F.lit(today).alias("row_added_date"),
    ).drop("_spend")


def _with_client_names(daily: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per distinct board name of the key, or one row with a NULL name."""
    names = (
        mapping.filter(F.col("cg_id").isNotNull())
        .select(F.col("cg_id").alias("cgid"), "client_name")
        .distinct()
    )
    return daily.join(names, "cgid", "left").select(*META_DAILY_COLUMNS)


def meta_ads_daily(insights: DataFrame, mapping: DataFrame, today: _dt.date, since: _dt.date) -> DataFrame:
    """Deduplicated daily Meta spend per client, account, campaign, ad set and ad.

    Identical re-extractions count once; a restated ad-day counts once per
    distinct version.  Spend is summed in exact cents; rates come from the sums.
    A client key with several board names repeats its rows once per name.
    """
    daily = _daily_sums(distinct_versions(keyed_insights(insights, since)), today)
    return _with_client_names(daily, mapping)


def meta_ads_daily_latest(insights: DataFrame, mapping: DataFrame, today: _dt.date, since: _dt.date) -> DataFrame:
    """Like :func:`meta_ads_daily`, but only the latest extraction of each ad-day counts."""
    daily = _daily_sums(latest_versions(keyed_insights(insights, since)), today)
    return _with_client_names(daily, mapping)


def latest_campaign_spend(insights: DataFrame, since: _dt.date) -> DataFrame:
    """Spend per client key, day and campaign name in exact cents, as in :func:`meta_ads_daily_latest`.

    Several board names of one key do not repeat it.
    """
    return latest_versions(keyed_insights(insights, since)).groupBy(
        "cgid", F.col("date_start").alias("date_spend"), "campaign_name"
    ).agg(F.sum(C.money("spend")).alias("spend"))


def campaign_spend(meta_daily: DataFrame) -> DataFrame:
    """Daily Meta spend per client key and campaign name."""
    return meta_daily.groupBy("cgid", "date_spend", "campaign_name").agg(
        F.sum(C.money("total_spend")).cast("double").alias("total_spend")
    )


def ads_overview(insights: DataFrame, today: _dt.date, months_back: int = 3) -> DataFrame:
    """Trailing months of ad sums and rates per client key, account and day, plus agency rows.

    No deduplication: every extraction counts.  Client groups without
    impressions are dropped before the agency totals are taken, so agency
    rows equal the sum of the client rows shown.
    """
    start = F.add_months(F.lit(today), -months_back)
    raw = C.key_raw("campaign_name")
    rows = (
        insights.filter((F.col("date_start") >= start) & (F.col("date_start") <= F.lit(today)))
        .withColumn("client_key", C.key_numeric(raw))
        .filter(raw.isNotNull())
    )
    client = (
        rows.groupBy("client_key", "account_id", "account_name", F.col("date_start").alias("report_date"))
        .agg(
            F.sum(C.money("spend")).alias("_spend"),
            F.sum("impressions").alias("total_impressions"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("reach").alias("total_reach"),
            F.sum("unique_clicks").alias("total_unique_clicks"),
        )
        .filter(F.coalesce(F.col("total_impressions"), F.lit(0)) != 0)
    )
    agency = client.groupBy("report_date").agg(
        F.lit(None).cast("string").alias("client_key"),
        F.lit(None).cast("string").alias("account_id"),
        F.lit(None).cast("string").alias("account_name"),
        F.sum("_spend").alias("_spend"),
        F.sum("total_impressions").alias("total_impressions"),
        F.sum("total_clicks").alias("total_clicks"),
        F.sum("total_reach").alias("total_reach"),
        F.sum("total_unique_clicks").alias("total_unique_clicks"),
    )
    both = client.withColumn("level", F.lit("Client")).unionByName(agency.withColumn("level", F.lit("Agency")))
    spend = F.col("_spend").cast("double")
    return both.select(
        "level",
        "client_key",
        "account_id",
        "account_name",
        "report_date",
        spend.alias("total_spend"),
        "total_impressions",
        "total_clicks",
        "total_reach",
        "total_unique_clicks",
        *ad_rates(spend, F.col("total_clicks"), F.col("total_impressions")),
    )


def insight_restatements(insights: DataFrame) -> DataFrame:
    """Ad-days whose measures changed between extractions, with first and last spend.

    First spend: the earliest extraction (ties: a reported spend before a NULL,
    then the least); last spend: the latest extraction (ties: the greatest).
    """
    tup = F.struct(*[F.col(m) for m in MEASURES])
    agg = insights.groupBy("account_id", "ad_id", "date_start").agg(
        F.count_distinct(F.to_json(tup)).alias("versions"),
        F.count(F.lit(1)).alias("extractions"),
        F.min_by(F.col("spend"), F.struct("extracted_at", F.col("spend").isNull(), "spend")).alias("_first_spend"),
        F.max(F.struct(F.col("extracted_at"), F.col("spend"))).alias("_last"),
    )
    return agg.filter(F.col("versions") > 1).select(
        "account_id",
        "ad_id",
        "date_start",
        "versions",
        "extractions",
        F.col("_first_spend").alias("first_spend"),
        F.col("_last.spend").alias("last_spend"),
        F.col("_last.extracted_at").alias("last_extracted_at"),
    )


def client_key_variants(insights: DataFrame, google_stats: DataFrame) -> DataFrame:
    """The four client-key readings of every distinct campaign name, per ad channel."""
    names = (
        insights.select(F.lit("meta").alias("source"), "campaign_name")
        .unionByName(google_stats.select(F.lit("google").alias("source"), "campaign_name"))
        .filter(F.col("campaign_name").isNotNull())
        .distinct()
    )
    clean = C.key_clean("campaign_name")
    raw = C.key_raw("campaign_name")
    return names.select(
        "source",
        "campaign_name",
        raw.alias("key_raw"),
        clean.alias("key_clean"),
        C.key_numeric(clean).alias("key_numeric"),
        C.key_token(C.utrim("campaign_name")).alias("key_token"),
        (raw.eqNullSafe(clean)).alias("agree"),
    )


def account_spend_pairs(meta_daily: DataFrame) -> DataFrame:
    """Total spend per client key and ad account."""
    return meta_daily.groupBy("cgid", "account_id").agg(
        F.sum(C.money("total_spend")).cast("double").alias("total_spend")
    )


def ad_account_mismatches(meta_daily: DataFrame, mapping_month: DataFrame) -> DataFrame:
    """Spend accounts of a client key that its board record does not list.

    ``mapping_month`` is the mapping of one report month.  The board's account
    ids are compared without a leading ``act_``.
    """
    board = (
        mapping_month.filter(F.col("cg_id").isNotNull())
        .select(F.col("cg_id").alias("cgid"), C.strip_prefix("meta_ad_account_id", "act_").alias("acct"))
        .filter(F.col("acct").isNotNull() & (F.col("acct") != ""))
        .groupBy("cgid")
        .agg(F.sort_array(F.collect_set("acct")).alias("board_accounts"))
    )
    pairs = account_spend_pairs(meta_daily).withColumn("_spend_account", C.strip_prefix("account_id", "act_"))
    joined = pairs.join(board, "cgid", "left").withColumn(
        "board_accounts", F.coalesce(F.col("board_accounts"), F.array().cast("array<string>"))
    )
    return joined.filter(~F.array_contains(F.col("board_accounts"), F.col("_spend_account"))).select(
        "cgid", "account_id", "board_accounts", "total_spend"
    )


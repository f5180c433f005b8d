"""Google Ads spend matched to clients through the board's dashed account ids.

One ads account may serve two clients; then each client only claims the
campaigns whose names start with its key (or carry no name at all).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import count_events

GHL = list(config.GHL_EVENTS)


def account_pairs(mapping: DataFrame) -> DataFrame:
    """Distinct (cg_id, google_ad_id) of the mapping, with the undashed id and a shared flag.

    ``shared`` is true when the undashed account id belongs to more than one key.
    """
    pairs = (
        mapping.filter(F.col("cg_id").isNotNull() & F.col("google_ad_id").isNotNull())
        .select("cg_id", "google_ad_id")
        .distinct()
        .withColumn("account_key", F.replace(F.col("google_ad_id"), F.lit("-"), F.lit("")))
    )
    owners = pairs.groupBy("account_key").agg(F.count_distinct("cg_id").alias("_owners"))
    return pairs.join(owners, "account_key").withColumn("shared", F.col("_owners") > 1).drop("_owners")


def _claims(campaign: Column, cg_id: Column, shared: Column) -> Column:
    """Whether a row with ``campaign`` counts for ``cg_id`` under the shared-account rule."""
    return (~shared) | campaign.startswith(cg_id) | campaign.isNull() | (campaign == "")


def attributed_stats(stats: DataFrame, mapping: DataFrame, how: str = "inner") -> DataFrame:
    """Ad stats with ``cg_id``: one copy per matching account pair that claims the row.

    ``how="left"`` keeps rows claimed by no client, with a NULL ``cg_id``.
    """
    pairs = account_pairs(mapping).select(
        F.col("cg_id"), F.col("account_key"), F.col("shared")
    )
    s = stats.alias("s")
    p = pairs.alias("p")
    cond = (F.col("s.customer_id").cast("string") == F.col("p.account_key")) & _claims(
        F.col("s.campaign_name"), F.col("p.cg_id"), F.col("p.shared")
    )
    return s.join(p, cond, how).select("s.*", F.col("p.cg_id").alias("cg_id"))


def google_daily_spend(stats: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily Google spend per client key, in currency units."""
    rows = attributed_stats(stats, mapping, "inner")
    return rows.groupBy("cg_id", F.col("segments_date").alias("date_spend")).agg(
        (F.sum("metrics_cost_micros") / 1e6).alias("google_ads_actual_spend")
    ).select(
        "cg_id",
        C.month_start("date_spend").alias("report_month"),
        "date_spend",
        "google_ads_actual_spend",
    )


def google_spend_by_ad_group(stats: DataFrame, mapping: DataFrame) -> DataFrame:
    """Daily cost, impressions, clicks and rates per client, campaign and ad group."""
    rows = attributed_stats(stats, mapping, "left")
    agg = rows.groupBy(
        "cg_id", "customer_id", "segments_date", "campaign_id", "campaign_name", "ad_group_name"
    ).agg(
        (F.sum("metrics_cost_micros") / 1e6).alias("cost"),
        F.sum("metrics_impressions").alias("impressions"),
        F.sum("metrics_clicks").alias("clicks"),
    )
    return agg.select(
        "*",
        C.safe_divide(F.col("cost"), F.col("clicks")).alias("avg_cpc"),
        C.safe_divide(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )


def _numbered(side: DataFrame, prefix: str, *order: str) -> DataFrame:
    """Adds how many rows of ``side`` share a client, day, campaign and ad group, and each one's place among them."""
    names = F.coalesce("campaign_name", F.lit(config.NO_CAMPAIGN)), F.coalesce("ad_group_name", F.lit(config.NO_AD_GROUP))
    same = Window.partitionBy("cg_id", "report_date", *names)
    place = F.row_number().over(same.orderBy("campaign_id", "campaign_name", "ad_group_name", *order))
    return side.withColumn(f"_{prefix}_rows", F.count(F.lit(1)).over(same)).withColumn(f"_{prefix}_row", place)


def _dealt(amount: Column, row: Column, rows: Column) -> Column:
    """The part of a whole ``amount`` that ``row`` of ``rows`` gets; the first rows share what is left over."""
    left_over = F.pmod(amount, rows)
    part = F.call_function("div", amount - left_over, rows) + (row <= left_over).cast("long")
    return F.when(rows.isNull(), amount).otherwise(part)


def google_spend_leads(
    events: DataFrame, stats: DataFrame, mapping: DataFrame, current: DataFrame, additive: bool = False
) -> DataFrame:
    """Google spend beside the 22 CRM counts per client, day, campaign and ad group.

    ``events`` are parsed web events (``property_id``, ``event_date_as_date``);
    ``current`` is one mapping row per client key.  Events map to the current
    client of their property; for a client on a shared ads account only its own
    campaigns (or unnamed ones) count, on both sides.  The sides meet on client,
    day, campaign name and ad group, with missing names equal to their defaults.
    Campaign fields prefer the event side, client fields the ad side.

    Where several ads meet several sources, each pair is a row that repeats the ad's
    amounts and the source's counts.  With ``additive``, amounts are dealt out over an
    ad's rows and counts over a source's, to the micro, so that sums over the report
    equal the spend and the events; the rates stay those of the whole ad.
    """
    dim = current.select(
        F.col("cg_id"),
        F.col("ga4_property_id").alias("property_id"),
        "client_name",
        "google_monthly_ad_budget",
    )
    shared = account_pairs(mapping).groupBy("cg_id").agg(F.max("shared").alias("shared"))
    source = F.col("collected_traffic_source")
    names = ("report_date", "campaign_id", "campaign_name", "ad_group_name", "source")
    # Counted per property before clients are joined, so single events are never shuffled.
    counts = (
        events.filter(F.col("event_date_as_date").isNotNull())
        .groupBy(
            "property_id",
            F.col("event_date_as_date").alias("report_date"),
            source["manual_campaign_id"].alias("campaign_id"),
            source["manual_campaign_name"].alias("campaign_name"),
            source["manual_content"].alias("ad_group_name"),
            source["manual_source"].alias("source"),
        )
        .agg(*count_events(GHL))
    )
    claimed = _claims(F.col("campaign_name"), F.col("cg_id"), F.coalesce(F.col("shared"), F.lit(False)))
    ev = (
        counts.join(dim, "property_id", "left")
        .join(shared, "cg_id", "left")
        .filter(F.col("cg_id").isNull() | claimed)
        .groupBy("cg_id", "client_name", "google_monthly_ad_budget", *names)
        .agg(*[F.sum(event).alias(event) for event in GHL])
    )
    ads = (
        attributed_stats(stats, mapping, "inner")
        .groupBy(
            "cg_id",
            F.col("segments_date").alias("report_date"),
            F.col("campaign_id").cast("string").alias("campaign_id"),
            "campaign_name",
            "ad_group_name",
            F.col("ad_group_ad_ad_name").alias("ad_name"),
        )
        .agg(
            F.sum("metrics_cost_micros").alias("_micros"),
            F.sum("metrics_impressions").alias("total_impressions"),
            F.sum("metrics_clicks").alias("total_clicks"),
        )
        .join(dim.drop("property_id"), "cg_id", "left")
    )
    if additive:
        ev, ads = _numbered(ev, "source", "source"), _numbered(ads, "ad", "ad_name")
    e = ev.alias("e")
    a = ads.alias("a")
    cond = (
        (F.col("a.cg_id") == F.col("e.cg_id"))
        & (F.col("a.report_date") == F.col("e.report_date"))
        & (
            F.coalesce(F.col("a.campaign_name"), F.lit(config.NO_CAMPAIGN))
            == F.coalesce(F.col("e.campaign_name"), F.lit(config.NO_CAMPAIGN))
        )
        & (
            F.coalesce(F.col("a.ad_group_name"), F.lit(config.NO_AD_GROUP))
            == F.coalesce(F.col("e.ad_group_name"), F.lit(config.NO_AD_GROUP))
        )
    )
    joined = a.join(e, cond, "full")

    def own(column: str) -> Column:
        if not additive:
            return F.coalesce(F.col(column), F.lit(0))
        other = "e._source" if column.startswith("a.") else "a._ad"
        return F.coalesce(_dealt(F.col(column), F.col(f"{other}_row"), F.col(f"{other}_rows")), F.lit(0))

    spend = F.coalesce(F.col("a._micros"), F.lit(0)) / 1e6
    report_date = F.coalesce(F.col("a.report_date"), F.col("e.report_date"))
    return joined.select(
        F.coalesce(F.col("a.cg_id"), F.col("e.cg_id")).alias("cgid"),
        F.coalesce(F.col("a.client_name"), F.col("e.client_name"), F.lit(config.UNKNOWN_CLIENT)).alias(
            "client_name"
        ),
        F.coalesce(F.col("a.google_monthly_ad_budget"), F.col("e.google_monthly_ad_budget"), F.lit(0)).alias(
            "google_monthly_ad_budget"
        ),
        C.month_start(report_date).alias("report_month"),
        report_date.alias("report_date"),
        F.coalesce(F.col("e.campaign_id"), F.col("a.campaign_id"), F.lit(config.NO_CAMPAIGN)).alias("campaign_id"),
        F.coalesce(F.col("e.campaign_name"), F.col("a.campaign_name"), F.lit(config.NO_CAMPAIGN)).alias(
            "campaign_name"
        ),
        F.coalesce(F.col("e.ad_group_name"), F.col("a.ad_group_name"), F.lit(config.NO_AD_GROUP)).alias(
            "ad_group_name"
        ),
        F.coalesce(F.col("a.ad_name"), F.lit(config.NO_AD)).alias("ad_name"),
        F.coalesce(F.col("e.source"), F.lit(config.NO_SOURCE)).alias("source"),
        *[own(f"e.{n}").alias(n) for n in GHL],
        (own("a._micros") / 1e6).alias("total_spend"),
        own("a.total_impressions").alias("total_impressions"),
        own("a.total_clicks").alias("total_clicks"),
        F.coalesce(C.safe_divide(spend, F.col("a.total_clicks")), F.lit(0.0)).alias("avg_cpc"),
        F.coalesce(C.safe_divide(spend, F.col("a.total_impressions")) * 1000.0, F.lit(0.0)).alias("avg_cpm"),
        F.coalesce(C.safe_divide(F.col("a.total_clicks"), F.col("a.total_impressions")), F.lit(0.0)).alias("ctr"),
    )

"""Attribution: CRM lead events beside Meta spend per client, day, campaign, ad set and ad.

Web events carry the ad's names in their traffic source (campaign, ad set as
medium, ad as content).  Both sides are aggregated first, then meet in one
full outer join on the whole composite key, so spend-only and event-only rows
both survive and no key dominates a shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import count_events

GHL = list(config.GHL_EVENTS)

SPEND_LEADS_COLUMNS = (
    "cgid",
    "client_name",
    "ars",
    "client_status",
    "report_month",
    "report_date",
    "campaign_name",
    "adset_name",
    "ad_name",
    *GHL,
    "total_spend",
    "total_impressions",
    "total_clicks",
    "avg_cpc",
    "avg_cpm",
    "avg_ctr",
    "total_reach",
    "total_unique_clicks",
)

_NAME_DEFAULTS = (
    ("campaign_name", config.NO_CAMPAIGN),
    ("adset_name", config.NO_ADSET),
    ("ad_name", config.NO_AD),
)


def parsed_events(web_events: DataFrame) -> DataFrame:
    """Web events with ``property_id`` and ``event_date_as_date`` (NULL when unparseable)."""
    return web_events.withColumn("property_id", C.property_id("dataset_name")).withColumn(
        "event_date_as_date", C.parse_yyyymmdd("event_date")
    )


def _event_key_columns() -> list[Column]:
    ts = F.col("collected_traffic_source")
    return [
        F.col("property_id"),
        F.col("event_date_as_date").alias("report_date"),
        ts["manual_campaign_name"].alias("campaign_name"),
        ts["manual_medium"].alias("adset_name"),
        ts["manual_content"].alias("ad_name"),
    ]


def event_side(events: DataFrame, current: DataFrame, multiply_shared: bool = True) -> DataFrame:
    """The 22 CRM counts per client, day, campaign, ad set and ad.

    Counts are taken per property first (partial aggregation before the
    shuffle), then each group takes every current client of its property
    (none: NULL client).  With ``multiply_shared`` a property shared by n
    current clients gives each of them n times the counts.
    """
    counts = (
        events.filter(F.col("event_date_as_date").isNotNull())
        .groupBy(*_event_key_columns())
        .agg(*count_events(GHL))
    )
    dim = current.filter(F.col("ga4_property_id").isNotNull()).select(
        F.col("cg_id").alias("cgid"),
        F.col("ga4_property_id").alias("property_id"),
        "client_name",
    )
    if multiply_shared:
        sharers = F.count(F.lit(1)).over(Window.partitionBy("property_id"))
        dim = dim.withColumn("_sharers", sharers)
    else:
        dim = dim.withColumn("_sharers", F.lit(1).cast("long"))
    joined = counts.join(dim, "property_id", "left")
    factor = F.coalesce(F.col("_sharers"), F.lit(1))
    return joined.select(
        "cgid",
        "client_name",
        "report_date",
        "campaign_name",
        "adset_name",
        "ad_name",
        *[(F.col(n) * factor).alias(n) for n in GHL],
    )


def spend_side(meta_daily: DataFrame) -> DataFrame:
    """Meta spend per client, board name, day and names; plain means of the rates."""
    return meta_daily.groupBy(
        "cgid",
        "client_name",
        F.col("date_spend").alias("report_date"),
        "campaign_name",
        "adset_name",
        "ad_name",
    ).agg(
        F.sum(C.money("total_spend")).alias("_spend"),
        F.sum("total_impressions").alias("total_impressions"),
        F.sum("total_clicks").alias("total_clicks"),
        F.avg("avg_cpc").alias("avg_cpc"),
        F.avg("avg_cpm").alias("avg_cpm"),
        F.avg("avg_ctr").alias("avg_ctr"),
        F.sum("total_reach").alias("total_reach"),
        F.sum("total_unique_clicks").alias("total_unique_clicks"),
    )


def _join_condition(m: str, a: str) -> Column:
    cond = (F.col(f"{m}.cgid") == F.col(f"{a}.cgid")) & (F.col(f"{m}.report_date") == F.col(f"{a}.report_date"))
    for name, default in _NAME_DEFAULTS:
        cond = cond & (
            F.coalesce(F.col(f"{m}.{name}"), F.lit(default)) == F.coalesce(F.col(f"{a}.{name}"), F.lit(default))
        )
    return cond


def spend_leads(events: DataFrame, meta_daily: DataFrame, current: DataFrame, multiply_shared: bool = True) -> DataFrame:
    """The attribution report: 22 CRM counts beside Meta spend per client, day and ad.

    ``events`` are parsed web events, ``meta_daily`` the daily Meta spend table
    and ``current`` one mapping row per client key.  A NULL client never
    matches; names missing on one side equal their defaults on the other.
    Client name, ad set and ad fall back to the event side, then the spend side,
    then the defaults; account rep and status are those of the row's client.
    """
    m = event_side(events, current, multiply_shared).alias("m")
    a = spend_side(meta_daily).alias("a")
    joined = m.join(a, _join_condition("m", "a"), "full")
    report_date = F.coalesce(F.col("m.report_date"), F.col("a.report_date"))
    out = joined.select(
        F.coalesce(F.col("m.cgid"), F.col("a.cgid")).alias("cgid"),
        F.coalesce(F.col("m.client_name"), F.col("a.client_name"), F.lit(config.UNKNOWN_CLIENT)).alias(
            "client_name"
        ),
        C.month_start(report_date).alias("report_month"),
        report_date.alias("report_date"),
        *[
            F.coalesce(F.col(f"m.{name}"), F.col(f"a.{name}"), F.lit(default)).alias(name)
            for name, default in _NAME_DEFAULTS
        ],
        *[F.coalesce(F.col(f"m.{n}"), F.lit(0)).alias(n) for n in GHL],
        F.coalesce(F.col("a._spend").cast("double"), F.lit(0.0)).alias("total_spend"),
        *[
            F.coalesce(F.col(f"a.{c}"), F.lit(0)).alias(c)
            for c in ("total_impressions", "total_clicks")
        ],
        *[F.coalesce(F.col(f"a.{c}"), F.lit(0.0)).alias(c) for c in ("avg_cpc", "avg_cpm", "avg_ctr")],
        *[F.coalesce(F.col(f"a.{c}"), F.lit(0)).alias(c) for c in ("total_reach", "total_unique_clicks")],
    )
    status = current.select(F.col("cg_id").alias("cgid"), "ars", "client_status")
    return out.join(status, "cgid", "left").select(*SPEND_LEADS_COLUMNS)


def attribution_match_rates(events: DataFrame, meta_daily: DataFrame, current: DataFrame) -> DataFrame:
    """Per client key: keys matched on both sides, keys left one-sided and what they carry."""
    key = [
        F.col("cgid"),
        F.col("report_date"),
        *[F.coalesce(F.col(n), F.lit(d)).alias(n) for n, d in _NAME_DEFAULTS],
    ]
    names = ["cgid", "report_date", *[n for n, _ in _NAME_DEFAULTS]]
    ev = (
        event_side(events, current, True)
        .filter(F.col("cgid").isNotNull())
        .groupBy(*key)
        .agg(F.sum(sum(F.col(n) for n in GHL)).alias("_leads"), F.lit(True).alias("_ev"))
    )
    sp = (
        spend_side(meta_daily)
        .filter(F.col("cgid").isNotNull())
        .groupBy(*key)
        .agg(F.sum("_spend").alias("_spend"), F.lit(True).alias("_sp"))
    )
    both = ev.join(sp, names, "full")
    is_ev = F.coalesce(F.col("_ev"), F.lit(False))
    is_sp = F.coalesce(F.col("_sp"), F.lit(False))
    return both.groupBy("cgid").agg(
        F.count_if(is_ev & is_sp).alias("matched_keys"),
        F.count_if(is_ev & ~is_sp).alias("event_only_keys"),
        F.count_if(is_sp & ~is_ev).alias("spend_only_keys"),
        F.coalesce(F.sum(F.when(is_ev & ~is_sp, F.col("_leads"))), F.lit(0)).cast("long").alias("event_only_leads"),
        F.coalesce(F.sum(F.when(is_sp & ~is_ev, F.col("_spend"))), F.lit(0)).cast("double").alias(
            "spend_only_spend"
        ),
    )


def _norm_campaign(c: Column) -> Column:
    return F.lower(C.utrim(F.coalesce(c, F.lit(""))))


def leads_and_spend(events: DataFrame, mapping_rows: DataFrame, campaign_spend: DataFrame) -> DataFrame:
    """Survey and form leads per client, day, campaign, ad and ad set, beside campaign spend.

    Each lead group joins every row of ``mapping_rows`` with its property, so n
    mapping rows for one client give n times the spend while equal lead groups
    merge and keep their count.  Campaign names match ignoring case, outer
    white space and NULL; spend without leads is absent.
    """
    ts = F.col("collected_traffic_source")
    leads = (
        events.filter(F.col("event_name").isin(*config.REPORT_LEADS))
        .groupBy(
            "property_id",
            F.col("event_date_as_date").alias("event_date"),
            ts["manual_campaign_name"].alias("campaign_name"),
            ts["manual_content"].alias("ad_name"),
            ts["manual_medium"].alias("adset_name"),
        )
        .agg(F.count(F.lit(1)).alias("lead_count"))
    )
    dim = mapping_rows.filter(F.col("ga4_property_id").isNotNull()).select(
        F.col("ga4_property_id").alias("property_id"), F.col("cg_id").alias("cgid"), "client_name"
    )
    spend = campaign_spend.select(
        F.col("cgid").alias("_s_cgid"),
        F.col("date_spend").alias("_s_date"),
        _norm_campaign(F.col("campaign_name")).alias("_s_campaign"),
        F.col("total_spend").alias("_s_spend"),
    )
    rows = leads.join(dim, "property_id", "left")
    cond = (
        (F.col("cgid") == F.col("_s_cgid"))
        & (F.col("event_date") == F.col("_s_date"))
        & (_norm_campaign(F.col("campaign_name")) == F.col("_s_campaign"))
    )
    with_spend = rows.join(spend, cond, "left")
    return with_spend.groupBy(
        "client_name", "cgid", "event_date", "campaign_name", "ad_name", "adset_name", "lead_count"
    ).agg(F.coalesce(F.sum(C.money("_s_spend")), F.lit(0)).cast("double").alias("total_spend"))


def appointment_outcomes(events: DataFrame, mapping_month: DataFrame) -> DataFrame:
    """Monthly booked, shown, no-show and cancelled appointments per client, with show rate."""
    dim = (
        mapping_month.filter(F.col("ga4_property_id").isNotNull() & F.col("cg_id").isNotNull())
        .select(F.col("ga4_property_id").alias("property_id"), "cg_id")
        .distinct()
    )
    names = list(config.APPOINTMENT_EVENTS.values())
    appts = events.filter(F.col("event_name").isin(*names) & F.col("event_date_as_date").isNotNull())
    counts = (
        appts.groupBy("property_id", C.month_start("event_date_as_date").alias("report_month"))
        .agg(
            *[
                F.count_if(F.col("event_name") == F.lit(n)).alias(alias)
                for alias, n in config.APPOINTMENT_EVENTS.items()
            ]
        )
    )
    per_client = counts.join(dim, "property_id").groupBy("cg_id", "report_month").agg(
        *[F.sum(alias).alias(alias) for alias in config.APPOINTMENT_EVENTS]
    )
    return per_client.select(
        "cg_id",
        "report_month",
        "booked",
        "shown",
        "no_show",
        "cancelled",
        C.safe_divide(F.col("shown"), F.col("booked")).alias("show_rate"),
    )


def kpi_leads(report: DataFrame) -> Column:
    """Leads counted by the KPIs: Meta survey, Meta form and funnel chat."""
    return sum(F.col(n) for n in config.KPI_LEADS)


def monthly_client_leads_spend(report: DataFrame) -> DataFrame:
    """Monthly Meta leads, spend and cost per lead per client key."""
    agg = (
        report.filter(F.col("cgid").isNotNull())
        .groupBy("cgid", "report_month")
        .agg(F.sum(kpi_leads(report)).alias("leads"), F.sum(C.money("total_spend")).cast("double").alias("spend"))
    )
    return agg.select("cgid", "report_month", "leads", "spend", C.cost_per_lead(F.col("spend"), F.col("leads")).alias("cpl"))


def campaign_cost_per_lead(report: DataFrame) -> DataFrame:
    """Lifetime Meta leads, spend and cost per lead per client campaign."""
    agg = (
        report.filter(F.col("cgid").isNotNull())
        .groupBy("cgid", "campaign_name")
        .agg(
            F.sum(kpi_leads(report)).alias("leads"),
            F.sum(C.money("total_spend")).cast("double").alias("spend"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )
    return agg.select(
        "cgid",
        "campaign_name",
        "leads",
        "spend",
        C.cost_per_lead(F.col("spend"), F.col("leads")).alias("cpl"),
        "first_date",
        "last_date",
    )


def client_coverage(report: DataFrame, current_attributes: DataFrame) -> DataFrame:
    """Clients with attribution rows and their date extent, plus active clients with none."""
    keyed = report.filter(F.col("cgid").isNotNull())
    present = keyed.groupBy("cgid", "client_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    seen = keyed.select("cgid").distinct()
    missing = (
        current_attributes.filter(F.col("client_status") == "Active")
        .select(F.col("cg_id").alias("cgid"), "client_name")
        .join(seen, "cgid", "left_anti")
        .select(
            "cgid",
            "client_name",
            F.lit(0).cast("long").alias("rows"),
            F.lit(None).cast("date").alias("first_date"),
            F.lit(None).cast("date").alias("last_date"),
        )
    )
    return (
        present.withColumn("kind", F.lit("present"))
        .unionByName(missing.withColumn("kind", F.lit("missing")))
        .select("kind", "cgid", "client_name", "rows", "first_date", "last_date")
    )

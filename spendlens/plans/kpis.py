"""Rolling lead and spend KPIs per client, computed for all clients in one pass.

The board shows leads for 2, 7 and 30 days, cost per lead for 7 and 30 days and
spend for 30 days, month to date and last month.  All five windows come from
one conditional aggregate over the attribution report instead of one query
per client and window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import columns as C
from spendlens.plans.attribution import kpi_leads

KPI_COLUMNS = (
    "cgid",
    "as_of_date",
    "fb_leads_2_days",
    "fb_leads_7_days",
    "fb_leads_30_days",
    "fb_cpl_7_days",
    "fb_cpl_30_days",
    "fb_mtd_spend",
    "fb_last_month_spend",
    "fb_spend_30_days",
)


def kpi_windows(as_of: _dt.date) -> dict[str, tuple[_dt.date, _dt.date]]:
    """Inclusive date ranges of the five KPI windows ending at ``as_of``."""
    month_start = as_of.replace(day=1)
    last_month_end = month_start - _dt.timedelta(days=1)
    return {
        "d2": (as_of - _dt.timedelta(days=1), as_of),
        "d7": (as_of - _dt.timedelta(days=6), as_of),
        "d30": (as_of - _dt.timedelta(days=29), as_of),
        "mtd": (month_start, as_of),
        "last_month": (last_month_end.replace(day=1), last_month_end),
    }


def client_kpis(report: DataFrame, as_of: _dt.date) -> DataFrame:
    """KPIs per client key as of a day.

    Within each window the rows are grouped by client key and name and only the
    group with the least name counts (a key with two board names is counted
    once).  An empty window gives 0; a key with no row in any window is absent.
    """
    windows = kpi_windows(as_of)
    lo = min(a for a, _ in windows.values())
    rows = report.filter(
        F.col("cgid").isNotNull() & (F.col("report_date") >= F.lit(lo)) & (F.col("report_date") <= F.lit(as_of))
    ).withColumn("_leads", kpi_leads(report)).withColumn("_spend", C.money("total_spend"))
    per_name = []
    for w, (a, b) in windows.items():
        inside = F.col("report_date").between(F.lit(a), F.lit(b))
        per_name += [
            F.count_if(inside).alias(f"{w}_n"),
            F.sum(F.when(inside, F.col("_leads")).otherwise(F.lit(0))).alias(f"{w}_leads"),
            F.sum(F.when(inside, F.col("_spend")).otherwise(F.lit(0))).alias(f"{w}_spend"),
        ]
    grouped = rows.groupBy("cgid", "client_name").agg(*per_name)
    picks = [
        F.min(
            F.when(F.col(f"{w}_n") > 0, F.struct("client_name", f"{w}_leads", f"{w}_spend"))
        ).alias(w)
        for w in windows
    ]
    chosen = grouped.groupBy("cgid").agg(*picks)

    def leads(w: str):
        return F.coalesce(F.col(f"{w}.{w}_leads"), F.lit(0)).cast("long")

    def spend(w: str):
        return F.coalesce(F.col(f"{w}.{w}_spend").cast("double"), F.lit(0.0))

    return chosen.filter(F.coalesce(*[F.col(w).isNotNull() for w in windows]) | F.lit(True)).select(
        "cgid",
        F.lit(as_of).alias("as_of_date"),
        leads("d2").alias("fb_leads_2_days"),
        leads("d7").alias("fb_leads_7_days"),
        leads("d30").alias("fb_leads_30_days"),
        C.cost_per_lead(spend("d7"), leads("d7")).alias("fb_cpl_7_days"),
        C.cost_per_lead(spend("d30"), leads("d30")).alias("fb_cpl_30_days"),
        spend("mtd").alias("fb_mtd_spend"),
        spend("last_month").alias("fb_last_month_spend"),
        spend("d30").alias("fb_spend_30_days"),
    )


def rolling_client_kpis(report: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Trailing 7- and 30-day leads, spend and cost per lead per client and day.

    Daily totals per client (all names summed) are laid on a dense calendar
    that starts 29 days before ``first_day``; the trailing sums are row frames
    over that calendar, partitioned by client, so each task holds one client's
    days only.
    """
    lead_in = first_day - _dt.timedelta(days=29)
    keyed = report.filter(F.col("cgid").isNotNull())
    daily = (
        keyed.filter(F.col("report_date").between(F.lit(lead_in), F.lit(last_day)))
        .groupBy("cgid", "report_date")
        .agg(F.sum(kpi_leads(report)).alias("_leads"), F.sum(C.money("total_spend")).alias("_spend"))
    )
    clients = keyed.select("cgid").distinct()
    calendar = clients.select(
        "cgid",
        F.explode(F.sequence(F.lit(lead_in), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("report_date"),
    )
    dense = calendar.join(daily, ["cgid", "report_date"], "left")
    order = Window.partitionBy("cgid").orderBy("report_date")
    w7 = order.rowsBetween(-6, 0)
    w30 = order.rowsBetween(-29, 0)
    leads = F.coalesce(F.col("_leads"), F.lit(0))
    spend = F.coalesce(F.col("_spend"), F.lit(0))
    rolled = dense.select(
        "cgid",
        "report_date",
        F.sum(leads).over(w7).cast("long").alias("leads_7d"),
        F.sum(spend).over(w7).cast("double").alias("spend_7d"),
        F.sum(leads).over(w30).cast("long").alias("leads_30d"),
        F.sum(spend).over(w30).cast("double").alias("spend_30d"),
    ).filter(F.col("report_date") >= F.lit(first_day))
    return rolled.select(
        "cgid",
        "report_date",
        "leads_7d",
        "spend_7d",
        C.cost_per_lead(F.col("spend_7d"), F.col("leads_7d")).alias("cpl_7d"),
        "leads_30d",
        "spend_30d",
        C.cost_per_lead(F.col("spend_30d"), F.col("leads_30d")).alias("cpl_30d"),
    )

"""Runnable jobs: read the raw tables under a root folder and produce one report.

Every job takes ``(spark, root)`` plus keyword options and returns a lazy
DataFrame (or the re-read written table where the job materialises one).
Dates default to one reporting run (``RunDates``); pass other values to run
for another day.  Tables a job writes go below the session's shared
working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import RunDates
from spendlens.functions import columns as C
from spendlens.plans import (
    attribution,
    board_sync,
    budgets,
    clients,
    coverage,
    crm,
    events,
    google_ads,
    kpis,
    listings,
    meta_ads,
    refresh,
    rollups,
    scorecard,
    shard_loads,
    spend_checks,
)
from spendlens.session import apply_settings, run_folder, table_folder
from spendlens.sources import sinks, versions, views
from spendlens.sources.tables import LOCATION_DAILY_COLUMNS, SCHEMAS, read_table


class Inputs:
    """The raw tables under one root, plus the derived dimensions most jobs share."""

    def __init__(self, spark: SparkSession, root: str, run: RunDates | None = None):
        apply_settings(spark)
        self.spark = spark
        self.root = root
        self.run = run or RunDates()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def stored(self, name: str) -> DataFrame | None:
        """A table of the last reporting refresh, if the run reads stored tables and it has one."""
        return versions.current(self.spark, f"{self.run.tables}/{name}") if self.run.tables else None

    def mapping(self) -> DataFrame:
        return self.stored("client_mapping") or clients.client_mapping(
            self.table("board_snapshots"), self.run.today, self.run.months_back
        )

    def mapping_month(self) -> DataFrame:
        return clients.mapping_for_month(self.mapping(), self.run.report_month)

    def current(self) -> DataFrame:
        return clients.current_clients(self.mapping())

    def events(self) -> DataFrame:
        if self.run.tables:
            return rollups.read_events(self.spark, f"{self.run.tables}/events")
        return attribution.parsed_events(self.table("web_events"))

    def meta_daily(self) -> DataFrame:
        return self.stored("meta_ads_daily") or meta_ads.meta_ads_daily(
            self.table("ad_insights"), self.mapping(), self.run.today, self.run.since
        )

    def spend_leads(self, multiply_shared: bool = True) -> DataFrame:
        return attribution.spend_leads(self.events(), self.meta_daily(), self.current(), multiply_shared)

    def kpis(self, as_of: _dt.date | None = None) -> DataFrame:
        """KPIs from the days of their windows only, so both scans skip older data."""
        as_of = as_of or self.run.as_of
        days = F.lit(min(first for first, _ in kpis.kpi_windows(as_of).values())), F.lit(as_of)
        written = (F.date_format(day, "yyyyMMdd") for day in days)
        events = attribution.parsed_events(self.table("web_events").filter(F.col("event_date").between(*written)))
        insights = self.table("ad_insights").filter(F.col("date_start").between(*days))
        spend = meta_ads.meta_ads_daily(insights, self.mapping(), self.run.today, self.run.since)
        report = attribution.spend_leads(events, spend, self.current(), multiply_shared=True)
        return kpis.client_kpis(report, as_of)

    def google_daily(self) -> DataFrame:
        return self.stored("google_daily_spend") or google_ads.google_daily_spend(self.table("google_ad_stats"), self.mapping())

    def eligible_locations(self) -> DataFrame:
        return listings.eligible_locations(listings.listing_locations_flat(self.table("listing_locations")))


# ---------------------------------------------------------------- clients


def item_history(spark: SparkSession, root: str) -> DataFrame:
    return clients.item_history(Inputs(spark, root).table("board_snapshots"))


def budget_rollup(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return clients.budget_rollup(i.table("board_snapshots"), i.run.today, i.run.months_back)


def client_mapping(spark: SparkSession, root: str, run: RunDates | None = None, target: str | None = None) -> DataFrame:
    """Build the client dimension and replace the mapping table with it."""
    df = Inputs(spark, root, run).mapping()
    return sinks.materialize(df, target or table_folder(spark, "client_mapping", root), (), ("report_month", "id"))


def current_client_attributes(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return clients.current_client_attributes(Inputs(spark, root, run).mapping())


def client_change_history(spark: SparkSession, root: str) -> DataFrame:
    return clients.client_change_history(Inputs(spark, root).table("board_snapshots"))


def client_scorecard_monthly(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return scorecard.client_scorecard_monthly(
        i.mapping(), i.table("ad_insights"), i.table("google_ad_stats"), i.events(), i.table("location_daily")
    )


def stale_board_items(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return clients.stale_board_items(i.table("board_snapshots"), i.run.today)


def unmapped_sources(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return coverage.unmapped_sources(i.table("web_events"), i.table("ad_insights"), i.table("location_daily"), i.mapping())


# ---------------------------------------------------------------- Meta spend


def meta_ads_daily(spark: SparkSession, root: str, run: RunDates | None = None, target: str | None = None) -> DataFrame:
    """Build the daily Meta spend table and replace it, partitioned by month."""
    df = Inputs(spark, root, run).meta_daily()
    return sinks.materialize(
        df, target or table_folder(spark, "meta_ads_daily", root), ("report_month",), ("cgid", "date_spend")
    )


def meta_ads_daily_latest(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return meta_ads.meta_ads_daily_latest(i.table("ad_insights"), i.mapping(), i.run.today, i.run.since)


def campaign_spend(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return meta_ads.campaign_spend(Inputs(spark, root, run).meta_daily())


def ads_overview(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return meta_ads.ads_overview(i.table("ad_insights"), i.run.today, i.run.months_back)


def insight_restatements(spark: SparkSession, root: str) -> DataFrame:
    return meta_ads.insight_restatements(Inputs(spark, root).table("ad_insights"))


def client_key_variants(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return meta_ads.client_key_variants(i.table("ad_insights"), i.table("google_ad_stats"))


def ad_account_mismatches(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return meta_ads.ad_account_mismatches(i.meta_daily(), i.mapping_month())


# ---------------------------------------------------------------- Google spend


def google_daily_spend(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return Inputs(spark, root, run).google_daily()


def google_spend_by_ad_group(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return google_ads.google_spend_by_ad_group(i.table("google_ad_stats"), i.mapping())


def google_spend_leads(spark: SparkSession, root: str, run: RunDates | None = None, additive: bool = False) -> DataFrame:
    """Google spend beside lead counts; ``additive`` makes its sums equal the spend and the events."""
    i = Inputs(spark, root, run)
    return google_ads.google_spend_leads(i.events(), i.table("google_ad_stats"), i.mapping(), i.current(), additive)


# ---------------------------------------------------------------- budgets


def budget_tracker(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    rollup = clients.budget_rollup(i.table("board_snapshots"), i.run.today, i.run.months_back)
    return budgets.budget_tracker(i.table("ad_insights"), i.google_daily(), rollup, i.run.today, i.run.months_back)


def budget_tracker_full(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return budgets.budget_tracker_full(i.meta_daily(), i.google_daily(), i.mapping())


def budget_pacing_monthly(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return budgets.budget_pacing_monthly(budget_tracker_full(spark, root, run))


# ---------------------------------------------------------------- spend checks


def spend_reconciliation(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return spend_checks.spend_reconciliation(
        i.table("ad_insights"), i.table("google_ad_stats"), i.mapping(), i.meta_daily(), i.google_daily(), i.run.since
    )


def lead_source_costs(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return spend_checks.lead_source_costs(
        i.events(), i.table("ad_insights"), i.table("google_ad_stats"), i.mapping(), i.current(), i.run.since
    )


def tracking_outages(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return spend_checks.tracking_outages(i.events(), i.table("ad_insights"), i.google_daily(), i.current(), i.run.since)


# ---------------------------------------------------------------- attribution


def meta_spend_leads(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return Inputs(spark, root, run).spend_leads(multiply_shared=True)


def meta_spend_leads_latest_mapping(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return Inputs(spark, root, run).spend_leads(multiply_shared=False)


def attribution_match_rates(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return attribution.attribution_match_rates(i.events(), i.meta_daily(), i.current())


def _leads_and_spend(i: Inputs, mapping_rows: DataFrame) -> DataFrame:
    return attribution.leads_and_spend(i.events(), mapping_rows, meta_ads.campaign_spend(i.meta_daily()))


def leads_and_spend(spark: SparkSession, root: str, run: RunDates | None = None, target: str | None = None) -> DataFrame:
    """Leads beside campaign spend, written as a table partitioned by event month."""
    i = Inputs(spark, root, run)
    df = _leads_and_spend(i, i.mapping())
    cols = df.columns
    written = sinks.materialize(
        df.withColumn("event_month", F.trunc("event_date", "month")),
        target or table_folder(spark, "leads_and_spend", root),
        ("event_month",),
        ("cgid", "event_date"),
    )
    return written.select(*cols)


def leads_and_spend_latest_mapping(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    dim = i.mapping_month().select("ga4_property_id", "cg_id", "client_name").distinct()
    return _leads_and_spend(i, dim)


def appointment_outcomes(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return attribution.appointment_outcomes(i.events(), i.mapping_month())


def monthly_client_leads_spend(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return attribution.monthly_client_leads_spend(Inputs(spark, root, run).spend_leads())


def campaign_cost_per_lead(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return attribution.campaign_cost_per_lead(Inputs(spark, root, run).spend_leads())


def client_coverage(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return attribution.client_coverage(i.spend_leads(), clients.current_client_attributes(i.mapping()))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How fresh and complete each input table is."""
    i = Inputs(spark, root)
    return coverage.source_freshness({name: i.table(name) for name in coverage.FRESHNESS_SOURCES})


# ---------------------------------------------------------------- events


def property_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return events.property_daily_event_counts(Inputs(spark, root).events())


def shard_inventory(spark: SparkSession, root: str) -> DataFrame:
    return events.shard_inventory(Inputs(spark, root).table("web_events"))


def late_shards(spark: SparkSession, root: str) -> DataFrame:
    return events.late_shards(Inputs(spark, root).table("web_events"))


def event_report_rollup(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return events.event_report_rollup(i.table("event_reports"), i.run.today, i.run.months_back)


def client_daily_summary(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    rollup = events.event_report_rollup(i.table("event_reports"), i.run.today, i.run.months_back)
    overview = meta_ads.ads_overview(i.table("ad_insights"), i.run.today, i.run.months_back)
    return events.client_daily_summary(rollup, overview)


def client_daily_events(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return events.client_daily_events(i.events(), i.table("ad_insights"), i.mapping())


# ---------------------------------------------------------------- event loads


def rollup_daily(spark: SparkSession, root: str, run: RunDates | None = None, target: str | None = None) -> DataFrame:
    """Daily load into an event table (a fresh one unless ``target`` is given)."""
    folder = run_folder(spark, "rollup_daily")
    target = target or f"{folder}/events"
    i = Inputs(spark, root, run)
    return rollups.rollup_daily(spark, i.table("web_events"), target, f"{folder}/audit", i.run.today)


def _days(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=k) for k in range((last - first).days + 1)]


def rollup_backfill(
    spark: SparkSession,
    root: str,
    first: _dt.date,
    last: _dt.date,
    preloaded: tuple[_dt.date, _dt.date] | None = None,
) -> DataFrame:
    """Backfill ``first..last`` into a fresh event table, after loading any ``preloaded`` days."""
    folder = run_folder(spark, "rollup_backfill")
    web = Inputs(spark, root).table("web_events")
    if preloaded:
        rollups.rollup_backfill(spark, web, f"{folder}/events", f"{folder}/audit_seed", _days(*preloaded))
    return rollups.rollup_backfill(spark, web, f"{folder}/events", f"{folder}/audit", _days(first, last))


def rollup_property_guard(
    spark: SparkSession,
    root: str,
    first_run: _dt.datetime,
    second_run: _dt.date,
) -> DataFrame:
    """Two guarded loads: one at ``first_run`` seeing only landed rows, then one seeing all."""
    folder = run_folder(spark, "rollup_property_guard")
    web = Inputs(spark, root).table("web_events")
    target, audit = f"{folder}/events", f"{folder}/audit"
    first = rollups.rollup_by_property(spark, rollups.visible_at(web, first_run), target, audit, first_run.date())
    first.count()
    second = rollups.rollup_by_property(spark, web, target, audit, second_run)
    return rollups.property_guard_report(
        sinks.materialize(second, f"{folder}/second_run_shards")
    )


def event_load_repair(
    spark: SparkSession, root: str, target: str, audit: str | None = None, run: RunDates | None = None
) -> DataFrame:
    """Replace every shard of the event table at ``target`` that differs from its export; one row per replaced shard."""
    i = Inputs(spark, root, run)
    folder = run_folder(spark, "event_load_repair")
    exported = attribution.parsed_events(i.table("web_events"))
    return shard_loads.repair_shards(spark, exported, target, audit or f"{folder}/audit", f"{folder}/replaced", i.run.today)


# ---------------------------------------------------------------- nightly refresh


def ads_restatement_refresh(
    spark: SparkSession, root: str, target: str, extracted_since: _dt.datetime, run: RunDates | None = None
) -> DataFrame:
    """Apply ad statistics extracted since a moment (UTC) to the stored daily ad table.

    Only months with new rows are computed and rewritten; running again changes nothing.
    Returns rows and spend of each such month before and after.
    """
    i = Inputs(spark, root, run)
    insights, moment = i.table("ad_insights"), C.utc_timestamp(extracted_since)
    new = meta_ads.keyed_insights(insights.filter(F.col("extracted_at") >= moment), i.run.since)
    new = new.groupBy(C.month_start("date_start").alias("report_month")).agg(F.count(F.lit(1)).alias("new_rows"))
    months = [row["report_month"] for row in new.collect()]  # one value a month
    schema = i.meta_daily().schema

    def totals(when: str) -> DataFrame:
        stored = sinks.read_or_empty(spark, target, schema).filter(F.col("report_month").isin(months))
        return stored.groupBy("report_month").agg(
            F.count(F.lit(1)).alias(f"rows_{when}"), F.sum(C.money("total_spend")).cast("double").alias(f"spend_{when}")
        )

    before = new.join(totals("before"), "report_month", "left").fillna(0)
    before = sinks.materialize(before, f"{run_folder(spark, 'ads_restatement_refresh')}/before")
    if months:
        days = F.col("date_start").between(min(months), _month_end(max(months)))
        touched = insights.filter(days & C.month_start("date_start").isin(months))
        fresh = meta_ads.meta_ads_daily(touched, i.mapping(), i.run.today, i.run.since)
        sinks.replace_partitions(fresh, target, ["report_month"], ["cgid", "date_spend"])
    change = F.round(F.col("spend_after") - F.col("spend_before"), 2).alias("spend_change")
    return before.join(totals("after"), "report_month").select(
        "report_month", "new_rows", "rows_before", "rows_after", "spend_before", "spend_after", change
    )


def _month_end(first: _dt.date) -> _dt.date:
    return (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)


def reporting_refresh(spark: SparkSession, root: str, shards: str, tables: str, run: RunDates | None = None) -> DataFrame:
    """The nightly run: load new event shards, rebuild the stored tables and refresh the reports from them.

    ``shards`` holds the exported event shards, one folder each; ``tables`` the stored tables.
    Every shard and table can fail alone: it is logged as ``FAILED`` in ``<tables>/audit``,
    the others go on, and a failed table keeps its old rows.  Loaded shards are not loaded
    again.  Returns what is stored afterwards, one row per table.
    """
    i = Inputs(spark, root, run)
    stored = Inputs(spark, root, dataclasses.replace(i.run, tables=tables))
    spend = {
        "meta_ads_daily": lambda: meta_ads.meta_ads_daily(i.table("ad_insights"), stored.mapping(), i.run.today, i.run.since),
        "google_daily_spend": lambda: google_ads.google_daily_spend(i.table("google_ad_stats"), stored.mapping()),
    }
    reports = {
        "meta_spend_leads": stored.spend_leads,
        "leads_and_spend": lambda: _leads_and_spend(stored, stored.mapping()),
        "budget_tracker_full": lambda: budgets.budget_tracker_full(stored.meta_daily(), stored.google_daily(), stored.mapping()),
    }

    @inheritable_thread_target(spark)
    def replace_inputs() -> dict[str, tuple[str, str]]:
        mapping = refresh.replace_tables(spark, {"client_mapping": i.mapping}, tables)
        return mapping | refresh.replace_tables(spark, spend, tables)

    with ThreadPoolExecutor(1) as pool:  # the events need none of these tables, nor these the events
        replaced = pool.submit(replace_inputs)
        events_loaded = shard_loads.load_new_shards(spark, shards, f"{tables}/events", f"{tables}/audit", i.run.today)
        outcomes = replaced.result()
    refresh.log_tables(spark, outcomes, tables, i.run.today)
    made = refresh.replace_tables(spark, reports, tables)
    refresh.log_tables(spark, made, tables, i.run.today)
    status = {name: outcome for name, (outcome, _) in (outcomes | made).items()}
    status["events"] = "SUCCESS" if events_loaded else "FAILED"
    return refresh.stored_tables(spark, tables, status)


# ---------------------------------------------------------------- CRM


def measurement_payloads(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Build payload rows for every webhook delivery and write the outbound table."""
    df = crm.measurement_payloads(Inputs(spark, root).table("crm_webhooks"))
    path = outbox or f"{run_folder(spark, 'measurement_payloads')}/outbox"
    sinks.write_outbox(df, path)
    return spark.read.schema(df.schema).parquet(path)


def crm_ad_outcomes(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return crm.crm_ad_outcomes(i.table("crm_webhooks"), i.table("ad_insights"))


def crm_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return crm.crm_event_counts(Inputs(spark, root).table("crm_webhooks"))


# ---------------------------------------------------------------- KPIs and board sync


def client_kpis(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    return Inputs(spark, root, run).kpis()


def rolling_client_kpis(
    spark: SparkSession,
    root: str,
    first: _dt.date,
    last: _dt.date,
    run: RunDates | None = None,
) -> DataFrame:
    return kpis.rolling_client_kpis(Inputs(spark, root, run).spend_leads(), first, last)


def board_items(spark: SparkSession, root: str) -> DataFrame:
    return board_sync.board_items(Inputs(spark, root).table("board_pages"))


def eligible_board_items(spark: SparkSession, root: str) -> DataFrame:
    return board_sync.eligible_board_items(board_items(spark, root))


def first_board_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return board_sync.first_board_items(eligible_board_items(spark, root), n)


def board_cell_updates(
    spark: SparkSession, root: str, run: RunDates | None = None, outbox: str | None = None
) -> DataFrame:
    """Compute the nine KPI cells of every eligible item and write the outbound table."""
    i = Inputs(spark, root, run)
    items = board_sync.eligible_board_items(board_sync.board_items(i.table("board_pages")))
    df = board_sync.board_cell_updates(items, i.kpis(), i.run.board_id)
    path = outbox or f"{run_folder(spark, 'board_cell_updates')}/outbox"
    sinks.write_outbox(df, path)
    return spark.read.schema(df.schema).parquet(path)


def sync_summary(spark: SparkSession, root: str, run: RunDates | None = None, summary: str | None = None) -> DataFrame:
    """Per-item outcome of a sync; the run counters go to a summary table."""
    i = Inputs(spark, root, run)
    items = board_sync.board_items(i.table("board_pages"))
    folder = run_folder(spark, "sync_summary")
    # Written once; the counters read the written rows.
    per_item = sinks.materialize(board_sync.sync_summary(items, i.kpis(), i.table("cell_receipts")), f"{folder}/items")
    sinks.write_outbox(board_sync.sync_run_summary(per_item), summary or f"{folder}/run")
    return per_item


def board_kpi_sync(spark: SparkSession, root: str, run: RunDates | None = None, folder: str | None = None) -> DataFrame:
    """The whole KPI sync run: items, KPIs for all clients, cell updates and a run summary."""
    started = time.monotonic()
    folder = folder or run_folder(spark, "board_kpi_sync")
    i = Inputs(spark, root, run)
    items = board_sync.board_items(i.table("board_pages"))
    eligible = board_sync.eligible_board_items(items)
    cells = board_sync.board_cell_updates(eligible, i.kpis(i.run.as_of), i.run.board_id)
    sinks.write_outbox(cells, f"{folder}/cell_updates")
    written = spark.read.schema(cells.schema).parquet(f"{folder}/cell_updates")
    item_counts = items.agg(
        F.lit(1).alias("_run"),
        F.count(F.lit(1)).alias("items"),
        F.count_if(board_sync.in_groups(F.col("group_id")) & F.col("cg_id").isNotNull()).alias("eligible"),
    )
    cell_counts = written.agg(
        F.lit(1).alias("_run"), F.count_distinct("item_id").alias("items_synced"), F.count(F.lit(1)).alias("cells")
    )
    summary = (
        item_counts.join(cell_counts, "_run")
        .drop("_run")
        .withColumn("run_date", F.lit(i.run.today))
        .withColumn("duration_sec", F.lit(round(time.monotonic() - started, 3)))
    )
    sinks.write_outbox(summary, f"{folder}/run_summary")
    return written


# ---------------------------------------------------------------- listings


def listing_accounts_flat(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_accounts_flat(Inputs(spark, root).table("listing_accounts"))


def listing_locations_flat(spark: SparkSession, root: str) -> DataFrame:
    return listings.listing_locations_flat(Inputs(spark, root).table("listing_locations"))


def eligible_locations(spark: SparkSession, root: str, account_ids: tuple[str, ...] = ()) -> DataFrame:
    flat = listings.listing_locations_flat(Inputs(spark, root).table("listing_locations"))
    return listings.eligible_locations(flat, account_ids)


def metric_points(spark: SparkSession, root: str) -> DataFrame:
    return listings.metric_points(Inputs(spark, root).table("listing_responses"))


def location_metrics(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return listings.location_metrics(i.eligible_locations(), i.table("listing_responses"), i.run.load_time)


def _read_location_daily(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["location_daily"]).parquet(target).select(*LOCATION_DAILY_COLUMNS)


def _upsert(spark: SparkSession, target: str, updates: DataFrame) -> None:
    rows = listings.check_required(updates, listings.REQUIRED_COLUMNS)
    sinks.upsert_partitions(spark, target, rows, ["location_id", "date"], "date", LOCATION_DAILY_COLUMNS)


def location_daily_upsert(spark: SparkSession, root: str, target: str, run: RunDates | None = None) -> DataFrame:
    """Merge freshly computed listing rows into the loaded table at ``target``, partitioned by date; return the whole table."""
    i = Inputs(spark, root, run)
    updates = listings.location_metrics(i.eligible_locations(), i.table("listing_responses"), i.run.load_time)
    _upsert(spark, target, updates)
    return _read_location_daily(spark, target)


def location_upsert_changes(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    updates = listings.location_metrics(i.eligible_locations(), i.table("listing_responses"), i.run.load_time)
    return listings.location_upsert_changes(i.table("location_daily"), updates)


def location_load_report(
    spark: SparkSession, root: str, run: RunDates | None = None, status: str | None = None
) -> DataFrame:
    """Per-location outcome of a load; the outcome of the whole run goes to a ``status`` table."""
    i = Inputs(spark, root, run)
    locs = i.eligible_locations()
    responses = i.table("listing_responses")
    rows = listings.location_metrics(locs, responses, i.run.load_time)
    folder = run_folder(spark, "location_load_report")
    report = sinks.materialize(listings.location_load_report(locs, responses, rows), f"{folder}/report")
    sinks.write_outbox(listings.load_run_status(report), status or f"{folder}/run_status")
    return report


def listing_daily_load(spark: SparkSession, root: str, target: str, run: RunDates | None = None) -> DataFrame:
    """Reload days T-8..T-2 for every verified location and upsert them into ``target``; report per location."""
    i = Inputs(spark, root, run)
    folder = run_folder(spark, "listing_daily_load")
    run_day = i.run.load_time.date()
    window = (run_day - _dt.timedelta(days=8), run_day - _dt.timedelta(days=2))
    responses = listings.visible_responses(i.table("listing_responses"), i.run.load_time)
    locs = i.eligible_locations()
    updates = sinks.materialize(
        listings.location_metrics(locs, responses, i.run.load_time, window), f"{folder}/updates"
    )
    _upsert(spark, target, updates)
    report = listings.location_load_report(locs, responses, updates)
    sinks.write_outbox(report, f"{folder}/report")
    sinks.write_outbox(listings.load_run_status(report), f"{folder}/run_status")
    return updates


def location_metrics_backfill(
    spark: SparkSession,
    root: str,
    target: str,
    start: _dt.date,
    end: _dt.date,
    run: RunDates | None = None,
) -> DataFrame:
    """Recompute listing rows for ``start..end`` (inclusive) and upsert them into ``target``."""
    if start > end:
        raise ValueError(f"backfill start {start} is after end {end}")
    i = Inputs(spark, root, run)
    folder = run_folder(spark, "location_metrics_backfill")
    updates = sinks.materialize(
        listings.location_metrics(i.eligible_locations(), i.table("listing_responses"), i.run.load_time, (start, end)),
        f"{folder}/updates",
    )
    _upsert(spark, target, updates)
    return updates


def location_metrics_by_client(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return listings.location_metrics_by_client(i.table("location_daily"), i.mapping())


def listing_metrics_monthly(spark: SparkSession, root: str, run: RunDates | None = None) -> DataFrame:
    i = Inputs(spark, root, run)
    return listings.listing_metrics_monthly(i.table("location_daily"), i.mapping_month())



# ---------------------------------------------------------------- SQL views


def publish_reports(spark: SparkSession, root: str, names: tuple[str, ...] = ("meta_spend_leads",)) -> list[str]:
    """Register the raw tables and the named reports as session views for SQL users.

    Each name is a job of this module; jobs that write a table register the
    re-read table.  Returns every registered view name.
    """
    raw = views.register_raw_tables(spark, root)
    return raw + views.register_views({name: globals()[name](spark, root) for name in names})

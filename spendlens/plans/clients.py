"""Client dimension: board snapshots to monthly client attributes.

The board holds one item per client with loosely typed attributes keyed by
opaque ids.  These plans pick one snapshot per item and month, decode the
attributes once, carry the last known values forward over the reporting
months and expose the current attributes of every client key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import carry_forward, latest

HISTORY_COLUMNS = (
    "id",
    "client_name",
    "cg_id",
    "monthly_ad_budget",
    "fb_monthly_ad_budget",
    "google_monthly_ad_budget",
    "updated_at",
    "extracted_at",
    "report_month",
)

MAPPING_COLUMNS = (
    "id",
    "client_name",
    *[name for name, _, _ in config.BOARD_ATTRIBUTES],
    "updated_at",
    "extracted_at",
    "report_month",
    "report_month_date",
)


def monthly_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per item and UTC extraction month, with decoded attributes.

    Keeps the latest extraction, then the latest ``updated_at`` (NULL lowest),
    then the greatest ``column_values`` text.  A kept snapshot without a usable
    JSON array (NULL, broken, not an array, or empty) yields no row, so that
    month is filled by carrying an older one forward.
    """
    month = F.date_format(F.col("extracted_at"), "yyyy-MM")
    picked = latest(
        snapshots.withColumn("report_month", month),
        ["id", "report_month"],
        [
            F.col("extracted_at").desc(),
            F.col("updated_at").desc_nulls_last(),
            F.col("column_values").desc_nulls_last(),
        ],
    )
    return (
        picked.withColumn("_attrs", C.parse_attributes("column_values"))
        .filter(F.coalesce(F.size("_attrs"), F.lit(0)) > 0)
        .withColumnRenamed("name", "client_name")
    )


def _attribute_columns(wanted: tuple[str, ...] | None = None) -> list:
    cols = []
    for name, attr_id, kind in config.BOARD_ATTRIBUTES:
        if wanted is not None and name not in wanted:
            continue
        value = C.board_attribute(F.col("_attrs"), attr_id)
        if kind == "budget":
            value = C.budget_number(value)
        cols.append(value.alias(name))
    return cols


def item_history(snapshots: DataFrame) -> DataFrame:
    """Budget history: one row per board item and extraction month.

    Columns: id, client_name, cg_id (as written), the three monthly budgets,
    updated_at, extracted_at and report_month (``yyyy-MM``).
    """
    snaps = monthly_snapshots(snapshots)
    return snaps.select(
        "id",
        "client_name",
        *_attribute_columns(config.BUDGET_ATTRIBUTES),
        "updated_at",
        "extracted_at",
        "report_month",
    ).select(*HISTORY_COLUMNS)


def _report_window(today: _dt.date, months_back: int) -> tuple[str, str]:
    months = config.RunDates(today=today, months_back=months_back).report_months()
    return months[0], months[-1]


def budget_rollup(snapshots: DataFrame, today: _dt.date, months_back: int = 3) -> DataFrame:
    """Item budgets carried forward over the current month and ``months_back`` before it."""
    first, last = _report_window(today, months_back)
    return carry_forward(item_history(snapshots), "id", "report_month", first, last).select(
        *HISTORY_COLUMNS
    )


def client_mapping(snapshots: DataFrame, today: _dt.date, months_back: int = 3) -> DataFrame:
    """The client dimension: all 22 board attributes per item and report month.

    Same snapshot choice and carry-forward as :func:`budget_rollup`; adds
    ``report_month_date``, the first day of ``report_month``.  Every report
    joins its facts to this table by client key, property, location or account.
    """
    first, last = _report_window(today, months_back)
    snaps = monthly_snapshots(snapshots).select(
        "id", "client_name", *_attribute_columns(), "updated_at", "extracted_at", "report_month"
    )
    return (
        carry_forward(snaps, "id", "report_month", first, last)
        .withColumn("report_month_date", F.to_date(F.col("report_month"), "yyyy-MM"))
        .select(*MAPPING_COLUMNS)
    )


def current_clients(mapping: DataFrame) -> DataFrame:
    """One mapping row per client key: greatest month, latest extraction, smallest id.

    Keys compare as exact text, so `` CG045`` and ``CG045`` are two clients.
    """
    return latest(
        mapping.filter(F.col("cg_id").isNotNull()),
        ["cg_id"],
        [F.col("report_month").desc(), F.col("extracted_at").desc(), F.col("id").asc()],
    )


def current_client_attributes(mapping: DataFrame) -> DataFrame:
    """Latest name, account rep and status per client key."""
    return current_clients(mapping).select("cg_id", "client_name", "ars", "client_status")


def client_change_history(snapshots: DataFrame) -> DataFrame:
    """When each of the 22 attributes of a board item changed: one row per unbroken run of equal text.

    ``value`` is the text as written, NULL where the attribute is absent.  It held from
    ``valid_from`` (the run's first extraction) until ``valid_to`` (the next run's first one,
    NULL for the last run), and ``snapshots`` extractions show it.  A value that returns
    later starts a new row.  Snapshots without a usable JSON array are left out; of several
    at one moment the latest update counts.  Everything follows one shuffle by item.
    """
    attributes = F.array(
        *[
            F.struct(F.lit(name).alias("attribute"), C.board_attribute(F.col("_attrs"), attr_id).alias("value"))
            for name, attr_id, _ in config.BOARD_ATTRIBUTES
        ]
    )
    usable = (
        snapshots.withColumn("_attrs", C.parse_attributes("column_values"))
        .filter(F.coalesce(F.size("_attrs"), F.lit(0)) > 0)
        .repartition("id")
    )
    counted = latest(
        usable,
        ["id", "extracted_at"],
        [F.col("updated_at").desc_nulls_last(), F.col("column_values").desc(), F.col("name").desc()],
    )
    item = Window.partitionBy("id").orderBy("extracted_at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    values = counted.select(
        "id", "extracted_at", F.last("name").over(item).alias("client_name"), F.inline(attributes)
    )
    history = Window.partitionBy("id", "attribute").orderBy("extracted_at")
    started = F.lag("extracted_at").over(history).isNull() | ~F.lag("value").over(history).eqNullSafe(F.col("value"))
    runs = (
        values.withColumn("_starts", started.cast("int"))
        .withColumn("_run", F.sum("_starts").over(history))
        .groupBy("id", "client_name", "attribute", "_run", "value")
        .agg(F.min("extracted_at").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"))
    )
    following = Window.partitionBy("id", "attribute").orderBy("valid_from")
    return runs.select(
        "id",
        "client_name",
        "attribute",
        "value",
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        "snapshots",
    )


def stale_board_items(snapshots: DataFrame, today: _dt.date, max_days: int = 31) -> DataFrame:
    """Items whose last extraction is more than ``max_days`` before ``today``.

    The mapping keeps carrying such items forward, so this lists clients whose
    board record may no longer be maintained.
    """
    agg = snapshots.groupBy("id").agg(
        F.max(F.struct("extracted_at", "name")).alias("_last")
    )
    return (
        agg.select(
            "id",
            F.col("_last.name").alias("name"),
            F.col("_last.extracted_at").alias("last_extracted_at"),
        )
        .withColumn("days_since", F.datediff(F.lit(today), F.to_date("last_extracted_at")).cast("int"))
        .filter(F.col("days_since") > max_days)
    )


def mapping_for_month(mapping: DataFrame, report_month: str) -> DataFrame:
    """Mapping rows of one report month (``yyyy-MM``)."""
    return mapping.filter(F.col("report_month") == F.lit(report_month))

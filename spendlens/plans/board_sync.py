"""KPI sync to the client board as table work.

Landed board pages are flattened into items, filtered by group and client key,
joined once to the KPIs of all clients and unpivoted into outgoing cell
updates.  Delivery receipts of earlier writes become a per-item outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C

ITEM_COLUMNS = ("item_id", "item_name", "group_id", "group_title", "cg_id")
ELIGIBLE_COLUMNS = ("item_id", "item_name", "group_id", "cg_id")


def board_items(pages: DataFrame) -> DataFrame:
    """One row per item of every board on every page that is not an error page.

    The client key is the first non-empty ``text25`` cell, decoded from JSON;
    a JSON string gives its content, anything else gives NULL.
    """
    ok = pages.filter(F.col("data").isNotNull() & (F.coalesce(F.size("errors"), F.lit(0)) <= 0))
    boards = ok.select(F.explode("data.boards").alias("board"))
    items = boards.select(F.explode("board.items_page.items").alias("item"))
    key_cell = F.get(
        F.filter(
            F.col("item.column_values"),
            lambda x: (x["id"] == F.lit(config.CLIENT_KEY_ATTRIBUTE)) & x["value"].isNotNull() & (x["value"] != ""),
        ),
        0,
    )["value"]
    return items.select(
        F.col("item.id").alias("item_id"),
        F.col("item.name").alias("item_name"),
        F.col("item.group.id").alias("group_id"),
        F.col("item.group.title").alias("group_title"),
        C.json_string_value(key_cell).alias("cg_id"),
    )


def in_groups(group_id: Column, include=config.INCLUDE_GROUPS, exclude=config.EXCLUDE_GROUPS) -> Column:
    """Included and not excluded (exclusion wins); an item without a group is out."""
    return F.coalesce(group_id.isin(*include) & ~group_id.isin(*exclude), F.lit(False))


def eligible_board_items(items: DataFrame, include=config.INCLUDE_GROUPS, exclude=config.EXCLUDE_GROUPS) -> DataFrame:
    """Items the sync may update: in an included group, not excluded, with a client key."""
    return items.filter(in_groups(F.col("group_id"), include, exclude) & F.col("cg_id").isNotNull()).select(
        *ELIGIBLE_COLUMNS
    )


def first_board_items(eligible: DataFrame, n: int = 10) -> DataFrame:
    """Limited rollout: the ``n`` eligible items with the smallest numeric item id."""
    return eligible.orderBy(F.col("item_id").try_cast("decimal(38,0)").asc_nulls_last(), F.col("item_id")).limit(n)


def _money_json(c: Column) -> Column:
    return F.concat(F.lit('"'), c.cast("decimal(38,2)").cast("string"), F.lit('"'))


def _count_json(c: Column) -> Column:
    return F.concat(F.lit('"'), c.cast("long").cast("string"), F.lit('"'))


def _date_json(c: Column) -> Column:
    return F.to_json(F.struct(F.date_format(c, "yyyy-MM-dd").alias("date")))


def board_cell_updates(
    eligible: DataFrame,
    kpis: DataFrame,
    board_id: str,
    cells=config.KPI_CELLS,
) -> DataFrame:
    """Nine outgoing cell updates per eligible item that has KPIs.

    Counts are JSON strings of integers, money JSON strings with two decimals
    and the date a one-field object, as the board API expects.
    """
    joined = eligible.join(kpis, eligible["cg_id"] == kpis["cgid"], "inner")
    values = []
    for column_id, kpi in cells:
        if kpi in config.KPI_COUNT_COLUMNS:
            v = _count_json(F.col(kpi))
        elif kpi in config.KPI_DATE_COLUMNS:
            v = _date_json(F.col(kpi))
        else:
            v = _money_json(F.col(kpi))
        values.append(F.struct(F.lit(column_id).alias("column_id"), v.alias("value")))
    return joined.select(
        F.lit(board_id).alias("board_id"),
        "item_id",
        "cg_id",
        F.inline(F.array(*values)),
    )


def delivered_cells(receipts: DataFrame, cells=config.KPI_CELLS) -> DataFrame:
    """Per item: how many of the KPI cells have a successful write receipt.

    A write succeeded with status 200 and no reported errors; a retry that
    succeeds counts even after a failed attempt.
    """
    ids = [c for c, _ in cells]
    ok = receipts.filter(
        (F.col("http_status") == 200)
        & ~F.coalesce(F.col("has_errors"), F.lit(False))
        & F.col("column_id").isin(*ids)
    )
    return ok.groupBy("item_id").agg(F.count_distinct("column_id").cast("int").alias("_delivered"))


def sync_summary(
    items: DataFrame,
    kpis: DataFrame,
    receipts: DataFrame,
    include=config.INCLUDE_GROUPS,
    exclude=config.EXCLUDE_GROUPS,
    cells=config.KPI_CELLS,
) -> DataFrame:
    """Outcome per board item: filtered_out, no_cgid, no_data, success or failed."""
    keys = kpis.select(F.col("cgid").alias("_kpi_key")).distinct()
    delivered = delivered_cells(receipts, cells)
    joined = items.join(keys, items["cg_id"] == keys["_kpi_key"], "left").join(delivered, "item_id", "left")
    n = F.coalesce(F.col("_delivered"), F.lit(0))
    status = (
        F.when(~in_groups(F.col("group_id"), include, exclude), F.lit("filtered_out"))
        .when(F.col("cg_id").isNull(), F.lit("no_cgid"))
        .when(F.col("_kpi_key").isNull(), F.lit("no_data"))
        .when(n == len(cells), F.lit("success"))
        .otherwise(F.lit("failed"))
    )
    return joined.select("item_id", "cg_id", status.alias("status")).join(
        delivered, "item_id", "left"
    ).select(
        "item_id",
        "cg_id",
        "status",
        F.when(F.col("status").isin("success", "failed"), F.coalesce(F.col("_delivered"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("cells_delivered"),
    )


def sync_run_summary(per_item: DataFrame) -> DataFrame:
    """Run counters: items per status and the success rate over items not filtered out."""
    return per_item.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "no_data").alias("no_data"),
        F.count_if(F.col("status") == "no_cgid").alias("no_cgid"),
        F.count_if(F.col("status") == "filtered_out").alias("filtered_out"),
    ).withColumn(
        "success_rate",
        C.safe_divide(F.col("success"), F.col("items") - F.col("filtered_out")),
    )

"""Relational building blocks shared by the reports.

Each operator is a composition of DataFrame calls that Catalyst plans as a
whole; none collects rows or loops on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (top-1 per group).

    ``order`` should end in a tie-break that makes the choice deterministic.
    Spark plans the rank filter as a window group limit on both sides of the
    shuffle, so each task only keeps the best row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def carry_forward(
    df: DataFrame,
    key: str,
    month_col: str,
    first_month: str,
    last_month: str,
) -> DataFrame:
    """As-of join of monthly snapshots onto a month calendar.

    For every ``key`` and every report month M in ``first_month..last_month``
    (``yyyy-MM`` text), the row with the greatest ``month_col`` not after M,
    with ``month_col`` set to M.  Months before a key's first snapshot get no
    row.  Each snapshot is valid until the next one of its key (``lead``); the
    validity range is clipped to the calendar and expanded with ``sequence``, so
    the plan is one window over the snapshots and no join at all.
    """
    w = Window.partitionBy(key).orderBy(F.col(month_col))
    start = F.to_date(F.col(month_col), "yyyy-MM")
    nxt = F.to_date(F.lead(F.col(month_col)).over(w), "yyyy-MM")
    lo = F.to_date(F.lit(first_month), "yyyy-MM")
    hi = F.to_date(F.lit(last_month), "yyyy-MM")
    ranged = (
        df.withColumn("_from", F.greatest(start, lo))
        .withColumn("_to", F.least(F.coalesce(F.add_months(nxt, -1), hi), hi))
        .filter(F.col("_from") <= F.col("_to"))
    )
    months = F.explode(F.sequence(F.col("_from"), F.col("_to"), F.expr("INTERVAL 1 MONTH")))
    return (
        ranged.withColumn("_month", months)
        .withColumn(month_col, F.date_format(F.col("_month"), "yyyy-MM"))
        .drop("_from", "_to", "_month")
    )


def count_events(names: Iterable[str], event_col: str = "event_name") -> list[Column]:
    """One count column per event name; groups without that name count 0."""
    return [F.count_if(F.col(event_col) == F.lit(n)).alias(n) for n in names]


def sum_events(names: Iterable[str], weight: str, event_col: str = "eventName") -> list[Column]:
    """One sum of ``weight`` per event name for pre-counted rows."""
    return [
        F.sum(F.when(F.col(event_col) == F.lit(n), F.col(weight)).otherwise(F.lit(0))).alias(n)
        for n in names
    ]


def ad_rates(spend: Column, clicks: Column, impressions: Column) -> list[Column]:
    """CPC, CPM and CTR (percent) from summed measures; NULL on a zero divisor."""
    return [
        F.try_divide(spend.cast("double"), clicks.cast("double")).alias("avg_cpc"),
        (F.try_divide(spend.cast("double"), impressions.cast("double")) * 1000.0).alias("avg_cpm"),
        (F.try_divide(clicks.cast("double"), impressions.cast("double")) * 100.0).alias("avg_ctr"),
    ]


def fill_defaults(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by their defaults in one projection."""
    cols = [
        F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def month_calendar(first_month: str, last_month: str) -> Column:
    """Months ``first_month..last_month`` (``yyyy-MM``) as an array of first days."""
    return F.sequence(
        F.to_date(F.lit(first_month), "yyyy-MM"),
        F.to_date(F.lit(last_month), "yyyy-MM"),
        F.expr("INTERVAL 1 MONTH"),
    )

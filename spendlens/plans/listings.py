"""Business-listing metrics: landed API pages to one wide row per location and day.

Account, location and performance responses are landed as nested pages.  The
plans flatten them with array functions (no Python), keep verified
locations, let the latest usable fetch of each day win, and pivot the eleven
daily metrics into columns for the upsert into the loaded table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens import config
from spendlens.functions import columns as C
from spendlens.operators.relational import latest
from spendlens.sources.tables import LOCATION_DAILY_COLUMNS

METRICS = list(config.LISTING_METRICS)
# A metric value counts when it is integer text (surrounding spaces allowed).
_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def listing_accounts_flat(pages: DataFrame) -> DataFrame:
    """One row per account over all account pages."""
    return pages.select(F.explode("accounts").alias("a")).select(
        F.col("a.name").alias("account_name"), C.resource_id(F.col("a.name")).alias("account_id")
    )


def listing_locations_flat(pages: DataFrame) -> DataFrame:
    """One row per location with title, store code and verification flag."""
    loc = pages.select("account_id", F.explode("locations").alias("l"))
    title = F.col("l.title")
    return loc.select(
        C.resource_id(F.col("account_id")).alias("account_id"),
        C.resource_id(F.col("l.name")).alias("location_id"),
        F.when(title.isNull() | (title == ""), F.lit(config.LOCATION_TITLE_FALLBACK)).otherwise(title).alias(
            "location_title"
        ),
        F.col("l.storeCode").alias("store_code"),
        F.coalesce(F.col("l.metadata.hasVoiceOfMerchant"), F.lit(False)).alias("is_verified"),
    )


def eligible_locations(locations_flat: DataFrame, account_ids: tuple[str, ...] = ()) -> DataFrame:
    """Verified locations, optionally limited to the listed accounts (empty means all)."""
    out = locations_flat.filter(F.col("is_verified"))
    if account_ids:
        out = out.filter(F.col("account_id").isin(*account_ids))
    return out.distinct()


def _points_array(responses_col: str = "multiDailyMetricTimeSeries") -> Column:
    """All points of a response as one array of (metric, date parts, value), in response order."""

    def values(series: Column) -> Column:
        return F.transform(
            F.coalesce(series["timeSeries"]["datedValues"], F.array()),
            lambda v: F.struct(
                series["dailyMetric"].alias("metric"),
                v["date"]["year"].alias("y"),
                v["date"]["month"].alias("m"),
                v["date"]["day"].alias("d"),
                v["value"].alias("value"),
            ),
        )

    per_outer = F.transform(
        F.coalesce(F.col(responses_col), F.array()),
        lambda o: F.flatten(F.transform(F.coalesce(o["dailyMetricTimeSeries"], F.array()), values)),
    )
    return F.flatten(per_outer)


def _with_points(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_points", _points_array())


def metric_points(responses: DataFrame) -> DataFrame:
    """One row per dated value of every response, numbered 1.. in response order.

    Points whose parts form no real day are dropped (their position is kept).
    """
    exploded = _with_points(responses).select(
        "location_id", "fetched_at", F.posexplode("_points").alias("_pos", "p")
    )
    return exploded.select(
        "location_id",
        "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("p.metric").alias("metric"),
        C.date_from_parts(F.col("p.y"), F.col("p.m"), F.col("p.d")).alias("date"),
        F.col("p.value").alias("value"),
    ).filter(F.col("date").isNotNull())


def _usable(points: Column) -> Column:
    """A response is usable when every value on a real day is NULL or the text of a 64-bit integer."""
    return ~F.exists(
        points,
        lambda p: C.date_from_parts(p["y"], p["m"], p["d"]).isNotNull()
        & p["value"].isNotNull()
        & ~(p["value"].rlike(_INTEGER_TEXT) & F.trim(p["value"]).try_cast("long").isNotNull()),
    )


def location_metrics(
    locations: DataFrame,
    responses: DataFrame,
    load_time: _dt.datetime,
    date_range: tuple[_dt.date, _dt.date] | None = None,
    with_fetch_time: bool = False,
) -> DataFrame:
    """One wide row per eligible location and day.

    Per location and day the latest usable fetch containing that day wins;
    within it the last point of each metric counts; a NULL value or a missing
    metric is 0; an unknown metric creates the day without adding a column.
    A location that several accounts list counts once, for the greatest account id.
    ``date_range`` (inclusive) limits the days produced.  ``with_fetch_time`` adds
    ``fetched_at``, the moment of the fetch that won.
    """
    flagged = _with_points(responses).withColumn("_ok", _usable(F.col("_points"))).filter(F.col("_ok"))
    pts = flagged.select(
        "location_id",
        "fetched_at",
        F.xxhash64(F.to_json(F.col("multiDailyMetricTimeSeries"))).alias("_resp"),
        F.posexplode("_points").alias("_pos", "p"),
    ).select(
        "location_id",
        "fetched_at",
        "_resp",
        "_pos",
        F.col("p.metric").alias("metric"),
        C.date_from_parts(F.col("p.y"), F.col("p.m"), F.col("p.d")).alias("date"),
        F.coalesce(F.trim(F.col("p.value")).try_cast("long"), F.lit(0)).alias("v"),
    ).filter(F.col("date").isNotNull())
    if date_range is not None:
        pts = pts.filter(F.col("date").between(F.lit(date_range[0]), F.lit(date_range[1])))
    last_point = pts.groupBy("location_id", "fetched_at", "_resp", "date", "metric").agg(
        F.max_by("v", "_pos").alias("v")
    )
    wide = last_point.groupBy("location_id", "fetched_at", "date").agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == F.lit(m), F.col("v"))), F.lit(0)).alias(m) for m in METRICS]
    )
    newest = latest(wide, ["location_id", "date"], [F.col("fetched_at").desc()])
    locations = latest(
        locations,
        ["location_id"],
        [F.col("account_id").desc(), F.col("location_title").desc(), F.col("store_code").desc_nulls_last()],
    )
    store = F.when(F.col("store_code").isNull() | (F.col("store_code") == ""), F.lit(config.STORE_FALLBACK)).otherwise(
        F.col("store_code")
    )
    return newest.join(locations, "location_id", "inner").select(
        store.alias("store_id"),
        "account_id",
        "location_id",
        "location_title",
        store.alias("store_code"),
        F.lit(True).alias("is_verified"),
        "date",
        *[F.col(m).cast("long").alias(m) for m in METRICS],
        C.utc_timestamp(load_time).alias("load_timestamp"),
        *(["fetched_at"] if with_fetch_time else []),
    )


def visible_responses(responses: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Responses fetched no later than the run time."""
    return responses.filter(F.col("fetched_at") <= C.utc_timestamp(run_time))


def location_load_report(locations: DataFrame, responses: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per eligible location: rows written, or why none were."""
    written = metrics.groupBy("location_id").agg(F.count(F.lit(1)).alias("rows_written"))
    seen = responses.groupBy("location_id").agg(
        F.max(F.coalesce(F.size("multiDailyMetricTimeSeries"), F.lit(0)) > 0).alias("_has_data")
    )
    joined = locations.select("location_id").join(written, "location_id", "left").join(seen, "location_id", "left")
    rows = F.coalesce(F.col("rows_written"), F.lit(0)).cast("long")
    status = (
        F.when(rows > 0, F.lit("success"))
        .when(~F.coalesce(F.col("_has_data"), F.lit(False)), F.lit("No performance data"))
        .otherwise(F.lit("Insert failed"))
    )
    return joined.select("location_id", rows.alias("rows_written"), status.alias("status"))


def load_run_status(report: DataFrame) -> DataFrame:
    """``success`` when any location loaded, else ``partial_success``."""
    return report.agg(
        F.when(F.count_if(F.col("status") == "success") > 0, F.lit("success"))
        .otherwise(F.lit("partial_success"))
        .alias("status"),
        F.count(F.lit(1)).alias("locations"),
        F.count_if(F.col("status") == "success").alias("loaded"),
    )


def location_upsert_changes(before: DataFrame, updates: DataFrame) -> DataFrame:
    """Per update day: keys inserted, rows corrected and rows rewritten unchanged."""
    compare = [c for c in LOCATION_DAILY_COLUMNS if c not in ("location_id", "date", "load_timestamp")]
    prior = before.select("location_id", "date", *[F.col(c).alias(f"_b_{c}") for c in compare]).dropDuplicates(
        ["location_id", "date"]
    ).withColumn("_present", F.lit(True))
    joined = updates.join(prior, ["location_id", "date"], "left")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    present = F.coalesce(F.col("_present"), F.lit(False))
    return joined.groupBy("date").agg(
        F.count_if(~present).alias("inserted"),
        F.count_if(present & ~same).alias("updated"),
        F.count_if(present & same).alias("unchanged"),
    )


def location_metrics_by_client(daily: DataFrame, mapping: DataFrame) -> DataFrame:
    """Loaded metrics labelled with every mapping row of their location (or NULLs)."""
    dim = mapping.filter(F.col("gmb_location_id").isNotNull()).select(
        F.col("gmb_location_id").alias("location_id"), "cg_id", "client_name", "report_month"
    )
    return daily.join(dim, "location_id", "left").select(
        *LOCATION_DAILY_COLUMNS, "cg_id", "client_name", "report_month"
    )


def listing_metrics_monthly(daily: DataFrame, mapping_month: DataFrame) -> DataFrame:
    """Monthly metric totals per location with the least current client key."""
    owner = (
        mapping_month.filter(F.col("gmb_location_id").isNotNull() & F.col("cg_id").isNotNull())
        .groupBy(F.col("gmb_location_id").alias("location_id"))
        .agg(F.min("cg_id").alias("cg_id"))
    )
    monthly = daily.groupBy("location_id", C.month_start("date").alias("month")).agg(
        *[F.sum(m).alias(m) for m in METRICS], F.count(F.lit(1)).alias("days")
    )
    return monthly.join(owner, "location_id", "left").select("location_id", "month", "cg_id", *METRICS, "days")


def check_required(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Fail the write when a required column is NULL; the check is part of the written columns."""
    cols = []
    for c in df.columns:
        if c in required:
            cols.append(
                F.when(F.col(c).isNull(), F.raise_error(F.lit(f"required column {c} is NULL")))
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            cols.append(F.col(c))
    return df.select(*cols)


REQUIRED_COLUMNS = ("store_id", "account_id", "location_id", "date", "load_timestamp")

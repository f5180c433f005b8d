"""Compare a Spark report with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

RAW_TABLES = (
    "ad_insights",
    "google_ad_stats",
    "web_events",
    "event_reports",
    "board_snapshots",
    "board_pages",
    "cell_receipts",
    "listing_accounts",
    "listing_locations",
    "listing_responses",
    "location_daily",
    "crm_webhooks",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_df, sql: str, root: str, limit: int = 5) -> str | None:
    """None when both sides hold the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return f"columns differ:\n spark  {s_cols}\n duckdb {d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {len(s_rows)}, duckdb {len(d_rows)}\n"
        f" only in spark:  {only_a}\n only in duckdb: {only_b}"
    )

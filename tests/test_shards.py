"""Shard families: one scan over per-table folders equals the single table they came from."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from spendlens.sources import shards
from spendlens.sources.tables import SCHEMAS, read_table


def _multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_event_shards_round_trip(spark, small_root, tmp_path):
    web = read_table(spark, small_root, "web_events")
    root = str(tmp_path / "export")
    web.write.partitionBy("dataset_name", "table_name").parquet(root)
    scanned = shards.scan_event_shards(spark, root)
    cols = ["dataset_name", "table_name", "event_date", "event_name", "user_pseudo_id", "event_timestamp", "landed_at"]
    assert scanned.columns == web.columns
    assert _multiset(scanned, cols) == _multiset(web, cols)
    day = dt.date(2025, 2, 28)
    one_day = shards.scan_event_shards(spark, root, [day])
    assert _multiset(one_day, cols) == _multiset(web.filter("table_name = 'events_20250228'"), cols)
    listed = {tuple(r) for r in shards.discover_shards(spark, root, [day]).collect()}
    assert listed == {tuple(r) for r in web.filter("table_name = 'events_20250228'").select("dataset_name", "table_name").distinct().collect()}


def test_missing_days_are_an_empty_family(spark, tmp_path):
    assert shards.scan_event_shards(spark, str(tmp_path), [dt.date(2030, 1, 1)]).count() == 0
    assert shards.discover_shards(spark, str(tmp_path)).count() == 0


def test_ad_insight_tables_round_trip(spark, small_root, tmp_path):
    ads = read_table(spark, small_root, "ad_insights")
    root = str(tmp_path / "ads")
    ads.write.partitionBy("table_suffix").parquet(root)
    scanned = shards.scan_suffix_tables(spark, root, "_ads_insights", SCHEMAS["ad_insights"], "table_suffix")
    cols = ["table_suffix", "account_id", "ad_id", "date_start", "spend", "extracted_at"]
    assert scanned.columns == ads.columns
    assert _multiset(scanned, cols) == _multiset(ads, cols)

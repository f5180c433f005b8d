"""Reports without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from spendlens import config
from spendlens.plans import crm, rollups
from spendlens.plans.crm import PAYLOAD_PARAMS
from spendlens.sources.tables import read_table


def test_backfill_equals_a_day_by_day_loop(spark, small_root, tmp_path):
    web = read_table(spark, small_root, "web_events")
    days = [dt.date(2025, 1, 28) + dt.timedelta(days=k) for k in range(10)]
    seed = [dt.date(2025, 2, 1), dt.date(2025, 2, 2)]

    set_based = str(tmp_path / "set")
    rollups.rollup_backfill(spark, web, set_based, str(tmp_path / "s0"), seed)
    audit = rollups.rollup_backfill(spark, web, set_based, str(tmp_path / "s1"), days)

    looped = str(tmp_path / "loop")
    for d in seed:
        rollups.rollup_daily(spark, web, looped, str(tmp_path / "l0"), d + dt.timedelta(days=1))
    statuses = {}
    for d in days:
        appended = rollups.rollup_daily(spark, web, looped, str(tmp_path / "l1"), d + dt.timedelta(days=1)).count()
        statuses[d] = "SUCCESS" if appended else "SKIPPED"

    cols = ["dataset_name", "table_name", "event_name", "user_pseudo_id", "event_timestamp"]

    def rows(path):
        return Counter(tuple(r) for r in rollups.read_events(spark, path).select(*cols).collect())

    assert rows(set_based) == rows(looped)
    got = {r.run_date: r.status for r in audit.select("run_date", "status").distinct().collect()}
    assert got == statuses


def _expected_body(row) -> dict:
    raw = row["ga_client_id"]
    if raw is None or raw == "":
        client = config.DUMMY_CLIENT_ID
    elif raw.startswith(config.CLIENT_ID_PREFIX):
        client = raw[len(config.CLIENT_ID_PREFIX):]
    else:
        client = raw
    params = {name: row[src] for name, src in PAYLOAD_PARAMS if row[src] is not None}
    params["engagement_time_msec"] = config.ENGAGEMENT_TIME_MSEC
    return {"client_id": client, "events": [{"name": row["event_name"], "params": params}]}


def test_payloads_equal_a_python_rebuild(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        hooks = read_table(spark, root, "crm_webhooks")
        expected = Counter(
            (r["measurement_id"], json.dumps(_expected_body(r.asDict()), sort_keys=True)) for r in hooks.collect()
        )
        got = Counter(
            (r.measurement_id, json.dumps(json.loads(r.body), sort_keys=True))
            for r in crm.measurement_payloads(hooks).collect()
        )
        assert got == expected


def test_payload_rows_keep_repeated_deliveries(spark, odd_root):
    hooks = read_table(spark, odd_root, "crm_webhooks")
    out = crm.measurement_payloads(hooks)
    assert out.count() == hooks.count()
    assert out.filter(F.col("body").contains("mp_secret") | F.col("body").contains("api_secret")).count() == 0

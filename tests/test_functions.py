"""Column expressions on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.functions import columns as C


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_client_key_readings(spark):
    # Campaign names are made up for the test.
    names = ["CG026 - A", "  cg026 - Spring", " CG0007\tLeads", "Survey Funnel", "CG99999999999999999999 x", None]
    df = one_column(spark, names).select(
        C.key_raw("v").alias("raw"),
        C.key_clean("v").alias("clean"),
        C.key_numeric(C.key_clean("v")).alias("numeric"),
        C.key_token(C.utrim("v")).alias("token"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("CG026", "CG026", "CG26", "CG026"),
        (None, "CG026", "CG26", "cg026"),
        (None, "CG0007", "CG7", "CG0007"),
        (None, None, None, "Survey"),
        ("CG99999999999999999999", "CG99999999999999999999", "CG99999999999999999999", "CG99999999999999999999"),
        (None, None, None, None),
    ]


def test_unicode_trim(spark):
    df = one_column(spark, ["\t a b  ", "　x", "y"]).select(C.utrim("v"))
    assert [r[0] for r in df.collect()] == ["a b", "x", "y"]


def test_budget_numbers(spark):
    df = one_column(spark, ["100.9", "", None, " 1500 ", "abc", "7"]).select(C.budget_number(F.col("v")))
    assert [r[0] for r in df.collect()] == [100, 0, 0, 1500, None, 7]


def test_cost_per_lead(spark):
    rows = spark.createDataFrame([(100.0, 3), (1.0, 8), (5.0, 0)], "s double, l long")
    got = [r[0] for r in rows.select(C.cost_per_lead(F.col("s"), F.col("l"))).collect()]
    assert got == [33.33, 0.12, 0.0]


def test_analytics_client_id(spark):
    df = one_column(spark, ["GA1.1.12.34", "GA1.2.12.34", "", None]).select(C.analytics_client_id("v"))
    assert [r[0] for r in df.collect()] == ["12.34", "GA1.2.12.34", "999999999.1609459200", "999999999.1609459200"]


def test_json_string_value(spark):
    raw = ['"CG026"', '""', "12", "{bad", '{"a": 1}', None]
    df = one_column(spark, raw).select(C.json_string_value(F.col("v")))
    assert [r[0] for r in df.collect()] == ["CG026", None, None, None, None, None]


def test_parse_attributes_requires_an_array(spark):
    raw = ['[{"id": "text25", "text": "CG1"}]', '{"id": "text25", "text": "CG1"}', "[]", "not json", None]
    df = one_column(spark, raw).select(F.size(C.parse_attributes(F.col("v"))).alias("n"))
    sizes = [r[0] for r in df.collect()]
    assert sizes[0] == 1
    assert sizes[2] == 0
    assert all(s is None or s < 0 for s in (sizes[1], sizes[3], sizes[4]))


def test_first_attribute_wins(spark):
    raw = ['[{"id": "numbers", "text": "5"}, {"id": "numbers", "text": "9"}, {"id": "other", "text": "x"}]']
    df = one_column(spark, raw).select(C.board_attribute(C.parse_attributes(F.col("v")), "numbers"))
    assert df.collect()[0][0] == "5"


@pytest.mark.parametrize(
    "parts,expected",
    [((2024, 2, 29), "2024-02-29"), ((2025, 2, 30), None), ((2025, 13, 1), None), ((None, 1, 1), None)],
)
def test_date_from_parts(spark, parts, expected):
    df = spark.createDataFrame([parts], "y int, m int, d int").select(
        C.date_from_parts(F.col("y"), F.col("m"), F.col("d")).cast("string")
    )
    assert df.collect()[0][0] == expected


def test_property_and_shard_day(spark):
    from spendlens.plans.events import shard_date

    df = spark.createDataFrame([("analytics_310000070", "events_20250228")], "d string, t string")
    row = df.select(C.property_id("d"), shard_date(F.col("t")).cast("string")).collect()[0]
    assert tuple(row) == ("310000070", "2025-02-28")


def test_property_id_and_token_are_null_when_empty(spark):
    rows = [("analytics_123456",), ("analytics_",), ("other",), ("",), (None,), ("-lead",), ("CG7 - x",)]
    df = spark.createDataFrame(rows, "v string")
    got = [tuple(r) for r in df.select(C.property_id("v"), C.key_token("v")).collect()]
    assert got == [
        ("123456", "analytics_123456"),
        (None, "analytics_"),
        (None, "other"),
        (None, None),
        (None, None),
        (None, None),
        (None, "CG7"),
    ]

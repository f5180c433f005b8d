"""Scalar column expressions.

Every function returns a ``Column`` built from Spark built-ins so that it runs
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from spendlens import config

# Every character that Unicode calls white space, including tabs and no-break spaces.
_WHITE_SPACE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

ATTRIBUTE_ARRAY = ArrayType(
    StructType([StructField("id", StringType()), StructField("text", StringType())])
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space on both ends (Spark's ``trim`` only removes spaces)."""
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


# ---------------------------------------------------------------- client keys


def key_raw(name: Column | str) -> Column:
    """``CG`` and digits at the very start of the untouched name, case-sensitive."""
    return F.regexp_substr(_col(name), F.lit(r"^CG\d+"))


def key_clean(name: Column | str) -> Column:
    """The raw key after trimming Unicode white space and upper-casing."""
    return F.regexp_substr(F.upper(utrim(name)), F.lit(r"^CG\d+"))


def key_numeric(key: Column | str) -> Column:
    """``CG`` plus the key's digits without leading zeros: ``CG026`` becomes ``CG26``."""
    return F.concat(F.lit("CG"), F.regexp_extract(_col(key), r"^CG0*(\d+)$", 1))


def _empty_as_null(text: Column) -> Column:
    """NULL for empty text.

    Written as a conditional rather than ``nullif``, which Spark rewrites into a
    shared-expression projection that stops nested-field pruning of the scan
    below it (the web events' traffic-source struct would be read whole).
    """
    return F.when(text != F.lit(""), text)


def key_token(name: Column | str) -> Column:
    """Text before the first hyphen or white space; NULL when that is empty."""
    return _empty_as_null(F.regexp_extract(_col(name), r"(?U)^([^-\s]*)", 1))


def property_id(dataset_name: Column | str) -> Column:
    """Analytics property id: the text after ``analytics_`` in a dataset name."""
    return _empty_as_null(F.regexp_extract(_col(dataset_name), r"analytics_(.*)$", 1))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` when present."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def resource_id(name: Column | str) -> Column:
    """Last path segment of a resource name such as ``accounts/123``."""
    return F.substring_index(_col(name), "/", -1)


# ---------------------------------------------------------------- dates


def parse_yyyymmdd(c: Column | str) -> Column:
    """``yyyyMMdd`` text as a date; NULL when it does not parse."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


def utc_timestamp(value) -> Column:
    """A ``datetime`` literal read as UTC wall time, whatever the Python process zone."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """A date from its parts, or NULL when they form no real day (February 30)."""
    return F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


# ---------------------------------------------------------------- numbers


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is zero or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def money(c: Column | str) -> Column:
    """A currency amount as an exact two-decimal value, for order-independent sums."""
    return F.round(_col(c).cast("decimal(20,4)"), 2).cast("decimal(20,2)")


def cost_per_lead(spend: Column, leads: Column) -> Column:
    """Spend per lead rounded to cents (half to even); 0 when there are no leads."""
    ratio = spend.cast("double") / leads.cast("double")
    return F.when(leads > 0, F.rint(ratio * 100.0) / 100.0).otherwise(F.lit(0.0))


def budget_number(text: Column) -> Column:
    """A board number cell: NULL or empty text is 0, otherwise the number rounded down."""
    t = F.trim(text)
    return (
        F.when(text.isNull() | (t == ""), F.lit(0).cast("long"))
        .otherwise(F.floor(t.try_cast("double")).cast("long"))
    )


# ---------------------------------------------------------------- board JSON


def parse_attributes(column_values: Column | str) -> Column:
    """Board ``column_values`` text as ``array<struct<id, text>>``.

    Only a JSON array is accepted: ``from_json`` would wrap a lone object in an
    array, so text that does not start with ``[`` gives NULL, as does broken JSON.
    """
    c = _col(column_values)
    return F.when(
        F.ltrim(c).startswith("["),
        F.from_json(c, ATTRIBUTE_ARRAY, {"mode": "PERMISSIVE"}),
    )


def board_attribute(attrs: Column, attribute_id: str, field: str = "text") -> Column:
    """The ``field`` of the first element of ``attrs`` whose id is ``attribute_id``."""
    first = F.get(F.filter(attrs, lambda x: x["id"] == F.lit(attribute_id)), 0)
    return first[field]


def json_string_value(raw: Column) -> Column:
    """Content of a JSON string literal; NULL for empty strings, other JSON types or bad JSON."""
    parsed = F.try_parse_json(raw)
    text = F.when(F.schema_of_variant(parsed) == "STRING", F.variant_get(parsed, "$", "string"))
    return F.nullif(text, F.lit(""))


# ---------------------------------------------------------------- CRM


def analytics_client_id(raw: Column | str) -> Column:
    """Client id for a measurement payload.

    A leading ``GA1.1.`` is removed; NULL or empty becomes the fixed dummy id;
    anything else passes through unchanged.
    """
    c = _col(raw)
    return (
        F.when(c.isNull() | (c == ""), F.lit(config.DUMMY_CLIENT_ID))
        .when(c.startswith(config.CLIENT_ID_PREFIX), F.substr(c, F.lit(len(config.CLIENT_ID_PREFIX) + 1)))
        .otherwise(c)
    )

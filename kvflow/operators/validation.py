"""Value validation that routes bad records to a quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8, is_strict_long
from kvflow.functions.numbers import STRICT_LONG_PATTERN

# Any character with the Unicode White_Space property, line ends included.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# '(' a ',' b ',' c ')' with unsigned ASCII decimal fields, nothing around it;
# the group captures 'a,b,c'.
TRIPLE_PATTERN = r"\A\(([0-9]+,[0-9]+,[0-9]+)\)\z"
TRIPLE_RANGES = {"a": (0, 999), "b": (0, 9999), "c": (1, 10)}  # the demo feed's field ranges


def number_problem(value_bytes="value") -> Column:
    """Why a value is not a strict signed 64-bit decimal, or null when it is.

    The first that applies: 'null', 'empty', 'not_utf8', 'whitespace',
    'out_of_range' (sign and ASCII digits beyond 64 bits), 'not_integer'.
    """
    b = F.col(value_bytes) if isinstance(value_bytes, str) else value_bytes
    raw = b.cast("string")
    return (
        F.when(b.isNull(), F.lit("null"))
        .when(F.octet_length(b) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(raw), F.lit("not_utf8"))
        .when(is_strict_long(raw), F.lit(None).cast("string"))
        .when(raw.rlike(WHITESPACE_PATTERN), F.lit("whitespace"))
        .when(raw.rlike(STRICT_LONG_PATTERN), F.lit("out_of_range"))
        .otherwise(F.lit("not_integer"))
    )


def quarantine_bad_numbers(records: DataFrame) -> DataFrame:
    """Records with `reason` (null for valid ones) and decoded key and value.

    Split the result on `reason IS NULL` to pass valid records on and to write
    the rest to a quarantine table, in one pass with `partitionBy`.
    """
    return records.select(
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        number_problem("value").alias("reason"),
    )


def validate_triples(records: DataFrame) -> DataFrame:
    """Parse '(a,b,c)' values; `valid` only when the format and ranges hold."""
    decoded = records.select("partition", "offset", decode_utf8("value").alias("raw"))
    # One match per value: the captured 'a,b,c', or '' when the format fails.
    inner = decoded.withColumn("_inner", F.regexp_extract("raw", TRIPLE_PATTERN, 1))
    parts = F.split(F.col("_inner"), ",")
    fields = {name: F.get(parts, i).try_cast("long") for i, name in enumerate("abc")}
    in_range = F.lit(True)
    for name, (lo, hi) in TRIPLE_RANGES.items():
        in_range = in_range & fields[name].between(lo, hi)
    valid = F.coalesce((F.col("_inner") != "") & in_range, F.lit(False))
    checked = inner.withColumn("valid", valid)
    return checked.select(
        "partition",
        "offset",
        "valid",
        *[F.when(F.col("valid"), fields[n]).alias(n) for n in "abc"],
        "raw",
    )

"""Record headers: named values that travel with a record through a message log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvflow.functions.util import as_col

HEADERS_TYPE = "array<struct<key: string, value: binary>>"


def headers(**values) -> Column:
    """Headers by name, each value (a column or its name) as UTF-8 text."""
    return F.array(*[F.struct(F.lit(k).alias("key"), as_col(v).cast("string").cast("binary").alias("value")) for k, v in values.items()])


def header(name: str, column="headers") -> Column:
    """The text of the first header called `name`, or null."""
    found = F.filter(as_col(column), lambda h: h["key"] == name)
    return F.get(found, F.lit(0))["value"].cast("string")

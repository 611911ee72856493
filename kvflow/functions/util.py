"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a `Column`."""
    return F.col(c) if isinstance(c, str) else c


def lit_or_col(c) -> Column:
    """Columns pass through; anything else becomes a literal."""
    return c if isinstance(c, Column) else F.lit(c)

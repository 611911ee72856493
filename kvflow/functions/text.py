"""Text and byte expressions for record keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvflow.functions.util import as_col

NULL_TEXT = "null"  # how a null key or value is printed in a line


def decode_utf8(c) -> Column:
    """Bytes to text as UTF-8.

    Each maximal ill-formed subsequence becomes one U+FFFD (the Unicode
    recommended practice), null stays null and empty stays empty. Nothing is
    trimmed or normalised.
    """
    return F.make_valid_utf8(as_col(c).cast("string"))


def utf8_ok(c) -> Column:
    """True when the bytes are null or well-formed UTF-8."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit(True)).otherwise(F.is_valid_utf8(c.cast("string")))


def format_line(key, value, sep: str = ",") -> Column:
    """`key<sep>value` without quoting; a null side is written as `null`."""
    return F.concat(
        F.coalesce(as_col(key), F.lit(NULL_TEXT)),
        F.lit(sep),
        F.coalesce(as_col(value), F.lit(NULL_TEXT)),
    )


def line_md5(lines) -> Column:
    """Lowercase hex MD5 of an array of lines, each ended by a line feed."""
    return F.md5(F.concat(F.array_join(as_col(lines), "\n"), F.lit("\n")))


def split_lines(text) -> Column:
    """Split text into lines at LF, CRLF or a lone CR.

    A final line end starts no line and empty text has no lines; empty lines
    between line ends are kept. Returns an array (null for null input).
    """
    t = as_col(text)
    body = F.regexp_replace(t, r"(\r\n|\r|\n)\z", "")
    return F.when(t.isNull(), F.lit(None)).when(
        F.length(t) == 0, F.array().cast("array<string>")
    ).otherwise(F.split(body, r"\r\n|\r|\n", -1))

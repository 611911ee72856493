"""Column expressions. Every function returns a `Column` evaluated JVM-side."""

from kvflow.functions.hashing import hash_bucket, md5_prefix_number, seeded_triple
from kvflow.functions.text import (
    decode_utf8,
    format_line,
    line_md5,
    split_lines,
    utf8_ok,
)

__all__ = [
    "decode_utf8",
    "format_line",
    "hash_bucket",
    "line_md5",
    "md5_prefix_number",
    "seeded_triple",
    "split_lines",
    "utf8_ok",
]

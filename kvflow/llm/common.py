"""Helpers shared by the operators: stored intermediate tables and batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from kvflow.session import new_work_dir

BATCH_CHARS = 1_000_000  # texts handled at once in a task; bounds its numpy arrays


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the cluster's shared folder and read back.

    Cuts the lineage so that lost executors cost no recomputation, and gives
    Spark the table's true size, by which it decides whether to broadcast it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(texts: list[str | None], limit: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges [start, stop) of `texts` of at most `limit` characters together,
    or one text where it alone is longer. Null texts have no characters."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def cut_text(text: str, limit: int = BATCH_CHARS, most: int | None = None) -> list[str]:
    """`text` in parts of about `limit` characters that join to it again.

    Each cut lies just before a space that a non-space follows, where no word
    and no tokenizer piece can span it. A longer run without one stays whole, or
    is cut anywhere after `most` characters.
    """
    parts, start = [], 0
    while len(text) - start > limit:
        at = start + limit
        while True:
            at = text.find(" ", at)
            if at < 0 or at + 1 >= len(text):
                at = len(text)
                break
            if not text[at + 1].isspace():
                break
            at += 1
        at = min(at, start + most) if most else at
        parts.append(text[start:at])
        start = at
    if start < len(text) or not parts:
        parts.append(text[start:])
    return parts


def unused_names(columns: list[str], *names: str) -> list[str]:
    """`names`, each with as many underscores before it as keep it apart from `columns`."""
    taken = {c.lower() for c in columns}
    out = []
    for name in names:
        while name in taken:
            name = "_" + name
        out.append(name)
    return out

"""Repair a folder of chunk files: replace damaged ones and add missing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8
from kvflow.session import materialize
from kvflow.sources.files import create_file, file_name_of, filesystem_of


def damaged(content, size: int) -> Column:
    """True for a file with fewer than `size` lines, or whose last line has no end."""
    lines = F.regexp_count(decode_utf8(content), F.lit("\n"))
    return (lines < size) | (F.coalesce(F.hex(F.substring(content, -1, 1)), F.lit("")) != "0A")


def files_to_repair(names: DataFrame, present: DataFrame, size: int) -> DataFrame:
    """`names` (a row for each `file_name` that should exist) with the `path` and `md5` of
    each present file of that name, and its `state`: kept, rewritten or added."""
    found = present.select(
        "path", file_name_of("path").alias("file_name"), damaged("content", size).alias("damaged"), F.md5("content").alias("md5")
    )
    state = F.when(F.col("path").isNull(), "added").when(F.col("damaged"), "rewritten").otherwise("kept")
    return names.join(found, "file_name", "left").withColumn("state", state).drop("damaged")


def write_repaired(chunks: DataFrame, folder: str, aside: str) -> DataFrame:
    """Write the `body` of each of `chunks`, which `files_to_repair` found damaged or missing.

    A damaged file is first moved to `aside`, a new folder outside `folder`. Returns
    the rows without `body`, with the `md5` of the new file. A retried task finds
    its damaged files moved already and replaces nothing whole.
    """

    def write(batches):
        import hashlib

        import pyarrow as pa

        filesystem, base = filesystem_of(folder)
        moved = filesystem_of(aside)[1]
        filesystem.create_dir(moved, recursive=True)
        for batch in batches:
            digests = []
            for name, path, body in zip(*[batch.column(c).to_pylist() for c in ("file_name", "path", "body")]):
                target = filesystem_of(path)[1] if path else f"{base}/{name}"
                if path:
                    kept = f"{moved}/{hashlib.md5(target.encode()).hexdigest()}-{name}"
                    if not filesystem.get_file_info(kept).is_file:
                        filesystem.move(target, kept)
                create_file(filesystem, target, (body + "\n").encode("utf-8"))
                with filesystem.open_input_stream(target) as stream:
                    digests.append(hashlib.md5(stream.read()).hexdigest())
            rows = batch.drop_columns(["body"])
            yield rows.set_column(rows.schema.get_field_index("md5"), "md5", pa.array(digests, pa.string()))

    return materialize(chunks.mapInArrow(write, chunks.drop("body").schema))

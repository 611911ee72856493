"""Record-level transforms: identity, decoding, projection, value mapping.

A record frame has the message-log source columns: key and value as bytes,
plus topic, partition and offset, which together are the record's identity.
The same record can land more than once; those rows are identical, so
`distinct_records` keeps one of each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kvflow.functions import decode_utf8, split_lines, utf8_ok
from kvflow.functions.util import as_col
from kvflow.operators.numbering import group_starts
from kvflow.operators.util import distinct_in_order, floor_div
from kvflow.sources.files import file_lines

IDENTITY = ("topic", "partition", "offset")


def distinct_records(df: DataFrame, cols=None, identity=IDENTITY, ordered: bool = False) -> DataFrame:
    """One row per record identity, with the identity and `cols` (default all).

    Landed copies of a record are identical rows, so a plain `distinct` over
    the needed columns drops them; it hashes (binary columns included) and
    shuffles only those columns. With `ordered`, the records are also sorted by
    identity over all tasks, within the same shuffle.
    """
    keep = list(dict.fromkeys([*identity, *(df.columns if cols is None else cols)]))
    if ordered:
        # Ranges are cut between identities, so copies meet in one task.
        return distinct_in_order(df.select(*keep).repartitionByRange(*identity), keep).sortWithinPartitions(*identity)
    return df.select(*keep).distinct()


def file_records(files: DataFrame, first_offset: int = 0, partitions: int = 6, run: int = 10_000) -> DataFrame:
    """The lines of `files` (`path`, `content`) with the place that a message log gives
    new records: path, line_no, value, partition and offset.

    Offsets rise with path and line number from `first_offset` on; each is used once
    over all partitions, which so have gaps. Runs of up to `run` consecutive lines of
    a file share a partition. Only one row per file is shuffled to number the lines,
    unless there are too many files to broadcast their numbers.
    """
    lines = F.size(split_lines(decode_utf8("content")))
    starts = group_starts(files.select("path", lines.alias("n")), "path")
    dealt = F.pmod(F.xxhash64(F.col("path"), floor_div("line_no", run)), F.lit(partitions)).cast("int")
    return file_lines(files.join(starts, "path"), keep=["start"]).select(
        "path", "line_no", F.col("line").alias("value"), dealt.alias("partition"), (F.col("start") + F.col("line_no") - 1 + first_offset).alias("offset")
    )


def decode_kv(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Replace byte key and value columns by their UTF-8 text."""
    return df.withColumns({key: decode_utf8(key), value: decode_utf8(value)})


def decode_records(df: DataFrame) -> DataFrame:
    """One row per record with decoded text and well-formedness flags."""
    recs = distinct_records(df, ["key", "value"])
    return recs.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        utf8_ok("key").alias("key_ok"),
        utf8_ok("value").alias("value_ok"),
    )


def drop_metadata(df: DataFrame) -> DataFrame:
    """Keep only key and value, every row kept."""
    return df.select("key", "value")


def encode_kv(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Text key and value back to UTF-8 bytes for a topic sink; nulls kept."""
    return df.withColumns({key: as_col(key).cast("binary"), value: as_col(value).cast("binary")})


def encode_records(df: DataFrame) -> DataFrame:
    """Decode then re-encode each record: ill-formed bytes become EF BF BD."""
    recs = distinct_records(df, ["key", "value"])
    return encode_kv(decode_kv(recs)).select("topic", "partition", "offset", "key", "value")


def map_values(df: DataFrame, fn: Callable[[Column], Column], value: str = "value") -> DataFrame:
    """Apply a one-to-one function to the value column, keeping everything else.

    `fn` takes and returns a `Column`; a `pandas_udf` works too, but a built-in
    expression keeps the work inside whole-stage code generation.
    """
    return df.withColumn(value, fn(F.col(value)))


def process_records(
    df: DataFrame,
    fn,
    schema: StructType | str | None = None,
    value: str = "value",
    piece_no: str = "piece_no",
) -> DataFrame:
    """Run a user function that emits zero, one or many records per input.

    Two forms:

    * `fn(Column) -> Column` of array type, with `schema=None`: each element
      of the array becomes one output row whose `value` is the element, and
      `piece_no` is its 1-based position. This runs JVM-side.
    * `fn(pandas.DataFrame) -> pandas.DataFrame` with an output `schema`: the
      function gets Arrow batches of whole rows through `mapInPandas` and may
      emit any rows matching `schema`.
    """
    if schema is None:
        others = [c for c in df.columns if c != value]
        exploded = df.select(*others, F.posexplode(fn(F.col(value))).alias("_pos", value))
        return exploded.withColumn(piece_no, (F.col("_pos") + 1).cast("int")).drop("_pos")

    def run(batches):
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def triple_fields(value: Column) -> Column:
    """Split '(a,b,c)' text into its comma-separated pieces.

    One leading '(' and one trailing ')' are dropped when present; the rest is
    split at every comma, so empty text gives one empty piece and a null value
    gives no pieces.
    """
    inner = F.regexp_replace(F.regexp_replace(value, r"\A\(", ""), r"\)\z", "")
    return F.split(inner, ",", -1)


def record_trace(df: DataFrame, stage: str) -> DataFrame:
    """Audit rows for every processed element, tagged with the stage name."""
    return df.select(
        F.lit(stage).alias("stage"),
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )

"""Reports over folders of files (rows shaped like Spark's binaryFile source)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8, split_lines
from kvflow.operators.numbering import DEFAULT_BLOCK
from kvflow.operators.ordered import previous_within
from kvflow.session import materialize
from kvflow.sources.files import file_name_of

COPY_SALTS = 16
BOM_HEX = "EFBBBF"  # UTF-8 byte-order mark
SAMPLE_NAME_PATTERN = r"\A(.+)_([0-9]+)_sample\.csv\z"  # greedy writer: the last '_<n>_sample.csv' wins


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def landing_file_profile(files: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, line-end style, BOM, UTF-8 validity, copies.

    Line ends are LF, CRLF or a lone CR. `n_same_content` counts files with
    identical bytes (by MD5). Content is read once; the per-file rows are
    joined to copy counts aggregated from them (partial aggregation, so a
    content with many copies is counted on many tasks).
    """
    text = decode_utf8("content")
    lines = split_lines(text)
    n_crlf = _count(text, "\r\n")
    n_cr = _count(text, "\r") - n_crlf
    n_lf = _count(text, "\n") - n_crlf
    line_end = (
        F.when((n_crlf + n_cr + n_lf) == 0, F.lit("none"))
        .when((n_crlf == 0) & (n_cr == 0), F.lit("lf"))
        .when((n_lf == 0) & (n_cr == 0), F.lit("crlf"))
        .otherwise(F.lit("mixed"))
    )
    stats = files.select(
        "path",
        F.size(lines).cast("long").alias("n_lines"),
        F.size(F.filter(lines, lambda x: x == F.lit(""))).cast("long").alias("n_empty_lines"),
        line_end.alias("line_end"),
        (F.hex(F.substring("content", 1, 3)) == F.lit(BOM_HEX)).alias("has_bom"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("utf8_ok"),
        F.md5("content").alias("content_md5"),
    )
    # One small row per file: materialised once, so the file contents are
    # read a single time although the rows are joined with their own counts.
    stats = materialize(stats)
    copies = stats.groupBy("content_md5").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Many files may have the same bytes: they are spread over COPY_SALTS tasks.
    copies = copies.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(COPY_SALTS - 1))))
    salted = stats.withColumn("salt", F.pmod(F.xxhash64("path"), F.lit(COPY_SALTS)).cast("int"))
    return salted.join(copies, ["content_md5", "salt"], "left").select(
        "path", "n_lines", "n_empty_lines", "line_end", "has_bom", "utf8_ok", "content_md5",
        F.coalesce("n", F.lit(1)).cast("long").alias("n_same_content"),
    )


GAP_SPAN = 100_000  # missing chunk numbers listed at a time


def _names(files: DataFrame) -> DataFrame:
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return files.withColumn("name", name)


def classify_sink_files(files: DataFrame) -> DataFrame:
    """Per file: name, kind ('hidden', 'sample' or 'other'), writer, chunk_no."""
    f = _names(files)
    name = F.col("name")
    hidden = name.startswith(".") | name.startswith("_") | F.col("path").contains("/_temporary/")
    matches = name.rlike(SAMPLE_NAME_PATTERN)
    kind = F.when(hidden, F.lit("hidden")).when(matches, F.lit("sample")).otherwise(F.lit("other"))
    is_sample = kind == F.lit("sample")
    writer = F.when(is_sample, F.regexp_extract(name, SAMPLE_NAME_PATTERN, 1))
    chunk_no = F.when(is_sample, F.regexp_extract(name, SAMPLE_NAME_PATTERN, 2).try_cast("long"))
    return f.withColumn("kind", kind).withColumn("writer", writer).withColumn("chunk_no", chunk_no)


def sink_file_audit(files: DataFrame, size: int = 100) -> DataFrame:
    """Classify each file and check sample files hold exactly `size` whole lines."""
    c = classify_sink_files(files)
    n_lines = _count(decode_utf8("content"), "\n").cast("long")
    ends_lf = F.hex(F.substring("content", -1, 1)) == F.lit("0A")
    complete = (F.col("kind") == "sample") & F.coalesce(ends_lf, F.lit(False)) & (n_lines == size)
    return c.select("path", "name", "kind", "writer", "chunk_no", n_lines.alias("n_lines"), complete.alias("complete"))


def sink_chunk_gaps(files: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per writer: chunk numbers from 0 to its largest that have no file.

    Consecutive present numbers are paired with `previous_within`, and each
    gap expands to its missing numbers, so work grows with the output; a wide
    gap does so in spans of GAP_SPAN numbers. Numbers beyond 64 bits belong to no
    sequence (`sink_file_audit` lists such files without a number).
    """
    present = (
        classify_sink_files(files)
        .where((F.col("kind") == "sample") & F.col("chunk_no").isNotNull())
        .select("writer", "chunk_no")
        .distinct()
    )
    prev = previous_within(present, ["writer"], "chunk_no", block_size=block_size)
    low = F.coalesce(F.col("prev_chunk_no") + 1, F.lit(0).cast("long"))
    high = F.col("chunk_no") - 1
    gaps = prev.where(low <= high).select("writer", low.alias("low"), high.alias("high"))
    spans = gaps.select("writer", "high", F.explode(F.sequence("low", "high", F.lit(GAP_SPAN).cast("long"))).alias("low"))
    missing = F.sequence(F.col("low"), F.least(F.col("low") + (GAP_SPAN - 1), F.col("high")))
    return spans.select("writer", F.explode(missing).alias("missing_chunk_no"))


def sample_file_records(files: DataFrame) -> DataFrame:
    """The records in sample files: path, record_no (from 1), key, value, complete.

    A record starts at each line with a comma, its key before the first one; lines
    without a comma continue the value before them, as a value may hold line
    feeds, and are skipped at the start of a file. 'null' reads as null.
    `complete` is false for a last record that no line feed ends, as in a file
    that was cut off. Files that aren't samples are left out.
    """
    samples = classify_sink_files(files).where("kind = 'sample'").select("path", decode_utf8("content").alias("text"))
    ended = F.col("text").endswith("\n")
    lines = F.when(ended, F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    records = F.filter(F.split(lines, "\n(?=[^\n]*,)"), lambda r: r.contains(","))
    rows = samples.select("path", ended.alias("ended"), F.size(records).alias("n"), F.posexplode(records).alias("pos", "record"))
    field = {"key": F.substring_index("record", ",", 1), "value": F.expr("substring(record, locate(',', record) + 1)")}
    return rows.select(
        "path",
        (F.col("pos") + 1).cast("long").alias("record_no"),
        *[F.nullif(text, F.lit("null")).alias(name) for name, text in field.items()],
        (F.col("ended") | (F.col("pos") + 1 < F.col("n"))).alias("complete"),
    )


def compare_folders(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per file name in either listing (`path`, `content`): the MD5 of its bytes
    in each, null if absent, and whether both have the `same`."""
    sides = [
        side.select(file_name_of("path").alias("file_name"), F.md5("content").alias(name))
        for side, name in ((first, "md5_first"), (second, "md5_second"))
    ]
    same = F.coalesce(F.col("md5_first") == F.col("md5_second"), F.lit(False))
    return sides[0].join(sides[1], "file_name", "full").withColumn("same", same)


def present_names(listing: DataFrame) -> DataFrame:
    """Logical file names in a folder listing (see `file_name_of`)."""
    return listing.select(file_name_of("path").alias("name"))

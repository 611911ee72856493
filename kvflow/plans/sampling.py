"""The sampler and its evaluation: draws, chunks and sample files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions import decode_utf8, format_line, hash_bucket, md5_prefix_number
from kvflow.functions.hashing import DEFAULT_SEED
from kvflow.operators import chunks as ch
from kvflow.operators import sampling
from kvflow.operators.numbering import number_in_order
from kvflow.operators.util import floor_div
from kvflow.operators.records import distinct_records
from kvflow.plans.topics import DEMO_KV, DEMO_LINES, DEMO_NUM, SHIPPED_PERCENTAGE, SAMPLE_PERCENTAGE
from kvflow.session import materialize, new_work_dir
from kvflow.sources import bucketed, tables
from kvflow.sources.containers import pack_texts, read_packed
from kvflow.sources.files import file_lines, read_chunk_files, with_files_written, write_chunk_files, write_if_absent
from kvflow.sources.repair import files_to_repair, write_repaired
from kvflow.streaming.jobs import doubled_value

SALTS = 4  # sub-shards per partition in the salted sampler
RECORD = ["topic", "partition", "offset"]
KV = ["key", "value"]


def _records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    rows = tables.load(spark, tables_dir, tables.TOPIC_RECORDS)
    return rows if topic is None else rows.where(F.col("topic") == F.lit(topic))


def _with_line(df: DataFrame) -> DataFrame:
    return df.withColumn("line", format_line(decode_utf8("key"), decode_utf8("value")))


def _file_names(df: DataFrame, run_id: str = ch.DEFAULT_RUN_ID, shard=("topic", "partition")) -> DataFrame:
    return df.withColumn("file_name", ch.chunk_file_name(ch.writer_name(run_id, *shard)))


def _write_and_report(chunks: DataFrame, folder: str) -> DataFrame:
    """Write one file for each chunk, and return the chunks without their bodies."""
    return materialize(with_files_written(chunks, folder))


def random_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's repeatable bucket in 0..99."""
    recs = distinct_records(_records(spark, tables_dir), [])
    return sampling.with_bucket(recs)


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable 10 percent sample of all records, decoded."""
    kept = sampling.bernoulli_sample(_records(spark, tables_dir), SAMPLE_PERCENTAGE)
    return distinct_records(kept, KV).select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def sample_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-kv records flagged with the 10 percent sample, written to two
    folders (sampled=true / sampled=false) in one pass and read back."""
    recs = distinct_records(_records(spark, tables_dir, DEMO_KV), KV)
    tapped = sampling.sample_tap(recs, SAMPLE_PERCENTAGE).select(
        "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "sampled"
    )
    folder = new_work_dir(spark, "sample_tap")
    tapped.write.mode("append").partitionBy("sampled").parquet(folder)
    # The schema is given, as an empty topic leaves no file to infer it from.
    return spark.read.schema(tapped.schema).parquet(folder).select(*tapped.columns)


def sample_sizes_by_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records kept at 0, 1, 10, 50 and 100 percent."""
    return sampling.sample_sizes_by_percentage(_records(spark, tables_dir))


def sample_estimated_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: the 10 percent sample size and the record count it implies."""
    return sampling.sample_estimated_totals(_records(spark, tables_dir), SAMPLE_PERCENTAGE)


def sample_field_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demo-kv triple field: mean over all valid records against the mean
    over the 10 percent sample, with a z score, to check that drawing by
    identity hash does not bias the sample."""
    from kvflow.operators.validation import validate_triples

    recs = distinct_records(_records(spark, tables_dir, DEMO_KV), ["value"])
    valid = validate_triples(recs).where("valid")
    drawn = sampling.in_sample(SAMPLE_PERCENTAGE, (F.lit(DEMO_KV), "partition", "offset"))
    return sampling.field_balance(valid.withColumn("sampled", drawn), ["a", "b", "c"])


def sampler_file_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demo-kv partition and UTC hour of log time: records landed and
    100-record sample files completed at the shipped 100 percent setting, a
    file counting in the hour its closing record was logged. Shows whether
    the sampler's file output keeps pace with the feed."""
    from kvflow.operators.log_health import utc_hour

    recs = _records(spark, tables_dir, DEMO_KV).select(*RECORD, "timestamp")
    numbered = ch.count_chunks(recs)
    closes = (F.col("seq") % ch.DEFAULT_SIZE) == ch.DEFAULT_SIZE - 1
    return numbered.groupBy("partition", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(closes).alias("n_files")
    )


def shard_leftovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per demo-kv partition: read, sampled, written in full chunks, pending."""
    rows = _records(spark, tables_dir, DEMO_KV)
    recs = rows.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    kept = sampling.in_sample(SAMPLE_PERCENTAGE, (F.lit(DEMO_KV), "partition", "offset"))
    per = recs.groupBy("partition").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_records"), F.count_if(kept).alias("n_kept")
    )
    return per.select(
        "partition",
        F.col("n_rows").cast("long"),
        "n_records",
        "n_kept",
        floor_div("n_kept", ch.DEFAULT_SIZE).alias("n_full_chunks"),
        (F.col("n_kept") % ch.DEFAULT_SIZE).cast("long").alias("n_pending"),
    )


def count_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sampled record's position and 100-record chunk in its partition."""
    kept = sampling.bernoulli_sample(_records(spark, tables_dir).select("topic", "partition", "offset"), SAMPLE_PERCENTAGE)
    return ch.count_chunks(kept).select("topic", "partition", "offset", "seq", "chunk_no", "full")


def chunk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled records per 100-record chunk, partial last chunks included."""
    kept = sampling.bernoulli_sample(_records(spark, tables_dir).select("topic", "partition", "offset"), SAMPLE_PERCENTAGE)
    return ch.chunk_counts(kept.distinct())


def chunk_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text body of every sampled chunk, partial last chunks included."""
    kept = sampling.bernoulli_sample(_records(spark, tables_dir).select(*RECORD, *KV), SAMPLE_PERCENTAGE)
    numbered = _with_line(ch.count_chunks(kept))
    return ch.chunk_bodies(numbered).select("topic", "partition", "chunk_no", "body")


def chunk_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names of the full 100-record chunks of demo-kv, every record kept."""
    recs = _records(spark, tables_dir, DEMO_KV).select("topic", "partition", "offset").distinct()
    full = ch.chunk_counts(recs, include_partial=False)
    return _file_names(full).select("partition", "chunk_no", "file_name")


def salted_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-num chunks per salted sub-shard, so a hot partition spreads out."""
    recs = _records(spark, tables_dir, DEMO_NUM).select("topic", "partition", "offset")
    salted = recs.withColumn("salt", (md5_prefix_number("salt", F.col("partition"), F.col("offset")) % SALTS).cast("int"))
    numbered = ch.count_chunks(salted, shard_cols=("partition", "salt")).where("full")
    per_chunk = numbered.groupBy("partition", "salt", "chunk_no").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return _file_names(per_chunk, shard=(F.lit(DEMO_NUM), "partition", "salt")).select(
        "partition", "salt", "chunk_no", "n_records", "first_offset", "last_offset", "file_name"
    )


def sample_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable 10 percent sample of demo-kv as 100-record chunks, partial
    last chunks included, with file names and body digests."""
    kept = sampling.bernoulli_sample(_records(spark, tables_dir, DEMO_KV).select(*RECORD, *KV), SAMPLE_PERCENTAGE)
    bodies = ch.chunk_bodies(_with_line(ch.count_chunks(kept)))
    return _file_names(bodies).select(
        "partition", "chunk_no", "n_records", "first_offset", "last_offset", "file_name", "body_md5"
    )


def double_then_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double demo-num values, sample 10 percent, write full 100-record files."""
    rows = _records(spark, tables_dir, DEMO_NUM)
    doubled = rows.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        doubled_value(decode_utf8("value")).alias("value"),
    )
    kept = sampling.bernoulli_sample(doubled, SAMPLE_PERCENTAGE)
    numbered = ch.count_chunks(kept).where("full")
    lines = numbered.withColumn("line", format_line("key", "value"))
    chunks = _file_names(ch.chunk_bodies(lines))
    report = _write_and_report(chunks, new_work_dir(spark, "double_then_sample"))
    return report.select("partition", "chunk_no", "n_records", "file_name", "body_md5")


def sample_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample landed text lines at 10 percent by (path, line number) and roll
    them, in path and line order, into full 100-line files."""
    files = tables.load(spark, tables_dir, tables.LANDING_FILES)
    lines = file_lines(files)
    kept = lines.where(hash_bucket(DEFAULT_SEED, F.col("path"), F.col("line_no")) < SAMPLE_PERCENTAGE)
    numbered = number_in_order(kept, "path", "line_no", total_col="_total")
    chunk_no = floor_div("seq", ch.DEFAULT_SIZE)
    full = numbered.withColumn("chunk_no", chunk_no).where(F.col("chunk_no") < floor_div("_total", ch.DEFAULT_SIZE))
    text = full.withColumn("line", format_line(F.lit(None).cast("string"), "line"))
    parts = F.array_sort(F.collect_list(F.struct("seq", "line", "path", "line_no")))
    grouped = text.groupBy("chunk_no").agg(F.count(F.lit(1)).alias("n_records"), parts.alias("_p"))
    chunks = grouped.select(
        "chunk_no",
        "n_records",
        F.col("_p")[0]["path"].alias("first_path"),
        F.col("_p")[0]["line_no"].alias("first_line_no"),
        F.array_join("_p.line", "\n").alias("body"),
        F.md5(F.concat(F.array_join("_p.line", "\n"), F.lit("\n"))).alias("body_md5"),
        ch.chunk_file_name(F.lit(f"{ch.DEFAULT_RUN_ID}-landing"), "chunk_no").alias("file_name"),
    )
    report = _write_and_report(chunks, new_work_dir(spark, "sample_text_files"))
    return report.select("chunk_no", "n_records", "first_path", "first_line_no", "body_md5")


def full_chunk_files(spark: SparkSession, tables_dir: str, topic: str, percentage: float = SHIPPED_PERCENTAGE) -> DataFrame:
    kept = sampling.bernoulli_sample(_records(spark, tables_dir, topic).select(*RECORD, *KV), percentage)
    numbered = _with_line(ch.count_chunks(kept).where("full"))
    return _file_names(ch.chunk_bodies(numbered))


def write_chunk_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each full 100-record chunk of demo-lines as one file; report the
    files as read back from storage."""
    folder = new_work_dir(spark, "write_chunk_files")
    write_chunk_files(full_chunk_files(spark, tables_dir, DEMO_LINES), folder, report=False)
    files = read_chunk_files(spark, folder)
    n_newlines = F.regexp_count(decode_utf8("content"), F.lit("\n")).cast("long")
    return files.select("file_name", F.col("length").alias("n_bytes"), n_newlines.alias("n_newlines"), F.md5("content").alias("md5"))


def _present_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.SINK_FILES)


def write_if_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add demo-kv's full chunk files to a folder holding `sink_files`, writing
    only names that are absent; report the folder after the write."""
    present = _present_listing(spark, tables_dir)
    folder = new_work_dir(spark, "write_if_absent")
    write_if_absent(full_chunk_files(spark, tables_dir, DEMO_KV), present, folder)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    old = present.select(name.alias("name"), F.lit("present").alias("origin"), F.col("length").alias("n_bytes"), F.md5("content").alias("md5"))
    new = read_chunk_files(spark, folder).select(
        F.col("file_name").alias("name"), F.lit("new").alias("origin"), F.col("length").alias("n_bytes"), F.md5("content").alias("md5")
    )
    return old.unionByName(new)


def sample_to_files_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rerun of the 100 percent demo-kv sampler against a folder holding
    `sink_files`: only absent file names are written."""
    present = _present_listing(spark, tables_dir)
    folder = new_work_dir(spark, "sample_to_files_rerun")
    flagged = write_if_absent(full_chunk_files(spark, tables_dir, DEMO_KV), present, folder)
    return flagged.select("partition", "chunk_no", "file_name", "written", "body_md5")


def sample_unseeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-kv sampled with a fresh random draw per record, as the original
    sampler does, into full 100-record files. The draw is materialised once
    (checkpoint) so retries and the write see the same sample."""
    recs = distinct_records(_records(spark, tables_dir, DEMO_KV), KV)
    kept = materialize(sampling.unseeded_sample(recs, SAMPLE_PERCENTAGE))
    numbered = _with_line(ch.count_chunks(kept, dedupe=False).where("full"))
    chunks = _file_names(ch.chunk_bodies(numbered))
    report = _write_and_report(chunks, new_work_dir(spark, "sample_unseeded"))
    return report.select("partition", "chunk_no", "n_records", "first_offset", "last_offset", "file_name", "body_md5")


def pack_sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """demo-kv's full 100-record samples in few container files: where each lies, and
    the digest of its bytes, read alone."""
    folder = new_work_dir(spark, "pack_sample_files")
    chunks = full_chunk_files(spark, tables_dir, DEMO_KV).select("partition", "chunk_no", "body")
    index = pack_texts(chunks, folder, ["partition", "chunk_no"])
    return read_packed(index, folder).withColumn("md5", F.md5("content")).drop("content")


def widen_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1 percent sample of all records, widened to 10 percent: only the missing
    buckets of the stored log are read and added."""
    folder = new_work_dir(spark, "widen_sample")
    records = _records(spark, tables_dir).select(*RECORD, *KV)
    bucketed.store_by_bucket(records, f"{folder}/log")
    for percentage in (1, 10):
        bucketed.widen_sample(spark, f"{folder}/log", f"{folder}/sample", percentage)
    return bucketed.read_sample(spark, f"{folder}/sample").select(*RECORD, *KV, F.col("drawn_at").cast("int"))


def repair_sample_folder(spark: SparkSession, tables_dir: str, present: DataFrame, folder: str, aside: str) -> DataFrame:
    """Rewrite demo-kv's damaged sample files in `folder` and add missing ones from the log.

    `present` lists the folder's files (`path`, `content`). Damaged ones are moved to
    `aside`. Only the samples to be written are put together again. Returns a row for
    each full chunk's file: partition, chunk_no, path, state and md5.
    """
    records = _records(spark, tables_dir, DEMO_KV)
    names = _file_names(ch.chunk_counts(records.select(*RECORD).distinct(), include_partial=False))
    found = materialize(files_to_repair(names.select("partition", "chunk_no", "file_name"), present, ch.DEFAULT_SIZE))
    wanted = found.where("state <> 'kept'")
    numbered = ch.count_chunks(records.select(*RECORD, *KV))
    numbered = numbered.join(wanted.select("partition", "chunk_no").distinct(), ["partition", "chunk_no"], "left_semi")
    bodies = ch.chunk_bodies(_with_line(numbered)).select("partition", "chunk_no", "body")
    written = write_repaired(wanted.join(bodies, ["partition", "chunk_no"]), folder, aside)
    return found.where("state = 'kept'").unionByName(written).drop("file_name")


# Reference SQL (DuckDB) over the landed tables, stating what the jobs above
# return. The bucket is the MD5 draw: first 8 hex digits, unsigned, mod 100.
_BUCKET = """(('0x' || substr(md5('42:' || topic || ':' || "partition" || ':' || "offset"), 1, 8))::BIGINT % 100)"""

RANDOM_BUCKET_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", CAST({_BUCKET} AS INTEGER) AS bucket FROM topic_records
"""

SAMPLE_SIZES_BY_PERCENTAGE_SQL = f"""
WITH b AS (SELECT DISTINCT topic, "partition", "offset", {_BUCKET} AS bucket FROM topic_records),
p AS (SELECT unnest([0, 1, 10, 50, 100]) AS percentage)
SELECT topic, CAST(percentage AS INTEGER) AS percentage, count(*) FILTER (WHERE bucket < percentage) AS n_kept
FROM b CROSS JOIN p GROUP BY topic, percentage
"""

SAMPLE_ESTIMATED_TOTALS_SQL = f"""
WITH b AS (SELECT DISTINCT topic, "partition", "offset", {_BUCKET} AS bucket FROM topic_records)
SELECT topic, count(*) FILTER (WHERE bucket < 10) AS n_sampled,
       CAST(count(*) FILTER (WHERE bucket < 10) AS DOUBLE) * 10.0 AS est_records
FROM b GROUP BY topic
"""

_KEPT_NUMBERED = f"""
WITH k AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records WHERE {_BUCKET} < 10),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS seq,
             count(*) OVER (PARTITION BY topic, "partition") AS total FROM k)
"""

COUNT_CHUNKS_SQL = (
    _KEPT_NUMBERED
    + """SELECT topic, "partition", "offset", seq, seq // 100 AS chunk_no, seq // 100 < total // 100 AS "full" FROM n"""
)

CHUNK_COUNTS_SQL = (
    _KEPT_NUMBERED
    + """SELECT topic, "partition", seq // 100 AS chunk_no, count(*) AS n_records FROM n GROUP BY topic, "partition", seq // 100"""
)

CHUNK_FILE_NAMES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'demo-kv'),
n AS (SELECT "partition", (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 100 AS chunk_no FROM r),
c AS (SELECT "partition", chunk_no FROM n GROUP BY "partition", chunk_no HAVING count(*) = 100)
SELECT "partition", chunk_no, 'run-2f6b1c0a-demo-kv-' || "partition" || '_' || chunk_no || '_sample.csv' AS file_name FROM c
"""

SHARD_LEFTOVERS_SQL = f"""
WITH r AS (SELECT "partition", "offset", count(*) AS copies, any_value({_BUCKET}) AS bucket
           FROM topic_records WHERE topic = 'demo-kv' GROUP BY "partition", "offset")
SELECT "partition", CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_records,
       count(*) FILTER (WHERE bucket < 10) AS n_kept,
       count(*) FILTER (WHERE bucket < 10) // 100 AS n_full_chunks,
       count(*) FILTER (WHERE bucket < 10) % 100 AS n_pending
FROM r GROUP BY "partition"
"""

SALTED_CHUNKS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'demo-num'),
s AS (SELECT *, CAST(('0x' || substr(md5('salt:' || "partition" || ':' || "offset"), 1, 8))::BIGINT % 4 AS INTEGER) AS salt FROM r),
n AS (SELECT *, (row_number() OVER (PARTITION BY "partition", salt ORDER BY "offset") - 1) // 100 AS chunk_no FROM s),
c AS (SELECT "partition", salt, chunk_no, count(*) AS n_records, min("offset") AS first_offset, max("offset") AS last_offset
      FROM n GROUP BY "partition", salt, chunk_no HAVING count(*) = 100)
SELECT *, 'run-2f6b1c0a-demo-num-' || "partition" || '-' || salt || '_' || chunk_no || '_sample.csv' AS file_name FROM c
"""

# The next statements decode text with DuckDB's decode(), which raises on
# ill-formed UTF-8 instead of repairing it; they state the result for inputs
# whose bytes are well-formed, and fail loudly otherwise.
_KV_LINE = """coalesce(decode(key), 'null') || ',' || coalesce(decode(value), 'null')"""

SAMPLE_SLICE_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records WHERE topic = 'demo-kv'),
k AS (SELECT "partition", "offset", {_KV_LINE} AS line FROM r WHERE {_BUCKET} < 10),
n AS (SELECT *, (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 100 AS chunk_no FROM k)
SELECT "partition", chunk_no, count(*) AS n_records, min("offset") AS first_offset, max("offset") AS last_offset,
       'run-2f6b1c0a-demo-kv-' || "partition" || '_' || chunk_no || '_sample.csv' AS file_name,
       md5(string_agg(line || chr(10), '' ORDER BY "offset")) AS body_md5
FROM n GROUP BY "partition", chunk_no
"""


def _full_chunk_files_sql(pct_filter: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records WHERE topic = 'demo-kv'),
k AS (SELECT "partition", "offset", {_KV_LINE} AS line FROM r WHERE {pct_filter}),
n AS (SELECT *, (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 100 AS chunk_no FROM k),
c AS (SELECT "partition", chunk_no, count(*) AS n_records, min("offset") AS first_offset, max("offset") AS last_offset,
             'run-2f6b1c0a-demo-kv-' || "partition" || '_' || chunk_no || '_sample.csv' AS file_name,
             md5(string_agg(line || chr(10), '' ORDER BY "offset")) AS body_md5
      FROM n GROUP BY "partition", chunk_no HAVING count(*) = 100)
"""


SAMPLE_TO_FILES_SQL = _full_chunk_files_sql("true") + """
SELECT "partition", chunk_no, n_records, first_offset, last_offset, file_name, body_md5 FROM c"""

SAMPLE_TO_FILES_RESUME_SQL = _full_chunk_files_sql(f"{_BUCKET} < 10") + """
SELECT "partition", chunk_no, n_records, file_name, body_md5 FROM c"""

COUNT_CHUNKS_STREAM_SQL = _full_chunk_files_sql(f"{_BUCKET} < 10") + """
SELECT "partition", chunk_no, n_records, first_offset, last_offset FROM c"""

SAMPLE_TO_FILES_RERUN_SQL = _full_chunk_files_sql("true") + """
SELECT "partition", chunk_no, file_name,
       NOT EXISTS (SELECT 1 FROM sink_files s WHERE s.path LIKE '%/' || c.file_name) AS written, body_md5 FROM c"""

SAMPLE_TAP_SQL = f"""
SELECT DISTINCT "partition", "offset", decode(key) AS key, decode(value) AS value, {_BUCKET} < 10 AS sampled
FROM topic_records WHERE topic = 'demo-kv'
"""

DOUBLE_THEN_SAMPLE_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records WHERE topic = 'demo-num'),
v AS (SELECT *, CASE WHEN regexp_full_match(hex(value), '(2B|2D)?(3[0-9])+') THEN try_cast(decode(value) AS BIGINT) END AS n
      FROM r),
d AS (SELECT *, CAST(CAST(CASE WHEN n::HUGEINT * 2 > 9223372036854775807 THEN n::HUGEINT * 2 - 18446744073709551616
                               WHEN n::HUGEINT * 2 < -9223372036854775808 THEN n::HUGEINT * 2 + 18446744073709551616
                               ELSE n::HUGEINT * 2 END AS BIGINT) AS VARCHAR) AS doubled FROM v),
t AS (SELECT "partition", "offset", coalesce(decode(key), 'null') || ',' || coalesce(doubled, 'null') AS line
      FROM d WHERE {_BUCKET} < 10),
n AS (SELECT *, (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 100 AS chunk_no FROM t)
SELECT "partition", chunk_no, count(*) AS n_records,
       'run-2f6b1c0a-demo-num-' || "partition" || '_' || chunk_no || '_sample.csv' AS file_name,
       md5(string_agg(line || chr(10), '' ORDER BY "offset")) AS body_md5
FROM n GROUP BY "partition", chunk_no HAVING count(*) = 100
"""

SAMPLER_FILE_RATE_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_records WHERE topic = 'demo-kv'),
n AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS seq FROM r)
SELECT "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS n_records,
       count(*) FILTER (WHERE seq % 100 = 99) AS n_files
FROM n GROUP BY "partition", date_trunc('hour', "timestamp")
"""

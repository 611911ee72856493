"""Jobs compared with their reference SQL, run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from kvflow.operators import consumers, log_health
from kvflow.plans import file_reports, log_reports, records, sampling, streams
from tests.conftest import rows_of

TABLES = ["topic_records", "landing_files", "consumer_commits", "topic_catalog", "sink_files"]

CASES = [
    (log_reports.invalid_utf8_report, log_reports.INVALID_UTF8_REPORT_SQL),
    (log_reports.duplicate_deliveries, log_health.DUPLICATE_DELIVERIES_SQL),
    (log_reports.partition_offset_ranges, log_health.PARTITION_OFFSET_RANGES_SQL),
    (log_reports.topic_hourly_volume, log_health.TOPIC_HOURLY_VOLUME_SQL),
    (log_reports.offset_gaps, log_health.OFFSET_GAPS_SQL),
    (log_reports.late_records, log_health.LATE_RECORDS_SQL),
    (log_reports.key_partition_consistency, log_health.KEY_PARTITION_CONSISTENCY_SQL),
    (log_reports.records_outside_catalog, log_health.RECORDS_OUTSIDE_CATALOG_SQL),
    (log_reports.consumer_lag, consumers.CONSUMER_LAG_SQL),
    (log_reports.commit_rewinds, consumers.COMMIT_REWINDS_SQL),
    (log_reports.commit_to_log_latency, consumers.COMMIT_TO_LOG_LATENCY_SQL),
    (sampling.random_bucket, sampling.RANDOM_BUCKET_SQL),
    (sampling.sample_sizes_by_percentage, sampling.SAMPLE_SIZES_BY_PERCENTAGE_SQL),
    (sampling.sample_estimated_totals, sampling.SAMPLE_ESTIMATED_TOTALS_SQL),
    (sampling.count_chunks, sampling.COUNT_CHUNKS_SQL),
    (sampling.chunk_counts, sampling.CHUNK_COUNTS_SQL),
    (sampling.chunk_file_names, sampling.CHUNK_FILE_NAMES_SQL),
    (sampling.shard_leftovers, sampling.SHARD_LEFTOVERS_SQL),
    (sampling.salted_chunks, sampling.SALTED_CHUNKS_SQL),
    (records.double_long_job, records.DOUBLE_LONG_SQL),
    (records.long_to_text_job, records.LONG_TO_TEXT_SQL),
    (records.format_triple_job, records.FORMAT_TRIPLE_SQL),
    (file_reports.sink_file_audit, file_reports.SINK_FILE_AUDIT_SQL),
    (file_reports.sink_chunk_gaps, file_reports.SINK_CHUNK_GAPS_SQL),
    (file_reports.landing_file_profile, file_reports.LANDING_FILE_PROFILE_SQL),
    (sampling.sample_slice, sampling.SAMPLE_SLICE_SQL),
    (sampling.sample_tap, sampling.SAMPLE_TAP_SQL),
    (sampling.sample_to_files_rerun, sampling.SAMPLE_TO_FILES_RERUN_SQL),
    (streams.sample_to_files, sampling.SAMPLE_TO_FILES_SQL),
    (streams.count_chunks_stream, sampling.COUNT_CHUNKS_STREAM_SQL),
    (records.parse_long_job, records.PARSE_LONG_SQL),
    (records.process_records_job, records.PROCESS_RECORDS_SQL),
    (records.validate_triples, records.VALIDATE_TRIPLES_SQL),
    (records.record_trace, records.RECORD_TRACE_SQL),
    (streams.pipe_topic, streams.PIPE_TOPIC_SQL),
    (streams.double_values, streams.DOUBLE_VALUES_SQL),
    (sampling.double_then_sample, sampling.DOUBLE_THEN_SAMPLE_SQL),
    (log_reports.resume_from_commits, log_reports.RESUME_FROM_COMMITS_SQL),
    (records.drop_metadata, records.DROP_METADATA_SQL),
    (records.synthetic_triples, records.SYNTHETIC_TRIPLES_SQL),
    (records.generate_triple_feed, records.GENERATE_TRIPLE_FEED_SQL),
    (records.quarantine_bad_numbers, records.QUARANTINE_BAD_NUMBERS_SQL),
    (sampling.sampler_file_rate, sampling.SAMPLER_FILE_RATE_SQL),
]


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    """Rows as a sorted multiset (copies of a row are kept)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    rel = con.sql(sql)
    expected = canon(rel.fetchall())
    got = canon(rows_of(job(spark, d), rel.columns))
    assert got == expected

"""Plan shapes that matter at scale: no needless shuffles, no Python in the
hot path, no single-partition or nested-loop steps, pushdown to the scan."""


import pytest
from kvflow.plans import file_reports, log_reports, records, sampling
from kvflow.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return tables.load(spark, odd_dir, tables.TOPIC_RECORDS)


@pytest.mark.parametrize(
    "job",
    [
        sampling.sample_slice,
        sampling.count_chunks,
        sampling.chunk_counts,
        sampling.salted_chunks,
        log_reports.duplicate_deliveries,
        log_reports.offset_gaps,
        log_reports.late_records,
        log_reports.consumer_lag,
        log_reports.heavy_hitter_keys,
        log_reports.key_partition_consistency,
        file_reports.sink_chunk_gaps,
        records.decode_records,
    ],
    ids=lambda f: f.__name__,
)
def test_no_single_task_steps(spark, odd_dir, job):
    p = plan(job(spark, odd_dir))
    for bad in ("SinglePartition", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_top_k_is_limited_before_the_shuffle(spark, odd_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = log_reports.heavy_hitter_keys(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p and "Partial" in p


def test_look_behind_reads_its_input_once(spark, odd_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in (log_reports.offset_gaps, log_reports.late_records, log_reports.duplicate_deliveries):
            p = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
            assert p.count("FileScan parquet") == 1, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_each_table_is_read_once(spark, odd_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job, scans in ((log_reports.heavy_hitter_keys, 1), (log_reports.consumer_lag, 2)):
            p = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
            assert p.count("FileScan parquet") == scans, job.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_sample_slice_pushes_its_topic_filter(spark, odd_dir):
    p = plan(sampling.sample_slice(spark, odd_dir))
    assert "EqualTo(topic,demo-kv)" in p
    assert "ReadSchema: struct<key:binary,value:binary,topic:string,partition:int,offset:bigint>" in p

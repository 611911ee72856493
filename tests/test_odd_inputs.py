"""Inputs that lack what a job usually finds: positions, bad values, any records at all."""

import pytest
from pyspark.sql import functions as F

from kvflow.operators import files, sketches
from kvflow.operators.numbering import number_within
from kvflow.plans import log_reports, records, sampling, streams

def land(spark, folder, rows):
    """Made-up records of (topic, partition, offset, value) as a table of landed records."""
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    full = table.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "partition",
        "offset",
        F.lit("2026-03-02").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    full.write.parquet(f"{folder}/topic_records.parquet")
    return str(folder)


def test_rows_without_a_place_are_an_error(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None)], "shard string, n long")
    with pytest.raises(Exception, match="null in column n"):
        number_within(rows, ["shard"], "n").collect()


def test_no_bad_numbers_and_no_records(spark, tmp_path):
    folder = land(spark, tmp_path, [("demo-num", 0, i, str(i)) for i in range(5)])
    assert records.quarantine_bad_numbers(spark, folder).count() == 0
    assert sampling.sample_tap(spark, folder).count() == 0


def test_two_topics_copied_into_one(spark, tmp_path):
    folder = land(spark, tmp_path, [(t, 0, i, f"{t}{i}") for t in ("a", "b") for i in range(20)])
    # Made-up catalog in which both topics share an output.
    catalog = spark.createDataFrame([("a", "out"), ("b", "out")], "topic string, output_topic string")
    catalog.write.parquet(f"{folder}/topic_catalog.parquet")
    found = streams.multi_topic_pipe(spark, folder).collect()
    assert sorted((r["src_topic"], r["value"]) for r in found) == sorted((t, f"{t}{i}") for t in ("a", "b") for i in range(20))


def test_quantiles_of_large_neighbouring_integers(spark):
    values = spark.range(1000).select(F.lit(0).alias("partition"), (F.col("id") + (1 << 60)).cast("string").alias("value"))
    for r in sketches.approx_value_quantiles(values).collect():
        assert abs(r["value"] - (1 << 60) - r["q"] * 1000) <= 10


def test_a_wide_gap_of_chunk_numbers(spark):
    rows = [("file:/x/w_0_sample.csv",), ("file:/x/w_2500000_sample.csv",), ("file:/x/w_99999999999999999999_sample.csv",)]
    found = files.sink_chunk_gaps(spark.createDataFrame(rows, "path string"))
    assert found.agg(F.count("*"), F.countDistinct("missing_chunk_no"), F.max("missing_chunk_no")).first() == (2499999, 2499999, 2499999)


def test_partition_skew_counts_each_record_once(spark, tmp_path):
    rows = [("t", 0, i, "x") for i in range(6)] + [("t", 0, 0, "x"), ("t", 1, 0, "x"), ("t", 1, 1, "x")]
    found = log_reports.partition_skew_report(spark, land(spark, tmp_path, rows)).collect()
    assert {tuple(r) for r in found} == {("t", 0, None, 6, 0.75, 6, 0.75), ("t", 1, None, 2, 0.25, 2, 0.25)}

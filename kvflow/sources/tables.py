"""Landed tables, one parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_RECORDS = "topic_records"
LANDING_FILES = "landing_files"
CONSUMER_COMMITS = "consumer_commits"
TOPIC_CATALOG = "topic_catalog"
SINK_FILES = "sink_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """Read table `name` as a stream: every file of the dataset is new input.

    The file stream source takes a folder, so the dataset's parquet files are
    matched by name inside `tables_dir`. `schema` declares the columns (default:
    the dataset's own).
    """
    batch = load(spark, tables_dir, name)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema or batch.schema).format("parquet")
    files = batch.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        reader = reader.option("path", tables_dir.rstrip("/")).option("pathGlobFilter", f"{name}.parquet")
    else:
        reader = reader.option("path", path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load()

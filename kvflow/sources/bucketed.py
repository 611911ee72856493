"""Records laid out by sample bucket, so that drawing p percent reads p percent of the bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.functions.hashing import DEFAULT_SEED
from kvflow.operators.records import IDENTITY
from kvflow.operators.sampling import bucket_of
from kvflow.sources.files import filesystem_of

BUCKETS = 100
SLOTS = 1 << 20  # places within a bucket
TASK_BYTES = 32 << 20
ROW_BYTES = 32  # what a row takes besides its texts


def store_by_bucket(records: DataFrame, folder: str, seed=DEFAULT_SEED, task_bytes: int = TASK_BYTES) -> None:
    """Write each record once, into the sub-folder of its bucket.

    Buckets are dealt in order over tasks of equal size, each of about `task_bytes`
    of keys and values or less, so that a task's memory doesn't grow with the log.
    """
    sizes = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in records.dtypes if t in ("string", "binary")]
    total = records.agg(F.sum(sum(sizes, F.lit(ROW_BYTES)).cast("long"))).first()[0] or 0
    tasks = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // task_bytes))
    slot = F.pmod(F.xxhash64(*IDENTITY), F.lit(SLOTS))  # spreads a bucket that several tasks share
    task = F.expr(f"cast((bucket * {SLOTS} + slot) * {tasks} div {BUCKETS * SLOTS} AS int)")
    placed = records.withColumns({"bucket": bucket_of(seed=seed), "slot": slot}).withColumn("task", task).drop("slot")
    # Copies of a record are in one task already.
    once = placed.repartitionById(tasks, F.col("task")).distinct()
    once.drop("task").write.mode("overwrite").partitionBy("bucket").parquet(folder)


def drawn_percentages(folder: str) -> list[int]:
    """The percentages at which the sample in `folder` was drawn and widened so far."""
    from pyarrow import fs

    filesystem, base = filesystem_of(folder)
    found = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    steps = [i.path for i in found if i.base_name.startswith("drawn_at=")]
    return sorted(int(p.split("=")[-1]) for p in steps if filesystem.get_file_info(f"{p}/_SUCCESS").is_file)


def widen_sample(spark: SparkSession, log_folder: str, sample_folder: str, percentage: int) -> None:
    """Raise the sample in `sample_folder` to `percentage` of the records that
    `store_by_bucket` wrote. Only buckets that it lacks are read and added."""
    drawn = max(drawn_percentages(sample_folder), default=0)
    if percentage > drawn:
        missing = spark.read.parquet(log_folder).where((F.col("bucket") >= drawn) & (F.col("bucket") < percentage))
        missing.drop("bucket").write.mode("overwrite").parquet(f"{sample_folder}/drawn_at={percentage}")


def read_sample(spark: SparkSession, sample_folder: str) -> DataFrame:
    """The sample's records, with the percentage at which each was added as `drawn_at`."""
    return spark.read.parquet(sample_folder)

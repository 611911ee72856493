"""The document pipeline: from raw documents to packed training sequences.

STAGES lists its steps in order. Each takes the session, the documents that
the step before kept, and the folder with the other tables; each result is
written as Parquet and read again by the next. All but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm import circulant_minhash, language_id, line_dedup, packing, winnowing
from kvflow.llm.common import stored, unused_names
from kvflow.llm.jobs import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; `lang` is kept as given."""
    models = language_id.train(docs, "text", "lang")
    found = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), models)
    return found.where(~F.col("rejected")).select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that mark their source's pages; `n_chars` follows the text."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles.
    Rows count by themselves, so copies go even if they repeat an id or have none."""
    (row,) = unused_names(docs.columns, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = circulant_minhash.near_duplicates(numbered, key=row, words=5, percent=80)
    return numbered.join(found.where(~F.col("kept")).select(row), row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark passages over a twentieth of their words."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return winnowing.contamination(docs, benchmark).where(~F.col("contaminated")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), tokens=2048)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the `documents` table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Ready-made jobs: each applies one operator to its whole table.

Every job takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvflow.llm import (
    circulant_minhash,
    language_id,
    line_dedup,
    merkle,
    packing,
    prefix_forest,
    quality,
    sharding,
    token_transducer,
    warc,
    whitening,
    winnowing,
)
from kvflow.llm.common import stored

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """True for the third of the documents from which no model learns, and for those without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(True))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that over 8 percent of their source's pages carry."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of equal row counts, copies of a text together."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sharding.balanced_shards(docs, "doc_id", "text", shards=16).select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats passages of the benchmark items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return winnowing.contamination(docs, _table(spark, folder, "benchmark")).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by models of the labelled two thirds of the
    documents; `held_out` marks the third that they never see."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _held_out()
    models = language_id.train(docs.where(~held_out), "text", "lang")
    found = language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
    return found.drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs, and the one to keep of each."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return circulant_minhash.near_duplicates(docs, words=2, percent=80)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it has more than 512 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_transducer.token_counts(docs, tokenizer_file(), limit=512).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file(), tokens=2048)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to compressed web archives, and what their records say when read back."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return warc.read_archives(warc.write_archives(pages)).select(
        F.col("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return prefix_forest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), "vec_id", "embedding", k=5)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents with a tree for each language, checked against
    documents of which every third one has lost its capital letters."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    docs = _table(spark, folder, "documents").select(*columns)
    third = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    found = F.when(third, merkle.row_digest(*columns[:-1], lowered)).otherwise(F.col("leaf"))
    leaves = docs.withColumn("leaf", merkle.row_digest(*columns)).select("doc_id", "lang", "leaf", found.alias("found"))
    proofs = merkle.with_proofs(leaves, leaf="leaf", order="doc_id", group="lang")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), merkle.folded(F.col("found"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 principal components of every vector, with variance 1 and no correlations.

    Entries count in steps of a 64th, from a million on."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    return whitening.whiten(vectors.where(finite).select("vec_id", steps.alias("steps")), "vec_id", "steps")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, as the labels of two thirds of the documents teach it;
    `held_out` marks the third that they leave out."""
    docs = _table(spark, folder, "documents").select("doc_id", _held_out().alias("held_out"), "text")
    rows = stored(quality.with_statistics(docs), "statistics")
    # One label for each document, however often it is labelled; none where the labels are split evenly.
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.avg("quality").alias("share")).where("share <> 0.5")
    labelled = rows.where(~F.col("held_out")).join(labels, "doc_id").withColumn("label", F.round("share").cast("int"))
    return quality.with_scores(rows, quality.train(labelled, "label"))

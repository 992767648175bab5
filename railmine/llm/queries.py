"""The operators over whole tables: each function takes a session and the folder of the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmine.llm import divergence, jaccard, licences, nearest, packing, passages, private_data, quality, repeats, token_counts, toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th vector."""
    vectors = nearest.integer_vectors(read(spark, data_dir, "embeddings"))
    return nearest.top_neighbours(vectors, F.col("vec_id") % 20 == 0)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and a digest of the items' ids."""
    found = passages.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out ones."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, read(spark, data_dir, "labels").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack(packing.token_pieces(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.linked_components(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = private_data.find_private_data(read(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licences.find_licences(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out ones."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out())))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that each has most in excess."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    found = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), (F.size("runs") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it has kept, written as Parquet in between: toxic documents go, one
document of each group of near copies stays, documents with benchmark passages go, personal data is masked,
and the rest is packed into sequences. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmine.llm import jaccard, packing, passages, private_data, toxicity
from railmine.llm.queries import held_out, read, tokenizer_file
from railmine.session import cut_lineage, new_stage_path, stage_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels").where(~held_out()))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any row if none has an id.

    Repeated rows and rows without an id are copies like all others. A row without words is a copy only of rows
    with the same id and text; without an id it stays.
    """
    rows, ids = docs.agg(F.count("*"), F.countDistinct("doc_id")).first()
    if rows == ids:
        copies = cut_lineage(jaccard.linked_components(docs).where("doc_id != component_id").select("doc_id"))
        return docs.join(_small(copies), "doc_id", "left_anti").select(*docs.columns)
    # Ids don't tell the rows apart, so rows get numbers; these are written, since another scan could number them otherwise.
    path = new_stage_path(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = jaccard.linked_components(numbered.select(F.col("key").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "key")
    members = groups.join(numbered.select("key", "row.doc_id", F.md5("row.text").alias("digest")), "key")
    wordless = F.when((F.col("n_shingles") == 0) & F.col("doc_id").isNotNull(), F.struct("doc_id", "digest"))
    members = members.withColumn("wordless", wordless).withColumn("linked", F.when(F.col("wordless").isNull(), F.col("component_id")))
    members = cut_lineage(members.select("key", "doc_id", "wordless", "linked"))
    first = members.groupBy("wordless", "linked").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    copies = cut_lineage(members.select("key").join(first.select("first.key"), "key", "left_anti"))
    return numbered.join(_small(copies), "key", "left_anti").select("row.*")


def _small(ids: DataFrame) -> DataFrame:
    """``ids``, to be broadcast if there are few enough."""
    return F.broadcast(ids) if ids.count() <= jaccard.BROADCAST_IDS else ids


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return passages.without_passages(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    masked = private_data.mask_private_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each run writes its tables to a folder of its own in shared storage."""
    docs = read(spark, sf_dir, "documents")
    folder = stage_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

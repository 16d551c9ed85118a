"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before kept and acts on its own findings: documents of
poor quality go, one document of each group of near-duplicates stays, secrets are masked, and what
is left is packed. Between stages the documents are written to the cluster's shared folder.
Documents without a doc_id are filtered and masked like any other; their text tells them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import classifier, packing, quality_rules, queries, secret_scan, simhash
from barsmith.llm.common import written

MIN_QUALITY = 0.3


def identified(docs: DataFrame) -> DataFrame:
    """The documents with a doc_id that is never null: the given one, last in order if null, and a digest of the text."""
    digest = F.coalesce(F.sha2("text", 256), F.lit(""))
    return docs.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), digest.alias("digest")))


def named(docs: DataFrame) -> DataFrame:
    """Identified documents with the doc_id they were given."""
    return docs.withColumn("doc_id", F.col("doc_id.doc_id"))


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the classifier scores MIN_QUALITY or more."""
    docs = identified(docs)
    ids = docs.select(F.col("doc_id").alias("id"), F.col("doc_id.doc_id").alias("doc_id"))
    labels = queries.quality_labels(spark, sf_dir).join(ids, "doc_id").select(F.col("id").alias("doc_id"), "quality")
    scores = classifier.quality_scores(docs, labels)
    return named(docs.join(scores.where(scores.score >= MIN_QUALITY), "doc_id", "left_semi"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules."""
    docs = identified(docs)
    return named(docs.join(quality_rules.quality_verdicts(docs).where("kept"), "doc_id", "left_semi"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group, and one row of it if it is repeated."""
    docs = identified(docs)
    groups = simhash.near_duplicates(docs)
    return named(docs.join(groups.where("doc_id = component_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in the texts by a mask, and counts their characters anew."""
    return named(secret_scan.mask_secrets(identified(docs))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences; one row per piece of a document."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

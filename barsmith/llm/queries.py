"""Corpus jobs over whole tables: each takes (spark, folder of the tables) and returns its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (
    bpe,
    classifier,
    embeddings,
    languages,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets as `kind:start:end` lists, with counts by kind and a digest of the known kinds."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    kinds = [kind for kind, *_ in secret_scan.KINDS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of_kind(*names):
        return lambda s: s.kind.isin(*names)

    known = F.filter("spans", of_kind(*kinds))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", of_kind(k))).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes."""
    dealt = sharding.shard(_table(spark, folder, "documents"), 16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    return warc.archive(_table(spark, folder, "pages"))


def toxicity_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a third of them is held out from learning."""
    labels = _table(spark, folder, "labels").where(_fold(3) != 1)
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn quality from; a fifth of the documents is held out."""
    return _table(spark, folder, "labels").where(_fold(5) != 0)


def quality_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, held out or not."""
    scores = classifier.quality_scores(_table(spark, folder, "documents"), quality_labels(spark, folder))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    found = languages.languages(docs, docs.where(_fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "n_spans")

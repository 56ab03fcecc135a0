"""Jobs over the stored tables: each takes the session and the folder of tables.

Classifiers learn from the labels of four fifths of the ids; the rest are held out
to measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (bpe, credentials, jaccard_join, lexical_search, order_minhash, packing, quality_classifier, quality_rules,
                          repeated_text, sharding, simhash, toxicity)
from riskloom.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, tables, "documents"), vocabulary("word_bpe_49k.json"))


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and checksums of every text's ids and of the text they decode to."""
    return bpe.encode_documents(read_table(spark, tables, "documents"), vocabulary("byte_bpe_50k.tiktoken"), with_ids=False)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every text, before and after an edit, and how alike they are."""
    return order_minhash.edited_fingerprints(read_table(spark, tables, "documents"))


def quality_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality_rules.apply_quality_rules(read_table(spark, tables, "documents"))


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic."""
    labels = read_table(spark, tables, "labels").where(~held_out())
    return _predictions(toxicity.score_toxicity(read_table(spark, tables, "documents"), labels), 0.5)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints and the group of near copies that each document belongs to."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality."""
    labels = read_table(spark, tables, "labels").where(~held_out())
    return _predictions(quality_classifier.score_quality(read_table(spark, tables, "documents"), labels), 0.3)


def repeated_text_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that appear twice."""
    out = repeated_text.remove_repeats(read_table(spark, tables, "documents"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    shards = sharding.byte_shards(read_table(spark, tables, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds credentials."""
    found = credentials.find_secrets(read_table(spark, tables, "documents")).select("doc_id", "spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "format")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in ("assign", "access", "hex")], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that share most words with each benchmark item."""
    return lexical_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def shared_run_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that have 80% of their five-word runs in common."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents"))

"""From raw documents to packed training sequences, one stage after another.

Each stage takes all that the one before kept, as written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import credentials, packing, quality_classifier, repeated_text, simhash
from riskloom.llm.queries import vocabulary
from riskloom.session import job_dir
from riskloom.sources.tables import read_table

#: Bytes that a passage of just over 50 words reaches, unless nearly all are very short.
PASSAGE_BYTES = 250


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on all labels, rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id are one document; rows without an id count as one.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id"])


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that documents repeat; a character cut in half goes as well."""
    left = repeated_text.remove_repeats(docs, PASSAGE_BYTES).select(
        "doc_id", F.try_validate_utf8(F.col("kept").cast("string")).alias("_whole"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("_valid"))
    text = F.coalesce("_whole", F.regexp_replace("_valid", "�", ""))
    return (docs.drop("text", "n_chars").join(left.select(F.col("doc_id").alias("_id"), text.alias("text")),
                                              F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return credentials.hide_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table documents; what each returns is kept in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

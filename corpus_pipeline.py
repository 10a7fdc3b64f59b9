"""From raw documents to token identifiers: the stages of a training corpus, in order.

Every stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from orchard.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), COLUMNS)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text."""
    return exact_dedup.drop_copies(docs, COLUMNS)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs, COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources in proportion to their weights."""
    return mixing.draw_mix(docs, COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and check that decoding gives them back."""
    return byte_bpe.encode_checked(docs, byte_bpe.default_ranks())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_unlike),
    ("source mix", mix),
    ("token encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

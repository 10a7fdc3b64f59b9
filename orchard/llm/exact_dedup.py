"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text
ever kept.  A new batch is reduced to one candidate per digest, the candidates
already known are removed by a sort-merge anti-join, which reads the index
without shuffling it, and the rest is appended.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import cut_lineage, scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text without its ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


class DigestIndex:
    """A digest table at ``path``, which later sessions open again by the same arguments.

    ``buckets`` is fixed for the life of the index; by default it is the
    session's shuffle partition count when the index is made.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark, self.path = spark, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, candidates: DataFrame) -> None:
        """Append the ``(digest, keep_id)`` rows whose digest is not yet known."""
        new = candidates.join(self.read().hint("merge"), "digest", "left_anti")
        (
            new.select("digest", "keep_id").repartition(self.buckets, "digest")
            .write.bucketBy(self.buckets, "digest").sortBy("digest")
            .format("parquet").mode("append").saveAsTable(self.table)
        )


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a batch to the index and say for every row of it which document stays.

    Returns ``(id_col, keep_id, group_size, kept, digest)``, one row per input
    row.  Of equal new texts the one with the most code points stays, then the
    smallest id.  A text that an earlier batch brought keeps that batch's
    document, and none of the new rows.  ``group_size`` counts the batch's rows
    with the text.  Null texts equal empty ones.  Rows that repeat the id of
    the one that stays all count as kept; an empty batch gives no rows.
    """
    marked = cut_lineage(
        docs.select(
            F.col(id_col).alias("row_id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
        )
    )
    groups = cut_lineage(
        marked.groupBy("digest").agg(
            F.min(F.struct(-F.col("n_chars"), F.col("row_id"))).alias("best"), F.count(F.lit(1)).alias("group_size")
        ).select("digest", F.col("best.row_id").alias("keep_id"), "group_size")
    )
    index.add(groups)
    stays = cut_lineage(groups.drop("keep_id").join(index.read().hint("merge"), "digest"))
    # Both sides are stored tables, so adaptive execution can split a digest that many rows share.
    return marked.join(stays, "digest").select(
        F.col("row_id").alias(id_col), "keep_id", "group_size",
        F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )


def new_index(spark: SparkSession, id_type: str = "bigint") -> DigestIndex:
    """An empty index in the shared scratch folder."""
    return DigestIndex(spark, scratch_path(spark, "digests"), id_type=id_type)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text apart from white space, and which one stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return deduplicate(docs, new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The documents without exact copies, with the given columns.

    Rows that repeat both id and text count as copies.  Rows without an id
    stay, once per text.
    """
    found = deduplicate(docs, new_index(docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()))
    gone = found.filter(~F.col("kept")).select("doc_id", F.col("digest").alias("_digest"))
    marked = docs.select(*columns, text_digest(F.col("text")).alias("_digest"))
    return marked.join(gone, ["doc_id", "_digest"], "left_anti").dropDuplicates(["doc_id", "_digest"]).select(*columns)

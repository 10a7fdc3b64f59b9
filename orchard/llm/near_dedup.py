"""Near-duplicate groups by SimHash fingerprints and covering bit masks.

A covering family of masks guarantees that two fingerprints within the radius
agree on every bit of at least one mask, so each close pair shares a bucket and
none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value
from orchard.llm.words import LOWER, Texts, find_words, text_slices
from orchard.session import cut_lineage

HASH_SEED = 42


def shingle_hashes(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every word shingle of the texts, and the first shingle of each text.

    Shingles are lower-case words joined by single spaces.  A text with fewer
    words than ``size`` has one shingle of all its words, an empty one none.
    """
    words = find_words(texts)
    lengths = words.end - words.start + 1
    after = np.cumsum(lengths)
    spaced = np.full(int(after[-1]) if len(after) else 0, 32, np.uint8)
    inside = np.ones(len(spaced), bool)
    inside[after - 1] = False
    taken = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(taken, words.start, 1)
    np.add.at(taken, words.end, -1)
    spaced[inside] = LOWER[texts.data[np.cumsum(taken[:-1], dtype=np.int8).astype(bool)]]
    n_words = np.diff(words.first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(n_shingles)])
    position = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], n_shingles)
    last = position + np.repeat(np.minimum(n_words, size), n_shingles) - 1
    joined, begin, end = spaced.tobytes(), (after - lengths)[position].tolist(), (after[last] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(begin, end)), np.uint64, len(begin)), first


def simhash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the 64-bit value whose bits are set in over half of its hashes."""
    out = np.zeros(len(first) - 1, np.uint64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        votes = np.zeros((len(some), 64), np.int64)
        edges = np.append(first[some], first[-1])
        for k in range(0, len(some), 256):
            low, high = edges[k], edges[min(k + 256, len(some))]
            bits = np.unpackbits(hashes[low:high].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes[k : k + 256] = np.add.reduceat(bits, edges[k : min(k + 256, len(some))] - low, axis=0, dtype=np.int64)
        set_bits = 2 * votes > np.diff(edges)[:, None]
        out[some] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` of every document; the fingerprint's 64 bits are a bigint."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(*shingle_hashes(t, size)) for t in text_slices(batch.column(1))]
            bits = np.concatenate([np.zeros(0, np.uint64), *prints]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], [id_col, "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, fingerprint bigint")


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits of which one, at least, avoids any ``radius`` positions.

    Every bit position gets a nonzero vector of ``radius + 1`` binary digits and
    every nonzero vector v a mask of the positions whose vector has an odd
    overlap with v.  For any ``radius`` positions some v is orthogonal to all of
    their vectors.
    """
    vectors = range(1, 1 << (radius + 1))
    code = [vectors[i % len(vectors)] for i in range(64)]
    return [sum(1 << i for i, c in enumerate(code) if bin(c & v).count("1") % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join distinct fingerprints at most ``radius`` (1 or 2) bits apart.

    Two fingerprints that share a bucket alone are compared.  In a fuller bucket
    every member also names the values one bit away from it, outside the
    bucket's mask.  Members that name a common value are at most two bits apart,
    any two such members do name one, and a value has at most 65 namers, so the
    work stays in proportion to the members.  Links are a star per value, which
    joins the same fingerprints as all its pairs would.  With radius 1 the value
    itself must be a fingerprint, the center of its star.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(t).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks)])
    members = prints.select("fingerprint", F.explode(keys).alias("bucket")).select("fingerprint", "bucket.*")
    buckets = cut_lineage(
        members.groupBy("mask", "key").agg(
            F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
        ).filter("n > 1")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    pairs = buckets.filter((F.col("n") == 2) & near).select("a", "b")
    flips = F.array(*[F.array(*[F.lit(_signed(1 << i)) for i in range(64) if not m >> i & 1]) for m in masks])
    full = members.join(buckets.filter("n > 2").select("mask", "key"), ["mask", "key"])
    named = F.transform(F.element_at(flips, F.col("mask") + 1), lambda f: F.col("fingerprint").bitwiseXOR(f))
    named = F.concat(F.array("fingerprint"), named)
    namers = (
        full.select("fingerprint", F.explode(named).alias("value"))
        .groupBy("value").agg(F.collect_set("fingerprint").alias("near")).filter(F.size("near") > 1)
    )
    if radius == 1:
        namers = namers.filter(F.array_contains("near", F.col("value")))
    center = F.array_min("near") if radius == 2 else F.col("value")
    stars = namers.select(center.alias("a"), F.explode("near").alias("b")).filter("a != b")
    return pairs.union(stars).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links: the smallest node it is connected to.

    Each round takes the smallest label among the neighbours and then the label
    of that label, so long chains close in few rounds.  Labels are stored after
    each round, which ends lineage and lets adaptive execution split popular roots.
    """
    arcs = cut_lineage(links.union(links.select("b", "a")))
    labels = cut_lineage(arcs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("root")))
    while True:
        seen = arcs.join(labels, arcs.b == labels.node).groupBy("a").agg(F.min("root").alias("m"))
        lower = cut_lineage(labels.join(seen, labels.node == seen.a).select("node", F.least("root", "m").alias("root"), F.col("root").alias("old")))
        onward = lower.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = cut_lineage(lower.join(onward, "root").select("node", F.col("next").alias("root"), "old"))
        labels = after.select("node", "root")
        if after.filter("root != old").isEmpty():
            return labels


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: ``(id_col, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links.  Null and
    empty texts have fingerprint 0 and are linked like any others.  Repeated
    rows give repeated results, an empty table none.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col).withColumnRenamed(id_col, "row_id"))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min("row_id").alias("smallest")))
    groups = linked_groups(close_links(prints.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    rooted = cut_lineage(prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    least = cut_lineage(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")))
    named = cut_lineage(rooted.join(least, "root").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(F.col("row_id").alias(id_col), "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_copies(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    gone = near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*columns)


ship_by_value(__name__)

"""Compress vectors to short codes: one codebook entry per part of the vector.

Codebooks are fitted by k-means over all vectors.  After the first round a part
is compared only with entries that can have become nearest.  The parts of an
entry form a ball around it, and only entries nearer than the ball's diameter are
its neighbours.  A part less than half as far from its entry as the nearest
neighbour is stays without further work; the others lie in rings around that
stable core, and the ring tells how many neighbours, nearest first, are candidates.

All components are integers, so that results don't depend on how rows are spread
and ties are ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value
from orchard.session import scratch_path

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 1 << 16

# Squared distances within this bound are exact as doubles.
EXACT = 1 << 52


@dataclass
class CodedVectors:
    """Coded rows (``row``, ``codes``, ``error``) and the codebooks, by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points (rows) to all entries (columns)."""
    return squares(points)[:, None] - 2 * points @ entries.T + squares(entries)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equals, and the squared distance to it."""
    found = distances(points, entries)
    code = found.argmin(1)
    return code, found[np.arange(len(points)), code]


def reassign(points: np.ndarray, entries: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest``, found from the entry that each point had before.

    An entry is a candidate if its squared distance from the point's own entry is
    at most four times that of the point, since a farther one can't even tie.
    """
    code, least = code.copy(), squares(points - entries[code])
    between = distances(entries, entries)
    by_entry = np.argsort(code, kind="stable")
    borders = np.searchsorted(code[by_entry], np.arange(len(entries) + 1))
    for entry in np.flatnonzero(np.diff(borders)):
        ball = by_entry[borders[entry] : borders[entry + 1]]
        reach = 4 * least[ball]
        neighbours = np.flatnonzero(between[entry] <= reach.max())
        neighbours = neighbours[np.argsort(between[entry, neighbours], kind="stable")]
        ring = np.searchsorted(between[entry, neighbours], reach, "right")
        # An entry is in reach of itself, so a ring of 1 is the stable core.
        outer, width = ball[ring > 1], ring[ring > 1]
        done = 1
        while len(outer):
            # Rings of up to twice the width share one matrix product.
            done = min(2 * done, len(neighbours))
            here = (width <= done) if done < len(neighbours) else np.ones(len(outer), bool)
            candidates = np.sort(neighbours[:done])
            which, found = nearest(points[outer[here]], entries[candidates])
            code[outer[here]], least[outer[here]] = candidates[which], found
            outer, width = outer[~here], width[~here]
    return code, least


def blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """Join small batches, since larger balls share more work."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def matrix(column: pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width).astype(kind)


def assign_parts(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of ``row, vector, codes, error`` that brings codes and errors up to date."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = codebooks.astype(np.float64)
        for block in blocks(batches):
            vectors = matrix(block["vector"], parts * width)
            coded = block["codes"].null_count == 0
            before = matrix(block["codes"], parts, np.int64) if coded else None
            codes, error = np.empty((len(block), parts), np.int32), np.zeros(len(block))
            for part in range(parts):
                points = vectors[:, part * width : (part + 1) * width]
                codes[:, part], least = reassign(points, books[part], before[:, part]) if coded else nearest(points, books[part])
                error += least
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()), pa.array(codes.ravel()))
            out = block.set_column(2, "codes", lists).set_column(3, "error", pa.array(error.astype(np.int64)))
            yield from out.combine_chunks().to_batches(max_chunksize=10_000)

    return assign


def add_up(parts: int, entries: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of ``vector, codes``: the sum and number of each entry's parts in a partition."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for block in blocks(batches):
            vectors, codes = matrix(block["vector"], parts * width, np.int64), matrix(block["codes"], parts, np.int64)
            for part in range(parts):
                own = codes[:, part] + part * entries
                order = np.argsort(own, kind="stable")
                used, first = np.unique(own[order], return_index=True)
                total[used, :width] += np.add.reduceat(vectors[order, part * width : (part + 1) * width], first)
                total[:, width] += np.bincount(own, minlength=len(total))
        some = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[some].T)], ["entry", *(f"s{i}" for i in range(width + 1))])

    return add


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``(row, vector)``: scaled, rounded-down components of the vectors without gaps, beside their whole rows.

    Most vectors have one length; those of another length can't be coded and are left out too.
    """
    whole = vectors.filter(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = whole.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    scaled = F.transform(vector_col, lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    others = [c for c in vectors.columns if c != vector_col]
    return whole.filter(F.size(vector_col) == (length["n"] if length else 0)).select(F.struct(*others).alias("row"), scaled.alias("vector"))


def fit_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding",
) -> CodedVectors:
    """Codebooks and the codes of all usable vectors.

    Codebooks begin as the parts of the vectors with the smallest ids, ties in the
    order of their components; fewer vectors give fewer entries.  An entry that no
    part chooses stays as it is.  Every round's codes are stored, so a lost executor
    costs one round at most.  An error is raised if the length is no multiple of
    ``parts``, or if components are too large for exact distances.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, vector_col)
    empty = F.lit(None)
    path = scratch_path(spark, "vectors")
    rows.withColumn("codes", empty.cast("array<int>")).withColumn("error", empty.cast("long")).write.parquet(path)
    state = spark.read.parquet(path)
    schema = state.schema
    start = state.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not start:
        return CodedVectors(state, np.zeros((parts, 0, 0), np.int64))
    length = len(start[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    largest = state.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0
    width = length // parts
    if 8 * width * largest**2 > EXACT:
        raise ValueError(f"components up to {largest / SCALE} are too large for exact distances")
    codebooks = np.array([r["vector"] for r in start], np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)
    for number in range(rounds + 1):
        path = scratch_path(spark, "codes")
        state.mapInArrow(assign_parts(codebooks), schema).write.parquet(path)
        state = spark.read.parquet(path)
        if number < rounds:
            codebooks = mean_entries(state, codebooks)
    return CodedVectors(state.drop("vector"), codebooks)


def mean_entries(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's mean over its parts, rounded down."""
    parts, entries, width = codebooks.shape
    names = [f"s{i}" for i in range(width + 1)]
    partial = state.select("vector", "codes").mapInArrow(add_up(parts, entries, width), f"entry long, {', '.join(f'{n} long' for n in names)}")
    total = partial.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    out = codebooks.reshape(-1, width).copy()
    out[total["entry"]] = total[names[:-1]].to_numpy() // total[names[-1:]].to_numpy()
    return out.reshape(codebooks.shape)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what the coding loses per vector and per label."""
    coded = fit_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding"))
    code = F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0"))))
    rows = coded.rows.select("row.*", code.alias("code"), "error")
    path = scratch_path(spark, "label_errors")
    rows.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(path)
    totals = spark.read.parquet(path).withColumnRenamed("label", "_label")
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(coded.codebooks)).alias("codebooks_sha256")
    )


ship_by_value(__name__)

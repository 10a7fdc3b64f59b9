"""Byte-level BPE encoding and decoding, with long texts encoded in parallel pieces.

A long text is cut into overlapping chunks.  Each chunk is split into
pre-tokens on its own.  Where neighbouring chunks agree on a pre-token boundary
in their overlap they agree on all later ones, so the text is cut there and the
pieces are encoded separately.  No cut follows white space, since how a run of it
is split depends on what comes after.  The identifiers of the pieces, put
together, are those of the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = regex.compile(r"\s")
CHUNK_CHARS = 1 << 17
OVERLAP_CHARS = 1 << 11


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file on the driver's disk: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encoder_of(ranks) -> Callable[[], tiktoken.Encoding]:
    """A function that makes the encoder once per Python process; ``ranks`` is a broadcast."""
    made = []

    def get() -> tiktoken.Encoding:
        if not made:
            made.append(tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}))
        return made[0]

    return get


def pre_token_starts(text: str) -> list[int]:
    """Where each match of the split pattern begins, in code points."""
    return [m.start() for m in regex.finditer(PATTERN, text)]


def _encode_column(df: DataFrame, encoder, text_col: str) -> DataFrame:
    """Replace ``text_col`` by ``ids``: identifiers as little-endian unsigned 32-bit integers."""
    others = [c for c in df.columns if c != text_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([np.array(encoder().encode_ordinary(t.as_py() or ""), "<u4").tobytes() for t in batch.column(len(others))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*others, "ids"])

    kept = df.select(*others).schema
    return df.select(*others, text_col).mapInArrow(encode, kept.add("ids", "binary"))


def _cut_points(chunks: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """``(key, chunk, cut)``: where chunk and the one after it agree on a boundary, from the text's start.

    Boundaries after white space don't count.  ``cut`` is null where they agree
    on none, and for the last chunk.
    """
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for chunk, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                piece = text.as_py()
                starts = np.array(pre_token_starts(piece), np.int64)
                heads.append(starts[starts < overlap_chars] + chunk * chunk_chars)
                late = [s for s in starts[starts >= chunk_chars].tolist() if not WHITE_SPACE.match(piece, s - 1)]
                tails.append(np.array(late, np.int64) + chunk * chunk_chars)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                ["key", "chunk", "head", "tail"],
            )

    found = chunks.select("key", "chunk", "piece").mapInArrow(bounds, "key binary, chunk bigint, head array<bigint>, tail array<bigint>")
    after = F.lead("head").over(Window.partitionBy("key").orderBy("chunk"))
    return found.select("key", "chunk", F.array_min(F.array_intersect("tail", after)).alias("cut"), after.isNull().alias("last"))


def encode(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``(id_col, ids, n_tokens)`` of every document, as the whole text would be encoded.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null and empty texts
    have none.  Texts of over ``chunk_chars`` characters are encoded in pieces,
    equal ones once; the few in which an overlap lies within one pre-token are
    encoded whole.  Repeated rows stay repeated; an empty table gives no rows.
    """
    spark = docs.sparkSession
    encoder = encoder_of(spark.sparkContext.broadcast(read_ranks(ranks_path)))
    rows = docs.select(F.col(id_col).alias("row_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    short = _encode_column(rows.filter(~is_long), encoder, "text")

    long = rows.filter(is_long).withColumn("key", F.unhex(F.sha2("text", 256)))
    places = F.sequence(F.lit(0).cast("long"), F.floor((F.length("text") - 1) / chunk_chars).cast("long"))
    begin = (F.col("chunk") * chunk_chars + 1).cast("int")
    chunks = (
        long.select("key", "text", F.explode(places).alias("chunk"))
        .select("key", "chunk", F.col("text").substr(begin, F.lit(chunk_chars + overlap_chars)).alias("piece"))
        .dropDuplicates(["key", "chunk"])
    )
    cuts = _cut_points(chunks, chunk_chars, overlap_chars)
    in_order = Window.partitionBy("key").orderBy("chunk")
    every = Window.partitionBy("key")
    cuts = cuts.select(
        "key", "chunk", F.coalesce(F.lag("cut").over(in_order), F.lit(0)).alias("low"), F.col("cut").alias("high"),
        F.min(F.col("last") | F.col("cut").isNotNull()).over(every).alias("agreed"),
    )
    start = F.col("chunk") * chunk_chars
    pieces = chunks.join(cuts.filter("agreed"), ["key", "chunk"]).select(
        "key", "chunk",
        F.col("piece").substr((F.col("low") - start + 1).cast("int"), F.coalesce(F.col("high") - F.col("low"), F.lit(2**31 - 1)).cast("int")).alias("piece"),
    )
    joined = (
        _encode_column(pieces, encoder, "piece").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
        .select("key", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"))
    )
    split_apart = cuts.filter("not agreed").select("key").distinct()
    whole = _encode_column(long.join(split_apart, "key", "left_semi").select("row_id", "text"), encoder, "text")
    out = short.unionByName(long.select("row_id", "key").join(joined, "key").select("row_id", "ids")).unionByName(whole)
    return out.select(F.col("row_id").alias(id_col), "ids", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``: the bytes that the identifiers in ``ids_col`` stand for, put end to end."""
    spark = encoded.sparkSession
    encoder = encoder_of(spark.sparkContext.broadcast(read_ranks(ranks_path)))
    names = encoded.columns
    place = names.index(ids_col)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [None if v.as_py() is None else encoder().decode_bytes(np.frombuffer(v.as_py(), "<u4").tolist()) for v in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(raw, pa.binary())], [*names, name])

    return encoded.mapInArrow(join, encoded.select("*").schema.add(name, "binary"))


def encode_checked(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every document; fails if decoding does not give a text back.

    The comparison is by digest per row, so rows may share a ``doc_id``.
    """
    marked = docs.select(F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")).alias("row"), "text")
    tokens = decode(encode(marked, ranks_path, "row"), ranks_path)
    same = F.sha2("decoded", 256) == F.col("row.sha")
    checked = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("decoded text differs from its source")).cast("binary"))
    return tokens.select("row.doc_id", "n_tokens", checked.alias("ids"))


def default_ranks() -> str:
    """The English rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's identifiers and of their decoded bytes."""
    ranks_path = ranks_path or default_ranks()
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks_path)
    return decode(encoded, ranks_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


ship_by_value(__name__)

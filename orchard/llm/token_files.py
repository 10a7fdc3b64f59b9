"""Count the tokens of each document in flat token files that have no index.

A file is a bare sequence of token identifiers of one width in which an
end-of-document identifier follows each document.  Blocks are searched on their
own; running totals over the blocks' summaries then tell each block where the
document that it begins with started and how many came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value
from orchard.session import cut_lineage

BLOCK_TOKENS = 1 << 20
TASK_BYTES = 32 << 20


def _open(path: str):
    """A readable file at a path as Spark gives it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        path = "file:///" + rest.lstrip("/")
    elif scheme == "s3a":
        path = "s3:" + rest
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def count_document_tokens(
    spark: SparkSession, path: str, separator: int, dtype: str = "<u4", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``(path, document, first_token, n_tokens)`` of every document in the token files under ``path``.

    ``document`` and ``first_token`` count from 0 within the file; separators
    are not counted in ``n_tokens``.  Two separators in a row enclose an empty
    document, tokens after the last one are a document too, and an empty file
    has none.  Fails if a file's size isn't a whole number of tokens.
    """
    width = np.dtype(dtype).itemsize
    # Only names and lengths are read here, not contents.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    sized = files.select("path", F.when(F.col("length") % width == 0, F.col("length") / width).otherwise(
        F.raise_error(F.lit("a token file ends within a token")).cast("double")).cast("long").alias("size")).filter("size > 0")
    total = files.agg(F.sum("length")).first()[0] or 0
    steps = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block_tokens))
    blocks = sized.select("path", "size", F.explode(steps).alias("block"))
    blocks = blocks.repartition(max(spark.sparkContext.defaultParallelism, total // TASK_BYTES), "path", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size, block in zip(*(c.to_pylist() for c in batch.columns)):
                start = block * block_tokens
                with _open(name) as file:
                    tokens = np.frombuffer(file.read_at(min(block_tokens, size - start) * width, start * width), dtype)
                ends = np.flatnonzero(tokens == separator) + start
                if start + len(tokens) == size and tokens[-1] != separator:
                    ends = np.append(ends, size)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"])

    found = cut_lineage(blocks.mapInArrow(search, "path string, block bigint, ends array<bigint>").filter(F.size("ends") > 0))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "block", F.size("ends").cast("long").alias("n"), F.element_at("ends", -1).alias("last"))
    carried = summary.select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open")
    )
    starts = F.concat(F.array("open"), F.transform(F.slice("ends", F.lit(1), F.size("ends") - 1), lambda e: e + 1))
    rows = found.join(carried, ["path", "block"]).select("path", "earlier", F.posexplode(F.arrays_zip(starts.alias("first"), F.col("ends").alias("end"))).alias("at", "doc"))
    return rows.select(
        "path", (F.col("earlier") + F.col("at")).alias("document"), F.col("doc.first").alias("first_token"), (F.col("doc.end") - F.col("doc.first")).alias("n_tokens")
    )


ship_by_value(__name__)

"""File scans and sinks: CSV, JSON, Parquet, whitespace tables and corpora."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value

ship_by_value(__name__)


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer: bool = True,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Headered CSV scan; with ``infer`` the column types come from the data.

    Inference is one extra pass over the files; ``sampling_ratio`` below 1
    bounds it on very large inputs.
    """
    return spark.read.csv(
        path, header=header, inferSchema=infer, samplingRatio=sampling_ratio
    )


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON-lines scan; the schema is inferred unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as a JSON-lines folder; fails if ``path`` already exists."""
    df.write.mode("errorifexists").json(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet folder; fails if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan; filters and projections reach the file reader."""
    return spark.read.parquet(path)


def from_local(spark: SparkSession, frame: pd.DataFrame) -> DataFrame:
    """Distribute a local pandas frame; dots in column names become underscores.

    Numbers and text are handed over by column, which takes about as much
    memory as the frame itself; frames with other types go row by row.
    """
    columns = []
    for i in range(frame.shape[1]):
        column = frame.iloc[:, i]
        kind = getattr(column.dtype, "kind", "O") if isinstance(column.dtype, np.dtype) else "O"
        if kind in "if":
            # NaN stays NaN.
            columns.append(pa.array(column.to_numpy("int64" if kind == "i" else "float64"), from_pandas=False))
        elif pd.api.types.infer_dtype(column, skipna=True) == "string":
            columns.append(pa.array(column, pa.string(), from_pandas=True))
        else:
            break
    names = [c.replace(".", "_") for c in frame.columns]
    if len(frame) and len(columns) == len(names):
        return spark.createDataFrame(pa.table(columns, names=names))
    return spark.createDataFrame(frame).toDF(*names)


def create(path: str) -> pa.NativeFile:
    """A new file, open for writing, at a path as Spark gives it; works within tasks."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        path = rest
    elif scheme == "s3a":
        path = "s3:" + rest
    if path.startswith("/"):
        return fs.LocalFileSystem().open_output_stream("/" + path.lstrip("/"))
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_output_stream(inner)


def read_whitespace_table(
    spark: SparkSession, path: str, na: str = "NA"
) -> DataFrame:
    """Scan a text table whose fields are separated by runs of spaces or tabs.

    The first line names the columns (lines equal to it are dropped from the
    data, as Spark's CSV reader does).  The ``na`` token becomes null.  Each
    column is typed from its non-null tokens: bigint when all are integers,
    double when all are numbers, else string.  Typing is one aggregate pass.
    """
    lines = spark.read.text(path)
    header_line = lines.filter(F.trim("value") != "").first()
    if header_line is None:
        raise ValueError(f"no header line in {path}")
    names = header_line["value"].split()
    tokens = F.split(F.trim(F.col("value")), r"[ \t]+")
    rows = lines.filter(
        (F.col("value") != header_line["value"]) & (F.trim("value") != "")
    ).select(
        *[
            F.when(tokens.getItem(i) == na, F.lit(None))
            .otherwise(tokens.getItem(i))
            .alias(name)
            for i, name in enumerate(names)
        ]
    )
    aggs = []
    for name in names:
        c = F.col(name)
        aggs += [
            F.count(c).alias(f"{name}__n"),
            F.count(c.try_cast("bigint")).alias(f"{name}__int"),
            F.count(c.try_cast("double")).alias(f"{name}__num"),
        ]
    stats = rows.agg(*aggs).first()
    typed = []
    for name in names:
        n, n_int, n_num = stats[f"{name}__n"], stats[f"{name}__int"], stats[f"{name}__num"]
        if n > 0 and n_int == n:
            typed.append(F.col(name).try_cast("bigint").alias(name))
        elif n > 0 and n_num == n:
            typed.append(F.col(name).try_cast("double").alias(name))
        else:
            typed.append(F.col(name))
    return rows.select(*typed)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One document per file: ``(doc, text)``, ``doc`` being the file name.

    Files are read whole as bytes and decoded as UTF-8, so empty files give an
    empty string and line breaks, tabs and byte-order marks are kept.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.col("_metadata.file_name").alias("doc"),
        F.decode(F.col("content"), "UTF-8").alias("text"),
    )

"""Catalog tables, temporary views and SQL over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if absent, optionally at a given folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    return name


def create_table(spark: SparkSession, name: str, schema_ddl: str) -> str:
    """Create a Parquet-backed catalog table if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet")
    return name


def read_delimited_pairs(spark: SparkSession, path: str, sep: str = "\x01") -> DataFrame:
    """Read a key/value text file: key before the first ``sep``, value after it.

    No quoting is applied, so commas and quotes stay in the value; an empty
    value reads as the empty string and a line without ``sep`` has a null value.
    """
    lines = spark.read.text(path)
    cut = F.instr(F.col("value"), sep)
    return lines.select(
        F.substring_index(F.col("value"), sep, 1).try_cast("int").alias("key"),
        F.when(cut > 0, F.expr(f"substr(value, instr(value, '{sep}') + 1)")).alias("value"),
    )


def load_into_table(spark: SparkSession, path: str, name: str, sep: str = "\x01") -> str:
    """Append a delimited key/value text file to an existing catalog table."""
    read_delimited_pairs(spark, path, sep).write.insertInto(name, overwrite=False)
    return name


def query_table(spark: SparkSession, name: str, cols: Sequence[str]) -> DataFrame:
    """Scan a catalog table with FROM-first SQL."""
    return spark.sql(f"FROM {name} SELECT {', '.join(cols)}")


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)

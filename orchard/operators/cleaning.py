"""Table cleaning: sentinel tokens, recasting, level encoding and kNN imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from orchard.operators.neighbours import BLOCK_ROWS, nearest_donors


def find_sentinel_columns(df: DataFrame, tokens: Sequence[str] = (".", "NA")) -> DataFrame:
    """Columns in which some value, read as text, equals one of the tokens.

    Every value is tested.  Returns ``(column_name, n_dot, n_na)``-style
    counts, one ``n_<name>`` per token (``.`` is named ``dot``), only for
    columns that hold at least one token.  One aggregate pass.
    """
    names = {t: ("dot" if t == "." else t.lower()) for t in tokens}
    aggs = [
        F.count_if(F.col(c).cast("string") == F.lit(t)).alias(f"{c}__{names[t]}")
        for c in df.columns
        for t in tokens
    ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{c}__{names[t]}").cast("long").alias(f"n_{names[t]}") for t in tokens],
        )
        for c in df.columns
    ]
    long = one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    hit = None
    for t in tokens:
        cond = F.col(f"n_{names[t]}") > 0
        hit = cond if hit is None else hit | cond
    return long.filter(hit)


def sentinel_to_null(df: DataFrame, cols: Sequence[str], token: str = ".") -> DataFrame:
    """Replace values exactly equal to ``token`` by null in ``cols``; others pass through."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(token), F.lit(None)).otherwise(F.col(c)) for c in cols})


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def category_levels(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_levels)``: distinct non-null values of each text column."""
    cols = list(cols or string_columns(df))
    one = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_levels")) for c in cols]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def cast_numeric_categories(df: DataFrame, max_levels: int = 10) -> tuple[DataFrame, DataFrame]:
    """Recast text columns with more than ``max_levels`` distinct values to int.

    Each value is read as a number and truncated toward zero; text that does
    not parse becomes null.  Returns the recast table and the per-column
    report ``(column_name, n_levels, cast)``.
    """
    report = category_levels(df).withColumn("cast", F.col("n_levels") > max_levels)
    to_cast = [r["column_name"] for r in report.filter("cast").collect()]
    recast = df.withColumns({c: F.col(c).try_cast("double").try_cast("int") for c in to_cast})
    return recast, report


def encode_categories(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Index each text column's levels in ascending code-point order (0 first).

    Returns the table with ``<col>_index`` columns and the level table
    ``(column_name, level, level_index, n)``.
    """
    indexer = StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}_index" for c in cols],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(df)
    encoded = indexer.transform(df)
    spark = df.sparkSession
    levels = spark.createDataFrame(
        [(c, lvl, i) for c, labels in zip(cols, indexer.labelsArray) for i, lvl in enumerate(labels)],
        "column_name string, level string, level_index int",
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols]
    counts = (
        df.select(F.explode(F.array(*pairs)).alias("kv"))
        .select("kv.*")
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return encoded, levels.join(counts, ["column_name", "level"], "left")


def merge_levels(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Fold levels of ``col`` into others (e.g. a rare level into a similar one)."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def knn_impute(
    df: DataFrame,
    id_col: str,
    targets: Sequence[str],
    k: int = 5,
    exclude: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
    donors: DataFrame | None = None,
) -> DataFrame:
    """Fill each missing target cell from its ``k`` nearest donors by Gower distance.

    Distance between two rows uses every column except ``id_col``, the
    target itself and ``exclude``: numbers contribute ``|a - b| / range``
    (range over the table, 0 when it is 0), text 0 when equal and 1 when not,
    averaged over the columns non-null on both sides.  Donors are rows whose
    target is present; the ``k`` nearest by ``(distance, donor id)`` give the
    fill, their most frequent value (ties to the smallest).  Adds
    ``<target>_imp`` flags.  With ``donors``, a table with the same columns,
    donors and ranges come from there alone, so rows don't affect each other.

    The search is exact but reads only donors that can be near enough; see
    :mod:`orchard.operators.neighbours`.  Tasks get about ``block_rows`` rows of each side at most.
    """
    num_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != id_col]
    txt_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != id_col]
    num_cols = [c for c in num_cols if c not in exclude]
    txt_cols = [c for c in txt_cols if c not in exclude]
    givers = df if donors is None else donors
    spans = givers.agg(F.count(F.lit(1)), *[(F.max(c) - F.min(c)).cast("double") for c in num_cols]).first()[1:]
    nearest = nearest_donors(
        df, givers, id_col, targets, num_cols, txt_cols, [s or 0.0 for s in spans], k, block_rows
    )
    votes = nearest.groupBy("_id", "target", "value").agg(F.count(F.lit(1)).alias("votes"))

    def most_frequent(target: int) -> Column:
        return F.min(F.when(F.col("target") == target, F.struct(-F.col("votes"), F.col("value").alias("value"))))["value"]

    fills = votes.groupBy(F.col("_id").alias(id_col)).agg(*[
        most_frequent(i).alias(f"_fill_{t}") for i, t in enumerate(targets)
    ])
    filled = df.join(fills, id_col, "left")
    return filled.select(
        *[
            F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ],
        *[(F.col(t).isNull() & F.col(f"_fill_{t}").isNotNull()).alias(f"{t}_imp") for t in targets],
    )

"""Projections, filters, ordering, positions and splits.

Global order (positions, running sums) is computed without a window over a
single partition: rows are range-partitioned on the sort key (the bucket of
each row is checkpointed once), each range is numbered on its own, and a
small table of per-range offsets is joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import cut_lineage

_BUCKET = "_orchard_bucket"


def _as_columns(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_running(
    df: DataFrame,
    order: Sequence,
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    position: str | None = "position",
    n_buckets: int | None = None,
) -> DataFrame:
    """Add 1-based positions and running sums in ``order`` within ``partition_by``.

    ``order`` should be a total order (end it with a unique key) so that the
    result does not depend on partitioning.  Running sums include the row
    itself.  Work is spread over ``n_buckets`` range partitions, so a hot
    group or a global order never lands on one task.
    """
    sums = dict(sums or {})
    order_cols = _as_columns(order)
    parts = list(partition_by)
    # The range bounds come from a sample, so the bucket of each row is
    # written once: ranks and offsets must see the same assignment, also
    # when a task is recomputed.
    ranged = cut_lineage(
        df.repartitionByRange(
            _bucket_count(df, n_buckets), *[F.col(p) for p in parts], *order_cols
        ).withColumn(_BUCKET, F.spark_partition_id())
    )
    local_w = (
        Window.partitionBy(*parts, _BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged
    totals = []
    if position:
        rank_w = Window.partitionBy(*parts, _BUCKET).orderBy(*order_cols)
        local = local.withColumn(f"_l_{position}", F.row_number().over(rank_w))
        totals.append(F.count(F.lit(1)).alias(f"_t_{position}"))
    for name, expr in sums.items():
        local = local.withColumn(f"_l_{name}", F.sum(expr).over(local_w))
        totals.append(F.sum(expr).alias(f"_t_{name}"))
    targets = ([position] if position else []) + list(sums)
    bucket_totals = ranged.groupBy(*parts, _BUCKET).agg(*totals)
    prev_w = (
        Window.partitionBy(*parts)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucket_totals.select(
        *parts,
        _BUCKET,
        *[
            F.coalesce(F.sum(f"_t_{t}").over(prev_w), F.lit(0)).alias(f"_o_{t}")
            for t in targets
        ],
    )
    if not parts:
        # At most n_buckets rows: a proven bound.
        offsets = F.broadcast(offsets)
    out = local.join(offsets, [*parts, _BUCKET])
    for t in targets:
        out = out.withColumn(t, F.col(f"_o_{t}") + F.col(f"_l_{t}"))
    return out.drop(_BUCKET, *[f"_o_{t}" for t in targets], *[f"_l_{t}" for t in targets])


def ordered_positions(
    df: DataFrame,
    order: Sequence,
    partition_by: Sequence[str] = (),
    name: str = "position",
    n_buckets: int | None = None,
) -> DataFrame:
    """1-based position of every row in ``order`` within ``partition_by``."""
    return ordered_running(df, order, partition_by, None, name, n_buckets)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Projection; Catalyst prunes the scan to these columns."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; nulls never match."""
    return df.filter(F.col(col) == F.lit(value))


def filter_greater(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``value``.

    Spark orders NaN above every number; NaN is not a value greater than
    anything here, so it is dropped along with nulls.
    """
    c = F.col(col)
    cond = c > F.lit(value)
    if dict(df.dtypes)[col] in ("double", "float"):
        cond = cond & ~F.isnan(c)
    return df.filter(cond)


def drop_columns(df: DataFrame, cols: Sequence) -> DataFrame:
    """Drop columns by name or by 0-based position, keeping the others' order."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    return df.drop(*names)


def first_rows(df: DataFrame, order: Sequence, n: int = 6, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k), numbered 1..n."""
    order_cols = _as_columns(order)
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_cols)))


def sort_rows(
    df: DataFrame, by: str, descending: bool = True, tie: str | None = None, rank: str = "rank"
) -> DataFrame:
    """Order rows by ``by`` (ties by ``tie``) and number them 1..n."""
    key = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    order = [key] + ([F.col(tie).asc_nulls_last()] if tie else [])
    return ordered_positions(df, order, name=rank).withColumn(rank, F.col(rank).cast("int"))


def split_by_position(
    df: DataFrame, order: Sequence, n_train: int, position: str = "position", part: str = "part"
) -> DataFrame:
    """Holdout by position: the first ``n_train`` rows in ``order`` train, the rest test."""
    ranked = ordered_positions(df, order, name=position)
    return ranked.withColumn(
        part, F.when(F.col(position) <= n_train, "train").otherwise("test")
    )


def fold_split(df: DataFrame, fold: int, fold_col: str = "fold", role: str = "role") -> DataFrame:
    """Tag each row ``test`` when it is in ``fold`` and ``train`` otherwise.

    The training set is the union of the other folds and the test set is the
    fold, so both come from one scan and are disjoint.
    """
    return df.withColumn(
        role, F.when(F.col(fold_col) == fold, "test").otherwise("train")
    )

"""The bounded search for nearest donors against a comparison of every pair."""

import math

import numpy as np
import pytest

from orchard.operators import neighbours

SCHEMA = "id long, x double, y double, constant double, city string, kind string, t string, u string"
NUMBERS, TEXTS, TARGETS = ["x", "y", "constant"], ["city", "kind", "t", "u"], ["t", "u"]


def made_rows(first_id, n, seed):
    rng = np.random.default_rng(seed)

    def maybe(value, share):
        return None if rng.random() < share else value

    return [
        (
            first_id + i, maybe(float(rng.integers(0, 9)), 0.1), float(rng.normal()), 1.0,
            f"c{rng.integers(0, 30)}", maybe(str(rng.choice(["a", "b", "c"])), 0.1),
            maybe(f"t{rng.integers(0, 4)}", 0.3), maybe(f"u{rng.integers(0, 3)}", 0.5),
        )
        for i in range(n)
    ]


def distance(a, b, spans):
    """Mean over the columns both rows hold."""
    parts = []
    for i, span in enumerate(spans, start=1):
        if a[i] is not None and b[i] is not None:
            parts.append(abs(a[i] - b[i]) / span if span else 0.0)
    parts += [float(a[i] != b[i]) for i in range(4, 8) if a[i] is not None and b[i] is not None]
    return sum(parts) / len(parts) if parts else math.inf


def every_pair(rows, donors, spans, k):
    found = {}
    for r in rows:
        for t, column in enumerate((6, 7)):
            if r[column] is None:
                near = sorted((round(distance(r, d, spans), 9), d[0], d[column]) for d in donors if d[column] is not None)
                found[r[0], t] = near[:k]
    return found


@pytest.mark.parametrize("block_rows", [20, 2048])
@pytest.mark.parametrize("apart", [False, True])
def test_nearest_donors_equal_a_comparison_of_every_pair(spark, block_rows, apart):
    donors = made_rows(0, 300, 1)
    rows = made_rows(1000, 60, 2) + [(2000, None, None, None, None, None, None, None)] if apart else donors
    spans = [8.0, 5.0, 0.0]
    out = neighbours.nearest_donors(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(donors, SCHEMA), "id", TARGETS, NUMBERS, TEXTS, spans, 5, block_rows
    )
    found = {}
    for r in out.orderBy("_id", "target", "place").collect():
        found.setdefault((r["_id"], r["target"]), []).append((round(r["distance"], 9), r["donor"], r["value"]))
    assert found == every_pair(rows, donors, spans, 5)


def test_few_blocks_are_searched_once_each_copy_in_its_own_task(spark, monkeypatch):
    donors = made_rows(0, 300, 6)
    searches = []
    search = neighbours._search

    def counted(*args):
        searches.append(search(*args))
        return searches[-1]

    monkeypatch.setattr(neighbours, "_search", counted)
    df = spark.createDataFrame(donors, SCHEMA)
    out = neighbours.nearest_donors(df, df, "id", TARGETS, NUMBERS, TEXTS, [8.0, 5.0, 0.0], 5, 100)
    found = {}
    for r in out.orderBy("_id", "target", "place").collect():
        found.setdefault((r["_id"], r["target"]), []).append((round(r["distance"], 9), r["donor"], r["value"]))
    assert found == every_pair(donors, donors, [8.0, 5.0, 0.0], 5)
    assert len(searches) == 1


def test_rows_with_near_donors_are_searched_once(spark, monkeypatch):
    donors = made_rows(0, 400, 7)
    asking = []
    visits = neighbours._visits

    def counted(rows, *args, **kw):
        asking.append(rows.count())
        return visits(rows, *args, **kw)

    monkeypatch.setattr(neighbours, "_visits", counted)
    df = spark.createDataFrame(donors, SCHEMA)
    out = neighbours.nearest_donors(df, df, "id", TARGETS, NUMBERS, TEXTS, [8.0, 5.0, 0.0], 5, 20)
    found = {}
    for r in out.orderBy("_id", "target", "place").collect():
        found.setdefault((r["_id"], r["target"]), []).append((round(r["distance"], 9), r["donor"], r["value"]))
    assert found == every_pair(donors, donors, [8.0, 5.0, 0.0], 5)
    every, again = asking
    assert again < every / 10


def test_without_donors_nothing_is_found(spark):
    rows = spark.createDataFrame(made_rows(0, 10, 3), SCHEMA)
    found = neighbours.nearest_donors(rows, rows.filter("false"), "id", TARGETS, NUMBERS, TEXTS, [1.0, 1.0, 1.0])
    assert found.count() == 0


def test_far_cells_are_not_read_and_near_ones_are(spark):
    donors = spark.createDataFrame(made_rows(0, 400, 4), SCHEMA)
    layout = neighbours.Layout(NUMBERS, TEXTS, TARGETS, np.array([8.0, 5.0, 0.0]))
    packed = layout.pack(donors, "id")
    placed = packed.withColumn("_cell", neighbours._cell_column(packed, layout, 200))
    cells = neighbours.Cells(placed, layout, 20)
    held = placed.orderBy("_id").toPandas()
    numbers, texts, present = layout.arrays(held)
    exact = neighbours.gower(numbers, texts, numbers, texts, layout.spans)
    limits = np.full((len(held), 2), 0.2)
    near = cells.within(numbers, texts, ~present, limits)
    for cell, chosen in zip(cells.ids, near.T):
        inside = (held["_cell"] == cell).to_numpy()
        for t in range(2):
            close = (exact[:, inside & present[:, t]] <= 0.2).any(axis=1) & ~present[:, t]
            assert chosen[close].all()
    assert near.mean() < 0.5


def test_a_block_compares_few_of_its_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    n, k = 4000, 5
    texts = np.stack([rng.integers(1, levels + 1, n) for levels in (400, 300, 40, 6, 4, 2)], axis=1)
    texts[rng.random(n) < 0.1, 3] = 0
    numbers, held = rng.random((n, 2)), rng.random((n, 1)) < 0.8
    asking = np.flatnonzero(~held[:, 0] & (texts[:, 3] != 0))
    spans = np.array([1.0, 1.0])
    compared = []
    distances = neighbours.Block.distances

    def counted(self, numbers, row, *rest):
        compared.append(len(row))
        return distances(self, numbers, row, *rest)

    monkeypatch.setattr(neighbours.Block, "distances", counted)
    block = neighbours.Block(numbers, texts, held, spans)
    [(row, _, donor, distance)] = block.nearest(numbers[asking], texts[asking], np.array([True]), np.full((len(asking), 1), np.inf), k)
    exact = neighbours.gower(numbers[asking], texts[asking], numbers, texts, spans)
    exact[:, ~held[:, 0]] = np.inf
    nearest = np.argsort(exact, axis=1, kind="stable")[:, :k]
    assert (row == np.repeat(np.arange(len(asking)), k)).all()
    assert (donor == nearest.ravel()).all()
    assert (distance == np.take_along_axis(exact, nearest, axis=1).ravel()).all()
    assert sum(compared) < 0.1 * len(asking) * n


def test_tables_of_few_blocks_are_not_summarized(spark, monkeypatch):
    rows = made_rows(0, 60, 7)
    df, spans = spark.createDataFrame(rows, SCHEMA), [8.0, 5.0, 0.0]
    monkeypatch.setattr(neighbours, "Cells", None)
    found = neighbours.nearest_donors(df, df, "id", TARGETS, NUMBERS, TEXTS, spans, 5, 25).collect()
    want = every_pair(rows, rows, spans, 5)
    assert {(r["_id"], r["target"], r["donor"]) for r in found} == {(i, t, d) for (i, t), near in want.items() for _, d, _ in near}

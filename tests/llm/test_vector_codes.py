"""Vector codes against plain Python.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from orchard.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row string, error string"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(whole[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in whole[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [[min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e)) for p in range(parts)] for _, v in whole]

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut(v, p) for (_, v), c in zip(whole, codes) if c[p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    codes = assign()
    return sorted((i if i is not None else -1, c, sum(far(cut(v, p), books[p][c[p]]) for p in range(parts))) for (i, v), c in zip(whole, codes)), books


def make_rows(n, length, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, length)) / 3
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + rng.normal(size=length) / 20], i % 3 or None, "row", "none") for i in range(n)]
    rows += [(n + k, [float(k % 2)] * length, None, None, None) for k in range(9)]
    odd = [(n + 20, None, 1, None, None), (n + 21, [None] * length, 1, None, None), (n + 22, [math.nan] + [0.0] * (length - 1), 1, None, None), (n + 23, [math.inf] * length, 1, None, None)]
    return [rows[0]] + rows + odd + [(None, rows[3][1], 7, None, None)]


@pytest.mark.parametrize("n,length,entries", [(150, 8, 16), (40, 4, 256)])
def test_codes_equal_plain_python(spark, n, length, entries):
    rows = make_rows(n, length, n)
    coded = vector_codes.fit_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=entries)
    want, books = plain_codes(rows, 4, entries, 4)
    got = sorted((r["vec_id"] if r["vec_id"] is not None else -1, list(r["codes"]), r["own"]) for r in coded.rows.selectExpr("row.vec_id", "codes", "error AS own").collect())
    assert got == want and coded.codebooks.tolist() == books


def test_candidates_are_enough():
    rng = np.random.default_rng(1)
    points = rng.integers(-40, 40, (5000, 4)).astype(float)
    entries = np.vstack([points[:60], points[:4]])
    for shift in (0, 3, 30):
        moved = entries + rng.integers(-shift, shift + 1, entries.shape)
        code, least = vector_codes.reassign(points, moved, vector_codes.nearest(points, entries)[0])
        want = vector_codes.nearest(points, moved)
        assert (code == want[0]).all() and (least == want[1]).all()


def test_vectors_that_cannot_be_coded(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert vector_codes.fit_codes(make([])).rows.count() == 0
    assert vector_codes.fit_codes(make([(1, None)])).rows.count() == 0
    assert vector_codes.fit_codes(make([(1, [0.0] * 4), (2, [0.0] * 4), (3, [0.0] * 8)])).rows.count() == 2
    with pytest.raises(ValueError):
        vector_codes.fit_codes(make([(1, [0.0] * 5)]))
    with pytest.raises(ValueError):
        vector_codes.fit_codes(make([(1, [1e30] * 4)]))


def test_embedding_codes(spark, tmp_path):
    rows = make_rows(60, 8, 2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    want, books = plain_codes(rows, 4, 256, 4)
    assert sorted((r["vec_id"] if r["vec_id"] is not None else -1, [int(r["code"][k : k + 2], 16) for k in range(0, 8, 2)], r["error"]) for r in got) == want
    labels = {r[0]: r[2] for r in rows}
    for r in got:
        assert r["label_error"] == sum(o["error"] for o in got if labels[o["vec_id"]] == labels[r["vec_id"]])
        assert r["codebooks_sha256"] == vector_codes.codebooks_digest(np.array(books))

"""Invariants of the fitted models on small rows built by the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import cleaning, learners


def _logit_rows(n=400, seed=1):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    g = rng.choice(["a", "b", "c"], size=n)
    eta = -0.3 + 1.2 * x1 - 0.7 * x2 + np.where(g == "b", 0.8, 0.0) + np.where(g == "c", -0.5, 0.0)
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(int)
    return [(i, float(a), float(b), str(c), int(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, g, y))], (x1, x2, g, y)


def _tree_rows(spark, n=600, seed=2):
    rng = np.random.default_rng(seed)
    a, b = rng.uniform(size=n), rng.uniform(size=n)
    y = (((a > 0.5) ^ (b > 0.3)) ^ (rng.uniform(size=n) < 0.1)).astype(int)
    df = spark.createDataFrame(
        [(i, float(p), float(q), "u" if p > 0.2 else "v", int(t)) for i, (p, q, t) in enumerate(zip(a, b, y))],
        "id long, a double, b double, c string, y int",
    )
    learner = learners.TreeLearner("id", "y", ["a", "b", "c"])
    return learner.prepare(df).cache()


def test_single_round_boosting_equals_tree(spark):
    prepared = _tree_rows(spark)
    boosted = learners.BoostLearner("id", "y", ["a", "b", "c"], rounds=1).fit(prepared)(prepared)
    single = learners.TreeLearner("id", "y", ["a", "b", "c"]).fit(prepared)(prepared)
    joined = boosted.join(single.withColumnRenamed("prob", "share"), "id").collect()
    assert len(joined) == prepared.count() and {r["prob"] for r in joined} == {0.0, 1.0}
    assert all((r["prob"] > 0.5) == (r["share"] > 0.5) for r in joined)


def test_polynomial_svm_learns_nonlinear_boundary(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-1, 1, size=(400, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    df = spark.createDataFrame([(i, float(a), float(b), int(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "id long, a double, b double, y int")
    learner = learners.SvmLearner("id", "y", ["a", "b"], "polynomial", gamma=1.0, cost=10.0, degree=2)
    prepared = learner.prepare(df)
    m = learner.fit_margins(prepared).margins(prepared, "id").collect()
    acc = np.mean([int(r["margin"] > 0) == int(r["label"]) for r in m])
    assert acc > 0.9


def test_svm_fits_of_several_costs_match_single_fits(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 3))
    x[:, 0] += np.where(x[:, 0] > 0, 1.0, -1.0)
    y = (x[:, 0] > 0).astype(int)
    df = spark.createDataFrame([(i, *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "id long, a double, b double, c double, y int")
    learner = learners.SvmLearner("id", "y", ["a", "b", "c"], "polynomial", gamma=1.0, cost=1.0, degree=3)
    prepared = learner.prepare(df).cache()
    costs = [4.0, 0.001, 1e5, 1e6]
    together = {(r["id"], r["model"]): r["margin"] for r in learner.fit_margins(prepared, costs).margins_by_cost(prepared, "id").collect()}
    assert len(together) == 4 * 300
    for i, cost in enumerate(costs):
        for r in learner.fit_margins(prepared, [cost]).margins(prepared, "id").collect():
            assert together[(r["id"], i)] == pytest.approx(r["margin"], rel=1e-2, abs=1e-2)


def test_knn_imputation_small_table(spark):
    rows = [
        (1, 1.0, "x", None), (2, 1.1, "x", "A"), (3, 1.2, "x", "A"), (4, 5.0, "y", "B"),
        (5, 5.1, "y", "B"), (6, 1.05, "x", "B"), (7, 9.0, "y", None),
    ]
    df = spark.createDataFrame(rows, "id long, v double, c string, t string")
    out = {r["id"]: (r["t"], r["t_imp"]) for r in cleaning.knn_impute(df, "id", ["t"], k=3, block_rows=2).collect()}
    assert out[1] == ("A", True) and out[7] == ("B", True) and out[2] == ("A", False)


@pytest.fixture(scope="module")
def card_rows(spark):
    """Made-up customers whose label depends on one number and one category."""
    rows = [(i, i % 2 if i % 9 else 1 - i % 2, float(i % 2) + (i * 7 % 11) / 6.0, (i * 13 % 17) / 3.0, "abc"[i * 5 % 3], i % 4) for i in range(240)]
    return spark.createDataFrame(rows, "matricul long, cartevpr int, near double, noise double, kind string, fold int").cache()


def test_fold_is_never_a_predictor(card_rows):
    from orchard.plans import bank_models

    for learner in bank_models.five_learners(card_rows):
        assert learner.predictors == ["near", "noise", "kind"]

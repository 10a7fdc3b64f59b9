"""Forests whose trees grow where their rows meet."""

import numpy as np
import pytest

from orchard.operators import  learners

N = 600


@pytest.fixture(scope="module")
def prepared(spark):
    rng = np.random.default_rng(7)
    x, noise, kind = rng.random(N), rng.random(N), rng.integers(0, 4, N)
    label = ((x > 0.5) ^ (kind == 2)).astype(int)
    rows = [(i, float(x[i]), float(noise[i]), f"k{kind[i]}", int(label[i]), i % 3) for i in range(N)]
    df = spark.createDataFrame(rows, "id long, x double, noise double, kind string, y int, fold int")
    return learners.prepare_for_trees(df, "y", ["x", "noise", "kind"]).cache()


def test_validation_judges_each_row_once_and_fits_no_forest_apart(prepared, monkeypatch):
    monkeypatch.setattr(learners.trees, "fit_forest", None)
    learner = learners.ForestLearner("id", "y", ["x", "noise", "kind"], 10, seed=1)
    found = learners.cross_validate(prepared, learner, "fold", "id")
    assert sorted((r["id"], r["fold"]) for r in found.collect()) == [(i, i % 3) for i in range(N)]

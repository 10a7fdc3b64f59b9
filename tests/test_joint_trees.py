"""Trees that grow together: each as if it grew alone, with the best splits and the right pruning."""

from itertools import combinations

import numpy as np
import pytest

from orchard.operators import learners


@pytest.fixture(scope="module")
def prepared(spark):
    rng = np.random.default_rng(2)
    n = 500
    a, b, kind = rng.uniform(size=n), rng.uniform(size=n), rng.choice(list("pqrs"), n)
    y = ((a > 0.5) ^ (b > 0.3) ^ (kind == "q") ^ (rng.uniform(size=n) < 0.15)).astype(int)
    rows = [(i, float(p), float(q), str(k), int(t), i % 4) for i, (p, q, k, t) in enumerate(zip(a, b, kind, y))]
    df = spark.createDataFrame(rows, "id long, a double, b double, kind string, y int, fold int")
    return learners.TreeLearner("id", "y", ["a", "b", "kind"]).prepare(df).cache()


@pytest.mark.parametrize("learner", [learners.GlmLearner("id", "y", ["a", "b", "kind"]), learners.TreeLearner("id", "y", ["a", "b", "kind"]), learners.BoostLearner("id", "y", ["a", "b", "kind"], rounds=2)])
def test_rows_are_scored_by_models_without_their_fold(prepared, learner):
    """Turned labels in a fold change the scores of the other folds only."""
    from pyspark.sql import functions as F

    df = prepared.select("id", "a", "b", "kind", "y", "fold")
    turned = df.withColumn("y", F.when(F.col("fold") == 2, 1 - F.col("y")).otherwise(F.col("y")))
    scores = [{r["id"]: (r["fold"], r["prob"]) for r in learners.cross_validate(learner.prepare(d), learner, "fold", "id").collect()} for d in (df, turned)]
    assert len(scores[0]) == df.count() and all(0 <= p <= 1 for _, p in scores[0].values())
    changed = {f for i, (f, p) in scores[0].items() if abs(p - scores[1][i][1]) > 1e-9}
    assert changed == {0, 1, 3}


def test_rows_of_one_class_and_no_rows(spark, prepared):
    learner = learners.BoostLearner("id", "y", ["a", "b", "kind"], rounds=2)
    for train in (prepared.filter("y = 1"), prepared.filter("id < 0")):
        assert {r["prob"] for r in learner.fit(train)(prepared).collect()} <= {0.0, 1.0}

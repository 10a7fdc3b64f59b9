"""Small hand-checked cases for the library operators (rows built by the tests)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.functions.stopwords import ENGLISH_STOPWORDS
from orchard.functions.text import clean_text
from orchard.operators import evaluation, graph, terms
from orchard.operators.frames import ordered_positions, ordered_running


def test_stop_list_has_174_distinct_words():
    assert len(ENGLISH_STOPWORDS) == 174 == len(set(ENGLISH_STOPWORDS))
    for w in ("s", "t", "can", "will", "just", "don", "now"):
        assert w not in ENGLISH_STOPWORDS


def test_cleaning_order_keeps_contractions_and_digit_words(spark):
    df = spark.createDataFrame([("Don't stop, THE1 well-known and 42 cats!",), ("",), ("the cat ",)], "t string")
    out = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert out == ["dont stop the wellknown cats", "", " cat "]


def test_term_statistics_small_corpus(spark):
    # Five documents: x = 1,2,3,0,0; y = 2,4,6,0,0; z = 0,0,1,1,0.
    rows = [("d1", "x", 1), ("d1", "y", 2), ("d2", "x", 2), ("d2", "y", 4),
            ("d3", "x", 3), ("d3", "y", 6), ("d3", "z", 1), ("d4", "z", 1)]
    counts = spark.createDataFrame(rows, "doc string, term string, n long")
    docs = spark.createDataFrame([(f"d{i}",) for i in range(1, 6)], "doc string")
    kept = {r[0] for r in terms.prune_sparse_terms(counts, docs, 0.6).select("term").distinct().collect()}
    assert kept == {"x", "y"}
    probes = spark.createDataFrame([("x",)], "term string")
    r = {row["term"]: row["r"] for row in terms.term_associations(counts, docs, probes, 0.1).collect()}
    assert r == {"y": 1.0, "z": 0.21}
    w = {(a, b): n for a, b, n in terms.cooccurrence(counts, terms_per_task=1).collect()}
    assert w[("x", "y")] == 28 and w[("x", "z")] == 3 and w[("y", "z")] == 6


def _graph(spark):
    v = spark.createDataFrame([(x,) for x in "abcde"], "id string")
    e = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("a", "c", 2), ("c", "d", 3)], "src string, dst string, weight long")
    return graph.Graph(v, e)


def test_degree_closeness_betweenness(spark):
    g = _graph(spark)
    deg = dict(graph.degree(g).collect())
    assert deg == {"a": 2, "b": 2, "c": 3, "d": 1, "e": 0}
    clo = dict(graph.closeness(g).collect())
    assert clo["a"] == pytest.approx(1 / 8) and clo["b"] == pytest.approx(1 / 6)
    assert clo["c"] == pytest.approx(1 / 6) and clo["d"] == pytest.approx(1 / 12) and clo["e"] is None
    bet = dict(graph.betweenness(g).collect())
    assert bet == pytest.approx({"a": 0.0, "b": 1.0, "c": 2.0, "d": 0.0, "e": 0.0})
    bet2 = dict(graph.betweenness(g, batches=2).collect())
    assert bet2 == pytest.approx(bet)


def test_modularity_two_triangles(spark):
    v = spark.createDataFrame([(x,) for x in "abcdef"], "id string")
    e = spark.createDataFrame(
        [("a", "b", 1), ("b", "c", 1), ("a", "c", 1), ("d", "e", 1), ("e", "f", 1), ("d", "f", 1), ("c", "d", 1)],
        "src string, dst string, weight long",
    )
    g = graph.Graph(v, e)
    m = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0), ("d", 1), ("e", 1), ("f", 1)], "id string, community int")
    q = graph.modularity(g, m).first()
    assert q["modularity"] == pytest.approx(5 / 14) and q["n_communities"] == 2 and q["total_weight"] == 7
    comp = dict(graph.connected_components(_graph(spark)).collect())
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_roc_auc_error(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.8, 0), (0.5, 1), (0.1, 0)], "score double, label int")
    curve = sorted((round(r["fpr"], 9), round(r["tpr"], 9)) for r in evaluation.roc_curve(df).collect())
    assert curve == [(0, 0), (0, round(1 / 3, 9)), (0.5, round(2 / 3, 9)), (0.5, 1), (1, 1)]
    assert evaluation.auc(df).first()["auc"] == pytest.approx(0.75)
    t = evaluation.threshold_scores(df)
    assert evaluation.error_rate(t, "prediction", "label").first()[0] == pytest.approx(0.4)


def test_ordered_positions_are_a_permutation(spark):
    df = spark.range(1000).select(F.pmod(F.col("id") * 7919, F.lit(1000)).alias("k"), (F.col("id") % 3).alias("g"))
    pos = ordered_positions(df, [F.col("k")], n_buckets=7).orderBy("k").collect()
    assert [r["position"] for r in pos] == list(range(1, 1001))
    run = ordered_running(df, [F.col("k")], ["g"], {"s": F.col("k")}, None, 5).collect()
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r["g"], []).append(r["k"])
    for r in run:
        assert r["s"] == sum(k for k in by_group[r["g"]] if k <= r["k"])


def test_stratified_folds_balanced(spark):
    df = spark.range(1003).select(F.col("id").alias("cid"), (F.col("id") % 4 == 0).cast("int").alias("y"))
    folds = evaluation.stratified_folds(df, "cid", "y", 10, seed=5)
    sizes = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        n = [r["count"] for r in sizes if r["y"] == y]
        assert max(n) - min(n) <= 1 and len(n) == 10
    again = evaluation.stratified_folds(df.repartition(3), "cid", "y", 10, seed=5)
    assert sorted(folds.collect()) == sorted(again.collect())


def test_walk_communities_two_bridged_cliques(spark):
    left, right = [f"l{i}" for i in range(5)], [f"r{i}" for i in range(5)]
    edges = [(a, b, 1) for grp in (left, right) for i, a in enumerate(grp) for b in grp[i + 1:]]
    edges.append(("l0", "r0", 1))
    v = spark.createDataFrame([(x,) for x in left + right], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    g = graph.Graph(v, e)
    member, q = graph.walk_communities(g)
    groups = {}
    for r in member.collect():
        groups.setdefault(r["community"], set()).add(r["id"])
    assert sorted(map(sorted, groups.values())) == [sorted(left), sorted(right)]
    assert q == pytest.approx(graph.modularity(g, member).first()["modularity"])


def test_rewritten_customers_are_cleaned_again(spark, small_dir, tmp_path):
    from orchard.plans import bank

    raw = spark.read.parquet(f"{small_dir}/bank_customers.parquet")
    few = raw.filter("matricul % 3 = 0").dropDuplicates(["matricul"])
    path = f"{tmp_path}/bank_customers.parquet"
    few.write.parquet(path)
    before = bank.imputed(spark, str(tmp_path)).count()
    raw.filter("matricul % 3 = 1").dropDuplicates(["matricul"]).write.mode("append").parquet(path)
    assert before == few.count() < bank.imputed(spark, str(tmp_path)).count()

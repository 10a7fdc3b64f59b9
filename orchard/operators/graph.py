"""Weighted undirected graphs as vertex and edge DataFrames.

``vertices(id)`` and ``edges(src, dst, weight)`` with ``src < dst``.  Path
measures read the weight as a length (kept as a long so that equal path
lengths compare equal).  Iterative measures run one join-and-aggregate job
per step over ``(source, vertex)`` state and cut lineage through the
reliable checkpoint folder; sources can be processed in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import cut_lineage

MAX_ROUNDS = 10_000


@dataclass
class Graph:
    vertices: DataFrame  # id
    edges: DataFrame  # src, dst, weight (src < dst)


def build_graph(terms: DataFrame, pairs: DataFrame, id_col: str = "term") -> Graph:
    """Graph over all ``terms`` (isolated ones kept) with the pairs of positive weight."""
    vertices = terms.select(F.col(id_col).alias("id")).distinct()
    return simplify_graph(Graph(vertices, pairs.filter(F.col("weight") > 0)))


def simplify_graph(g: Graph) -> Graph:
    """Drop self-loops, orient each edge ``src < dst`` and sum parallel edges."""
    edges = (
        g.edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
            F.col("weight"),
        )
        .groupBy("src", "dst")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )
    return Graph(g.vertices, edges)


def materialize(g: Graph) -> Graph:
    """Checkpoint the vertex and edge tables so iterative jobs reread them cheaply."""
    return Graph(cut_lineage(g.vertices), cut_lineage(g.edges))


def arcs(g: Graph) -> DataFrame:
    """Both directions of every edge: ``(u, v, w)``."""
    e = g.edges
    return e.select(F.col("src").alias("u"), F.col("dst").alias("v"), F.col("weight").alias("w")).unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v"), F.col("weight").alias("w"))
    )


def degree(g: Graph) -> DataFrame:
    """Distinct neighbours per vertex; 0 for isolated vertices."""
    ends = arcs(g).groupBy("u").agg(F.count_distinct("v").alias("degree"))
    return g.vertices.join(ends.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def strength(g: Graph) -> DataFrame:
    """Sum of incident edge weights per vertex."""
    s = arcs(g).groupBy("u").agg(F.sum("w").alias("strength"))
    return g.vertices.join(s.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("strength", F.lit(0)).cast("long").alias("strength")
    )


def _source_table(g: Graph, sources: DataFrame | None) -> DataFrame:
    src = g.vertices if sources is None else sources
    return src.select(F.col("id").alias("s"))


def shortest_distances(g: Graph, sources: DataFrame | None = None) -> DataFrame:
    """``(s, v, d)``: weighted shortest distance from each source to each reachable vertex.

    Multi-source Bellman-Ford: each round relaxes every arc from the current
    frontier and keeps the minimum; it stops when no distance improves.
    """
    g = materialize(g)
    a = cut_lineage(arcs(g))
    dist = cut_lineage(_source_table(g, sources).select("s", F.col("s").alias("v"), F.lit(0).cast("long").alias("d")))
    frontier = dist
    for _ in range(MAX_ROUNDS):
        relaxed = (
            frontier.alias("f")
            .join(a.alias("a"), F.col("f.v") == F.col("a.u"))
            .select(F.col("f.s").alias("s"), F.col("a.v").alias("v"), (F.col("f.d") + F.col("a.w")).alias("d"))
            .groupBy("s", "v")
            .agg(F.min("d").alias("d"))
        )
        improved = relaxed.alias("r").join(
            dist.alias("o"), ["s", "v"], "left"
        ).filter(F.col("o.d").isNull() | (F.col("r.d") < F.col("o.d"))).select("s", "v", F.col("r.d").alias("d"))
        improved = cut_lineage(improved)
        if improved.isEmpty():
            return dist
        dist = cut_lineage(
            dist.alias("o")
            .join(improved.alias("i"), ["s", "v"], "full")
            .select("s", "v", F.least(F.col("o.d"), F.col("i.d")).alias("d"))
        )
        frontier = improved
    raise RuntimeError("shortest distances did not settle within the round cap")


def closeness(g: Graph, sources: DataFrame | None = None) -> DataFrame:
    """``1 / sum of shortest distances`` to the vertices a vertex reaches; null when isolated."""
    d = shortest_distances(g, sources).filter(F.col("s") != F.col("v"))
    total = d.groupBy("s").agg(F.sum("d").alias("total"))
    src = _source_table(g, sources)
    return src.join(total, "s", "left").select(
        F.col("s").alias("id"), (F.lit(1.0) / F.col("total")).alias("closeness")
    )


def betweenness(g: Graph, sources: DataFrame | None = None, batches: int = 1) -> DataFrame:
    """Sum over unordered pairs ``{s, t}`` of the share of shortest paths through each vertex.

    Brandes' method as joins: distances, the arcs that lie on shortest
    paths, path counts pushed forward and dependencies pushed back, one
    job per depth of the shortest-path DAG.  With ``batches > 1`` the sources
    are split by hash and processed one group at a time, bounding the state
    to a slice of sources times vertices.
    """
    g = materialize(g)
    src_all = _source_table(g, sources)
    total = None
    for b in range(batches):
        src = src_all if batches == 1 else src_all.filter(F.pmod(F.xxhash64("s"), F.lit(batches)) == b)
        part = _dependencies(g, src.select(F.col("s").alias("id")))
        total = part if total is None else total.unionByName(part)
    summed = total.groupBy("v").agg(F.sum("delta").alias("delta"))
    return g.vertices.join(summed.withColumnRenamed("v", "id"), "id", "left").select(
        "id", (F.coalesce("delta", F.lit(0.0)) / 2).alias("betweenness")
    )


def _dependencies(g: Graph, sources: DataFrame) -> DataFrame:
    a = arcs(g)
    dist = shortest_distances(g, sources)
    du = dist.select("s", F.col("v").alias("u"), F.col("d").alias("du"))
    dv = dist.select("s", "v", F.col("d").alias("dv"))
    dag = cut_lineage(
        du.join(a, "u")
        .join(dv, ["s", "v"])
        .filter(F.col("du") + F.col("w") == F.col("dv"))
        .select("s", "u", "v")
    )
    # Path counts: sigma(s, v) = sum of sigma(s, u) over DAG arcs u -> v.
    sigma = cut_lineage(dist.select("s", "v", F.when(F.col("s") == F.col("v"), 1.0).otherwise(0.0).alias("sigma")))
    depth = 0
    for _ in range(MAX_ROUNDS):
        pushed = (
            dag.join(sigma.withColumnRenamed("v", "u"), ["s", "u"])
            .groupBy("s", "v")
            .agg(F.sum("sigma").alias("in_sigma"))
        )
        nxt = cut_lineage(
            sigma.join(pushed, ["s", "v"], "left").select(
                "s",
                "v",
                F.when(F.col("s") == F.col("v"), 1.0)
                .otherwise(F.coalesce("in_sigma", F.lit(0.0)))
                .alias("sigma"),
            )
        )
        changed = nxt.alias("n").join(sigma.alias("o"), ["s", "v"]).filter(F.col("n.sigma") != F.col("o.sigma"))
        sigma = nxt
        depth += 1
        if changed.isEmpty():
            break
    else:
        raise RuntimeError("path counts did not settle within the round cap")
    # Dependencies: delta(s, v) = sum over arcs v -> w of sigma(v)/sigma(w) * (1 + delta(w)).
    ratio = cut_lineage(
        dag.join(sigma.withColumnRenamed("v", "u").withColumnRenamed("sigma", "su"), ["s", "u"])
        .join(sigma.withColumnRenamed("sigma", "sv"), ["s", "v"])
        .select("s", "u", "v", (F.col("su") / F.col("sv")).alias("ratio"))
    )
    delta = sigma.select("s", "v", F.lit(0.0).alias("delta"))
    for _ in range(depth + 1):
        back = (
            ratio.join(delta, ["s", "v"])
            .groupBy("s", "u")
            .agg(F.sum(F.col("ratio") * (F.lit(1.0) + F.col("delta"))).alias("delta"))
            .withColumnRenamed("u", "v")
        )
        delta = cut_lineage(
            sigma.select("s", "v").join(back, ["s", "v"], "left").select(
                "s", "v", F.coalesce("delta", F.lit(0.0)).alias("delta")
            )
        )
    return delta.filter(F.col("s") != F.col("v")).select("v", "delta")


def connected_components(g: Graph) -> DataFrame:
    """``(id, component)``: the smallest vertex id reachable from each vertex."""
    g = materialize(g)
    a = cut_lineage(arcs(g).select("u", "v"))
    label = cut_lineage(g.vertices.select("id", F.col("id").alias("component")))
    for _ in range(MAX_ROUNDS):
        proposed = (
            a.join(label.withColumnRenamed("id", "u"), "u")
            .groupBy("v")
            .agg(F.min("component").alias("proposed"))
            .withColumnRenamed("v", "id")
        )
        nxt = cut_lineage(
            label.join(proposed, "id", "left").select(
                "id", F.least("component", F.coalesce("proposed", "component")).alias("component")
            )
        )
        changed = nxt.alias("n").join(label.alias("o"), "id").filter(F.col("n.component") != F.col("o.component"))
        label = nxt
        if changed.isEmpty():
            return label
    raise RuntimeError("components did not settle within the round cap")


def modularity(g: Graph, membership: DataFrame) -> DataFrame:
    """Weighted modularity ``sum_c w_in(c)/W - (s(c)/2W)^2`` of a partition.

    ``membership`` is ``(id, community)``.  Returns one row with
    ``modularity`` (null when W = 0), ``n_communities`` and ``total_weight``.
    """
    m = membership.select("id", "community")
    e = (
        g.edges.join(m.withColumnRenamed("id", "src").withColumnRenamed("community", "cs"), "src")
        .join(m.withColumnRenamed("id", "dst").withColumnRenamed("community", "cd"), "dst")
    )
    inside = e.filter(F.col("cs") == F.col("cd")).groupBy(F.col("cs").alias("community")).agg(
        F.sum("weight").alias("w_in")
    )
    strengths = strength(g).join(m, "id").groupBy("community").agg(F.sum("strength").alias("s"))
    total_w = g.edges.agg(F.sum("weight").cast("long").alias("W"))
    per = strengths.join(inside, "community", "left")
    w = total_w.first()["W"] or 0
    q = per.agg(
        F.sum(F.coalesce("w_in", F.lit(0)) / F.lit(w) - F.pow(F.col("s") / F.lit(2.0 * w), 2)).alias("q")
        if w
        else F.lit(None).cast("double").alias("q"),
        F.count(F.lit(1)).alias("n_communities"),
    )
    return q.select(
        F.col("q").cast("double").alias("modularity"),
        F.col("n_communities").cast("long"),
        F.lit(w).cast("long").alias("total_weight"),
    )


def vertex_prominence(g: Graph) -> DataFrame:
    """``2.2 * degree / max degree + 0.2``; 0.2 everywhere when the largest degree is 0."""
    d = degree(g)
    top = d.agg(F.max("degree").alias("top")).first()["top"] or 0
    scale = F.col("degree") / F.lit(top) if top else F.lit(0.0)
    return d.select("id", "degree", (F.lit(2.2) * scale + F.lit(0.2)).alias("prominence"))


def edge_intensity(g: Graph) -> DataFrame:
    """``(ln w + 0.4) / max over edges of (ln w + 0.4)``."""
    e = g.edges.withColumn("_v", F.log(F.col("weight").cast("double")) + F.lit(0.4))
    top = e.agg(F.max("_v").alias("top")).first()["top"]
    return e.select("src", "dst", "weight", (F.col("_v") / F.lit(top)).alias("intensity"))


def walk_probabilities(g: Graph, steps: int = 4, min_prob: float = 0.0) -> DataFrame:
    """``(i, k, p)``: probability that a ``steps``-step random walk from ``i`` ends at ``k``.

    Each step moves along an edge with probability proportional to its
    weight: one join with the arcs and one sum.  ``min_prob`` drops tiny
    probabilities to bound the state on large graphs (0 keeps all).
    """
    g = materialize(g)
    s = strength(g)
    step = arcs(g).join(s.withColumnRenamed("id", "u"), "u").select(
        "u", "v", (F.col("w") / F.col("strength")).alias("t")
    )
    step = cut_lineage(step)
    state = cut_lineage(g.vertices.select(F.col("id").alias("i"), F.col("id").alias("k"), F.lit(1.0).alias("p")))
    for _ in range(steps):
        moved = state.join(step.withColumnRenamed("u", "k"), "k").groupBy("i", F.col("v").alias("k")).agg(
            F.sum(F.col("p") * F.col("t")).alias("p")
        )
        if min_prob > 0:
            moved = moved.filter(F.col("p") >= min_prob)
        state = cut_lineage(moved)
    return state


def walk_communities(g: Graph, steps: int = 4, min_prob: float = 0.0) -> tuple[DataFrame, float | None]:
    """Communities by random-walk similarity, cut where modularity is highest.

    Distances follow Pons and Latapy: ``r^2 = sum_k (P_C1k - P_C2k)^2 / d_k``
    and merging costs ``r^2 * n1 * n2 / (n1 + n2)``.  Instead of one merge at a
    time, each round merges every pair of adjacent communities that are each
    other's cheapest partner (the globally cheapest pair always is), so the
    number of rounds stays small; this can differ from strictly sequential
    merging.  Returns ``(id, community)`` for the round of highest modularity
    and that modularity.
    """
    g = materialize(g)
    n_vertices = g.vertices.count()
    d = strength(g).select(F.col("id").alias("k"), F.col("strength").cast("double").alias("d"))
    walks = cut_lineage(walk_probabilities(g, steps, min_prob))
    member = cut_lineage(g.vertices.select("id", F.col("id").alias("community")))
    best_q, best = None, member
    for _ in range(MAX_ROUNDS):
        q = modularity(g, member).first()["modularity"]
        if q is not None and (best_q is None or q > best_q + 1e-12):
            best_q, best = q, member
        sizes = member.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
        vec = cut_lineage(
            walks.join(member.withColumnRenamed("id", "i"), "i")
            .groupBy("community", "k").agg(F.sum("p").alias("p"))
            .join(sizes, "community")
            .select("community", "k", (F.col("p") / F.col("size")).alias("p"))
        )
        norm = vec.join(d, "k").groupBy("community").agg(F.sum(F.col("p") * F.col("p") / F.col("d")).alias("norm"))
        ends = g.edges.join(member.withColumnRenamed("id", "src").withColumnRenamed("community", "c1"), "src").join(
            member.withColumnRenamed("id", "dst").withColumnRenamed("community", "c2"), "dst"
        )
        pairs = ends.filter(F.col("c1") != F.col("c2")).select(
            F.least("c1", "c2").alias("a"), F.greatest("c1", "c2").alias("b")
        ).distinct()
        pairs = cut_lineage(pairs)
        if pairs.isEmpty():
            break
        va = vec.select(F.col("community").alias("a"), "k", F.col("p").alias("pa"))
        vb = vec.select(F.col("community").alias("b"), "k", F.col("p").alias("pb"))
        cross = (
            pairs.join(va, "a").join(vb, ["b", "k"]).join(d, "k")
            .groupBy("a", "b").agg(F.sum(F.col("pa") * F.col("pb") / F.col("d")).alias("x"))
        )
        na = norm.select(F.col("community").alias("a"), F.col("norm").alias("na"))
        nb = norm.select(F.col("community").alias("b"), F.col("norm").alias("nb"))
        sa = sizes.select(F.col("community").alias("a"), F.col("size").alias("sa"))
        sb = sizes.select(F.col("community").alias("b"), F.col("size").alias("sb"))
        cost = (
            pairs.join(cross, ["a", "b"], "left").join(na, "a").join(nb, "b").join(sa, "a").join(sb, "b")
            .select(
                "a", "b",
                (
                    (F.col("na") + F.col("nb") - 2 * F.coalesce("x", F.lit(0.0)))
                    * F.col("sa") * F.col("sb") / (F.col("sa") + F.col("sb")) / F.lit(float(n_vertices))
                ).alias("cost"),
            )
        )
        cost = cut_lineage(cost)
        both = cost.select(F.col("a").alias("c"), F.col("b").alias("o"), "cost").unionByName(
            cost.select(F.col("b").alias("c"), F.col("a").alias("o"), "cost")
        )
        choice = both.groupBy("c").agg(F.min_by("o", F.struct("cost", "o")).alias("o"))
        mutual = choice.alias("x").join(
            choice.alias("y"), (F.col("x.o") == F.col("y.c")) & (F.col("y.o") == F.col("x.c"))
        ).select(F.col("x.c").alias("c"), F.least(F.col("x.c"), F.col("x.o")).alias("merged"))
        member = cut_lineage(
            member.join(mutual.withColumnRenamed("c", "community"), "community", "left").select(
                "id", F.coalesce("merged", "community").alias("community")
            )
        )
    return best, best_q

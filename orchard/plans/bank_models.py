"""Card-holding models on the cleaned bank customers.

Logistic regression with inference and backward AIC selection, a pruned
classification tree, a bootstrap forest (importances, out-of-bag error,
proximities), AdaBoost, kernel SVMs with Platt calibration, and
cross-validated comparison of the five families on shared folds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import evaluation, forests, frames, joint_trees, learners, models, trees
from orchard.operators.models import chi2_upper_tail, design_formula, feature_names
from orchard.operators.subset_fits import SubsetFits
from orchard.plans import bank
from orchard.session import cut_lineage, scratch_path
from orchard.sources import files

ID, LABEL = bank.ID, bank.LABEL
SEED = 42
CP = 0.01
MIN_SPLIT, MIN_LEAF = 20, 7
FOREST_TREES = 100
FOREST_DEPTH = trees.MAX_DEPTH


def data(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank.cleaned(spark, data_dir)


def predictors(df: DataFrame) -> list[str]:
    """Every column but the key, the label and a fold number added for validation."""
    return [c for c in df.columns if c not in (ID, LABEL, "fold")]


def formula(df: DataFrame, chosen: list[str] | None = None) -> str:
    return learners.predictor_formula(LABEL, chosen if chosen is not None else predictors(df))


def _predictor_of(term: str, df: DataFrame) -> str:
    cols = predictors(df)
    if term in cols:
        return term
    for c in sorted(cols, key=len, reverse=True):
        if term.startswith(c + "_"):
            return c
    return term


# ---- logistic regression -------------------------------------------------

def bank_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form design matrix: one row per customer and feature."""
    df = data(spark, data_dir)
    t = design_formula(formula(df), df).fit(df).transform(df)
    names = feature_names(t)
    return t.select(
        ID, LABEL, F.posexplode(vector_to_array("features")).alias("_pos", "value")
    ).select(
        ID, F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_pos") + 1).alias("feature"), "value", LABEL
    )


def _full_fit(spark, data_dir):
    df = data(spark, data_dir)
    return df, models.logistic_regression(df, formula(df))


def bank_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the full logistic model, with deviances and AIC."""
    _, fit = _full_fit(spark, data_dir)
    return fit.coefficients.select(
        "*",
        F.lit(fit.null_deviance).alias("null_deviance"),
        F.lit(fit.deviance).alias("deviance"),
        F.lit(fit.df_null).cast("long").alias("df_null"),
        F.lit(fit.df_residual).cast("long").alias("df_residual"),
        F.lit(fit.aic).alias("aic"),
    )


def bank_likelihood_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance drop against the intercept-only model and its chi-square tail."""
    _, fit = _full_fit(spark, data_dir)
    stat = fit.null_deviance - fit.deviance
    dof = fit.df_null - fit.df_residual
    return spark.createDataFrame(
        [(float(stat), int(dof), float(chi2_upper_tail(stat, dof)))], "statistic double, df long, p_value double"
    )


def backward_aic(df: DataFrame) -> tuple[list[tuple], list[str]]:
    """Backward selection by AIC down to the intercept; returns the steps and the kept predictors.

    The design is encoded once, and all candidates of a step are fitted in the
    same passes over it, each from the current model's coefficients.
    """
    current = predictors(df)
    design = design_formula(formula(df, current), df).fit(df).transform(df)
    names = [_predictor_of(n, df) for n in feature_names(design)]
    fits = SubsetFits(design)
    columns = lambda chosen: [i for i, n in enumerate(names) if n in chosen]
    (aic, beta), = fits.fit([columns(current)])
    steps = [(0, None, aic, len(current))]
    while current:
        rests = [[c for c in current if c != p] for p in current]
        trials = fits.fit([columns(rest) for rest in rests], beta)
        best = min(range(len(current)), key=lambda i: (trials[i][0], current[i]))
        if trials[best][0] >= aic:
            break
        aic, beta = trials[best]
        steps.append((len(steps), current[best], aic, len(current) - 1))
        current = rests[best]
    return steps, current


def bank_backward_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward stepwise AIC path: the full model, then one row per dropped predictor."""
    steps, _ = backward_aic(data(spark, data_dir))
    return spark.createDataFrame(steps, "step int, dropped string, aic double, n_predictors int")


def bank_significant_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the predictors with a coefficient significant at 5 percent."""
    df, fit = _full_fit(spark, data_dir)
    rows = fit.coefficients.filter((F.col("p_value") < 0.05) & (F.col("term") != "intercept")).collect()
    kept = sorted({_predictor_of(r["term"], df) for r in rows}, key=predictors(df).index)
    return models.logistic_regression(df, formula(df, kept)).coefficients


# ---- classification tree -------------------------------------------------

def _tree_learner(df: DataFrame) -> learners.TreeLearner:
    return learners.TreeLearner(ID, LABEL, predictors(df), MIN_LEAF, MIN_SPLIT, CP)


def _single_tree(train: DataFrame, cp: float) -> tuple[joint_trees.Grid, joint_trees.Tree]:
    """A tree without the splits that pruning at ``cp`` would undo; 0 keeps all that lower its error."""
    grid = joint_trees.fit_grid(train)
    tree, = joint_trees.grow(joint_trees.training_rows(train, grid), 1, grid, MIN_LEAF, MIN_SPLIT, cp)
    return grid, tree


def _leaves(df: DataFrame, grid: joint_trees.Grid, tree: joint_trees.Tree, *columns: str) -> DataFrame:
    """``columns`` and the number of each row's leaf."""
    rows = joint_trees.binned_rows(df, grid, *columns, F.lit(0).alias("which"))
    scored = joint_trees.score_rows(rows, [[(tree, np.arange(len(tree.parent)))]], *columns)
    return scored.select(*columns, F.col("value").cast("int").alias("leaf"))


def bank_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, class and class-1 share of every customer in the pruned tree (cp 0.01)."""
    df = data(spark, data_dir)
    prepared = _tree_learner(df).prepare(df)
    grid, tree = _single_tree(prepared, CP)
    tree = joint_trees.pruned(tree, CP)
    shares = [(node, int(share > 0.5), float(share)) for node, share in enumerate(tree.class_share())]
    table = spark.createDataFrame(shares, "leaf int, prediction int, prob double")
    return _leaves(prepared, grid, tree, ID).join(F.broadcast(table), "leaf").select(ID, "leaf", "prediction", "prob")


def bank_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decrease of each predictor in the pruned tree, scaled to sum 1."""
    df = data(spark, data_dir)
    prepared = _tree_learner(df).prepare(df)
    _, names = trees.tree_features(df, LABEL, [ID])
    _, tree = _single_tree(prepared, CP)
    tree = joint_trees.pruned(tree, CP)
    splits = [(names[tree.feature[node]], tree.gain[node]) for node in joint_trees.kept_splits(tree)]
    table = spark.createDataFrame(splits, "predictor string, gain double").groupBy("predictor").agg(F.sum("gain").alias("gain"))
    return table.select("predictor", (F.col("gain") / F.lit(sum(gain for _, gain in splits))).alias("importance"))


def bank_tree_complexity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested pruned trees: complexity value, split count and relative error."""
    df = data(spark, data_dir)
    _, tree = _single_tree(_tree_learner(df).prepare(df), 0.0)
    return spark.createDataFrame(joint_trees.prune(tree).steps, "cp double, n_splits int, rel_error double")


def _position_parts(spark, data_dir, prepared):
    split = frames.split_by_position(prepared.select(ID), [F.col(ID)], 650).select(ID, "part")
    joined = prepared.join(split, ID)
    return joined.filter(F.col("part") == "train"), joined.filter(F.col("part") == "test")


def bank_tree_complexity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of each pruned tree of the sequence grown on the first 650 customers."""
    df = data(spark, data_dir)
    train, test = _position_parts(spark, data_dir, _tree_learner(df).prepare(df).cache())
    grid, tree = _single_tree(train, 0.0)
    pruning, shares = joint_trees.prune(tree), tree.class_share()
    rows = []
    for leaf in (node for node, feature in enumerate(tree.feature) if feature < 0):
        path = [leaf]
        while path[-1]:
            path.append(tree.parent[path[-1]])
        for step, (cp, n_splits, _) in enumerate(pruning.steps):
            top = [node for node in path if pruning.leaf_since[node] <= step][-1]
            rows.append((cp, n_splits, leaf, float(shares[top] > 0.5)))
    table = spark.createDataFrame(rows, "cp double, n_splits int, leaf int, prediction double")
    joined = _leaves(test, grid, tree, "label").join(F.broadcast(table), "leaf")
    return joined.groupBy("cp", "n_splits").agg(
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("test_error")
    ).select("cp", "n_splits", "test_error")


# ---- forest --------------------------------------------------------------

def _mod_split(prepared):
    fold = F.pmod(F.col(ID), F.lit(10))
    return prepared.filter(fold != 0), prepared.filter(fold == 0)


def _forest_parts(spark, data_dir):
    df = data(spark, data_dir)
    learner = learners.ForestLearner(ID, LABEL, predictors(df), FOREST_TREES, FOREST_DEPTH, SEED)
    prepared = learner.prepare(df).cache()
    _, names = trees.tree_features(df, LABEL, [ID])
    return prepared, names


def _forest_rows(prepared: DataFrame, part, *columns: str, judged: str = "left out", **kw) -> tuple[DataFrame, forests.Plan]:
    """Rows for a forest that leaves out part 0, and its plan."""
    grid = joint_trees.fit_grid(prepared)
    return forests.stored_rows(prepared, grid, ID, part, *columns, **kw), forests.Plan(grid, 0, FOREST_TREES, FOREST_DEPTH, SEED, judged)


def bank_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of 100 deep trees fitted on matricul mod 10 != 0; majority vote on the rest."""
    prepared, _ = _forest_parts(spark, data_dir)
    rows, plan = _forest_rows(prepared, F.pmod(F.col(ID), F.lit(10)), ID)
    votes = forests.vote_shares(rows, plan, ID)
    return votes.select(ID, "prob", (F.col("prob") > 0.5).cast("int").alias("prediction"))


def bank_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Gini decrease per predictor in the forest, ranked."""
    prepared, names = _forest_parts(spark, data_dir)
    rows, plan = _forest_rows(prepared, F.pmod(F.col(ID), F.lit(10)))
    shares = forests.importances(forests.grow(rows, plan, gains=True), len(names))
    imp = trees.importance_table(shares, names, spark)
    return frames.sort_rows(imp, "importance", descending=True, tie="predictor")


def bank_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy lost on the held-out customers when one predictor is permuted among them."""
    df = data(spark, data_dir)
    pipe, names = trees.tree_features(df, LABEL, [ID])
    test_raw = df.filter(F.pmod(F.col(ID), F.lit(10)) == 0)
    base = cut_lineage(frames.ordered_positions(test_raw, [F.col(ID)], name="_pos"))
    perms = base.select(ID, F.explode(F.array(*[F.lit(p) for p in names])).alias("predictor"))
    perms = perms.withColumn("_h", F.xxhash64(F.lit(SEED), F.col("predictor"), F.col(ID)))
    ranked = frames.ordered_positions(perms, [F.col("_h"), F.col(ID)], partition_by=["predictor"], name="_ppos")
    donors = ranked.select("predictor", F.col(ID).alias("_donor"), F.col("_ppos").alias("_pos"))
    receivers = base.join(donors, "_pos")
    donor_vals = base.select(*[F.col(c).alias(f"_d_{c}") for c in base.columns])
    swapped = receivers.join(donor_vals, F.col("_donor") == F.col(f"_d_{ID}"))
    permuted = swapped.select(
        "predictor", ID, LABEL,
        *[F.when(F.col("predictor") == p, F.col(f"_d_{p}")).otherwise(F.col(p)).alias(p) for p in names],
    )
    none = F.lit(None).cast("string").alias("predictor")
    judged = base.select(none, ID, LABEL, *names).unionByName(permuted).withColumn("part", F.lit(0))
    train = df.filter(F.pmod(F.col(ID), F.lit(10)) != 0).select(none, ID, LABEL, *names, F.lit(1).alias("part"))
    both = trees.with_label(pipe.transform(judged.unionByName(train)), LABEL)
    rows, plan = _forest_rows(both, F.col("part"), "predictor")
    votes = forests.vote_shares(rows, plan, "predictor", "class")
    correct = votes.withColumn("_ok", ((F.col("prob") > 0.5).cast("int") == F.col("class")).cast("double"))
    by = correct.groupBy("predictor").agg(F.avg("_ok").alias("acc")).cache()
    baseline = by.filter(F.col("predictor").isNull()).first()["acc"]
    return by.filter(F.col("predictor").isNotNull()).select(
        "predictor", (F.lit(baseline) - F.col("acc")).alias("importance")
    )


def bank_oob_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag confusion counts and error of a 100-tree forest on all customers.

    Hashes decide how often a row is in a tree's sample, so it is known which rows a
    tree did not see; only those does it vote on.
    """
    prepared, _ = _forest_parts(spark, data_dir)
    rows, plan = _forest_rows(prepared, F.lit(-1), judged="out of bag")
    judged = forests.vote_shares(rows, plan, "class").select(
        F.col("class").alias("actual"), (F.col("prob") > 0.5).cast("int").alias("predicted")
    )
    judged = cut_lineage(judged)
    err = judged.agg(F.avg((F.col("actual") != F.col("predicted")).cast("double"))).first()[0]
    counts = judged.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("actual", "predicted", "n", F.lit(err).alias("oob_error"))


def closest_by_leaves(leaves: DataFrame, probes: DataFrame, id_col: str, top_k: int) -> DataFrame:
    """``(probe, neighbour, proximity, rank)``: the rows that share the most leaves with each probe.

    ``leaves`` has a row's leaf in every tree.  Only the probes' leaves, whose number
    is the caller's choice, are looked up, so rows stay where they are however many
    share a leaf.  Where fewer than ``top_k`` rows share any, the smallest other ids
    follow with a proximity of 0.
    """
    flat = leaves.select(id_col, F.posexplode("leaves").alias("tree", "leaf"))
    return _closest(flat, leaves.select(id_col, F.size("leaves").alias("n_trees")), probes, id_col, top_k)


def _closest(flat: DataFrame, rows: DataFrame, probes: DataFrame, id_col: str, top_k: int) -> DataFrame:
    """The same from one row per id, ``tree`` and ``leaf``, with ``n_trees`` of each id in ``rows``."""
    sought = flat.join(F.broadcast(probes), id_col, "left_semi").select(F.col(id_col).alias("probe"), "tree", "leaf")
    shared = flat.join(F.broadcast(sought), ["tree", "leaf"]).groupBy("probe", F.col(id_col).alias("neighbour")).agg(F.count(F.lit(1)).alias("n"))
    near = shared.join(rows.select(F.col(id_col).alias("neighbour"), "n_trees"), "neighbour")
    # At most top_k - 1 sharing rows and the probe itself stand before the last one needed.
    firsts = [r[0] for r in rows.select(id_col).orderBy(id_col).limit(2 * top_k).collect()]
    rest = probes.select(F.col(id_col).alias("probe"), F.explode(F.array(*map(F.lit, firsts))).alias("neighbour"), F.lit(0.0).alias("proximity"))
    every = near.select("probe", "neighbour", (F.col("n") / F.col("n_trees")).alias("proximity")).unionByName(rest)
    best = every.filter(F.col("probe") != F.col("neighbour")).groupBy("probe", "neighbour").agg(F.max("proximity").alias("proximity"))
    w = Window.partitionBy("probe").orderBy(F.desc("proximity"), F.asc("neighbour"))
    return best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_k)


def bank_forest_proximity(spark: SparkSession, data_dir: str, n_probes: int = 100, top_k: int = 10) -> DataFrame:
    """For the 100 smallest customer ids, the 10 customers sharing a leaf in the most trees."""
    prepared, _ = _forest_parts(spark, data_dir)
    rows, plan = _forest_rows(prepared, F.lit(-1), judged="all", row=F.col(ID))
    path = scratch_path(spark, "leaves")
    files.write_parquet(forests.grow(rows, plan).select(F.col("row").alias(ID), "tree", "leaf"), path)
    leaves = files.read_parquet(spark, path)
    probes = frames.first_rows(prepared.select(ID), [F.col(ID)], n=n_probes).select(ID)
    return _closest(leaves, prepared.select(ID, F.lit(FOREST_TREES).alias("n_trees")), probes, ID, top_k).select(
        F.col("probe").alias(ID), "neighbour", "proximity", F.col("rank").cast("int")
    )


# ---- boosting and SVMs ---------------------------------------------------

def bank_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """AdaBoost of 20 trees fitted on matricul mod 10 != 0, weighted vote on the rest."""
    df = data(spark, data_dir)
    learner = learners.BoostLearner(ID, LABEL, predictors(df), rounds=20)
    prepared = learner.prepare(df).cache()
    train, test = _mod_split(prepared)
    scored = learner.fit(train)(test)
    return scored.select(ID, "prob", (F.col("prob") > 0.5).cast("int").alias("prediction"))


def _svm_split(spark, data_dir, learner):
    df = data(spark, data_dir)
    prepared = learner.prepare(df).cache()
    return _position_parts(spark, data_dir, prepared)


def bank_svm_radial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radial-kernel SVM (gamma = 1/p, cost 1) on the first 650 customers; margins on the rest."""
    df = data(spark, data_dir)
    probe = learners.SvmLearner(ID, LABEL, predictors(df), kernel="radial", seed=SEED)
    p = len(feature_names(probe.prepare(df)))
    learner = learners.SvmLearner(ID, LABEL, predictors(df), kernel="radial", gamma=1.0 / p, cost=1.0, seed=SEED)
    train, test = _svm_split(spark, data_dir, learner)
    svm = learner.fit_margins(train)
    m = svm.margins(test, ID)
    return m.select(ID, "margin", (F.col("margin") > 0).cast("int").alias("prediction"))


def bank_svm_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial-kernel SVM (gamma 0.25, degree 3, offset 0, cost 1) on the same split."""
    df = data(spark, data_dir)
    learner = learners.SvmLearner(ID, LABEL, predictors(df), "polynomial", 0.25, 1.0, 3, seed=SEED)
    train, test = _svm_split(spark, data_dir, learner)
    m = learner.fit_margins(train).margins(test, ID)
    return m.select(ID, "margin", (F.col("margin") > 0).cast("int").alias("prediction"))


def bank_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt-calibrated probabilities of the polynomial SVM, fitted on out-of-fold margins."""
    df = data(spark, data_dir)
    learner = learners.SvmLearner(ID, LABEL, predictors(df), "polynomial", 0.25, 1.0, 3, seed=SEED)
    train, test = _svm_split(spark, data_dir, learner)
    folds = train.withColumn("_f", F.pmod(F.col(ID), F.lit(10)))
    a, b = learners.platt_fit(learners.out_of_fold_margins(learner, folds, "_f"))
    m = learner.fit_margins(train).margins(test, ID)
    return m.select(ID, "margin", learners.platt_prob(F.col("margin"), a, b).alias("prob"))


# ---- model selection -----------------------------------------------------

def hash_folds(df: DataFrame, k: int = 10, seed: int = SEED, name: str = "fold") -> DataFrame:
    """Unstratified folds from a seeded hash of the customer id."""
    return df.withColumn(name, F.pmod(F.xxhash64(F.lit(seed), F.col(ID)), F.lit(k)).cast("int"))


def _pooled_error(oof: DataFrame, labels: DataFrame) -> float:
    joined = oof.join(labels, ID)
    return joined.agg(
        F.avg(((F.col("prob") > 0.5).cast("double") != F.col("label")).cast("double"))
    ).first()[0]


def bank_cv_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold error of the tree and of the 100-tree forest, pooled over all customers."""
    df = hash_folds(data(spark, data_dir))
    out = []
    for learner in (
        _tree_learner(df),
        learners.ForestLearner(ID, LABEL, predictors(df), FOREST_TREES, FOREST_DEPTH, SEED),
    ):
        prepared = learner.prepare(df).cache()
        oof = learners.cross_validate(prepared, learner, "fold", ID)
        out.append((learner.name, float(_pooled_error(oof, prepared.select(ID, "label")))))
    return spark.createDataFrame(out, "model string, cv_error double")


FOREST_SIZES = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 200)


def bank_forest_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold error of forests of 5 to 200 trees on one fold assignment, and their mean.

    Per fold one forest of the largest size is grown; the forest of ``m``
    trees is its first ``m`` trees, each an independent bootstrap tree.
    """
    df = hash_folds(data(spark, data_dir))
    learner = learners.ForestLearner(ID, LABEL, predictors(df), max(FOREST_SIZES), FOREST_DEPTH, SEED)
    prepared = learner.prepare(df).cache()
    folds = sorted(r[0] for r in prepared.select("fold").distinct().collect())

    grid = joint_trees.fit_grid(prepared)
    stored = forests.stored_rows(prepared, grid, ID, F.col("fold"))
    shares = F.array(*[F.avg(F.when(F.col("tree") < m, F.col("vote"))) for m in FOREST_SIZES]).alias("probs")
    parts = [
        cut_lineage(forests.grow(stored, forests.Plan(grid, f, max(FOREST_SIZES), FOREST_DEPTH, SEED + f)).groupBy("row").agg(shares))
        for f in folds
    ]
    rows = reduce(DataFrame.unionByName, parts).join(stored.select("row", F.col("class").alias("label")), "row")
    wrong = lambda i: ((F.col("probs")[i] > 0.5).cast("double") != F.col("label")).cast("double")
    errs = rows.agg(*[F.avg(wrong(i)).alias(f"e{m}") for i, m in enumerate(FOREST_SIZES)]).first()
    values = [(m, float(errs[f"e{m}"])) for m in FOREST_SIZES]
    values.append((None, sum(v for _, v in values) / len(values)))
    return spark.createDataFrame(values, "n_trees int, cv_error double")


GRID = tuple(2.0**e for e in range(-5, 6))


def bank_svm_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold error of the polynomial SVM over gamma and cost in 2^-5 .. 2^5.

    With offset 0 the model depends on ``cost * gamma^3`` only, so each
    distinct product is fitted once per fold at gamma = 1.  All fits of a fold
    share one kernel matrix and score its held-out rows in one pass.
    """
    df = hash_folds(data(spark, data_dir))
    base = learners.SvmLearner(ID, LABEL, predictors(df), "polynomial", 1.0, 1.0, 3, seed=SEED)
    prepared = base.prepare(df).cache()
    products = sorted({c * g**3 for g in GRID for c in GRID})
    folds = sorted(r[0] for r in prepared.select("fold").distinct().collect())
    labels = prepared.select(ID, "label")

    def one(f):
        svm = base.fit_margins(prepared.filter(F.col("fold") != f), products)
        m = svm.margins_by_cost(prepared.filter(F.col("fold") == f), ID)
        wrong = m.groupBy("model").agg(
            F.sum(((F.col("margin") > 0).cast("double") != F.col("label")).cast("long")).alias("wrong")
        ).collect()
        return {products[r["model"]]: int(r["wrong"] or 0) for r in wrong}

    with ThreadPoolExecutor(max_workers=len(folds)) as pool:
        per_fold = list(pool.map(one, folds))
    n = labels.count()
    err = {product: 0 for product in products}
    for counts in per_fold:
        for product, wrong in counts.items():
            err[product] += wrong
    rows = [(g, c, err[c * g**3] / n) for g in GRID for c in GRID]
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    out = [(g, c, e, (g, c) == (best[0], best[1])) for g, c, e in rows]
    return spark.createDataFrame(out, "gamma double, cost double, cv_error double, best boolean")


def five_learners(df: DataFrame, logistic_predictors: list[str] | None = None):
    preds = predictors(df)
    return [
        learners.GlmLearner(ID, LABEL, logistic_predictors if logistic_predictors is not None else preds),
        _tree_learner(df),
        learners.ForestLearner(ID, LABEL, predictors(df), FOREST_TREES, FOREST_DEPTH, SEED),
        learners.BoostLearner(ID, LABEL, predictors(df), 20),
        learners.SvmLearner(ID, LABEL, preds, "polynomial", 0.25, 1.0, 3, calibration_folds=3, seed=SEED),
    ]


def cross_validated_scores(spark: SparkSession, data_dir: str, logistic_predictors: list[str] | None = None) -> DataFrame:
    """Out-of-fold ``(model, matricul, fold, prob, prediction)`` of the five families."""
    raw = data(spark, data_dir)
    folds = bank.bank_stratified_folds(spark, data_dir, SEED).select(ID, "fold")
    df = raw.join(folds, ID).cache()

    def validate(learner) -> DataFrame:
        oof = learners.cross_validate(learner.prepare(df).cache(), learner, "fold", ID)
        return oof.select(F.lit(learner.name).alias("model"), ID, "fold", "prob")

    with ThreadPoolExecutor(max_workers=5) as pool:
        parts = list(pool.map(validate, five_learners(df, logistic_predictors)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("prediction", (F.col("prob") > 0.5).cast("int"))


def _metrics(scores: DataFrame, labels: DataFrame) -> DataFrame:
    scored = scores.join(labels, ID)
    return evaluation.fold_metrics(scored, "prob", "label", "fold", by=["model"])


def bank_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold scores of the five families on shared stratified folds.

    The per-fold error and AUC table is written as Parquet under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "cross_validation")
    files.write_parquet(cross_validated_scores(spark, data_dir), f"{out_dir}/scores")
    scores = files.read_parquet(spark, f"{out_dir}/scores")
    labels = data(spark, data_dir).select(ID, F.col(LABEL).alias("label"))
    files.write_parquet(_metrics(scores, labels), f"{out_dir}/fold_metrics")
    return scores.select("model", ID, "fold", "prob", "prediction")


def bank_model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean fold error and AUC of the five families, the logistic one after backward AIC.

    Per-fold metrics and each model's pooled curve are written under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "model_comparison")
    _, kept = backward_aic(data(spark, data_dir))
    files.write_parquet(cross_validated_scores(spark, data_dir, kept), f"{out_dir}/scores")
    scores = files.read_parquet(spark, f"{out_dir}/scores")
    labels = data(spark, data_dir).select(ID, F.col(LABEL).alias("label"))
    metrics = _metrics(scores, labels)
    files.write_parquet(metrics, f"{out_dir}/fold_metrics")
    scored = scores.join(labels, ID)
    curves = evaluation.roc_curve(scored, "prob", "label", by=["model", "fold"])
    pooled = None
    for name in [r[0] for r in scores.select("model").distinct().collect()]:
        one = evaluation.pooled_roc(curves.filter(F.col("model") == name), tie=["fold", "threshold"])
        one = one.select(F.lit(name).alias("model"), "position", "fpr", "tpr")
        pooled = one if pooled is None else pooled.unionByName(one)
    files.write_parquet(pooled, f"{out_dir}/pooled_roc")
    summary = evaluation.cv_summary(files.read_parquet(spark, f"{out_dir}/fold_metrics"), by=["model"])
    return summary.select("model", "mean_error", "mean_auc")

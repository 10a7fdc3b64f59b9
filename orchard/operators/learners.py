"""Classifier families behind one interface, and cross-validation over them.

A learner prepares features on the whole table (so category levels are
fixed before any split), fits on training rows, and returns a scorer that
gives ``(id, prob)`` for new rows: the estimated probability of class 1.
Logistic models and trees of all folds are fitted in shared passes; fits of the
other families are submitted concurrently from a small thread pool.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators import forests, joint_trees, kernels, trees
from orchard.operators.models import design_formula
from orchard.operators.subset_fits import SubsetFits
from orchard.session import cut_lineage

# A fit gives a task no fewer rows than this.
ROWS_PER_TASK = 20_000

Scorer = Callable[[DataFrame], DataFrame]


def predictor_formula(label: str, predictors: Sequence[str]) -> str:
    return f"{label} ~ {' + '.join(predictors)}" if predictors else f"{label} ~ 1"


def prepare_for_trees(df: DataFrame, label: str, predictors: Sequence[str]) -> DataFrame:
    pipe, _ = trees.tree_features(df.select(label, *predictors), label)
    return trees.with_label(pipe.transform(df), label)


class GlmLearner:
    """Unpenalized logistic regression on dummy-coded predictors.

    The models of all folds of a validation are fitted in shared passes.
    """

    name = "logistic"

    def __init__(self, id_col: str, label: str, predictors: Sequence[str]):
        self.id_col, self.label, self.predictors = id_col, label, list(predictors)

    def prepare(self, df: DataFrame) -> DataFrame:
        rf = design_formula(predictor_formula(self.label, self.predictors), df).fit(df)
        return rf.transform(df)

    def fit(self, train: DataFrame) -> Scorer:
        fits = SubsetFits(train)
        (_, beta), = fits.fit([range(len(fits.mean))])
        return lambda df: self._score(df, fits, {None: beta}, F.lit(None).cast("int")).select(self.id_col, "prob")

    def validate(self, prepared: DataFrame, folds: Sequence[int], fold_col: str) -> DataFrame:
        fits = SubsetFits(prepared, fold_col)
        found = fits.fit([range(len(fits.mean))] * len(folds), left_out=folds)
        return self._score(prepared, fits, {f: beta for f, (_, beta) in zip(folds, found)}, F.col(fold_col).cast("int")).withColumnRenamed("_fold", fold_col)

    def _score(self, df: DataFrame, fits: SubsetFits, betas: dict, fold: Column) -> DataFrame:
        """``(id, _fold, prob)`` by the coefficients that belong to each row's fold."""
        slopes = {f: np.array([beta[c] for c in range(len(fits.mean))]) / fits.scale for f, beta in betas.items()}
        table = F.create_map(*[
            part for f, slope in slopes.items()
            for part in (F.lit(-1 if f is None else f), F.array(*[F.lit(float(v)) for v in (betas[f][-1] - slope @ fits.mean, *slope)]))
        ])
        own = table[F.coalesce(fold, F.lit(-1))]
        inputs = F.concat(F.array(F.lit(1.0)), vector_to_array("features"))
        margin = F.aggregate(F.zip_with(inputs, own, lambda x, b: x * b), F.lit(0.0), lambda total, x: total + x)
        return df.select(self.id_col, fold.alias("_fold"), (1 / (1 + F.exp(-margin))).alias("prob"))


class TreeLearner:
    """Gini classification tree on ``predictors``, pruned at complexity ``cp``.

    Leaves keep at least ``min_leaf`` rows and nodes under ``min_split`` rows stay
    whole.  The trees of all folds of a validation grow in shared passes.
    """

    name = "tree"

    def __init__(self, id_col: str, label: str, predictors: Sequence[str], min_leaf: int = 7, min_split: int = 20, cp: float = 0.01):
        self.id_col, self.label, self.predictors = id_col, label, list(predictors)
        self.min_leaf, self.min_split, self.cp = min_leaf, min_split, cp

    def prepare(self, df: DataFrame) -> DataFrame:
        return prepare_for_trees(df, self.label, self.predictors)

    def grow(self, rows: DataFrame, n_trees: int, grid: joint_trees.Grid) -> list[joint_trees.Tree]:
        found = joint_trees.grow(rows, n_trees, grid, self.min_leaf, self.min_split, self.cp)
        return [joint_trees.pruned(tree, self.cp) for tree in found]

    def train(self, rows: DataFrame, n_models: int, grid: joint_trees.Grid) -> list[list[tuple[joint_trees.Tree, np.ndarray]]]:
        """Per model its trees, with what each of their leaves adds to the probability."""
        return [[(tree, tree.class_share())] for tree in self.grow(rows, n_models, grid)]

    def fit(self, train: DataFrame) -> Scorer:
        grid = joint_trees.fit_grid(train)
        models = self.train(joint_trees.training_rows(train, grid), 1, grid)
        return lambda df: self._score(df, grid, models, F.lit(0))

    def validate(self, prepared: DataFrame, folds: Sequence[int], fold_col: str) -> DataFrame:
        grid = joint_trees.fit_grid(prepared)
        models = self.train(joint_trees.training_rows(prepared, grid, folds, fold_col), len(folds), grid)
        own = F.array_position(F.array(*map(F.lit, folds)), F.col(fold_col)) - 1
        return self._score(prepared, grid, models, own, fold_col)

    def _score(self, df: DataFrame, grid: joint_trees.Grid, models: list, which: Column, *columns: str) -> DataFrame:
        rows = joint_trees.binned_rows(df, grid, self.id_col, *columns, which.cast("int").alias("which"))
        scored = joint_trees.score_rows(rows, models, self.id_col, *columns)
        return scored.select(self.id_col, *columns, F.least("value", F.lit(1.0)).alias("prob"))


class ForestLearner:
    """Bootstrap forest of deep trees with sqrt(p) candidates per split; majority vote.

    A forest fitted for later use comes from MLlib.  In a validation, trees judge the
    rows of their fold while they grow, one forest after another.
    """

    name = "forest"

    def __init__(
        self, id_col: str, label: str, predictors: Sequence[str], n_trees: int = 100,
        max_depth: int = trees.MAX_DEPTH, seed: int = 0,
    ):
        self.id_col, self.label, self.predictors = id_col, label, list(predictors)
        self.n_trees, self.max_depth, self.seed = n_trees, max_depth, seed

    def prepare(self, df: DataFrame) -> DataFrame:
        return prepare_for_trees(df, self.label, self.predictors)

    def fit(self, train: DataFrame) -> Scorer:
        model = trees.fit_forest(train, self.n_trees, self.max_depth, self.seed)
        id_col = self.id_col

        def score(df: DataFrame) -> DataFrame:
            return trees.forest_votes(model, model.transform(df), id_col)

        return score

    def validate(self, prepared: DataFrame, folds: Sequence[int], fold_col: str) -> DataFrame:
        grid = joint_trees.fit_grid(prepared)
        rows = forests.stored_rows(prepared, grid, self.id_col, F.col(fold_col), self.id_col, fold_col)
        plans = [forests.Plan(grid, f, self.n_trees, self.max_depth, self.seed) for f in folds]
        return reduce(DataFrame.unionByName, [cut_lineage(forests.vote_shares(rows, plan, self.id_col, fold_col)) for plan in plans])


class BoostLearner(TreeLearner):
    """AdaBoost.M1 by reweighting: ``alpha = ln((1-e)/e) / 2``, misses gain ``exp(alpha)``.

    Every round grows and prunes its tree as ``TreeLearner`` does.
    """

    name = "boosting"

    def __init__(self, id_col: str, label: str, predictors: Sequence[str], rounds: int = 20, **tree):
        super().__init__(id_col, label, predictors, **tree)
        self.rounds = rounds

    def train(self, rows: DataFrame, n_models: int, grid: joint_trees.Grid) -> list[list[tuple[joint_trees.Tree, np.ndarray]]]:
        return [
            [(tree, alpha * (tree.class_share() > 0.5) / sum(a for _, a in rounds)) for tree, alpha in rounds]
            for rounds in self.boost(rows, n_models, grid)
        ]

    def boost(self, rows: DataFrame, n_models: int, grid: joint_trees.Grid) -> list[list[tuple[joint_trees.Tree, float]]]:
        """The trees of every model with their weights in the vote."""
        models: list[list] = [[] for _ in range(n_models)]
        sizes = rows.agg(F.array(*[F.sum(F.col("weights")[k]) for k in range(n_models)])).first()[0]
        rows = joint_trees.reweigh(rows, [(None, 0.0, joint_trees.WHOLE / (size or 1.0)) for size in sizes])
        for left in reversed(range(self.rounds)):
            changes = []
            for model, tree in zip(models, self.grow(rows, n_models, grid)):
                missed, total = tree.missed_weight(), sum(tree.counts[0][:2])
                error = min(max(missed / max(total, 1.0), 1e-10), 0.5 - 1e-10)
                alpha = 0.5 * math.log((1 - error) / error)
                model.append((tree, alpha))
                changes.append((tree, alpha, joint_trees.WHOLE / max(total + missed * math.expm1(alpha), 1.0)))
            if left:
                rows = joint_trees.reweigh(rows, changes)
        return models


class SvmLearner:
    """Kernel SVM on standardized dummy-coded predictors, margins calibrated by Platt scaling."""

    name = "svm"

    def __init__(
        self, id_col: str, label: str, predictors: Sequence[str], kernel: str = "polynomial",
        gamma: float = 0.25, cost: float = 1.0, degree: int = 3, calibration_folds: int = 3, seed: int = 0,
    ):
        self.id_col, self.label, self.predictors = id_col, label, list(predictors)
        self.kernel, self.gamma, self.cost, self.degree = kernel, gamma, cost, degree
        self.calibration_folds, self.seed = calibration_folds, seed

    def prepare(self, df: DataFrame) -> DataFrame:
        rf = design_formula(predictor_formula(self.label, self.predictors), df).fit(df)
        return rf.transform(df)

    def fit_margins(self, train: DataFrame, costs: Sequence[float] | None = None) -> kernels.KernelSvm:
        """One SVM per cost; the learner's own cost if none is given."""
        if self.kernel == "radial":
            kernel = kernels.radial_kernel(self.gamma)
        else:
            kernel = kernels.polynomial_kernel(self.gamma, self.degree)
        return kernels.fit_kernel_svm(train, self.id_col, kernel, costs or [self.cost], seed=self.seed)

    def fit(self, train: DataFrame) -> Scorer:
        svm = self.fit_margins(train)
        folds = train.withColumn("_cf", F.pmod(F.xxhash64(F.lit(self.seed), F.col(self.id_col)), F.lit(self.calibration_folds)))
        oof = out_of_fold_margins(self, folds, "_cf")
        a, b = platt_fit(oof)
        id_col = self.id_col

        def score(df: DataFrame) -> DataFrame:
            m = svm.margins(df, id_col)
            return m.select(id_col, platt_prob(F.col("margin"), a, b).alias("prob"), "margin")

        return score


def out_of_fold_margins(learner: SvmLearner, df: DataFrame, fold_col: str) -> DataFrame:
    """Margins of each row from an SVM fitted without the row's fold."""
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())

    def one(f):
        svm = learner.fit_margins(df.filter(F.col(fold_col) != f))
        return svm.margins(df.filter(F.col(fold_col) == f), learner.id_col)

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(one, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def platt_fit(margins: DataFrame) -> tuple[float, float]:
    """Maximum-likelihood ``(a, b)`` of ``p = 1 / (1 + exp(a m + b))``."""
    data = VectorAssembler(inputCols=["margin"], outputCol="_m").transform(margins)
    lr = LogisticRegression(featuresCol="_m", labelCol="label", regParam=0.0, standardization=False, maxIter=100).fit(data)
    return -float(lr.coefficients[0]), -float(lr.intercept)


def platt_prob(margin, a: float, b: float):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b)))


def cross_validate(
    prepared: DataFrame, learner, fold_col: str, id_col: str, parallel: int = 8
) -> DataFrame:
    """Out-of-fold ``(id, fold, prob)``: each row scored by a model fitted without its fold.

    Learners that can fit the models of all folds at once do so; the others fit
    several folds side by side, on few partitions if the table is small, since a fit
    has many short jobs.
    """
    folds = sorted(r[0] for r in prepared.select(fold_col).distinct().collect())
    if hasattr(learner, "validate"):
        return learner.validate(prepared, folds, fold_col).select(id_col, "prob", F.col(fold_col).cast("int").alias(fold_col))
    prepared = prepared.coalesce(math.ceil(prepared.count() / ROWS_PER_TASK) or 1)

    def one(f):
        scorer = learner.fit(prepared.filter(F.col(fold_col) != f))
        test = prepared.filter(F.col(fold_col) == f)
        return scorer(test).select(id_col, "prob").withColumn(fold_col, F.lit(f).cast("int"))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        parts = list(pool.map(one, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

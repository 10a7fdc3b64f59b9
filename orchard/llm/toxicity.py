"""Toxicity classifier learned from confirmed toxic and unlabelled texts.

Unlabelled texts hold toxic ones too, so they can't serve as negatives.  With
the share of toxic texts known, the risk over the negatives is the risk of
calling unlabelled texts negative less that part of it which toxic texts cause.
The true risk is never negative; where its estimate becomes so, training has
begun to fit single texts, and steps back instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value
from orchard.llm.words import LOWER, Texts, find_words, span_hashes, text_slices

BUCKETS = 1 << 18
SAMPLE_ROWS = 8_000
THRESHOLD = 0.7

# ASCII characters other than letters and digits end a word.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class LinearModel:
    """Weights over word buckets; a score is the logistic function of their sum and the bias."""

    weights: np.ndarray
    bias: float


def word_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word buckets of each text, and where each text's buckets begin."""
    words = find_words(texts, NOT_WORD)
    bucket = span_hashes(LOWER[texts.data], words.start, words.end) % np.uint64(BUCKETS)
    distinct = np.unique(words.text.astype(np.int64) * BUCKETS + bucket.astype(np.int64))
    return distinct % BUCKETS, np.searchsorted(distinct, np.arange(len(texts) + 1) * BUCKETS)


def set_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[first])


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def telling_buckets(positive: list[np.ndarray], unlabelled: list[np.ndarray], least: int = 3, deviations: float = 4.0) -> np.ndarray:
    """Which buckets occur in more positive texts than chance explains, given the unlabelled ones."""
    seen, usual = (np.bincount(np.concatenate(rows), minlength=BUCKETS) for rows in (positive, unlabelled))
    share = (usual + 1) / (len(unlabelled) + 2)
    excess = seen / len(positive) - share
    return (seen >= least) & (excess > deviations * np.sqrt(share * (1 - share) / len(positive)))


def train(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200, rate: float = 0.1, decay: float = 1e-4,
) -> LinearModel:
    """Minimise the non-negative risk of a linear classifier with logistic loss.

    Inputs are lists of distinct word buckets, one per text.  Only telling
    buckets get a weight.  Without any positive text, or with a prior of 0,
    every score is near 0.
    """
    weights, bias = np.zeros(BUCKETS), float(np.log(max(prior, 1e-6) / (1 - min(prior, 1 - 1e-6))))
    if not positive or not unlabelled or prior <= 0:
        return LinearModel(weights.astype(np.float32), min(bias, -5.0))
    telling = telling_buckets(positive, unlabelled)
    rows = [row[telling[row]] for row in positive + unlabelled]
    first = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    index, lengths, n = np.concatenate(rows).astype(np.int64), np.diff(first), len(positive)
    moment, spread, bias_moment, bias_spread = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
    for step in range(1, steps + 1):
        margin = set_sums(weights[index], first) + bias
        p = logistic(margin)
        as_negative = np.logaddexp(0, margin)
        negative_risk = as_negative[n:].mean() - prior * as_negative[:n].mean()
        slope = np.empty(len(rows))
        if negative_risk >= 0:
            slope[:n] = prior * (p[:n] - 1) / n - prior * p[:n] / n
            slope[n:] = p[n:] / (len(rows) - n)
        else:
            slope[:n] = prior * p[:n] / n
            slope[n:] = -p[n:] / (len(rows) - n)
        change = np.bincount(index, np.repeat(slope, lengths), BUCKETS) + decay * weights
        bias_change = slope.sum()
        moment, spread = 0.9 * moment + 0.1 * change, 0.99 * spread + 0.01 * change**2
        bias_moment, bias_spread = 0.9 * bias_moment + 0.1 * bias_change, 0.99 * bias_spread + 0.01 * bias_change**2
        level, width = 1 - 0.9**step, 1 - 0.99**step
        weights -= rate * (moment / level) / (np.sqrt(spread / width) + 1e-6)
        bias -= rate * (bias_moment / level) / (np.sqrt(bias_spread / width) + 1e-6)
    return LinearModel(weights.astype(np.float32), float(bias))


def _sampled_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> list[np.ndarray]:
    """Word buckets of the texts with the given ids, of which there are ``SAMPLE_ROWS`` at most."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                buckets, first = word_sets(texts)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(buckets, pa.int32()))], ["buckets"])

    found = docs.join(F.broadcast(ids), id_col, "left_semi").select(text_col).mapInArrow(scan, "buckets array<int>").toArrow()
    return [v for chunk in found.column(0).chunks for v in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])] if len(found) else []


def fit(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> LinearModel:
    """Learn from ``labels`` (``id_col``, ``toxic``) and the texts of ``docs``.

    The classifier is fitted on up to ``sample_rows`` confirmed toxic texts and as
    many texts drawn regardless of label, both chosen by hash.  The prior is the
    toxic share of all labels.
    """
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    draw = lambda df: df.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    toxic = _sampled_sets(docs, draw(labels.filter("toxic = 1")), id_col, text_col)
    return train(toxic, _sampled_sets(docs, draw(docs), id_col, text_col), prior)


def score(docs: DataFrame, model: LinearModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)``: how likely each text is toxic.

    Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in text_slices(batch.column(1)):
                buckets, first = word_sets(texts)
                scores.append(logistic(set_sums(shared.value[buckets], first) + bias))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(scan, docs.select(id_col).schema.add("score", "double"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that saw nothing of a third of them."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs.filter(~held_out), labels.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(__name__)

"""Language of a text by error-correcting output codes.

Every language has a codeword of plus and minus signs.  One classifier per sign
tells the languages with a plus from those with a minus: it weighs the hashed
n-grams of a text by the log ratio of their shares in the two groups.  A text gets
the language whose codeword its margins fit best.  Losses count by how well each
classifier does on texts of that language, so single wrong signs are outvoted.
Where the second-best codeword fits almost as well, the text is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value
from orchard.llm.quality import ngram_buckets, per_text_sums
from orchard.llm.words import Texts, text_slices

NGRAM_BYTES = 3
BUCKETS = 1 << 16
PRIOR_NGRAMS = 1000
MIN_SCORE = 0.1
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, their codewords, n-gram weights by classifier, and how much each classifier counts per language."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """A row of signs per language: all ways to part up to five languages, else well-spread random ones."""
    if n <= 5:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return 1 - 2 * (splits >> np.arange(n)[:, None] & 1)
    rng, length = np.random.default_rng(0), int(np.ceil(10 * np.log2(n)))
    draws = rng.choice([-1, 1], (200, n, length))
    draws[:, 0] = np.where(np.abs(draws.sum(1)) == n, -draws[:, 0], draws[:, 0])
    agreement = draws @ draws.transpose(0, 2, 1) - 2 * length * np.eye(n)
    return draws[agreement.max((1, 2)).argmin()]


def only_letters(text: Column) -> Column:
    """Lower-case letters with one space wherever others stood between, and around all."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " ")


def text_ngrams(texts: Texts) -> np.ndarray:
    """Bucket of the n-gram at each byte, or ``BUCKETS`` where it leaves its text."""
    bucket, whole = ngram_buckets(texts, NGRAM_BYTES, BUCKETS)
    return np.where(whole, bucket, BUCKETS)


def text_margins(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Mean weight of every text's n-grams under each classifier."""
    ngrams = text_ngrams(texts)
    margins = np.zeros((len(texts), len(weights)))
    for bit, weight in enumerate(weights):
        margins[:, bit] = per_text_sums(weight[ngrams].astype(np.float64), texts.offsets)
    return margins / np.maximum(np.diff(texts.offsets) - NGRAM_BYTES + 1, 1)[:, None]


def count_ngrams(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """How often each n-gram occurs in the texts of each language; ``docs`` has the text and its language."""
    width = BUCKETS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            language = pc.index_in(batch.column(1), pa.array(languages)).to_numpy()
            for texts in text_slices(batch.column(0)):
                own = np.repeat(language[texts.first_row : texts.first_row + len(texts)].astype(np.int64) * width, np.diff(texts.offsets))
                ngrams = text_ngrams(texts)
                seen += np.bincount(own[: len(ngrams)] + ngrams, minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["ngram", "n"])

    found = docs.mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * width)
    counts[found["ngram"]] = found["n"]
    return counts.reshape(-1, width)[:, :-1]


def classifier_weights(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's mean share in the languages of either sign, for each classifier.

    Languages count alike, however much text they have.  Shares lean towards the mean
    of all, so an n-gram that little text had the chance to show says little, and
    one that no text showed says nothing.
    """
    share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    usual, seen = share.mean(0), counts.any(0)
    share = (counts + PRIOR_NGRAMS * usual) / (counts.sum(1, keepdims=True) + PRIOR_NGRAMS)
    weights = np.zeros((codes.shape[1], counts.shape[1] + 1), np.float32)
    for bit, signs in enumerate(codes.T):
        weights[bit, :-1][seen] = np.log(share[signs > 0].mean(0)[seen] / share[signs < 0].mean(0)[seen])
    return weights


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all texts whose language is known."""
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    languages = [r[0] for r in known.groupBy(lang_col).count().orderBy(lang_col).select(lang_col).collect()]
    codes, rows = codewords(len(languages)), known.select(only_letters(F.col(text_col)).alias("text"), F.col(lang_col).alias("lang"))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((0, 1), np.float32), np.zeros(codes.shape))
    weights = classifier_weights(count_ngrams(rows, languages), codes)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros((len(languages), 1 + codes.shape[1]))
        for batch in batches:
            language = pc.index_in(batch.column(1), pa.array(languages)).to_numpy()
            for texts in text_slices(batch.column(0)):
                own = language[texts.first_row : texts.first_row + len(texts)]
                right = text_margins(texts, shared.value) * codes[own] > 0
                np.add.at(hits, own, np.hstack([np.ones((len(own), 1)), right]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(hits)), pa.int32()), pa.array(hits.tolist(), pa.list_(pa.float64()))], ["language", "hits"])

    sums = [F.sum(F.col("hits")[k]) for k in range(1 + codes.shape[1])]
    found = rows.mapInArrow(judge, "language int, hits array<double>").groupBy("language").agg(F.array(*sums).alias("hits")).orderBy("language").collect()
    hits = np.array([r["hits"] for r in found])
    trust = (hits[:, 1:] + 1) / (hits[:, :1] + 2)
    return LanguageModel(languages, codes, weights, trust / trust.sum(1, keepdims=True))


def decode(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Position of the language that fits each row of margins best, and by what share its loss is below the next."""
    if len(model.languages) < 2:
        return np.zeros(len(margins), int), np.ones(len(margins))
    loss = np.stack([np.logaddexp(0, -margins * code) @ trust for code, trust in zip(model.codewords, model.trust)], 1)
    best, second = np.partition(loss, 1, axis=1)[:, :2].T
    return loss.argmin(1), 1 - best / second


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, ambiguous)`` for every row.

    Texts without a letter, null ones, and all texts if no language was learned are
    of unknown language, with a score of 0.  With a single language all others get it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            chosen, scores = [np.zeros(0, int)], [np.zeros(0)]
            for texts in text_slices(batch.column(1)):
                language, score = decode(text_margins(texts, shared.value.weights), shared.value)
                chosen.append(language)
                scores.append(score)
            lettered = batch.column(2).to_numpy(zero_copy_only=False) & (len(names) > 1)
            language = np.where(lettered, np.concatenate(chosen), len(names) - 1)
            score = np.where(lettered, np.concatenate(scores), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[language], pa.string()), pa.array(score), pa.array(score < MIN_SCORE)], [id_col, "lang_pred", "score", "ambiguous"]
            )

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    schema = docs.select(id_col).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return docs.select(id_col, only_letters(F.col(text_col)).alias("text"), has_letter.alias("lettered")).mapInArrow(scan, schema)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that saw nothing of a quarter of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return predict(docs, fit(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


ship_by_value(__name__)

"""Quality rules: plain text statistics, then a likelihood ratio against trusted text.

Two multinomials over hashed byte n-grams are counted, one over trusted
documents and one over the whole corpus.  A document's score is the mean log
ratio of the two over its n-grams: about zero for text like the trusted part,
and well below for junk that the corpus holds and the trusted part does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value
from orchard.llm.words import Texts, find_words, mix, span_hashes, text_slices

NGRAM_BYTES = 4
BUCKETS = 1 << 16
MIN_SCORE = -0.25
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def ngram_buckets(texts: Texts, n_bytes: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram that begins at each byte, and whether it ends inside its text."""
    size = max(len(texts.data) - n_bytes + 1, 0)
    code = np.zeros(size, np.uint64)
    for k in range(n_bytes):
        code = code * np.uint64(257) + texts.data[k : k + size]
    whole = np.ones(size, bool)
    for k in range(1, n_bytes):
        cuts = texts.offsets[1:-1] - k
        whole[cuts[(cuts >= 0) & (cuts < size)]] = False
    return (mix(code) % np.uint64(buckets)).astype(np.int64), whole


def per_text_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(values)])
    return np.diff(running[np.minimum(offsets, len(values))])


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The ``COUNTS`` of every text.

    Characters are code points.  A line counts as repeated if it has a word and
    equals an earlier line of its text.  A word counts as repeated if it lies in
    a window of eight words that its text holds twice or more.
    """
    words, n = find_words(texts), len(texts)
    visible = per_text_sums(~np.isin(texts.data, [9, 10, 11, 12, 13, 32]) & (texts.data & 0xC0 != 0x80), texts.offsets)
    symbols = per_text_sums(SYMBOL[texts.data], texts.offsets)

    breaks = np.flatnonzero(texts.data == 10)
    line_start = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([texts.offsets[1:], breaks]))
    wordy = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[wordy], line_end[wordy]
    line_text = np.searchsorted(texts.offsets, line_start, "right") - 1
    own = mix(line_text.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(span_hashes(texts.data, line_start, line_end) ^ own, return_index=True)
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[earliest], minlength=n)

    repeated = np.zeros(len(words.start), bool)
    size = len(words.start) - WINDOW_WORDS + 1
    if size > 0:
        word = span_hashes(texts.data, words.start, words.end)
        window = mix(words.text[:size].astype(np.uint64) + np.uint64(1))
        for k in range(WINDOW_WORDS):
            window = window * np.uint64(0x9E3779B97F4A7C15) + word[k : k + size]
        inside = np.flatnonzero(words.text[:size] == words.text[WINDOW_WORDS - 1 :])
        _, which, times = np.unique(window[inside], return_inverse=True, return_counts=True)
        twice = inside[times[which] > 1]
        change = np.zeros(len(words.start) + 1, np.int64)
        change[twice] += 1
        change[twice + WINDOW_WORDS] -= 1
        repeated = np.cumsum(change[:-1]) > 0
    return [np.diff(words.first), visible, symbols, dup_lines, per_text_sums(repeated, words.first)]


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log ratio of each n-gram bucket's share in trusted documents and in all.

    ``trusted_ids`` holds each id once and may be of any size.  Shares are
    smoothed towards the corpus, so a bucket that the trusted text never had the
    chance to show says little.  With no trusted document every ratio is 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(0)):
                bucket, whole = ngram_buckets(texts, NGRAM_BYTES, BUCKETS)
                seen[0] += np.bincount(bucket[whole], minlength=BUCKETS)
                good = np.repeat(trusted[texts.first_row : texts.first_row + len(texts)], np.diff(texts.offsets))[: len(whole)]
                seen[1] += np.bincount(bucket[whole & good], minlength=BUCKETS)
        some = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[0][some]), pa.array(seen[1][some])], ["bucket", "n_all", "n_trusted"])

    # The ids grow with the corpus, so they are never broadcast, however few a small corpus has.
    marked = docs.select(id_col, text_col).join(trusted_ids.select(F.col(id_col), F.lit(True).alias("_trusted")).hint("merge"), id_col, "left")
    counts = (
        marked.select(text_col, "_trusted").mapInArrow(count, "bucket bigint, n_all bigint, n_trusted bigint")
        .groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted")).toPandas()
    )
    every, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    every[counts.bucket], good[counts.bucket] = counts.n_all, counts.n_trusted
    if not good.sum():
        return np.zeros(BUCKETS, np.float32)
    share = (every + 1) / (every.sum() + BUCKETS)
    expected = share * good.sum()
    return np.log((good + 5) / (expected + 5)).astype(np.float32)


def assess(
    docs: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts, score and verdict of every document.

    Returns ``id_col``, the ``COUNTS``, ``base_failed``, ``kept`` and ``score``.
    A document fails the base rules with under 20 words or with over 30 % of its
    words in repeated windows; of the others those with a score of ``min_score``
    or more are kept.  Null texts have no words and fail.  Repeated rows get
    equal results, an empty table gives none.
    """
    return judge(docs.select(id_col, text_col), likelihood_ratios(docs, trusted_ids, id_col, text_col), min_score)


def judge(rows: DataFrame, log_ratios: np.ndarray, min_score: float) -> DataFrame:
    """``assess`` with known log ratios, over a key column of any type and a text column."""
    id_col, _ = rows.columns
    ratios = rows.sparkSession.sparkContext.broadcast(log_ratios)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, scores = [[np.zeros(0, np.int64)] for _ in COUNTS], [np.zeros(0)]
            for texts in text_slices(batch.column(1)):
                for found, new in zip(counts, text_counts(texts)):
                    found.append(new.astype(np.int64))
                bucket, whole = ngram_buckets(texts, NGRAM_BYTES, BUCKETS)
                total = per_text_sums(np.where(whole, ratios.value[bucket], 0).astype(np.float64), texts.offsets)
                scores.append(total / np.maximum(np.diff(texts.offsets) - NGRAM_BYTES + 1, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(np.concatenate(c)) for c in counts], pa.array(np.concatenate(scores))],
                [id_col, *COUNTS, "score"],
            )

    schema = rows.select(id_col).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("score", "double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        rows.mapInArrow(scan, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.round("score", 9) >= min_score))
        .select(id_col, *COUNTS, "base_failed", "kept", "score")
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all documents labelled as good."""
    return labels.filter("quality = 1").select("doc_id").distinct()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return assess(spark.read.parquet(f"{data_dir}/documents.parquet"), trusted_documents(labels))


def drop_poor(docs: DataFrame, labels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The documents that pass the quality rules, with the given columns.

    Rows carry their columns through the scan, so no join has to find them again.
    """
    ratios = likelihood_ratios(docs, trusted_documents(labels))
    rows = docs.select(F.struct(*columns).alias("row"), "text")
    return judge(rows, ratios, MIN_SCORE).filter("kept").select("row.*")


ship_by_value(__name__)

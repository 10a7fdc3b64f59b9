"""Score texts with an n-gram model whose counts live in a log-frequency Bloom filter.

Counts are rounded to levels that grow by a constant ratio.  An n-gram of level k
is entered into the filter once for each level up to k, so its count is read back
by probing for one level after another until one is missing.  The probability of
a word given the one before is its pair count, smoothed by its own probability.

The corpus is counted in segments by hash.  One task makes the part of the filter
that belongs to a segment; the parts are then broadcast.  Pairs that need more
room than one broadcast may take are looked up in several rounds, each with its
own share of the segments.  Exact word counts,
which a plain unigram score needs, stay in the segments: only frequent words are
broadcast, and the others of each text are looked up by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard._shipping import ship_by_value
from orchard.llm.words import LOWER, Texts, find_words, mix, span_hashes, text_slices
from orchard.session import cut_lineage

END = np.uint64(0x5851F42D4C957F2D)
SEGMENT_TEXT_BYTES = 8 << 20
FILL_GRAMS = 1 << 18
LEVEL_RATIO = 1.5
MAX_LEVEL = 80
FIRST_PROBES = 8
NEXT_PROBES = 3
BITS_PER_PROBE = 1.45
# A word's own probability weighs as much as this many sightings of the word before it, and never under a share of it.
PAIR_WEIGHT = 20.0
LEAST_ALONE = 0.5
FREQUENT_WORDS = 1 << 20
MAX_FILTER_BYTES = 512 << 20
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's lower-case words and its end, and where each text begins."""
    words = find_words(texts)
    first = words.first + np.arange(len(texts) + 1)
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words.start)) + words.text] = span_hashes(LOWER[texts.data], words.start, words.end)
    return tokens, first


def pair_grams(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each, which at a text's beginning is the end mark, and 48-bit hashes of both."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = END
    return before, mix(before * _PAIR + tokens) >> np.uint64(16)


def count_level(counts: np.ndarray) -> np.ndarray:
    """Levels from 1, of which the lowest stands for a count of 1."""
    return np.minimum(1 + np.rint(np.log(np.maximum(counts, 1)) / np.log(LEVEL_RATIO)), MAX_LEVEL).astype(np.int64)


def _probes(grams: np.ndarray, level: int) -> Iterator[np.ndarray]:
    step = mix(grams + np.uint64(level * int(_PAIR) % (1 << 64)))
    stride = mix(step) | np.uint64(1)
    for _ in range(FIRST_PROBES if level == 1 else NEXT_PROBES):
        yield step >> np.uint64(32)
        step = step + stride


def fill_segment(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one filter segment, sized for what it holds."""
    levels = count_level(counts)
    n_probes = len(grams) * FIRST_PROBES + int((levels - 1).sum()) * NEXT_PROBES
    size = int(n_probes * BITS_PER_PROBE) + 64
    bits = np.zeros(-(-size // 8) * 8, bool)
    # A few grams at a time, so that the probes need little memory.
    for k in range(0, len(grams), FILL_GRAMS):
        some, heights = grams[k : k + FILL_GRAMS], levels[k : k + FILL_GRAMS]
        for level in range(1, int(heights.max()) + 1):
            for probe in _probes(some[heights >= level], level):
                bits[(probe * np.uint64(len(bits))) >> np.uint64(32)] = True
    return np.packbits(bits, bitorder="little")


class CountFilter:
    """All filter segments end to end: the approximate count of any n-gram."""

    def __init__(self, segments: list[bytes]):
        self.data = np.frombuffer(b"".join(segments), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(s) for s in segments])]).astype(np.uint64)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        segment = (grams % np.uint64(len(self.starts) - 1)).astype(np.int64)
        start, size = self.starts[segment], (self.starts[segment + 1] - self.starts[segment]) * np.uint64(8)
        levels, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        for level in range(1, MAX_LEVEL + 1):
            held = np.ones(len(left), bool)
            for probe in _probes(grams[left], level):
                bit = (probe * size[left]) >> np.uint64(32)
                held &= (self.data[start[left] + (bit >> np.uint64(3))] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[held]
            if not len(left):
                break
            levels[left] = level
        return np.where(levels > 0, LEVEL_RATIO ** (levels - 1.0), 0.0)


def _blob(values: np.ndarray, dtype: str) -> bytes:
    return values.astype(dtype).tobytes()


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int64)


def _by_segment(keys: np.ndarray, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by segment, and where each segment begins in it."""
    segment = keys % np.uint64(n_segments)
    order = np.argsort(segment, kind="stable")
    return order, np.searchsorted(segment[order], np.arange(n_segments + 1, dtype=np.uint64))


def count_corpus(texts: DataFrame, n_segments: int) -> DataFrame:
    """Counts of a one-column table of texts, a row per segment.

    Each row holds the segment's ``words`` (64-bit hashes, in order) with exact
    ``counts``, and its parts of the ``word_filter`` and the ``pair_filter``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                tokens, first = token_hashes(part)
                words, n_words = np.unique(tokens, return_counts=True)
                pairs, n_pairs = np.unique(pair_grams(tokens, first)[1], return_counts=True)
                by_word, word_at = _by_segment(words, n_segments)
                by_pair, pair_at = _by_segment(pairs, n_segments)
                rows = []
                for s in range(n_segments):
                    w, p = by_word[word_at[s] : word_at[s + 1]], by_pair[pair_at[s] : pair_at[s + 1]]
                    if len(w) or len(p):
                        # Pair hashes have 48 bits and are kept as 32 and 16.
                        rows.append((s, _blob(words[w], "<u8"), _blob(n_words[w], "<u4"), _blob(pairs[p], "<u4"), _blob(pairs[p] >> np.uint64(32), "<u2"), _blob(n_pairs[p], "<u4")))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)], ["segment", "w", "nw", "low", "high", "np"])

    def merge(table: pa.Table) -> pa.Table:
        columns = {name: [np.frombuffer(v, t) for v in table[name].to_pylist()] for name, t in (("w", "<u8"), ("nw", "<u4"), ("low", "<u4"), ("high", "<u2"), ("np", "<u4"))}
        words, counts = _merged(columns["w"], columns["nw"])
        pairs, n_pairs = _merged([low | high.astype(np.uint64) << np.uint64(32) for low, high in zip(columns["low"], columns["high"])], columns["np"])
        return pa.table({
            "segment": pa.array([table["segment"][0].as_py()], pa.int32()), "words": [_blob(words, "<u8")], "counts": [_blob(counts, "<u8")],
            "word_filter": [fill_segment(words, counts).tobytes()], "pair_filter": [fill_segment(pairs, n_pairs).tobytes()],
            "n_tokens": [int(counts.sum())], "n_distinct": [len(words)],
        })

    packed = texts.mapInArrow(count, "segment int, w binary, nw binary, low binary, high binary, np binary")
    return packed.groupBy("segment").applyInArrow(merge, "segment int, words binary, counts binary, word_filter binary, pair_filter binary, n_tokens bigint, n_distinct bigint")


def load_filter(model: DataFrame, column: str, n_segments: int, rounds: int = 1, turn: int = 0) -> CountFilter:
    """A filter of the segments whose number leaves ``turn`` when divided by ``rounds``; the others are empty."""
    parts = [bytes(8)] * n_segments
    for segment, part in model.filter(F.col("segment") % rounds == turn).select("segment", column).toLocalIterator():
        parts[segment] = bytes(part)
    return CountFilter(parts)


@dataclass
class PairScorer:
    """Smoothed log10 probabilities of words after the ones before them, for the pairs of one round."""

    words: Broadcast
    pairs: Broadcast
    n_segments: int
    rounds: int
    turn: int
    divisor: float
    pair_weight: float

    def sums(self, tokens: np.ndarray, first: np.ndarray, words: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Per text, the sum over its pairs of this round; ``words[which]`` are the tokens."""
        before, pairs = pair_grams(tokens, first)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        mine = pairs % np.uint64(self.n_segments) % np.uint64(self.rounds) == self.turn
        approximate = self.words.value.counts(words)
        own, before_count = approximate[which[mine]], approximate[np.searchsorted(words, before[mine])]
        # A pair can't be more frequent than either of its words.
        both = np.minimum(self.pairs.value.counts(pairs[mine]), np.minimum(before_count, own))
        alone = np.maximum(self.pair_weight / (before_count + self.pair_weight), LEAST_ALONE)
        chance = np.log10((1 - alone) * both / np.maximum(before_count, 1) + alone * (own + 1) / 10**self.divisor)
        return np.bincount(text[mine], chance, len(first) - 1)


def add_pair_scores(rows: DataFrame, scorer: PairScorer) -> DataFrame:
    """Rows of an id, a text and a score, with the text's pairs of one round added to the score."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            more = [np.zeros(0)]
            for part in text_slices(batch.column(1)):
                tokens, first = token_hashes(part)
                more.append(scorer.sums(tokens, first, *np.unique(tokens, return_inverse=True)))
            score = batch.column(2).to_numpy(zero_copy_only=False) + np.concatenate(more)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], batch.schema.names)

    return rows.mapInArrow(add, rows.schema)


def score_documents(
    docs: DataFrame, training: DataFrame, pair_weight: float = PAIR_WEIGHT, max_filter_bytes: int = MAX_FILTER_BYTES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score every text of ``docs`` by what the texts of ``training`` hold.

    Returns ``id_col, n_tokens, n_known, train_tokens, base_score, score``; scores
    are log10 probabilities of the whole text and its end, ``base_score`` by
    add-one unigrams with exact counts.  Null texts count as empty and have one
    token, the end.  Repeated rows get equal results.

    The filters grow with the corpus.  One of all words is broadcast whole, and
    it is an error if it exceeds ``max_filter_bytes``.  That of the pairs is cut
    to that size, and every text is read once for each piece.
    """
    spark = docs.sparkSession
    size = training.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_segments = max(1, size // SEGMENT_TEXT_BYTES)
    model = cut_lineage(count_corpus(training.select(text_col), n_segments))
    sizes = [F.sum(F.octet_length(c)).alias(c) for c in ("word_filter", "pair_filter")]
    facts = model.agg(F.sum("n_tokens").alias("n"), F.sum("n_distinct").alias("v"), *sizes).first()
    n_train, n_distinct = facts["n"] or 0, facts["v"] or 0
    if (facts["word_filter"] or 0) > max_filter_bytes:
        raise ValueError(f"the filter of all words takes {facts['word_filter']} bytes; allow more by max_filter_bytes")
    rounds = min(n_segments, max(1, -(-(facts["pair_filter"] or 0) // max_filter_bytes)))

    least = n_train / FREQUENT_WORDS

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(*(c.to_pylist() for c in batch.columns)):
                words, counts = np.frombuffer(words, "<u8"), np.frombuffer(counts, "<u8")
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(counts[often].view(np.int64))], ["word", "n"])

    # At most FREQUENT_WORDS words can have that share of all tokens.
    frequent = model.select("words", "counts").mapInArrow(pick, "word bigint, n bigint").toPandas()
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy().view(np.uint64)[order], frequent["n"].to_numpy()[order]))
    divisor = float(np.log10(n_train + n_distinct + 1))

    all_words = spark.sparkContext.broadcast(load_filter(model, "word_filter", n_segments))
    rows = docs.select(id_col, text_col, F.lit(0.0).alias("_score"))
    for turn in range(rounds):
        pairs = spark.sparkContext.broadcast(load_filter(model, "pair_filter", n_segments, rounds, turn))
        scorer = PairScorer(all_words, pairs, n_segments, rounds, turn, divisor, pair_weight)
        if turn < rounds - 1:
            rows = cut_lineage(add_pair_scores(rows, scorer))
            pairs.unpersist()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, n_often = shared.value
        slice_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch.column(1)):
                tokens, first = token_hashes(part)
                words, which = np.unique(tokens, return_inverse=True)
                earlier = batch.column(2).slice(part.first_row, len(part)).to_numpy(zero_copy_only=False)
                score = earlier + scorer.sums(tokens, first, words, which)

                place = np.searchsorted(often, words)
                known = place < len(often)
                known[known] = often[place[known]] == words[known]
                exact = np.zeros(len(words))
                exact[known] = n_often[place[known]]
                text = np.repeat(np.arange(len(part)), np.diff(first))
                logs = np.where(known, np.log10(exact + 1), 0.0)[which]
                ids = batch.column(0).slice(part.first_row, len(part))
                sums = [np.bincount(text, v, len(part)) for v in (logs, known[which])] + [score]

                rare = ~known[which]
                pair, times = np.unique(which[rare] * len(part) + text[rare], return_counts=True)
                asked, asker = words[pair // len(part)], pair % len(part)
                by, at = _by_segment(asked, n_segments)
                # The texts' own numbers travel with one segment's words, another one for each slice, so that no segment gets them all.
                home = int(mix(np.array([slice_id], np.uint64))[0] % np.uint64(n_segments))
                rows = []
                for s in range(n_segments):
                    o = by[at[s] : at[s + 1]]
                    if s == home:
                        n_before = len(rows)
                    if s == home or len(o):
                        rows.append((s, slice_id, len(part), _blob(asked[o], "<u8"), _blob(asker[o], "<u4"), _blob(times[o], "<u4")))
                head = pa.StructArray.from_arrays([ids, pa.array(np.diff(first)), *map(pa.array, sums)], ["id", "n_tokens", "logs", "known", "score"])
                lists = pa.ListArray.from_arrays(pa.array([0] * (n_before + 1) + [len(part)] * (len(rows) - n_before), pa.int32()), head)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([*[pa.array(c, t) for c, t in zip(zip(*rows), types)], lists], ["segment", "slice", "n", "asked", "asker", "times", "texts"])
                slice_id += 1

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        words, counts = (np.frombuffer(held[c][0].as_py(), "<u8") if len(held) else np.zeros(0, np.uint64) for c in ("words", "counts"))
        logs, known = [], []
        for n, ask, who, times in zip(*(asked[c].to_pylist() for c in ("n", "asked", "asker", "times"))):
            ask, who, times = np.frombuffer(ask, "<u8"), np.frombuffer(who, "<u4"), np.frombuffer(times, "<u4")
            place = np.searchsorted(words, ask)
            found = place < len(words)
            found[found] = words[place[found]] == ask[found]
            log = np.zeros(len(ask))
            log[found] = np.log10(counts[place[found]] + 1.0)
            logs.append(_blob(np.bincount(who, log * times, n), "<f8"))
            known.append(_blob(np.bincount(who, found * times, n), "<u4"))
        return pa.table({"slice": asked["slice"], "texts": asked["texts"], "logs": pa.array(logs, pa.binary()), "known": pa.array(known, pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        texts = pa.concat_arrays([c.flatten() for c in table["texts"].chunks])
        n_tokens, logs, known, score = (texts.field(k).to_numpy(zero_copy_only=False) for k in range(1, 5))
        logs = logs + np.sum([np.frombuffer(v, "<f8") for v in table["logs"].to_pylist()], axis=0)
        known = known + np.sum([np.frombuffer(v, "<u4") for v in table["known"].to_pylist()], axis=0)
        return pa.table({
            id_col: texts.field(0), "n_tokens": n_tokens, "n_known": known.astype(np.int64), "train_tokens": np.full(len(texts), n_train),
            "base_score": logs - n_tokens * divisor, "score": score,
        })

    id_type = docs.schema[id_col].dataType.simpleString()
    texts_type = f"array<struct<id:{id_type},n_tokens:bigint,logs:double,known:double,score:double>>"
    asked = rows.mapInArrow(probe, f"segment int, slice bigint, n bigint, asked binary, asker binary, times binary, texts {texts_type}")
    answers = asked.groupBy("segment").cogroup(model.select("segment", "words", "counts").groupBy("segment")).applyInArrow(
        answer, f"slice bigint, texts {texts_type}, logs binary, known binary"
    )
    return answers.groupBy("slice").applyInArrow(
        finish, f"`{id_col}` {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


ship_by_value(__name__)

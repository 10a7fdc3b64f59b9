"""How corpus filters interact: what each of them removes, in every order of application.

Five filters judge a document: four look at its text alone, the fifth rejects a
text that a document with a smaller id holds too.  The files are read as a stream
that ends with the last of them.  The state, keyed by buckets of texts, keeps the
smallest id of each text so far.  Documents are first counted as if their text
were new; when a smaller id turns up, the document that it displaces is taken out
of the counter it was in and put into that of the repeated ones.  So counters are
right after every micro-batch, in whatever order the files come.

A document's ``kind`` is a bit set: the filters it fails, then its labels.  All
orders are worked out from the counters per kind, which don't grow with the
corpus.
"""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orchard._shipping import ship_by_value
from orchard.llm.quality import per_text_sums
from orchard.llm.words import Texts, find_words, mix, span_hashes, text_slices
from orchard.session import scratch_path

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#$%&*|")] = True

MICRO_BATCHES = 4
LAST_ID = (1 << 63) - 1

# State lies on disk, not in the heap.  Every partition has a database of its own, which must not reserve space ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

TEXTS_PER_BUCKET = 10_000
CANDIDATE = ["bucket", "digest", "doc_id", "part", "kind", "n"]
COUNTER = "part string, kind int, n long"


def text_failures(texts: Texts) -> np.ndarray:
    """Bit set of the filters A to D that each text fails."""
    words, n = find_words(texts), len(texts)
    n_words = np.diff(words.first)
    own = mix(words.text.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(span_hashes(texts.data, words.start, words.end) ^ own, return_index=True)
    n_distinct = np.bincount(words.text[earliest], minlength=n)
    capitals = per_text_sums((texts.data >= 65) & (texts.data <= 90), texts.offsets)
    characters = per_text_sums(texts.data & 0xC0 != 0x80, texts.offsets)
    failures = [
        n_words < MIN_WORDS,
        100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * capitals > MAX_CAPITAL_PERCENT * characters,
        per_text_sums(SYMBOL[texts.data], texts.offsets) > 0,
    ]
    return sum(fails.astype(np.int32) << bit for bit, fails in enumerate(failures))


def judge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by the filters that it fails."""
    for batch in batches:
        failures = [np.zeros(0, np.int32), *map(text_failures, text_slices(batch.columns[-1]))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(failures))], [*batch.schema.names[:-1], "failures"])


def count_as_new(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of a partition's documents, and a candidate per text for the smallest id.

    Within a batch of rows only the smallest id of a text can stay, so the other
    copies are counted as repeated at once.  A text that fills much of the corpus
    thus reaches its state as one row per batch.  The counts go under a negative
    bucket of the partition's own, which has no state.
    """
    counts: Counter = Counter()
    for rows in frames:
        rows["kind"] += REPEATED * (rows["doc_id"] > rows.groupby("digest")["doc_id"].transform("min"))
        for (part, kind), n in rows.groupby(["part", "kind"]).size().items():
            counts[part, kind] += n
        yield rows[rows["kind"] & REPEATED == 0].assign(n=1)[CANDIDATE]
    own = -1 - TaskContext.get().partitionId()
    yield pd.DataFrame([(own, b"", -1, part, kind, n) for (part, kind), n in counts.items()], columns=CANDIDATE)


def retract_displaced(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters as smaller ids turn up for the texts of a bucket.

    The state is the bucket's table of texts with the documents that hold their
    smallest id, as bytes of a Parquet file.
    """
    if key[0] < 0:
        for rows in frames:
            yield rows[["part", "kind", "n"]]
        return
    held = pd.read_parquet(io.BytesIO(state.get[0])) if state.exists else None
    for rows in frames:
        rows = pd.concat([held, rows[CANDIDATE[1:]]], ignore_index=True)
        late = rows["doc_id"] > rows.groupby("digest")["doc_id"].transform("min")
        held = rows[~late].groupby(CANDIDATE[1:-1], as_index=False)["n"].sum()
        displaced = rows.loc[late, ["part", "kind", "n"]]
        yield displaced.assign(n=-displaced["n"])
        yield displaced.assign(kind=displaced["kind"] | REPEATED)
    state.update((held.to_parquet(),))


def count_kinds(spark: SparkSession, path: str, labels: DataFrame, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """``(part, kind, n)``: documents under ``path`` per language and kind.

    The files are dealt evenly over about ``micro_batches``, so that state is
    written and ``labels`` are read as often for a large corpus as for a small one.
    """
    stored = spark.read.parquet(path)
    per_batch = max(1, ceil(len(stored.inputFiles()) / micro_batches))
    buckets = 1 + stored.count() // TEXTS_PER_BUCKET
    # As a pattern, since a plain path to stream from has to be a folder.
    files = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", per_batch).parquet(f"{path[:-1]}[{path[-1]}]")
    docs = files.select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), "text",
    ).mapInArrow(judge_texts, "doc_id long, part string, digest binary, failures int")
    marks = labels.groupBy("doc_id").agg(
        (F.max((F.col("quality") == 1).cast("int")) * GOOD).alias("good"), (F.max((F.col("toxic") == 1).cast("int")) * TOXIC).alias("toxic"),
    )
    kind = F.col("failures") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets))
    candidates = docs.join(marks, "doc_id", "left").select(bucket.alias("bucket"), "digest", "doc_id", "part", kind.alias("kind")).mapInPandas(
        count_as_new, "bucket long, digest binary, doc_id long, part string, kind int, n long"
    )
    changes = candidates.groupBy("bucket").applyInPandasWithState(retract_displaced, COUNTER, "texts binary", "update", GroupStateTimeout.NoTimeout)
    folder = scratch_path(spark, "audit")

    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "kind").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counters/batch={number}")

    add(spark.createDataFrame([], COUNTER), -1)
    usual = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        run = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    finally:
        for name, value in usual.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    run.awaitTermination()
    return spark.read.parquet(f"{folder}/counters").groupBy("part", "kind").agg(F.sum("n").alias("n")).filter("n > 0")


def play_orders(counters: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, from counters per kind.

    What a filter does depends on which others went before, not on their order, so
    80 cases per part cover the 600 steps of all orders.
    """
    spark = counters.sparkSession
    steps = [
        ("".join(order), step, sum(1 << FILTERS.index(f) for f in order[: step - 1]), 1 << FILTERS.index(order[step - 1]))
        for order in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    cases = [F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in sorted({(b, f) for *_, b, f in steps.collect()})]
    fails = F.col("kind").bitwiseAND(F.col("case.filter")) > 0
    gone = F.col("kind").bitwiseAND(F.col("case.before")) > 0
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    outcomes = counters.withColumn("case", F.explode(F.array(*cases))).groupBy("part", "case").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("kind").bitwiseAND((1 << len(FILTERS)) - 1) == F.col("case.filter")).alias("unique_fails"),
        total(~gone & fails & (F.col("kind").bitwiseAND(GOOD) > 0)).alias("good_lost"),
        total(~gone & fails & (F.col("kind").bitwiseAND(TOXIC) > 0)).alias("toxic_lost"),
    ).select("part", "case.*", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    played = outcomes.join(F.broadcast(steps), ["before", "filter"])
    shares = played.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return played.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of every filter in all orders of application, per language.

    Null texts count as empty, null languages as an empty string, and a null id as
    the largest.  Rows that repeat a document, id and all, don't make each other
    repeated.  A language without any document has no rows.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return play_orders(count_kinds(spark, f"{data_dir}/documents.parquet", labels))


ship_by_value(__name__)

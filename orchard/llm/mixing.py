"""Mix sources to target weights by Sainte-Lague apportionment of equal-token blocks.

Blocks of the mix go one by one to the source with the highest quotient
target / (2 * blocks + 1), then in the same way to the shards of each source.
A shard is a seeded part of a source, small enough for one task.  It lays its
documents end to end in seeded order and gives the blocks of its quota from a
seeded starting block on, going round again where the quota exceeds its text.

Sources and shards are tables of counts; documents are never ranked globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_TOKENS = 16
SHARD_TOKENS = 1 << 24
SEED = 17

WORD_STARTS = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]"
BEFORE_WORDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_STARTS)), F.lit(0)).cast("long")


def weigh_in_order(sizes: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Add ``weight`` to a table of sources: ``weights`` in turn, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int")))


def set_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: each source's share of all tokens by ``weight``.

    No target exceeds ``max_repeats`` times its source's size; what is cut off
    goes to the other sources by weight.  In order of size per weight the full
    sources come first, so running sums find the common level of the others.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    level = sizes.withColumn("level", left / F.sum("weight").over(onward)).withColumn("full", F.col("level") * F.col("weight") >= most)
    common = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), most.cast("double")).otherwise(common * F.col("weight"))
    return level.withColumn("target", target).drop("level", "full")


def apportion(parties: DataFrame, claim: str, seats: str, within: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: how many of ``seats`` each row gets for its ``claim``, by Sainte-Lague.

    ``seats`` is one number per group of ``within``.  Every row first gets its
    rounded share.  The highest quotients of the next seats, or the lowest of
    the last ones, then make up the difference, so only that many quotients are
    listed rather than one per seat.  Ties go by a hash of the row's key.
    """
    group = Window.partitionBy(*within)
    start = parties.withColumn("_part", F.col(claim) / F.sum(claim).over(group)).fillna(0.0, ["_part"])
    start = start.withColumn("_seats", F.floor(F.col(seats) * F.col("_part") + 0.5).cast("long"))
    start = start.withColumn(
        "_missing", F.when(F.sum(claim).over(group) > 0, F.col(seats) - F.sum("_seats").over(group)).otherwise(0)
    )
    # A common divisor that closes the gap moves a row by its part of the gap and one seat for rounding.
    reach = F.ceil(F.abs("_missing") * F.col("_part") * 2).cast("long") + 2
    steps = F.when(F.col("_missing") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(1).cast("long"), reach))
    tried = start.withColumn("_step", F.explode(steps))
    seat = F.when(F.col("_missing") > 0, 2 * (F.col("_seats") + F.col("_step")) - 1).otherwise(2 * (F.col("_seats") - F.col("_step")) + 1)
    quotient = F.when(seat > 0, F.col(claim) / seat)
    order = Window.partitionBy(*within).orderBy(
        F.when(F.col("_missing") > 0, -quotient).otherwise(quotient).asc_nulls_last(), F.col("_tie"), F.col("_step")
    )
    moved = tried.withColumn("_moved", (F.row_number().over(order) <= F.abs("_missing")) & (seat > 0) & (F.col(claim) > 0))
    return moved.groupBy(*parties.columns).agg(
        (F.first("_seats") + F.sum(F.when(F.col("_moved"), F.signum("_missing")).otherwise(0))).cast("long").alias(name)
    )


def mix_sources(
    docs: DataFrame, sizes: DataFrame, max_repeats: int = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS, seed: int = SEED,
) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` has ``(doc_id, source, size)`` and ``sizes`` one row per source with
    ``source, source_size, weight``.  Returns ``docs`` with ``source_size``,
    ``target``, ``taken`` and the runs of words taken beside full copies:
    ``copies`` whole texts, and up to two ``parts`` with ``first`` (from 0) and
    ``n`` words.  A null source is a source of its own.  Documents without words
    have ``taken`` 0, as have sources whose target is under half a block.
    Rows with equal ids and sizes take neighbouring places, so reruns agree.
    """
    shards = F.greatest(F.ceil(F.col("source_size") / shard_tokens), F.lit(1)).cast("long")
    sources = set_targets(sizes, max_repeats).withColumn("n_shards", shards)
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_tokens).cast("long"))
    sources = sources.withColumn("_tie", F.xxhash64(F.lit(seed), "source"))
    quotas = cut_lineage(apportion(sources, "target", "blocks", [], "quota").drop("blocks", "_tie"))

    # Sources and shards may be many, so Spark broadcasts them only if they turn out small.
    same_source = docs["source"].eqNullSafe(quotas["source"])
    placed = docs.join(quotas, same_source).drop(quotas["source"])
    placed = placed.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("n_shards")))
    placed = placed.withColumn("place", F.xxhash64(F.lit(seed + 1), "doc_id"))
    key = ["source", "shard"]
    held = placed.groupBy(*key).agg(F.sum("size").alias("held"), F.first("quota").alias("quota"))
    held = held.withColumn("_tie", F.xxhash64(F.lit(seed), *key))
    parts = apportion(held, "held", "quota", ["source"], "shard_quota")
    parts = parts.withColumn("given", F.least(F.col("shard_quota") * block_tokens, F.col("held") * max_repeats))
    n_blocks = F.greatest(F.ceil(F.col("held") / block_tokens), F.lit(1)).cast("long")
    parts = cut_lineage(parts.select(
        F.col("source").alias("of"), F.col("shard").alias("in"), "held", "given",
        (F.pmod(F.xxhash64(F.lit(seed + 2), *key), n_blocks) * block_tokens).alias("from"),
    ))
    order = Window.partitionBy(*key).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("end", F.sum("size").over(order)).withColumn("begin", F.col("end") - F.col("size"))
    laid = laid.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in")))

    rest = F.when(F.col("held") > 0, F.col("given") % F.col("held")).otherwise(0)

    def overlap(low: Column, high: Column) -> Column:
        first = F.greatest(F.col("begin"), low)
        return F.struct((first - F.col("begin")).alias("first"), (F.least(F.col("end"), high) - first).alias("n"))

    runs = F.array(
        overlap(F.col("from"), F.col("from") + rest), overlap(F.col("from") - F.col("held"), F.col("from") + rest - F.col("held"))
    )
    laid = laid.withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("given") / F.col("held"))).otherwise(0).cast("long"))
    laid = laid.withColumn("parts", F.filter(runs, lambda r: r["n"] > 0))
    taken = F.col("copies") * F.col("size") + F.aggregate("parts", F.lit(0).cast("long"), lambda a, r: a + r["n"])
    return laid.withColumn("taken", taken).select(*docs.columns, "source_size", "target", "taken", "copies", "parts")


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """``mix_sources`` over documents with ``doc_id``, ``source`` and ``text``, weighed in order of source."""
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_sources(sized, weigh_in_order(sizes, weights))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mixed = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def draw_mix(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mixed corpus: a row for each copy or part that the mix takes of a document.

    A part keeps its words and the white space between them.  Documents of
    which nothing is taken are left out.  ``doc_id`` must be unique.
    """
    plan = mix_documents(docs).filter("taken > 0").select("doc_id", "copies", "parts")
    pieces = F.split("text", BEFORE_WORDS)
    cut = F.when(F.size("parts") > 0, F.transform("parts", lambda r: F.array_join(F.slice(pieces, (r["first"] + 1).cast("int"), r["n"].cast("int")), "")))
    whole = F.array_repeat(F.col("text"), F.col("copies").cast("int"))
    texts = F.explode(F.concat(whole, F.coalesce(cut, F.array().cast("array<string>"))))
    drawn = docs.join(plan, "doc_id").withColumn("text", texts)
    return drawn.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*columns)

"""Find license notices by phrase and by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words.  A block matches a template if it
contains at least a threshold share of the template's distinct words.  Words are
ordered by the number of documents that hold them, rarest first, and three
filters leave few blocks to verify: a match shares one of the template's first
words (prefix), has enough words (length), and has enough words left after the
first shared one on both sides (position).
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import cut_lineage

THRESHOLD = 0.9
BLOCK_WORDS = 64

PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Sentences by which well-known licenses are declared.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial license"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike license"),
]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "K"


def lower_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter.
    return F.regexp_extract_all(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("é"))), F.lit(WORD), F.lit(0))


def _literals(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _distinct_words(text: str) -> list[str]:
    return sorted(set(re.findall(WORD, text.lower())))


def scan(
    docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD, block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """License finds of every document: ``id_col, n_words, places, blocks``.

    ``places`` lists ``(label, word)`` for every place where the words of a
    phrase stand in a row, ``blocks`` lists ``(label, word, share)`` for every
    matching block; ``word`` counts from 0.  Blocks begin every half block, so
    any run of half a block's words lies within one.  They have ``block_words``
    words, or for a longer template twice its own.  Null and empty texts have no
    finds.  Repeated rows get equal results, an empty table gives none.
    """
    phrase_words = [(label, phrase.split()) for label, phrase in phrases]
    sets = [(label, _distinct_words(text)) for label, text in templates]
    needed = [math.ceil(threshold * len(words) - 1e-9) for _, words in sets]
    halves = [max(block_words // 2, len(re.findall(WORD, text.lower()))) for _, text in templates]
    known = sorted({w for _, words in sets + phrase_words for w in words})

    # The explode keeps the word array from being computed again for each use.
    worded = docs.select(F.col(id_col).alias("id"), F.explode(F.array(lower_words(F.col(text_col)))).alias("words"))
    held = worded.select("id", "words", F.explode(F.array(F.array_intersect("words", _literals(known)))).alias("held"))

    def places(label: str, words: list[str]) -> Column:
        def here(i: Column) -> Column:
            same = F.get("words", i) == words[0]
            for k, word in enumerate(words[1:], 1):
                same = same & (F.get("words", i + k) == word)
            return F.coalesce(same, F.lit(False))

        found = F.transform(F.filter(F.sequence(F.lit(0), F.size("words") - 1), here), lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("word")))
        possible = F.size(F.array_intersect("held", _literals(words))) == len(set(words))
        return F.when(possible, found).otherwise(F.array().cast("array<struct<label:string,word:bigint>>"))

    candidate = F.lit(False)
    for (_, words), need in zip(sets, needed):
        candidate = candidate | (F.size(F.array_intersect("held", _literals(words))) >= need)
    spots = F.filter(
        F.transform("words", lambda w, i: F.struct(i.cast("long").alias("word"), w.alias("token"))),
        lambda s: F.array_contains(F.col("held"), s["token"]),
    )
    read = cut_lineage(held.select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"), "held",
        F.concat(*[places(*p) for p in phrase_words]).alias("places"), F.when(candidate, spots).alias("spots"),
    ))

    frequency = read.select(F.explode("held").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n_docs"))
    order = F.struct(F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "token")
    spark = docs.sparkSession
    listed = spark.createDataFrame(
        [(i, label, w, len(words), need, half) for i, ((label, words), need, half) in enumerate(zip(sets, needed, halves)) for w in words],
        "template int, label string, token string, n_template int, need int, half int",
    )
    # One row per template word, so its size is set by the arguments.
    ranked = listed.join(frequency, "token", "left").withColumn(
        "at", F.row_number().over(Window.partitionBy("template").orderBy(order)) - 1
    )
    ranked = cut_lineage(ranked.withColumn("order", order).drop("n_docs"))
    prefix = ranked.filter("at <= n_template - need")

    places_in = [
        F.struct(F.lit(half).alias("half"), (F.floor(F.col("spot.word") / half) - before).alias("block"))
        for half in sorted({*halves} or {block_words // 2}) for before in (1, 0)
    ]
    marked = read.filter("spots is not null").select("row", F.explode("spots").alias("spot"))
    in_blocks = marked.select("row", F.explode(F.array(*places_in)).alias("at"), "spot.token").select("row", "at.*", "token").filter("block >= 0")
    orders = ranked.select("token", "order").distinct()
    blocks = in_blocks.join(F.broadcast(orders), "token").groupBy("row", "half", "block").agg(F.array_sort(F.collect_set("order")).alias("tokens"))
    probes = blocks.select("row", "half", "block", "tokens", F.posexplode("tokens").alias("here", "order"))
    enough = (F.size("tokens") >= F.col("need")) & (
        F.least(F.col("n_template") - F.col("at"), F.size("tokens") - F.col("here")) + F.least("at", "here") >= F.col("need")
    )
    pairs = probes.join(F.broadcast(prefix.drop("token")), ["order", "half"]).filter(enough).select("row", "half", "block", "tokens", "template").distinct()
    whole = ranked.groupBy("template", "label", "n_template", "need").agg(F.collect_list("order").alias("all"))
    share = F.size(F.array_intersect("tokens", "all")) / F.col("n_template")
    matches = (
        pairs.join(F.broadcast(whole), "template").withColumn("share", share).filter(F.size(F.array_intersect("tokens", "all")) >= F.col("need"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", (F.col("block") * F.col("half")).alias("word"), "share"))).alias("blocks"))
    )
    none = F.array().cast("array<struct<label:string,word:bigint,share:double>>")
    return read.join(matches, "row", "left").select(F.col("id").alias(id_col), "n_words", "places", F.coalesce("blocks", none).alias("blocks"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document declares, and where."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base, joined = F.transform("places", lambda p: p["label"]), F.transform("blocks", lambda b: b["label"])
    at = F.transform("places", lambda p: p["word"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    share = F.coalesce(F.array_max(F.transform("blocks", lambda b: b["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, joined)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(share).alias("score"),
    )

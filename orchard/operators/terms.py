"""Term statistics over a corpus held as long-form ``(doc, term, n)`` counts.

The document-term matrix is never made dense: counts stay in long form, so
absent cells cost nothing, and the number of documents ``N`` is taken from
the document table so that documents without tokens still count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.text import BOOK_STEPS, clean_text, tokens

# Name lists keep their digits.  White space is squeezed before stop words
# are cut so that a stop word at the start of a line is recognised; the
# resulting tokens are those of cutting first and squeezing afterwards.
LEXICON_STEPS = ("punctuation", "lower", "squeeze", "stopwords", "squeeze")


def term_counts(
    docs: DataFrame,
    doc_col: str = "doc",
    text_col: str = "text",
    steps: Sequence[str] = BOOK_STEPS,
    min_len: int = 3,
) -> DataFrame:
    """Occurrences of each term in each document after cleaning.

    Terms are space-separated tokens of ``min_len`` or more characters.  The
    cleaning, splitting and counting run in one stage with a map-side
    partial count before the shuffle on ``(doc, term)``.
    """
    words = docs.select(
        F.col(doc_col).alias("doc"),
        F.explode(tokens(clean_text(F.col(text_col), steps), min_len)).alias("term"),
    )
    return words.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("n"))


def document_count(docs: DataFrame) -> DataFrame:
    """One row ``n_docs``: every document, empty ones included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Number of documents in which each term occurs."""
    return counts.filter(F.col("n") > 0).groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def prune_sparse_terms(counts: DataFrame, docs: DataFrame, sparse: float = 0.6) -> DataFrame:
    """Counts of the terms whose document frequency is above ``N * (1 - sparse)``."""
    n_docs = docs.count()
    kept = document_frequency(counts).filter(
        F.col("df") > F.lit(n_docs * (1.0 - sparse))
    ).select("term")
    return counts.join(kept, "term", "left_semi").select("doc", "term", "n")


def frequent_terms(counts: DataFrame, low: int, docs: Sequence[str] | None = None) -> DataFrame:
    """Terms whose total count over ``docs`` (default all) is at least ``low``."""
    chosen = counts if docs is None else counts.filter(F.col("doc").isin(list(docs)))
    return chosen.groupBy("term").agg(F.sum("n").alias("n")).filter(F.col("n") >= low)


def widespread_terms(counts: DataFrame, above: int) -> DataFrame:
    """Terms present in strictly more than ``above`` documents, with that count."""
    return document_frequency(counts).filter(F.col("df") > above)


def build_lexicon(name_docs: DataFrame, doc_col: str = "doc", text_col: str = "text") -> DataFrame:
    """Entity terms of name lists: punctuation cut, lower case, stop words cut, digits kept.

    First and last names become separate terms, and ``Jean-Luc`` gives
    ``jeanluc``.  Returns ``(doc, term, n)``.
    """
    return term_counts(name_docs, doc_col, text_col, LEXICON_STEPS, 3)


def lexicon_terms(lexicon_counts: DataFrame) -> DataFrame:
    """Distinct terms of a lexicon given as counts."""
    return lexicon_counts.select("term").distinct()


def filter_by_lexicon(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Counts whose term is in ``lexicon`` (exact match)."""
    return counts.join(lexicon.select("term").distinct(), "term", "left_semi")


def terms_of_document(counts: DataFrame, doc: str) -> DataFrame:
    """Distinct terms with a positive count in one document."""
    return counts.filter((F.col("doc") == doc) & (F.col("n") > 0)).select("term").distinct()


def distinctive_terms(counts: DataFrame, docs: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms per document by ``n * ln(N / df)``, ranked from 1.

    Scores are rounded to six places and ties go to the smaller term.  Terms
    that every document holds are left out.
    """
    n_docs = docs.count()
    rare = document_frequency(counts).filter(F.col("df") < n_docs)
    scored = counts.join(rare, "term").withColumn("score", F.round(F.col("n") * F.log(F.lit(float(n_docs)) / F.col("df")), 6))
    order = Window.partitionBy("doc").orderBy(F.desc("score"), "term")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("doc", "rank", "term", "n", "df", "score")


def _pairs(names: Column) -> Column:
    """All pairs of an array of distinct names, the smaller one first."""
    names = F.array_sort(names)
    return F.flatten(F.transform(names, lambda a, i: F.transform(
        F.slice(names, i + 2, F.size(names)), lambda b: F.struct(a.alias("src"), b.alias("dst"))
    )))


def scene_pairs(texts: DataFrame, name_docs: DataFrame, key: str) -> DataFrame:
    """Pairs of names that share a paragraph of their text, with the number of such paragraphs.

    ``texts`` has ``key, doc, text`` and ``name_docs`` the names of each text
    under the same ``key``, a line for each person.  Paragraphs end at blank
    lines.  Names on one line belong to one person and form no pair.
    Returns ``(key, doc, src, dst, n_paragraphs)``.
    """
    people = name_docs.select(key, F.explode(F.split("text", "\n")).alias("line")).select(
        key, F.array_distinct(tokens(clean_text("line", LEXICON_STEPS))).alias("person")
    )
    names = people.groupBy(key).agg(F.array_distinct(F.flatten(F.collect_set("person"))).alias("names"))
    paragraphs = texts.join(names, key).select(key, "doc", "names", F.explode(F.split("text", r"\n\s*\n")).alias("paragraph"))
    met = paragraphs.select(key, "doc", F.array_intersect(tokens(clean_text("paragraph")), "names").alias("met"))
    pairs = met.select(key, "doc", F.inline(_pairs(F.col("met")))).groupBy(key, "doc", "src", "dst").agg(F.count(F.lit(1)).alias("n_paragraphs"))
    return pairs.join(people.select(key, F.inline(_pairs(F.col("person")))), [key, "src", "dst"], "left_anti")


def term_totals(counts: DataFrame) -> DataFrame:
    """Per term: total count, sum of squared counts and document frequency."""
    return counts.groupBy("term").agg(
        F.sum("n").cast("long").alias("sx"),
        F.sum(F.col("n") * F.col("n")).cast("long").alias("sxx"),
        F.count(F.lit(1)).alias("df"),
    )


def term_associations(
    counts: DataFrame, docs: DataFrame, probes: DataFrame, limit: float, digits: int = 2
) -> DataFrame:
    """Pearson correlation of each probe with each non-probe term over all documents.

    Documents lacking a term count as zeros.  Pairs with ``r >= limit`` are
    kept and ``r`` is then rounded to ``digits`` places.  ``limit`` must be
    positive: a positive correlation needs at least one shared document, so
    only co-occurring pairs are formed (a join on ``doc``).  Constant terms
    have no correlation and drop out.
    """
    if limit <= 0:
        raise ValueError("limit must be positive")
    probe_terms = probes.select(F.col("term").alias("probe")).distinct()
    probe_counts = counts.join(
        probe_terms.withColumnRenamed("probe", "term"), "term", "left_semi"
    ).select("doc", F.col("term").alias("probe"), F.col("n").alias("x"))
    others = counts.join(probe_terms.withColumnRenamed("probe", "term"), "term", "left_anti").select(
        "doc", "term", F.col("n").alias("y")
    )
    cross = (
        probe_counts.join(others, "doc")
        .groupBy("probe", "term")
        .agg(F.sum(F.col("x") * F.col("y")).cast("long").alias("sxy"))
    )
    totals = term_totals(counts)
    px = totals.select(F.col("term").alias("probe"), F.col("sx").alias("px"), F.col("sxx").alias("pxx"))
    ty = totals.select("term", F.col("sx").alias("ty"), F.col("sxx").alias("tyy"))
    n = F.lit(docs.count()).cast("long")
    stats = cross.join(px, "probe").join(ty, "term")
    num = (n * F.col("sxy") - F.col("px") * F.col("ty")).cast("double")
    vx = (n * F.col("pxx") - F.col("px") * F.col("px")).cast("double")
    vy = (n * F.col("tyy") - F.col("ty") * F.col("ty")).cast("double")
    r = F.try_divide(num, F.sqrt(vx) * F.sqrt(vy))
    return (
        stats.withColumn("r", F.when((vx > 0) & (vy > 0), r))
        .filter(F.col("r") >= F.lit(limit))
        .select("probe", "term", F.round("r", digits).alias("r"))
    )


def cooccurrence(counts: DataFrame, terms_per_task: int = 2000) -> DataFrame:
    """``weight(a, b) = sum over documents of n(doc, a) * n(doc, b)`` for ``a < b``.

    A self-join on ``doc``.  A document with many terms would put all of its
    pairs on one task, so each document's terms are spread over
    ``ceil(terms / terms_per_task)`` buckets: one side is hashed into a bucket,
    the other side is copied to every bucket, and each task forms at most
    ``terms_per_task`` times the document's terms pairs.
    """
    sizes = counts.groupBy("doc").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(terms_per_task))).cast("int").alias("_b")
    )
    sized = counts.join(sizes, "doc")
    left = sized.select(
        "doc",
        F.pmod(F.xxhash64("term"), F.col("_b")).cast("int").alias("_bucket"),
        F.col("term").alias("src"),
        F.col("n").alias("n_src"),
    )
    right = sized.select(
        "doc",
        F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_bucket"),
        F.col("term").alias("dst"),
        F.col("n").alias("n_dst"),
    )
    return (
        left.join(right, ["doc", "_bucket"])
        .filter(F.col("src") < F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum(F.col("n_src") * F.col("n_dst")).cast("long").alias("weight"))
    )


def matrix_slice(counts: DataFrame, rows: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Cells of the count matrix for the given documents and terms, 0 where absent.

    ``rows`` holds the wanted documents in a ``doc`` column; ``terms`` is a
    short list of wanted terms.
    """
    cells = rows.select("doc").distinct().select(
        "doc", F.explode(F.array(*[F.lit(t) for t in terms])).alias("term")
    )
    return cells.join(counts, ["doc", "term"], "left").select(
        "doc", "term", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )

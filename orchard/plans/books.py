"""Books and character name lists to term statistics and entity networks.

Pipeline: clean each book's text, count terms per book, keep the terms
found in more than 40 percent of books, build an entity lexicon from the
name lists, and link entities by the co-occurrence of their counts.  Every
step is a lazy DataFrame; graph measures checkpoint their small state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.stopwords import ENGLISH_STOPWORDS
from orchard.functions.text import clean_text
from orchard.operators import frames, graph, terms
from orchard.session import cut_lineage, scratch_path
from orchard.sources import files

SPARSE = 0.6


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files.read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "books")


def name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "name_lists")


def book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_counts(books(spark, data_dir).select("doc", "text"))


def pruned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the kept terms, checkpointed: later steps join it several times."""
    b = books(spark, data_dir)
    return cut_lineage(terms.prune_sparse_terms(terms.term_counts(b.select("doc", "text")), b.select("doc"), SPARSE))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(terms.build_lexicon(name_lists(spark, data_dir).select("doc", "text")))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(terms.filter_by_lexicon(pruned_counts(spark, data_dir), lexicon(spark, data_dir)))


def entity_graph(spark: SparkSession, data_dir: str) -> graph.Graph:
    """Graph of lexicon terms that survive pruning, linked by co-occurrence weight."""
    counts = entity_counts(spark, data_dir)
    return graph.build_graph(counts.select("term"), terms.cooccurrence(counts))


def _nth_docs(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    rows = books(spark, data_dir).select("doc").orderBy("doc").limit(n).collect()
    return [r["doc"] for r in rows]


def lead_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned lexicon term with the largest total count (ties to the smaller term)."""
    totals = entity_counts(spark, data_dir).groupBy("term").agg(F.sum("n").alias("total"))
    return totals.orderBy(F.desc("total"), F.asc("term")).limit(1).select("term")


def corpus_with_positions(spark: SparkSession, corpus_path: str) -> DataFrame:
    """A folder of UTF-8 files as ``(doc, text, pos)``, ``pos`` the rank of the file name."""
    corpus = files.read_corpus(spark, corpus_path)
    return frames.ordered_positions(corpus, [F.col("doc")], name="pos").select(
        "doc", "text", F.col("pos").cast("int").alias("pos")
    )


def book_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's text normalized for term counting."""
    b = books(spark, data_dir)
    return b.select("doc_id", "doc", clean_text(F.col("text")).alias("clean_text"))


def book_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term in each book."""
    return book_counts(spark, data_dir)


def book_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per term, before pruning."""
    return terms.document_frequency(book_counts(spark, data_dir))


def book_sparse_term_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the terms present in more than 40 percent of books."""
    return pruned_counts(spark, data_dir)


def book_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept terms counted at least 100 times in the second book by name."""
    docs = _nth_docs(spark, data_dir, 2)
    if len(docs) < 2:
        return pruned_counts(spark, data_dir).limit(0).select("term", "n")
    return terms.frequent_terms(pruned_counts(spark, data_dir), 100, [docs[1]])


def book_widespread_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in more than five books, and names in more than two name lists."""
    in_books = terms.widespread_terms(book_counts(spark, data_dir), 5)
    in_names = terms.widespread_terms(lexicon(spark, data_dir), 2)
    return in_books.select(F.lit("books").alias("source"), "term", "df").unionByName(
        in_names.select(F.lit("names").alias("source"), "term", "df")
    )


def name_lexicon_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity terms per name list with their counts."""
    return lexicon(spark, data_dir)


def book_terms_of_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept terms present in the first book by name."""
    docs = _nth_docs(spark, data_dir, 1)
    counts = pruned_counts(spark, data_dir)
    if not docs:
        return counts.limit(0).select("term")
    return terms.terms_of_document(counts, docs[0])


def book_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty terms of each book that are frequent in it and rare in the others."""
    return terms.distinctive_terms(cut_lineage(book_counts(spark, data_dir)), books(spark, data_dir).select("doc"), 20)


def book_scene_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of each book who are named in the same paragraph, with the number of such paragraphs."""
    texts = books(spark, data_dir).select("doc_id", "doc", "text")
    return terms.scene_pairs(texts, name_lists(spark, data_dir).select("doc_id", "text"), "doc_id").select(
        "doc", "src", "dst", "n_paragraphs"
    )


def book_matrix_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five books by name against the first five kept terms, zeros filled in."""
    counts = pruned_counts(spark, data_dir)
    first_terms = [r["term"] for r in counts.select("term").distinct().orderBy("term").limit(5).collect()]
    first_docs = books(spark, data_dir).select("doc").orderBy("doc").limit(5)
    if not first_terms:
        return counts.limit(0)
    return terms.matrix_slice(counts, first_docs, first_terms)


def book_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence weight of every pair of kept terms sharing a book."""
    return terms.cooccurrence(pruned_counts(spark, data_dir))


def entity_lexicon_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept book-term counts whose term is a lexicon name."""
    return entity_counts(spark, data_dir).select("doc", "term", "n")


def book_term_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation (r >= 0.9) of widespread names that survive pruning with other kept terms."""
    counts = pruned_counts(spark, data_dir)
    widespread = terms.widespread_terms(lexicon(spark, data_dir), 2).select("term")
    probes = widespread.join(counts.select("term").distinct(), "term", "left_semi")
    return terms.term_associations(counts, books(spark, data_dir).select("doc"), probes, 0.9)


def associated_entities(spark: SparkSession, data_dir: str, limit: float = 0.5) -> DataFrame:
    """Lexicon terms correlated at ``limit`` or more with the lead character."""
    counts = pruned_counts(spark, data_dir)
    assoc = terms.term_associations(
        counts, books(spark, data_dir).select("doc"), lead_character(spark, data_dir), limit
    )
    names = terms.lexicon_terms(lexicon(spark, data_dir))
    return assoc.join(names, "term", "left_semi").select("term", "r")


def book_associated_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities associated with the lead character at r >= 0.5."""
    return associated_entities(spark, data_dir, 0.5)


def book_document_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete graph over the lexicon names kept in the first book, weights n(a) * n(b)."""
    docs = _nth_docs(spark, data_dir, 1)
    counts = entity_counts(spark, data_dir)
    if not docs:
        return terms.cooccurrence(counts).limit(0)
    return terms.cooccurrence(counts.filter(F.col("doc") == docs[0]))


def _vertex_metrics(g: graph.Graph) -> DataFrame:
    d = graph.degree(g)
    c = graph.closeness(g)
    b = graph.betweenness(g)
    return (
        d.join(c, "id", "left")
        .join(b, "id", "left")
        .select(F.col("id").alias("term"), "degree", "closeness", "betweenness")
    )


def book_entity_network(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Characters associated with the lead, their graph, and degree, closeness, betweenness.

    The edge table and the vertex metrics are written as Parquet under
    ``out_dir`` (a fresh folder under the checkpoint folder by default).
    """
    out_dir = out_dir or scratch_path(spark, "entity_network")
    entities = associated_entities(spark, data_dir, 0.5).select("term")
    counts = pruned_counts(spark, data_dir).join(entities, "term", "left_semi")
    g = graph.build_graph(entities, terms.cooccurrence(counts))
    files.write_parquet(g.edges, f"{out_dir}/edges")
    edges = files.read_parquet(spark, f"{out_dir}/edges")
    g = graph.Graph(graph.cut_lineage(g.vertices), edges)
    files.write_parquet(_vertex_metrics(g), f"{out_dir}/vertices")
    return files.read_parquet(spark, f"{out_dir}/vertices")


def book_strongest_entity_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The twenty heaviest entity pairs, ranked, written as Parquet and read back."""
    out_dir = out_dir or scratch_path(spark, "strongest_pairs")
    g = entity_graph(spark, data_dir)
    order = [F.desc("weight"), F.asc("src"), F.asc("dst")]
    top = frames.first_rows(g.edges, order, n=20).select(
        F.col("rank").cast("int").alias("rank"), "src", "dst", "weight"
    )
    files.write_parquet(top, out_dir)
    return files.read_parquet(spark, out_dir)


def entity_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity graph as rows: one per vertex and one per edge."""
    g = entity_graph(spark, data_dir)
    v = g.vertices.select(
        F.lit("vertex").alias("kind"),
        F.col("id").alias("src"),
        F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("long").alias("weight"),
    )
    e = g.edges.select(F.lit("edge").alias("kind"), "src", "dst", "weight")
    return v.unionByName(e)


def entity_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours per entity."""
    return graph.degree(entity_graph(spark, data_dir)).select(F.col("id").alias("term"), "degree")


def entity_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse summed shortest-path length per entity, weights as lengths."""
    return graph.closeness(entity_graph(spark, data_dir)).select(F.col("id").alias("term"), "closeness")


def entity_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shortest-path traffic through each entity."""
    return graph.betweenness(entity_graph(spark, data_dir)).select(F.col("id").alias("term"), "betweenness")


def entity_vertex_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display size per entity from its degree."""
    return graph.vertex_prominence(entity_graph(spark, data_dir)).select(
        F.col("id").alias("term"), "degree", "prominence"
    )


def entity_edge_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display intensity per edge from its log weight."""
    return graph.edge_intensity(entity_graph(spark, data_dir))


def entity_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the partition of the entity graph into connected components."""
    g = graph.materialize(entity_graph(spark, data_dir))
    membership = graph.connected_components(g).withColumnRenamed("component", "community")
    return graph.modularity(g, membership)


# Expected-result SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return, used by the tests.

STOPWORD_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOPWORDS) + "]"

CLEANED_BOOKS_SQL = f"""
SELECT doc_id, doc,
  regexp_replace(regexp_replace(
    array_to_string(list_transform(
      string_split(lower(regexp_replace(regexp_replace(text, '\\s+', ' ', 'g'), '[[:punct:]]+', '', 'g')), ' '),
      lambda w: CASE WHEN list_contains({STOPWORD_LIST_SQL}, w) THEN '' ELSE w END), ' '),
    '[0-9]+', '', 'g'), '\\s+', ' ', 'g') AS clean_text
FROM books
"""

BOOK_TERM_COUNTS_SQL = f"""
SELECT doc, term, count(*) AS n
FROM (SELECT doc, unnest(string_split(clean_text, ' ')) AS term FROM ({CLEANED_BOOKS_SQL}))
WHERE length(term) >= 3 GROUP BY doc, term
"""

BOOK_DOCUMENT_FREQUENCY_SQL = f"SELECT term, count(*) AS df FROM ({BOOK_TERM_COUNTS_SQL}) GROUP BY term"

PRUNED_BOOK_COUNTS_SQL = f"""
WITH counts AS ({BOOK_TERM_COUNTS_SQL})
SELECT doc, term, n FROM counts
WHERE term IN (SELECT term FROM counts GROUP BY term
               HAVING count(*) > (SELECT count(*) FROM books) * 0.4)
"""

NAME_LEXICON_SQL = f"""
SELECT doc, term, count(*) AS n
FROM (SELECT doc, unnest(string_split(regexp_replace(lower(regexp_replace(text, '[[:punct:]]+', '', 'g')),
                                                     '\\s+', ' ', 'g'), ' ')) AS term
      FROM name_lists)
WHERE length(term) >= 3 AND NOT list_contains({STOPWORD_LIST_SQL}, term)
GROUP BY doc, term
"""

ENTITY_COUNTS_SQL = f"""
SELECT doc, term, n FROM ({PRUNED_BOOK_COUNTS_SQL})
WHERE term IN (SELECT term FROM ({NAME_LEXICON_SQL}))
"""

ENTITY_EDGES_SQL = f"""
WITH c AS ({ENTITY_COUNTS_SQL})
SELECT a.term AS src, b.term AS dst, sum(a.n * b.n)::BIGINT AS weight
FROM c a JOIN c b ON a.doc = b.doc AND a.term < b.term GROUP BY a.term, b.term
"""

BOOK_PAIR_WEIGHTS_SQL = f"""
WITH c AS ({PRUNED_BOOK_COUNTS_SQL})
SELECT a.term AS src, b.term AS dst, sum(a.n * b.n)::BIGINT AS weight
FROM c a JOIN c b ON a.doc = b.doc AND a.term < b.term GROUP BY a.term, b.term
"""

SECOND_BOOK_FREQUENT_TERMS_SQL = f"""
SELECT term, n FROM ({PRUNED_BOOK_COUNTS_SQL})
WHERE doc = (SELECT doc FROM books ORDER BY doc LIMIT 1 OFFSET 1) AND n >= 100
"""

WIDESPREAD_TERMS_SQL = f"""
SELECT 'books' AS source, term, count(*) AS df FROM ({BOOK_TERM_COUNTS_SQL}) GROUP BY term HAVING count(*) > 5
UNION ALL
SELECT 'names' AS source, term, count(*) AS df FROM ({NAME_LEXICON_SQL}) GROUP BY term HAVING count(*) > 2
"""

FIRST_BOOK_TERMS_SQL = f"""
SELECT DISTINCT term FROM ({PRUNED_BOOK_COUNTS_SQL})
WHERE doc = (SELECT doc FROM books ORDER BY doc LIMIT 1) AND n > 0
"""

MATRIX_CORNER_SQL = f"""
WITH p AS ({PRUNED_BOOK_COUNTS_SQL}),
     d AS (SELECT doc FROM books ORDER BY doc LIMIT 5),
     t AS (SELECT DISTINCT term FROM p ORDER BY term LIMIT 5)
SELECT d.doc, t.term, coalesce(p.n, 0)::BIGINT AS n
FROM d CROSS JOIN t LEFT JOIN p ON p.doc = d.doc AND p.term = t.term
"""

FIRST_BOOK_ENTITY_PAIRS_SQL = f"""
WITH c AS (SELECT * FROM ({ENTITY_COUNTS_SQL}) WHERE doc = (SELECT doc FROM books ORDER BY doc LIMIT 1))
SELECT a.term AS src, b.term AS dst, (a.n * b.n)::BIGINT AS weight
FROM c a JOIN c b ON a.term < b.term
"""

STRONGEST_ENTITY_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY weight DESC, src, dst))::INTEGER AS rank, src, dst, weight
  FROM ({ENTITY_EDGES_SQL}))
WHERE rank <= 20
"""

ENTITY_GRAPH_ROWS_SQL = f"""
SELECT 'vertex' AS kind, term AS src, NULL::VARCHAR AS dst, NULL::BIGINT AS weight
FROM (SELECT DISTINCT term FROM ({ENTITY_COUNTS_SQL}))
UNION ALL
SELECT 'edge' AS kind, src, dst, weight FROM ({ENTITY_EDGES_SQL})
"""

ENTITY_DEGREE_SQL = f"""
WITH v AS (SELECT DISTINCT term FROM ({ENTITY_COUNTS_SQL})),
     e AS ({ENTITY_EDGES_SQL}),
     ends AS (SELECT src AS term FROM e UNION ALL SELECT dst AS term FROM e)
SELECT v.term, count(ends.term) AS degree FROM v LEFT JOIN ends USING (term) GROUP BY v.term
"""

ENTITY_PROMINENCE_SQL = f"""
WITH d AS ({ENTITY_DEGREE_SQL})
SELECT term, degree,
       CASE WHEN (SELECT max(degree) FROM d) = 0 THEN 0.2
            ELSE 2.2 * degree / (SELECT max(degree) FROM d) + 0.2 END AS prominence
FROM d
"""

ENTITY_EDGE_INTENSITY_SQL = f"""
WITH e AS ({ENTITY_EDGES_SQL})
SELECT src, dst, weight, (ln(weight) + 0.4) / (SELECT max(ln(weight) + 0.4) FROM e) AS intensity FROM e
"""

_ASSOCIATION_SQL = """
WITH p AS ({pruned}),
     probes AS ({probes}),
     nd AS (SELECT count(*)::DOUBLE AS n FROM books),
     tot AS (SELECT term, sum(n)::DOUBLE AS sx, sum(n * n)::DOUBLE AS sxx FROM p GROUP BY term),
     pairs AS (SELECT a.term AS probe, b.term AS term, sum(a.n * b.n)::DOUBLE AS sxy
               FROM p a JOIN p b ON a.doc = b.doc
               WHERE a.term IN (SELECT term FROM probes) AND b.term NOT IN (SELECT term FROM probes)
               GROUP BY a.term, b.term),
     stats AS (SELECT c.probe, c.term, nd.n * c.sxy - tp.sx * tt.sx AS num,
                      nd.n * tp.sxx - tp.sx * tp.sx AS vx, nd.n * tt.sxx - tt.sx * tt.sx AS vy
               FROM pairs c, nd, tot tp, tot tt WHERE tp.term = c.probe AND tt.term = c.term)
SELECT probe, term, round(num / (sqrt(vx) * sqrt(vy)), 2) AS r FROM stats
WHERE vx > 0 AND vy > 0 AND num / (sqrt(vx) * sqrt(vy)) >= {limit}
"""

TERM_ASSOCIATIONS_SQL = _ASSOCIATION_SQL.format(
    pruned=PRUNED_BOOK_COUNTS_SQL,
    probes=f"""SELECT term FROM ({NAME_LEXICON_SQL}) GROUP BY term HAVING count(*) > 2
               INTERSECT SELECT term FROM ({PRUNED_BOOK_COUNTS_SQL})""",
    limit=0.9,
)

LEAD_CHARACTER_SQL = f"SELECT term FROM ({ENTITY_COUNTS_SQL}) GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1"

ASSOCIATED_ENTITIES_SQL = f"""
SELECT term, r FROM ({_ASSOCIATION_SQL.format(pruned=PRUNED_BOOK_COUNTS_SQL, probes=LEAD_CHARACTER_SQL, limit=0.5)})
WHERE term IN (SELECT term FROM ({NAME_LEXICON_SQL}))
"""


DISTINCTIVE_TERMS_SQL = f"""
WITH c AS ({BOOK_TERM_COUNTS_SQL}), f AS (SELECT term, count(*) AS df FROM c GROUP BY term),
s AS (SELECT doc, term, n, df, round(n * ln((SELECT count(*) FROM books) / df), 6) AS score
      FROM c JOIN f USING (term) WHERE df < (SELECT count(*) FROM books))
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY score DESC, term) AS rank, term, n, df, score
FROM s QUALIFY rank <= 20
"""


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of the entity graph by random-walk similarity, with the partition's modularity."""
    g = entity_graph(spark, data_dir)
    membership, q = graph.walk_communities(g, steps=4)
    return membership.select(
        F.col("id").alias("term"), "community", F.lit(q).cast("double").alias("modularity")
    )

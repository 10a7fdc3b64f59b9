"""Current records of a feed, and who meets whom in a book."""

import pytest

from orchard.operators import terms
from orchard.operators.current_records import current_table, follow_feed
from orchard.plans import books, flights
from tests.oracle import compare

JOBS = [
    (flights.flight_current_records, flights.CURRENT_FLIGHTS_SQL),
    (flights.flight_punctuality_report, flights.PUNCTUALITY_SQL),
    (books.book_distinctive_terms, books.DISTINCTIVE_TERMS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    compare(job(spark, data_dir), sql, data_dir)


def test_feed_goes_on_after_a_stop(spark, tmp_path):
    schema = "id long, at int, note string"
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    for rows in ([(1, 2, None), (2, 1, "a")], [(1, 1, "old"), (2, 3, "c"), (2, 2, "b")], [(1, 2, None), (3, 0, "late")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        follow_feed(spark.readStream.schema(schema).parquet(feed), table, "id", "at")
    assert sorted(map(tuple, current_table(spark, table, "id", "at").collect())) == [(1, 2, None), (2, 3, "c"), (3, 0, "late")]


def test_names_meet_in_paragraphs(spark):
    text = "Anna saw BOB, Anna Smith!\nBob slept.\n \t\nAnna and Cleo3.\n\n\nBob, Anna\n\nÉva met Eva and Smith"
    texts = spark.createDataFrame([(1, "a", text), (2, "b", "Anna Bob"), (3, "c", "")], "doc_id long, doc string, text string")
    lists = spark.createDataFrame([(1, "Anna Smith\nBob\nCleo\nAnna\nÉva"), (3, "Anna\nBob")], "doc_id long, text string")
    rows = terms.scene_pairs(texts, lists, "doc_id").select("doc", "src", "dst", "n_paragraphs").collect()
    assert sorted(map(tuple, rows)) == [("a", "anna", "bob", 2), ("a", "anna", "cleo", 1), ("a", "bob", "smith", 1), ("a", "smith", "éva", 1)]

"""Filter audit against plain Python, over files that bring smaller ids later.  All rows are made up for the tests."""

import re
from itertools import permutations

import pytest

from orchard.llm import filter_audit

SCHEMA = "doc_id long, lang string, text string, good string"
LABELS = "doc_id long, quality int, toxic int"
PROSE = " ".join(f"word{i}" for i in range(240))
ROWS = [
    (9, "en", PROSE, "clash"), (4, "de", PROSE, None), (7, "en", PROSE, None), (2, None, PROSE, None), (2, None, PROSE, None), (11, "en", PROSE, None),
    (5, "en", None, None), (3, "de", "", None), (6, "de", "one two", None), (8, "en", "ONE two two two", None), (1, "de", "one two", None),
    (10, "en", "same " * 300, None), (12, "de", "price $5 " * 9000, None), (13, "de", PROSE + " |", None), (None, "en", PROSE, None), (None, "en", "ÄÖ x", None),
]
MARKS = [(2, 1, 0), (4, 1, 1), (4, 0, 0), (6, 0, 1), (9, 1, 0), (13, None, 1), (8, None, None)]


def plain_audit(rows, marks):
    texts = {}
    for doc_id, _, text, _ in rows:
        texts.setdefault(text or "", []).append(doc_id if doc_id is not None else 1 << 70)
    docs = []
    for doc_id, lang, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": min(texts[text]) < (doc_id if doc_id is not None else 1 << 70),
        }
        good, toxic = (any(m[0] == doc_id and m[k] == 1 for m in marks) for k in (1, 2))
        docs.append((lang or "", {f for f, failed in fails.items() if failed}, good, toxic))
    out = {}
    for part in {d[0] for d in docs}:
        removals = dict.fromkeys("ABCDE", 0)
        own = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                gone = set(order[: step - 1])
                here = [d for d in own if f in d[1] and not d[1] & gone]
                removals[f] += len(here)
                out[part, "".join(order), step] = [
                    sum(not d[1] & (gone | {f}) for d in own), len(here), sum(f in d[1] and bool(d[1] & gone) for d in own),
                    sum(d[1] == {f} for d in own), sum(d[2] for d in here), sum(d[3] for d in here),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removals[order[step - 1]])
    return out


def audit(spark, path, marks, **options):
    counters = filter_audit.count_kinds(spark, str(path), spark.createDataFrame(marks, LABELS), **options)
    return {tuple(r)[:3]: list(r)[3:] for r in filter_audit.play_orders(counters).collect()}


@pytest.mark.parametrize("micro_batches", [1, 5])
def test_audit_equals_plain_python(spark, tmp_path, micro_batches):
    for row in ROWS:
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    assert audit(spark, tmp_path / "docs", MARKS, micro_batches=micro_batches) == plain_audit(ROWS, MARKS)


def test_single_batch_of_many_copies(spark, tmp_path):
    rows = [(i, "en", f"{PROSE} {i % 3}", None) for i in range(400, 0, -1)]
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "docs"))
    assert audit(spark, tmp_path / "docs", MARKS) == plain_audit(rows, MARKS)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert audit(spark, tmp_path / "docs", []) == {}

"""Corpus operators against plain Python on small tables with odd rows, all made up for the tests."""

import collections
import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from orchard.llm import (
    byte_bpe, chat, exact_dedup, language_model, licenses, mixing, near_dedup, quality, token_files, toxicity, words,
)

WORDS = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 997} été" for i in range(30000))
TEXTS = [
    None, "", " \n\t", "one", "one two", "Äpfel und Öl\nÄpfel und Öl\n\n", "a b c d e f g h " * 6, LONG,
    "The quick brown fox jumps over the lazy dog again and again today", "The  quick brown fox jumps over\nthe lazy dog again and again today",
    "x" * 5000, "tie", "tie",
]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, [None, "a", "b"][i % 3], len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_words_and_hashes():
    parts = list(words.text_slices(pa.array(TEXTS), limit=64))
    assert sum(map(len, parts)) == len(TEXTS)
    found, seen = [], {}
    for part in parts:
        w = words.find_words(part)
        raw = part.data.tobytes()
        spans = [raw[a:b] for a, b in zip(w.start, w.end)]
        found += [spans[a:b] for a, b in zip(w.first, w.first[1:])]
        for span, h in zip(spans, words.span_hashes(part.data, w.start, w.end)):
            assert seen.setdefault(span, h) == h
    assert found == [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in TEXTS]
    assert len(set(seen.values())) == len(seen)


def test_exact_copies(spark, docs, nothing):
    index = exact_dedup.new_index(spark)
    got = by_id(exact_dedup.deduplicate(docs, index))
    groups = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    for members in groups.values():
        for _, i in members:
            assert (got[i]["keep_id"], got[i]["group_size"]) == (min(members)[1], len(members))
    later = spark.createDataFrame([(100, "ti e"), (101, "fresh"), (101, "fresh")], "doc_id long, text string")
    again = exact_dedup.deduplicate(later, index).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["kept"]) for r in again) == [(100, 11, False), (101, 101, True), (101, 101, True)]
    assert exact_dedup.drop_copies(later, ["doc_id", "text"]).count() == 2
    assert exact_dedup.deduplicate(nothing, index).count() == 0


def test_covering_masks_miss_no_pair():
    for radius in (1, 2):
        masks = near_dedup.covering_masks(radius)
        positions = [(i, j) for i in range(64) for j in range(64)] if radius == 2 else [(i, i) for i in range(64)]
        assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i, j in positions)


@pytest.mark.parametrize("radius", [1, 2])
def test_near_links_join_what_brute_force_joins(spark, radius):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(0, 2**63, 30)]
    for _ in range(250):
        values.append(values[int(rng.integers(len(values)))] ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= radius:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    links = near_dedup.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius)
    got = {r["node"]: r["root"] for r in near_dedup.linked_groups(links).collect()}
    assert {v: got.get(v, v) for v in values} == {v: find(v) for v in values}


def test_fingerprints(docs, nothing):
    import xxhash

    got = by_id(near_dedup.near_duplicates(docs))
    for i, t in enumerate(TEXTS):
        w = [x.lower() for x in re.findall(WORDS, t or "")] if i != 5 else re.findall(WORDS, "Äpfel und Öl Äpfel und Öl")
        shingles = [" ".join(w[k : k + 3]) for k in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i]["fingerprint"] % (1 << 64) == want
    assert [got[i]["component_id"] for i in (0, 1, 2, 8, 9, 11, 12)] == [0, 0, 0, 8, 8, 11, 11]
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_quality_counts(spark, docs, nothing):
    trusted = spark.createDataFrame([(7,), (8,)], "doc_id long")
    got = by_id(quality.assess(docs, trusted))
    for i, t in enumerate(TEXTS):
        w, lines = re.findall(WORDS, t or ""), [x for x in (t or "").split("\n") if re.search(WORDS, x)]
        windows = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)}
        assert [got[i][c] for c in quality.COUNTS] == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered)]
        assert not got[i]["base_failed"] or not got[i]["kept"]
    assert quality.assess(nothing, trusted).count() == 0


def test_every_good_label_is_trusted(spark):
    labels = spark.range(240_000).selectExpr("id DIV 2 AS doc_id", "1 AS quality")
    assert quality.trusted_documents(labels).count() == 120_000


def test_junk_is_dropped(spark):
    clean = [(i, " ".join(f"plain{(i * k) % 83} words" for k in range(40))) for i in range(60)]
    junk = [(100 + i, " ".join(f"%%{(i * k) % 83}$$ |" for k in range(1, 41))) for i in range(6)]
    got = by_id(quality.assess(spark.createDataFrame(clean + junk, "doc_id long, text string"), spark.createDataFrame([(i,) for i in range(1, 30)], "doc_id long")))
    assert all(got[i]["kept"] for i, t in clean if not got[i]["base_failed"]) and not any(got[i]["kept"] for i, _ in junk)


def test_apportionment_equals_one_by_one(spark):
    rng = np.random.default_rng(5)
    for seats in (1, 7, 100, 1234):
        claims = [float(c) for c in rng.integers(1, 1000, 9)]
        rows = spark.createDataFrame([(i, c, seats, i) for i, c in enumerate(claims)], "k int, claim double, seats long, _tie long")
        got = {r["k"]: r["n"] for r in mixing.apportion(rows, "claim", "seats", [], "n").collect()}
        won = [0] * len(claims)
        for _ in range(seats):
            won[max(range(len(claims)), key=lambda i: claims[i] / (2 * won[i] + 1))] += 1
        assert [got[i] for i in range(len(claims))] == won


def test_mix(docs, nothing):
    got = by_id(mixing.mix_documents(docs))
    assert all(got[i]["size"] == len(re.findall(WORDS, t or "")) and got[i]["taken"] <= 3 * got[i]["size"] for i, t in enumerate(TEXTS))
    for source in (None, "a", "b"):
        rows = [r for r in got.values() if r["source"] == source]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 2 * mixing.BLOCK_TOKENS
    drawn = mixing.draw_mix(docs, COLUMNS).collect()
    assert sum(len(re.findall(WORDS, r["text"])) for r in drawn) == sum(r["taken"] for r in got.values())
    assert all(r["text"] in TEXTS[r["doc_id"]] for r in drawn)
    assert mixing.mix_documents(nothing).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(1 << 17, 1 << 11), (300, 40)])
def test_encoding_round_trip(docs, nothing, chunk, overlap):
    path = byte_bpe.default_ranks()
    own = byte_bpe.tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = by_id(byte_bpe.decode(byte_bpe.encode(docs, path, chunk_chars=chunk, overlap_chars=overlap), path))
    for i, t in enumerate(TEXTS):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == own.encode_ordinary(t or "") and got[i]["decoded"] == (t or "").encode()
    assert byte_bpe.encode(nothing, path).count() == 0


@pytest.mark.parametrize("chunk", [37, 64, 101])
def test_encoding_in_pieces_keeps_blank_lines(spark, chunk):
    path = byte_bpe.default_ranks()
    own = byte_bpe.encoder_of(spark.sparkContext.broadcast(byte_bpe.read_ranks(path)))()
    # The shifts put every place of a paragraph break at the beginning of a chunk.
    texts = ["x" * shift + "One line.\n\nTwo\n\n\nthree \t\tfour\n \nfive" * 9 for shift in range(chunk)]
    got = by_id(byte_bpe.encode(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), path, chunk_chars=chunk, overlap_chars=30))
    assert [np.frombuffer(got[i]["ids"], "<u4").tolist() for i in range(chunk)] == [own.encode_ordinary(t) for t in texts]


def test_token_files(spark, tmp_path):
    (tmp_path / "a").write_bytes(np.array([5, 6, 9, 9, 7, 9, 8], "<u4").tobytes())
    (tmp_path / "b").write_bytes(np.array([9] + [1] * 50 + [9], "<u4").tobytes())
    (tmp_path / "c").write_bytes(b"")
    for block in (1, 3, 1000):
        rows = token_files.count_document_tokens(spark, str(tmp_path), 9, block_tokens=block).collect()
        assert sorted((r["path"][-1], r["document"], r["first_token"], r["n_tokens"]) for r in rows) == [
            ("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("a", 3, 6, 1), ("b", 0, 0, 0), ("b", 1, 1, 50)]


def test_language_model(spark, docs, nothing):
    train = docs.filter("doc_id % 2 = 0")
    got = by_id(language_model.score_documents(docs, train))
    lower = lambda t: re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = collections.Counter(w for i, t in enumerate(TEXTS) if i % 2 == 0 for w in lower(t))
    total = sum(counts.values()) + len(counts) + 1
    for i, t in enumerate(TEXTS):
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(lower(t)), sum(w in counts for w in lower(t)))
        assert math.isclose(got[i]["base_score"], sum(math.log10((counts[w] + 1) / total) for w in lower(t)), rel_tol=1e-9)
        assert got[i]["score"] < 0
    assert language_model.score_documents(nothing, nothing).count() == 0


def test_language_model_in_rounds(spark, docs, nothing, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TEXT_BYTES", 1 << 16)
    whole = by_id(language_model.score_documents(docs, docs))
    turns = []
    monkeypatch.setattr(language_model, "add_pair_scores", lambda rows, scorer, add=language_model.add_pair_scores: turns.append(scorer.turn) or add(rows, scorer))
    cut = by_id(language_model.score_documents(docs, docs, max_filter_bytes=8000))
    assert turns
    assert {i: r["score"] for i, r in cut.items()} == pytest.approx({i: r["score"] for i, r in whole.items()}, rel=1e-9)
    with pytest.raises(ValueError):
        language_model.score_documents(docs, docs, max_filter_bytes=100)
    assert by_id(language_model.score_documents(docs, nothing))[3]["n_known"] == 0


def test_language_model_spreads_texts_over_segments(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TEXT_BYTES", 64)
    docs = spark.range(64).selectExpr("id AS doc_id", "concat('some words and number ', id) AS text").repartition(16)
    grouped, frame = [], type(docs)
    monkeypatch.setattr(frame, "groupBy", lambda self, *by, group=frame.groupBy: grouped.append(self) or group(self, *by))
    assert language_model.score_documents(docs, docs).count() == 64
    asked = next(df for df in grouped if "asked" in df.columns)
    held = [r["n"] for r in asked.selectExpr("segment", "size(texts) AS n").groupBy("segment").sum("n").toDF("segment", "n").collect()]
    assert sum(held) == 64 and max(held) <= 24


def test_count_filter_reads_counts_back():
    grams = words.mix(np.arange(20000, dtype=np.uint64))
    counts = np.arange(20000) % 50 + 1
    held = language_model.CountFilter([language_model.fill_segment(grams, counts).tobytes()])
    ratio = held.counts(grams) / counts
    assert ratio.min() > 0.8 and np.mean(ratio < 1.25) > 0.85
    assert np.mean(held.counts(words.mix(np.arange(20000, 40000, dtype=np.uint64))) > 0) < 0.02


def test_toxic_words_are_learned(spark, nothing):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice([f"w{k}" for k in range(300)], 40)) + (" vile!" if i % 8 == 0 else "") for i in range(800)]
    docs = spark.createDataFrame([*enumerate(texts), (800, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    model = toxicity.fit(docs.filter("doc_id < 400"), labels)
    got = by_id(toxicity.score(docs, model))
    assert all((got[i]["score"] >= 0.7) == (i % 8 == 0) for i in range(400, 800)) and got[800]["score"] < 0.5
    assert toxicity.score(nothing, toxicity.fit(nothing, labels)).count() == 0


def test_conversations_read_back(spark):
    rows = [
        (1, 0, "user", r"a[\/INST]b<\\s>"), (1, 1, None, "[TEXT]"), (1, 2, "x[TEXT]y", "</s>"), (1, 2, "x[TEXT]y", "</s>"),
        (1, None, "assistant", "</s>[INST] ok"), (2, None, "assistant", None), (3, 1, "", "["), (3, 2, "assistant", "fine\n"),
    ]
    table = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = {r["conv_id"]: r for r in table.select("*", chat.parse(table.formatted).alias("turns")).collect()}
    for conv in (1, 2, 3):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        assert [(t["role"], t["text"]) for t in read[conv]["turns"]] == [(r[2] or "", r[3] or "") for r in own]
        assert "".join(s["text"] for s in read[conv]["segments"]) == read[conv]["formatted"]
    assert [read[c]["escaped"] for c in (1, 2, 3)] == [True, False, False]


def test_licenses(spark, nothing):
    filler = "nothing to see here " * 50
    texts = ["Released UNDER the\nMIT-License!", filler + "under the mit license " + filler + "cc by nc", None,
             filler + "licensed under the GNU General Public\nLicense (version 3)", "under the license of mit", "K is not k"]
    got = by_id(licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    places = lambda i: [(p["label"], p["word"]) for p in got[i]["places"]]
    assert places(0) == [("mit", 1)] and places(1) == [("mit", 200), ("cc-by-nc", 404)] and places(2) == places(4) == []
    assert {b["label"] for b in got[0]["blocks"]} == {"mit"} and {b["label"] for b in got[3]["blocks"]} == {"gpl-3"}
    assert not got[4]["blocks"] and licenses.scan(nothing).count() == 0


def test_long_license_templates_are_found(spark):
    long, middle = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("long", 150), ("middle", 50)))
    texts = [" ".join(["other"] * shift + [text]) for text in (long, middle) for shift in (0, 20, 47, 140)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = by_id(licenses.scan(docs, templates=[("long", long), ("middle", middle), ("short", "brief notice")], threshold=1.0))
    assert [{b["label"] for b in got[i]["blocks"]} for i in range(8)] == [{"long"}] * 4 + [{"middle"}] * 4

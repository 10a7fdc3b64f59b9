"""Language prediction: held-out accuracy and odd rows.  Words and texts are made up for the tests."""

import itertools

import numpy as np
import pytest

from orchard.llm import languages

SCHEMA = "doc_id long, text string, lang string, score double"
SYLLABLES = {"aa": "ka ki ku ko", "bb": "pla ple pli plo", "cc": "ström sträm strim", "dd": "на не ни но", "ee": "tha the thi tho", "ff": "gwa gwe gwi gwo"}


def text_in(lang, rng, words):
    own = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(own, rng.integers(1, 4))) for _ in range(words))


def sample(known, seed, n=40):
    rng = np.random.default_rng(seed)
    return [(i, text_in(lang, rng, int(rng.integers(3, 60))), lang, 0.5) for i, lang in enumerate(list(known) * n)]


@pytest.mark.parametrize("known", [["aa", "bb"], ["aa", "bb", "cc", "dd"], list(SYLLABLES)])
def test_held_out_accuracy(spark, known):
    model = languages.fit(spark.createDataFrame(sample(known, 1), SCHEMA))
    fresh = sample(known, 2)
    got = {r["doc_id"]: r["lang_pred"] for r in languages.predict(spark.createDataFrame(fresh, SCHEMA), model).collect()}
    assert np.mean([got[i] == lang for i, _, lang, _ in fresh]) > 0.97


def test_single_wrong_signs_are_outvoted():
    for n in (4, 5, 9):
        codes = languages.codewords(n)
        model = languages.LanguageModel(list("abcdefghi")[:n], codes, np.zeros((0, 1)), np.full(codes.shape, 1 / codes.shape[1]))
        assert (np.abs(codes.sum(0)) < n).all()
        for bit in range(codes.shape[1]):
            margins = codes.astype(float)
            margins[:, bit] *= -1
            assert (languages.decode(margins, model)[0] == np.arange(n)).all()
        least = min((a != b).sum() for a, b in itertools.combinations(codes, 2))
        assert least >= 3


def test_weights_equal_log_ratios_of_mean_shares():
    counts = np.array([[5000.0, 0, 5000], [0, 20000, 0], [300, 300, 300]])
    codes = languages.codewords(3)
    got = languages.classifier_weights(counts, codes)
    usual = [sum(row[k] / sum(row) for row in counts) / 3 for k in range(3)]
    share = [[(row[k] + 1000 * usual[k]) / (sum(row) + 1000) for k in range(3)] for row in counts]
    for bit in range(codes.shape[1]):
        groups = [[s for s, c in zip(share, codes[:, bit]) if c == sign] for sign in (1, -1)]
        for k in range(3):
            mean = [sum(s[k] for s in g) / len(g) for g in groups]
            assert got[bit, k] == pytest.approx(np.log(mean[0] / mean[1]), abs=1e-5)
        assert got[bit, -1] == 0


def test_odd_rows(spark):
    rows = sample(["aa", "bb"], 3)
    train = rows + [(900, None, "aa", None), (901, "", "bb", None), (902, "ka ki", None, None), (902, "ka ki", None, None)]
    odd = [(1, None, None, None), (2, "", None, None), (3, "12 $ --", None, None), (4, "KA KI KO", None, None), (None, "ple pla", None, None), (5, "ka ki ku " * 50_000, None, None), (5, "漢", None, None)]
    docs = spark.createDataFrame(odd, SCHEMA)
    got = languages.predict(docs, languages.fit(spark.createDataFrame(train, SCHEMA))).collect()
    assert [r["lang_pred"] for r in got][:6] == ["und", "und", "und", "aa", "bb", "aa"]
    assert got[6]["ambiguous"] and all(0 <= r["score"] <= 1 for r in got)
    one = languages.fit(spark.createDataFrame([(1, "ka", "aa", None)], SCHEMA))
    assert [r["lang_pred"] for r in languages.predict(docs, one).collect()] == ["und"] * 3 + ["aa"] * 4
    none = languages.fit(spark.createDataFrame([], SCHEMA))
    assert {r["lang_pred"] for r in languages.predict(docs, none).collect()} == {"und"}
    assert languages.predict(spark.createDataFrame([], SCHEMA), one).count() == 0


def test_documents(spark, small_dir):
    rows = languages.document_language(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").collect()
    unseen = [r for r in rows if r["held_out"] and r["lang"]]
    assert unseen and np.mean([r["lang_pred"] == r["lang"] for r in unseen]) > 0.9

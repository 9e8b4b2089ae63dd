"""Classifier, language model and language identification on small invented texts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from featurelab.llm import language, language_model, quality


def _texts(rng, syllables, n, words=40):
    return [" ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(words)) for _ in range(n)]


def test_quality_separates_held_out_texts_and_scores_odd_ones(spark, documents):
    rng = np.random.default_rng(3)
    good = _texts(rng, ["ba", "no", "ti", "re"], 120)
    bad = [" ".join(w + "###" for w in t.split()) for t in _texts(rng, ["ba", "no", "ti", "re"], 120)]
    rows = spark.createDataFrame([(t, 1) for t in good[:80]] + [(t, 0) for t in bad[:80]] + [(None, 1), ("", 0), ("x", None)], "text string, quality int")
    model = quality.fit_quality(rows)
    held = model.scores(pa.array([t.encode() for t in good[80:] + bad[80:]]))
    assert ((held >= 0.5) == ([True] * 40 + [False] * 40)).mean() > 0.95
    odd = documents((1, None), (2, ""), (3, "a" * 400_000)).select(quality.quality_score(model, F.col("text"))).collect()
    assert all(0 <= r[0] <= 1 for r in odd) and odd[0] == odd[1]


def test_quality_without_both_classes_gives_the_share(spark):
    model = quality.fit_quality(spark.createDataFrame([("a b", 1)], "text string, quality int"))
    assert model.scores(pa.array([b"a", b""])).tolist() == [2 / 3, 2 / 3]
    empty = quality.fit_quality(spark.createDataFrame([], "text string, quality int"))
    assert empty.scores(pa.array([b"a"])).tolist() == [0.5]


def test_hinge_fit_reaches_the_optimum_of_a_small_problem():
    slots, offsets, y = np.array([0, 1]), np.array([0, 1, 2]), np.array([1.0, -1.0])
    assert np.allclose(quality.hinge_fit(slots, offsets, np.ones(2), y, np.full(2, 10.0)), [1, -1])
    assert np.allclose(quality.hinge_fit(slots, offsets, np.ones(2), y, np.full(2, 0.25)), [0.25, -0.25])


def test_language_of_held_out_and_odd_texts(spark, documents):
    rng = np.random.default_rng(4)
    a, b = _texts(rng, ["tha", "wer", "ing"], 60), _texts(rng, ["éle", "oux", "çon"], 60)
    filters = language.learn_languages(documents(*[(i, t, "aa", "s") for i, t in enumerate(a[:40])], *[(i, t, "bb", "s") for i, t in enumerate(b[:40])], (1, None), (2, "zz", None, None)))
    docs = documents(*[(i, t) for i, t in enumerate(a[40:] + b[40:])], (90, None), (91, ""), (92, "12 !? 34"), (93, "中文"))
    found = [r[1]["lang_pred"] for r in docs.select("doc_id", language.detect_language(filters, F.col("text"))).orderBy("doc_id").collect()]
    assert found == ["aa"] * 20 + ["bb"] * 20 + ["und"] * 3 + [filters.languages[filters.usual]]
    none = language.learn_languages(documents().limit(0))
    assert documents((1, "word")).select(language.detect_language(none, F.col("text"))).first()[0]["lang_pred"] == "und"


def test_known_and_unseen_words_are_scored(spark, documents):
    """Texts of one word each: frequent words score above rare ones, and those above unseen ones."""
    train = [(i, w) for i, w in enumerate(["a", "a", "b", "c", "c", "c"])]
    held = [(100 + i, w) for i, w in enumerate(["a", "b", "c", "", "never"])]
    scored = language_model.score_texts(documents(*train, *held), F.col("doc_id") < 100)
    rows = {r["doc_id"]: r for r in scored.collect()}
    end = {w: rows[100 + i]["score"] for i, w in enumerate(["a", "b", "c", "", "never"])}
    assert len(rows) == 11 and rows[103]["n_tokens"] == 1 and rows[104]["n_known"] == 1 and rows[100]["train_tokens"] == 12
    assert math.isclose(rows[100]["base_score"], math.log10(3 / 17) + math.log10(7 / 17), rel_tol=1e-9)
    assert end["c"] > end["b"] > end["never"] and all(v < 0 for v in end.values())


def test_table_draws_stay_between_one_and_the_customers():
    customers = np.array([1, 2, 5, 64, 65, 100_000])
    few = language_model.draw_tables(customers, np.full(6, 1e-9), np.full(6, 0.5))
    many = language_model.draw_tables(customers, np.full(6, 1e9), np.full(6, 0.5))
    assert (few >= 1).all() and (few[:4] == 1).all() and (many <= customers + 1e-6).all() and many[3] == 64


def test_language_model_without_rows_or_training_texts(documents):
    assert language_model.score_texts(documents().limit(0), F.lit(True)).count() == 0
    row = language_model.score_texts(documents((None, None), (None, None)), F.lit(False)).collect()
    assert [(r["doc_id"], r["n_tokens"], r["n_known"]) for r in row] == [(None, 1, 0)] * 2

"""Toxicity scores on texts made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest

from roadlens.llm import toxicity
from roadlens.llm import words as W

WORDS = [f"{a}{b}" for a in ("lamp", "river", "stone", "cloud", "paper", "green", "table") for b in ("", "s", "ing", "ed", "ly", "er")]
ABUSE = ["blorgface", "snivler", "dunderwit"]


def made_text(rng, toxic):
    words = rng.choice(WORDS, int(rng.integers(20, 80))).tolist()
    for _ in range(3 if toxic else 0):
        words.insert(int(rng.integers(0, len(words))), f"you {rng.choice(ABUSE)}")
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(3)
    rows = [(i, made_text(rng, i % 4 == 0), int(i % 4 == 0), "kept", 9.0) for i in range(600)]
    odd = [(1000, None, None, "kept", 9.0), (1001, "", 0, "kept", 9.0), (1002, " ", 7, "kept", 9.0), (1003, "You bl0rgf@ce! You SN1VLER!!! stone", None, "kept", 9.0)]
    long = [(1004, "river stone " * 200_000 + "you dunderwit", 0, "kept", 9.0), (0, rows[0][1], 1, "kept", 9.0)]
    docs = spark.createDataFrame(rows + odd + long, "doc_id long, text string, label int, fold string, score double")
    model = toxicity.train_toxicity(docs, docs.where("doc_id < 400 or doc_id > 1000").select("doc_id", "label"))
    scored = toxicity.score_toxicity(docs, model, "score")
    assert scored.columns == docs.columns
    got = scored.collect()
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 and r["fold"] == "kept" for r in got)
    held = [r for r in got if 400 <= r["doc_id"] < 600]
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in held]) > 0.97
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[1003] > 0.5 > max(score[i] for i in (1000, 1001, 1002, 1004))
    assert score[1000] == score[1001] == score[1002]


def test_without_labels_every_text_scores_the_same(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, docs.selectExpr("doc_id", "cast(null as int) as label"))
    assert [r["toxicity_score"] for r in toxicity.score_toxicity(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0


def test_isotonic_curve_is_the_best_rising_one():
    odds, chances = toxicity.isotonic(np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 1, 1, 1]))
    assert odds.tolist() == pytest.approx([1, 2.5, 14 / 3])
    assert chances.tolist() == pytest.approx([0.05 / 1.1, 1.05 / 2.1, 3.05 / 3.1])


def test_trees_learn_what_no_single_cut_tells():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(2000, 3))
    labels = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(int)
    trees = toxicity.grow_trees(x[:1500], labels[:1500])
    assert np.mean((toxicity.tree_sums(x[1500:], *trees) > 0) == labels[1500:]) > 0.95


def test_features_of_long_texts_add_up_over_their_pieces(monkeypatch):
    text = "You SHOUT at the cl0ud, you do. " * 500
    data, bounds = W.text_bytes(pa.array([text, "", "Stone."]))
    lexicon, which = np.zeros((1, toxicity.BUCKETS), np.uint8), np.zeros(3, int)
    whole = toxicity.features(data, bounds, lexicon, which)
    monkeypatch.setattr(W, "SLICE_BYTES", 1000)
    assert toxicity.features(data, bounds, lexicon, which).tolist() == whole.tolist()
    assert len(toxicity._pieces(data, bounds)[1]) > 10

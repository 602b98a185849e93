"""Held-out accuracy on texts made up for the tests."""

import random
import zlib

import numpy as np

from salesmart.llm import quality, toxicity
from tests.llm.docs import table

RUDE = ["nitwit", "oaf", "scoundrel", "buffoon"]


def text(rng, rude=False):
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(60)] + ["the", "and", "of"] * 10
    words += rng.choices(RUDE, k=3) if rude else []
    rng.shuffle(words)
    return " ".join(words)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    toxic = [int(rng.random() < 0.3) for _ in range(600)]
    docs = table(spark, [text(rng, t) for t in toxic] + [None, ""])
    # Held-out labels are inverted: learning from them would show.
    held = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    labels = spark.createDataFrame([(i, 1 - t if held(i) else t) for i, t in enumerate(toxic)] + [(600, None)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(rows) == 602
    assert all(r["held_out"] == held(i) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for i, r in rows.items())
    right = [rows[i]["predicted"] == t for i, t in enumerate(toxic) if held(i)]
    assert sum(right) / len(right) > 0.95
    assert rows[600]["score"] == rows[601]["score"] < 0.3


def test_toxicity_keeps_the_odds_of_all_labels_when_it_samples(spark):
    rng = random.Random(7)
    docs = table(spark, [text(rng) for _ in range(900)])
    # Labels that the texts say nothing about: only how common they are is known.
    labels = spark.createDataFrame([(i, int(i % 15 == 0)) for i in range(900)], "doc_id long, toxic int")
    scores = [r["score"] for r in toxicity.toxicity_scores(docs, labels, sample=40).collect()]
    assert sum(scores) / len(scores) < 0.2


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["predicted"] for r in toxicity.toxicity_scores(table(spark, ["a b", None]), none).collect()] == [0, 0]
    assert toxicity.toxicity_scores(table(spark, []), none).count() == 0


def test_ordinal_model_recovers_ordered_grades():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 6)).astype(np.float32)
    latent = x @ np.array([2, -1, 0.5, 0, 0, 1]) + rng.logistic(size=3000) * 0.3
    y = np.digitize(latent, [-1.5, 0.2, 2.0]).astype(float)
    model = quality.fit(x[:2000], y[:2000])
    assert (np.diff(model.thresholds) > 0).all()
    above = model.above(x[2000:])
    assert (np.diff(above, axis=1) <= 0).all()
    assert np.abs(model.expected(x[2000:]) - y[2000:]).mean() < 0.35
    assert ((above[:, 1] >= 0.5) == (y[2000:] >= 2)).mean() > 0.93


def test_quality_keeps_good_documents(spark):
    rng = random.Random(6)
    good = [rng.random() < 0.6 for _ in range(400)]
    texts = [text(rng) if g else text(rng).replace(" ", "%% ") for g in good] + [None, "", "short one"]
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 2] + [(0, None)], "doc_id long, quality int")
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in quality.quality_grades(docs, labels).collect()}
    assert len(rows) == 403
    right = [rows[i]["kept"] == g for i, g in enumerate(good) if not i % 2]
    assert sum(right) / len(right) > 0.97
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["kept"]}


def test_quality_without_grades(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(table(spark, ["a", None]), none).count() == 2
    assert [r["kept"] for r in quality.quality_grades(table(spark, ["a"]), none).collect()] == [True]

import random

import pytest

from salesmart.llm import mixing
from tests.llm.docs import table


def plain_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Targets by sharing again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(repeats * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: repeats * sizes[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if s not in full and target[s] > repeats * sizes[s]}
        if not above:
            return target
        full |= above


def corpus(seed, n=300):
    rng = random.Random(seed)
    names = ["b", "a", "é", None, "z", "hot", "tiny"]
    sources = [rng.choice(names[:5] + ["hot"] * 4) for _ in range(n)] + ["tiny"]
    texts = [" ".join(["w"] * rng.choice([0, 1, 5, 60, 900])) for _ in range(n)] + ["a\tb\nc"]
    return texts, sources


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_its_targets(spark, seed):
    texts, sources = corpus(seed)
    rows = mixing.mix_plan(table(spark, texts, sources)).collect()
    sizes, taken = {}, {}
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r["size"] == len(texts[r["doc_id"]].split())
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    want = plain_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(1, 0.001 * want[s])


def test_every_stretch_of_the_schedule_is_mixed(spark):
    rows = [("a", 0, 5000), ("b", 1, 2000), ("c", 2, 1000), (None, 3, 2)]
    slots = mixing.slot_schedule(spark.createDataFrame(rows, "source string, place int, slots long"), 8002).collect()
    assert sorted(r["slot"] for r in slots) == list(range(8002))
    by_source = {}
    for r in sorted(slots, key=lambda r: r["slot"]):
        by_source.setdefault(r["source"], []).append(r)
    for source, _, n in rows:
        assert [r["rank"] for r in by_source[source]] == list(range(n))
    for start in range(0, 8000, 80):
        in_a = sum(start <= r["slot"] < start + 80 for r in by_source["a"])
        assert abs(in_a - 50) <= 3


def test_mixed_documents(spark):
    texts, sources = corpus(3)
    docs = table(spark, texts, sources)
    plan = {r["doc_id"]: r for r in mixing.mix_plan(docs).collect()}
    got = {}
    for r in mixing.mixed_documents(docs).collect():
        assert texts[r["doc_id"]].startswith(r["text"])
        got.setdefault(r["doc_id"], []).append(len(r["text"].split()))
    for i, r in plan.items():
        assert sum(got.get(i, [])) == r["taken"]
        assert r["size"] or got[i] == [0]


def test_odd_tables(spark):
    assert mixing.mix_plan(table(spark, [])).count() == 0
    assert [tuple(r)[:5] for r in mixing.mix_plan(table(spark, [None, ""], [None, "a"])).orderBy("doc_id").collect()] == [(0, 0, 0, 0.0, 0), (1, 0, 0, 0.0, 0)]
    twice = mixing.mix_plan(table(spark, ["a b", "a b", "", ""], ids=[1, 1, 2, 2])).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in twice) == [(1, 2), (1, 2), (2, 0), (2, 0)]


def test_clashing_names(spark):
    docs = table(spark, ["a b c"] * 4, ["a", "a", "b", "b"]).selectExpr("*", "7 AS _id", "'x' AS _cut", "1 AS _row")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0

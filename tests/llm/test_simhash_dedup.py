import random

import numpy as np
import xxhash

from salesmart.llm import simhash_dedup as sd
from salesmart.llm.components import connected_components
from tests.llm.docs import table


def plain_simhash(text, k=3):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_simhash_equals_the_definition():
    rng = random.Random(1)
    texts = ["", " \n", "One", "one TWO", "a b c", "Été x Y z q", "A\x0bb\x0cC d"]
    texts += [" ".join(rng.choices("the of And ÉTÉ x7 -- zz".split(), k=n)) for n in (5, 300, 70000)]
    for t in texts:
        assert sd.simhash(t) % 2**64 == plain_simhash(t)


def test_components_equal_brute_force(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)] + [0]
    prints = set(base)
    for b in base[:12]:
        for _ in range(25):  # chains of near prints, some just out of reach
            for _ in range(rng.randint(1, 4)):
                b ^= 1 << rng.randrange(64)
            prints.add(b)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    got = {r["node"]: r["root"] for r in connected_components(sd.near_links(df)).collect()}
    want = plain_components(signed, lambda a, b: bin((a ^ b) % 2**64).count("1") <= 3)
    assert {p: got.get(p, p) for p in signed} == want


def test_groups_over_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        df = spark.createDataFrame([(1 << i,) for i in range(40)] + [(0,)], "fp long")
        assert connected_components(sd.near_links(df)).agg({"root": "max"}).first()[0] == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_documents(spark):
    long_text = " ".join(f"w{i % 977}x{i % 31}" for i in range(3000))
    texts = [None, "", "  \n ", "Hello there", "hello  THERE", long_text, long_text + " end", "other words entirely here"]
    rows = sd.near_duplicates(table(spark, texts, ids=range(10, 18))).collect()
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows}
    assert len(rows) == 8
    assert [got[i][1] for i in range(10, 18)] == [10, 10, 10, 13, 13, 15, 15, 17]
    assert all(got[10 + i][0] == format(plain_simhash(t), "016x") for i, t in enumerate(texts))


def test_empty_table(spark):
    assert sd.near_duplicates(table(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (7, 6)], "a long, b long")
    got = connected_components(edges).collect()
    assert sorted(r["node"] for r in got) == list(range(61))
    assert {r["root"] for r in got} == {0}

"""Addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from salesmart.llm import personal_data as pd_
from tests.llm.docs import table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in PLAIN.items()}


def test_base_spans_equal_the_definition(spark):
    rng = random.Random(4)
    bits = ["a.b@c.de", "@", "x@y", "x@y.z+q@r.st", ".", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (716) 555-8176", "+49", " ", " ", "é", "🙂", "12", "-", "+", "0255.0.0.01", "(", "word", "\n", "a@b.c@d.e", "%"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(600)]
    texts += [None, "", "1" * 30000, "a" * 30000, "1 " * 20000, "a@b.c " * 2000]
    rows = {r["doc_id"]: r for r in pd_.find_personal_data(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want, got = plain_spans(text), rows[i]
        assert [got[f"n_{k}"] for k in PLAIN] == [len(want[k]) for k in PLAIN], text
        listed = [f"{k}:{a}:{b}" for k in PLAIN for a, b in want[k]]
        assert got["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        spans = [s for s in got["spans"].split(",") if s]
        assert set(listed) <= set(spans) and len(spans) == len(listed) + got["n_added"]


def test_unusual_spellings_are_learned_from_context(spark):
    texts = [f"Please call my phone +1 (212) 555-01{i:02d} or mail to u{i}@example.com today" for i in range(60)]
    texts += ["Please call my phone (212) 555-0199 today", "mail to jane at example dot com please", "plain words at home"]
    rows = {r["doc_id"]: r["spans"] for r in pd_.find_personal_data(table(spark, texts)).collect()}
    assert rows[60] == "phone:21:35"
    assert rows[61] == "email:8:31"
    assert rows[62] == ""


def test_empty_table(spark):
    assert pd_.find_personal_data(table(spark, [])).count() == 0


def test_spans_apart_from_others_equal_brute_force(spark):
    rng = random.Random(9)
    span = lambda: (lambda at: (at, at + rng.randint(1, 12)))(rng.randrange(40000))
    rows = [([span() for _ in range(m)], [span() for _ in range(n)]) for m, n in ((700, 900), (5, 0), (0, 5), (300, 256), (1, 257))]
    kind = "array<struct<start:int,end:int>>"
    got = spark.createDataFrame(rows, f"a {kind}, b {kind}").select("a", "b", pd_.apart_from(F.col("a"), F.col("b")).alias("free")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.free == [s for s in r.a if not any(o.start < s.end and s.start < o.end for o in r.b)]

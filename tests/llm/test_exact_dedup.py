import hashlib
from collections.abc import Iterator

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import exact_dedup as ed
from tests.llm.docs import table


@settings(max_examples=50, deadline=None)
@given(st.binary(max_size=9000), st.binary(max_size=9000))
def test_fingerprints_compose(a, b):
    def direct(data):
        total = []
        for base, prime in zip(ed.BASES, ed.PRIMES):
            h = 0
            for byte in reversed(data):
                h = (h * base + byte) % prime
            total.append(h)
        return tuple(total)

    joined = direct(a + b)
    assert ed.combine(direct(a), len(a), direct(b)) == joined
    assert ed.text_fingerprint(a + b) == joined[0] << 31 | joined[1]


def expected(texts, ids):
    out = []
    for i, t in zip(ids, texts):
        same = [j for j, u in zip(ids, texts) if (u or "") == (t or "")]
        out.append((i, max(same), len(same), i == max(same), hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out)


def test_groups_equal_brute_force(spark):
    long_text = "æble " * 40000
    texts = ["one", "One", "one ", "one", None, "", "\x00", "\x00\x00", long_text, long_text, long_text[:-1] + "!", "é", "é"] + ["copy"] * 30
    ids = list(range(100, 100 + len(texts)))
    got = ed.exact_duplicates(table(spark, texts, ids=ids)).collect()
    assert sorted(map(tuple, got)) == expected(texts, ids)


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(ed, "fingerprints", _same_print)
    texts = ["aaa", "bbb", "aaa", "cc", "dd", "dd"]
    got = ed.exact_duplicates(table(spark, texts)).collect()
    assert sorted(map(tuple, got)) == expected(texts, range(6))


def test_empty_table(spark):
    assert ed.exact_duplicates(table(spark, [])).count() == 0


def _same_print(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.str.len() * 0


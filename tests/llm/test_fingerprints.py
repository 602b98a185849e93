import hashlib
import random

import pytest

from salesmart.llm import fingerprints as fp
from tests.llm.docs import table


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_close_to_jaccard():
    rng = random.Random(1)
    for length in (30, 300, 3000):
        words = [str(rng.random()) for _ in range(length)]
        for share in (0, 0.3, 0.7, 1):
            a = " ".join(words)
            b = " ".join(words[: int(length * share)] + [str(rng.random()) for _ in range(length - int(length * share))])
            real = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
            assert abs(fp.likeness(fp.fingerprint(a), fp.fingerprint(b)) - real) < (0.2 if length == 30 else 0.1)


@pytest.mark.parametrize("range_rows", [10_000, 7])
def test_next_documents_and_edited_texts(spark, monkeypatch, range_rows):
    monkeypatch.setattr(fp, "RANGE_ROWS", range_rows)
    rng = random.Random(2)
    ids = rng.sample(range(-50, 10**6), 60)
    texts = ["".join(rng.choices("aé🙂 bc ", k=rng.choice([0, 1, 2, 50, 400]))) for _ in ids]
    texts[3] = None
    rows = {r["doc_id"]: r for r in fp.compare_with_next(table(spark, texts, ids=ids)).collect()}
    assert len(rows) == 60
    order = sorted(zip(ids, [t or "" for t in texts]), reverse=True)
    for (i, own), (_, after) in zip(order, order[1:] + order[:1]):
        third = len(own) // 3
        edited = own[: len(own) - third] + after[:third]
        r = rows[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert r["fingerprint"] == fp.packed(fp.fingerprint(own))
        assert r["near_next"] == fp.likeness(fp.fingerprint(own), fp.fingerprint(after))


def test_odd_tables(spark):
    assert fp.compare_with_next(table(spark, [])).count() == 0
    (row,) = fp.compare_with_next(table(spark, ["abcdef"])).collect()
    assert row["edited_sha256"] == hashlib.sha256(b"abcdab").hexdigest()
    assert fp.compare_with_next(table(spark, ["a", "b", "c"], ids=[None, 1, 1])).count() == 3

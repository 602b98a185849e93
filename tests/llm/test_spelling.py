import random
from collections import Counter

import pytest

from salesmart.llm import spelling
from tests.llm.docs import table


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def brute_force(words, least, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least and n >= 2}
    close = {w: [x for x in counts if near(w, x)] for w in counts}
    forms = {}
    for w, others in close.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = []
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, counts[w], len(close[w]), counts.get(forms[w])))
    return sorted(out)


def found(spark, words, **options):
    return sorted(map(tuple, spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), **options).collect()))


@pytest.mark.parametrize("letters, least, lengths", [("ab", 2, (1, 9)), ("abcé", 3, (3, 6)), ("ab\U0001f642ÿ", 7, (7, 9))])
def test_random_words_equal_brute_force(spark, letters, least, lengths):
    rng = random.Random(8)
    words = ["".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(700)]
    words = [w for w in words for _ in range(rng.choice([1, 2, 3, 40]))]
    assert found(spark, words, min_letters=least) == brute_force(words, least)


def test_blocks_that_span_batches(spark):
    rng = random.Random(9)
    words = ["".join(["shared", *rng.choices("abc", k=6)]) for _ in range(300)] * 2 + ["another", "anotherx"] * 2
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert found(spark, words) == brute_force(words, 7)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_chain_of_forms(spark):
    words = ["because"] * 2000 + ["becausee"] * 150 + ["becauseee"] * 12 + [None, "x"]
    rows = {r[0]: r[1:] for r in found(spark, words)}
    assert rows["becauseee"] == ("becausee", "because", 12, 1, 150)
    assert rows["because"] == (None, "because", 2000, 1, None)


def test_runs_of_letters(spark):
    texts = ["Straße-ÉCOLEsé x1234567 abcdefg\nABCDEFGH", None, "", "short words only", "z" * 100_000]
    rows = spelling.letter_runs(table(spark, texts)).collect()
    assert [r.word for r in rows] == ["Écolesé", "abcdefg", "abcdefgh", "z" * 100_000]


def test_very_long_words_and_empty_tables(spark):
    words = ["z" * 20_000, "z" * 20_001] * 2
    assert [r[4] for r in found(spark, words)] == [1, 1]
    assert found(spark, []) == []

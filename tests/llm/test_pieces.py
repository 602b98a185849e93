import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from salesmart.llm import pieces
from tests.llm.docs import table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
MODEL = pieces.read_model(PATH)
ODD = ["", " ", "  a  b ", "a▁b", "ﬁ Å ", "\x00a", "\r\n\t", "a<s>b</s><unk><0x0A>", "\U0001f642漢字 ▁▁x", "a" + " " * 37 + "b" + " " * 15]


def ids_of(texts):
    return [np.frombuffer(ids, "<i4").tolist() for ids in pieces.Encoder(MODEL).encode(texts)]


def test_ids_equal_the_library():
    rng = random.Random(3)
    letters = ["abcdefghijklmnopqrstuvwxyz", "aeinrst ", "ab  ", "01- =.", "abé漢字\U0001f642\n\t  ", "thean ing"]
    texts = ODD + ["".join(rng.choices(rng.choice(letters), k=rng.choice([1, 3, 8, 30, 200]))) for _ in range(3000)]
    assert ids_of(texts) == [LIBRARY.encode(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_any_text_makes_the_round_trip(text):
    ids = ids_of([text])[0]
    assert ids == LIBRARY.encode(text)
    assert pieces.decode_ids(MODEL, np.array(ids, np.int32), np.array([len(ids)])) == [text.replace("▁", " ")]


def test_very_long_words():
    rng = random.Random(4)
    for text in [" " * 200_001, "a" * 200_000, "-" * 99_999, "".join(rng.choices("abcdefghij", k=200_000))]:
        assert ids_of([text]) == [LIBRARY.encode(text)]


def test_any_ids_decode_as_the_library_does():
    rng = random.Random(5)
    lists = [[rng.randrange(MODEL.size if rng.random() < 0.4 else 260) for _ in range(rng.randrange(12))] for _ in range(500)]
    flat = np.array([i for ids in lists for i in ids], np.int32)
    assert pieces.decode_ids(MODEL, flat, np.cumsum([len(ids) for ids in lists])) == [LIBRARY.decode(ids) for ids in lists]


def test_a_merge_that_opens_a_better_pair_waits():
    # A made-up model in which "ab" then "c" ranks before a second "ab".
    a, b, c, ab, abc = 0, 1, 2, 3, 4
    span = 5 + pieces.CODE_POINTS
    toy = pieces.PieceModel(
        5, None, np.array([pieces.NO_RANK] * 3 + [1, 0], np.int32), np.array([a * span + b, ab * span + a]), np.array([ab, abc], np.int32),
        np.array([a * span + b, b * span + a]), None, None, None, None, None, None,
    )
    merged, _ = pieces.merge_rounds(toy, np.array([a, b, a, b], np.int32), np.zeros(4, np.int64))
    assert merged.tolist() == [abc, b]


def test_documents(spark):
    texts = ODD + [None, "the same", "the same", "word " * 20_000]
    ids = [*range(len(texts) - 2), 3, None]
    rows = pieces.encode_documents(table(spark, texts, ids=ids), PATH).collect()
    expected = sorted((i is None, i or 0, LIBRARY.encode(t or "")) for i, t in zip(ids, texts))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.ids) for r in rows) == expected
    assert all(r.decoded == LIBRARY.decode(r.ids) for r in rows)
    assert pieces.encode_documents(table(spark, []), PATH).count() == 0


def test_stored_ids_decode(spark):
    lists = [LIBRARY.encode(t) for t in ODD] + [[1, 0, 2], [], None]
    encoded = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")
    rows = sorted(pieces.decode_documents(encoded, PATH).collect())
    assert [r.decoded for r in rows] == [LIBRARY.decode(ids or []) for ids in lists]


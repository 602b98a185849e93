import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm import packing
from tests.llm.docs import table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_word_encoder_equals_whole_texts(tokenizer):
    encoder = packing.WordEncoder(tokenizer.to_str())
    for text in ["It's  ÉTÉ café 1234!!\n\tx", "<|endoftext|> a<|endoftext|>b", "́ a ́b İΣ", "漢字 🙂🙂 ß\x1cq\x85r", "don't DON'T ' s 's", "",
                 "end. End!? x's. x'.s' a.'b a!'s WORD%%% word,word. é. éa... a…! 5. a5! <|ENDOFTEXT|> <|endoftext|>. b<|endoftext|>!", "ABC. ,abc, a\u0301. a.\u0301"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(tokenizer, text)[:-1]


def test_round_trip(spark, tokenizer):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["alpha", "Beta7", "gamma,", "d"], k=rng.choice([0, 3, 200, 2500]))) for _ in range(60)] + [None, ""]
    sources = [rng.choice(["a", "a", "a", "b", None]) for _ in texts]
    rows = packing.pack_documents(table(spark, texts, sources)).collect()
    docs, windows = {}, {}
    for r in rows:
        assert zlib.crc32(bytes(r["ids"])) == r["ids_crc32"]
        assert len(r["ids"]) == 4 * r["length"] > 0
        docs.setdefault(r["doc_id"], []).append(r)
        windows.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        parts = sorted(docs[i], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in parts), "<u4").tolist()
        assert ids == ids_of(tokenizer, text)
        assert [r["start"] for r in parts] == np.cumsum([0] + [r["length"] for r in parts])[:-1].tolist()
        assert {r["doc_tokens"] for r in parts} == {len(ids)}
    total = sum(r["length"] for r in rows)
    assert sorted(windows) == list(range(-(-total // 4096)))
    share = {s: sum(docs[i][0]["doc_tokens"] for i in range(len(texts)) if sources[i] == s) / total for s in set(sources)}
    for w, parts in windows.items():
        ends = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == ends
            ends += r["length"]
        assert ends == 4096 or w == len(windows) - 1
        if ends == 4096:  # each source within two segments of its share
            for s, part in share.items():
                assert abs(sum(r["length"] for r in parts if sources[r["doc_id"]] == s) - 4096 * part) <= 2 * packing.SEGMENT + 1


def test_given_weights_rule_until_a_queue_is_empty(spark):
    texts, sources = ["x " * 3000] * 8, ["a"] * 4 + ["b"] * 4
    rows = packing.pack_documents(table(spark, texts, sources), weights={"a": 3, "b": 1}).collect()
    first = sum(r["length"] for r in rows if r["sequence_id"] < 2 and r["doc_id"] < 4)
    assert abs(first - 0.75 * 8192) <= 2 * packing.SEGMENT
    assert sum(r["length"] for r in rows) == 8 * 3001


def test_odd_tables(spark):
    assert packing.pack_documents(table(spark, [])).count() == 0
    rows = packing.pack_documents(table(spark, ["a b"] * 3, ids=[1, 1, None]), with_ids=False).collect()
    assert sorted((r["doc_id"] or 0, r["start"], r["length"]) for r in rows) == [(0, 0, 3), (1, 0, 3), (1, 0, 3)]

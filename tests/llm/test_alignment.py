import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm import alignment
from tests.llm.docs import table

FOLDER = os.environ["TOKENIZER_DIR"]
A = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_FILE))
A.encode_special_tokens = True
B = SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
BYTES = {c: i for i, c in enumerate(alignment.byte_letters())}
ODD = ["", " ", "  a  b ", "a▁b", "\x00a", "\r\n\t x", "a \n b\n\n c  ", "x<|endoftext|> y", "\U0001f642漢字 x", "naïve cafés,\x1c q", "don't  DON'T 's"]


def tokens(text):
    """Ids and end offsets on both sides, or none if the bytes differ from the text."""
    a, b = A.encode(" " + text, add_special_tokens=False).ids, B.encode(text)
    a_text = [bytes(BYTES[c] for c in A.id_to_token(i)) for i in a]
    b_text = [bytes([int(B.id_to_piece(i)[1:-1], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(a_text) == b"".join(b_text) == (" " + text).encode():
        return [], []
    return list(zip(a, np.cumsum([len(t) for t in a_text]).tolist())), list(zip(b, np.cumsum([len(t) for t in b_text]).tolist()))


def brute_force(text):
    """Groups as text, and linked pairs, from whole texts token by token."""
    a, b = tokens(text)
    groups, links = [], []
    for end in sorted({e for _, e in a} & {e for _, e in b}):
        inside = [[i for i, e in side if e <= end] for side in (a, b)]
        links.append((inside[0][-1], inside[1][-1]))
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        a, b = ([(i, e) for i, e in side if e > end] for side in (a, b))
    return ";".join(groups), links


def aligner():
    with open(os.path.join(FOLDER, alignment.BYTE_FILE), encoding="utf-8") as f, open(os.path.join(FOLDER, alignment.PIECE_FILE), "rb") as g:
        return alignment.Aligner(f.read(), g.read())


ALIGNER = aligner()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=25) | st.text("ab \n\t'", max_size=25), max_size=4))
def test_any_texts_equal_brute_force(texts):
    for text, (n_a, n_b, groups, links) in zip(texts, ALIGNER.align(texts)):
        expected, pairs = brute_force(text)
        assert groups.decode() == expected
        assert [divmod(k, alignment.PAIR) for k in np.frombuffer(links, "<i8").tolist()] == pairs
        assert (n_a, n_b) == tuple(map(len, tokens(text)))


def test_long_chains_of_overlaps():
    # Tokens of 2 bytes, those of one side a byte further on: one group of all.
    n = 100_001
    a, b = np.arange(2, 2 * n + 1, 2), np.append(np.arange(1, 2 * n, 2), 2 * n)
    a_last, b_last = alignment.group_ends(a, b)
    assert set(a_last.tolist()) == set(b_last.tolist()) == {n - 1}


def test_documents_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["Tokenization", "tokenizers", "the", "naïve", "12345", "overlapping,", "x\ny", "ﬁn", "  "]
    texts = ODD + [" ".join(rng.choices(words, k=rng.choice([1, 5, 60]))) for _ in range(80)] + [None, "the same", "the same"]
    ids = [*range(len(texts) - 1), None]
    found = [brute_force(t or "") for t in texts]
    counts = Counter(pair for _, links in found for pair in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = []
    for i, t, (groups, links) in zip(ids, texts, found):
        a, b = tokens(t or "")
        best = sum(counts[x] == most[x[1]] for x in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        expected.append((i is None, i or 0, len(a), len(b), len(links), len(links), best, sum(counts[x] for x in links), digest))
    rows = alignment.link_support(table(spark, texts, ids=ids)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, *r[1:]) for r in rows) == sorted(expected)
    assert alignment.link_support(table(spark, [])).count() == 0

"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Tokens that overlap belong to one
group, and a group ends where tokens of both end. To find the groups every token
points to the token of the other side that reaches farthest to the right of those
it overlaps; following pointers two at a time, then four, and so on brings every
token to the last one of its group in a few steps over flat arrays.

Neither tokenizer joins a letter with a space after it, so texts are aligned word
by word: words not seen before go through the tokenizers and the alignment
together, and a text is put together from its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import in_groups, ship_package, small_batches, stored, whole_text

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: A worker starts afresh after remembering this much: a word counts its bytes and
#: ``OVERHEAD``, so that many short words are bounded too.
REMEMBERED, OVERHEAD = 10_000_000, 30
#: Where both tokenizers begin a token: at a space between two other characters.
WORD_BORDER = re.compile(r"(?<=[^ ]) (?=\S)")
SPACE_THEN_BLANK = re.compile(r" \s")
#: A pair of ids is written as ``a * PAIR + b``.
PAIR = 1 << 32
#: Words of the byte-level vocabulary: contractions, letters, numbers, other signs, white space.
BYTE_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What follows an a token, a b token, the last a token and the last b token of a group.
#: The first becomes a comma too once the tokens are counted.
SEPARATORS = b".,|;"
#: New words are aligned in groups of about this many letters.
TOGETHER = 20_000
#: Texts are aligned in groups of about this many letters.
TEXTS_TOGETHER = 1_000_000
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


def byte_letters() -> list[str]:
    """The letter that a byte-level vocabulary writes for each byte: visible Latin-1
    characters stand for themselves, the other bytes take the letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of ``a`` and of ``b`` the number of the ``a`` token that ends its
    group. Tokens lie side by side from 0 and end at ``a_ends`` and ``b_ends``, both of
    which have the same last value."""
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    farthest = np.concatenate((np.where(b_ends[over_a] > a_ends, n + over_a, np.arange(n)), over_b))
    while True:
        beyond = farthest[farthest]
        if (beyond == farthest).all():
            return farthest[:n], farthest[n:]
        farthest = beyond


def split_words(text: str) -> list[str]:
    """The words of a text that follows a space, each without the space before it."""
    if text[:1].isspace() or text[-1:] == " " or SPACE_THEN_BLANK.search(text):
        first, *others = WORD_BORDER.split(" " + text)
        return [first[1:], *others]
    return text.split(" ") if text else []


class Pieces:
    """The bytes of a vocabulary's tokens."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = np.repeat(self.starts[ids] - (np.cumsum(lengths) - lengths), lengths)
        return self.data[shift + np.arange(len(shift))].tobytes()


def _number_text(top: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to ``top - 1``, one row each with room for a separator, and
    their lengths."""
    width = len(str(top)) + 1
    rows = np.array([str(i).encode() for i in range(top)], f"S{width}")
    return rows.view(np.uint8).reshape(top, width), np.char.str_len(rows)


class Aligner:
    """Aligns texts and remembers their words."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(byte_definition)
        value = {c: i for i, c in enumerate(byte_letters())}
        vocabulary = {i: bytes(map(value.__getitem__, t)) for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        # The ids follow the order of merges, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=BYTE_WORDS, mergeable_ranks={t: i for i, t in vocabulary.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        b = self.b
        self.a_bytes = Pieces([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)])
        self.b_bytes = Pieces([bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode() for i in range(b.get_piece_size())])
        self.digits, self.n_digits = _number_text(max(len(self.a_bytes.lengths), len(self.b_bytes.lengths)))
        self.groups: dict[str, bytes] = {}  # of each word, see SEPARATORS
        self.links: dict[str, bytes] = {}
        self.broken: set[str] = set()  # words whose tokens do not hold their bytes
        self.remembered = 0

    def align(self, texts: list[str]) -> list[tuple[int, int, bytes, bytes]]:
        """For each text the number of ``a`` and ``b`` tokens, its groups as text and
        its links. All are zero or empty if the tokens do not hold the text's bytes."""
        split = [split_words(t) for t in texts]
        if self.remembered > REMEMBERED:
            self.groups, self.links, self.broken, self.remembered = {}, {}, set(), 0
        self._learn(set().union(*split).difference(self.groups, self.broken))
        out = []
        for words in split:
            if self.broken and not self.broken.isdisjoint(words):
                words = []
            groups = b"".join(map(self.groups.__getitem__, words))
            n_a, n_b = groups.count(b".") + groups.count(b"|"), groups.count(b",") + groups.count(b";")
            out.append((n_a, n_b, groups[:-1].replace(b".", b","), b"".join(map(self.links.__getitem__, words))))
        return out

    def _learn(self, words: set[str]) -> None:
        """Align words that lie one after the other as if they were one text, each
        after a space. Words that white space begins or ends would run into others."""
        alone = [w for w in words if not w or w[0].isspace() or w[-1].isspace() or "\u2581" in w]
        for group in [*([w] for w in alone), *in_groups(words.difference(alone), TOGETHER)]:
            self._learn_group(group)

    def _learn_group(self, words: list[str]) -> None:
        text = " ".join(words)  # the tokenizer of b puts a space before it
        data = b" " + text.encode()
        a_ids, b_ids = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(self.b.encode(text), np.int64)
        self.remembered += len(data) + OVERHEAD * len(words)
        if self.a_bytes.join(a_ids) == data == self.b_bytes.join(b_ids):
            self._group(words, a_ids, b_ids)
        elif len(words) == 1:
            self.broken.update(words)
        else:
            for w in words:
                self._learn_group([w])

    def _group(self, words: list[str], a_ids: np.ndarray, b_ids: np.ndarray) -> None:
        a_ends, b_ends = np.cumsum(self.a_bytes.lengths[a_ids]), np.cumsum(self.b_bytes.lengths[b_ids])
        a_last, b_last = group_ends(a_ends, b_ends)
        last = np.flatnonzero(a_last == np.arange(len(a_ids)))  # one a token for each group
        a_group, b_group = np.searchsorted(last, a_last), np.searchsorted(last, b_last)
        b_end = np.searchsorted(b_ends, a_ends[last])  # the b token that ends with it
        links = a_ids[last] * PAIR + b_ids[b_end]

        # Groups follow each other, each with its a tokens before its b tokens.
        a_count, b_count = (np.concatenate(([0], np.cumsum(np.bincount(g, minlength=len(last))))) for g in (a_group, b_group))
        a_at, b_at = np.arange(len(a_ids)) + b_count[a_group], np.arange(len(b_ids)) + a_count[b_group + 1]
        ids, mark = np.empty(len(a_ids) + len(b_ids), np.int64), np.empty(len(a_ids) + len(b_ids), np.uint8)
        ids[a_at], ids[b_at] = a_ids, b_ids
        mark[a_at], mark[b_at], mark[a_at[last]], mark[b_at[b_end]] = SEPARATORS
        rows, lengths = self.digits[ids], self.n_digits[ids]
        rows[np.arange(len(ids)), lengths] = mark
        text = rows[np.arange(rows.shape[1]) <= lengths[:, None]].tobytes()

        byte_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        word_ends = np.searchsorted(a_ends[last], byte_ends) + 1  # in groups
        text_ends = np.concatenate(([0], np.cumsum(lengths + 1)))[a_count[word_ends] + b_count[word_ends]].tolist()
        link_data, link_ends = links.astype("<i8").tobytes(), (8 * word_ends).tolist()
        self.groups.update(zip(words, [text[i:j] for i, j in zip([0, *text_ends], text_ends)]))
        self.links.update(zip(words, [link_data[i:j] for i, j in zip([0, *link_ends], link_ends)]))


_aligners: dict[int, Aligner] = {}


def _aligner(number: int, definitions: tuple[str, bytes]) -> Aligner:
    """This worker's aligner for two tokenizers, kept between tasks."""
    if number not in _aligners:
        _aligners.clear()
        _aligners[number] = Aligner(*definitions)
    return _aligners[number]


def aligned_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every row.

    The text, after a space, is encoded by the byte-level tokenizer (a) and by the
    SentencePiece model (b). ``groups`` lists the ids of each group of overlapping
    tokens as ``a1,a2|b1;a3|b2,b3``; ``links`` holds ``a * PAIR + b`` for every two
    tokens that end together. A null or empty text, and one whose bytes the tokens of
    either side do not give back, has no tokens. Repeated rows are aligned each."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as f, open(os.path.join(folder, PIECE_FILE), "rb") as g:
        definitions = spark.sparkContext.broadcast((f.read(), g.read()))
    number = hash((spark.sparkContext.applicationId, folder))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(number, definitions.value)
        for batch, texts in small_batches(batches, TEXTS_TOGETHER):
            n_a, n_b, groups, links = map(list, zip(*aligner.align(texts)))
            n_links = [len(x) // 8 for x in links]
            pairs = pa.ListArray.from_arrays(np.cumsum([0, *n_links], dtype=np.int32), pa.array(np.frombuffer(b"".join(links), "<i8")))
            counts = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_links)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(groups, pa.binary()).cast(pa.string()), pairs], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(align, SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, how many links of the corpus it has (``n``), and whether no other
    pair with its b id has more (``best``).

    One token of a pair always ends with the whole other token, so there are at most
    as many pairs as both vocabularies have bytes, however large the corpus."""
    counts = stored(aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "token-pairs")
    b = F.col("pair").bitwiseAND(F.lit(PAIR - 1))
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_support(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each row's alignment, as :func:`aligned_tokens` gives it, with ``groups_sha256``
    (empty without tokens) instead of the groups and links, and with ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its b id in the corpus, ties
    included) and ``count_sum`` (how often the corpus links each pair, summed)."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned_tokens(docs, tokenizer_dir).withColumn("groups_sha256", digest).drop("groups")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode("links").alias("pair"))
    known = links.join(F.broadcast(link_counts(aligned)), "pair")
    sums = known.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    joined = aligned.drop("links").join(sums, "row", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )

"""Encoding texts with a SentencePiece BPE model and decoding ids, on numpy arrays.

Texts fall into words, a space belonging to the word after it, and no piece of a
model crosses such a border. Words not seen before are encoded together: their
letters lie in one flat array, and in each round every word takes the pair of
neighbours with the best rank, merges all of that pair's places from the left and
closes the gaps, until no pair is left. Ids of words are remembered, so a text is
put together from its words.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import ship_package, small_batches, whole_text

SPACE = "\u2581"  # how a model writes a space
CODE_POINTS = 0x110000
NO_RANK = np.iinfo(np.int32).max
#: A worker starts afresh after remembering this much: a word counts its letters and
#: ``OVERHEAD``, so that many short words are bounded too.
REMEMBERED, OVERHEAD = 15_000_000, 30
#: Texts are encoded in groups of about this many letters.
TOGETHER = 1_000_000
#: Lists of ids are decoded in groups of this many.
LISTS_TOGETHER = 500
SPACED_WORD = re.compile(" +[^ ]*")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


@dataclass(frozen=True)
class PieceModel:
    """A BPE model with byte fallback as lookup arrays. A letter without a piece
    counts as symbol ``size`` plus its code point until it is written as bytes."""

    size: int
    letters: np.ndarray  # symbol of every code point
    ranks: np.ndarray  # of every piece, 0 merges first
    pairs: np.ndarray  # sorted keys of two symbols that merge
    merged: np.ndarray  # the piece that each pair makes
    inner: np.ndarray  # sorted keys of letters that are neighbours in a piece
    spaces: np.ndarray  # for each length of a run of spaces, the piece that begins at each place, or -1
    byte_pieces: np.ndarray
    text: np.ndarray  # bytes of all pieces, one after the other
    ends: np.ndarray  # where each piece's bytes end
    spaced: np.ndarray  # whether a piece begins with a space that decoding drops at the start
    silent: np.ndarray  # control pieces, which have no text

    def key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.size + CODE_POINTS) + right

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols make together, or -1."""
        keys = self.key(left, right)
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[place] == keys, self.merged[place], -1)

    def rank(self, pieces: np.ndarray) -> np.ndarray:
        return np.where(pieces < 0, NO_RANK, self.ranks[pieces])


def read_model(path: str) -> PieceModel:
    """The model in a ``.model`` file. Only BPE models with byte fallback, a space
    before the text and no other normalisation are supported; others raise
    ``ValueError``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    is_byte = np.array([model.is_byte(i) for i in range(size)])
    silent = np.array([model.is_control(i) for i in range(size)])
    plain = [i for i in range(size) if not (is_byte[i] or silent[i] or model.is_unknown(i))]
    ids = {pieces[i]: i for i in plain}
    scores = np.array([model.get_score(i) for i in range(size)])

    # Pieces of two spaces or more share one score below all others.
    runs = {len(p): i for p, i in ids.items() if not p.strip(SPACE)}
    long_runs = [i for n, i in runs.items() if n > 1]
    ranked = [i for i in plain if len(pieces[i]) > 1 and i not in long_runs]
    distinct = len(set(scores[ranked])) == len(ranked) and (not long_runs or scores[long_runs].max() < scores[ranked].min())
    crossing = any(re.search(f"[^{SPACE}]{SPACE}|{SPACE}{SPACE}[^{SPACE}]", pieces[i]) for i in plain)
    probe = "\ufb01  \u212b "  # most normalisation rules change it
    if is_byte.sum() != 256 or not distinct or crossing or model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"not a supported BPE model: {path}")

    letters = np.arange(size, size + CODE_POINTS, dtype=np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            letters[ord(piece)] = i
    letters[ord(" ")] = letters[ord(SPACE)]
    symbol = lambda part: int(letters[ord(part)]) if len(part) == 1 else ids.get(part)
    span = size + CODE_POINTS
    made, inner = {}, set()
    for i in ranked:
        piece = pieces[i]
        for cut in range(1, len(piece)):
            left, right = symbol(piece[:cut]), symbol(piece[cut:])
            inner.add(symbol(piece[cut - 1]) * span + symbol(piece[cut]))
            if left is not None and right is not None:
                made[left * span + right] = i
    inner.add(symbol(SPACE) * (span + 1))
    order = np.array(sorted(made), np.int64)
    ranks = np.full(size, NO_RANK, np.int32)
    ranks[sorted(ranked, key=lambda i: -scores[i])] = np.arange(len(ranked))
    texts = [b"" if silent[i] else " ⁇ ".encode() if model.is_unknown(i) else bytes([int(p[1:-1], 16)]) if is_byte[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    byte_pieces = np.zeros(256, np.int32)
    byte_pieces[[texts[i][0] for i in np.flatnonzero(is_byte)]] = np.flatnonzero(is_byte)
    spaced = np.zeros(size, bool)
    spaced[[i for i in plain if pieces[i][0] == SPACE]] = True
    return PieceModel(
        size, letters, ranks, order, np.array([made[k] for k in order.tolist()], np.int32), np.array(sorted(inner), np.int64),
        _space_table(runs), byte_pieces, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), spaced, silent,
    )


def _space_table(runs: dict[int, int]) -> np.ndarray:
    """Pieces of runs of spaces up to the longest piece: as all of them have the same
    rank, the leftmost two neighbours that make a piece always merge first."""
    longest = max(runs)
    table = np.full((longest + 1, longest), -1, np.int32)
    for n in range(1, longest + 1):
        parts = [1] * n
        while pair := next((i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in runs), -1) + 1:
            parts[pair - 1 : pair + 1] = [parts[pair - 1] + parts[pair]]
        table[n, np.cumsum([0, *parts[:-1]])] = [runs[k] for k in parts]
    return table


def _first_of_each(groups: np.ndarray) -> np.ndarray:
    """Whether each element begins a run of equal neighbours."""
    return np.concatenate(([True], groups[1:] != groups[:-1]))[: len(groups)]


def _place_in_run(first: np.ndarray) -> np.ndarray:
    """Place of each element in its run, from 0."""
    places = np.arange(len(first))
    return places - np.maximum.accumulate(np.where(first, places, 0))


def merge_rounds(model: PieceModel, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after all merges, and the word of each. ``words`` numbers the word of
    every symbol, in ascending order."""
    result, at = symbols.copy(), np.arange(len(symbols))
    # No merge crosses two letters that are neighbours in no piece.
    apart = np.ones(len(symbols), bool)
    if len(symbols) > 1:
        keys = model.key(symbols[:-1], symbols[1:])
        place = np.minimum(np.searchsorted(model.inner, keys), len(model.inner) - 1)
        apart[1:] = (model.inner[place] != keys) | (words[1:] != words[:-1])
    part = np.cumsum(apart)
    while len(at) > 1:
        now = result[at]
        made = np.append(np.where(part[1:] == part[:-1], model.merge(now[:-1], now[1:]), -1), -1)
        rank = model.rank(made)
        heads = np.flatnonzero(_first_of_each(part))
        best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(part))))
        hits = np.flatnonzero((rank == best) & (best < NO_RANK))
        # Of places that overlap, as in "aaa", the leftmost merges.
        hits = hits[_place_in_run(np.diff(hits, prepend=-2) > 1) % 2 == 0]
        hits = hits[_before_better(model, now, part, made, best, hits)]
        result[at[hits]] = made[hits]
        result[at[hits + 1]] = -1
        left = best < NO_RANK
        left[hits + 1] = False
        at, part = at[left], part[left]
    kept = result >= 0
    return result[kept], words[kept]


def _before_better(model: PieceModel, now: np.ndarray, part: np.ndarray, made: np.ndarray, best: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Which of the merges ``hits`` come in this round: a merge may make a pair with
    a better rank than its own, which then goes before the rest of its word."""
    of = part[hits]
    several = np.zeros(len(hits), bool)
    several[1:] = of[1:] == of[:-1]
    several[:-1] |= several[1:]
    better = np.zeros(len(hits), bool)
    many = np.flatnonzero(several)
    if len(many):
        h = hits[many]
        before, after = np.maximum(h - 1, 0), np.minimum(h + 2, len(now) - 1)
        joined = (many > 0) & (hits[many - 1] == h - 2)
        left = np.where(joined, made[np.maximum(h - 2, 0)], now[before])
        rank_left = np.where((part[before] == part[h]) & (before < h), model.rank(model.merge(left, made[h])), NO_RANK)
        rank_right = np.where((part[after] == part[h]) & (after == h + 2), model.rank(model.merge(made[h], now[after])), NO_RANK)
        better[many] = np.minimum(rank_left, rank_right) < best[h]
    earlier = np.cumsum(better) - better
    first = _first_of_each(of)
    return earlier == np.maximum.accumulate(np.where(first, earlier, 0)) if len(hits) else better


def _join_spaces(model: PieceModel, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spaces that are left side by side form pieces of several spaces, which rank
    last. A run longer than the longest piece begins with such pieces."""
    longest = model.spaces.shape[1]
    blank = symbols == model.spaces[1, 0]
    if not (blank[1:] & blank[:-1]).any():
        return symbols, words
    run = np.cumsum(_first_of_each(words) | ~blank | np.concatenate(([True], ~blank[:-1])))
    place = _place_in_run(_first_of_each(run))
    length = np.minimum(longest, np.bincount(run)[run] - place // longest * longest)
    joined = np.where(blank, model.spaces[length, place % longest], symbols)
    return joined[joined >= 0], words[joined >= 0]


def _letters_as_bytes(model: PieceModel, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters without a piece become one piece for each of their UTF-8 bytes."""
    unknown = symbols >= model.size
    if not unknown.any():
        return symbols, words
    points = symbols[unknown] - model.size
    width = np.ones(len(symbols), np.int64)
    width[unknown] = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    wide, marks = np.repeat(symbols, width), np.repeat(unknown, width)
    data = points.astype("<u4").tobytes().decode("utf-32-le").encode()
    wide[marks] = model.byte_pieces[np.frombuffer(data, np.uint8)]
    return wide, np.repeat(words, width)


def encode_words(model: PieceModel, words: list[str]) -> list[bytes]:
    """Ids of each word as little-endian signed 32-bit numbers, all of them encoded together."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    owners = np.repeat(np.arange(len(words)), [len(w) for w in words])
    ids, owners = merge_rounds(model, model.letters[letters], owners)
    ids, owners = _letters_as_bytes(model, *_join_spaces(model, ids, owners))
    data, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(np.bincount(owners, minlength=len(words)))).tolist()
    return [data[i:j] for i, j in zip([0, *ends], ends)]


def _words(text: str) -> list[str]:
    """The words of a text, each without the space before it. Encoding puts a space
    before the first one too."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " ":
        return [w[1:] for w in SPACED_WORD.findall(" " + text)]
    return text.split(" ") if text else []


class Encoder:
    """Encodes texts and remembers the ids of their words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids: dict[str, bytes] = {}
        self.remembered = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian signed 32-bit numbers; none for an empty one."""
        split = [_words(t) for t in texts]
        if self.remembered > REMEMBERED:
            self.ids.clear()
            self.remembered = 0
        self._learn(list(set().union(*split).difference(self.ids)))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        if words:
            self.ids.update(zip(words, encode_words(self.model, [" " + w for w in words])))
            self.remembered += sum(map(len, words)) + OVERHEAD * len(words)


def decode_ids(model: PieceModel, ids: np.ndarray, ends: np.ndarray) -> list[str]:
    """Texts of lists of ids that lie one after the other and end at ``ends``.
    Control ids are silent, and bytes that are no UTF-8 become U+FFFD each."""
    lengths = np.diff(model.ends, prepend=0)[ids]
    starts, stops = (model.ends[ids] - lengths), np.cumsum(lengths)
    data = model.text[np.repeat(starts - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)].tobytes()
    bounds = np.concatenate(([0], stops))[np.concatenate(([0], ends))]
    # The space that encoding puts first goes again.
    spoken = np.flatnonzero(~model.silent[ids])
    place = np.searchsorted(spoken, np.concatenate(([0], ends[:-1])).astype(np.int64))
    texts = []
    for lo, hi, p, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), place.tolist(), ends.tolist()):
        drop = p < len(spoken) and spoken[p] < end and model.spaced[ids[spoken[p]]]
        texts.append(data[lo + bool(drop) : hi].decode("utf-8", "replace-each-byte"))
    return texts


_encoders: dict[int, Encoder] = {}


def _encoder(model: PieceModel, number: int) -> Encoder:
    """This worker's encoder of one model, kept between tasks."""
    if number not in _encoders:
        _encoders.clear()
        _encoders[number] = Encoder(model)
    return _encoders[number]


def _id_lists(found: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))


def _decoded(model: PieceModel, lists: pa.ListArray) -> pa.StringArray:
    """Texts of lists of ids; a null list counts as empty."""
    ends = np.cumsum([n or 0 for n in lists.value_lengths().to_pylist()])
    return pa.array(decode_ids(model, lists.flatten().to_numpy(zero_copy_only=True), ends), pa.string())


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs``: the ids that the
    SentencePiece model in ``path`` gives its whole text, without begin and end ids,
    and the text that they decode to. A null text counts as empty and has no ids;
    repeated rows are encoded each, and other columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(path))
    number = hash((spark.sparkContext.applicationId, path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value, number)
        for batch, texts in small_batches(batches, TOGETHER):
            ids = _id_lists(encoder.encode(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, _decoded(encoder.model, ids)], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``decoded``, the text of the ``ids`` of every row of ``encoded``.
    A null array counts as empty; a null id raises."""
    spark = encoded.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), LISTS_TOGETHER):
                part = batch.slice(start, LISTS_TOGETHER)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _decoded(model.value, part.column("ids"))], ["doc_id", "decoded"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decode, "doc_id long, decoded string")

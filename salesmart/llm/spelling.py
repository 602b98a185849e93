"""Spelling variants: words one letter apart, the rare ones led to the common form.

Two words that differ by one inserted, deleted or replaced letter agree in their
first half or in their last, so words meet in blocks that share a half, the last one
read backwards. A block is a sorted list, in which words that share a beginning lie
side by side. Rows of the edit matrix between a word and such a beginning are
computed once for the whole range, in a band of one diagonal on either side, and a
range whose row holds nothing below two edits is left with all words in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import ship_package, stored

LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: How much more common than a word its form has to be.
RATIO = 10
NEAR = "word string, near string, near_n long"


def letter_runs(docs: DataFrame, least: int = MIN_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``least`` letters or more in ``text``,
    with A-Z in lower case. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))).alias("run"))
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", CAPITALS, CAPITALS.lower())).otherwise(F.col("run"))
    return runs.select("doc_id", lower.alias("word"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in the blocks where it can meet one of the same length, of one letter
    more and of one less: ``shorter`` is the length of the shorter word there, ``half``
    the part that all words of the block begin with. The second halves are read from
    the end, as is then the word in ``letters``."""
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
    first = F.floor(F.col("shorter") / 2).cast("int")
    forward = sized.select(F.lit(False).alias("backward"), "shorter", F.col("word").alias("letters"), "n", first.alias("half"))
    backward = sized.select(F.lit(True).alias("backward"), "shorter", F.reverse("word").alias("letters"), "n", (F.col("shorter") - first).alias("half"))
    both = forward.unionByName(backward)
    return both.repartition("backward", "shorter", F.substring("letters", F.lit(1), F.col("half"))).sortWithinPartitions("backward", "shorter", "letters")


class SortedWords:
    """A sorted list of words as one flat array of letters."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.append(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), np.uint32(0))

    def letter(self, word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """A word's letter at a place; 0 behind its end."""
        at = np.where(place < self.lengths[word], self.starts[word] + place, len(self.letters) - 1)
        return self.letters[at]

    def shared(self) -> np.ndarray:
        """How many letters each word begins with like the word before it."""
        common = np.minimum(self.lengths[1:], self.lengths[:-1])
        ends = np.cumsum(common)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - common, common)
        differ = self.letters[np.repeat(self.starts[1:], common) + place] != self.letters[np.repeat(self.starts[:-1], common) + place]
        at = np.flatnonzero(differ)
        first = np.searchsorted(at, ends - common)
        found = np.append(at, len(place))[first]
        return np.concatenate(([0], np.minimum(found - (ends - common), common)))


def one_edit_apart(words: SortedWords, blocks: np.ndarray, half: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``queries`` (positions in the list) with every other word of its block
    that is one edit away. ``blocks`` numbers the blocks in order; all words of a block
    begin with the same ``half`` letters."""
    shared = words.shared()
    new_block = np.concatenate(([True], blocks[1:] != blocks[:-1]))
    shared[new_block] = -1
    begin = np.flatnonzero(new_block)
    end = np.append(begin[1:], len(blocks))
    size = words.lengths[queries]
    # Ranges of words under examination, all with the same number of letters read.
    query = low = high = np.empty(0, np.int64)
    band = np.empty((3, 0), np.int8)  # edits to the query's first letters, one less than read, as many, one more
    found = []
    start = half[queries]
    of = np.searchsorted(begin, queries, "right") - 1
    for read in range(int(start.min()) if len(start) else 0, int(words.lengths.max(initial=0)) + 1):
        fresh = start == read
        if fresh.any():
            query = np.concatenate((query, queries[fresh]))
            low, high = np.concatenate((low, begin[of[fresh]])), np.concatenate((high, end[of[fresh]]))
            band = np.concatenate((band, np.repeat(np.array([[1], [0], [1]], np.int8), fresh.sum(), 1)), 1)
        if not len(query):
            if (start <= read).all():
                break
            continue
        # The word that ends here, if any, is the first of its range.
        rest = words.lengths[query] - read
        ends = (words.lengths[low] == read) & (np.abs(rest) <= 1)
        edits = band[np.clip(rest[ends] + 1, 0, 2), np.flatnonzero(ends)]
        near = np.flatnonzero(ends)[edits == 1]
        found.append((query[near], low[near]))
        # Each range falls into one for each next letter.
        heads = np.flatnonzero(shared <= read)
        heads = heads[words.lengths[heads] > read] if len(heads) else heads
        from_, to = np.searchsorted(heads, low), np.searchsorted(heads, high)
        count = to - from_
        parent = np.repeat(np.arange(len(query)), count)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + from_[parent]
        after = np.append(heads, len(blocks))[child + 1]
        query, low, high, band = query[parent], heads[child], np.minimum(after, high[parent]), band[:, parent]
        letter = words.letter(low, read)
        differ = [letter != words.letter(query, read + k) for k in (-1, 0, 1)]
        less = np.minimum(band[0] + differ[0], band[1] + 1)
        same = np.minimum(np.minimum(band[1] + differ[1], band[2] + 1), less + 1)
        more = np.minimum(band[2] + differ[2], same + 1)
        band = np.minimum(np.stack((less, same, more)), 2).astype(np.int8)
        open_ = band.min(0) < 2
        query, low, high, band = query[open_], low[open_], high[open_], band[:, open_]
    pairs = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 2
    return pairs[0], pairs[1]


def _near_in_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words in whole blocks of the sorted rows, each pair in both directions.
    Pairs that share both halves are left to the forward block."""
    names = rows["letters"].tolist()
    words = SortedWords(names)
    half, shorter, backward = (rows[c].to_numpy() for c in ("half", "shorter", "backward"))
    apart = (words.shared()[1:] < half[1:]) | (shorter[1:] != shorter[:-1]) | (backward[1:] != backward[:-1])
    blocks = np.concatenate(([0], np.cumsum(apart)))
    alone = np.bincount(blocks)[blocks] == 1
    a, b = one_edit_apart(words, blocks, half, np.flatnonzero((words.lengths == shorter) & ~alone))
    n, out = rows["n"].to_numpy(), []
    for i, j in zip(a.tolist(), b.tolist()):
        x, y = names[i], names[j]
        if backward[i]:
            x, y = x[::-1], y[::-1]
            first = shorter[i] // 2
            if x[:first] == y[:first]:
                continue
        out.append((x, y, n[j]))
        if len(y) > len(x):
            out.append((y, x, n[i]))
    return pd.DataFrame(out, columns=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two of ``words(word, n)``, distinct and of two
    letters or more, that differ by one inserted, deleted or replaced letter, in both
    directions."""
    ship_package(words.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            # The last block of a batch may go on in the next one.
            last = batch.iloc[-1]
            key = last["letters"][: last["half"]]
            same = (batch["shorter"] == last["shorter"]) & (batch["backward"] == last["backward"]) & batch["letters"].str.startswith(key)
            cut = len(batch) - int(same.sum())
            if cut:
                yield _near_in_blocks(pd.concat([*held, batch.iloc[:cut]], ignore_index=True))
                held = [batch.iloc[cut:]]
            elif held and not _same_block(held[-1].iloc[-1], last, key):
                yield _near_in_blocks(pd.concat(held, ignore_index=True))
                held = [batch]
            else:
                held.append(batch)
        if held:
            yield _near_in_blocks(pd.concat(held, ignore_index=True))

    return _blocks(words).mapInPandas(scan, NEAR)


def _same_block(a: pd.Series, b: pd.Series, key: str) -> bool:
    return a["shorter"] == b["shorter"] and a["backward"] == b["backward"] and a["letters"].startswith(key)


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``forms(word, form)`` lead in the end. Each
    round doubles the steps taken; counts grow from form to form, so few are needed."""
    state = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stored(state.join(ahead, "root", "left"), "spelling-roots")
        if moved.where("beyond is not null").isEmpty():
            return state
        state = moved.select("word", F.coalesce("beyond", "root").alias("root"))


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per distinct ``word`` of ``min_letters`` or more that occurs
    ``min_count`` times or more in ``words``, a row per occurrence.

    ``form`` is the near word (one letter inserted, deleted or replaced) that occurs
    most, ties to the first in code-point order, if it is at least ``ratio`` (above 1)
    times as common as the word; else null. ``root`` is the last word reached through
    forms, the word itself without one. ``n``, ``n_near`` and ``form_n`` count the word,
    its near words and its form. Null words are ignored, and so are other columns."""
    long_enough = words.where(F.char_length("word") >= min_letters)
    counts = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    led = F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best"))
    joined = counts.join(near, "word", "left").withColumn("led", led)
    formed = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("led.form").alias("form"), (-F.col("led.minus_n")).alias("form_n")), "spelling-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

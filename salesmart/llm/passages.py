"""Near-duplicate passages by compact windows.

Two passages of 50 words whose sets of five-word shingles have a Jaccard
similarity of 0.8 differ in one place inside at most, and longer ones have long
stretches between edits as well, so any two share a run of 25 words. The
Cartesian tree of a text's hashes of 17 words in a row groups all subsequences by
their smallest hash: a tree node is the smallest of exactly the subsequences that
contain it and stay within its subtree. Nodes too narrow for a run of 25 words are
never made; the others name the same place in every copy of such a run.

Places with equal hashes are where two texts are laid over each other. From there
the common run is followed both ways and across edits, on the words themselves.

Nearly all copies resemble the first text with their hash. Where that one differs,
the words around a place are compared with those around all earlier places of the
hash, a block of places against another at a time, so that neither disk nor memory
grows with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import ship_package, stored, whole_text

PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Words that any two similar passages have in common in a row, and how many of
#: them are hashed together. Longer keys meet fewer unrelated texts.
COMMON_WORDS = 25
KEY_WORDS = 17
#: Shingles of the shortest passage.
WIDTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: The shortest passage around a place begins this many shingles before it at most,
#: one or two more if words were put in. ``NEAR`` shingles hold all such passages.
SHIFT = 2
BEFORE = PASSAGE_WORDS - KEY_WORDS + SHIFT
NEAR = BEFORE + WIDTH + SHIFT
#: Places whose surroundings are compared with each other in one go.
BLOCK = 256


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word; A-Z lower-cased, ASCII white space."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash for each ``length`` words in a row."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out * np.uint64(0x9E3779B97F4A7C15)) ^ words[i : i + n]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def compact_windows(hashes: np.ndarray, width: int, ends: np.ndarray | None = None) -> np.ndarray:
    """Rows ``(low, at, high)``: position ``at`` holds the smallest hash of every
    subsequence of ``[low, high)`` around it. Of equal hashes the middle one
    splits, which keeps the tree of a repetitive text shallow. ``ends`` are the
    ends of several texts that lie one after the other in ``hashes``."""
    high = np.array([len(hashes)]) if ends is None else np.asarray(ends)
    low = np.concatenate(([0], high[:-1]))
    found = [np.zeros((0, 3), np.int64)]
    while (wide := high - low >= width).any():
        low, high = low[wide], high[wide]
        sizes = high - low
        starts = np.cumsum(sizes) - sizes
        places = np.repeat(low - starts, sizes) + np.arange(sizes.sum())
        part = hashes[places]
        least = np.flatnonzero(part == np.repeat(np.minimum.reduceat(part, starts), sizes))
        first = np.searchsorted(least, starts)
        at = places[least[(first + np.append(first[1:], len(least))) // 2]]
        found.append(np.stack([low, at, high], axis=1))
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])
    return np.concatenate(found)


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 200):
            ids = batch["doc_id"].to_numpy()[i : i + 200]
            keys = [shingle_hashes(word_hashes(t), KEY_WORDS) for t in batch["text"][i : i + 200]]
            ends = np.cumsum([len(k) for k in keys])
            every = np.concatenate(keys)
            at = compact_windows(every, COMMON_WORDS - KEY_WORDS + 1, ends)[:, 1]
            text = np.searchsorted(ends, at, side="right")
            yield pd.DataFrame({"least": every[at].view(np.int64), "doc_id": ids[text], "at": (at - np.append(0, ends)[text]).astype(np.int32)})


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Half of each hash is enough to compare two texts word by word.
        yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [word_hashes(t).astype(np.uint32).tobytes() for t in batch["text"]]})


def _shingles(words: bytes) -> np.ndarray:
    return shingle_hashes(np.frombuffer(words, np.uint32).astype(np.uint64))


def _run(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start."""
    n, step = min(len(a), len(b)), 64
    done = 0
    while done < n:
        apart = a[done : min(done + step, n)] != b[done : min(done + step, n)]
        if apart.any():
            return done + int(apart.argmax())
        done, step = done + step, step * 4
    return n


def _meet(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int] | None:
    """The nearest places at which ``a`` and ``b`` hold the same value: their sum,
    and each of them."""
    first: dict[int, int] = {}
    for j, value in enumerate(b.tolist()):
        first.setdefault(value, j)
    return min(((i + first[v], i, first[v]) for i, v in enumerate(a.tolist()) if v in first), default=None)


def _follow(a: np.ndarray, b: np.ndarray, same: int = 0) -> list[tuple[int, int, int]]:
    """Common runs ``(place in a, place in b, length)`` from the start of both, each
    the nearest after the one before. Similar passages differ in a quarter of what
    they share at most, so no wider gap is crossed; ``same`` is what they share so far."""
    runs, p, q = [], 0, 0
    while True:
        n = _run(a[p:], b[q:])
        if n:
            runs.append((p, q, n))
            p, q, same = p + n, q + n, same + n
        near, far = WIDTH // 2, same // 4
        met = _meet(a[p : p + near], b[q : q + near])
        if not met and far > near:
            met = _meet(a[p : p + far], b[q : q + far])
        if not met:
            return runs
        p, q = p + met[1], q + met[2]


def _longest_similar(runs: np.ndarray, len_a: int, len_b: int) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end, match_start, match_end)``, in shingles, of the longest
    similar passages that begin and end with one of ``runs``, without overlaps.
    Passages too short are widened into the text around them."""
    open_ranges = [(0, len(runs))]
    total = np.append(0, np.cumsum(runs[:, 2]))
    while open_ranges:
        low, high = open_ranges.pop()
        best = None
        for i in range(low, high):
            wide_a = np.maximum(runs[i:high, 0] + runs[i:high, 2] - runs[i, 0], WIDTH)
            wide_b = np.maximum(runs[i:high, 1] + runs[i:high, 2] - runs[i, 1], WIDTH)
            same = total[i + 1 : high + 1] - total[i]
            good = np.flatnonzero(same >= SIMILARITY * (wide_a + wide_b - same) - 1e-9)
            if len(good) and (best is None or wide_a[good[-1]] > best[0]):
                best = int(wide_a[good[-1]]), i, i + int(good[-1]), int(wide_b[good[-1]])
        if best:
            wide_a, i, j, wide_b = best
            start, match = min(int(runs[i, 0]), len_a - wide_a), min(int(runs[i, 1]), len_b - wide_b)
            yield start, start + wide_a, match, match + wide_b
            open_ranges += [(low, i), (j + 1, high)]


def common_passages(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]]) -> list[tuple[int, int, int, int, float]]:
    """``(start, end, match_start, match_end, similarity)``, in shingles, of the
    similar passages of two texts through ``places`` where they agree."""
    found: dict[tuple[int, int, int, int], float] = {}
    if min(len(a), len(b)) < WIDTH:
        return []
    followed: dict[int, int] = {}
    for p, q in sorted(places):
        if p < followed.get(p - q, 0):
            continue
        after = [(p + x, q + y, n) for x, y, n in _follow(a[p:], b[q:])]
        before = [(p - x - n, q - y - n, n) for x, y, n in _follow(a[:p][::-1], b[:q][::-1], sum(n for _, _, n in after))]
        runs = np.array(before[::-1] + after, np.int64).reshape(-1, 3)
        if before and after and before[0][0] + before[0][2] == p and after[0][0] == p:
            k = len(before)
            runs[k - 1, 2] += runs[k, 2]
            runs = np.delete(runs, k, axis=0)
        for x, y, n in runs.tolist():
            followed[x - y] = max(followed.get(x - y, 0), x + n)
        for s, e, t, u in _longest_similar(runs, len(a), len(b)):
            one, two = np.unique(a[s:e]), np.unique(b[t:u])
            same = len(np.intersect1d(one, two, assume_unique=True))
            found[s, e, t, u] = same / (len(one) + len(two) - same)
    # A passage inside another one of the same two texts says nothing new.
    kept: list[tuple[int, int, int, int, float]] = []
    reach = -1
    for (s, e, t, u), similarity in sorted(found.items(), key=lambda x: (x[0][0], -x[0][1])):
        if e > reach and similarity >= SIMILARITY:
            kept.append((s, e, t, u, similarity))
            reach = e
    return kept


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, match_id, at, match_at, x, y in batch[["doc_id", "match_id", "at", "match_at", "words", "match_words"]].itertuples(index=False):
            a, b = _shingles(x), _shingles(y)
            more = SHINGLE_WORDS - 1
            out += [(doc_id, s, e + more, match_id, t, u + more, alike) for s, e, t, u, alike in common_passages(a, b, list(zip(at.tolist(), match_at.tolist())))]
        yield pd.DataFrame(out, columns=["doc_id", "start", "end", "match_id", "match_start", "match_end", "similarity"])


PASSAGES = "doc_id long, start int, end int, match_id long, match_start int, match_end int, similarity double"


def _verified(links: DataFrame, words: DataFrame) -> DataFrame:
    """The similar passages through ``links(doc_id, at, match_id, match_at)``."""
    place = F.collect_list(F.struct("at", "match_at")).alias("places")
    pairs = links.groupBy("doc_id", "match_id").agg(place).select("doc_id", "match_id", "places.at", "places.match_at")
    other = words.select(F.col("doc_id").alias("match_id"), F.col("words").alias("match_words"))
    return pairs.join(words, "doc_id").join(other, "match_id").mapInPandas(_compared, PASSAGES)


def surroundings(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of ``NEAR`` shingles around each place, 0 where the text has none."""
    short = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    padded = np.concatenate([np.zeros(BEFORE, np.uint32), short, np.zeros(NEAR, np.uint32)])
    return padded[np.asarray(at)[:, None] + np.arange(NEAR)]


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(len(batch)):
            one = batch.iloc[i]
            shingles = _shingles(one["words"])
            for j in range(0, len(one["at"]), 10_000):
                rows = pd.DataFrame({c: one[c][j : j + 10_000] for c in ("least", "at", "open", "blocks", "block")})
                yield rows.assign(doc_id=one["doc_id"], near=[n.tobytes() for n in surroundings(shingles, rows["at"].to_numpy())])


def shared_around(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many shingles the best passage of 50 words around a place has in common
    with each of ``others``, across one place where up to two words were put in or left out."""
    middle = one[SHIFT : NEAR - SHIFT]
    best = np.zeros(len(others), np.int64)
    aligned = (others[:, SHIFT : NEAR - SHIFT] == middle) & (middle != 0)
    for shift in range(2 * SHIFT + 1):
        same = aligned | ((others[:, shift : shift + len(middle)] == middle) & (middle != 0))
        total = np.pad(np.cumsum(same, axis=1), ((0, 0), (1, 0)))
        best = np.maximum(best, (total[:, WIDTH:] - total[:, :-WIDTH]).max(axis=1))
    return best


def _similar_around(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether a similar passage leads through the place that ``a`` and ``b`` surround."""
    places = [(BEFORE - int(np.argmax(a != 0)), BEFORE - int(np.argmax(b != 0)))]
    return any(s <= places[0][0] < e for s, e, *_ in common_passages(a[a != 0], b[b != 0], places))


def _closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Two words put in cost six of the shingles of a passage, any other edit fewer.
    enough = WIDTH - SHINGLE_WORDS + 1 - SHIFT
    for batch in batches:
        out = []
        for places, earlier in batch[["places", "earlier"]].itertuples(index=False):
            ids, ats = (np.array([e[c] for e in earlier]) for c in ("doc_id", "at"))
            others = np.frombuffer(b"".join(e["near"] for e in earlier), np.uint32).reshape(-1, NEAR)
            for place in places:
                doc_id, at, one = place["doc_id"], place["at"], np.frombuffer(place["near"], np.uint32)
                before = np.flatnonzero((ids < doc_id) | ((ids == doc_id) & (ats < at)))
                shared = shared_around(one, others[before])
                order = np.lexsort((ats[before], ids[before], -shared))
                good = (i for i in order[: np.count_nonzero(shared >= enough)] if _similar_around(one, others[before[i]]))
                i = next(good, None)
                if i is not None:
                    out.append((doc_id, at, WIDTH - shared[i], ids[before[i]], ats[before[i]]))
                elif len(order):
                    # A long passage can still lead through a place with more edits around it.
                    i = order[0]
                    out.append((doc_id, at, 2 * WIDTH - shared[i], ids[before[i]], ats[before[i]]))
        yield pd.DataFrame(out, columns=["doc_id", "at", "apart", "match_id", "match_at"])


def _closest_earlier(left: DataFrame, places: DataFrame, words: DataFrame) -> DataFrame:
    """For each place of ``left``, all of them among ``places``, the closest earlier
    place with the same hash; one with a similar passage around it goes first."""
    wanted = places.join(left.select("least").distinct(), "least")
    sizes = wanted.groupBy("least").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    marks = left.select("doc_id", "at", F.lit(True).alias("marked")).distinct()
    dealt = wanted.join(sizes, "least").join(marks, ["doc_id", "at"], "left")
    dealt = dealt.withColumn("open", F.col("marked").isNotNull()).withColumn("block", F.pmod(F.xxhash64("doc_id", "at"), "blocks").cast("int"))
    columns = ["least", "at", "open", "blocks", "block"]
    per_text = dealt.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("p")).join(words, "doc_id")
    near = per_text.select("doc_id", "words", *[F.col(f"p.{c}") for c in columns])
    near = stored(near.mapInPandas(_surroundings, "least long, at int, open boolean, blocks int, block int, doc_id long, near binary"), "passage-surroundings")

    place = F.collect_list(F.struct("doc_id", "at", "near"))
    earlier = near.groupBy("least", "block").agg(place.alias("earlier"))
    opened = near.where("open").groupBy("least", "blocks", "block").agg(place.alias("places"))
    # Each block meets every other one of its hash, each in a task of its own.
    meeting = opened.select("least", "places", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = meeting.join(earlier, ["least", "block"]).select("places", "earlier")
    closest = pairs.mapInPandas(_closest, "doc_id long, at int, apart int, match_id long, match_at int")
    best = closest.groupBy("doc_id", "at").agg(F.min(F.struct("apart", "match_id", "match_at")).alias("m"))
    return best.select("doc_id", "at", "m.match_id", "m.match_at")


def _open(links: DataFrame, found: DataFrame) -> DataFrame:
    """The ``links`` whose place is in no passage of ``found`` yet."""
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    inside = F.exists("spans", lambda s: (F.col("at") >= s["start"]) & (F.col("at") + KEY_WORDS <= s["end"]))
    return links.join(spans, "doc_id", "left").where(~F.coalesce(inside, F.lit(False))).select("least", "doc_id", "at")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``match_id``, ``match_start``, ``match_end``
    and ``similarity`` for passages of at least 50 words that are nearly equal to
    one of an earlier document or place. Words are counted from 0; ``end`` is the
    first word after the passage. ``similarity`` is the Jaccard similarity of the
    passages' sets of five-word shingles.

    Each window is compared with the first one that has its smallest hash, which
    settles nearly all copies in one comparison each. Windows still without a
    passage are compared with every earlier window of the same hash, and the passage
    that they share with the closest of those is reported. Null, empty and
    short texts have no passages, and rows without an id are left out. Other
    columns are ignored."""
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", whole_text().alias("text"))
    windows = stored(texts.mapInPandas(_windows, "least long, doc_id long, at int"), "windows")
    firsts = windows.groupBy("least").agg(F.min(F.struct("doc_id", "at")).alias("m"), F.count("*").alias("n")).where("n > 1")
    met = windows.join(firsts.select("least", "m"), "least").where("doc_id != m.doc_id OR at != m.at")
    links = stored(met.select("least", "doc_id", "at", F.col("m.doc_id").alias("match_id"), F.col("m.at").alias("match_at")), "passage-links")

    ids = links.select("doc_id").union(links.select("match_id")).distinct()
    words = stored(texts.join(ids, "doc_id").mapInPandas(_words, "doc_id long, words binary"), "passage-words")
    found = stored(_verified(links, words), "passages-of-firsts")

    left = stored(_open(links, found), "passages-open")
    closest = stored(_closest_earlier(left, links.select("least", "doc_id", "at"), words), "passages-closest")
    first = F.min(F.struct("match_id", "match_start", "match_end", "similarity")).alias("m")
    last = _verified(closest, words).groupBy("doc_id", "start", "end").agg(first).select("doc_id", "start", "end", "m.*")
    return found.unionByName(last).distinct()

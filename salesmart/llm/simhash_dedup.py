"""SimHash near-duplicates with pivot distance tables.

Every text gets a 64-bit fingerprint: a bit is set if it is set in more than
half of its word shingles' hashes. Texts are linked when their fingerprints
differ in few bits.

Fingerprints that differ in at most ``d`` bits agree on all but ``d`` of
``2 * d`` bit blocks, so grouping by each choice of ``d`` blocks brings every
link together in some group. Inside a group, distances to a set of reference
fingerprints (pivots) are computed once; a pair whose distances to any pivot
differ by more than ``d`` is discarded, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.shared import ship_package, stored, whole_text

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 8, dtype=np.uint64)


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text as a signed number; 0 if it has no words.
    Letters A-Z are lower-cased and words end at ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts.tolist(), ends.tolist())), np.uint64, n)
    return int(_majority(hashes).view(np.int64)[0])


def _majority(hashes: np.ndarray) -> np.ndarray:
    """The bits set in over half of the hashes."""
    set_in = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255 * 256):  # sums of 255 rows fit a byte
        bits = np.unpackbits(hashes[i : i + 255 * 256].view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(bits) // 255 * 255
        set_in += bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        set_in += bits[whole:].sum(0, dtype=np.uint8)
    return np.packbits(set_in * 2 > len(hashes), bitorder="little").view(np.uint64)


def group_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the distinct fingerprints of one group as all pairs
    within ``max_bits`` would: a tree for each of their components.

    Each search step compares one fingerprint with those not reached yet, so a
    dense group shrinks at once and memory stays in proportion to the group."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            maybe = np.flatnonzero((np.abs(table[left] - table[at]) <= max_bits).all(1))
            near = maybe[np.bitwise_count(prints[left[maybe]] ^ prints[at]) <= max_bits]
            reached = left[near]
            links += [(at, x) for x in reached]
            queue += reached.tolist()
            left = np.delete(left, near)
    return links


def _link_groups(max_bits: int):
    def link(batches):
        kept = None  # the rows of a group that may go on in the next batch
        for rows in batches:
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            if not len(rows):
                continue
            blocks, keys = rows["blocks"].to_numpy(), rows["key"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (keys[1:] != keys[:-1])])
            kept = rows.iloc[starts[-1] :]
            yield _links(rows["fp"].to_numpy(), starts, max_bits)
        if kept is not None:
            yield _links(kept["fp"].to_numpy(), np.array([0, len(kept)]), max_bits)

    return link


def _links(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within the groups between consecutive starts."""
    out = []
    for i in np.flatnonzero(np.diff(starts) > 1):
        group = prints[starts[i] : starts[i + 1]]
        out += [(group[a], group[b]) for a, b in group_links(group.view(np.uint64), max_bits)]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect distinct fingerprints ``fp`` exactly as all
    pairs that differ in at most ``max_bits`` bits would."""
    ship_package(prints.sparkSession)
    n_blocks = max(2 * max_bits, 1)
    edges = [round(i * 64 / n_blocks) for i in range(n_blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    choices = [sum(c) for c in combinations(masks, n_blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    keyed = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("blocks", "key"))
    grouped = keyed.repartition("blocks", "key").sortWithinPartitions("blocks", "key", "fp")
    return grouped.mapInPandas(_link_groups(max_bits), "a long, b long")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(prints, "long")(text)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits.

    A null or wordless text has fingerprint zero and is linked like any other; a
    text shorter than a shingle is hashed whole. Equal texts always share a
    component. Null ids are ignored when the smallest is chosen. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    marks = stored(docs.select("doc_id", fingerprint_column(whole_text(), shingle_words).alias("fp")), "simhash")
    firsts = marks.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(smallest, "root").select("fp", "component_id")
    return marks.join(by_print, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of near copies,
    unchanged; rows that share that id all stay, and so do rows without an id."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)

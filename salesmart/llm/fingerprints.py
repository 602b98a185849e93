"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once. The hash's top bits choose a bin and every bin
keeps its smallest hash; empty bins borrow from filled ones in a fixed random
order per bin. Of each bin only a few low-order bits are stored, and the share
of bins that agree by chance is taken off when two fingerprints are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import ship_package, whole_text

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
STORED_BITS = 4
FIRST_TRIES = 16
RANGE_ROWS = 1000
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
_DONORS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1).astype(np.int16)


def fingerprint(text: str) -> np.ndarray:
    """The stored bits of every bin. Letters A-Z are lower-cased and words end at
    ASCII white space; a text shorter than a shingle is hashed whole."""
    words = text.encode().lower().split()
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist() if words else [0]
    hashes = np.fromiter((digest(joined[i:j]) for i, j in zip(starts, stops)), np.uint64, n)
    hashes.sort()
    first = np.searchsorted(hashes, _EDGES)
    least = hashes[np.minimum(first, n - 1)]
    filled = (first < n) & (least >> np.uint64(64 - BIN_BITS) == np.arange(BINS, dtype=np.uint64))
    bits = (least & np.uint64((1 << STORED_BITS) - 1)).astype(np.uint8)
    empty = np.flatnonzero(~filled)
    for donors in (_DONORS[:, :FIRST_TRIES], _DONORS):
        tries = filled[donors[empty]]
        found = tries.any(axis=1)
        bits[empty[found]] = bits[donors[empty[found], tries[found].argmax(axis=1)]]
        empty = empty[~found]
    return bits


def packed(bits: np.ndarray) -> str:
    """Hex digits, one per bin."""
    return (bits[::2] << 4 | bits[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingles."""
    chance = 2.0**-STORED_BITS
    return max(0.0, (float((a == b).mean()) - chance) / (1 - chance))


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the next one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    The next document is the one with the next smaller id, and the first after
    the last; its beginning replaces the last third of the edited text. Rows that
    share an id follow each other by their text's hash. A null text counts as
    empty, a null id as the smallest. Other columns are ignored.

    Ids are cut into ranges at quantiles, which are ids of the table. A range is
    read in order by one task, and the one document it lacks, the first of the
    next range, is sent along with it.
    """
    ship_package(docs.sparkSession)
    lowest = -(2**63)
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(lowest)).alias("key"), whole_text().alias("text"))
    rows, top = keyed.agg(F.count("*"), F.max("key")).first()
    parts = max(1, min(rows // RANGE_ROWS, 10_000))
    cuts = keyed.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    ends = sorted({c for c in cuts if c < top}) if parts > 1 else []

    def ranges(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The range of a key, then those that need its row as their last."""
        for keys in batches:
            own = np.searchsorted(np.array(ends, np.int64), keys)
            yield pd.Series([[r] + [r + 1] * (r < len(ends) and ends[r] == k) + [0] * (k == top) for k, r in zip(keys.tolist(), own.tolist())])

    sent = keyed.select("*", F.posexplode(F.pandas_udf(ranges, "array<int>")("key")).alias("borrowed", "part"))
    ordered = sent.repartition(len(ends) + 1, "part").sortWithinPartitions("part", F.col("borrowed") > 0, F.desc("key"), F.xxhash64("text"))
    return ordered.select("doc_id", "text", "part", (F.col("borrowed") > 0).alias("borrowed")).mapInPandas(_compare, RESULT)


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting = None  # a document whose next one has not come yet
    for batch in batches:
        out = []
        for doc_id, text, part, borrowed in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["part"], batch["borrowed"]):
            if borrowed and (waiting is None or waiting[0] != part):
                continue
            bits = fingerprint(text)
            if waiting is not None and waiting[0] == part:
                _, own_id, own, own_bits = waiting
                edited = edited_text(own, text)
                edited_bits = fingerprint(edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                out.append((own_id, len(own), digest, packed(own_bits), packed(edited_bits), likeness(own_bits, edited_bits), likeness(own_bits, bits)))
            waiting = None if borrowed else (part, doc_id, text, bits)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")]).astype({"doc_id": "Int64"})

"""Exact deduplication by composable polynomial fingerprints.

A text's UTF-8 bytes are the coefficients of a polynomial that is evaluated
modulo two primes. Chunks of a text are hashed on their own and combined by
length-shifted arithmetic, ``H(a + b) = H(a) + B**len(a) * H(b)``, so a huge
text never needs one long pass. Texts whose fingerprint and length agree are
then compared chunk by chunk; only those that agree in every chunk are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import ship_package, stored, whole_text

CHUNK = 4096  # 255 * 2**31 * 4096 < 2**53: float64 dot products stay exact
COMPARE_BYTES = 65536
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)


def _powers(base: int, prime: int) -> np.ndarray:
    out, x = np.empty(CHUNK), 1
    for i in range(CHUNK):
        out[i] = x
        x = x * base % prime
    return out


_POWERS = np.stack([_powers(b, p) for b, p in zip(BASES, PRIMES)], axis=1)


def chunk_hashes(data: np.ndarray) -> np.ndarray:
    """Both hashes of every chunk of a byte array, the last one zero-padded."""
    if len(data) <= CHUNK:
        return (data.astype(np.float64) @ _POWERS[: len(data)])[None, :] % PRIMES
    padded = np.zeros(-(-len(data) // CHUNK) * CHUNK, np.uint8)
    padded[: len(data)] = data
    parts = padded.reshape(-1, CHUNK)
    step = 256  # 8 MB of float64 at a time, however long the text
    return np.concatenate([parts[i : i + step].astype(np.float64) @ _POWERS % PRIMES for i in range(0, len(parts), step)])


def combine(first: tuple[int, ...], length: int, second: tuple[int, ...]) -> tuple[int, ...]:
    """Hashes of a concatenation, from those of its parts and the first's length."""
    return tuple((a + pow(b, length, p) * c) % p for a, b, p, c in zip(first, BASES, PRIMES, second))


def text_fingerprint(data: bytes) -> int:
    """62-bit polynomial fingerprint of a byte string."""
    parts = chunk_hashes(np.frombuffer(data, np.uint8)).astype(np.int64).tolist()
    total = tuple(parts[-1])
    for part in reversed(parts[:-1]):
        total = combine(tuple(part), CHUNK, total)
    return int(total[0]) << 31 | int(total[1])


def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Batch function: texts to fingerprints."""
    for texts in batches:
        yield pd.Series([text_fingerprint(t.encode()) for t in texts], dtype="int64")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    A null text equals the empty one. Rows that share a ``doc_id`` count
    separately; if they also share a text, each of them is its group's kept row
    when the id is the largest. A null id is the smallest. No rows in, no rows
    out. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    hashed = F.pandas_udf(fingerprints, "long")
    text = docs.select("doc_id", whole_text().alias("text"))
    marks = stored(text.select(
        "doc_id", hashed("text").alias("fp"), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"),
    ), "exact-marks")

    key = ["fp", "n_bytes"]
    repeated = marks.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    suspects = marks.join(repeated, key).select("doc_id", *key).distinct()
    differing = _differing(text, suspects).select(*key, F.lit(True).alias("differs"))
    groups = marks.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).join(differing, key, "left")
    equal = marks.join(groups.where("differs IS NULL").drop("differs"), key)
    # Texts that collide without being equal are told apart by their digest.
    apart = [*key, "text_sha256"]
    collided = marks.join(differing.drop("differs"), key)
    split = collided.join(collided.groupBy(*apart).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), apart)
    return equal.unionByName(split).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def _differing(text: DataFrame, suspects: DataFrame) -> DataFrame:
    """Fingerprints whose texts differ in some chunk. The smallest and largest
    chunk at each place are combined before the shuffle, so a text with any
    number of copies costs one chunk row per task."""
    same_id = text["doc_id"].eqNullSafe(suspects["doc_id"])
    data = text.join(suspects, same_id).select("fp", "n_bytes", F.col("text").cast("binary").alias("data"))
    data = data.where(F.octet_length("data") == F.col("n_bytes"))
    places = F.sequence(F.lit(0), F.floor((F.greatest(F.col("n_bytes"), F.lit(1)) - 1) / COMPARE_BYTES).cast("int"))
    chunks = data.select("fp", "n_bytes", "data", F.explode(places).alias("place"))
    chunk = F.substring("data", F.col("place") * COMPARE_BYTES + 1, F.lit(COMPARE_BYTES))
    spread = chunks.select("fp", "n_bytes", "place", chunk.alias("chunk")).groupBy("fp", "n_bytes", "place").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return spread.where("low != high").select("fp", "n_bytes").distinct()

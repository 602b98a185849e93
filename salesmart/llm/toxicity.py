"""Toxicity scores from compression distances.

Two zstandard dictionaries are built from labelled text: one of words that are
frequent in ordinary documents, one that also holds the words far more common in
toxic ones. A window that is one word long is compressed with both. How much
the toxic dictionary shortens it, for a window of that length, is evidence whose
weight is calibrated on further labelled documents, as is the step from a
document's strongest evidence to a probability.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.labelled import labelled_sample
from salesmart.llm.shared import ship_package, whole_text

#: Labelled documents of each class to fit on, half for the dictionaries.
SAMPLE = 8000
TOXIC_AT = 0.7
ORDINARY_WORDS = 1500
TOXIC_WORDS = 3000
MIN_DOCS = 4
MIN_LIFT = 10
STRONGEST = 3
#: Begins and ends every window, and ends both dictionaries. Its matches make the
#: block compressible, so that the fixed costs of a frame don't hide a short
#: word's, and keep words out of the last bytes, where no match may begin.
CARRIER = b"0123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CACHED_WORDS = 500_000


class Distances:
    """Compressed lengths of words under the ordinary and the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [self._compressor(d) for d in (ordinary, ordinary + toxic)]
        self.cells: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, min_match=4, window_log=16, hash_log=14, chain_log=14, search_log=6, write_content_size=0, write_dict_id=0, write_checksum=0,
        )
        data = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)

    def of(self, text: str) -> set[int]:
        """A document's distinct cells: window length and both compressed lengths."""
        words = set(text.encode().lower().split())
        new = list(words.difference(self.cells))
        if new:
            if len(self.cells) > CACHED_WORDS:
                self.cells.clear()
                new = list(words)
            windows = [CARRIER + b" " + w + b" " + CARRIER for w in new]
            sizes = np.fromiter(map(len, windows), np.uint64, len(windows))
            segments = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1).astype(np.uint64).tobytes()
            both = [[len(x) for x in c.multi_compress_to_buffer(zstandard.BufferWithSegments(b"".join(windows), segments), threads=1)] for c in self.compressors]
            for word, size, plain, toxic in zip(new, sizes.tolist(), *both):
                self.cells[word] = min(size - 2 * len(CARRIER), 31) << 16 | min(plain, 255) << 8 | min(toxic, 255)
        return {self.cells[w] for w in words}


_distances: dict[int, Distances] = {}


def _worker_distances(ordinary: bytes, toxic: bytes) -> Distances:
    """This worker's compressors and results, kept between tasks."""
    key = zlib.crc32(toxic, zlib.crc32(ordinary))
    if key not in _distances:
        _distances.clear()
        _distances[key] = Distances(ordinary, toxic)
    return _distances[key]


def build_dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the ordinary dictionary and of the toxic one's addition, most
    frequent words last, where matches are cheapest."""
    n = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))
    lifted = (F.col("toxic") >= MIN_DOCS) & (F.col("toxic") / n.get(1, 1) > MIN_LIFT * (F.col("ordinary") + 0.1) / n.get(0, 1))
    toxic = counts.where(lifted).orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()
    ordinary = counts.where(~lifted).orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS).collect()
    join = lambda rows: b"".join(b" " + r["word"].encode() for r in reversed(rows)) + b" "
    return join(ordinary), join(toxic)


def evidence(cells: set[int], weights: dict[int, float]) -> float:
    """Sum of a document's strongest positive weights."""
    return sum(sorted((max(weights.get(c, 0.0), 0.0) for c in cells), reverse=True)[:STRONGEST])


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by damped Newton steps."""
    a = np.stack([x, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from 0.7).

    Only labels of rows that are not held out are learned from: those whose
    CRC-32 of the id, as text, leaves no 1 when divided by three. A null text
    counts as empty; an empty text has no evidence and gets the lowest score. A
    null id is not held out. Without labels of both classes every score is 0.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    usable = (fold != 1) & F.col("toxic").isin(0, 1)
    known = labelled_sample(docs, labels, F.col("toxic"), sample, usable)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    ordinary, toxic = build_dictionaries(known.where(half == 0))

    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distances = _worker_distances(ordinary, toxic)
        for texts in batches:
            yield pd.Series([sorted(distances.of(t)) for t in texts])

    seen = known.where(half == 1).select("label", F.pandas_udf(cells, "array<int>")("text").alias("cells")).toPandas()
    slope, intercept, weights = 0.0, -30.0, {}
    y = seen["label"].to_numpy(float)
    if 0 < y.sum() < len(y):
        counts: dict[int, list[int]] = {}
        for label, found in zip(seen["label"], seen["cells"]):
            for c in found:
                counts.setdefault(int(c), [0, 0])[label] += 1
        weights = {c: math.log((t + 0.5) / (y.sum() + 1)) - math.log((o + 0.5) / (len(y) - y.sum() + 1)) for c, (o, t) in counts.items()}
        slope, intercept = fit_curve(np.array([evidence(set(map(int, c)), weights) for c in seen["cells"]]), y)
        # The sample cuts the larger class; its odds are put back to those of all labels.
        of_all = {r["toxic"]: max(1.0, r["count"] / sample) for r in labels.where("doc_id IS NOT NULL").where(usable).groupBy("toxic").count().collect()}
        intercept += math.log(of_all[1] / of_all[0])

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distances = _worker_distances(ordinary, toxic)
        for texts in batches:
            x = np.array([evidence(distances.of(t), weights) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * x + intercept, -30, 30))))

    scored = docs.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), F.pandas_udf(score, "double")(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))

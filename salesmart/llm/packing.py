"""Packing documents into fixed windows with a controlled source mixture.

Each source is a queue of documents in shuffled order, cut into segments. In
every round a source's deficit counter grows by its quantum, its share of one
window, and it serves segments while the counter covers them; the rest is
carried over. A segment therefore leaves its queue in the first round whose
accumulated quantum reaches the segment's end, which is a division and needs no
loop: rounds of all sources are planned in parallel, deficits carry across
windows and partitions alike, and windows are filled from the rounds in order
without gaps.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import block_bits, hash_block, running_total, ship_package, stored, whole_text

WINDOW = 4096
SEGMENT = 256
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: How special tokens begin.
SPECIAL = b"<|"
PLAIN_WORD = re.compile(rb"[a-z]+")
#: A word whose last letter is ASCII, and the ASCII punctuation after it. An
#: apostrophe there may belong to a contraction.
ENDED_WORD = re.compile(rb"(.*[a-z])([!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*)", re.DOTALL)
#: Words a worker remembers the ids of; beyond it, it starts afresh.
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Ids of texts under a lower-casing tokenizer that drops white space and
    splits words into runs of letters and runs of punctuation.

    Words repeat, so their ids are remembered and a text is put together from
    its words' ids. A word that ends in punctuation is put together from the
    word without it and the punctuation."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.ids: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        data = text.encode()
        # Special tokens are matched before lower-casing and are case-sensitive.
        words = data.split() if SPECIAL in data else data.lower().split()
        new = set(words).difference(self.ids)
        if new:
            if len(self.ids) > CACHED_WORDS:
                self.ids.clear()
                new = set(words)
            ended = {w: m.groups() for w in new if SPECIAL not in w and (m := ENDED_WORD.fullmatch(w))}
            parts = {p for pair in ended.values() for p in pair} | (new - ended.keys())
            self._learn(parts.difference(self.ids))
            self.ids.update((w, self.ids[head] + self.ids[tail]) for w, (head, tail) in ended.items())
        return b"".join(map(self.ids.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        rest = []
        for w in words:
            if PLAIN_WORD.fullmatch(w):  # one run of letters: nothing to normalise or split
                self.ids[w] = np.array([t.id for t in self.model.tokenize(w.decode())], "<u4").tobytes()
            else:
                rest.append(w)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.ids.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, found))


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """This worker's encoder, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``source``, ``n`` and ``ids`` (little-endian, 16 bits
    each if the vocabulary allows, else 32) of every document, end id included."""
    spark = docs.sparkSession
    ship_package(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition.value)
        for texts in batches:
            yield pd.Series([np.frombuffer(encoder.encode(t) + end, "<u4").astype("<u2").tobytes() for t in texts], dtype=object)

    ids = docs.select("doc_id", "source", F.pandas_udf(encode, "binary")(whole_text()).alias("ids"))
    return ids.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", (F.octet_length("ids") / 2).cast("long").alias("n"), "ids")


def plan_segments(lengths: DataFrame, rows: int, tokens: int, weights: Mapping[str, float] | None = None, window: int = WINDOW, segment: int = SEGMENT) -> DataFrame:
    """``(row, first, length, position)`` for every segment of ``lengths(row,
    doc_id, source, n)``: its place in its document and in the packed stream.

    ``weights`` are the sources' shares of a window (missing ones count 0 and
    are served last); by default a source's share is its share of all tokens, so
    that every queue lasts to the end."""
    h = F.xxhash64("doc_id", "source")
    queued = running_total(lengths.withColumn("h", h).withColumn("part", hash_block(F.col("h"), block_bits(rows))), "n", ["source"], "part", ["h", "doc_id", "n"], "before")
    totals = lengths.groupBy("source").agg(F.sum("n").alias("source_n"))
    if weights is None:
        share = F.col("source_n") / max(tokens, 1)
    else:
        whole = sum(weights.values())
        known = F.create_map(*[F.lit(x) for k, v in weights.items() for x in (k, v / whole)])
        share = F.greatest(F.coalesce(F.try_element_at(known, F.col("source")), F.lit(0.0)), F.lit(1e-9))
    quanta = totals.select(F.col("source").alias("s"), (share * window).alias("quantum"))
    queues = queued.join(quanta, F.col("source").eqNullSafe(F.col("s")))
    cut = queues.select("row", "source", "n", "before", "quantum", F.explode(F.expr(f"sequence(0L, n - 1, {segment}L)")).alias("first"))
    length = F.least(F.col("n") - F.col("first"), F.lit(segment).cast("long"))
    served = cut.select("row", "source", "first", length.alias("length"), (F.col("before") + F.col("first")).alias("at"), F.ceil((F.col("before") + F.col("first") + length) / F.col("quantum")).alias("round"))
    rounds_together = 1 << block_bits(tokens // window + 1)
    blocks = served.withColumn("rounds", F.floor(F.col("round") / rounds_together))
    return running_total(blocks, "length", [], "rounds", ["round", "source", "at"], "position").select("row", "first", "length", "position")


def join_segments(segments: list[tuple[int, int, int]], window: int) -> Iterator[tuple[int, int, int]]:
    """``(first, length, position)`` pieces of one document: neighbours in both
    the document and the stream are joined, then cut at window ends."""
    joined: list[list[int]] = []
    for first, length, position in sorted(segments):
        if joined and joined[-1][2] + joined[-1][1] == position:
            joined[-1][1] += length
        else:
            joined.append([first, length, position])
    for first, length, position in joined:
        while length > 0:
            take = min(length, window - position % window)
            yield first, take, position
            first, length, position = first + take, length - take, position + take


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, weights: Mapping[str, float] | None = None, window: int = WINDOW, segment: int = SEGMENT, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a window: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that window and, unless ``with_ids`` is off,
    the piece's ``ids`` as little-endian unsigned 32-bit numbers.

    Every document ends with the end id and is packed whole, each id in exactly
    one piece; a null or empty text is its end id alone. Only the last window can
    be short. Repeated rows are packed as often as they appear, and a null source
    is a queue of its own. ``window`` must be at least ``segment``. Other columns
    are ignored.
    """
    tokens = stored(tokenized(docs, tokenizer_dir), "tokens")
    lengths = tokens.select("row", "doc_id", "source", "n")
    rows, total = lengths.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    plan = plan_segments(lengths, rows, total, weights, window, segment)
    by_row = plan.groupBy("row").agg(F.collect_list(F.struct("first", "length", "position")).alias("segments"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if with_ids else [])]

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, n, data, segments in zip(batch["doc_id"], batch["n"], batch["ids"], batch["segments"]):
                ids = np.frombuffer(data, "<u2").astype("<u4")
                for first, length, at in join_segments([(s["first"], s["length"], s["position"]) for s in segments], window):
                    piece = ids[first : first + length].tobytes()
                    out.append((doc_id, first, length, zlib.crc32(piece), n, at // window, at % window, piece)[: len(columns)])
            frame = pd.DataFrame(out, columns=columns)
            yield frame.astype({"doc_id": "Int64"})

    kinds = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in columns)
    return tokens.select("row", "doc_id", "n", "ids").join(by_row, "row").drop("row").mapInPandas(slices, kinds)

"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import stored, whole_text


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, most: int, usable: Column | None = None) -> DataFrame:
    """``(text, label)`` of up to ``most`` labelled documents per label value, the
    first by a hash of their id. ``most`` bounds what is broadcast and fitted."""
    known = labels.select("doc_id", label.alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    known = known if usable is None else known.where(usable)
    values = sorted(r[0] for r in known.select("label").distinct().collect())
    chosen = known.limit(0)
    for value in values:
        chosen = chosen.unionByName(known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    return stored(texts.select("text", "label"), "labelled")

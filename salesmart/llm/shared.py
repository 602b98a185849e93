"""Helpers the corpus operators share: shipping code to executors, stored
intermediate tables, distributed running totals."""

from __future__ import annotations

import math
import os
import tempfile
import zipfile
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import salesmart
from salesmart.session import scratch_path

_shipped: set[str] = set()
#: Whether Spark deletes the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Workers that import it keep module state (tokenizer caches) between tasks,
    which functions pickled by value would lose."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(salesmart.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="salesmart-code-"), "salesmart.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.join("salesmart", os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back: its
    lineage ends there, so a lost executor costs a re-read, and later uses do
    not compute it again. Its shuffle files are deleted as soon as it is written, so
    that those of one step at most take up disk at a time."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, a null one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def in_groups(texts: Iterable[str], letters: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``letters`` letters each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text) + 1
        if size > letters:
            yield group
            group, size = [], 0
    if group:
        yield group


def small_batches(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches that hold about ``letters`` letters of ``text``, and their
    texts, to bound what a worker holds at once."""
    for batch in batches:
        done = 0
        for texts in in_groups(batch.column("text").to_pylist(), letters):
            yield batch.slice(done, len(texts)), texts
            done += len(texts)


def block_bits(rows: int) -> int:
    """Bits of a hash that split ``rows`` rows into about sqrt(rows) blocks of
    about sqrt(rows) rows, so that neither level of a two-level sum is large."""
    return max(1, math.ceil(math.log2(max(rows, 1)) / 2))


def hash_block(key: Column, bits: int) -> Column:
    """The top bits of a 64-bit hash: blocks that follow the hash's order."""
    return F.shiftright(key, 64 - bits)


def running_total(df: DataFrame, value: str, group: Sequence[str], block: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its
    group, ordered by ``block`` and then ``order``.

    No task sees a whole group: block sums are taken with map-side combining
    and summed per group (one row per block), and only rows of one block are
    ordered together."""
    keys = [*group, block]
    ordered = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_block_sum"))
    bases = sums.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.coalesce(F.sum("_block_sum").over(ordered), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    joined = rows.join(bases, same)
    return joined.withColumn(name, F.col("_base") + F.col("_inside")).drop("_base", "_inside", *[f"_b_{k}" for k in keys])

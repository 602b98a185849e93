"""Validate raw lines of files not yet staged, resumably.

A run takes the raw lines of pending files (files loaded since their last
``staged_files`` row, if any), replaces those files' rows in the reject table, appends staging rows for
keys not yet stored, and only then marks the files as staged. Every step is
keyed by file or by staging key, so a run stopped anywhere and started again
ends with the same tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_key
from salesmart.operators.validation import classify, insert_if_absent, rejected_lines, typed_lines
from salesmart.plans.store import (
    LOADED_FILES,
    RAW,
    REJECTED,
    STAGED_FILES,
    STAGING,
    Warehouse,
    rows_of_files,
    run_together,
)
from salesmart.schemas import STAGING_KEY

# The anti join also matches on the invoice month (a function of the key), so
# Spark prunes the stored staging partitions to the months a batch touches.
PRUNED_KEY = ("invoice_month", *STAGING_KEY)


@dataclass
class ValidateResult:
    classified: DataFrame  # the validated raw lines with reject_reason
    staged_before: int  # rows in staging when the run began

    def counts(self, wh: Warehouse) -> Row:
        """Lines valid and rejected, before deduplication, and rows added to staging."""
        added = wh.read(STAGING).count() - self.staged_before
        return self.classified.agg(
            F.count_if(F.col("reject_reason").isNull()).alias("rows_valid"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
            F.lit(added).alias("rows_staged"),
        ).first()


def pending_files(wh: Warehouse, only: Sequence[str] | None = None) -> DataFrame:
    """``source_file`` and ``last_row_seq`` of files whose latest load has not been
    validated. A file loaded again, as after a stop before its log row, is
    pending again, since its lines may have changed."""
    files = wh.read(LOADED_FILES).groupBy("source_file").agg(F.max("last_row_seq").alias("last_row_seq"))
    if only is not None:
        files = files.where(F.col("source_file").isin(list(only)))
    marks = wh.read(STAGED_FILES).select(F.col("source_file").alias("marked"), F.col("last_row_seq").alias("up_to"))
    covered = F.coalesce(F.col("up_to") >= F.col("last_row_seq"), F.lit(True))
    return files.join(marks, (F.col("source_file") == F.col("marked")) & covered, "left_anti")


def stage_rows(classified: DataFrame) -> DataFrame:
    """Typed passing lines with the staging partition column."""
    typed = typed_lines(classified)
    return typed.withColumn("invoice_month", month_key(F.col("invoice_date")))


def write_rejects(wh: Warehouse, classified: DataFrame, files: DataFrame | None = None) -> None:
    """Replace the reject rows of the validated files. Of ``files``
    those that were loaded before lose theirs even if no line is bad any more."""
    again = None
    if files is not None:
        loads = wh.read(LOADED_FILES).groupBy("source_file").agg(F.count(F.lit(1)).alias("loads"))
        again = loads.where(F.col("loads") > 1).join(files, "source_file", "left_semi")
    wh.overwrite_partitions(rejected_lines(classified), REJECTED, emptied=again)


def stored_keys(wh: Warehouse, classified: DataFrame) -> DataFrame:
    """Stored staging rows in the invoice months the batch can touch.

    The months of every parseable invoice time in the batch (a superset of
    the months its staged rows fall in) are collected first -- at most one row
    per calendar month, computed from the invoice_date column alone -- and
    become a partition filter, so the anti join reads only those stored
    partitions. (Dynamic partition pruning does not apply to anti joins.)
    """
    if not wh.exists(STAGING):
        return wh.read(STAGING)
    months_df = classified.select(month_key(F.col("invoice_ts")).alias("m")).where(F.col("m").isNotNull())
    months = [r[0] for r in months_df.distinct().collect()]
    return wh.read(STAGING).where(F.col("invoice_month").isin(months))


def write_staging(wh: Warehouse, classified: DataFrame) -> None:
    """Append staging rows for keys not stored yet; stored rows win, and among new
    lines of one key the first to arrive."""
    fresh = insert_if_absent(stage_rows(classified), stored_keys(wh, classified), PRUNED_KEY)
    wh.append(fresh, STAGING)


def mark_staged(wh: Warehouse, files: DataFrame) -> None:
    wh.append(files, STAGED_FILES)


def validate_lines(wh: Warehouse, lines: DataFrame, files: DataFrame) -> ValidateResult:
    """Validate ``lines`` (raw lines of exactly ``files``): replace the files'
    rejects, append new staging keys, then mark the files as staged.

    Each write classifies the lines again rather than caching them: the parse
    is a column-pruned scan plus cheap expressions, while caching every raw
    and parsed column costs more than it saves.
    """
    classified = classify(lines)
    # Rejects and staging are keyed independently, so they are written
    # concurrently; the files are marked only after both are stored.
    staged_before = wh.read(STAGING).count() if wh.exists(STAGING) else 0
    run_together(lambda: write_rejects(wh, classified, files), lambda: write_staging(wh, classified))
    mark_staged(wh, files)
    return ValidateResult(classified, staged_before)


def validate_pending(wh: Warehouse, only: Sequence[str] | None = None) -> ValidateResult | None:
    """Validate every pending file (or the pending ones among ``only``).
    Returns None when nothing is pending."""
    files = wh.materialize(pending_files(wh, only), "pending")
    return validate_lines(wh, pending_lines(wh, files), files) if not files.isEmpty() else None


def pending_lines(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Raw lines of ``files``, reading only their raw partitions."""
    return rows_of_files(wh.read(RAW), files)

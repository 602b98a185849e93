"""Validate the quarantine again after the rules accept more than before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import us_or_iso_timestamp
from salesmart.operators.validation import TimeParser, classify, insert_if_absent, rejected_lines
from salesmart.plans.store import REJECTED, STAGING, Warehouse
from salesmart.plans.transform import rebuild_star_schema
from salesmart.plans.validate import PRUNED_KEY, stage_rows, stored_keys


def replay_quarantine(wh: Warehouse, time: TimeParser = us_or_iso_timestamp) -> DataFrame:
    """Validate every rejected line again, reading invoice times with ``time``.

    Lines that pass leave the quarantine and are staged unless their key is taken;
    stored rows win, then the first to arrive. The others get the reason that now
    applies. Only files with a changed line are written. Returns the lines that
    passed, with ``staged`` telling whether the line was added.

    A job that stops before the quarantine is written finds its lines staged when it
    runs again, and then takes them out."""
    rejected = wh.read(REJECTED)
    classified = wh.materialize(classify(rejected.withColumnRenamed("reject_reason", "old_reason"), time=time), "replayed")
    passing = stage_rows(classified)
    fresh = wh.materialize(insert_if_absent(passing, stored_keys(wh, classified), PRUNED_KEY), "replay-staged")
    added = fresh.select("source_file", "row_seq", "line_no", F.lit(True).alias("added"))
    same = [passing[c].eqNullSafe(added[c]) for c in ("source_file", "row_seq", "line_no")]
    report = passing.join(added, same, "left").select(*[passing[c] for c in passing.columns], F.coalesce("added", F.lit(False)).alias("staged"))
    report = wh.materialize(report, "replay-report")
    if report.isEmpty():
        return report
    wh.append(fresh, STAGING)
    changed = classified.where(~F.col("reject_reason").eqNullSafe(F.col("old_reason"))).select("source_file").distinct()
    still = rejected_lines(classified.join(changed, "source_file", "left_semi"))
    wh.overwrite_partitions(still, REJECTED, emptied=changed)
    rebuild_star_schema(wh)
    return report

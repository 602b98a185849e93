"""How far customers' measures have moved between two moments."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import elapsed_days
from salesmart.operators.running import exclusive_running_sum
from salesmart.session import scratch_path

MEASURES = ("recency_days", "frequency", "monetary")
BINS = 10
#: Shares below this count as this, so that an empty bin has a finite index.
LEAST_SHARE = 0.0001


def snapshot(sales: DataFrame, moment: Column) -> DataFrame:
    """Recency, frequency and monetary value at ``moment`` of each customer who had
    bought by then, from rows with ``invoice_date``, ``invoice_no`` and ``revenue``."""
    customers = sales.where(F.col("invoice_date") <= moment).groupBy("customer_id").agg(
        F.max("invoice_date").alias("last"), F.count_distinct("invoice_no").alias("frequency"), F.sum("revenue").alias("monetary")
    )
    return customers.select(elapsed_days(F.col("last"), moment).alias("recency_days"), "frequency", "monetary")


def value_counts(customers: DataFrame, name: str) -> DataFrame:
    """``(measure, value, n)``: how many customers have each value, in column ``name``."""
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(26,2)").alias("value")) for m in MEASURES]
    long = customers.select(F.inline(F.array(*values)))
    return long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias(name))


def stability_index(counts: DataFrame) -> DataFrame:
    """Population stability index per measure, from ``counts(measure, value, baseline,
    current)``, one row per distinct value.

    Bins are the baseline's tenths, from the number of customers below each value; a
    running sum over ranges of values finds it without gathering them in one task."""
    parts = counts.sparkSession.sparkContext.defaultParallelism
    totals = {r["measure"]: (r["b"], r["c"]) for r in counts.groupBy("measure").agg(F.sum("baseline").alias("b"), F.sum("current").alias("c")).collect()}
    rows = []
    for measure in MEASURES:
        before, now = totals.get(measure, (0, 0))
        if not before:
            rows.append((measure, 0, now, None))
            continue
        ranked = exclusive_running_sum(counts.where(F.col("measure") == measure).select("value", "baseline", "current"), "value", "baseline", parts)
        # A value lies above cut k if a tenth k or more of the baseline lies strictly below it.
        tenth = F.least(F.floor(F.col("offset") * BINS / before), F.lit(BINS - 1))
        bins = {r["bin"]: (r["b"], r["c"]) for r in ranked.groupBy(tenth.alias("bin")).agg(F.sum("baseline").alias("b"), F.sum("current").alias("c")).collect()}
        rows.append((measure, before, now, _index(bins, before, now)))
    return counts.sparkSession.createDataFrame(rows, "measure string, baseline_customers long, current_customers long, psi double")


def _index(bins: dict[int, tuple[int, int]], before: int, now: int) -> float:
    index = 0.0
    for i in range(BINS):
        b, c = bins.get(i, (0, 0))
        b, c = max(b / before, LEAST_SHARE), max(c / now, LEAST_SHARE)
        index += (c - b) * math.log(c / b)
    return index


def customer_drift(sales: DataFrame, days: int) -> DataFrame:
    """Stability index of every measure between ``days`` days before the latest sale
    and that sale, with the number of customers at each. Without customers at the
    earlier moment the index is null."""
    latest = sales.agg(F.max("invoice_date")).scalar()
    earlier = latest - F.expr(f"INTERVAL {days} DAYS")
    baseline, current = value_counts(snapshot(sales, earlier), "baseline"), value_counts(snapshot(sales, latest), "current")
    joined = baseline.join(current, ["measure", "value"], "full").na.fill(0, ["baseline", "current"])
    # Both snapshots feed several sums, so the counts are written once.
    path = scratch_path(sales.sparkSession, "drift-counts")
    joined.write.parquet(path)
    return stability_index(sales.sparkSession.read.parquet(path))

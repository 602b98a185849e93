"""Customers as they were at any time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_key
from salesmart.functions.labels import segment
from salesmart.session import scratch_path

MONTH = ["customer_id", "month"]


def _order_steps(sales: DataFrame) -> DataFrame:
    """When each customer's second and fifth invoice began, where segments change."""
    first = sales.groupBy("customer_id", "invoice_no").agg(F.min("invoice_date").alias("began"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("began", "invoice_no"))
    few = first.withColumn("place", place).where(F.col("place") <= 5)
    at = lambda n: F.max(F.when(F.col("place") == n, F.col("began")))
    return few.groupBy("customer_id").agg(at(2).alias("second"), at(5).alias("fifth"))


def _with_neighbour(rows: DataFrame, value: Column, name: str, earlier: bool) -> DataFrame:
    """``rows(customer_id, month, at, ...)`` with ``value`` of the customer's row just
    before or after. Rows are ordered within months, and months by one row each, so
    that no task sorts all rows of a large customer."""
    inside, across = Window.partitionBy(*MONTH).orderBy("at"), Window.partitionBy("customer_id").orderBy("month")
    step, edge = (F.lag, F.max_by) if earlier else (F.lead, F.min_by)
    ends = rows.groupBy(*MONTH).agg(edge(value, "at").alias("_edge"))
    beyond = ends.select(*MONTH, step("_edge").over(across).alias("_beyond"))
    near = rows.withColumn("_near", step(value).over(inside)).join(beyond, MONTH)
    return near.withColumn(name, F.coalesce("_near", "_beyond")).drop("_near", "_beyond")


def customer_history(staged: DataFrame) -> DataFrame:
    """One row per version of a customer: ``country`` and ``customer_segment`` held from
    ``valid_from`` until just before ``valid_to``, null for the present version.

    At an invoice time the country is that of its last-arrived line, and the segment
    counts the invoices begun by then. A state that comes back is a new version."""
    path = scratch_path(staged.sparkSession, "history-sales")
    staged.select("customer_id", "invoice_no", "invoice_date", "country", "row_seq").write.parquet(path)
    sales = staged.sparkSession.read.parquet(path)
    times = sales.groupBy("customer_id", F.col("invoice_date").alias("at")).agg(F.max_by("country", "row_seq").alias("country"))
    orders = F.when(F.col("at") >= F.col("fifth"), 5).when(F.col("at") >= F.col("second"), 2).otherwise(1)
    states = times.join(_order_steps(sales), "customer_id").select(
        "customer_id", month_key(F.col("at")).alias("month"), "at", F.struct("country", segment(orders).alias("customer_segment")).alias("state")
    )
    before = _with_neighbour(states, F.col("state"), "before", earlier=True)
    versions = before.where(~F.col("state").eqNullSafe(F.col("before"))).select("customer_id", "month", "at", "state")
    ended = _with_neighbour(versions, F.col("at"), "valid_to", earlier=False)
    return ended.select("customer_id", F.col("at").alias("valid_from"), "valid_to", "state.country", "state.customer_segment")

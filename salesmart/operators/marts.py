"""Customer RFM and monthly revenue marts, built from staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import elapsed_days, month_key
from salesmart.functions.labels import repeat_flag, segment
from salesmart.schemas import MONEY_SUM


def customer_rfm(summary: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer from
    :func:`salesmart.operators.warehouse.customer_summary`.

    Recency counts whole days to the latest invoice time of all staging rows,
    not to today. That global maximum is a scalar subquery over the (already
    aggregated) summary, so no join or driver round trip is involved.
    """
    latest = summary.agg(F.max("last_ts")).scalar()
    return summary.select(
        "customer_id",
        elapsed_days(F.col("last_ts"), latest).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("monetary"),
        repeat_flag(F.col("orders")).alias("is_repeat_customer"),
        segment(F.col("orders")).alias("segment"),
    )


def sales_monthly(staged: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average order value per invoice month.
    An invoice with lines in two months counts in both."""
    return summarize_months(staged.select(month_key(F.col("invoice_date")).alias("month_key"), "invoice_no", "revenue"))


def summarize_months(parts: DataFrame) -> DataFrame:
    """The same from :func:`salesmart.operators.warehouse.invoice_parts`."""
    monthly = parts.groupBy("month_key").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("invoice_no").alias("order_count"),
    )
    return monthly.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("order_count"))

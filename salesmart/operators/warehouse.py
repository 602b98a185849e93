"""Star schema: four dimensions and the sales fact, built from staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key, month_key, month_name, weekday_name
from salesmart.functions.labels import segment
from salesmart.operators.validation import keep_first
from salesmart.schemas import FACT_KEY, MONEY_SUM

# An arrival number followed by twelve digits for the line of a file sent again.
ARRIVAL = "decimal(32,0)"
LINES_PER_PLACE = 10**12

FACT_COLUMNS = ("invoice_no", "customer_id", "stock_code", "date_key", "country", "quantity", "unit_price", "revenue")


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per calendar date with sales; no gap filling."""
    days = staged.select(date_key(F.col("invoice_date")).alias("date_key")).distinct()
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        month_name(F.col("date_key")).alias("month_name"),
        F.quarter("date_key").alias("quarter"),
        weekday_name(F.col("date_key")).alias("day_of_week"),
    )


def dim_geography(staged: DataFrame) -> DataFrame:
    """Distinct countries, compared exactly; the region is a copy of the country."""
    return staged.select("country").distinct().withColumn("region", F.col("country"))


def description_counts(staged: DataFrame) -> DataFrame:
    """Lines per (stock_code, description), NULL descriptions included.

    Counting pairs first bounds the per-code state by its number of distinct
    descriptions and lets a hot code be pre-aggregated in every map task.
    """
    return staged.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("lines"))


def _most_frequent_description() -> F.Column:
    # Non-null first, then most lines, then the lowest text in code-point order.
    rank = F.struct(F.col("description").isNull(), -F.col("lines"), F.col("description"))
    return F.min_by("description", rank)


def products(counts: DataFrame) -> DataFrame:
    """Each stock code of :func:`description_counts` with its most frequent non-null
    description (ties to the lowest text); NULL when all of the code's lines lack one."""
    return counts.groupBy("stock_code").agg(_most_frequent_description().alias("description"))


def dim_product(staged: DataFrame) -> DataFrame:
    """Product dimension, one row per staged stock code."""
    return products(description_counts(staged))


def description_conflicts(staged: DataFrame) -> DataFrame:
    """Stock codes whose lines carry two or more distinct non-null descriptions,
    with the canonical one and the share of described lines that carry it."""
    counts = description_counts(staged).where(F.col("description").isNotNull())
    per_code = counts.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("variants"),
        _most_frequent_description().alias("chosen"),
        F.max("lines").alias("chosen_lines"),  # the chosen text holds the most lines
        F.sum("lines").alias("described_lines"),
    )
    return per_code.where(F.col("variants") >= 2).select(
        "stock_code",
        "variants",
        "chosen",
        (F.col("chosen_lines") / F.col("described_lines")).cast("double").alias("chosen_share"),
    )


def invoice_parts(staged: DataFrame) -> DataFrame:
    """Staging summed up per customer, month, invoice and country. All columns are
    numbers and times, so rows are hashed and combined map-side, never sorted; what
    marts need of customers and months follows from these few rows."""
    arrived = F.col("row_seq").cast(ARRIVAL)
    if "line_no" in staged.columns:
        arrived = (F.col("row_seq") * F.lit(LINES_PER_PLACE).cast("decimal(13,0)") + F.coalesce("line_no", F.lit(0))).cast(ARRIVAL)
    return staged.groupBy("customer_id", month_key(F.col("invoice_date")).alias("month_key"), "invoice_no", "country").agg(
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        F.max(arrived).alias("arrived"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def summarize_customers(parts: DataFrame) -> DataFrame:
    """Per customer of :func:`invoice_parts`: country of the last-arrived line, first
    and last invoice time, distinct orders and summed revenue."""
    return parts.groupBy("customer_id").agg(
        F.max_by("country", "arrived").alias("country"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("invoice_no").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("monetary"),
    )


def customer_summary(staged: DataFrame) -> DataFrame:
    """The same from staging rows. Shared by the customer dimension and the RFM mart."""
    return summarize_customers(invoice_parts(staged))


def dim_customer(summary: DataFrame) -> DataFrame:
    """Customer dimension from :func:`customer_summary`."""
    return summary.select(
        "customer_id",
        "country",
        F.to_date("first_ts").alias("first_purchase_date"),
        F.to_date("last_ts").alias("last_purchase_date"),
        F.col("orders").alias("total_orders"),
        segment(F.col("orders")).alias("customer_segment"),
    )


def fact_sales(lines: DataFrame) -> DataFrame:
    """One row per (invoice_no, stock_code, date_key), taken from the line with
    the smallest row_seq; values are not summed.

    ``lines`` may be staging rows or the typed lines before deduplication: the
    first line of a day-level group is the first staged row of that group, so
    both give the same fact, and typed lines save one shuffle.
    """
    with_day = lines.withColumn("date_key", date_key(F.col("invoice_date")))
    return keep_first(with_day, FACT_KEY).select(*FACT_COLUMNS)

"""Dashboard datasets: headline figures, rankings, distributions and the
data-quality panel. All read the fact table, the RFM mart or the rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import clip_upper, count_label, percent_label, pounds_label
from salesmart.schemas import MONEY_SUM

TOP_N = 15
FREQUENCY_CAP = 10
RECENCY_BINS = 30


def dashboard_kpis(fact: DataFrame, rfm: DataFrame) -> DataFrame:
    """One row: fact revenue (0 when empty), distinct fact orders, RFM customers
    and the percentage of them with more than one order."""
    customers = rfm.agg(F.count(F.lit(1))).scalar()
    repeat_pct = rfm.agg(F.avg(F.col("is_repeat_customer").cast("int")) * 100.0).scalar()
    return fact.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count_distinct("invoice_no").alias("orders"),
    ).select(
        "total_revenue",
        "orders",
        customers.alias("customers"),
        repeat_pct.cast("double").alias("repeat_rate_pct"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """The headline figures as display text."""
    return kpis.select(
        pounds_label(F.col("total_revenue")).alias("revenue_label"),
        count_label(F.col("orders")).alias("orders_label"),
        count_label(F.col("customers")).alias("customers_label"),
        percent_label(F.col("repeat_rate_pct")).alias("repeat_rate_label"),
    )


def _ranked_top(df: DataFrame, label: str, n: int) -> DataFrame:
    """Top ``n`` rows by revenue, ties to the lowest label, with rank 1..n.
    The limit runs as a bounded top-k, so the rank window sees at most n rows."""
    order = [F.col("revenue").desc(), F.col(label).asc()]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), label, "revenue")


def fact_with_description(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with the product's canonical description (NULL when none)."""
    return fact.join(products.select("stock_code", "description"), "stock_code", "left").select(
        "invoice_no", "stock_code", "date_key", "quantity", "unit_price", "revenue", "country", "description"
    )


def top_products(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` descriptions with the highest fact revenue; codes sharing a
    description are merged and NULL descriptions left out."""
    by_description = (
        enriched.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )
    return _ranked_top(by_description, "description", n)


def country_revenue(fact: DataFrame) -> DataFrame:
    """Fact revenue per sales-line country, largest first."""
    return (
        fact.groupBy("country")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("country").asc())
    )


def top_countries(fact: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` countries with the highest fact revenue."""
    by_country = fact.groupBy("country").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    return _ranked_top(by_country, "country", n)


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per segment, largest first."""
    return (
        rfm.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("segment").asc())
    )


def frequency_distribution(rfm: DataFrame, cap: int = FREQUENCY_CAP) -> DataFrame:
    """Customers per order count, counts of ``cap`` or more pooled."""
    return (
        rfm.groupBy(clip_upper(F.col("frequency"), cap).cast("bigint").alias("orders"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("orders")
    )


def recency_histogram(rfm: DataFrame, bins: int = RECENCY_BINS) -> DataFrame:
    """Customers per equal-width recency bin between the smallest and largest
    recency; the maximum falls in the last bin, and all fall in bin 0 when the
    range is empty. The bounds are scalar subqueries."""
    lo = rfm.agg(F.min("recency_days")).scalar()
    hi = rfm.agg(F.max("recency_days")).scalar()
    x = F.col("recency_days")
    width = hi - lo
    raw_bin = F.expr(f"{bins}") * (x - lo)
    bin_idx = F.when(width == 0, F.lit(0)).otherwise(F.least(F.lit(bins - 1), F.floor(raw_bin / width).cast("int")))
    counted = rfm.groupBy(bin_idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    return counted.select(
        "bin",
        (lo + F.col("bin") * width / F.lit(bins)).cast("double").alias("bin_low"),
        "customers",
    )


def rfm_scatter_points(rfm: DataFrame) -> DataFrame:
    """One chart point per customer."""
    return rfm.select("customer_id", "recency_days", "monetary", "frequency", "segment")


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per reason, largest first."""
    return (
        rejected.groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("reject_reason").asc())
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Monthly revenue and orders in month order."""
    return monthly.select("month_key", "revenue", "order_count").orderBy("month_key")


def weekday_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact revenue, orders and days per weekday name of the date dimension."""
    joined = fact.join(dates.select("date_key", "day_of_week"), "date_key")
    return joined.groupBy("day_of_week").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("date_key").alias("days"),
    )


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue and orders per month in two states of the monthly mart, 0 where a
    month is absent."""
    sides = [df.select("month_key", F.col("revenue").alias(f"revenue_{name}"), F.col("order_count").alias(f"orders_{name}")) for df, name in ((before, "before"), (after, "after"))]
    both = sides[0].join(sides[1], "month_key", "full").na.fill(0)
    revenue = [F.coalesce(f"revenue_{name}", F.lit(0)).cast("decimal(24,2)") for name in ("before", "after")]
    return both.select(
        "month_key", revenue[0].alias("revenue_before"), revenue[1].alias("revenue_after"),
        (revenue[1] - revenue[0]).cast("decimal(24,2)").alias("revenue_change"), "orders_before", "orders_after",
    )

"""Analyses over staging, the fact table and the quarantine: cohorts, late
arrivals, invoice and product roll-ups, duplicates and per-file reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_index, month_key
from salesmart.schemas import MONEY_SUM, STAGING_KEY


def file_month(source_file: F.Column) -> F.Column:
    """'yyyy-MM' prefix of a landing file name."""
    return F.substring(source_file, 1, 7)


def cancellations_monthly(rejected: DataFrame) -> DataFrame:
    """Cancelled lines and distinct cancelled invoices per invoice month
    (NULL month when the invoice time does not parse)."""
    from salesmart.functions.parsing import lenient_timestamp

    cancelled = rejected.where(F.col("reject_reason") == "cancelled_order")
    return cancelled.groupBy(month_key(lenient_timestamp(F.col("invoice_date"))).alias("month_key")).agg(
        F.count_distinct("invoice_no").alias("cancelled_invoices"),
        F.count(F.lit(1)).alias("cancelled_lines"),
    )


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying N months later.

    Customer-months are deduplicated with map-side combining before the
    shuffle, so a wholesale account with millions of lines contributes one row
    per month; the cohort of each customer is a window over those rows.
    """
    with_cohort = _customer_months(staged)
    counts = with_cohort.groupBy("cohort_mi", (F.col("mi") - F.col("cohort_mi")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    base = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_mi"))
    cohort_label = _month_label(F.col("cohort_mi"))
    return counts.select(
        cohort_label.alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "customers",
        (F.col("customers") / base).cast("double").alias("retention"),
    )


def _customer_months(staged: DataFrame) -> DataFrame:
    """Distinct (customer, month index) pairs with each customer's first month.
    Deduplicated with map-side combining first, so the window sees one row per
    customer-month however many lines a customer has."""
    months = staged.select("customer_id", month_index(F.col("invoice_date")).alias("mi")).distinct()
    return months.withColumn("cohort_mi", F.min("mi").over(Window.partitionBy("customer_id")))


def _month_label(index: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", (index / 12).cast("int"), (index % 12 + 1).cast("int"))


def new_vs_returning_monthly(staged: DataFrame) -> DataFrame:
    """Per invoice month: distinct customers, those buying for the first time
    and those who had bought in an earlier month."""
    pairs = _customer_months(staged)
    counts = pairs.groupBy("mi").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("mi") == F.col("cohort_mi")).alias("new_customers"),
        F.count_if(F.col("mi") > F.col("cohort_mi")).alias("returning_customers"),
    )
    return counts.select(_month_label(F.col("mi")).alias("month_key"), "customers", "new_customers",
                         "returning_customers")


def invoice_totals(staged: DataFrame) -> DataFrame:
    """One row per staged invoice: lines, customers, time span, units, revenue."""
    return staged.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def country_monthly_revenue(staged: DataFrame) -> DataFrame:
    """Staged revenue and distinct orders per (country, invoice month)."""
    return staged.groupBy("country", month_key(F.col("invoice_date")).alias("month_key")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
    )


def product_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Fact units, revenue and invoices per (stock_code, month)."""
    return fact.groupBy("stock_code", month_key(F.col("date_key")).alias("month_key")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def fact_staging_revenue_gap(monthly: DataFrame, fact: DataFrame) -> DataFrame:
    """Per mart month, staged revenue against fact revenue of the same month."""
    fact_monthly = fact.groupBy(month_key(F.col("date_key")).alias("month_key")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("fact_revenue")
    )
    joined = monthly.join(fact_monthly, "month_key", "left")
    fact_revenue = F.coalesce(F.col("fact_revenue"), F.lit(0).cast(MONEY_SUM))
    return joined.select(
        "month_key",
        F.col("revenue").alias("staged_revenue"),
        fact_revenue.alias("fact_revenue"),
        (F.col("revenue") - fact_revenue).cast(MONEY_SUM).alias("gap"),
    )


def customer_profile(summary: DataFrame) -> DataFrame:
    """Customer dimension and RFM measures side by side, both read off one
    per-customer summary, so no join between the two tables is needed."""
    from salesmart.functions.calendar import elapsed_days
    from salesmart.functions.labels import segment

    latest = summary.agg(F.max("last_ts")).scalar()
    return summary.select(
        "customer_id",
        "country",
        F.to_date("first_ts").alias("first_purchase_date"),
        F.to_date("last_ts").alias("last_purchase_date"),
        segment(F.col("orders")).alias("customer_segment"),
        elapsed_days(F.col("last_ts"), latest).alias("recency_days"),
        F.col("orders").alias("frequency"),
        "monetary",
    )


def customer_country_changes(staged: DataFrame) -> DataFrame:
    """Customers seen with two or more countries, with the first-arrived and the
    last-arrived country (the one the customer dimension keeps)."""
    per_customer = staged.groupBy("customer_id").agg(
        F.count_distinct("country").alias("countries"),
        F.min_by("country", "row_seq").alias("first_country"),
        F.max_by("country", "row_seq").alias("last_country"),
    )
    return per_customer.where(F.col("countries") >= 2)


def duplicate_lines_report(typed: DataFrame) -> DataFrame:
    """Staging keys held by two or more valid lines, with the number of copies
    and files, and whether the copies differ in any value (NULL equals NULL)."""
    values = F.struct("description", "quantity", "unit_price", "customer_id", "country", "revenue")
    per_key = typed.groupBy(*STAGING_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        *STAGING_KEY, "copies", "files", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")
    )


def late_arrivals(staged: DataFrame) -> DataFrame:
    """Staged rows whose invoice month is earlier than their file's month."""
    inv_month = month_key(F.col("invoice_date"))
    late = staged.where(inv_month < file_month(F.col("source_file")))
    return late.groupBy("source_file", inv_month.alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    )


def file_row_reconciliation(classified: DataFrame, staged: DataFrame) -> DataFrame:
    """Per landed file: raw, rejected, valid, staged and dropped-duplicate lines."""
    per_file = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_rows"),
    )
    staged_per_file = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = per_file.join(staged_per_file, "source_file", "left")
    staged_rows = F.coalesce(F.col("staged_rows"), F.lit(0).cast("bigint"))
    return joined.select(
        "source_file",
        "raw_rows",
        "rejected_rows",
        "valid_rows",
        staged_rows.alias("staged_rows"),
        (F.col("valid_rows") - staged_rows).alias("duplicate_rows"),
    )


def reject_trend_monthly(classified: DataFrame) -> DataFrame:
    """Rejected lines per (file month, reason) and their share of all lines of
    that file month. One aggregation over the classified lines gives both."""
    counts = classified.groupBy(file_month(F.col("source_file")).alias("file_month"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    month_total = F.sum("rows").over(Window.partitionBy("file_month"))
    return (
        counts.withColumn("_total", month_total)
        .where(F.col("reject_reason").isNotNull())
        .select("file_month", "reject_reason", "rows", (F.col("rows") / F.col("_total")).cast("double").alias("share"))
    )


def file_load_delay(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, number of loads (more than one after a crash
    reload), first and last load time, and whole days from the end of the
    file's month to its first load (NULL when the name carries no month)."""
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    month_start = F.concat(file_month(F.col("source_file")), F.lit("-01")).try_cast("date")
    return per_file.select(
        "source_file",
        file_month(F.col("source_file")).alias("file_month"),
        "lines",
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        F.date_diff(F.to_date("first_loaded_at"), F.last_day(month_start)).alias("delay_days"),
    )


def purchase_cadence(summary: DataFrame) -> DataFrame:
    """Per segment: customers, average orders and the average number of days
    between consecutive orders of repeat customers, taken as the span from
    first to last purchase over (orders - 1). Works from the one-row-per-
    customer summary, so a customer with millions of orders costs one row."""
    from salesmart.functions.labels import segment

    span_days = F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")) / 86400.0
    gap = F.when(F.col("orders") > 1, span_days / (F.col("orders") - 1))
    return summary.groupBy(segment(F.col("orders")).alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("orders").alias("avg_orders"),
        F.avg(gap).alias("avg_days_between_orders"),
    )


def product_cancellations(rejected: DataFrame, staged: DataFrame) -> DataFrame:
    """Per stock code: cancelled lines in the quarantine, staged lines, and the
    cancelled share of both."""
    cancelled = (
        rejected.where((F.col("reject_reason") == "cancelled_order") & F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("cancelled_lines"))
    )
    sold = staged.groupBy("stock_code").agg(F.count(F.lit(1)).alias("staged_lines"))
    both = cancelled.join(sold, "stock_code", "full")
    c = F.coalesce(F.col("cancelled_lines"), F.lit(0).cast("bigint"))
    s = F.coalesce(F.col("staged_lines"), F.lit(0).cast("bigint"))
    return both.select(
        "stock_code",
        c.alias("cancelled_lines"),
        s.alias("staged_lines"),
        (c / (c + s)).cast("double").alias("cancel_rate"),
    )

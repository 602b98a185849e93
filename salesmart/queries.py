"""Ready-made queries over a dataset folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (see :mod:`salesmart.sources.tables`) and returns a DataFrame.
Reports and analyses compose the operators straight from the raw lines
without writing anything. Queries about the jobs themselves (loading,
validating, rebuilding, exporting) run those jobs against a fresh warehouse
below the shared scratch root (``spark.checkpoint.dir``) and return a table
as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.cleaning import normalize_nulls
from salesmart.plans import store
from salesmart.plans.export import export_monthly, month_counts, read_export
from salesmart.plans.replay import replay_quarantine
from salesmart.plans.validate import validate_lines, validate_pending
from salesmart.session import scratch_path
from salesmart.operators import analytics, audit, baskets, cancellations, drift, forecast, history, marts, reports, warehouse
from salesmart.operators.validation import TYPED_COLUMNS, classify, keep_first, parse_fields, rejected_lines, typed_lines
from salesmart.schemas import SALES_COLUMNS, STAGING_KEY
from salesmart.sources import tables

STAGING_COLUMNS = TYPED_COLUMNS
REJECT_COLUMNS = ("row_seq", "source_file", *SALES_COLUMNS, "reject_reason")


# Building blocks --------------------------------------------------------------


def _warehouse(spark: SparkSession, label: str) -> store.Warehouse:
    """A new, empty warehouse below the shared scratch root."""
    return store.Warehouse(spark, scratch_path(spark, label))


def _validated(spark: SparkSession, data_dir: str, label: str) -> store.Warehouse:
    """A warehouse whose staging, rejects and staged-file list come from
    validating the dataset's raw lines where they are stored."""
    wh = _warehouse(spark, label)
    lines = tables.landed_lines(spark, data_dir)
    files = wh.materialize(lines.select("source_file").distinct(), "files")
    validate_lines(wh, lines, files)
    return wh


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(tables.landed_lines(spark, data_dir))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_lines(_classified(spark, data_dir))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_first(_typed(spark, data_dir), STAGING_KEY)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.fact_sales(_typed(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer summary, written once as a table below the shared scratch
    root and read back: it is one row per customer and feeds several
    aggregates and a scalar subquery, which would otherwise each recompute
    staging."""
    path = scratch_path(spark, "customer-summary")
    warehouse.customer_summary(_staged(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_rfm(_summary(spark, data_dir))


def _rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_lines(_classified(spark, data_dir))


# Cleaning and validation ------------------------------------------------------


def null_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales cells with null-like tokens turned into NULL."""
    raw = tables.landed_lines(spark, data_dir)
    return normalize_nulls(raw, SALES_COLUMNS).select("row_seq", *SALES_COLUMNS)


def parse_sales_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient parse of quantity, price, customer number and invoice time."""
    parsed = parse_fields(tables.landed_lines(spark, data_dir))
    return parsed.select("row_seq", "quantity_num", "unit_price_num", "customer_num", "invoice_ts")


def classify_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing validation rule of every raw line, or NULL."""
    return _classified(spark, data_dir).select("row_seq", "source_file", "reject_reason")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing raw line with its text and reason, as stored in the reject
    table by the validation job."""
    wh = _validated(spark, data_dir, "rejects")
    return wh.read(store.REJECTED).select(*REJECT_COLUMNS)


def typed_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passing raw line, typed, before deduplication."""
    return _typed(spark, data_dir).select("row_seq", *[c for c in STAGING_COLUMNS if c != "row_seq"])


def validate_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows: per staging key, the first passing line.

    Runs the validation job over the dataset's raw lines into a fresh
    warehouse and returns the stored staging table; the job also writes the
    rejects and the list of validated files."""
    wh = _validated(spark, data_dir, "validate")
    return wh.read(store.STAGING).select(*STAGING_COLUMNS)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per reason, largest first."""
    return reports.reject_summary(_rejected(spark, data_dir))


def reject_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per file month and reason, with their share."""
    return analytics.reject_trend_monthly(_classified(spark, data_dir))


def cancellations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled lines and invoices per invoice month."""
    return analytics.cancellations_monthly(_rejected(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keys that arrived more than once among valid lines."""
    return analytics.duplicate_lines_report(_typed(spark, data_dir))


def file_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: raw, rejected, valid, staged and duplicate lines."""
    classified = _classified(spark, data_dir)
    staged = keep_first(typed_lines(classified), STAGING_KEY)
    return analytics.file_row_reconciliation(classified, staged)


# Star schema and marts --------------------------------------------------------


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the days with staged sales."""
    return warehouse.dim_date(_staged(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country dimension of the staged sales."""
    return warehouse.dim_geography(_staged(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with the most frequent description per code."""
    return warehouse.dim_product(_staged(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension."""
    return warehouse.dim_customer(_summary(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact at invoice, product and day grain."""
    return _fact(spark, data_dir)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return _rfm(spark, data_dir)


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and average order value."""
    return marts.sales_monthly(_staged(spark, data_dir))


# Reports ----------------------------------------------------------------------


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and orders in month order."""
    return reports.monthly_trend(sales_monthly(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the dashboard."""
    return reports.dashboard_kpis(_fact(spark, data_dir), _rfm(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures as display text."""
    return reports.kpi_labels(dashboard_kpis(spark, data_dir))


def fact_with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the canonical product description."""
    typed = _typed(spark, data_dir)
    products = warehouse.dim_product(keep_first(typed, STAGING_KEY))
    return reports.fact_with_description(warehouse.fact_sales(typed), products)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 descriptions with the highest fact revenue."""
    return reports.top_products(fact_with_description(spark, data_dir))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact revenue per country, largest first."""
    return reports.country_revenue(_fact(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 countries with the highest fact revenue."""
    return reports.top_countries(_fact(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per RFM segment."""
    return reports.segment_counts(_rfm(spark, data_dir))


def frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per order count, ten or more pooled."""
    return reports.frequency_distribution(_rfm(spark, data_dir))


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per equal-width recency bin."""
    return reports.recency_histogram(_rfm(spark, data_dir))


def rfm_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chart point per customer."""
    return reports.rfm_scatter_points(_rfm(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact revenue and orders per weekday."""
    typed = _typed(spark, data_dir)
    dates = warehouse.dim_date(keep_first(typed, STAGING_KEY))
    return reports.weekday_revenue(warehouse.fact_sales(typed), dates)


# Analyses ---------------------------------------------------------------------


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month still buying N months later."""
    return analytics.cohort_retention(_staged(spark, data_dir))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: customers, first-time buyers and returning buyers."""
    return analytics.new_vs_returning_monthly(_staged(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged invoice."""
    return analytics.invoice_totals(_staged(spark, data_dir))


def country_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged revenue and orders per country and month."""
    return analytics.country_monthly_revenue(_staged(spark, data_dir))


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact units, revenue and invoices per product and month."""
    return analytics.product_monthly_revenue(_fact(spark, data_dir))


def fact_staging_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, staged revenue the fact drops by its day grain."""
    typed = _typed(spark, data_dir)
    monthly = marts.sales_monthly(keep_first(typed, STAGING_KEY))
    return analytics.fact_staging_revenue_gap(monthly, warehouse.fact_sales(typed))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with RFM measures."""
    return analytics.customer_profile(_summary(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes with more than one description."""
    return warehouse.description_conflicts(_staged(spark, data_dir))


def customer_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers seen with more than one country."""
    return analytics.customer_country_changes(_staged(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sales that arrived in a later month's file."""
    return analytics.late_arrivals(_staged(spark, data_dir))


def file_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: loads, reloads and days from month end to first load."""
    return analytics.file_load_delay(tables.landed_lines(spark, data_dir))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: customers, average orders and days between orders."""
    return analytics.purchase_cadence(_summary(spark, data_dir))


def product_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: cancelled lines against staged lines."""
    classified = _classified(spark, data_dir)
    staged = keep_first(typed_lines(classified), STAGING_KEY)
    return analytics.product_cancellations(rejected_lines(classified), staged)


# Approximate figures ----------------------------------------------------------


# Landing folder ---------------------------------------------------------------


def monthly_landing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw lines as one headed CSV per invoice month; rows per month
    as read back from the files (NULL month: lines not exported)."""
    lines = tables.landed_lines(spark, data_dir)
    folder = scratch_path(spark, "export")
    export_monthly(lines, folder)
    return month_counts(lines, read_export(spark, folder))


# Models -----------------------------------------------------------------------


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's purchases, written once below the shared scratch root: the
    models read them many times."""
    from salesmart.operators import churn

    path = scratch_path(spark, "purchases")
    churn.purchases(_staged(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of not buying again."""
    from salesmart.operators import churn

    return churn.churn_propensity(_purchases(spark, data_dir))


def customer_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earlier customers bought nothing in the last 90 days of sales."""
    from salesmart.operators import churn

    return churn.recent_churn(_staged(spark, data_dir).select("customer_id", "invoice_date"))


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model's scores at four past moments and who then stopped buying."""
    from salesmart.operators import churn

    return churn.churn_backtest(_purchases(spark, data_dir), scratch_path(spark, "backtest-auc"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's expected units of every product."""
    return forecast.demand_forecast(_staged(spark, data_dir))


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's country and segment at any time."""
    return history.customer_history(_staged(spark, data_dir))


def customer_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far customers' recency, frequency and monetary value have moved in the
    last 90 days of sales."""
    path = scratch_path(spark, "drift-sales")
    _staged(spark, data_dir).select("customer_id", "invoice_no", "invoice_date", "revenue").write.parquet(path)
    return drift.customer_drift(spark.read.parquet(path), days=90)


# Products, cancellations and corrections -------------------------------------------


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together in at least 1% of all invoices."""
    return baskets.basket_rules(_staged(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled line with the purchase it reverses."""
    return cancellations.match_cancellations(_classified(spark, data_dir), _staged(spark, data_dir))

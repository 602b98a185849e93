"""Integrity checks that a database would enforce as constraints: key
uniqueness, required columns and foreign keys of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import MONEY_SUM

# Key and required columns of every warehouse table.
TABLE_CONSTRAINTS = {
    "staging": (
        ("invoice_no", "stock_code", "invoice_date"),
        ("quantity", "unit_price", "customer_id", "country", "revenue", "source_file", "row_seq"),
    ),
    "dim_customer": (("customer_id",), ()),
    "dim_product": (("stock_code",), ()),
    "dim_date": (("date_key",), ()),
    "dim_geography": (("country",), ()),
    "fact_sales": (("invoice_no", "stock_code", "date_key"), ("invoice_no", "quantity", "unit_price", "revenue")),
    "customer_rfm": (("customer_id",), ()),
    "sales_monthly": (("month_key",), ()),
}


def _table_checks(name: str, df: DataFrame, key: Sequence[str], required: Sequence[str]) -> DataFrame:
    duplicate = df.groupBy(*key).count().agg(F.count_if(F.col("count") > 1).alias("v"))
    needed = list(dict.fromkeys([*key, *required]))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in needed])
    nulls = df.agg(F.count_if(any_null).alias("v"))
    return duplicate.select(
        F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"), F.col("v").alias("violations")
    ).unionByName(
        nulls.select(
            F.lit(name).alias("table_name"), F.lit("null_required").alias("check_name"), F.col("v").alias("violations")
        )
    )


def key_constraint_audit(tables: Mapping[str, DataFrame], constraints=TABLE_CONSTRAINTS) -> DataFrame:
    """One row per table and check: 'duplicate_key' counts key values held by
    more than one row, 'null_required' rows with a NULL key or required value."""
    parts = [_table_checks(n, tables[n], *constraints[n]) for n in constraints if n in tables]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame,
                      geography: DataFrame) -> DataFrame:
    """Fact rows whose non-null customer, product, date or country has no
    dimension row; NULL foreign keys are not violations."""

    def orphans(name, column, dim):
        dangling = fact.where(F.col(column).isNotNull()).join(dim.select(column), column, "left_anti")
        return dangling.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("constraint_name"), "violations"
        )

    parts = [
        orphans("customer", "customer_id", customers),
        orphans("product", "stock_code", products),
        orphans("date", "date_key", dates),
        orphans("country", "country", geography),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``rows`` and ``revenue`` of each table: the sum of its revenue
    or monetary column, 0 if empty and NULL if it has neither."""
    totals = []
    for name, df in tables.items():
        amount = next((F.coalesce(F.sum(c), F.lit(0)) for c in ("revenue", "monetary") if c in df.columns), F.lit(None))
        totals.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), amount.cast(MONEY_SUM).alias("revenue")))
    return reduce(DataFrame.unionByName, totals)

"""Audits of tables with known faults, made up for the tests."""

from decimal import Decimal

from salesmart.operators.audit import foreign_key_audit, key_constraint_audit, table_totals


def test_key_violations_are_counted(spark):
    products = spark.createDataFrame([("A",), ("A",), ("A",), ("B",), ("B",), ("C",), (None,)], "stock_code string")
    months = spark.createDataFrame([("2021-01",)], "month_key string")
    rows = key_constraint_audit({"dim_product": products, "sales_monthly": months}).collect()
    found = {(r.table_name, r.check_name): r.violations for r in rows}
    assert found == {
        ("dim_product", "duplicate_key"): 2, ("dim_product", "null_required"): 1,
        ("sales_monthly", "duplicate_key"): 0, ("sales_monthly", "null_required"): 0,
    }


def test_orphans_are_counted(spark):
    fact = spark.createDataFrame(
        [(1, "A", "2021-01-01", "UK"), (9, "A", "2021-01-02", "UK"), (9, "X", "2021-01-01", "UK "), (None, None, None, None)],
        "customer_id int, stock_code string, date_key string, country string",
    )
    dims = [spark.createDataFrame([(v,)], f"{c} {t}") for v, c, t in ((1, "customer_id", "int"), ("A", "stock_code", "string"), ("2021-01-01", "date_key", "string"), ("UK", "country", "string"))]
    found = {r.constraint_name: r.violations for r in foreign_key_audit(fact, *dims).collect()}
    assert found == {"customer": 2, "product": 1, "date": 1, "country": 1}


def test_table_totals(spark):
    sales = spark.createDataFrame([(Decimal("1.50"),), (Decimal("1.50"),)], "revenue decimal(14,2)")
    rows = table_totals({"sales": sales, "empty": sales.limit(0), "names": spark.range(3)}).collect()
    assert [tuple(r) for r in rows] == [("sales", 2, Decimal("3.00")), ("empty", 0, Decimal("0.00")), ("names", 3, None)]

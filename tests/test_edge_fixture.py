"""Golden values of the 14-line edge fixture."""

from decimal import Decimal

import pytest

from salesmart.operators import marts, reports, warehouse
from salesmart.operators.validation import classify, keep_first, rejected_lines, typed_lines
from salesmart.schemas import STAGING_KEY
from tests.rows import EDGE_ROWS, raw_frame


@pytest.fixture(scope="module")
def edge(spark):
    classified = classify(raw_frame(spark, EDGE_ROWS))
    typed = typed_lines(classified)
    staged = keep_first(typed, STAGING_KEY)
    summary = warehouse.customer_summary(staged)
    return {
        "classified": classified,
        "typed": typed,
        "staged": staged,
        "fact": warehouse.fact_sales(staged),
        "rfm": marts.customer_rfm(summary),
        "products": warehouse.dim_product(staged),
        "monthly": marts.sales_monthly(staged),
        "rejected": rejected_lines(classified),
    }


def test_reject_reasons(edge):
    got = {r.row_seq: r.reject_reason for r in edge["rejected"].collect()}
    assert got == {
        6: "cancelled_order",
        7: "invalid_quantity",
        8: "invalid_unit_price",
        9: "missing_customer_id",
        10: "invalid_invoice_date",
        11: "missing_country",
    }


def test_counts_and_revenue(edge):
    assert edge["typed"].count() == 8
    staged = {r.row_seq: r for r in edge["staged"].collect()}
    assert sorted(staged) == [1, 3, 4, 5, 12, 13]
    assert staged[4].quantity == 2 and staged[4].revenue == Decimal("10.00")
    assert staged[5].unit_price == Decimal("0.00") and staged[5].revenue == Decimal("0.01")
    assert sum(r.revenue for r in staged.values()) == Decimal("34.51")
    fact = edge["fact"].collect()
    assert len(fact) == 5
    assert sum(r.revenue for r in fact) == Decimal("32.01")


def test_monthly(edge):
    got = {r.month_key: (r.revenue, r.order_count) for r in edge["monthly"].collect()}
    assert got == {"2010-01": (Decimal("17.51"), 3), "2010-02": (Decimal("17.00"), 2)}


def test_rfm_uses_elapsed_days(edge):
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary, r.segment) for r in edge["rfm"].collect()}
    assert got == {
        1: (0, 2, Decimal("17.50"), "Repeat"),
        2: (0, 2, Decimal("17.00"), "Repeat"),
        3: (26, 1, Decimal("0.01"), "One-time"),
    }


def test_products_and_top(edge):
    got = {r.stock_code: r.description for r in edge["products"].collect()}
    assert got == {"A": "MUG", "B": "MUG", "C": None, "D": "TRAY"}
    top = reports.top_products(reports.fact_with_description(edge["fact"], edge["products"])).collect()
    assert (top[0].rank, top[0].description, top[0].revenue) == (1, "MUG", Decimal("25.00"))

"""Display labels equal the headline figures formatted in plain Python."""

from decimal import ROUND_HALF_EVEN, Decimal

from salesmart import queries


def test_labels_match_python_formatting(spark, medium):
    kpis = queries.dashboard_kpis(spark, medium).first()
    labels = queries.kpi_labels(spark, medium).first()
    pounds = Decimal(kpis.total_revenue).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)
    assert labels.revenue_label == f"£{pounds:,}"
    assert labels.orders_label == f"{kpis.orders:,}"
    assert labels.customers_label == f"{kpis.customers:,}"
    assert labels.repeat_rate_label == f"{kpis.repeat_rate_pct:.1f}%"

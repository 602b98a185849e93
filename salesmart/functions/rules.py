"""Validation rules for raw sales lines.

Each rule is a boolean column over the parsed line (see
``salesmart.operators.validation.parse_fields``); a line is rejected with the
first rule it fails, in the order of ``REJECT_RULES``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.parsing import line_revenue, truncate_to_int


def cancelled_order() -> Column:
    """Invoice number starts with an upper-case C (no trimming)."""
    return F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False))


def invalid_quantity() -> Column:
    """Quantity missing, unparseable or not above zero."""
    return F.coalesce(F.col("quantity_num") <= 0, F.lit(True))


def invalid_unit_price() -> Column:
    """Unit price missing, unparseable or not above zero."""
    return F.coalesce(F.col("unit_price_num") <= 0, F.lit(True))


def missing_customer_id() -> Column:
    """Customer number missing or not numeric; zero and negatives pass."""
    return F.col("customer_num").isNull()


def invalid_invoice_date() -> Column:
    """Invoice time missing or unparseable."""
    return F.col("invoice_ts").isNull()


def missing_country() -> Column:
    """Country missing; blank text passes."""
    return F.col("country").isNull()


def missing_key() -> Column:
    """Invoice number or stock code missing: the line has no staging key."""
    return F.col("invoice_no").isNull() | F.col("stock_code").isNull()


def out_of_range() -> Column:
    """A value does not fit its staged type: quantity or customer number beyond
    int, unit price beyond ten integer digits, or revenue beyond twelve."""
    return (
        truncate_to_int(F.col("quantity_num")).isNull()
        | truncate_to_int(F.col("customer_num")).isNull()
        | F.col("unit_price_num").try_cast("decimal(12,2)").isNull()
        | line_revenue(F.col("quantity_num"), F.col("unit_price_num")).isNull()
    )


# Rule names in the order they are tried; the name is the reject reason.
REJECT_RULES = (
    ("cancelled_order", cancelled_order),
    ("invalid_quantity", invalid_quantity),
    ("invalid_unit_price", invalid_unit_price),
    ("missing_customer_id", missing_customer_id),
    ("invalid_invoice_date", invalid_invoice_date),
    ("missing_country", missing_country),
    ("missing_key", missing_key),
    ("out_of_range", out_of_range),
)

REJECT_REASONS = tuple(name for name, _ in REJECT_RULES)


def first_failing_rule(rules: Sequence = REJECT_RULES) -> Column:
    """Name of the first rule the line fails, or NULL when it passes them all."""
    expr = None
    for name, rule in rules:
        expr = F.when(rule(), F.lit(name)) if expr is None else expr.when(rule(), F.lit(name))
    return expr

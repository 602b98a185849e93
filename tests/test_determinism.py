"""Results depend on arrival order (row_seq), never on partitioning or on
how loads are split."""

import tempfile

from pyspark.sql import functions as F

from salesmart.operators import marts, warehouse
from salesmart.operators.validation import classify, keep_first, typed_lines
from salesmart.schemas import STAGING_KEY
from salesmart.sources import tables
from tests.compare import normalized


def staged_outputs(raw):
    staged = keep_first(typed_lines(classify(raw)), STAGING_KEY)
    summary = warehouse.customer_summary(staged)
    return [staged, warehouse.fact_sales(staged), warehouse.dim_product(staged), warehouse.dim_customer(summary),
            marts.sales_monthly(staged)]


def test_repartitioning_changes_nothing(spark, small):
    raw = tables.landed_lines(spark, small)
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for a, b in zip(staged_outputs(raw), staged_outputs(shuffled)):
        assert normalized(a.collect()) == normalized(b.collect())

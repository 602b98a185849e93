"""Products that are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = "antecedent array<string>, consequent string, baskets long, confidence double, lift double"


def basket_rules(staged: DataFrame, one_in: int = 100) -> DataFrame:
    """Rules from a set of products to one more that at least one in ``one_in`` baskets
    hold together; a basket is the set of products of one invoice.

    Sets of every size count. Frequent sets grow from parts of the baskets that are
    grouped by their rarest products, so no task counts all combinations of a basket.
    """
    products = staged.select("invoice_no", "stock_code").distinct()
    baskets = products.groupBy("invoice_no").agg(F.collect_list("stock_code").alias("items"))
    total = baskets.count()
    if not total:
        return staged.sparkSession.createDataFrame([], RULES)
    least = -(-total // one_in)
    # Half a basket less, since the share is multiplied by the total and rounded up.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("baskets"),
        "confidence",
        "lift",
    )

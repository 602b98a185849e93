"""Cancelled lines and the purchases that they reverse."""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import elapsed_days
from salesmart.functions.parsing import truncate_to_int

KEY = ["customer_id", "stock_code"]
MATCHED = "row_seq long, purchase_row_seq long, purchase_invoice_no string, purchase_date timestamp_ntz"

# The function below is shipped to executors by value, so they need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def latest_large_enough(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each cancellation the latest purchase before it of at least as many units.

    Rows come sorted by customer, product and time. A purchase that a later one
    matches or exceeds can answer no further cancellation, so only those larger than
    all later ones are held: few, however many a customer makes."""
    key, purchases = None, []
    minus_units: list[int] = []  # ascending, since units fall from old to new purchases
    for batch in batches:
        out = []
        for customer, code, at, cancelled, row_seq, units, invoice in batch.itertuples(index=False, name=None):
            if (customer, code) != key:
                key, purchases, minus_units = (customer, code), [], []
            if cancelled:
                enough = bisect_right(minus_units, -units)
                out.append((row_seq, *(purchases[enough - 1] if enough else (None, None, None))))
                continue
            while minus_units and -minus_units[-1] <= units:
                minus_units.pop()
                purchases.pop()
            minus_units.append(-units)
            purchases.append((row_seq, invoice, at))
        matched = pd.DataFrame(out, columns=["row_seq", "purchase_row_seq", "purchase_invoice_no", "purchase_date"])
        yield matched.astype({"purchase_row_seq": "Int64", "purchase_date": "datetime64[us]"})


def match_cancellations(classified: DataFrame, staged: DataFrame) -> DataFrame:
    """Every line rejected as a cancellation, with the staged purchase it reverses: of
    the same customer and product, not later, of at least the cancelled units; of
    several the latest, then the last to arrive. One purchase may answer several
    cancellations, and lines that name no customer, product, time or negative
    quantity have none.

    Each customer's lines of one product stream past in order of time; no
    cancellation is paired with all purchases before it. ``row_seq`` must be unique."""
    cancelled = classified.where(F.col("reject_reason") == "cancelled_order").select(
        truncate_to_int(F.col("customer_num")).alias("customer_id"),
        "stock_code",
        F.col("invoice_ts").alias("at"),
        F.lit(True).alias("cancelled"),
        "row_seq",
        (-truncate_to_int(F.col("quantity_num")).cast("long")).alias("units"),
        "invoice_no",
    )
    asked = cancelled.where((F.col("units") > 0) & F.col("at").isNotNull() & F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull())
    bought = staged.join(asked.select(*KEY).distinct(), KEY, "left_semi").select(
        *KEY, F.col("invoice_date").alias("at"), F.lit(False).alias("cancelled"), "row_seq", F.col("quantity").cast("long").alias("units"), "invoice_no"
    )
    events = asked.unionByName(bought).repartition(*KEY).sortWithinPartitions(*KEY, "at", "cancelled", "row_seq")
    matched = events.mapInPandas(latest_large_enough, MATCHED)
    return cancelled.join(matched, "row_seq", "left").select(
        "row_seq", "invoice_no", "stock_code", "purchase_row_seq", "purchase_invoice_no",
        elapsed_days(F.col("purchase_date"), F.col("at")).alias("days_to_cancel"),
    )

"""Next month's demand for every product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_index
from salesmart.session import scratch_path

#: Smoothing weights to choose from, in tenths.
TENTHS = range(1, 10)
#: Sums of squared errors closer than this share count as equal.
TIE = 1e-6


def _smoothed(units: Column, tenths: int) -> Column:
    """The final level of a series smoothed with one weight, and the sum of squared
    errors of forecasting each month by the level before it."""
    def step(state: Column, month: Column) -> Column:
        error = month - state["level"]
        return F.struct((state["level"] + error * (tenths / 10)).alias("level"), (state["squares"] + error * error).alias("squares"))

    start = F.struct(units[0].alias("level"), F.lit(0.0).alias("squares"))
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, step)


def demand_forecast(staged: DataFrame) -> DataFrame:
    """Units that each product is expected to sell in the month after the latest sale,
    by exponential smoothing with the weight that would have erred least.

    A product's series begins with its first month; months without sales count as 0.
    ``typical_error`` is the root of the mean squared error, null after one month."""
    path = scratch_path(staged.sparkSession, "monthly-units")
    months = staged.groupBy("stock_code", month_index(F.col("invoice_date")).alias("month"))
    months.agg(F.sum("quantity").cast("double").alias("units")).write.parquet(path)
    monthly = staged.sparkSession.read.parquet(path)
    # A series has a value per calendar month at most, however many lines there are.
    series = monthly.groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"), F.min("month").alias("first")
    ).withColumn("last", monthly.agg(F.max("month")).scalar())
    every = F.transform(F.sequence("first", "last"), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0)))
    fits = series.select("stock_code", "last", every.alias("units")).select(
        "stock_code", "last", F.size("units").alias("n"), F.array(*[_smoothed(F.col("units"), t) for t in TENTHS]).alias("fits")
    )
    least = fits.withColumn("least", F.array_min(F.transform("fits", lambda f: f["squares"])))
    best = least.withColumn("best", F.filter("fits", lambda f: f["squares"] <= F.col("least") * (1 + TIE))[0])
    following = F.col("last") + 1
    return best.select(
        "stock_code",
        F.format_string("%04d-%02d", F.floor(following / 12), following % 12 + 1).alias("forecast_month"),
        F.col("best.level").alias("forecast_units"),
        F.when(F.col("n") > 1, F.round(F.sqrt(F.col("best.squares") / (F.col("n") - 1)), 3)).alias("typical_error"),
    )

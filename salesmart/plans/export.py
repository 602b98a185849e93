"""Split sales lines into one headed CSV per invoice month, as a shop's
monthly extract drop would be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_key
from salesmart.functions.parsing import lenient_timestamp
from salesmart.schemas import SALES_COLUMNS

# Options under which text, blanks, quotes and line breaks survive a round
# trip: quotes are doubled, no trimming, multi-line records on read.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def with_month(lines: DataFrame) -> DataFrame:
    """Lines with ``month_key`` of the leniently parsed invoice time (NULL when
    it does not parse)."""
    return lines.withColumn("month_key", month_key(lenient_timestamp(F.col("invoice_date"))))


def export_monthly(lines: DataFrame, folder: str, order: str = "row_seq", files_per_month: int = 1) -> None:
    """Write ``folder/month_key=YYYY-MM/part-*.csv``: the eight sales columns in
    file order under a header, sorted by ``order`` within a file; lines whose
    date does not parse are not exported.

    ``files_per_month`` above 1 spreads a month over several writers (hash of
    ``order``), for months too large for one task.
    """
    dated = with_month(lines).where(F.col("month_key").isNotNull())
    if files_per_month > 1:
        spread = dated.repartition(F.col("month_key"), F.pmod(F.hash(order), F.lit(files_per_month)))
    else:
        spread = dated.repartition("month_key")
    out = spread.sortWithinPartitions("month_key", order).select("month_key", *SALES_COLUMNS)
    writer = out.write.mode("errorifexists").partitionBy("month_key")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back: text columns plus ``month_key`` from the folder."""
    reader = spark.read.schema(", ".join(f"{c} string" for c in SALES_COLUMNS) + ", month_key string")
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(folder)


def month_counts(lines: DataFrame, exported: DataFrame) -> DataFrame:
    """Rows per month as read back from the export, plus the unexported lines
    (NULL month)."""
    written = exported.groupBy("month_key").agg(F.count(F.lit(1)).alias("rows"))
    undated = with_month(lines).where(F.col("month_key").isNull()).agg(F.count(F.lit(1)).alias("rows"))
    undated = undated.where(F.col("rows") > 0).select(F.lit(None).cast("string").alias("month_key"), "rows")
    return written.unionByName(undated)

"""What jobs avoid doing twice, and what they hold in memory."""

import tracemalloc

from pyspark.sql import functions as F

from salesmart.operators.validation import classify, typed_lines
from salesmart.plans import store
from salesmart.schemas import RAW_SCHEMA
from tests.rows import EDGE_ROWS, raw_frame
from tests.test_jobs import new_warehouse


def files_below(wh, table):
    return wh.spark.read.parquet(wh.path(table)).select("_metadata.file_path").distinct().count()


def test_cells_are_parsed_once(spark):
    plan = typed_lines(classify(raw_frame(spark, EDGE_ROWS)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4


def test_rows_of_replaced_partitions_are_computed_once(spark):
    wh, seen = new_warehouse(spark), spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    raw = raw_frame(spark, EDGE_ROWS)
    rows = spark.createDataFrame(raw.rdd.map(counted), RAW_SCHEMA)
    names = spark.createDataFrame([("2010-02.csv",), ("2010-03.csv",)], "source_file string")
    wh.overwrite_partitions(rows, store.RAW, emptied=names)
    assert seen.value == len(EDGE_ROWS)
    assert sorted(r.row_seq for r in wh.read(store.RAW).collect()) == [r[0] for r in EDGE_ROWS]


def test_staged_rows_are_added_where_they_are(spark):
    wh = new_warehouse(spark)
    rows = spark.range(0, 300, 1, 3).select(F.col("id").alias("row_seq"), F.lit("2021-01").alias("invoice_month"))
    wh.append(rows, store.STAGING)
    assert files_below(wh, store.STAGING) == 3
    assert wh.read(store.STAGING).count() == 300


def test_raw_rows_are_shuffled_only_if_scattered(spark):
    lines = spark.range(0, 400, 1, 4)
    together = lines.select(F.col("id").alias("row_seq"), F.floor(F.col("id") / 50).cast("string").alias("source_file"))
    apart = lines.select(F.col("id").alias("row_seq"), (F.col("id") % 8).cast("string").alias("source_file"))
    assert not store.scattered(together, ["source_file"]) and store.scattered(apart, ["source_file"])
    for rows in (together, apart):
        wh = new_warehouse(spark)
        wh.copy_partitions(rows, store.RAW)
        assert files_below(wh, store.RAW) == 8
        assert wh.read(store.RAW).count() == 400

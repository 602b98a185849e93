"""Jobs that persist the warehouse: reruns, failures, restarts and catch-up."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from salesmart import queries
from salesmart.plans import store
from salesmart.plans.export import export_monthly, read_export
from salesmart.schemas import LANDING_FILE_SCHEMA, SALES_COLUMNS
from salesmart.sources import tables
from tests.compare import normalized
from tests.rows import raw_frame

HEADER = ",".join(SALES_COLUMNS)
TABLES = [store.RAW, store.LOG, store.STAGING, store.REJECTED, store.FACT_SALES, store.CUSTOMER_RFM,
          store.SALES_MONTHLY, store.DIM_PRODUCT, store.STAGED_FILES]


def new_warehouse(spark):
    return store.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=os.environ.get("TMPDIR", "/tmp")))


def files_frame(spark, bodies, when=dt.datetime(2023, 2, 1)):
    return spark.createDataFrame([(n, len(b), when, b) for n, b in bodies.items()], LANDING_FILE_SCHEMA)


def snapshot(wh):
    out = {}
    for t in TABLES:
        df = wh.read(t)
        keep = [c for c in df.columns if c not in ("loaded_at", "extraction_date")]
        out[t] = normalized([tuple(r) for r in df.select(*keep).collect()])
    return out


# Invented landing files; made up for the test.
GOOD = HEADER + "\n1,A,MUG,2,2021-01-04 09:00:00,2.50,1.0,UK\n2,B,BOWL,1,2021-01-05 10:00:00,4.00,2.0,France\n"
BROKEN = HEADER + "\n3,C,CUP,1,2021-01-06 10:00:00,1.00,3.0,UK,extra\n"
REPAIRED = HEADER + "\n3,C,CUP,1,2021-01-06 10:00:00,1.00,3.0,UK\n1,A,MUG,7,2021-01-04 09:00:00,9.99,1.0,UK\n"
ALL_BAD = HEADER + "\nC9,A,MUG,1,2021-01-07 10:00:00,1.00,1.0,UK\n10,A,MUG,0,2021-01-07 10:00:00,1.00,1.0,UK\n"


def test_export_round_trip(spark, small):
    # Invented lines with quotes, commas, blanks and line breaks; made up for the test.
    tricky = raw_frame(spark, [
        (1, "f.csv", "1", "A", ' say "hi", twice ', "1", "2021-01-04 09:00:00", "1", "1.0", "UK "),
        (2, "f.csv", "2", "B", "two\nlines\r\nhere", "1", "2021-02-04 09:00:00", "1", "1.0", None),
        (3, "f.csv", "3", "C", "x", "1", "not a date", "1", "1.0", "UK"),
    ])
    lines = tricky.unionByName(tables.landed_lines(spark, small))
    folder = tempfile.mkdtemp(prefix="export-") + "/out"
    export_monthly(lines, folder)
    back = read_export(spark, folder)
    from salesmart.plans.export import with_month

    expected = with_month(lines).where(F.col("month_key").isNotNull()).select(*SALES_COLUMNS, "month_key")
    assert normalized(back.collect()) == normalized(expected.collect())
    per_month_files = back.select("month_key", F.input_file_name().alias("f")).distinct().groupBy("month_key").count()
    assert per_month_files.where("count > 1").count() == 0

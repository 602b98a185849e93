"""Runs that stop after any of their writes, files that are sent again, and merging
new rows instead of rebuilding. All landing files here are made up for the tests."""

import itertools
import os
import shutil

import pytest

from salesmart.operators import marts, warehouse
from salesmart.plans import store
from salesmart.schemas import SALES_COLUMNS
from salesmart.sources import tables
from tests.compare import normalized
from tests.test_jobs import new_warehouse

HEADER = ",".join(SALES_COLUMNS)
BUILT = [store.DIM_CUSTOMER, store.DIM_PRODUCT, store.DIM_DATE, store.DIM_GEOGRAPHY, store.FACT_SALES, store.CUSTOMER_RFM, store.SALES_MONTHLY]
TABLES = [store.RAW, store.LOG, store.STAGING, store.REJECTED, *BUILT]
#: What depends on when a load ran, or on how many loads came before.
TIMES = ("loaded_at", "extraction_date", "row_seq")


def line(invoice, code, day, customer=1, quantity=1, text="MUG", country="UK"):
    return f"{invoice},{code},{text},{quantity},{day} 09:00:00,2.50,{customer}.0,{country}"


def body(*lines):
    return "\n".join([HEADER, *lines]) + "\n"


def contents(wh, names=TABLES):
    out = {}
    for name in names:
        df = wh.read(name)
        out[name] = normalized(map(tuple, df.select(*[c for c in sorted(df.columns) if c not in TIMES]).collect()))
    return out


class Stopped(Exception):
    pass


class StoppingWarehouse(store.Warehouse):
    """Fails after a number of writes, however many follow at the same time."""

    def __init__(self, spark, root, writes):
        super().__init__(spark, root)
        self.left = itertools.count(writes, -1)

    def _stop(self):
        if next(self.left) <= 1:
            raise Stopped

    def append(self, df, table):
        super().append(df, table)
        self._stop()

    def replace(self, df, table):
        super().replace(df, table)
        self._stop()

    def overwrite_partitions(self, df, table, emptied=None):
        super().overwrite_partitions(df, table, emptied)
        self._stop()


FIRST = {"2021-01_a.csv": body(line(1, "A", "2021-01-04"), line(2, "B", "2021-01-05", 2, text="BOWL"), line(3, "A", "2021-01-05", 0, -1))}
SECOND = FIRST | {
    "2021-02_a.csv": body(line(1, "C", "2021-02-01", text="CUP"), line(4, "A", "2021-02-02", 2, text="JUG", country="France"), "C5,A,MUG,1,2021-02-02 10:00:00,1,1,UK"),
    "2021-02_b.csv": body(line(4, "A", "2021-02-02", 3), line(6, "A", "2021-02-03", 3, text="JUG")),
    "2021-02_c.csv": body("1,2,3,4,5,6,7,8,9"),
}


def copy_of(wh):
    root = new_warehouse(wh.spark).root
    shutil.copytree(wh.root, root, dirs_exist_ok=True)
    return store.Warehouse(wh.spark, root)


def test_summaries_need_no_sort_of_staging(spark, small):
    parts = warehouse.invoice_parts(tables.landed_lines(spark, small).selectExpr("1 AS customer_id", "timestamp_ntz '2021-01-01' AS invoice_date", "invoice_no", "country", "row_seq", "1.0bd AS revenue"))
    assert "SortAggregate" not in parts._jdf.queryExecution().executedPlan().toString()
    assert marts.summarize_months(parts).count() == 1

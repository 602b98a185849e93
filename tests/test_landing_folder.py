"""Reading a real landing folder, in batch and as a stream."""

import datetime as dt
import os
import tempfile

import pytest

from salesmart.plans import store
from salesmart.schemas import SALES_COLUMNS
from salesmart.streaming import landing as landing_stream

HEADER = ",".join(SALES_COLUMNS)
# Invented shop files; made up for the test.
FILES = {
    "2021-01_shop1.csv": HEADER + '\n1,A,"MUG, big",2,2021-01-04 09:00:00,2.50,1.0,UK\n2,B,BOWL,1,2021-01-05,4,2.0,France\n',
    "2021-01_shop2.csv": "\ufeff" + HEADER + "\r\n3,C,\"two\r\nlines\",1,2021-01-06 10:00,1,3.0,Spain\r\n",
    "2021-01_shop3.csv": HEADER + "\n4,D,CUP,1,2021-01-07,1,4.0,UK,extra\n",
    "readme.txt": "not data\n",
}


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="landing-")
    for name, body in FILES.items():
        with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return path


def test_folder_stream(spark, folder):
    root = tempfile.mkdtemp(prefix="folder-stream-")
    wh = store.Warehouse(spark, root + "/wh")
    query = landing_stream.start_landing_stream(
        wh, landing_stream.landing_folder_source(spark, folder, max_files_per_trigger=2), root + "/checkpoint"
    )
    query.awaitTermination()
    assert sorted(r.invoice_no for r in wh.read(store.STAGING).collect()) == ["1", "2", "3"]

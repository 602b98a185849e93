"""Raw-line frames built inside tests."""

from __future__ import annotations

from salesmart.schemas import RAW_SCHEMA

COLUMNS = RAW_SCHEMA.fieldNames()


def raw_frame(spark, rows):
    """rows: (row_seq, source_file, invoice_no, stock_code, description,
    quantity, invoice_date, unit_price, customer_id, country)."""
    full = [(r[0], r[1], None, *r[2:]) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


# The edge fixture: 14 invented sales lines in two monthly files that exercise
# every validation rule, keep-first deduplication, sub-cent prices and the
# day-grain fact. Made up for the test.
EDGE_ROWS = [
    (1, "2010-01.csv", "1001", "A", "MUG", "2", "2010-01-04 09:00:00", "2.50", "1.0", "UK"),
    (2, "2010-01.csv", "1001", "A", "MUG", "9", "2010-01-04 09:00:00", "2.50", "1.0", "UK"),
    (3, "2010-01.csv", "1001", "A", "MUG", "1", "2010-01-04 09:01:00", "2.50", "1.0", "UK"),
    (4, "2010-01.csv", "1002", "B", "MUG", "2.5", "2010-01-05 10:00:00", "4.00", "2.0", "France"),
    (5, "2010-01.csv", "1003", "C", None, "10", "2010-01-06 23:00:00", "0.001", "3.0", "UK"),
    (6, "2010-01.csv", "C1004", "A", "MUG", "-1", "2010-01-07 10:00:00", "2.50", None, "UK"),
    (7, "2010-01.csv", "1005", "A", "MUG", "0", "2010-01-07 10:00:00", "0", "1.0", "UK"),
    (8, "2010-01.csv", "1006", "A", "MUG", "1", "2010-01-07 10:00:00", "abc", "1.0", "UK"),
    (9, "2010-01.csv", "1007", "A", "MUG", "1", "bad", "2.50", "x", "UK"),
    (10, "2010-01.csv", "1008", "A", "MUG", "1", "bad", "2.50", "1.0", None),
    (11, "2010-01.csv", "1009", "A", "MUG", "1", "2010-01-07 10:00:00", "2.50", "1.0", None),
    (12, "2010-02.csv", "c1010", "A", "RED MUG", "4", "2010-02-01 08:00:00", "2.50", "1.0", "Spain"),
    (13, "2010-02.csv", "1011", "D", "TRAY", "1", "2010-02-02 01:00:00", "7.00", "2.0", "France"),
    (14, "2010-02.csv", "1001", "A", "MUG", "5", "2010-01-04 09:00:00", "2.50", "1.0", "UK"),
]

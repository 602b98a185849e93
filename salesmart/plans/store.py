"""The warehouse as Parquet tables below one root folder.

Write patterns follow what each table needs without a transactional table
format:

* ``raw`` and ``rejected`` are partitioned by ``source_file`` and written with
  dynamic partition overwrite, so replaying a file after a crash replaces its
  rows instead of duplicating them. A partition that may lose all its rows gets
  one without an arrival number, which readers never see.
* ``staging`` is append-only (stored rows are never replaced) and partitioned by
  invoice month, so the insert-if-absent anti join reads only the months a
  batch touches (dynamic partition pruning).
* ``ingestion_log``, ``loaded_files`` and ``staged_files`` are small
  append-only logs with one row per file, written after the rows they
  describe, so a crash leaves work to be redone rather than lost, and the set
  of pending files is found without scanning the raw table.
* The star schema and marts are replaced whole on every rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import INGESTION_LOG_SCHEMA, MONEY_SUM, RAW_SCHEMA, REJECTED_SCHEMA, STAGING_SCHEMA

RAW = "raw/sales_raw"
LOG = "meta/ingestion_log"
STAGED_FILES = "meta/staged_files"
LOADED_FILES = "meta/loaded_files"
STAGING = "staging/sales_valid"
REJECTED = "staging/rejected_records"
DIM_CUSTOMER = "dw/dim_customer"
DIM_PRODUCT = "dw/dim_product"
DIM_DATE = "dw/dim_date"
DIM_GEOGRAPHY = "dw/dim_geography"
FACT_SALES = "dw/fact_sales"
CUSTOMER_RFM = "mart/customer_rfm"
SALES_MONTHLY = "mart/sales_monthly"
# What merging new rows needs to know of the rows merged before.
MARTS_BUILT = "meta/marts_built"
INVOICE_PARTS = "state/invoice_parts"
DESCRIPTION_COUNTS = "state/description_counts"
CUSTOMER_SUMMARY = "state/customer_summary"
STREAM_REJECTED = "stream/rejected_records"

RAW_STORED = T.StructType([*RAW_SCHEMA.fields, T.StructField("line_no", T.LongType())])
LINE_NO = T.StructField("line_no", T.LongType())
STAGING_STORED = T.StructType([*STAGING_SCHEMA.fields, LINE_NO, T.StructField("invoice_month", T.StringType())])
REJECTED_STORED = T.StructType([*REJECTED_SCHEMA.fields, LINE_NO])
INVOICE_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("arrived", T.DecimalType(32, 0)),
        T.StructField("revenue", MONEY_SUM),
        T.StructField("month_key", T.StringType()),
    ]
)
# One row: how many staged rows the marts hold, and the last arrival number among
# them. No row while they are being written.
MARTS_BUILT_SCHEMA = T.StructType([T.StructField("staged_rows", T.LongType()), T.StructField("last_row_seq", T.LongType())])
# The last arrival number of a file when it was validated; NULL covers all loads.
STAGED_FILES_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("last_row_seq", T.LongType())]
)
# One row per load of a file: its arrival-number range and line count.
LOADED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("first_row_seq", T.LongType()),
        T.StructField("last_row_seq", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)
# Rejects of streamed lines are keyed by micro-batch, so a replayed batch
# replaces exactly its own rows.
STREAM_REJECTED_STORED = T.StructType([*REJECTED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

SCHEMAS = {
    RAW: RAW_STORED,
    LOG: INGESTION_LOG_SCHEMA,
    STAGED_FILES: STAGED_FILES_SCHEMA,
    LOADED_FILES: LOADED_FILES_SCHEMA,
    STAGING: STAGING_STORED,
    REJECTED: REJECTED_STORED,
    INVOICE_PARTS: INVOICE_PARTS_SCHEMA,
    MARTS_BUILT: MARTS_BUILT_SCHEMA,
    STREAM_REJECTED: STREAM_REJECTED_STORED,
}
PARTITIONS = {
    RAW: ("source_file",),
    REJECTED: ("source_file",),
    STAGING: ("invoice_month",),
    STREAM_REJECTED: ("batch_id",),
    INVOICE_PARTS: ("month_key",),
}
# Tables whose partitions are replaced, perhaps by nothing.
REPLACED = {RAW, REJECTED, STAGING}
# Tables with few partitions whose new rows come out of a shuffle by key. They are
# added as they lie: every task writes a file for each month that it holds, which
# costs less than a second shuffle of all rows.
ADDED_IN_PLACE = {STAGING}

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
FILES_AT_ONCE = 8


def run_together(*writes) -> None:
    """Run independent table writes as concurrent Spark jobs and wait for all;
    the first failure is raised. Each write is a no-argument callable."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def rows_of_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``df`` whose source_file is in ``files``. Spark reads only the
    partitions of those files if their names fit a broadcast; it looks for such
    pruning only behind a condition, which every name meets."""
    names = files.select("source_file").where(F.length("source_file") > 0)
    return df.join(names, "source_file", "left_semi")


def scattered(df: DataFrame, parts: Sequence[str]) -> bool:
    """Whether writing ``df`` as it lies, a file for each task and partition, would take
    more than two files for a partition on average. Reads the partition columns only."""
    pieces = df.select(*parts, F.spark_partition_id().alias("task")).distinct()
    files = pieces.groupBy(*parts).agg(F.count(F.lit(1)).alias("files"))
    return (files.agg(F.avg("files")).first()[0] or 0) > 2


class Warehouse:
    """Tables of one warehouse, addressed by ``layer/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._work: list[str] = []  # work tables that this object has written

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Whether the table has been written."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return path.getFileSystem(conf).exists(path)

    def read(self, table: str) -> DataFrame:
        """The stored table; an empty frame with the table's schema if it was
        never written (tables without a declared schema must exist)."""
        schema = SCHEMAS.get(table)
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).parquet(self.path(table))
        return stored.where(F.col("row_seq").isNotNull()) if table in REPLACED else stored

    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        schema = SCHEMAS.get(table)
        if schema is None:
            return df
        # Columns the frame lacks (such as line_no of rows seeded from an older
        # raw table) are stored as NULL.
        return df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )

    def _clustered(self, df: DataFrame, table: str) -> DataFrame:
        """Rows grouped by the table's partition columns before a partitioned
        write, so each partition folder gets few files. The rebalance hint
        lets adaptive execution split a partition too big for one task and
        merge small ones."""
        parts: Sequence[str] = PARTITIONS.get(table, ())
        conformed = self._conform(df, table)
        return conformed.hint("rebalance", *parts) if parts else conformed

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table."""
        rows = self._conform(df, table) if table in ADDED_IN_PLACE else self._clustered(df, table)
        writer = rows.write.mode("append")
        parts: Sequence[str] = PARTITIONS.get(table, ())
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def overwrite_partitions(self, df: DataFrame, table: str, emptied: DataFrame | None = None) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic overwrite), and
        empty those that only ``emptied``, a table of partition columns, names.

        All of ``emptied`` get a row that readers never see, also those with rows in
        ``df``: finding out which have none would compute ``df`` a second time."""
        rows = self._conform(df, table)
        if emptied is not None:
            rows = rows.unionByName(emptied.select(*PARTITIONS[table]).distinct(), allowMissingColumns=True)
        self._replace_partitions(self._clustered(rows, table), table)

    def copy_partitions(self, df: DataFrame, table: str) -> None:
        """:meth:`overwrite_partitions` for a table stored elsewhere. Its rows are only
        shuffled if those of a partition lie scattered over many tasks."""
        rows = self._clustered(df, table) if scattered(df, PARTITIONS[table]) else self._conform(df, table)
        self._replace_partitions(rows, table)

    def _replace_partitions(self, rows: DataFrame, table: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*PARTITIONS[table]).parquet(self.path(table))

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace the whole table."""
        writer = self._clustered(df, table).write.mode("overwrite").option("partitionOverwriteMode", "static")
        parts: Sequence[str] = PARTITIONS.get(table, ())
        (writer.partitionBy(*parts) if parts else writer).parquet(self.path(table))

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to the warehouse's work area and read it back, cutting
        lineage so later steps neither recompute nor re-read its inputs."""
        import uuid

        path = self.path(f"_work/{label}-{uuid.uuid4().hex[:8]}")
        self._work.append(path)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def materialize_files(self, df: DataFrame, label: str) -> DataFrame:
        """:meth:`materialize` for rows worked out from whole files in Python. A worker
        holds all files of a batch at once, so that batches of many would fill its memory."""
        before = self.spark.conf.get(BATCH_ROWS)
        self.spark.conf.set(BATCH_ROWS, str(FILES_AT_ONCE))
        try:
            return self.materialize(df, label)
        finally:
            self.spark.conf.set(BATCH_ROWS, before)

    def drop_work(self) -> None:
        """Delete the work tables that this object has written. Frames that still
        read them become unusable."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while self._work:
            path = jvm.org.apache.hadoop.fs.Path(self._work.pop())
            path.getFileSystem(conf).delete(path, True)

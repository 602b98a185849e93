"""Reading the warehouse's input tables from a dataset folder.

A dataset folder holds one Parquet table per name, ``<folder>/<name>.parquet``:
``landed_lines`` (raw lines already loaded), ``landing_files`` (the landing
folder as it is now) and ``ingestion_log`` (audit log of earlier loads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import INGESTION_LOG_SCHEMA, LANDING_FILE_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A dataset table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The schema's columns in its order and types. A column written with
    another physical type (an all-NULL column, say) is cast; a cast of a
    matching type is a no-op that Catalyst removes."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines already loaded, in the raw table's column order."""
    return conform(read_table(spark, data_dir, "landed_lines"), RAW_SCHEMA)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing folder listing with file bodies."""
    return conform(read_table(spark, data_dir, "landing_files"), LANDING_FILE_SCHEMA)


def ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit log of earlier loads."""
    return conform(read_table(spark, data_dir, "ingestion_log"), INGESTION_LOG_SCHEMA)

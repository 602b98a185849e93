"""Take landing files as a stream: load each new file once, validate its
lines and insert unseen staging keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans.extract import load_new_files
from salesmart.plans.store import Warehouse
from salesmart.plans.validate import validate_pending
from salesmart.schemas import LANDING_FILE_SCHEMA
from salesmart.sources.landing import plain_file_name


def landing_table_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing-file rows (source_file, byte_size, modified_at, body) arriving
    as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LANDING_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_folder_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files dropped into a landing folder, one row per file with its whole
    text as the body."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select(
        plain_file_name().alias("source_file"),
        F.col("_metadata.file_size").alias("byte_size"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("body"),
    )


def process_landing_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Load the batch's new files (logged ones are skipped, failing ones are
    logged and contribute nothing) and validate them into staging."""
    try:
        load_new_files(wh, batch)
        validate_pending(wh)
    finally:
        wh.drop_work()


def start_landing_stream(wh: Warehouse, source: DataFrame, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start taking landing files from ``source`` into ``wh``."""
    writer = source.writeStream.foreachBatch(lambda df, n: process_landing_batch(wh, df)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

"""Continuous ingest of survey records with Structured Streaming.

Records arrive as Parquet files.  The stream keeps the first record of every
``person_id`` with Spark's stateful ``dropDuplicates`` (no watermark, so late
records are never dropped for lateness; the key state lives in the
checkpoint and survives restarts), then each micro-batch is cleaned the same
way as the batch ingest (``sources.ingest``): category text trimmed, the
``?`` sentinel turned into NULL, invalid records set aside with a reason, and
category spellings mapped to one canonical spelling per case-folded value.

Canonical spellings are state too: a declared level keeps its declared
spelling, and any other value keeps the spelling first seen for it, in
arrival order.  New spellings of a batch are written beside the sink, so
later batches and restarts reuse them.

Every write of micro-batch ``b`` goes to its own ``batch=b`` folder with
overwrite, so a batch replayed after a failure replaces its own output and
never duplicates it.  Progress is checkpointed in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.session import source_path
from tablearn.sources.ingest import (INCOME_CATEGORIES, INCOME_COLUMNS, MISSING_SENTINEL, apply_spellings,
                                     income_checks, strip_text)
from tablearn.sources.store import read_if_present
from tablearn.sources.tables import read_table
from tablearn.streaming.state import state_on_disk

FILES_PER_BATCH = 16   # a batch costs seconds however few records it has


def _declared(levels: DataFrame) -> DataFrame:
    return levels.select("feature", F.lower(strip_text(F.col("level"))).alias("key"),
                         F.col("level").alias("canonical")).dropDuplicates(["feature", "key"])


def first_spellings(records: DataFrame) -> DataFrame:
    """The spelling that came first for each (feature, case-folded value).

    The first row of each spelling in each file is found first.  That is a number, which
    Spark keeps in a hash table; to keep a text by order it would sort all cells."""
    cells = records.select("_seq.*", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in INCOME_CATEGORIES])))
    by_file = (cells.where(F.col("value").isNotNull())
               .groupBy("feature", "value", "file_modification_time", "file_path")
               .agg(F.min("row_index").alias("row_index")))
    arrival = F.struct("file_modification_time", "file_path", "row_index")
    return by_file.groupBy("feature", F.lower("value").alias("key")).agg(F.min_by("value", arrival).alias("first"))


def clean_batch(spark: SparkSession, batch: DataFrame, batch_id: int, levels: DataFrame, out_dir: str) -> None:
    """Clean one micro-batch of first-seen records and write its three parts
    (clean rows, quarantine, new spellings) under ``batch=<batch_id>``.
    ``_seq`` orders the records as they arrived.  Only spellings of earlier
    batches count as known, so a batch that runs again finds what it found first."""
    trimmed = batch
    for c in INCOME_CATEGORIES:
        stripped = strip_text(F.col(c))
        trimmed = trimmed.withColumn(c, F.when(stripped == MISSING_SENTINEL, None).otherwise(stripped))
    checked = trimmed.withColumn("_reason", income_checks(trimmed)).persist()
    try:
        good = checked.where(F.col("_reason").isNull()).drop("_reason")
        quarantine = checked.where(F.col("_reason").isNotNull()).select(
            "person_id", F.col("_reason").alias("reason"))

        known = read_if_present(spark, f"{out_dir}/spellings")
        fresh = first_spellings(good).join(_declared(levels), ["feature", "key"], "left").select(
            "feature", "key", F.coalesce("canonical", "first").alias("canonical"))
        if known is not None:
            earlier = known.where(F.col("batch") < batch_id).select("feature", "key")
            fresh = fresh.join(earlier, ["feature", "key"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out_dir}/spellings/batch={batch_id}")
        spellings = spark.read.parquet(f"{out_dir}/spellings").select("feature", "key", "canonical")
        clean = apply_spellings(good, spellings, INCOME_CATEGORIES)
        clean.select(*INCOME_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/clean/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
    finally:
        checked.unpersist()


def start_income_stream(spark: SparkSession, source_glob: str, levels: DataFrame, out_dir: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the ingest over the Parquet files matching ``source_glob``.
    Returns the running ``StreamingQuery``."""
    schema = spark.read.parquet(source_glob).schema
    levels = levels.select("feature", "level").persist()
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_glob).select("*", arrival.alias("_seq")).dropDuplicates(["person_id"]))
    writer = (stream.writeStream.foreachBatch(lambda df, bid: clean_batch(spark, df, bid, levels, out_dir))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def income_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the continuous ingest over the survey records until every record
    present has been read, then return the clean sink table."""
    out_dir = source_path(spark, data_dir, "income_stream")
    query = start_income_stream(spark, f"{data_dir}/income_rows*.parquet",
                                read_table(spark, data_dir, "level_orders"), out_dir, FILES_PER_BATCH)
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/clean").select(*INCOME_COLUMNS)

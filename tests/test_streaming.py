"""The streaming survey ingest: several micro-batches, a restart and replayed
records must leave the same sink as the batch ingest over the same rows."""

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from tablearn.session import source_path
from tablearn.sources.ingest import INCOME_CATEGORIES, INCOME_COLUMNS, clean_income
from tablearn.sources.tables import read_table
from tablearn.streaming.income_stream import first_spellings, income_stream_ingest, start_income_stream


def _rows(df):
    return sorted(tuple(r) for r in df.select(*INCOME_COLUMNS).collect())


def test_stream_matches_batch_and_survives_restart(spark, small_dir):
    raw = read_table(spark, small_dir, "income_rows")
    levels = read_table(spark, small_dir, "level_orders")
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    incoming = os.path.join(work, "incoming")
    out_dir = os.path.join(work, "sink")
    parts = raw.withColumn("_part", F.pmod(F.xxhash64("person_id"), F.lit(3)))
    for p in range(3):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{incoming}/part{p}")
    glob = f"{incoming}/part*/*.parquet"

    start_income_stream(spark, glob, levels, out_dir).awaitTermination()
    first = spark.read.parquet(f"{out_dir}/clean")
    assert first.select("person_id").distinct().count() == first.count()

    # Records delivered again later, after a restart, add nothing.
    raw.limit(50).coalesce(1).write.parquet(f"{incoming}/part9")
    start_income_stream(spark, glob, levels, out_dir).awaitTermination()
    after = spark.read.parquet(f"{out_dir}/clean")
    assert after.count() == first.count()

    expected, quarantine = clean_income(raw, levels)
    assert _rows(after) == _rows(expected)
    streamed_q = spark.read.parquet(f"{out_dir}/quarantine")
    assert sorted(tuple(r) for r in streamed_q.collect()) == sorted(tuple(r) for r in quarantine.collect())


def _sink(spark, out_dir):
    return {part: sorted(map(str, spark.read.parquet(f"{out_dir}/{part}").collect()))
            for part in ("clean", "quarantine", "spellings")}


def test_a_batch_that_runs_again_changes_nothing(spark, small_dir):
    raw = read_table(spark, small_dir, "income_rows")
    levels = read_table(spark, small_dir, "level_orders")
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    out_dir = f"{work}/sink"
    half = F.pmod(F.xxhash64("person_id"), F.lit(2))
    for batch in (0, 1):
        raw.where(half == batch).coalesce(1).write.parquet(f"{work}/incoming/part{batch}")
        start_income_stream(spark, f"{work}/incoming/part*/*.parquet", levels, out_dir).awaitTermination()
        before = _sink(spark, out_dir)
        # As if the job had stopped between writing the batch and noting it as done.
        for name in (str(batch), f".{batch}.crc"):
            if os.path.exists(f"{out_dir}/checkpoint/commits/{name}"):
                os.remove(f"{out_dir}/checkpoint/commits/{name}")
        start_income_stream(spark, f"{work}/incoming/part*/*.parquet", levels, out_dir).awaitTermination()
        assert _sink(spark, out_dir) == before


def test_the_spelling_that_came_first_stays(spark, small_dir):
    levels = read_table(spark, small_dir, "level_orders")
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    one = read_table(spark, small_dir, "income_rows").where("split = 'train' and income_over_50k = 1").limit(1)
    # Country names made up for the test.
    spelled = F.when(F.col("id") == 0, "Xland").when(F.col("id") % 2 == 0, "XLAND").otherwise("xland")
    many = spark.range(0, 200, 1, 1).crossJoin(F.broadcast(one)).withColumn("person_id", F.col("id")).withColumn("native_country", spelled)
    many.drop("id").coalesce(1).write.parquet(f"{work}/incoming")
    start_income_stream(spark, f"{work}/incoming/*.parquet", levels, f"{work}/sink").awaitTermination()
    assert [r[0] for r in spark.read.parquet(f"{work}/sink/clean").select("native_country").distinct().collect()] == ["Xland"]


def test_first_spellings_follow_files_then_rows_and_sort_no_cells(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    # Country names made up for the test.
    arrived = [((late, "a", 0), "XLAND"), ((early, "b", 5), "Xland"), ((early, "b", 9), "xland"), ((early, "c", 0), "xLAND"),
               ((early, "b", 0), None), ((late, "a", 1), ""), ((late, "a", 2), "Yland"), ((late, "a", 2), "Yland")]
    records = spark.createDataFrame(
        arrived, "_seq struct<file_modification_time timestamp, file_path string, row_index bigint>, native_country string")
    for c in INCOME_CATEGORIES[:-1]:
        records = records.withColumn(c, F.lit(None).cast("string"))
    first = first_spellings(records)
    assert sorted(map(tuple, first.collect())) == [
        ("native_country", "", ""), ("native_country", "xland", "Xland"), ("native_country", "yland", "Yland")]
    nearest_to_rows = re.findall(r"\w+Aggregate", first._jdf.queryExecution().sparkPlan().toString())[-1]
    assert nearest_to_rows == "HashAggregate"


def test_small_files_share_a_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    raw = read_table(spark, small_dir, "income_rows")
    for part in range(3):
        raw.where(F.pmod(F.xxhash64("person_id"), F.lit(3)) == part).coalesce(1).write.parquet(f"{work}/income_rows_{part}.parquet")
    read_table(spark, small_dir, "level_orders").write.parquet(f"{work}/level_orders.parquet")
    assert income_stream_ingest(spark, work).count() == raw.select("person_id").distinct().count() - spark.read.parquet(
        f"{source_path(spark, work, 'income_stream')}/quarantine").count()
    assert spark.read.parquet(f"{source_path(spark, work, 'income_stream')}/clean").select("batch").distinct().count() == 1

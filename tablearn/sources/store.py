"""Writing reports, predictions and model tables, and resuming stored results.

Reports and model tables are Parquet (or CSV with a header for submissions)
under a folder the caller names; a rerun replaces the folder.  ``resume``
computes only the rows a stored report lacks and appends them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a result table, replacing an earlier one; small reports go in one file."""
    writer = df.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)
    return path


def write_predictions(df: DataFrame, folder: str, name: str = "submission", stamp: bool = False) -> str:
    """Write ``ID, Prediction`` as a CSV with a header, optionally under a
    timestamped name."""
    suffix = dt.datetime.now(dt.timezone.utc).strftime("_%Y-%m-%d_%H-%M-%S") if stamp else ""
    path = f"{folder}/{name}{suffix}"
    df.select("ID", "Prediction").orderBy("ID").write.mode("overwrite").option("header", "true").csv(path)
    return path


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def resume(spark: SparkSession, path: str, wanted: DataFrame, keys: Sequence[str],
           compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of a stored report for ``wanted`` keys, computing and appending only
    the missing ones.  ``compute`` receives the missing keys."""
    done = read_if_present(spark, path)
    missing = wanted if done is None else wanted.join(done.select(*keys), list(keys), "left_anti")
    if missing.limit(1).count():
        fresh = compute(missing)
        fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path).join(wanted.select(*keys), list(keys), "left_semi")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a model table and return it read back, so later use is lineage-free."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

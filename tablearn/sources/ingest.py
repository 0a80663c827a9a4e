"""Validation and normalisation of the raw survey and marketing tables.

``clean_income`` turns raw survey records into one clean row per person:
repeats are dropped, category text is trimmed and mapped to one canonical
spelling per case-folded value, the ``?`` sentinel becomes NULL, and records
with an invalid split, an out-of-range label or junk text in a category cell
are set aside in a quarantine table with a reason.

``clean_bank`` checks every marketing contact against its declared domains,
encodes the yes/no label as 1/0 and quarantines the rest.

Both return ``(clean, quarantine)`` DataFrames; ``write_clean`` persists them,
replacing any earlier run.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.session import cut_lineage, work_path
from tablearn.sources.tables import read_table

INCOME_CATEGORIES = ["workclass", "education", "marital_status", "occupation", "relationship",
                     "race", "sex", "native_country"]
INCOME_COLUMNS = ["person_id", "split", "age", "workclass", "fnlwgt", "education", "education_num",
                  "marital_status", "occupation", "relationship", "race", "sex", "capital_gain",
                  "capital_loss", "hours_per_week", "native_country", "income_over_50k",
                  "received_at"]
INCOME_SPLITS = ["train", "score"]
MISSING_SENTINEL = "?"
MAX_CATEGORY_LENGTH = 64
MAX_REPEATED_KEYS = 2_000_000

BANK_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
BANK_SPLITS = ["train", "test"]
BANK_LABELS = ["yes", "no"]
BANK_COLUMNS = ["call_id", "client_id", "split", "age", "job", "marital", "education", "default",
                "balance", "housing", "loan", "contact", "day", "month", "duration", "campaign",
                "pdays", "previous", "poutcome", "label", "logged_at"]


def strip_text(c: Column) -> Column:
    """Remove white space at both ends (spaces, tabs, line breaks).

    Texts whose first and last bytes can't be white space are left alone, which is faster."""
    code, space = c.cast("binary"), F.lit(b" ")
    may_be_padded = (F.substring(code, 1, 1) <= space) | (F.substring(code, -1, 1) <= space)
    return F.when(may_be_padded, F.trim(c, F.lit(" \t\n\x0b\f\r"))).otherwise(c)


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def income_checks(df: DataFrame) -> Column:
    """The quarantine reason of a trimmed survey record, NULL when valid."""
    label = F.col("income_over_50k")
    long_cell = F.lit(False)
    for c in INCOME_CATEGORIES:
        long_cell = long_cell | F.coalesce(F.length(F.col(c)) > MAX_CATEGORY_LENGTH, F.lit(False))
    return _first_reason([
        (F.col("person_id").isNull(), "missing_person_id"),
        (~F.coalesce(F.col("split").isin(INCOME_SPLITS), F.lit(False)), "bad_split"),
        (label.isNotNull() & ~label.isin(0, 1), "bad_label"),
        (long_cell, "long_text"),
    ])


def canonical_spellings(records: DataFrame, levels: DataFrame, columns: list[str]) -> DataFrame:
    """One canonical spelling per (feature, case-folded value).

    A declared level's own spelling wins; otherwise the most frequent spelling
    among the records (ties to the smallest text in code-point order).
    """
    cells = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns
    ])).alias("cell")).select("cell.feature", "cell.value").where(F.col("value").isNotNull())
    counted = cells.groupBy("feature", "value").count().withColumn("key", F.lower("value"))
    frequent = counted.groupBy("feature", "key").agg(
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("frequent"))
    declared = levels.select("feature", F.lower(strip_text(F.col("level"))).alias("key"),
                             F.col("level").alias("declared")).dropDuplicates(["feature", "key"])
    return (frequent.join(declared, ["feature", "key"], "left")
            .select("feature", "key", F.coalesce("declared", "frequent").alias("canonical")))


def apply_spellings(df: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each listed column by its canonical spelling.

    ``spellings`` is a written table, so Spark knows its size and broadcasts
    it only while it is small.
    """
    out = df
    for c in columns:
        lookup = spellings.where(F.col("feature") == c).select(
            F.col("key").alias(f"_k_{c}"), F.col("canonical").alias(f"_v_{c}"))
        out = (out.join(lookup, F.lower(F.col(c)) == F.col(f"_k_{c}"), "left")
               .withColumn(c, F.col(f"_v_{c}")).drop(f"_k_{c}", f"_v_{c}"))
    return out


def drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """One whole row for each ``key``.

    Repeats are few, so rows go to their keys' partitions first.  Dropping repeats
    before that would sort the whole table once more and save little."""
    others = F.struct(*[c for c in df.columns if c != key])
    kept = df.repartition(key).groupBy(key).agg(F.first(others).alias("_row"))
    return kept.select(key, "_row.*").select(*df.columns)


def one_row_each(df: DataFrame, key: str, max_repeated: int = MAX_REPEATED_KEYS) -> DataFrame:
    """One whole row for each ``key``, NULL too, shuffling whole rows only where keys repeat.

    The repeated keys are found among the keys alone and broadcast.  More than
    ``max_repeated`` are not, and all rows are shuffled."""
    repeated = cut_lineage(df.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key"))
    if repeated.count() > max_repeated:
        return drop_repeats(df, key)
    same = F.col(key).eqNullSafe(F.col("_key"))
    return (df.join(F.broadcast(repeated), same, "left_anti")
            .unionByName(cut_lineage(drop_repeats(df.join(F.broadcast(repeated), same, "left_semi"), key))))


def clean_income(raw: DataFrame, levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean raw survey records; returns ``(clean, quarantine)``."""
    trimmed = one_row_each(raw, "person_id")
    for c in INCOME_CATEGORIES:
        trimmed = trimmed.withColumn(c, F.nullif(strip_text(F.col(c)), F.lit(MISSING_SENTINEL)))
    checked = cut_lineage(trimmed.withColumn("_reason", income_checks(trimmed)))
    good = checked.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "person_id", F.col("_reason").alias("reason"))
    spellings = cut_lineage(canonical_spellings(good, levels, INCOME_CATEGORIES))
    clean = apply_spellings(good, spellings, INCOME_CATEGORIES).select(*INCOME_COLUMNS)
    return clean, quarantine


def bank_checks() -> Column:
    nonneg = [(F.col(c) < 0, f"negative_{c}") for c in ("age", "duration", "campaign", "previous")]
    return _first_reason([
        (F.col("call_id").isNull(), "missing_call_id"),
        (~F.coalesce(F.col("split").isin(BANK_SPLITS), F.lit(False)), "bad_split"),
        (~F.coalesce(F.col("y").isin(BANK_LABELS), F.lit(False)), "bad_label"),
        (~F.coalesce(F.col("month").isin(BANK_MONTHS), F.lit(False)), "bad_month"),
        (~F.coalesce(F.col("day").between(1, 31), F.lit(False)), "bad_day"),
    ] + nonneg + [
        (~F.coalesce((F.col("pdays") == -1) | (F.col("pdays") > 0), F.lit(False)), "bad_pdays"),
    ])


def clean_bank(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate marketing contacts; returns ``(clean, quarantine)``."""
    checked = raw.withColumn("_reason", bank_checks())
    clean = (checked.where(F.col("_reason").isNull())
             .withColumn("label", F.when(F.col("y") == "yes", 1).otherwise(0))
             .select(*BANK_COLUMNS))
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "call_id", F.col("_reason").alias("reason"))
    return clean, quarantine


def write_clean(clean: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write both tables under ``out_dir``, replacing an earlier run."""
    clean_path = f"{out_dir}/clean"
    quarantine_path = f"{out_dir}/quarantine"
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def _source_tag(data_dir: str, *names: str) -> str:
    stamp = [os.path.abspath(data_dir)]
    for name in names:
        path = os.path.join(data_dir, f"{name}.parquet")
        try:
            st = os.stat(path)
            stamp.append(f"{name}:{st.st_size}:{st.st_mtime_ns}")
        except OSError:
            stamp.append(name)
    return hashlib.sha1("|".join(stamp).encode()).hexdigest()[:16]


_WRITTEN: dict[tuple[int, str, str], str] = {}


def _ingested(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Run an ingest once per session and source, writing it to the shared folder."""
    tables = ("income_rows", "level_orders") if kind == "income" else ("bank_calls",)
    tag = _source_tag(data_dir, *tables)
    key = (id(spark.sparkContext._jsc), kind, tag)
    if key not in _WRITTEN:
        out_dir = work_path(spark, f"{kind}_ingest", tag)
        if kind == "income":
            clean, quarantine = clean_income(read_table(spark, data_dir, "income_rows"),
                                             read_table(spark, data_dir, "level_orders"))
        else:
            clean, quarantine = clean_bank(read_table(spark, data_dir, "bank_calls"))
        write_clean(clean, quarantine, out_dir)
        _WRITTEN[key] = out_dir
    return _WRITTEN[key]


def income_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean survey table, ingested once per session into the shared folder."""
    return spark.read.parquet(_ingested(spark, data_dir, "income") + "/clean")


def income_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_ingested(spark, data_dir, "income") + "/quarantine")


def bank_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean marketing table, ingested once per session into the shared folder."""
    return spark.read.parquet(_ingested(spark, data_dir, "bank") + "/clean")


def bank_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_ingested(spark, data_dir, "bank") + "/quarantine")


def labelled_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean survey rows of split train that carry a label."""
    return income_clean_table(spark, data_dir).where(
        (F.col("split") == "train") & F.col("income_over_50k").isNotNull())

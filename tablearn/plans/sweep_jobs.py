"""Depth sweeps of multiway trees beyond the car ratings, and the stacked
report across data sets.

All criteria and variants of a sweep grow together in one level loop (the
model id is part of every grouping key), and one unlimited fit per model
answers every depth limit.  Contacts with equal levels, class and split are one
weighted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.operators import trees as tr
from tablearn.plans import car_jobs
from tablearn.plans.bank_jobs import FEATURES as BANK_FEATURES
from tablearn.plans.bank_jobs import leveled_bank
from tablearn.plans.tree_plans import sweep_errors
from tablearn.session import source_path
from tablearn.sources.store import save_table

BANK_VARIANTS = ("kept", "imputed")
BANK_DEPTHS = list(range(1, 17))


def bank_tree_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error per variant (unknown kept or imputed), criterion and
    depth 1..16; the report is written to the shared folder."""
    kept = leveled_bank(spark, data_dir, impute=False)
    imputed = leveled_bank(spark, data_dir, impute=True)
    coding = tr.fit_level_coding(kept, BANK_FEATURES, "label")
    n_crit = len(tr.CRITERIA)
    coded = [frame.select(F.lit(v * n_crit).alias("first"), coding.code_array().alias("x"), coding.class_code("label").alias("y"), "split")
             for v, frame in enumerate((kept, imputed))]
    patterns = tr.pattern_rows(coded[0].unionByName(coded[1]))
    patterns = patterns.withColumn("model", F.explode(F.sequence("first", F.col("first") + n_crit - 1)))
    specs = [tr.TreeSpec(c) for _ in BANK_VARIANTS for c in tr.CRITERIA]
    fit = tr.grow_trees(patterns.withColumn("w", F.when(F.col("split") == "train", F.col("n")).otherwise(0)), coding, specs)
    errors = sweep_errors(fit, patterns.select("model", "row_id", "y", "split", "n"), BANK_DEPTHS)
    variant = F.element_at(F.array(*[F.lit(v) for v in BANK_VARIANTS]), (F.col("model") / n_crit).cast("int") + 1)
    crit = F.element_at(F.array(*[F.lit(c) for c in tr.CRITERIA]), F.col("model") % n_crit + 1)
    out = errors.select(variant.alias("variant"), crit.alias("criterion"), F.col("depth").cast("int"),
                        "train_error", "test_error")
    return save_table(out, source_path(spark, data_dir, "reports", "bank_tree_sweep"))


def stack_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car and marketing sweep reports tagged by data set and stacked, with
    train and test errors as separate rows."""
    car = car_jobs.car_tree_sweep(spark, data_dir).withColumn("dataset", F.lit("car"))
    bank = bank_tree_sweep(spark, data_dir).withColumn("dataset", F.lit("bank"))
    car = car.withColumn("variant", F.lit("kept"))
    both = car.unionByName(bank, allowMissingColumns=True)
    which = F.array(F.struct(F.lit("train").alias("which"), F.col("train_error").alias("error")),
                    F.struct(F.lit("test").alias("which"), F.col("test_error").alias("error")))
    return both.select("dataset", "variant", "criterion", F.col("depth").cast("int"), F.inline(which))

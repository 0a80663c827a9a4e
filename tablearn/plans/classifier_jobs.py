"""Probability classifiers on the card accounts: a random forest of threshold
trees (Spark MLlib) and second-order boosted trees (``operators.gbt``).

Both hold out a uniform 20% of the accounts (floor) as the test split and use
every column except the id and the label as a numeric feature.  Fitted models
are written to the shared folder; the returned frame is one probability per
test account.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.functions.keys import uniform, uniform_rank
from tablearn.operators import gbt
from tablearn.session import source_path
from tablearn.sources.store import save_table
from tablearn.sources.tables import read_table

SEED = 0
LABEL = "default_payment_next_month"
FEATURES = ["limit_bal", "sex", "education", "marriage", "age", "pay_0", "pay_2", "pay_3", "pay_4", "pay_5",
            "pay_6", "bill_amt1", "bill_amt2", "bill_amt3", "bill_amt4", "bill_amt5", "bill_amt6",
            "pay_amt1", "pay_amt2", "pay_amt3", "pay_amt4", "pay_amt5", "pay_amt6"]
FOREST_TREES = 100
FOREST_DEPTH = 10
CREDIT_BOOST = gbt.BoostSettings(n_trees=30, max_depth=4, rate=0.3, subsample=0.9, colsample=0.8,
                                 min_child_weight=1.0, gamma=0.0, reg_lambda=1.0, reg_alpha=0.0, seed=SEED)


def credit_holdout(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Accounts with ``split``: the floor(share * N) accounts with the lowest
    seeded uniform are ``test``, the rest ``train``."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    n = accounts.count()
    n_test = int(n * test_share)
    ranked = uniform_rank(accounts, uniform(SEED, "credit_test", F.col("account_id")), "account_id",
                          n_rows=n, name="_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_r")


def binary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability per test account from 100 bootstrap threshold trees
    trying the square root of the feature count per split."""
    accounts = credit_holdout(spark, data_dir)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        accounts.select("account_id", "split", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                        F.col(LABEL).cast("double").alias("label")))
    forest = RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, featureSubsetStrategy="sqrt",
                                    subsamplingRate=1.0, bootstrap=True, seed=SEED, labelCol="label",
                                    featuresCol="features")
    model = forest.fit(assembled.where(F.col("split") == "train"))
    model.write().overwrite().save(source_path(spark, data_dir, "models", "credit_forest"))
    scored = model.transform(assembled.where(F.col("split") == "test"))
    return scored.select(F.col("account_id").cast("long"),
                         F.element_at(vector_to_array("probability"), 2).alias("probability"))


def gradient_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability per test account from second-order boosted trees;
    the tree table and the per-round training loss are stored."""
    accounts = credit_holdout(spark, data_dir)
    cuts = gbt.fit_thresholds(accounts.where(F.col("split") == "train"), FEATURES)
    rows = accounts.select(F.col("account_id").alias("row_id"), gbt.binned(FEATURES, cuts).alias("xb"), F.col(LABEL).alias("y"),
                           F.when(F.col("split") == "train", 0).otherwise(-1).alias("fold"))
    (fit,), state = gbt.fit_boosted(rows, [CREDIT_BOOST], [None], [len(c) + 1 for c in cuts])
    folder = source_path(spark, data_dir, "models", "credit_boost")
    gbt.save_model(spark, fit, FEATURES, cuts, folder)
    spark.createDataFrame(list(enumerate(fit.train_loss)), "n_trees int, train_log_loss double").write.mode("overwrite").parquet(f"{folder}/loss")
    test = state.where("fold < 0").select(F.col("row_id").alias("account_id"), gbt.probability(F.col("margins")[0]).alias("probability"))
    return save_table(test, f"{folder}/test_probabilities")

"""Jobs over the lab-mix table: exact least squares, batch gradient descent
with its learning-rate search, single-row and sharded stochastic descent,
interaction terms and the method comparison report.

Rows with a NULL input are left out of every fit.  The target is
``strength_mpa``; cost is half the mean squared error.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.operators import features as fe
from tablearn.operators import linear as li
from tablearn.session import source_path
from tablearn.sources.store import save_table
from tablearn.sources.tables import read_table

INPUTS = ["cement", "slag", "fly_ash", "water", "sp", "coarse_aggr", "fine_aggr"]
TARGET = "strength_mpa"
TERMS = ["intercept"] + INPUTS
RATES = [1.0 / 2 ** k for k in range(10)]
BATCH_RATE = 0.5
SGD_RATE = 1.0 / 512
SGD_STEPS = 200


def complete_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes with every input present."""
    return read_table(spark, data_dir, "concrete_mix").dropna(subset=INPUTS)


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least-squares weights on the raw inputs, intercept first."""
    w = li.centred_solve(_split(complete_mixes(spark, data_dir), "train"), INPUTS, TARGET)
    out = spark.createDataFrame([(t, float(v)) for t, v in zip(TERMS, w)], "term string, weight double")
    return save_table(out, source_path(spark, data_dir, "models", "concrete_least_squares"))


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the stored least-squares weights for every complete mix."""
    weights = {r["term"]: r["weight"] for r in least_squares(spark, data_dir).collect()}
    pred = F.lit(weights["intercept"])
    for c in INPUTS:
        pred = pred + F.lit(weights[c]) * F.col(c)
    mixes = complete_mixes(spark, data_dir).withColumn("prediction", pred)
    return mixes.select("mix_id", "split", "prediction",
                        F.pow(F.col(TARGET) - F.col("prediction"), 2).alias("sq_error"))


def _standardised_moments(spark: SparkSession, data_dir: str):
    mixes = complete_mixes(spark, data_dir)
    scaled, _ = li.standardise(mixes, INPUTS, _split(mixes, "train"))
    stats = li.moments(scaled, [F.col(c) for c in INPUTS], F.col(TARGET), ["split"])
    empty = li.Moments(*[0] * 4)
    return scaled, stats.get(("train",), empty), stats.get(("test",), empty)


def gradient_descent_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and costs after every batch step at rate 0.5 on standardised inputs."""
    _, train, test = _standardised_moments(spark, data_dir)
    run = li.batch_descent(train, BATCH_RATE, test, keep_history=True)
    if run.diverged:
        raise ValueError("batch gradient descent diverged")
    return spark.createDataFrame(
        run.history, "step int, train_cost double, test_cost double, step_norm double, weights array<double>")


def learning_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps to converge for each rate 1 .. 1/512 and the chosen rate."""
    _, train, _ = _standardised_moments(spark, data_dir)
    runs = [li.batch_descent(train, r) for r in RATES]
    chosen = li.choose_rate(runs)
    rows = [(r.rate, r.steps, r.diverged, None if r.diverged else train.cost(r.weights), r is chosen)
            for r in runs]
    return spark.createDataFrame(rows, "rate double, steps int, diverged boolean, train_cost double, chosen boolean")


def _first_train_rows(scaled: DataFrame, n: int):
    rows = _split(scaled, "train").orderBy("mix_id").limit(n).select(*INPUTS, TARGET).collect()
    x = np.array([[1.0] + [r[c] for c in INPUTS] for r in rows]).reshape(len(rows), len(TERMS))
    y = np.array([r[TARGET] for r in rows])
    return x, y


def concrete_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fit, batch descent at the searched rate and 200 single-row steps,
    all on standardised inputs, compared by train and test cost."""
    scaled, train, test = _standardised_moments(spark, data_dir)
    exact = li.centred_solve(_split(scaled, "train"), INPUTS, TARGET)
    chosen = li.choose_rate([li.batch_descent(train, r) for r in RATES])
    x, y = _first_train_rows(scaled, SGD_STEPS)
    sgd = li.sequential_sgd(x, y, SGD_RATE, SGD_STEPS, np.zeros(len(TERMS)))
    rows = [
        ("least_squares", None, None, train.cost(exact), test.cost(exact), exact.tolist()),
        ("batch", chosen.rate, chosen.steps, train.cost(chosen.weights), test.cost(chosen.weights),
         chosen.weights.tolist()),
        ("sgd", SGD_RATE, SGD_STEPS, train.cost(sgd), test.cost(sgd), sgd.tolist()),
    ]
    out = spark.createDataFrame(rows, "method string, rate double, steps int, train_cost double, "
                                      "test_cost double, weights array<double>")
    return save_table(out, source_path(spark, data_dir, "reports", "concrete_regression"))


def sharded_sgd(spark: SparkSession, data_dir: str, epochs: int = 20, shards: int = 8) -> DataFrame:
    """Parameter-averaged single-row descent: per epoch, each shard steps through
    its rows and the shard weights are averaged.  Reports costs per epoch."""
    scaled, train, test = _standardised_moments(spark, data_dir)
    history = li.sharded_sgd(_split(scaled, "train"), INPUTS, TARGET, "mix_id", SGD_RATE, epochs, shards)
    rows = [(e, train.cost(np.asarray(w)), test.cost(np.asarray(w)), w.tolist()) for e, w in history]
    return spark.createDataFrame(rows, "epoch int, train_cost double, test_cost double, weights array<double>")


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant, inputs and pairwise products of the raw inputs, in long form."""
    mixes = read_table(spark, data_dir, "concrete_mix")
    terms = fe.interaction_terms(INPUTS)
    pairs = F.array(*[F.struct(F.lit(n).alias("term"), c.alias("value")) for n, c in terms])
    return mixes.select("mix_id", F.inline(pairs))


# What ``interactions`` returns, as DuckDB SQL over the raw table.
_TERM_SQL = ["SELECT mix_id, '1' AS term, 1.0::DOUBLE AS value FROM concrete_mix"] + [
    f"SELECT mix_id, '{c}', {c}::DOUBLE FROM concrete_mix" for c in INPUTS] + [
    f"SELECT mix_id, '{a} {b}', {a}::DOUBLE * {b}::DOUBLE FROM concrete_mix"
    for i, a in enumerate(INPUTS) for b in INPUTS[i + 1:]]
INTERACTIONS_SQL = " UNION ALL ".join(_TERM_SQL)

"""Linear models checked against direct NumPy computations on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablearn.operators import linear as li
from tablearn.plans import concrete_jobs as K


@pytest.fixture(scope="module")
def mixes(spark, small_dir):
    pdf = spark.read.parquet(f"{small_dir}/concrete_mix.parquet").toPandas()
    return pdf.dropna(subset=K.INPUTS)


def _design(pdf):
    return np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in K.INPUTS])


def test_least_squares_matches_lstsq(spark, small_dir, mixes):
    train = mixes[mixes.split == "train"]
    expect, *_ = np.linalg.lstsq(_design(train), train[K.TARGET].to_numpy(float), rcond=None)
    got = {r["term"]: r["weight"] for r in K.least_squares(spark, small_dir).collect()}
    assert np.allclose([got[t] for t in K.TERMS], expect, rtol=1e-6, atol=1e-8)


def test_linear_predict_uses_the_weights(spark, small_dir, mixes):
    train = mixes[mixes.split == "train"]
    w, *_ = np.linalg.lstsq(_design(train), train[K.TARGET].to_numpy(float), rcond=None)
    got = K.linear_predict(spark, small_dir).toPandas().set_index("mix_id").loc[mixes.mix_id]
    pred = _design(mixes) @ w
    assert np.allclose(got.prediction.to_numpy(), pred, rtol=1e-6)
    assert np.allclose(got.sq_error.to_numpy(), (mixes[K.TARGET].to_numpy() - pred) ** 2, rtol=1e-5, atol=1e-9)


def test_descent_from_moments_equals_row_by_row_descent(spark, mixes):
    train = mixes[mixes.split == "train"]
    x = _design(train)
    mu, sd = x[:, 1:].mean(axis=0), x[:, 1:].std(axis=0)
    x[:, 1:] = (x[:, 1:] - mu) / sd
    y = train[K.TARGET].to_numpy(float)
    df = spark.createDataFrame(train[K.INPUTS + [K.TARGET, "split"]])
    scaled, _ = li.standardise(df, K.INPUTS, df)
    m = li.moments(scaled, [F.col(c) for c in K.INPUTS], F.col(K.TARGET))[()]
    run = li.batch_descent(m, 0.5, keep_history=True)
    w = np.zeros(x.shape[1])
    for step in range(1, run.steps + 1):
        w = w - 0.5 * x.T @ (x @ w - y) / len(y)
        cost = ((x @ w - y) ** 2).mean() / 2
        assert np.isclose(run.history[step - 1][1], cost, rtol=1e-8)
    assert np.allclose(run.weights, w, rtol=1e-8, atol=1e-10)


def test_rate_choice_prefers_fewest_steps_then_larger_rate():
    runs = [li.DescentRun(1.0, 5, True, None, []), li.DescentRun(0.5, 12, False, None, []),
            li.DescentRun(0.25, 12, False, None, []), li.DescentRun(0.125, 1, False, None, [])]
    assert li.choose_rate(runs).rate == 0.5


def test_sharded_sgd_with_one_shard_is_plain_sgd(spark):
    rng = np.random.default_rng(0)
    n = 40
    pdf = {"k": np.arange(n), "a": rng.normal(size=n), "b": rng.normal(size=n)}
    pdf["t"] = 2 * pdf["a"] - pdf["b"] + 1
    import pandas as pd
    frame = pd.DataFrame(pdf)
    df = spark.createDataFrame(frame)
    hist = li.sharded_sgd(df, ["a", "b"], "t", "k", 0.05, epochs=30, shards=1)
    w = hist[-1][1]
    assert np.allclose(w, [1, 2, -1], atol=0.05)

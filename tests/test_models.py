"""Logistic regression and principal components against NumPy on small
made-up tables, plus the laws their outputs must satisfy."""

import numpy as np
import pandas as pd
import pytest

from tablearn.operators import logistic as lg


@pytest.fixture(scope="module")
def toy(spark):
    rng = np.random.default_rng(7)
    n = 300
    frame = pd.DataFrame({"a": rng.normal(size=n), "b": rng.normal(size=n) * 5 + 2, "c": rng.integers(0, 4, n)})
    eta = 0.5 + frame.a - 0.3 * frame.b + 0.2 * frame.c
    frame["y"] = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    frame["fold"] = np.arange(n) % 3
    return frame, spark.createDataFrame(frame)


def _newton_fit(x, y, c=1.0):
    z = np.column_stack([np.ones(len(y)), (x - x.mean(0)) / x.std(0)])
    w = np.zeros(z.shape[1])
    pen = np.eye(len(w))
    pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        g = c * z.T @ (p - y) + pen @ w
        h = c * (z * (p * (1 - p))[:, None]).T @ z + pen
        w = w - np.linalg.solve(h, g)
    return w


def test_single_model_matches_plain_newton(toy):
    frame, df = toy
    w, _ = lg.fit_logistic(df, ["a", "b", "c"], "y")[None]
    expect = _newton_fit(frame[["a", "b", "c"]].to_numpy(float), frame.y.to_numpy(float))
    assert np.allclose(w, expect, atol=1e-8)


def test_fold_models_train_on_the_other_folds(toy):
    frame, df = toy
    fits = lg.fit_logistic(df, ["a", "b", "c"], "y", fold="fold", models=[0, 1, 2])
    for k in range(3):
        part = frame[frame.fold != k]
        expect = _newton_fit(part[["a", "b", "c"]].to_numpy(float), part.y.to_numpy(float))
        assert np.allclose(fits[k][0], expect, atol=1e-8)

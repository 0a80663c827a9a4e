"""L2-penalised logistic regression by distributed Newton steps.

The objective is ``C * sum log loss + 0.5 * |w|^2`` with the intercept left
unpenalised.  Each Newton iteration is one aggregation: every row adds its
gradient ``(p - y) z`` and Hessian ``p (1 - p) z z'`` to sums that are
``p x p`` for ``p`` terms, whatever the row count; the small linear solve runs
on the driver.  Newton converges quadratically, so the exact optimum is
reached in a handful of passes.

Several models can be fitted in the same passes: model ``k`` trains on the
rows whose ``fold`` differs from ``k`` (cross-validation), each with its own
standardisation fitted on its own training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITER = 50
TOL = 1e-10


def fold_moments(df: DataFrame, features: Sequence[str], fold: str) -> dict:
    """Count, sum and sum of squares of each feature per fold (one aggregation)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.sum(x).alias(f"s_{c}"), F.sum(x * x).alias(f"q_{c}")]
    return {r[fold]: r for r in df.groupBy(fold).agg(*aggs).collect()}


def scaling_for(stats: dict, features: Sequence[str], exclude) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation over the folds other than ``exclude``."""
    rows = [r for k, r in stats.items() if k != exclude]
    n = sum(r["n"] for r in rows)
    mean = np.array([sum(r[f"s_{c}"] for r in rows) / n for c in features])
    var = np.array([sum(r[f"q_{c}"] for r in rows) / n for c in features]) - mean ** 2
    std = np.sqrt(np.maximum(var, 0.0))
    return mean, std


def _terms(features: Sequence[str], mean: np.ndarray, std: np.ndarray) -> list[Column]:
    out = [F.lit(1.0)]
    for c, m, s in zip(features, mean, std):
        out.append((F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s)) if s > 0 else F.lit(0.0))
    return out


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, fold: str | None = None,
                 models: Sequence | None = None, c: float = 1.0) -> dict:
    """Fit one penalised logistic model per entry of ``models``.

    With ``fold`` and ``models``, model ``k`` uses the rows whose fold is not
    ``k``; without them one model uses every row.  Returns, per model, the
    weights (intercept first, on standardised inputs) and the scaling.
    """
    if fold is None:
        df = df.withColumn("_fold", F.lit(-1))
        fold, models = "_fold", [None]
    stats = fold_moments(df, features, fold)
    p = len(features) + 1
    scaling = {k: scaling_for(stats, features, k) for k in models}
    weights = {k: np.zeros(p) for k in models}
    y = F.col(label).cast("double")
    df = df.select(fold, label, *features).persist()
    active = list(models)
    for _ in range(MAX_ITER):
        if not active:
            break
        cols, aggs = [], []
        for i, k in enumerate(active):
            z = _terms(features, *scaling[k])
            cols += [t.alias(f"z{i}_{a}") for a, t in enumerate(z)]
        projected = df.select(fold, y.alias("_y"), *cols)
        cols = []
        for i, k in enumerate(active):
            z = [F.col(f"z{i}_{a}") for a in range(p)]
            eta = sum((F.lit(float(w)) * t for w, t in zip(weights[k], z)), F.lit(0.0))
            prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
            inside = F.col(fold) != F.lit(k) if k is not None else F.lit(True)
            cols += [F.when(inside, prob - F.col("_y")).otherwise(0.0).alias(f"r{i}"),
                     F.when(inside, prob * (F.lit(1.0) - prob)).otherwise(0.0).alias(f"h{i}")]
        projected = projected.select("*", *cols)
        for i, k in enumerate(active):
            z = [F.col(f"z{i}_{a}") for a in range(p)]
            r, h = F.col(f"r{i}"), F.col(f"h{i}")
            for a in range(p):
                aggs.append(F.sum(r * z[a]).alias(f"g{i}_{a}"))
                for b in range(a, p):
                    aggs.append(F.sum(h * z[a] * z[b]).alias(f"h{i}_{a}_{b}"))
        row = projected.agg(*aggs).first()
        still = []
        for i, k in enumerate(active):
            w = weights[k]
            g = np.array([row[f"g{i}_{a}"] for a in range(p)]) * c
            hess = np.zeros((p, p))
            for a in range(p):
                for b in range(a, p):
                    hess[a, b] = hess[b, a] = row[f"h{i}_{a}_{b}"] * c
            pen = np.eye(p)
            pen[0, 0] = 0.0
            g = g + pen @ w
            hess = hess + pen
            step = np.linalg.solve(hess, g)
            weights[k] = w - step
            if np.max(np.abs(step)) > TOL * max(1.0, np.max(np.abs(w))):
                still.append(k)
        active = still
    df.unpersist()
    return {k: (weights[k], scaling[k]) for k in models}


def score(features: Sequence[str], weights: np.ndarray, mean: np.ndarray, std: np.ndarray) -> Column:
    """Class-1 probability of a fitted model as a column."""
    eta = sum((F.lit(float(w)) * t for w, t in zip(weights, _terms(features, mean, std))), F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))

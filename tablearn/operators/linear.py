"""Linear least-squares models from sufficient statistics.

For squared loss every quantity a solver needs is a function of the Gram
matrix ``X'X``, the moment vector ``X'y``, ``y'y`` and the row count.  Those
are summed in one distributed aggregation (a partial aggregate per task, one
tiny merge), so a full pass over the data is paid once and not once per step:

* the exact fit solves the small normal equations on centred statistics;
* a batch gradient step is ``w -= rate * (G w - b) / n`` and its cost is
  ``(w'Gw - 2 w'b + y'y) / (2n)`` -- identical to a pass over the rows;
* a learning-rate search replays those steps for every rate.

The statistics are ``p x p`` for ``p`` terms, so what reaches the driver is
bounded by the number of features, never by the number of rows.

Single-row stochastic descent is different: every step depends on the last.
``sharded_sgd`` runs it inside each shard with ``mapInPandas`` and averages
the shard weights after each epoch (parameter averaging), so epochs scale
with the cluster and only ``p`` numbers per shard travel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COST = 1e12


@dataclass
class Moments:
    """``G = X'X``, ``b = X'y``, ``yy = y'y`` and ``n`` for terms with an intercept first."""
    gram: np.ndarray
    xty: np.ndarray
    yy: float
    n: int

    def cost(self, w: np.ndarray) -> float:
        """Half the mean squared error of weights ``w``."""
        if self.n == 0:
            return float("nan")
        sse = float(w @ self.gram @ w - 2.0 * w @ self.xty + self.yy)
        return max(sse, 0.0) / (2.0 * self.n)

    def gradient(self, w: np.ndarray) -> np.ndarray:
        return (self.gram @ w - self.xty) / self.n


def design(inputs: Sequence[Column]) -> Column:
    """The term vector: intercept 1, then the inputs as doubles."""
    return F.array(F.lit(1.0), *[c.cast("double") for c in inputs])


def moments(df: DataFrame, inputs: Sequence[Column], target: Column,
            groups: Sequence[str] = ()) -> dict[tuple, Moments]:
    """Sufficient statistics per group in one aggregation.  Rows with a NULL
    input or target are the caller's to drop."""
    p = len(inputs) + 1
    x = [F.lit(1.0)] + [c.cast("double") for c in inputs]
    y = target.cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i in range(p):
        aggs.append(F.sum(x[i] * y).alias(f"b{i}"))
        for j in range(i, p):
            aggs.append(F.sum(x[i] * x[j]).alias(f"g{i}_{j}"))
    out = {}
    for row in df.groupBy(*groups).agg(*aggs).collect():
        g = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
        b = np.array([row[f"b{i}"] or 0.0 for i in range(p)])
        out[tuple(row[k] for k in groups)] = Moments(g, b, float(row["yy"] or 0.0), int(row["n"]))
    return out


def centred_solve(df: DataFrame, inputs: Sequence[str], target: str) -> np.ndarray:
    """Exact unpenalised least squares, intercept first.

    Solved on centred statistics (two passes: means, then centred co-moments),
    which keeps the normal equations well conditioned for raw, large inputs.
    """
    cols = [F.col(c).cast("double") for c in inputs]
    means_row = df.agg(*[F.avg(c).alias(n) for c, n in zip(cols, inputs)], F.avg(F.col(target)).alias("_y")).first()
    mx = np.array([means_row[c] for c in inputs])
    my = float(means_row["_y"])
    centred = [(c - F.lit(float(m))).alias(n) for c, m, n in zip(cols, mx, inputs)]
    m = moments(df.select(*centred, (F.col(target) - F.lit(my)).alias("_y")),
                [F.col(c) for c in inputs], F.col("_y"))[()]
    g, b = m.gram[1:, 1:], m.xty[1:]
    w, *_ = np.linalg.lstsq(g, b, rcond=None)
    return np.concatenate([[my - float(w @ mx)], w])


def standardise(df: DataFrame, inputs: Sequence[str], fit_rows: DataFrame) -> tuple[DataFrame, dict]:
    """Replace inputs by (x - mean) / population deviation fitted on ``fit_rows``."""
    row = fit_rows.agg(*[F.avg(c).alias(f"m_{c}") for c in inputs],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in inputs]).first()
    stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in inputs}
    out = df
    for c in inputs:
        mean, std = stats[c]
        out = out.withColumn(c, F.when(F.lit(std) > 0, (F.col(c) - F.lit(mean)) / F.lit(std)).otherwise(0.0))
    return out, stats


@dataclass
class DescentRun:
    rate: float
    steps: int
    diverged: bool
    weights: np.ndarray
    history: list


def batch_descent(train: Moments, rate: float, test: Moments | None = None, max_steps: int = 1000,
                  tol: float = 1e-6, keep_history: bool = False) -> DescentRun:
    """Full-batch gradient descent on half mean squared error from zero weights.

    Stops after the first step whose L2 norm is below ``tol`` or after
    ``max_steps``.  Divergence (a non-finite weight or a train cost above
    ``MAX_COST``) ends the run early with ``diverged`` set.
    """
    w = np.zeros(train.gram.shape[0])
    history = []
    steps = 0
    diverged = False
    with np.errstate(all="ignore"):
        for step in range(1, max_steps + 1):
            delta = rate * train.gradient(w)
            w = w - delta
            steps = step
            norm = float(np.sqrt(delta @ delta))
            train_cost = train.cost(w)
            if not np.all(np.isfinite(w)) or not np.isfinite(train_cost) or train_cost > MAX_COST:
                diverged = True
                break
            if keep_history:
                history.append((step, train_cost, test.cost(w) if test else None, norm, w.tolist()))
            if norm < tol:
                break
    return DescentRun(rate, steps, diverged, w, history)


def choose_rate(runs: Sequence[DescentRun], max_steps: int = 1000) -> DescentRun:
    """Fewest steps among converged, non-diverged runs with 1 < steps < max_steps;
    the larger rate wins ties."""
    ok = [r for r in runs if not r.diverged and 1 < r.steps < max_steps]
    if not ok:
        raise ValueError("no learning rate converged")
    return min(ok, key=lambda r: (r.steps, -r.rate))


def sequential_sgd(rows: np.ndarray, y: np.ndarray, rate: float, steps: int, w0: np.ndarray) -> np.ndarray:
    """Single-row steps ``w -= rate * (w.x - y) x`` over the rows in order,
    cycling when ``steps`` exceeds the rows."""
    w = w0.copy()
    if len(rows) == 0:
        return w
    for t in range(steps):
        i = t % len(rows)
        w = w - rate * (float(rows[i] @ w) - y[i]) * rows[i]
    return w


def sharded_sgd(df: DataFrame, inputs: Sequence[str], target: str, key: str, rate: float,
                epochs: int, shards: int, seed: int = 0) -> list[tuple[int, np.ndarray]]:
    """Parameter-averaged SGD: each epoch every shard runs one pass of
    single-row steps over its own rows (shuffled by a per-epoch hash of the
    key) from the current weights; the new weights are the row-weighted mean
    of the shard weights.  Returns the weights after each epoch."""
    p = len(inputs) + 1
    shard_of = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(shards))
    data = df.select(key, *[F.col(c).cast("double").alias(c) for c in inputs],
                     F.col(target).cast("double").alias("_y")).repartition(shards, shard_of).persist()
    w = np.zeros(p)
    history = []
    for epoch in range(1, epochs + 1):
        start = w.copy()
        order = F.xxhash64(F.col(key), F.lit(seed), F.lit(epoch))
        epoch_rows = data.withColumn("_order", order).sortWithinPartitions("_order")

        def run(batches, start=start):
            w_shard, n = start, 0
            for part in batches:
                x = np.column_stack([np.ones(len(part))] + [part[c].to_numpy() for c in inputs])
                w_shard = sequential_sgd(x, part["_y"].to_numpy(), rate, len(part), w_shard)
                n += len(part)
            if n:
                yield pd.DataFrame({"n": [n], "w": [w_shard.tolist()]})

        parts = epoch_rows.mapInPandas(run, "n long, w array<double>").collect()
        total = sum(r["n"] for r in parts)
        if total:
            w = sum(np.array(r["w"]) * r["n"] for r in parts) / total
        history.append((epoch, w.copy()))
    return history

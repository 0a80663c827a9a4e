"""Exact interpolated quantiles that scale past one task's memory.

Values are first reduced to (value, count) pairs, a running count over the
sorted distinct values comes from the bucketed ``running_total``, and the two
order statistics around each wanted position are found by a join against the
small table of positions.  Quantiles interpolate linearly between order
statistics, as ``percentile`` and NumPy's default do.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.functions.keys import range_buckets, running_total


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    groups: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """One row per group and probability index: ``(groups..., p_index, p, quantile, n)``.

    Only non-NULL values count; a group with none has no rows.  With ``count``
    each input row stands for that many copies of its value.
    """
    groups = list(groups)
    spark = df.sparkSession
    mult = F.col(count).cast("long") if count else F.lit(1).cast("long")
    vals = (df.where(F.col(value).isNotNull())
            .groupBy(*groups, F.col(value).cast("double").alias("_v"))
            .agg(F.sum(mult).alias("_c")))
    vals = vals.persist()
    n_rows = vals.groupBy(*groups).agg(F.sum("_c").alias("_n")).collect()
    n_distinct = vals.count()
    bucket = range_buckets(vals, "_v", n_distinct)
    cum = running_total(vals, [F.col("_v")], bucket, groups, F.col("_c"), name="_cum")
    positions = []
    for row in n_rows:
        n = row["_n"]
        for i, p in enumerate(probs):
            h = (n - 1) * p
            lo = math.floor(h)
            hi = min(lo + 1, n - 1)
            positions.append(tuple(row[g] for g in groups) + (i, float(p), int(n), int(lo), int(hi), float(h - lo)))
    schema = df.select(*groups).schema if groups else None
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ", " if groups else ""
    pos_df = spark.createDataFrame(
        positions, f"{fields}p_index int, p double, n long, _lo long, _hi long, _frac double")
    lo = _value_at(pos_df, cum, groups, "_lo")
    hi = _value_at(pos_df, cum, groups, "_hi")
    both = pos_df.join(lo, [*groups, "p_index"]).join(hi, [*groups, "p_index"])
    return both.select(*groups, "p_index", "p", "n",
                       (F.col("v_lo") + F.col("_frac") * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"))


def _value_at(pos_df: DataFrame, cum: DataFrame, groups: list[str], which: str) -> DataFrame:
    """The value whose running-count interval holds each wanted 0-based position."""
    cond = [F.col(f"p.{g}").eqNullSafe(F.col(f"c.{g}")) for g in groups]
    cond.append(F.col(f"p.{which}") >= F.col("c._cum") - F.col("c._c"))
    cond.append(F.col(f"p.{which}") < F.col("c._cum"))
    joined = F.broadcast(pos_df.alias("p")).join(cum.alias("c"), cond, "inner")
    return joined.select(*[F.col(f"p.{g}").alias(g) for g in groups], F.col("p.p_index"),
                         F.col("c._v").alias(f"v{which}"))


def quantile_list(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """The exact quantiles of one column as a small driver-side list."""
    rows = exact_quantiles(df, value, probs).collect()
    by_index = {r["p_index"]: r["quantile"] for r in rows}
    return [by_index.get(i) for i in range(len(probs))]


def quantile_map(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact quantiles of several columns in one pass over the long form."""
    from tablearn.functions.frames import unpivot_columns
    long = unpivot_columns(df, [], list(columns), name="_col", value="_val", cast="double")
    rows = exact_quantiles(long, "_val", probs, ["_col"]).collect()
    out: dict[str, list] = {c: [None] * len(probs) for c in columns}
    for r in rows:
        out[r["_col"]][r["p_index"]] = r["quantile"]
    return out

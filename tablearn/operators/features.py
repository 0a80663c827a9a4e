"""Binning, encoding, imputation and feature construction.

Every fitted operator is split into a ``fit_*`` step that reduces the fitting
rows to a small statistics object (edges, modes, counts, means) and an
``apply_*`` step that is one projection or one join over any rows, so fitting
on the training split and applying to every split never mixes them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.functions.frames import bounded_broadcast, unpivot_columns
from tablearn.functions.quantiles import exact_quantiles, quantile_map

# Fitted lookup tables larger than this are joined by shuffle, not broadcast.
MAX_BROADCAST_ROWS = 1_000_000


# ---------------------------------------------------------------- binning

def count_below(x: Column, edges: Sequence[float]) -> Column:
    """Number of ``edges`` strictly below ``x`` (right-closed bins)."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return total


def quantile_edges(df: DataFrame, columns: Sequence[str], q: int) -> dict[str, list]:
    """The interpolated i/q quantiles, i = 0..q, of each column's non-NULL values."""
    probs = [i / q for i in range(q + 1)]
    return quantile_map(df, columns, probs)


def apply_quantile_code(x: Column, edges: Sequence[float]) -> Column:
    """Code from full edge list (first and last included): inner edges strictly
    below the value; NULL gives -1."""
    inner = list(edges[1:-1])
    return F.when(x.isNull(), F.lit(-1)).otherwise(count_below(x, inner)).cast("int")


def fit_quantile_bins(df: DataFrame, column: str, q: int, allow_duplicates: bool = False) -> list[float]:
    edges = quantile_edges(df, [column], q)[column]
    if any(e is None for e in edges):
        raise ValueError(f"{column} has no values to fit {q} bins")
    if not allow_duplicates and len(set(edges)) != len(edges):
        raise ValueError(f"quantile edges of {column} coincide for q={q}: {edges}")
    return edges


def fit_quantile_bin_sets(df: DataFrame, column: str, qs: Sequence[int]) -> dict[int, list[float]]:
    """Edges for several bin counts from one pass; coinciding edges raise."""
    probs = sorted({i / q for q in qs for i in range(q + 1)})
    found = dict(zip(probs, quantile_map(df, [column], probs)[column]))
    out = {}
    for q in qs:
        edges = [found[i / q] for i in range(q + 1)]
        if any(e is None for e in edges):
            raise ValueError(f"{column} has no values to fit {q} bins")
        if len(set(edges)) != len(edges):
            raise ValueError(f"quantile edges of {column} coincide for q={q}: {edges}")
        out[q] = edges
    return out


def fit_distinct_quantile_bins(df: DataFrame, column: str, first_q: int = 7) -> tuple[int, list[float]]:
    """Two passes: q2 = number of distinct first_q-quantile edges minus 1, then
    q2-quantile edges with duplicates dropped."""
    first = quantile_edges(df, [column], first_q)[column]
    q2 = len(set(first)) - 1
    if q2 < 1:
        return q2, sorted(set(first))
    second = quantile_edges(df, [column], q2)[column]
    return q2, sorted(set(second))


def fit_peeled_quartiles(df: DataFrame, column: str, q: int = 4) -> tuple[list[float], list[float]]:
    """Quartile edges for spiky columns.

    While the edges of the remaining values collide, the mode (ties: smallest)
    is peeled off with its own code.  Returns ``(peeled_modes, final_edges)``;
    a value equal to the i-th peeled mode gets code i, others get the final
    quartile code plus the number of peeled modes.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    counts = values.groupBy("v").count().persist()
    peeled: list[float] = []
    while True:
        remaining = counts.where(~F.col("v").isin(peeled)) if peeled else counts
        rows = exact_quantiles(remaining, "v", [i / q for i in range(q + 1)], count="count").collect()
        by_index = {r["p_index"]: r["quantile"] for r in rows}
        edges = [by_index.get(i) for i in range(q + 1)]
        if any(e is None for e in edges):
            counts.unpersist()
            return peeled, []
        if len(set(edges)) == len(edges):
            counts.unpersist()
            return peeled, edges
        mode = remaining.orderBy(F.desc("count"), F.asc("v")).first()
        peeled.append(mode["v"])


def apply_peeled_code(x: Column, peeled: Sequence[float], edges: Sequence[float]) -> Column:
    shift = len(peeled)
    rest = count_below(x, list(edges[1:-1])) + F.lit(shift) if edges else F.lit(shift)
    expr = rest
    for i, m in reversed(list(enumerate(peeled))):
        expr = F.when(x == F.lit(m), F.lit(i)).otherwise(expr)
    return F.when(x.isNull(), F.lit(-1)).otherwise(expr).cast("int")


def fixed_bins(x: Column, edges: Sequence[float]) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ...; NULL or out of range gives -1."""
    expr = F.lit(-1)
    for i in reversed(range(len(edges) - 1)):
        lo, hi = edges[i], edges[i + 1]
        cond = x > F.lit(float(lo))
        if not math.isinf(hi):
            cond = cond & (x <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(i)).otherwise(expr)
    return F.when(x.isNull(), F.lit(-1)).otherwise(expr).cast("int")


def median_label(x: Column, m: float) -> Column:
    """``' >m'`` or ``' <=m'`` with two decimals; NULL goes to the low side."""
    text = f"{m:.2f}"
    return F.when(x > F.lit(m), F.lit(f" >{text}")).otherwise(F.lit(f" <={text}"))


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    qs = quantile_map(df, columns, [0.5])
    return {c: qs[c][0] for c in columns}


# ---------------------------------------------------------------- encoding

def fit_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dense codes 0.. per feature over its distinct non-NULL values in sort order."""
    from pyspark.sql import Window
    values = unpivot_columns(df, [], columns, cast="string").where(F.col("value").isNotNull()).distinct()
    window = Window.partitionBy("feature").orderBy("value")
    return values.withColumn("code", (F.row_number().over(window) - 1).cast("int"))


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Replace each column by its code; NULL gives -1."""
    lookup = bounded_broadcast(dictionary, MAX_BROADCAST_ROWS)
    out = df.select(*keep, *columns)
    for c in columns:
        d = lookup.where(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = (out.join(d, F.col(c) == F.col(f"_v_{c}"), "left")
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("int")).drop(f"_v_{c}", f"_c_{c}"))
    return out


def decode_long(encoded: DataFrame, dictionary: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Long-form decode: one row per key and feature; -1 gives NULL and a code
    missing from the dictionary raises."""
    long = unpivot_columns(encoded, [key], columns, value="code", cast="int")
    lookup = bounded_broadcast(dictionary.select("feature", "code", "value"), MAX_BROADCAST_ROWS)
    joined = long.join(lookup, ["feature", "code"], "left")
    checked = joined.withColumn(
        "value",
        F.when(F.col("code") == -1, F.lit(None).cast("string"))
        .when(F.col("value").isNull(), F.raise_error(F.concat(F.lit("unknown code "), F.col("code").cast("string"))))
        .otherwise(F.col("value")))
    return checked.select(key, "feature", "value")


def ordinal_codes(df: DataFrame, levels: DataFrame, key: str, columns: Sequence[str],
                  null_level: str = "?") -> DataFrame:
    """Long-form codes from a declared level order; NULL takes the position of
    ``null_level`` where listed, else -1; an undeclared value raises."""
    long = unpivot_columns(df, [key], columns, cast="string")
    order = levels.select("feature", F.col("level").alias("value"), F.col("position").alias("_pos"))
    nulls = levels.where(F.col("level") == null_level).select("feature", F.col("position").alias("_null_pos"))
    order = bounded_broadcast(order, MAX_BROADCAST_ROWS)
    joined = long.join(order, ["feature", "value"], "left").join(F.broadcast(nulls), "feature", "left")
    code = (F.when(F.col("value").isNull(), F.coalesce(F.col("_null_pos"), F.lit(-1)))
            .when(F.col("_pos").isNull(),
                  F.raise_error(F.concat(F.lit("undeclared level "), F.col("feature"), F.lit("="), F.col("value"))))
            .otherwise(F.col("_pos")))
    return joined.select(key, "feature", code.cast("int").alias("code"))


def fit_levels(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """The sorted distinct non-NULL levels of each column, as a small list."""
    rows = (unpivot_columns(df, [], columns, cast="string").where(F.col("value").isNotNull())
            .distinct().collect())
    order = {c: i for i, c in enumerate(columns)}
    return sorted(((r["feature"], r["value"]) for r in rows), key=lambda t: (order[t[0]], t[1]))


def one_hot_columns(levels: Sequence[tuple[str, str]]) -> list[Column]:
    """``column_level`` indicators; NULL gives 0."""
    return [F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{c}_{v}") for c, v in levels]


def one_hot_long(df: DataFrame, key: str, levels: Sequence[tuple[str, str]], extra: Sequence[str] = ()) -> DataFrame:
    """Long-form indicators ``(key, indicator, value)`` without a wide detour."""
    pairs = F.array(*[F.struct(F.lit(f"{c}_{v}").alias("indicator"),
                               F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("value"))
                      for c, v in levels])
    return df.select(key, *extra, F.inline(pairs))


def fit_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))


def apply_counts(df: DataFrame, counts: DataFrame, column: str, name: str) -> DataFrame:
    lookup = bounded_broadcast(counts, MAX_BROADCAST_ROWS)
    return df.join(lookup, column, "left").withColumn(name, F.coalesce(F.col("_n"), F.lit(0)).cast("long")).drop("_n")


def fit_target_means(df: DataFrame, column: str, label: str) -> tuple[DataFrame, float | None]:
    means = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.avg(label).alias("_m"))
    overall = df.agg(F.avg(label)).first()[0]
    return means, overall


def apply_target_means(df: DataFrame, means: DataFrame, overall: float | None, column: str, name: str) -> DataFrame:
    lookup = bounded_broadcast(means, MAX_BROADCAST_ROWS)
    return (df.join(lookup, column, "left")
            .withColumn(name, F.when(F.col(column).isNull(), F.lit(None).cast("double"))
                        .otherwise(F.coalesce(F.col("_m"), F.lit(overall).cast("double"))))
            .drop("_m"))


def fit_top_levels(df: DataFrame, column: str, k: int) -> list[str]:
    rows = (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .orderBy(F.desc("count"), F.asc(column)).limit(k).collect())
    return [r[column] for r in rows]


def lump_rare(x: Column, kept: Sequence[str], other: str = "Other") -> Column:
    return F.when(x.isNull(), F.lit(None).cast("string")).when(x.isin(list(kept)), x).otherwise(F.lit(other))


def fit_modes(df: DataFrame, columns: Sequence[str], exclude: str | None = None) -> dict[str, str | None]:
    """Most frequent non-NULL value per column (ties to the smallest text), over
    values other than ``exclude``; one pass over the long form."""
    long = unpivot_columns(df, [], columns, cast="string").where(F.col("value").isNotNull())
    if exclude is not None:
        long = long.where(F.col("value") != F.lit(exclude))
    counted = long.groupBy("feature", "value").count()
    best = counted.groupBy("feature").agg(
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("mode")).collect()
    found = {r["feature"]: r["mode"] for r in best}
    return {c: found.get(c) for c in columns}


def fit_moments(df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """Mean and population deviation of each column's non-NULL values."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    return df.groupBy(*groups).agg(*aggs)


def standardize_expr(x: Column, mean: float | Column | None, std: float | Column | None) -> Column:
    """(x - mean) / population deviation; a constant column gives 0; NULL stays NULL."""
    mean_c = mean if isinstance(mean, Column) else F.lit(mean).cast("double")
    std_c = std if isinstance(std, Column) else F.lit(std).cast("double")
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(std_c.isNull() | (std_c == 0), F.lit(0.0))
            .otherwise((x.cast("double") - mean_c) / std_c))


def moments_dict(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = fit_moments(df, columns).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in columns}


def interaction_terms(columns: Sequence[str], const: bool = True) -> list[tuple[str, Column]]:
    """Constant, inputs and pairwise products in column order, without squares."""
    terms: list[tuple[str, Column]] = []
    if const:
        terms.append(("1", F.lit(1.0)))
    terms += [(c, F.col(c).cast("double")) for c in columns]
    for a, b in itertools.combinations(columns, 2):
        terms.append((f"{a} {b}", F.col(a).cast("double") * F.col(b).cast("double")))
    return terms

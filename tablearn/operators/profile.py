"""Profiling: class shares, impurity, level counts, histograms, missing cells,
correlations and column statistics.

All statistics are single aggregations (with map-side partial aggregation)
over the long or wide form; only per-column extremes reach the driver, to
build histogram bin edges.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablearn.functions.frames import unpivot_columns
from tablearn.functions.quantiles import exact_quantiles


def class_distribution(df: DataFrame, label: str, weight: Column | None = None) -> DataFrame:
    """Weight and share per label value; values of zero weight are omitted."""
    w = F.lit(1.0) if weight is None else weight.cast("double")
    per = df.groupBy(F.col(label).alias("label")).agg(F.sum(w).alias("weight")).where(F.col("weight") != 0)
    total = F.sum("weight").over(Window.partitionBy())
    return per.withColumn("share", F.col("weight") / total)


def impurity_from_counts(counts: DataFrame, groups: Sequence[str], count: str = "n") -> DataFrame:
    """Entropy (base 2), Gini index and majority error per group from a table of
    ``(groups..., class, count)``; zero shares are skipped in the entropy."""
    c = F.col(count).cast("double")
    agg = counts.where(c > 0).groupBy(*groups).agg(
        F.sum(c).alias("_n"),
        F.sum(c * F.log2(c)).alias("_clogc"),
        F.sum(c * c).alias("_sq"),
        F.max(c).alias("_max"))
    n = F.col("_n")
    return (agg.withColumn("entropy", F.log2(n) - F.col("_clogc") / n)
            .withColumn("gini", F.lit(1.0) - F.col("_sq") / (n * n))
            .withColumn("majority_error", F.lit(1.0) - F.col("_max") / n)
            .drop("_clogc", "_sq", "_max"))


def label_impurity(df: DataFrame, group: str, label: str) -> DataFrame:
    """Entropy, Gini and majority error of ``label`` within each ``group`` value
    (NULL is a group of its own)."""
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("n"))
    out = impurity_from_counts(counts, [group])
    return out.select(F.col(group), F.col("_n").cast("long").alias("n"), "entropy", "gini", "majority_error")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct value of each column."""
    long = unpivot_columns(df, [], columns, cast="string")
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max] per column, empty bins included; the
    maximum falls in the last bin and a constant column fills bin 0."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__lo"), F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    ext = df.agg(*aggs).first()
    spark = df.sparkSession
    grid = []
    bin_exprs = []
    for c in columns:
        lo, hi = ext[f"{c}__lo"], ext[f"{c}__hi"]
        if lo is None:
            continue
        width = (hi - lo) / bins
        for b in range(bins):
            lower = lo + b * width
            grid.append((c, b, lower, lower + width))
        x = F.col(c).cast("double")
        if width == 0:
            bexpr = F.lit(0)
        else:
            bexpr = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
        bin_exprs.append(F.struct(F.lit(c).alias("feature"), F.when(x.isNotNull(), bexpr).alias("bin")))
    if not grid:
        return spark.createDataFrame([], "feature string, bin int, lower double, upper double, n long")
    grid_df = spark.createDataFrame(grid, "feature string, bin int, lower double, upper double")
    counted = (df.select(F.inline(F.array(*bin_exprs))).where(F.col("bin").isNotNull())
               .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n")))
    return (grid_df.join(counted, ["feature", "bin"], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))


def missing_report(df: DataFrame, split: str, columns: Sequence[str], sentinel: str | None = "?") -> DataFrame:
    """Per split and column: rows, missing cells and their share.  A cell is
    missing when NULL or, for text, when its trimmed value is the sentinel.
    Column ``*`` holds the total missing cells and the mean per record."""
    dtypes = dict(df.dtypes)

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if sentinel is not None and dtypes[c] == "string":
            cond = cond | (F.trim(F.col(c)) == F.lit(sentinel))
        return F.coalesce(cond, F.lit(True)).cast("long")

    per_row = df.select(split, F.array(*[F.struct(F.lit(c).alias("column_name"), missing(c).alias("m"))
                                        for c in columns]).alias("cells"))
    long = per_row.select(split, F.inline("cells"))
    per_col = long.groupBy(split, "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("m").alias("n_missing"))
    per_col = per_col.withColumn("share", F.col("n_missing") / F.col("n_rows"))
    total = per_col.groupBy(split).agg(F.max("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"))
    total = total.select(split, F.lit("*").alias("column_name"), "n_rows", "n_missing",
                         (F.col("n_missing") / F.col("n_rows")).alias("share"))
    return per_col.select(split, "column_name", "n_rows", "n_missing", "share").unionByName(total)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every column pair (a before b) on pairwise-complete rows.

    Three aggregations: NULL counts and column means, then shifted co-moments
    in one pass.  Pairs of two NULL-free columns share per-column sums and
    need only their cross sum; only pairs touching a column with NULLs carry
    the six pairwise-complete sums.  r is NULL when a deviation is 0 or fewer
    than two rows remain.
    """
    first = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)],
                   *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)]).first()
    complete = {i for i in range(len(columns)) if first[f"n_{i}"] == first["_rows"]}
    shifted = df.select(*[(F.col(c).cast("double") - F.lit(first[f"m_{i}"] or 0.0)).alias(c)
                          for i, c in enumerate(columns)])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i in complete:
        x = F.col(columns[i])
        aggs += [F.sum(x).alias(f"s_{i}"), F.sum(x * x).alias(f"ss_{i}")]
    pairs = list(itertools.combinations(range(len(columns)), 2))
    for i, j in pairs:
        a, b = F.col(columns[i]), F.col(columns[j])
        if i in complete and j in complete:
            aggs.append(F.sum(a * b).alias(f"sab_{i}_{j}"))
            continue
        both = a.isNotNull() & b.isNotNull()
        xa, xb = F.when(both, a), F.when(both, b)
        aggs += [F.count(xa).alias(f"n_{i}_{j}"), F.sum(xa).alias(f"sa_{i}_{j}"), F.sum(xb).alias(f"sb_{i}_{j}"),
                 F.sum(xa * xa).alias(f"saa_{i}_{j}"), F.sum(xb * xb).alias(f"sbb_{i}_{j}"),
                 F.sum(xa * xb).alias(f"sab_{i}_{j}")]
    row = shifted.agg(*aggs).first()
    out = []
    for i, j in pairs:
        if i in complete and j in complete:
            n = row["_rows"]
            sa, sb, saa, sbb = row[f"s_{i}"], row[f"s_{j}"], row[f"ss_{i}"], row[f"ss_{j}"]
        else:
            n = row[f"n_{i}_{j}"]
            sa, sb, saa, sbb = (row[f"sa_{i}_{j}"], row[f"sb_{i}_{j}"], row[f"saa_{i}_{j}"],
                                row[f"sbb_{i}_{j}"])
        r = None
        if n and n >= 2:
            vaa = saa / n - (sa / n) ** 2
            vbb = sbb / n - (sb / n) ** 2
            cov = row[f"sab_{i}_{j}"] / n - (sa / n) * (sb / n)
            if vaa > 1e-300 and vbb > 1e-300 and not _degenerate(vaa, saa / n) \
                    and not _degenerate(vbb, sbb / n):
                r = max(-1.0, min(1.0, cov / (vaa * vbb) ** 0.5))
        out.append((columns[i], columns[j], r, int(n or 0)))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, r double, n long")


def _degenerate(var: float, second_moment: float) -> bool:
    """A variance that is only rounding noise of a constant column."""
    return var <= 1e-12 * max(second_moment, 1e-300)


def column_stats(df: DataFrame, split: str, columns: Sequence[str], splits: Sequence[str]) -> DataFrame:
    """Per split and column: n, mean, population std, min, exact quartiles, max."""
    long = unpivot_columns(df, [split], columns, name="column_name", value="x", cast="double")
    basic = long.groupBy(split, "column_name").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    qs = exact_quantiles(long, "x", [0.25, 0.5, 0.75], [split, "column_name"])
    wide = qs.groupBy(split, "column_name").pivot("p_index", [0, 1, 2]).agg(F.first("quantile"))
    wide = wide.select(split, "column_name", F.col("0").alias("q25"), F.col("1").alias("median"),
                       F.col("2").alias("q75"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(s, c) for s in splits for c in columns], f"{split} string, column_name string")
    out = grid.join(basic, [split, "column_name"], "left").join(wide, [split, "column_name"], "left")
    return out.select(split, "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      "mean", "std", "min", "q25", "median", "q75", "max")


def approx_percentiles(df: DataFrame, columns: Sequence[str], rank_error: float = 0.001) -> DataFrame:
    """Percentiles 1..99 of each column within ``rank_error`` of the true rank.
    Each value is an actual value of the column; one pass of mergeable sketches."""
    accuracy = int(max(1.0, 2.0 / rank_error) * 10)
    probs = F.array(*[F.lit(p / 100.0) for p in range(1, 100)])
    aggs = [F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]
    row = df.agg(*aggs)
    long = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("vals")) for c in columns])))
    return long.select("column_name", F.posexplode("vals").alias("i", "value")).select(
        "column_name", (F.col("i") + 1).cast("int").alias("p"), "value")

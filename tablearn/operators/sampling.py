"""Reproducible splits, samples, folds, bootstraps and mini-batches.

Every draw comes from the seeded per-row uniform of ``functions.keys`` so the
same seed gives the same rows whatever the partitioning.  Exact sizes come from
bucketed global ranks, never from a window over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.functions.keys import ordered_rank, uniform, uniform_rank


def holdout_split(df: DataFrame, key: str, seed: int = 0, train_share: float = 0.8,
                  salt: str = "holdout") -> DataFrame:
    """Add ``split``: exactly floor(share * N) rows with the lowest uniforms are
    ``train``, the rest ``test``."""
    n = df.count()
    n_train = math.floor(train_share * n)
    ranked = uniform_rank(df, uniform(seed, salt, F.col(key)), key, n_rows=n, name="_r")
    return ranked.withColumn("split", F.when(F.col("_r") <= n_train, "train").otherwise("test")).drop("_r")


def largest_remainder(total: int, counts: dict) -> dict:
    """Share ``total`` over groups in proportion to ``counts``; leftover units go
    to the largest fractional remainders, ties to the smaller group key."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    quotas = {k: total * c / n for k, c in counts.items()}
    base = {k: math.floor(v) for k, v in quotas.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-(quotas[k] - base[k]), k))
    for k in order[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 0,
                     test_share: float = 0.2, valid_share: float = 0.2,
                     salt: str = "stratified") -> DataFrame:
    """Add ``split`` in train/validation/test with class shares kept.

    Test takes ceil(test_share * N) rows shared over labels by largest
    remainder; validation takes ceil(valid_share * rest) the same way.  Within a
    label the rows follow one seeded random order: test first, then validation.
    """
    per_label = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(per_label.values())
    test_q = largest_remainder(math.ceil(test_share * n), per_label)
    rest = {k: per_label[k] - test_q[k] for k in per_label}
    valid_q = largest_remainder(math.ceil(valid_share * sum(rest.values())), rest)
    ranked = uniform_rank(df, uniform(seed, salt, F.col(key)), key, groups=[label], n_rows=n, name="_r")
    test_cut = F.lit(0)
    valid_cut = F.lit(0)
    for k in per_label:
        test_cut = F.when(F.col(label) == F.lit(k), F.lit(test_q[k])).otherwise(test_cut)
        valid_cut = F.when(F.col(label) == F.lit(k), F.lit(test_q[k] + valid_q[k])).otherwise(valid_cut)
    return ranked.withColumn(
        "split",
        F.when(F.col("_r") <= test_cut, "test").when(F.col("_r") <= valid_cut, "validation").otherwise("train"),
    ).drop("_r")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 0,
                     salt: str = "folds") -> DataFrame:
    """Add ``fold`` 0..k-1: within each label the r-th row of a seeded random
    order gets fold (r - 1) mod k."""
    ranked = uniform_rank(df, uniform(seed, salt, F.col(key)), key, groups=[label], name="_r")
    return ranked.withColumn("fold", ((F.col("_r") - 1) % k).cast("int")).drop("_r")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 0, salt: str = "sample") -> DataFrame:
    """Exactly min(n, N) rows, uniformly without replacement.  The limit is the
    feature: Spark keeps only a top-n heap per partition."""
    u = uniform(seed, salt, F.col(key))
    return df.withColumn("_u", u).orderBy("_u", key).limit(n).drop("_u")


def bootstrap_counts(df: DataFrame, key: str, n_trees: int, seed: int = 0, draws: int | None = None,
                     salt: str = "bootstrap") -> DataFrame:
    """Exact bootstrap as draw counts: for each tree, ``draws`` (default N) draws
    with replacement, each uniform over the N rows.

    Draws are generated by ``spark.range``, mapped to a row position through the
    seeded uniform, counted per (tree, position) and joined to the rows
    numbered 1..N.  Returns ``(tree_id, key, draws)`` for rows drawn at least once.
    """
    n = df.count()
    m = n if draws is None else draws
    if n == 0 or m == 0:
        spark = df.sparkSession
        return spark.createDataFrame([], f"tree_id int, {key} {dict(df.dtypes)[key]}, draws int")
    numbered = ordered_rank(df.select(key), key, n_rows=n, name="_pos")
    spark = df.sparkSession
    total = n_trees * m
    slices = max(1, min(4096, total // 1_000_000 + 1) * spark.sparkContext.defaultParallelism)
    draws_df = spark.range(0, total, numPartitions=slices).select(
        (F.col("id") / F.lit(m)).cast("int").alias("tree_id"),
        F.col("id").alias("_draw"))
    pos = F.least(F.floor(uniform(seed, salt, F.col("_draw")) * F.lit(n)).cast("long") + 1, F.lit(n))
    counted = draws_df.select("tree_id", pos.alias("_pos")).groupBy("tree_id", "_pos").agg(
        F.count(F.lit(1)).cast("int").alias("draws"))
    return counted.join(numbered, "_pos").select("tree_id", key, "draws")


def assign_batches(df: DataFrame, key: str, batch_size: int, epochs: int, seed: int = 0,
                   salt: str = "batch") -> DataFrame:
    """Per epoch, a seeded random order cut into batches of ``batch_size``; the
    incomplete last batch is dropped.  A batch larger than the table is an error."""
    n = df.count()
    if batch_size <= 0 or batch_size > n:
        raise ValueError(f"batch size {batch_size} does not fit {n} rows")
    per_epoch = df.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    u = uniform(seed, F.concat(F.lit(salt), F.lit(":"), F.col("epoch").cast("string")), F.col(key))
    ranked = uniform_rank(per_epoch, u, key, groups=["epoch"], n_rows=n * epochs, name="_r")
    kept = n // batch_size
    return (ranked.withColumn("batch", ((F.col("_r") - 1) / batch_size).cast("int"))
            .where(F.col("batch") < kept).select("epoch", key, "batch"))


def submission_ids(df: DataFrame, key: str, name: str = "ID") -> DataFrame:
    """Gap-free IDs from 1 in ``key`` order."""
    return ordered_rank(df, key, name=name)

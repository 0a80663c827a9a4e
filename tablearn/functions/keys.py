"""Row identity, seeded randomness and gap-free global numbering.

``uniform(seed, salt, key)`` is a per-row pseudo-random number in [0, 1) that
depends only on its arguments, so draws do not change with partitioning, row
order or executor loss.  It is the first 13 hex digits of an MD5 digest
divided by 2**52, which DuckDB computes identically; tests use that to check
exact assignments.

``number_rows`` gives exact 1..n ranks without a single-partition window: rows
are cut into buckets that follow the sort order, each bucket is counted, the
small table of bucket counts becomes offsets, and rows are numbered inside
their bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)

# Rows per numbering bucket; a bucket is sorted inside one task.
ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 16_384


def hash_text(*parts: Column | str | int) -> Column:
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(":"))
        cols.append(part.cast("string") if isinstance(part, Column) else F.lit(str(part)))
    return F.concat(*cols)


def uniform(seed: int | Column, salt: str | int | Column, key: Column) -> Column:
    """Seeded uniform in [0, 1) from ``md5('seed:salt:key')``."""
    digest = F.md5(hash_text(seed, salt, key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(TWO_POW_52)


def uniform_sql(seed: int, salt: str | int, key_sql: str) -> str:
    """The same uniform as DuckDB SQL text, for oracles."""
    return (f"(('0x' || substr(md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
            f" / 4503599627370496.0)")


def bucket_count(n_rows: int) -> int:
    return max(1, min(MAX_BUCKETS, -(-n_rows // ROWS_PER_BUCKET)))


def running_total(df: DataFrame, order: Sequence[Column], bucket: Column,
                  groups: Sequence[str] = (), weight: Column | None = None,
                  name: str = "rank") -> DataFrame:
    """Add the inclusive running total of ``weight`` (default 1, giving an exact
    1-based rank) per group in ``order``.

    ``bucket`` must be an integer column that never decreases along ``order``
    within a group (for instance ``floor(u * B)`` for a uniform ``u``).  Only
    the per-(group, bucket) totals reach the driver; their number is bounded by
    the bucket count times the number of groups.
    """
    groups = list(groups)
    w = F.lit(1).cast("long") if weight is None else weight
    tagged = df.withColumn("_bucket", bucket).withColumn("_w", w)
    totals = tagged.groupBy(*groups, "_bucket").agg(F.sum("_w").alias("_t")).collect()
    offsets: dict[tuple, object] = {}
    running: dict[tuple, object] = {}
    for row in sorted(totals, key=lambda r: (tuple(_sort_key(r[g]) for g in groups), r["_bucket"])):
        gkey = tuple(row[g] for g in groups)
        offsets[gkey + (row["_bucket"],)] = running.get(gkey, 0)
        running[gkey] = running.get(gkey, 0) + (row["_t"] or 0)
    spark = df.sparkSession
    w_type = tagged.schema["_w"].dataType
    offset_rows = [tuple(k) + (v,) for k, v in offsets.items()]
    offset_df = spark.createDataFrame(
        offset_rows, schema=tagged.select(*groups, "_bucket").schema.add("_offset", w_type))
    window = (Window.partitionBy(*groups, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = tagged.withColumn("_local", F.sum("_w").over(window))
    keys = [*groups, "_bucket"]
    offset_df = offset_df.toDF(*[f"_key{i}" for i in range(len(keys))], "_offset")
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]  # NULL is a group too
    joined = ranked.join(F.broadcast(offset_df), same, "inner").drop(*offset_df.columns[:-1])
    total = F.col("_offset") + F.col("_local")
    if weight is None:
        total = total.cast("long")
    return joined.withColumn(name, total).drop("_bucket", "_local", "_offset", "_w")


def number_rows(df: DataFrame, order: Sequence[Column], bucket: Column,
                groups: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add an exact 1-based rank per group in ``order`` (see ``running_total``)."""
    return running_total(df, order, bucket, groups, None, name)


def _sort_key(value):
    return (value is None, value)


def uniform_rank(df: DataFrame, u: Column, key: str, groups: Sequence[str] = (),
                 name: str = "rank", n_rows: int | None = None) -> DataFrame:
    """Rank rows by a uniform ``u`` (ties by ``key``) within ``groups``."""
    if n_rows is None:
        n_rows = df.count()
    b = bucket_count(n_rows)
    with_u = df.withColumn("_u", u)
    bucket = F.least(F.floor(F.col("_u") * F.lit(b)).cast("int"), F.lit(b - 1))
    ranked = number_rows(with_u, [F.col("_u"), F.col(key)], bucket, groups, name)
    return ranked.drop("_u")


def range_buckets(df: DataFrame, key: str, n_rows: int | None = None) -> Column:
    """An integer bucket that never decreases with ``key``, cutting ``df`` into
    pieces of about ``ROWS_PER_BUCKET`` rows at approximate-quantile edges."""
    if n_rows is None:
        n_rows = df.count()
    b = bucket_count(n_rows)
    if b == 1:
        return F.lit(0)
    probs = [i / b for i in range(1, b)]
    edges = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * b))))
    # The sorted edge list is applied as a binary search of nested CASE terms.
    return _bisect(F.col(key).cast("double"), edges)


def ordered_rank(df: DataFrame, key: str, groups: Sequence[str] = (), name: str = "rank",
                 n_rows: int | None = None) -> DataFrame:
    """Rank rows by a numeric ``key`` within ``groups``; the buckets only spread
    the work, so the ranks are exact."""
    return number_rows(df, [F.col(key)], range_buckets(df, key, n_rows), groups, name)


def _bisect(x: Column, edges: list[float], base: int = 0) -> Column:
    """The number of ``edges`` strictly below ``x``."""
    if not edges:
        return F.lit(base)
    mid = len(edges) // 2
    return F.when(x > F.lit(edges[mid]), _bisect(x, edges[mid + 1:], base + mid + 1)).otherwise(
        _bisect(x, edges[:mid], base))

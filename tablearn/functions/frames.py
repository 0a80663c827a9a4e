"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    The table is cached first so the count is not paid twice.  Above the bound
    it is returned unmarked and joins fall back to a shuffle.
    """
    cached = df.persist()
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    return cached


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name: str = "feature", value: str = "value", cast: str | None = None) -> DataFrame:
    """Long form of ``columns``: one row per id and column."""
    vals = [F.col(c).cast(cast) if cast else F.col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias(name), v.alias(value)) for c, v in zip(columns, vals)])
    return df.select(*ids, F.inline(pairs))


def q(name: str) -> Column:
    """A column reference that tolerates dots, spaces and symbols in the name."""
    return F.col(f"`{name}`")


def round_cols(df: DataFrame, columns: Iterable[str], places: int = 12) -> DataFrame:
    out = df
    for c in columns:
        out = out.withColumn(c, F.round(c, places))
    return out

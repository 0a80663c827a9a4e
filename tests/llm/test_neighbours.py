"""Nearest neighbours against comparison with every row."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablearn.llm import neighbours


def brute(rows, k):
    rows = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, v in rows.items():
        if q % 5 == 0:
            near = [(-sum(a * b for a, b in zip(v, w)) / math.sqrt(sum(a * a for a in v)) / math.sqrt(sum(b * b for b in w)), i)
                    for i, w in rows.items() if i != q and len(w) == len(v)]
            out[q] = [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in near)[:k]]
    return out


def test_factor_one_is_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(600, 8)).round(3).tolist())]
    rows += [(600 + i, [1.0] + [0.0] * 7) for i in range(200)]
    rows += [(1000, None), (1005, [0.0] * 8), (1010, [1.0, None] * 4), (1015, [float("nan")] * 8), (1020, [1.0, 2.0]), (1025, [2.0, 1.0]),
             (None, [1.0] * 8), (5, rows[5][1]), (1030, [float("inf")] * 8), (1035, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table["vec_id"] % 5 == 0, factor=1.0, shard_rows=150, group_queries=60).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    expected = brute(rows, 5)
    assert {q: [i for i, _ in v] for q, v in found.items()} == {q: [i for i, _ in v] for q, v in expected.items() if v}
    assert all(a[1] == pytest.approx(b[1], abs=1e-9) for q in found for a, b in zip(found[q], expected[q]))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_recall_on_embeddings(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    asked = table["vec_id"] % 50 == 0
    key = lambda df: {(r["query_id"], r["vec_id"]) for r in df.collect()}
    exact, relaxed = key(neighbours.nearest(table, asked, factor=1.0)), key(neighbours.nearest(table, asked))
    assert len(exact & relaxed) >= 0.95 * len(exact)


def test_many_vectors_of_one_direction_tie_to_the_smallest_ids(spark):
    rows = [(i, [3.0 * 2 ** (i % 8), 4.0 * 2 ** (i % 8)]) for i in range(60, -1, -1)] + [(100 + i, [1.0, float(i)]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors["vec_id"].isin(0, 30), factor=1.0).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, i) for i in (1, 2, 3, 4, 5)] + [(30, i) for i in (0, 1, 2, 3, 4)]

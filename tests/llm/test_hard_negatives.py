"""Hard negatives against a search of all pairs in plain integers."""

import math
import random

import numpy as np
import pytest

from tablearn.llm import hard_negatives as hn


def plain_negatives(rows, positives=5, negatives=3):
    """``rows``: id, label, vector, asked."""
    rows = [(i, l, [math.floor(256 * x) for x in v], a) for i, l, v, a in rows
            if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v, asked in rows:
        if asked:
            others = sorted((-dot(v, w), j, m) for j, m, w, _ in rows if j != i and len(w) == len(v))
            for p, pid, _ in [x for x in others if x[2] == label][:positives]:
                fit = [x for x in others if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p][:negatives]
                out += [(i, pid, rank, nid, -p, -n) for rank, (n, nid, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 65), (40, 70, 64), (100, 51, 130), (5, 90, 0)])
def test_strassen_is_exact(shape):
    m, n, d = shape
    random_ = np.random.default_rng(1)
    a, b = random_.integers(-10 ** 6, 10 ** 6, (m, d)), random_.integers(-10 ** 6, 10 ** 6, (n, d))
    assert (hn.strassen(a, b) == (a.astype(object) @ b.T.astype(object) if d else 0)).all()


def test_percent():
    values = [-301, -100, -7, 0, 1, 99, 101, 2 ** 61 + 3]
    assert hn.percent(np.array(values), 95).tolist() == [v * 95 // 100 for v in values]


@pytest.mark.parametrize("shard, group, tile", [(20_000, 5_000, 1024), (37, 9, 8)])
def test_matches_search_of_all_pairs(spark, monkeypatch, shard, group, tile):
    for name, value in (("SHARD_ROWS", shard), ("GROUP_ANCHORS", group), ("TILE", tile)):
        monkeypatch.setattr(hn, name, value)
    rng = random.Random(4)
    few = [[rng.choice([0.0, 0.5, 1.0]) for _ in range(6)] for _ in range(12)]  # many ties
    rows = [(i, 0 if i % 3 else i % 5, rng.choice(few) if i % 2 else [rng.gauss(0.3, 1) for _ in range(6)], i % 4 == 0) for i in range(150)]
    rows += [(200, None, [1.0] * 6, True), (201, 1, None, True), (202, 1, [1.0, None] * 3, True), (203, 1, [float("nan")] * 6, True),
             (204, 1, [float("inf")] * 6, False), (205, 2, [0.5, 0.25], True), (206, 2, [0.5, 0.5], True), (207, 3, [0.3, 0.3], False),
             (208, 1, [], True), (209, 1, [], False), (210, 2, [], False), (None, 1, [1.0] * 6, True), (211, 9, [1.0] * 6, True)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, asked boolean, rank string")
    got = hn.hard_negatives(vectors, vectors["asked"])
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    exact = [(i, l, None if v is None else [None if x is None else float(np.float32(x)) for x in v], a) for i, l, v, a in rows]
    assert sorted(map(tuple, got.collect())) == plain_negatives(exact)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, [1.0, 0.0], True), (2, 0, [1.0, 0.0], False), (3, 1, [0.9, 0.0], False)]
    vectors = spark.createDataFrame(rows * 3, "vec_id long, label int, embedding array<double>, asked boolean")
    assert list(map(tuple, hn.hard_negatives(vectors, vectors["asked"]).collect())) == [(1, 2, 1, 3, 65536, 58880)]
    assert hn.hard_negatives(vectors.limit(0), vectors["asked"]).count() == 0


def test_too_long_vectors_take_no_part(spark):
    rows = [(1, 0, [1e30], True), (2, 0, [1.0], True), (3, 0, [1.0], False), (4, 1, [0.9], False)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, asked boolean")
    assert [r["anchor_id"] for r in hn.hard_negatives(vectors, vectors["asked"]).collect()] == [2]

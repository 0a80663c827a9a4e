"""The level-wise tree grower against a plain recursive tree."""

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablearn.operators import trees as tr
from tablearn.plans import sweep_jobs
from tablearn.sources.tables import BANK_CALLS


def _impurity(labels, criterion):
    n = len(labels)
    shares = [c / n for c in Counter(labels).values()]
    if criterion == "entropy":
        return -sum(p * math.log2(p) for p in shares)
    return 1 - sum(p * p for p in shares) if criterion == "gini" else 1 - max(shares)


def _grow(rows, unused, criterion, path=""):
    """``{path: (split feature or None, rows, majority)}`` of the tree on ``(x, y)`` rows."""
    labels = [y for _, y in rows]
    counts = Counter(labels)
    majority = min(counts, key=lambda y: (-counts[y], y))
    if len(counts) == 1 or not unused:
        return {path: (None, len(rows), majority)}
    gains = {}
    for f in unused:
        parts = [[y for x, y in rows if x[f] == v] for v in {x[f] for x, _ in rows}]
        gains[f] = _impurity(labels, criterion) - sum(len(p) * _impurity(p, criterion) for p in parts) / len(rows)
    top = max(gains.values())
    best = min(f for f in unused if gains[f] >= top - 1e-12)
    nodes = {path: (best, len(rows), majority)}
    for v in {x[best] for x, _ in rows}:
        piece = f"f{best}=v{v}"
        nodes |= _grow([r for r in rows if r[0][best] == v], [f for f in unused if f != best], criterion,
                       f"{path}/{piece}" if path else piece)
    return nodes


def _predict(nodes, x):
    path = ""
    while nodes[path][0] is not None:
        piece = f"f{nodes[path][0]}=v{x[nodes[path][0]]}"
        child = f"{path}/{piece}" if path else piece
        if child not in nodes:
            break
        path = child
    return nodes[path][2]


def _fit(spark, train, scored, n_features, criteria, n_levels=3):
    coding = tr.LevelCoding([f"f{i}" for i in range(n_features)], [[f"v{v}" for v in range(n_levels)]] * n_features, ["a", "b", "c"])
    rows = [(m, i, list(x), y, w) for m in range(len(criteria))
            for i, (x, y, w) in enumerate([(x, y, 1.0) for x, y in train] + [(x, 0, 0.0) for x in scored])]
    df = spark.createDataFrame(rows, "model int, row_id long, x array<int>, y int, w double")
    return tr.grow_trees(df, coding, [tr.TreeSpec(c) for c in criteria])


def test_same_nodes_and_predictions_as_a_recursive_tree(spark):
    rng = random.Random(3)
    train = [(tuple(rng.randrange(2 if f == 1 else 3) for f in range(4)), rng.randrange(3)) for _ in range(60)]
    # Level 2 of f1 has no training rows, and -1 is a level outside the coding.
    scored = [(rng.randrange(3), 2, rng.randrange(3), 0) for _ in range(5)] + [(-1, -1, -1, -1)]
    fit = _fit(spark, train, scored, 4, tr.CRITERIA)
    found = fit.nodes.collect()
    predicted = {(r.model, r.row_id): r.preds[-1] for r in fit.predictions.collect()}
    for m, criterion in enumerate(tr.CRITERIA):
        expected = _grow(train, list(range(4)), criterion)
        assert {r.path: (r.split_f, r.n, r.majority) for r in found if r.model == m} == expected
        for i, x in enumerate([x for x, _ in train] + scored):
            assert predicted[m, i] == _predict(expected, x)


def test_more_features_than_bits_of_a_long(spark):
    # Only the first and the last of 70 features tell the classes apart, and only together.
    train = [((a,) + (0,) * 68 + (b,), int(a and b)) for a in (0, 1) for b in (0, 1)] * 2
    fit = _fit(spark, train, [], 70, ["entropy"])
    assert {r.row_id: r.preds[-1] for r in fit.predictions.collect()} == {i: y for i, (_, y) in enumerate(train)}


@pytest.mark.parametrize("depth", [0, 1])
def test_a_cut_tree_ends_in_leaves(spark, depth):
    train = [((a, b), int(a and b)) for a in (0, 1) for b in (0, 1)] * 2
    nodes = tr.cut_nodes(tr.node_table(_fit(spark, train, [], 2, ["gini"])), depth).collect()
    assert max(r.depth for r in nodes) == depth
    assert all(r.split_feature is None and r.leaf_reason for r in nodes if r.depth == depth)


def test_equal_contacts_are_grown_as_one_row(spark, tmp_path, monkeypatch):
    """Contacts made up for the test, delivered once and three times under other ids."""
    rng = random.Random(6)
    pick = {"split": ["train", "train", "test"], "y": ["yes", "no"], "month": ["jan", "may"], "job": ["services", "unknown", "student"], "pdays": [-1, 5]}
    calls = [tuple(rng.choice(pick[f.name]) if f.name in pick else datetime(2026, 1, 2) if f.dataType.typeName().startswith("timestamp")
                   else rng.choice(["yes", "no"]) if f.dataType.typeName() == "string" else i if f.name == "call_id" else rng.randint(1, 20)
                   for f in BANK_CALLS) for i in range(80)]
    once = spark.createDataFrame(calls, BANK_CALLS)
    once.write.parquet(f"{tmp_path}/once/bank_calls.parquet")
    copies = once.withColumn("copy", F.explode(F.array(*map(F.lit, range(3)))))
    copies.withColumn("call_id", F.col("call_id") + 1000 * F.col("copy")).drop("copy").write.parquet(f"{tmp_path}/thrice/bank_calls.parquet")
    sizes, grow = [], tr.grow_trees

    def counted(rows, *args):
        sizes.append(rows.count())
        return grow(rows, *args)

    monkeypatch.setattr(tr, "grow_trees", counted)
    once, thrice = [{tuple(r)[:3]: tuple(r)[3:] for r in sweep_jobs.bank_tree_sweep(spark, f"{tmp_path}/{d}").collect()} for d in ("once", "thrice")]
    assert sizes[0] == sizes[1] <= 6 * len(calls)
    assert once.keys() == thrice.keys() and len(once) == 96
    assert all(thrice[k] == pytest.approx(once[k]) for k in once)


def test_equal_rows_are_one_pattern(spark):
    rows = spark.createDataFrame([([0, 1], 0, "train")] * 3 + [([0, 1], 0, "test"), ([1, 1], None, "train")], "x array<int>, y int, split string")
    patterns = tr.pattern_rows(rows)
    assert sorted(map(str, patterns.select("x", "y", "split", "n").collect())) == [
        "Row(x=[0, 1], y=0, split='test', n=1)", "Row(x=[0, 1], y=0, split='train', n=3)", "Row(x=[1, 1], y=None, split='train', n=1)"]
    assert patterns.select("row_id").distinct().count() == 3


def test_many_nodes_are_not_broadcast_and_give_the_same_tree(spark, monkeypatch):
    rows = spark.createDataFrame([(0, i, [i % 3, i % 2, i % 5], i * i % 7 % 2, 1.0) for i in range(60)], "model int, row_id long, x array<int>, y int, w double")
    coding = tr.LevelCoding(["a", "b", "c"], [list("012"), list("01"), list("01234")], ["0", "1"])
    found = []
    for most in (20_000, 0):
        monkeypatch.setattr(tr, "MAX_BROADCAST_NODES", most)
        fit = tr.grow_trees(rows, coding, [tr.TreeSpec()])
        found.append((sorted(map(str, fit.nodes.select("path", "split_f", "n").collect())), sorted(map(str, fit.predictions.collect()))))
    assert found[0] == found[1]


def test_predictions_are_read_and_not_joined_again(spark):
    rng = random.Random(4)
    train = [(tuple(rng.randrange(3) for _ in range(4)), rng.randrange(3)) for _ in range(40)]
    fit = _fit(spark, train, [(-1, 0, 0, 0)], 4, ["entropy", "gini"])
    assert "Join" not in fit.predictions._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.model, r.row_id) for r in fit.predictions.collect()) == [(m, i) for m in range(2) for i in range(41)]


def test_rows_without_levels_stop_below_the_split(spark):
    rows = spark.createDataFrame([(0, i, [i % 2, None if i > 5 else i % 3], i % 2 if i < 4 else i % 3 % 2, 1.0) for i in range(9)]
                                 + [(0, 9, [None, None], 0, 0.0)], "model int, row_id long, x array<int>, y int, w double")
    fit = tr.grow_trees(rows, tr.LevelCoding(["a", "b"], [list("01"), list("012")], ["0", "1"]), [tr.TreeSpec()])
    preds = {r.row_id: r.preds for r in fit.predictions.collect()}
    assert preds[3] == [0, 0, 1] and [preds[i] for i in range(6, 10)] == [[0]] * 4 and len(preds) == 10

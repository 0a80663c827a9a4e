"""Hard negatives for contrastive training, by exact integer inner products.

Vectors are scaled to whole numbers, so scores are exact and equal on every
machine.  Anchors meet the rows of their own label first, for their positives, and
then all rows, for negatives whose score lies in a window below each positive's.

Both searches deal rows to shards and anchors to groups of bounded size, whatever
the share of a label.  A task multiplies tiles of one shard and one group by
Strassen's recursion and keeps the best few rows of each anchor in heaps.  Heaps of
different shards merge, so nothing else leaves a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablearn.session import cut_lineage

POSITIVES = 5
NEGATIVES = 3
SCALE = 256
LEAST, MOST = 50, 95    # window of a negative's score, in percent of the positive's
SHARD_ROWS = 20_000
GROUP_ANCHORS = 5_000
TILE = 1024             # rows of a tile of anchors or of candidates
LEAF = 16               # side at which the recursion ends
LIMIT = 2.0 ** 62       # squared length below which every inner product fits 64 bits
LOWEST, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, with seven products of halves in place of eight.

    Odd sides are padded with zeros.  Sums may wrap around on the way; whole numbers
    of 64 bits form a ring, so a product that fits is exact all the same."""
    m, n, d = len(a), len(b), a.shape[1]
    if min(m, n, d) <= LEAF:
        return a @ b.T
    a, b = (np.pad(x, [(0, x.shape[0] % 2), (0, d % 2)]) if x.shape[0] % 2 or d % 2 else x for x in (a, b))
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]  # named by their place in the transposed matrix
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * i, 2 * j), np.int64)
    product[:i, :j], product[:i, j:] = p1 + p4 - p5 + p7, p3 + p5
    product[i:, :j], product[i:, j:] = p2 + p4, p1 - p2 + p3 + p6
    return product[:m, :n]


class Heaps:
    """The ``k`` highest scores of each of ``n`` anchors and their ids; ties go to smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), LOWEST), np.full((n, k), LAST)

    def merge(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in a row of ``scores`` for each anchor, of the rows ``ids``, where ``allowed``."""
        n, k = self.scores.shape
        scores = np.where(allowed, scores, LOWEST)
        last = self.scores[:, -1]
        if scores.shape[1] > k:
            last = np.maximum(last, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero(allowed & (scores >= last[:, None]))
        row = np.concatenate([np.repeat(np.arange(n), k), row])
        score, found = np.append(self.scores, scores[row[n * k:], column]), np.append(self.ids, ids[column])
        order = np.lexsort((found, ~score, row))  # ~x falls as x rises, and never overflows
        first = order[np.searchsorted(row[order], np.arange(n))[:, None] + np.arange(k)]
        self.scores, self.ids = score[first], found[first]


def percent(score: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of whole numbers, rounded down, without leaving 64 bits."""
    return score // 100 * share + score % 100 * share // 100


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1) if len(flat) else np.empty((0, 0), np.int64)


def _tiles(rows: pa.Table, anchors: pa.Table):
    """Every tile of anchors as a slice, with an iterator of its tiles of scores: scores, ids, labels."""
    x, q = _matrix(rows["vector"]), _matrix(anchors["vector"])
    ids, labels = np.asarray(rows["vec_id"]), np.asarray(rows["label"])
    for start in range(0, len(q), TILE):
        mine = slice(start, start + TILE)
        yield mine, ((strassen(q[mine], x[i:i + TILE]), ids[i:i + TILE], labels[i:i + TILE]) for i in range(0, len(x), TILE))


def _find_positives(k: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        own, made = np.asarray(anchors["vec_id"]), [np.empty((3, 0), np.int64)]
        for mine, tiles in _tiles(rows, anchors):
            heaps = Heaps(len(own[mine]), k)
            for scores, ids, _ in tiles:
                heaps.merge(scores, ids, own[mine][:, None] != ids)
            row, place = np.nonzero(heaps.ids != LAST)
            made.append(np.stack([own[mine][row], heaps.ids[row, place], heaps.scores[row, place]]))
        return pa.table(list(np.concatenate(made, axis=1)), ["anchor_id", "positive_id", "positive_score"])
    return run


def _find_negatives(k: int, least: int, most: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        own, own_labels, made = np.asarray(anchors["vec_id"]), np.asarray(anchors["label"]), [np.empty((5, 0), np.int64)]
        lists = anchors["positives"].combine_chunks()
        stops = lists.offsets.to_numpy() - lists.offsets[0].as_py() if len(lists) else np.zeros(1, np.int64)
        positives = [np.asarray(part) for part in lists.flatten().flatten()]
        for mine, tiles in _tiles(rows, anchors):
            first, size = stops[:-1][mine], np.diff(stops)[mine]
            turns = []  # the anchors that have a first positive, a second one, and so on
            for place in range(size.max(initial=0)):
                has = np.flatnonzero(size > place)
                ids, scores = (x[first[has] + place] for x in positives)
                turns.append((has, ids, scores, -percent(-scores, least), percent(scores, most), Heaps(len(has), k)))
            for scores, ids, labels in tiles:
                other = own_labels[mine][:, None] != labels
                for has, _, _, low, high, heaps in turns:
                    part = scores[has]
                    heaps.merge(part, ids, other[has] & (part >= low[:, None]) & (part <= high[:, None]))
            for has, positive, score, _, _, heaps in turns:
                row, place = np.nonzero(heaps.ids != LAST)
                made.append(np.stack([own[mine][has[row]], positive[row], score[row], heaps.ids[row, place], heaps.scores[row, place]]))
        return pa.table(list(np.concatenate(made, axis=1)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _meet(rows: DataFrame, anchors: DataFrame, keys: Sequence[str], search: Callable, schema: str) -> DataFrame:
    """``search`` over every pair of a shard of rows and a group of anchors that agree in ``keys``."""
    parts = lambda count, size: F.ceil(F.col(count) / size).cast("int")
    sizes = (rows.groupBy(*keys).agg(F.count("*").alias("rows")).join(anchors.groupBy(*keys).agg(F.count("*").alias("asking")), keys)
             .select(*keys, parts("rows", SHARD_ROWS).alias("shards"), parts("asking", GROUP_ANCHORS).alias("groups")))
    deal = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.join(sizes, keys).withColumn("shard", deal(1, "shards")).withColumn("group", every("groups")).drop("shards", "groups")
    right = anchors.join(sizes, keys).withColumn("group", deal(2, "groups")).withColumn("shard", every("shards")).drop("shards", "groups")
    cell = [*keys, "shard", "group"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, schema)


def whole_vectors(vectors: DataFrame, anchors: Column, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, length, vector, asked`` of the rows that take part, each component ``floor(scale * x)``."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(vectors["embedding"], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, 2) + 2 * F.abs(x.cast("double") * scale) + 1)
    usable = finite & (length < LIMIT) & vectors["vec_id"].isNotNull() & vectors["label"].isNotNull()
    rows = vectors.where(usable).select(
        vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"),
        F.size("embedding").alias("length"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "length", "vector", "asked")).alias("row"))
    return one.select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, a whole-numbered ``label`` and ``embedding``.  The
    positives of each row where ``anchors`` holds are the ``positives`` other rows of
    its label with the highest scores.  For each of them the ``negatives`` highest
    scores among other labels follow that lie from ``least`` to ``most`` percent of
    the positive's.  Fewer are returned where there are fewer, and none for an
    anchor without positives or with only negative ones.  Ties go to the smaller id.

    Rows take no part if their id, label, vector or a component is NULL, or not
    finite, or if they are so long that a score might exceed 64 bits.  Rows that
    repeat an id count once, with their smallest label and vector.  Only vectors of
    one length are compared."""
    rows = cut_lineage(whole_vectors(vectors, anchors, scale))
    asking, rows = cut_lineage(rows.where("asked").drop("asked")), rows.drop("asked")
    found = _meet(rows, asking, ["length", "label"], _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    lists = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = cut_lineage(asking.join(lists, asking["vec_id"] == lists["anchor_id"]).drop("anchor_id"))
    found = _meet(rows, asking, ["length"], _find_negatives(negatives, least, most),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

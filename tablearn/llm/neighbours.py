"""Approximate nearest neighbours with vantage-point trees.

Vectors are dealt to shards of bounded size, and each shard builds one tree.  A
node keeps the half of its vectors nearest to its vantage point apart from the
rest, so the triangle inequality tells when a half can't hold a nearer vector
than those already found.  That test is relaxed by a factor: a half is searched
only if it could hold one within ``factor`` times the distance found so far.
Factor one searches exactly.

Queries visit every shard in groups of bounded size, and only the best few of
each shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablearn.session import cut_lineage, table_path

NEIGHBOURS = 5
FACTOR = 0.9
SHARD_ROWS = 20_000
GROUP_QUERIES = 20_000
LEAF_ROWS = 64
TIE = 1e-12  # by which equal cosines may differ before they are worked out from the original vectors


class VantageTree:
    """A tree over unit vectors; ``search`` takes many queries at once."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors, self.random = vectors, np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(vectors)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        point = self.random.choice(rows)
        distance = _distance(self.vectors[rows] @ self.vectors[point])
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():
            return rows
        return point, radius, self._grow(rows[inside]), self._grow(rows[~inside])

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> np.ndarray:
        """Rows of the ``k`` largest cosines for each query, -1 where there are fewer."""
        best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)

        def visit(node, at: np.ndarray) -> None:
            if not len(at):
                return
            if isinstance(node, np.ndarray):
                for part in np.array_split(at, len(at) * len(node) // 4_000_000 + 1):
                    near = np.concatenate([best[part], queries[part] @ self.vectors[node].T], axis=1)
                    rows = np.concatenate([found[part], np.broadcast_to(node, (len(part), len(node)))], axis=1)
                    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    best[part], found[part] = np.take_along_axis(near, top, 1), np.take_along_axis(rows, top, 1)
                return
            point, radius, inner, outer = node
            distance = _distance(queries[at] @ self.vectors[point])
            inside = distance <= radius
            for mine, first, second in ((inside, inner, outer), (~inside, outer, inner)):
                visit(first, at[mine])
                reach = factor * _distance(best[at[mine]].min(axis=1))
                visit(second, at[mine][np.abs(distance[mine] - radius) <= reach + 1e-9])

        visit(self.root, np.arange(len(queries)))
        return found


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _search(k: int, factor: float):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        x, q = _matrix(rows["vector"]), _matrix(queries["vector"])
        ids, own = np.asarray(rows["vec_id"]), np.asarray(queries["vec_id"])
        nx, nq = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
        cosine = lambda at, row: np.concatenate([(x[row[i:i + 50_000]] * q[at[i:i + 50_000]]).sum(axis=1) for i in range(0, max(len(row), 1), 50_000)]) / (nx[row] * nq[at])
        # Twice as many and some, as equal vectors and the query itself are sorted out afterwards.
        unit, asked = x / nx[:, None], q / nq[:, None]
        found = VantageTree(unit).search(asked, min(3 * k + 2, len(x)), factor)
        at, rank = np.nonzero(found >= 0)
        row = found[at, rank]
        if found.shape[1] < len(x):
            near = np.full(found.shape, -np.inf)
            near[at, rank] = cosine(at, row)
            least = np.partition(near, -k - 1, axis=1)[:, -k - 1] - TIE
            for i in np.flatnonzero(near.min(axis=1) >= least):  # more rows may tie than were found
                tied = np.flatnonzero(unit @ asked[i] >= least[i])
                row = np.concatenate([row[at != i], tied])
                at = np.concatenate([at[at != i], np.full(len(tied), i)])
        other = ids[row] != own[at]
        at, row = at[other], row[other]
        score = cosine(at, row)
        order = np.lexsort((ids[row], -score, at))
        at, row, score = at[order], row[order], score[order]
        first = np.arange(len(at)) - np.searchsorted(at, at) < k
        return pa.table({"query_id": own[at[first]], "vec_id": ids[row[first]], "score": score[first]})
    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, factor: float = FACTOR, shard_rows: int = SHARD_ROWS,
            group_queries: int = GROUP_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine for each row where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Unusable vectors and rows
    without an id take no part, and rows that repeat an id count once.  Only
    vectors of one length are compared.  A row is never its own neighbour.  Ties go
    to the smaller id, so of equal vectors only the ``k + 1`` smallest ids can
    appear in a result, and only those are indexed."""
    rows = (vectors.where(usable(vectors["embedding"]) & vectors["vec_id"].isNotNull())
            .select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("vector"),
                    F.size(vectors["embedding"]).alias("length"), queries.alias("asked")))
    rows = cut_lineage(rows.dropDuplicates(["vec_id"]))
    same = Window.partitionBy("vector").orderBy("vec_id")
    indexed = cut_lineage(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy", "asked"))
    asked = rows.where("asked").drop("asked")
    shards, groups = -(-indexed.count() // shard_rows) or 1, -(-asked.count() // group_queries) or 1
    deal = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = indexed.withColumn("shard", deal(shards, 1)).withColumn("group", every(groups))
    right = asked.withColumn("group", deal(groups, 2)).withColumn("shard", every(shards))
    cell = ["length", "shard", "group"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_search(k, factor), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest(vectors, vectors["vec_id"] % 50 == 0)

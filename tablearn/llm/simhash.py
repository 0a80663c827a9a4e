"""SimHash near-duplicates through a Gray-ordered hierarchical index.

Fingerprints that differ in at most ``distance`` bits agree on at least two of
``distance + 2`` blocks of bits, so each fingerprint is filed once for every
choice of two blocks, under the bits it has there.  That shared masked pattern
is the upper node of an index.  Its members lie in Gray-code order, where
neighbours share long patterns, and runs of them are the lower nodes.  Two runs
are compared by the bits that are constant in each: differences add up on the
way down, and a pair of runs is dropped as soon as they exceed the distance.

A node that gathers too many fingerprints is filed again under two blocks of its
free bits.  Distinct fingerprints can repeat this three times at most before
under 19 free bits are left, so every node stays small whatever the data.
Links leave a node as a star for each of its groups, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.components import connected_components
from tablearn.llm.frames import documents, map_texts
from tablearn.session import cut_lineage

SHINGLE_WORDS = 4
DISTANCE = 4
NODE_ROWS = 50_000  # fingerprints under one masked pattern before it is filed again
PAIRS = 400_000     # pairs of runs compared at once


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 (seed 42) of all word shingles, repeats included.

    A-Z are lower-cased.  A text of fewer words is one shingle, one without
    words has fingerprint zero."""
    w = text.encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*[w[i:] for i in range(words)])) if len(w) > words else [b" ".join(w)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 60_000):
        part = hashes[start:start + 60_000].view(np.uint8).reshape(-1, 8)
        bits += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with two more of the ``distance + 2`` blocks of its free bits, in every choice."""
    free = [b for b in range(64) if not mask >> b & 1]
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(free, distance + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` and ``b``; a group's label is its first position."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels = up


def node_groups(prints: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """A label for each fingerprint: the first position linked to it in its node.

    ``prints`` holds the nodes one after another, each in Gray order, and
    ``starts`` their first positions."""
    n = len(prints)
    labels, ends = np.arange(n), np.append(starts[1:], n)
    ones, any_ones = [prints], [prints]  # AND and OR of the 2**k fingerprints from each position on
    while 2 << len(ones) - 1 <= (ends - starts).max(initial=1):
        step = 1 << len(ones) - 1
        ones.append(ones[-1][:-step] & ones[-1][step:])
        any_ones.append(any_ones[-1][:-step] | any_ones[-1][step:])
    flat_ones, flat_any = np.concatenate(ones), np.concatenate(any_ones)
    offset = np.cumsum([0, *map(len, ones)])

    def constant(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k = np.frexp(hi - lo)[1] - 1
        at, last = offset[k] + lo, offset[k] + hi - (1 << k)
        return flat_ones[at] & flat_ones[last], flat_any[at] | flat_any[last]

    many = ends - starts > 1
    stack = [np.stack([starts[many], ends[many], starts[many], ends[many]])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS:
            stack.append(pairs[:, PAIRS:])
            pairs = pairs[:, :PAIRS]
        changes = np.cumsum(np.diff(labels, prepend=labels[:1]) != 0)
        a, b, c, d = pairs
        joined = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (labels[a] == labels[c])
        a, b, c, d = pairs = pairs[:, ~joined]
        one1, any1 = constant(a, b)
        one2, any2 = constant(c, d)
        near = np.bitwise_count(one1 & ~any2 | one2 & ~any1) <= distance
        sure = near & (np.bitwise_count((any1 | any2) & ~(one1 & one2)) <= distance)
        if sure.any():
            first, second = [], []
            for lo, hi in ((a[sure], b[sure]), (c[sure], d[sure])):
                size = hi - lo
                first.append(np.repeat(a[sure], size))
                second.append(np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - lo, size))
            labels = _join(labels, np.concatenate(first), np.concatenate(second))
        a, b, c, d = pairs[:, near & ~sure]
        if not len(a):
            continue
        own = a == c
        own &= b == d
        half = a + b >> 1
        x, y, z = a[own], half[own], b[own]
        parts = [np.stack([x, y, x, y]), np.stack([y, z, y, z]), np.stack([x, y, y, z])]
        a, b, c, d, half = a[~own], b[~own], c[~own], d[~own], half[~own]
        left = b - a >= d - c
        a1, b1, c1, d1, m = a[left], b[left], c[left], d[left], half[left]
        parts += [np.stack([a1, m, c1, d1]), np.stack([m, b1, c1, d1])]
        a1, b1, c1, d1 = a[~left], b[~left], c[~left], d[~left]
        m = c1 + d1 >> 1
        parts += [np.stack([a1, b1, c1, m]), np.stack([a1, b1, m, d1])]
        todo = np.concatenate(parts, axis=1)
        stack.append(todo[:, (todo[0] < todo[1]) & (todo[2] < todo[3])])
    return labels


def _links(distance: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def search(rows: np.ndarray) -> pa.RecordBatch:
            new = (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)
            labels = node_groups(rows[2].view(np.uint64), np.append(0, np.flatnonzero(new) + 1), distance)
            linked = labels != np.arange(len(labels))
            return pa.record_batch([pa.array(rows[2][linked]), pa.array(rows[2][labels[linked]])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([np.asarray(c) for c in batch.columns]))
            if sum(x.shape[1] for x in held) >= 200_000:
                rows = np.concatenate(held, axis=1)
                last = (rows[:2] == rows[:2, -1:]).all(axis=0).argmax()
                held = [rows[:, last:]]
                if last:
                    yield search(rows[:, :last])
        if held and held[0].size:
            yield search(np.concatenate(held, axis=1))
    return run


def near_links(prints: DataFrame, distance: int = DISTANCE, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` within ``distance`` bits."""
    spark = prints.sparkSession
    rank = F.col("fingerprint")
    for step in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, step))
    todo = prints.select(F.lit(0).cast("long").alias("mask"), rank.alias("rank"), "fingerprint")
    masks, found = {0}, []
    while masks:
        finer = spark.createDataFrame([(_signed(m), [_signed(x) for x in finer_masks(m, distance)]) for m in sorted(masks)],
                                      "mask long, finer array<long>")
        filed = (todo.join(F.broadcast(finer), "mask")  # one row for each mask in use
                 .select(F.explode("finer").alias("mask"), "rank", "fingerprint")
                 .withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        crowded = cut_lineage(filed.groupBy("mask", "pattern").count().where(F.col("count") > node_rows).drop("count"))
        masks = {r["mask"] % (1 << 64) for r in crowded.select("mask").distinct().collect()}
        masks = {m for m in masks if bin(m).count("1") <= 64 - 2 * (distance + 2)}
        if masks:
            full = spark.createDataFrame([(_signed(m),) for m in sorted(masks)], "mask long")
            crowded = crowded.join(F.broadcast(full), "mask")
            todo = filed.join(crowded, ["mask", "pattern"], "left_semi").select("mask", "rank", "fingerprint")
            filed = filed.join(crowded, ["mask", "pattern"], "left_anti")
        found.append(filed.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank")
                     .select("mask", "pattern", "fingerprint").mapInArrow(_links(distance), "a long, b long"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicate_groups(docs: DataFrame, carry: Sequence[str] | None = None, words: int = SHINGLE_WORDS,
                          distance: int = DISTANCE) -> DataFrame:
    """``doc``, its ``fingerprint`` (long), the ``component_id`` and whether the row is ``kept``.

    ``component_id`` is the smallest id reachable over links, NULL if no linked
    row has an id.  One row of each component is kept: the one with the smallest
    id, a NULL id last, and of repeated rows the first as stored.  NULL and empty
    texts share fingerprint zero and so form one group."""
    made = map_texts(docs, "fingerprint long",
                     lambda texts: [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)], carry)
    rows = cut_lineage(made.withColumn("row", F.monotonically_increasing_id()))
    first = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id").cast("long").alias("id"), "row")
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min(first).alias("first")))
    roots = connected_components(near_links(prints.select("fingerprint"), distance))
    placed = cut_lineage(prints.join(roots, prints["fingerprint"] == roots["vertex"], "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    leaders = placed.groupBy("root").agg(F.min("first").alias("leader"))
    groups = placed.join(leaders, "root").select("fingerprint", "leader")
    return rows.join(groups, "fingerprint").select(
        "doc", "fingerprint", F.col("leader.id").alias("component_id"), (F.col("row") == F.col("leader.row")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(documents(spark, data_dir), carry=["doc_id"])
    return groups.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

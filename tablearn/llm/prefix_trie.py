"""The prefix trie of conversations: what they share from their first turn on.

Equal conversations are joined to one, and the distinct ones are cut into shards in
the order of their turns, so a shard holds whole subtrees but for the nodes on its
two borders.  In a shard, every turn at every position has a bitmap of the
conversations that have it there.  Starting at the root, the bitmap of a node and
those of the turns that follow give its children by intersection, and their set bits
give the numbers of members.  Once a conversation is alone, the rest of it is a
single branch.

Border nodes leave a shard with what their part of the subtree adds up to.  They are
few, and are summed afterwards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablearn.session import cut_lineage

SHARD_ROWS = 4096    # distinct conversations
BLOCK_IDS = 32_768   # ids of one row of an end list
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()
NODE = ("conv_id long, depth long, key binary, parent_id long, parent_key binary, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends string")


def gathered(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns (role, text)`` in order, from rows ``conv_id, turn, role, text``.

    A NULL turn comes first, and rows of one turn are ordered by role and text.  A
    NULL role or text is empty.  Rows without a ``conv_id`` take no part."""
    row = F.struct(turns["turn"].alias("turn"), F.coalesce(turns["role"], F.lit("")).alias("role"), F.coalesce(turns["text"], F.lit("")).alias("text"))
    lists = turns.where(turns["conv_id"].isNotNull()).groupBy(turns["conv_id"]).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _join_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence, from blocks of ids in ascending order."""
    current, least, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        made = []
        for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if sequence != current:
                if n:
                    made.append((current, least, n, digest.hexdigest()))
                current, least, n, digest = sequence, min(ids), 0, hashlib.sha256()
            digest.update(b"," * (n > 0) + ",".join(map(str, sorted(ids))).encode())
            n += len(ids)
        if made:
            yield pa.record_batch([pa.array(x) for x in zip(*made)], ["sequence", "least", "n", "ends"])
    if n:
        yield pa.record_batch([[current], [least], [n], [digest.hexdigest()]], ["sequence", "least", "n", "ends"])


def common(a: Sequence[bytes] | None, b: Sequence[bytes] | None) -> int:
    """How many first turns are equal, -1 where there is no other sequence."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _bits(x: int) -> Iterator[int]:
    while x:
        yield (x & -x).bit_length() - 1
        x &= x - 1


@dataclass(slots=True)
class Node:
    first: int           # smallest member
    depth: int
    parent: int
    n: int               # members
    side: int | None     # the border it lies on, the former of two
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ending: int | None = None  # the conversation that ends here


class Shard:
    """Nodes of some distinct conversations, given in ascending order of their ids.

    ``before`` and ``after`` are the sequences next to them in the order of turns."""

    def __init__(self, turns: list, words: list, copies: list[int], before=None, after=None):
        self.turns, self.words, self.copies = turns, words, copies
        order = sorted(range(len(turns)), key=turns.__getitem__)
        sequences = [before, *[turns[i] for i in order], after]
        near = [common(a, b) for a, b in zip(sequences, sequences[1:])]
        self.shared = dict(zip(order, map(max, near, near[1:])))  # turns that a conversation has in common with any other
        self.borders = [(order[0], near[0]), (order[-1], near[-1])]
        self.open_end = near[-1] == len(turns[order[-1]])  # whether the next shard goes on where this one ends
        self.postings, self.ends = defaultdict(int), defaultdict(int)
        for i, sequence in enumerate(turns):
            self.ends[len(sequence)] |= 1 << i
            for place in range(self.shared[i]):
                self.postings[place, sequence[place]] |= 1 << i
        self.repeated = sum(1 << i for i, n in enumerate(copies) if n > 1)
        self.nodes: list[Node] = []

    def _add(self, first: int, depth: int, parent: int, n: int, side: int | None = None) -> int:
        self.nodes.append(Node(first, depth, parent, n, side, saved=(n - 1) * self._words(first, depth)))
        return len(self.nodes) - 1

    def _words(self, first: int, depth: int) -> int:
        return self.words[first][depth - 1] if depth else 0

    def grow(self) -> list[Node]:
        todo = [((1 << len(self.turns)) - 1, 0, -1)]
        while todo:
            members, depth, parent = todo.pop()
            first = (members & -members).bit_length() - 1
            n = members.bit_count() + sum(self.copies[i] - 1 for i in _bits(members & self.repeated))
            side = next((side for side, (edge, near) in enumerate(self.borders) if depth <= near and members >> edge & 1), None)
            at = self._add(first, depth, parent, n, side)
            ending = members & self.ends[depth]
            if ending:
                self.nodes[at].ending = ending.bit_length() - 1
            rest = members & ~ending
            while rest:
                one = (rest & -rest).bit_length() - 1
                if depth < self.shared[one]:
                    child = members & self.postings[depth, self.turns[one][depth]]
                    todo.append((child, depth + 1, at))
                    rest &= ~child
                else:
                    self._branch(one, depth, at)
                    rest &= rest - 1
        self._sum()
        return self.nodes

    def _branch(self, one: int, depth: int, at: int) -> None:
        """The rest of a conversation that is alone from here on."""
        for d in range(depth + 1, len(self.turns[one]) + 1):
            at = self._add(one, d, at, self.copies[one])
        self.nodes[at].ending = one

    def _sum(self) -> None:
        """Add up children, leaves and saved tokens from the deepest nodes to the root.

        A node on the first border has been counted, with its own words, in the shard before."""
        for node in reversed(self.nodes):
            if node.ending is not None and not node.children and not (self.open_end and node.ending == self.borders[1][0]):
                node.leaves += 1
            if node.side == 0:
                node.saved += self._words(node.first, node.depth)
            if node.parent >= 0:
                above = self.nodes[node.parent]
                above.children += node.side != 0
                above.leaves += node.leaves
                above.saved += node.saved


def _grow(rows: pa.Table, edges: pa.Table) -> pa.Table:
    rows = rows.sort_by("conv_id")
    ids, ends = rows["conv_id"].to_pylist(), rows["ends"].to_pylist()
    before, after = edges["before"][0].as_py(), edges["after"][0].as_py()
    shard = Shard(rows["turns"].to_pylist(), rows["words"].to_pylist(), rows["n"].to_pylist(), before, after)
    nodes, keys, made = shard.grow(), [], []
    for edge, near in shard.borders:
        digest = xxhash.xxh3_128()
        keys.append([digest.digest()] + [digest.update(turn) or digest.digest() for turn in shard.turns[edge][:max(near, 0)]])
    key = lambda node: None if node.side is None else keys[node.side][node.depth]
    for node in nodes:
        above = nodes[node.parent] if node.parent >= 0 else None
        outer = above and key(above)
        made.append((ids[node.first], node.depth, key(node), ids[above.first] if above and not outer else None, outer, node.n, node.children,
                     node.leaves, node.saved, None if node.ending is None else ends[node.ending]))
    names, kinds = zip(*[part.split() for part in NODE.split(", ")])
    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.table([pa.array(values, types[kind]) for values, kind in zip(zip(*made), kinds)], list(names))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row for each node of the trie over ``conversations (conv_id, turns)``, whose ids are distinct.

    A node stands for its first ``depth`` turns, and all conversations that start with
    them are its members; the root has none and all are its members, empty ones too.
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above,
    ``n_convs`` the number of members and ``n_children`` that of nodes right below.
    Over the node and all below it, ``n_leaves`` counts those without children, and
    ``saved_tokens`` the words of last turns that need not be read again for further
    members.  ``ends_sha256`` is the SHA-256 of the ids that end here, in ascending
    order with commas between.  Without conversations there is no node."""
    code = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    coded = cut_lineage(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform("turns", code).alias("turns"),
        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD))).alias("words"))
        .withColumn("sequence", F.md5(F.array_join(F.transform("turns", F.hex), "").cast("binary"))))
    blocks = coded.groupBy("sequence", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(F.collect_list("conv_id").alias("ids"))
    ends = (blocks.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "ids")
            .mapInArrow(_join_ends, "sequence string, least long, n long, ends string"))
    distinct = cut_lineage(coded.join(ends.select("least", "n", "ends"), F.col("conv_id") == F.col("least")).select("conv_id", "turns", "words", "n", "ends"))
    shards = -(-distinct.count() // SHARD_ROWS) or 1
    dealt = cut_lineage(distinct.repartitionByRange(shards, "turns").withColumn("shard", F.spark_partition_id()))
    edges = dealt.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("shard")  # a row for each shard
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    nodes = cut_lineage(dealt.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_grow, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    border = cut_lineage(nodes.where("key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_key", True).alias("parent_key"), F.max("ends").alias("ends"), *sums))
    above = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("border_id"))
    shown = ["conv_id", "depth", "parent_key", "parent_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    both = nodes.where("key is null").select(shown).union(border.withColumn("parent_id", F.lit(None).cast("long")).select(shown))
    return both.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_id", "border_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))

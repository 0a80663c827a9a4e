"""Documents that share most of their word shingles, by a Jaccard join with adaptive prefixes.

If two sets are as similar as asked, their rarest shingles overlap: of two prefixes
in one order of all shingles, with ``level`` more shingles than may differ, at least
``level`` are shared.  A longer prefix costs more entries and leaves fewer candidates
to verify, so each document takes the level whose estimated cost is lowest.

1.  Equal sets are joined to one at once.
2.  A quarter of all shingles, chosen by hash, is counted.  A set with more shingles
    of its own among them than may differ has no partner, which settles most
    documents without another look.
3.  The sets of the others are ordered by exact frequency and cut to their prefixes.
    Sets that share enough rare shingles there are verified pair by pair.
4.  A shingle in many prefixes would make too many pairs.  All sets that such
    shingles hold together are compared in blocks instead, as products of matrices,
    and a block returns no more links than it has sets.

So no group of near copies is ever written as all its pairs, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.components import connected_components
from tablearn.llm.frames import broadcast_if_small, documents, map_texts
from tablearn.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80            # least similarity
LEVELS = 8              # longest prefixes have so many shingles more than may differ, less one
SAMPLE = 1 << 62        # a quarter of the 64-bit hashes
TEXT_SEED = 42          # with which Spark's xxhash64 starts
VERIFY = 0.02           # cost of verifying a shingle against that of a prefix entry
FEW = 32                # sets with a shingle up to which they are paired
BLOCK_SETS, BLOCK_SHINGLES = 1024, 400_000
COLUMNS = 4096          # shingles compared at once in a block
NONE = np.iinfo(np.int64).max


def shingle_set(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending hashes of the distinct shingles of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space.  Fewer words are one
    shingle, and a text without words has none."""
    w = text.encode("utf-8", "surrogatepass").lower().split()
    if len(w) > words:
        w = map(b" ".join, zip(*[w[i:] for i in range(words)]))
    elif w:
        w = [b" ".join(w)]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, w), np.uint64))


def may_differ(n: Column | int, percent: int) -> Column | int:
    """How many of a set's ``n`` shingles a similar set may lack."""
    return n - F.ceil(n * percent / 100) if isinstance(n, Column) else n - -(-n * percent // 100)


def _lists(sets: list[np.ndarray]) -> pa.Array:
    stops = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate(sets).view(np.int64)))


def _digest(tokens: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(tokens.tobytes())


def _sampled(words: int):
    """Size and digest of each text's set, its shingles in the counted quarter, and the text's hash."""
    def run(texts: list[str]) -> list:
        sets = [shingle_set(text, words) for text in texts]
        hashes = np.array([xxhash.xxh64_intdigest(text, TEXT_SEED) for text in texts], np.uint64)
        return [[len(s) for s in sets], list(map(_digest, sets)), _lists([s[:np.searchsorted(s, np.uint64(SAMPLE))] for s in sets]), hashes.view(np.int64)]
    return run


def _whole(words: int):
    def run(texts: list[str]) -> list:
        sets = [shingle_set(text, words) for text in texts]
        return [[len(s) for s in sets], list(map(_digest, sets)), _lists(sets)]
    return run


def choose_level(n: int, spare: int, counts: np.ndarray, places: np.ndarray) -> int:
    """The level of lowest estimated cost for a set of ``n`` shingles of which ``spare`` may differ.

    ``counts`` are the sets that hold each shared shingle and ``places`` its position
    in the set's order.  A candidate at some level uses up as many entries."""
    best, least = 1, None
    for level in range(1, LEVELS + 1):
        entries = int((counts[places < spare + level] - 1).sum())
        cost = entries + entries / level * n * VERIFY
        if least is None or cost < least:
            best, least = level, cost
    return best


def _prefixes(percent: int):
    """Rows ``row, n, shared`` to the prefix entries ``row, n, level, token, count``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, shared = batch.columns
            tokens, counts = (np.asarray(x) for x in shared.flatten().flatten())
            stops = shared.offsets.to_numpy() - shared.offsets[0].as_py()
            made = []
            for i, (row, n) in enumerate(zip(rows.to_pylist(), sizes.to_pylist())):
                token, count = tokens[stops[i]:stops[i + 1]], counts[stops[i]:stops[i + 1]]
                order = np.lexsort((token, count))
                token, count = token[order], count[order]
                places, spare = n - len(token) + np.arange(len(token)), may_differ(n, percent)
                level = choose_level(n, spare, count, places)
                cut = places < spare + level
                made.append(np.stack([np.full(cut.sum(), x) for x in (row, n, level)] + [token[cut], count[cut]]))
            if made:
                yield pa.record_batch(list(np.concatenate(made, axis=1)), ["row", "n", "level", "token", "count"])
    return run


def linked(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row that links lead to, for each row and column of a matrix of links; ``NONE`` for a column without."""
    rows = np.arange(len(similar))
    while True:
        columns = np.where(similar, rows[:, None], NONE).min(axis=0)
        found = np.minimum(rows, np.where(similar, columns, NONE).min(axis=1))
        if (found == rows).all():
            return rows, columns
        rows = found


def _compare(percent: int):
    """Links ``a, b`` that connect what is similar between two blocks of sets, or within one."""
    def run(key: tuple, sets: pa.Table) -> pa.Table:
        ids, n, block = (np.asarray(sets[c]) for c in ("row", "n", "block"))
        lists = sets["tokens"].combine_chunks()
        _, token, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        used = uses[token] > 1
        owner, token = owner[used], (np.cumsum(uses > 1) - 1)[token[used]]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        left, right = (np.flatnonzero(block == part.as_py()) for part in key[1:])
        both = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, int(token[-1]) + 1 if len(token) else 0, COLUMNS):
            part = slice(*np.searchsorted(token, [start, start + COLUMNS]))
            held = np.zeros((len(ids), COLUMNS), np.float32)
            held[owner[part], token[part] - start] = 1
            both += held[left] @ held[right].T
        rows, columns = linked(100 * both >= percent * (n[left][:, None] + n[right] - both.astype(np.float64)))
        a = np.concatenate([ids[left], ids[right][columns != NONE]])
        b = ids[left][np.append(rows, columns[columns != NONE])]
        return pa.table([a[a != b], b[a != b]], ["a", "b"])
    return run


def _rare_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs of sets that share enough of their rare shingles."""
    side = lambda c: entries.select("token", *[F.col(x).alias(f"{x}_{c}") for x in ("row", "n", "level")])
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = (side("a").join(side("b"), "token").where((F.col("row_a") < F.col("row_b")) & near).groupBy("row_a", "row_b")
             .agg(F.count("*").alias("shared"), F.first(F.least("level_a", "level_b")).alias("level")).where("shared >= level"))
    whole = lambda c: sets.select(*[F.col(x).alias(f"{x}_{c}") for x in ("row", "n", "tokens")])
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.select("row_a", "row_b").join(whole("b"), "row_b").join(whole("a"), "row_a")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select(F.col("row_a").alias("a"), F.col("row_b").alias("b")))


def _frequent_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within groups of sets that frequent shingles of their prefixes hold together."""
    least = entries.groupBy("token").agg(F.min("row").alias("b"))
    roots = connected_components(entries.join(least, "token").select(F.col("row").alias("a"), "b"))
    members = roots.union(roots.select("root", "root").distinct()).toDF("row", "group").join(sets, "row")
    parts = F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.size("tokens")) / BLOCK_SHINGLES)
    sizes = members.groupBy("group").agg(F.ceil(parts).cast("int").alias("blocks"))
    dealt = (members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.groupBy("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .applyInArrow(_compare(percent), "a long, b long"))


def similar_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``vertex, root`` for every row of ``sets (row, n, tokens)`` linked to a smaller one.

    Sets are distinct and not empty.  ``root`` is the smallest row that links lead to."""
    tokens = sets.select("row", F.explode("tokens").alias("token"))
    counts = cut_lineage(tokens.groupBy("token").agg(F.count("*").alias("count")).where("count > 1"))
    shared = tokens.join(counts, "token").groupBy("row").agg(F.collect_list(F.struct("token", "count")).alias("shared"))
    shared = cut_lineage(sets.select("row", "n").join(shared, "row").where(F.col("n") - F.size("shared") <= may_differ(F.col("n"), percent)))
    entries = cut_lineage(shared.mapInArrow(_prefixes(percent), "row long, n long, level long, token long, count long"))
    known = shared.select("row", "n", F.col("shared.token").alias("tokens"))  # no set shares any other shingle
    return connected_components(_rare_links(entries.where(F.col("count") <= FEW), known, percent)
                                .union(_frequent_links(entries.where(F.col("count") > FEW), known, percent)))


def similar_documents(docs: DataFrame, carry: Sequence[str] | None = None, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc``, the number ``n_shingles`` of its distinct shingles, and its ``component_id``.

    Two documents link when their sets have at least ``percent`` percent of their
    union in common.  ``component_id`` is the smallest ``doc_id`` that links lead to,
    the own one included; it is NULL only if none of those rows has an id.  NULL and
    empty texts have no shingles and link with nothing.  Repeated rows are equal texts
    and link.  Shingles are compared by 64-bit hashes."""
    made = map_texts(docs, "n_shingles long, digest binary, sample array<long>, text_hash long", _sampled(words), carry)
    made = cut_lineage(made.withColumn("row", F.monotonically_increasing_id()))
    parts = made.where("n_shingles > 0").select("row", F.col("n_shingles").alias("n"), "text_hash", "sample", F.size("sample").alias("counted"))
    counts = cut_lineage(parts.select(F.explode("sample").alias("token")).groupBy("token").count().where("count > 1").select("token"))
    shared = parts.select("row", F.explode("sample").alias("token")).join(counts, "token").groupBy("row").agg(F.count("*").alias("shared"))
    own = F.col("counted") - F.coalesce("shared", F.lit(0))
    wanted = cut_lineage(parts.drop("sample").join(shared, "row", "left").where(own <= may_differ(F.col("n"), percent)).select("text_hash").distinct())
    texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(broadcast_if_small(wanted), "text_hash", "left_semi")
    sets = map_texts(texts, "n long, digest binary, tokens array<long>", _whole(words), carry=["text_hash"])
    sets = cut_lineage(sets.where("n > 0").groupBy("digest").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens"))
                       .withColumn("row", F.monotonically_increasing_id()))
    roots = similar_sets(sets.select("row", "n", "tokens"), percent)
    placed = sets.select("digest", "row").join(roots, F.col("row") == F.col("vertex")).select("digest", "root")
    placed = cut_lineage(placed.union(sets.select("digest", F.col("row").alias("root")).join(roots.select("root").distinct(), "root").select("digest", "root")))
    least = made.where("n_shingles > 0").groupBy("digest").agg(F.min("doc.doc_id").alias("id"))
    grouped = cut_lineage(least.join(placed, "digest", "left"))
    joined = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    groups = grouped.join(joined, "root", "left").select("digest", F.coalesce("least", "id").alias("id"))
    return made.join(groups, "digest", "left").select(
        "doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("id")).otherwise(F.col("doc.doc_id")).alias("component_id"))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with 85 percent of their shingles of four words in common."""
    groups = similar_documents(documents(spark, data_dir), carry=["doc_id"], words=4, percent=85)
    return groups.select("doc.doc_id", "n_shingles", "component_id")

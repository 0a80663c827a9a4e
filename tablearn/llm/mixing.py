"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equal token count.  Blocks go to sources by the
highest quotients of their targets, and each source's blocks go to its shards in
the same way, so every shard has an integer quota.  A shard lays its documents
end to end in a seeded order and gives its quota from a seeded block on, going
round as often as the quota asks.

Everything is DataFrame functions.  A large source is spread over all its
shards, and only tables of sources and shards are ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablearn.llm.frames import documents, packed
from tablearn.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)   # of the sources in order, repeating
SHARE = 1.5           # tokens of the mix for each token there is
REPEATS = 2.0         # most often that a source is used
BLOCK_TOKENS = 16
SHARDS = 1024         # of each source at most
SHARD_BLOCKS = 64     # in a shard at least, if its source has as many


def apportion(units: DataFrame, group: Sequence[str], votes: str, seats: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group, given to its units by the highest ``votes / (2k - 1)``.

    A unit surely wins the seats it gets when half a seat for each unit is held
    back, and surely none beyond those it gets when as much is added.  Only the
    quotients between, about two for each unit, are ranked.  Ties go by ``unit``."""
    whole = Window.partitionBy(*group)
    slack, total = F.count("*").over(whole) / 2, F.sum(votes).over(whole)
    share = lambda n: F.when(total > 0, F.floor(F.col(votes) * F.greatest(n, F.lit(0.0)) / total + 0.5)).otherwise(0)
    bounds = units.withColumns({"sure": share(F.col(seats) - slack), "most": share(F.col(seats) + slack)})
    open_seats = (bounds.withColumn("open", F.col(seats) - F.sum("sure").over(whole))
                  .select("*", F.explode_outer(F.when(F.col("most") > F.col("sure"),
                                                      F.sequence(F.col("sure") + 1, F.col("most")))).alias("seat")))
    order = Window.partitionBy(*group).orderBy(F.desc_nulls_last(F.col(votes) / (2 * F.col("seat") - 1)), "unit", "seat")
    won = F.sum(F.when(F.col("seat").isNotNull() & (F.col("rank") <= F.col("open")), 1).otherwise(0))
    return (open_seats.withColumn("rank", F.row_number().over(order)).groupBy(*group, "unit")
            .agg((F.first("sure") + won).alias("quota")).join(units, [*group, "unit"]))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   repeats: float = REPEATS) -> DataFrame:
    """Add ``target`` to one row for each source (``source_key, source_size``).

    Sources in order take the repeating ``weights``.  No target exceeds ``repeats``
    times its source, and what that leaves over is shared by weight again."""
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy("source_key"))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
    cap = F.col("source_size") * repeats
    by_ratio = everything.orderBy(cap / F.col("weight"), "source_key")
    # The level if all sources before this one are full; the highest that fits holds for all.
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
    fits = F.when(F.col("level") <= F.col("source_size") * repeats / F.col("weight") * (1 + 1e-12), F.col("level"))
    return (weighed.withColumn("level", level).withColumn("level", F.max(fits).over(everything))
            .select("source_key", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, carry: Sequence[str] | None = None, seed: int = 7) -> DataFrame:
    """``doc`` with its ``size`` in words, its source's ``source_size`` and ``target``, and what the mix takes.

    ``passes`` whole copies are taken, then ``tail`` words from ``skip`` on and
    ``head`` words from the start; ``taken`` is their sum.  NULL and empty texts
    have size zero and are never taken; a NULL source is a source of its own, the
    last.  Repeated rows count each.  Reruns give the same mix."""
    key = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    rows = cut_lineage(docs.select(
        packed(docs, carry), F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.struct(docs["source"].isNull().alias("none"), F.coalesce(docs["source"], F.lit("")).alias("name")).alias("source_key"),
        key.alias("place")))
    sources = source_targets(rows.groupBy("source_key").agg(F.sum("size").alias("source_size")))
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_TOKENS)
    quotas = apportion(sources.select(F.lit(0).alias("all"), F.col("source_key").alias("unit"), "source_size", "target",
                                      blocks.alias("blocks")), ["all"], "target", "blocks")
    n_shards = F.greatest(F.lit(1), F.least(F.lit(SHARDS), F.floor(F.col("source_size") / (SHARD_BLOCKS * BLOCK_TOKENS))))
    quotas = cut_lineage(quotas.select(F.col("unit").alias("source_key"), "source_size", "target",
                                       F.col("quota").alias("blocks"), n_shards.alias("n_shards")))
    rows = (rows.join(quotas, "source_key")
            .withColumn("unit", F.pmod("place", "n_shards")).withColumn("place", F.xxhash64("place")))
    shards = rows.groupBy("source_key", "unit").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    shards = cut_lineage(apportion(shards, ["source_key"], "shard_size", "blocks"))
    wanted = F.least(F.col("quota") * BLOCK_TOKENS, F.col("shard_size") * int(REPEATS)).cast("long")
    start = F.pmod(F.xxhash64(F.lit(seed), "source_key", "unit"), F.ceil(F.col("shard_size") / BLOCK_TOKENS)) * BLOCK_TOKENS
    shards = shards.where("shard_size > 0").select(
        "source_key", "unit", "shard_size", F.floor(wanted / F.col("shard_size")).alias("passes"),
        (wanted % F.col("shard_size")).alias("rest"), start.alias("start"))

    along = Window.partitionBy("source_key", "unit").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.col("start") + F.col("rest")
    before = F.col("end") - F.col("size")
    tail = F.greatest(F.lit(0), F.least("end", stop) - F.greatest(before, "start"))
    head = F.greatest(F.lit(0), F.least("end", stop - F.col("shard_size")) - before)
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    taken = (rows.withColumn("end", F.sum("size").over(along)).join(shards, ["source_key", "unit"], "left")
             .withColumns({"skip": zero(F.greatest(F.lit(0), F.col("start") - before)), "tail": zero(tail), "head": zero(head),
                           "passes": zero(F.col("passes"))}))
    return (taken.select("doc", "size", "source_size", "target", "passes", "skip", "tail", "head",
                         (F.col("passes") * F.col("size") + F.col("tail") + F.col("head")).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row for each whole copy and one for each part.

    A part holds its words joined by single spaces.  ``n_chars``, if there is
    one, follows the text."""
    text = F.col("doc.text")
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    part = lambda skip, n: F.when(n == F.col("size"), text).when(
        n > 0, F.array_join(F.slice(words, (skip + 1).cast("int"), n.cast("int")), " "))
    pieces = F.concat(F.array_repeat(text, F.col("passes").cast("int")),
                      F.array_compact(F.array(part(F.col("skip"), F.col("tail")), part(F.lit(0), F.col("head")))))
    rows = mix(docs).where("taken > 0").select("doc", F.explode(pieces).alias("piece"))
    new = {"text": F.col("piece"), "n_chars": F.length("piece").cast("long")}
    return rows.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    mixed = mix(documents(spark, data_dir), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")

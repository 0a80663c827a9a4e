"""Exact duplicates by a stateful stream with disk-backed keyed state.

Documents land in a table once, with the digest of their normalised text and a
row number that locates their content.  A stream over that table keeps, for
every digest, the smallest id, the row that holds it and a count.  The state has
no expiry, lives in RocksDB on the executors' disks and is saved to the shared
folder, so a restarted stream goes on where it stopped.

A digest alone never drops a row: the whole text of each hit is compared with
the text it would be dropped for.  Rows that differ under one digest form groups
of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablearn.llm.frames import broadcast_if_small, documents, packed
from tablearn.session import cut_lineage, fresh_path

# State on disk; without preallocated files, which cost megabytes for each of many small stores.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def digest_state(landed: str, schema, state: str, files: int) -> DataFrame:
    """``digest``, its ``first`` row and count ``n``, from the state of a stream over ``landed``.

    Running it again with the same ``state`` folder takes in only new files."""
    spark = SparkSession.active()
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(landed)
                  .groupBy("digest").agg(F.min(_order()).alias("first"), F.count("*").alias("n")))
        stream.writeStream.format("noop").outputMode("update").option("checkpointLocation", state) \
              .trigger(availableNow=True).start().awaitTermination()
        kept = spark.read.format("statestore").load(state)
        first, n = (kept.schema["value"].dataType.names[i] for i in (0, 1))
        return cut_lineage(kept.select("key.digest", kept["value"][first].alias("first"), kept["value"][n].alias("n")))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _order() -> Column:
    """What decides which of equal texts stays: the smallest id, then the first row; NULL ids last."""
    return F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").cast("long").alias("id"), "row")


def exact_duplicate_groups(docs: DataFrame, carry: Sequence[str] | None = None, digest=sha256_hex,
                           files: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """The landed rows (``doc, digest, row``) and their groups (``row, doc_id, digest, first, n``).

    ``first`` names the row that stays and its id, ``n`` is the group's size.
    ``digest`` maps a normalised text to its digest; a weak one costs time but no
    correctness.  ``files`` is how many files a micro-batch takes in."""
    spark = docs.sparkSession
    path, state = fresh_path(spark, "dedup"), fresh_path(spark, "dedup-state")
    row = docs.select(packed(docs, carry), F.monotonically_increasing_id().alias("row"))
    row.withColumn("digest", digest(normalised(F.col("doc.text")))).write.parquet(path)
    landed = spark.read.parquet(path)
    states = digest_state(path, landed.schema, state, files)

    shared = broadcast_if_small(states.where("n > 1").select("digest", "first"))
    texts = landed.join(shared, "digest").select("digest", "row", "first", _order().alias("own"),
                                                 normalised(F.col("doc.text")).alias("text"))
    copies, originals = texts.where("row != first.row"), texts.where("row = first.row")
    clashes = cut_lineage(copies.join(originals.select("digest", F.col("text").alias("original")), "digest")
                          .where("text != original").select("digest", "own", "text"))
    groups = (landed.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), "digest").join(states, "digest"))
    if not clashes.isEmpty():
        same = Window.partitionBy("digest", "text")
        apart = cut_lineage(clashes.select(F.col("own.row").alias("row"), F.min("own").over(same).alias("first2"),
                                           F.count("*").over(same).alias("n2")))
        less = clashes.groupBy("digest").agg(F.count("*").alias("less"))
        groups = (groups.join(apart, "row", "left").join(less, "digest", "left")
                  .withColumn("n", F.coalesce("n2", F.col("n") - F.coalesce("less", F.lit(0))))
                  .withColumn("first", F.coalesce("first2", "first")))
    return landed, groups.select("row", "doc_id", "digest", "first", "n")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each normalised text, the one with the smallest id."""
    landed, groups = exact_duplicate_groups(docs)
    dropped = broadcast_if_small(cut_lineage(groups.where("row != first.row").select("row")))
    return landed.join(dropped, "row", "left_anti").select("doc.*")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the id that stays for its text, the group's size and the text's digest."""
    _, groups = exact_duplicate_groups(documents(spark, data_dir), carry=["doc_id", "text"])
    return groups.select("doc_id", F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"),
                         (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))

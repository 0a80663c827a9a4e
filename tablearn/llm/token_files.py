"""Token ids in files, by canonical length-limited Huffman codes.

The ids of all documents are counted, and each gets a prefix code of at most
``LONGEST`` bits.  A file holds one block for each document, in ascending order of
ids, with the bit offset of every ``CHECKPOINT``-th token.  A block is read alone,
and its stretches between checkpoints are decoded side by side with a table of all
``2 ** LONGEST`` bit patterns.

Texts are tokenised once, into a written table of plain ids that counting and coding
read.  Words are remembered by each Python worker.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablearn.llm.frames import documents
from tablearn.llm.words import coded_words
from tablearn.session import cut_lineage, fresh_path

LONGEST = 16
CHECKPOINT = 256
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
KEPT_WORDS = 1_200_000


class WordIds(dict):
    """Ids of white-space separated words by a tokenizer that never joins across white space.

    New words are given to the library many at a time, with a control character
    between them whose single token marks where each one ends."""

    MARK = "\x01"

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.mark = self.library.encode(self.MARK, add_special_tokens=False).ids
        self.kind = "<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4"

    def learn(self, words: list[str]) -> None:
        easy = [w for w in words if self.MARK not in w]
        for start in range(0, len(easy), 5000):
            part = easy[start:start + 5000]
            text = f" {self.MARK} ".join(part + [""])
            ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)
            marks = np.flatnonzero(ids == self.mark[0]).tolist()
            packed, at, size = ids.tobytes(), 0, ids.itemsize
            for word, stop in zip(part, marks, strict=True):
                self[word] = packed[size * at:size * stop]
                at = stop + 1
        for word in set(words).difference(easy):
            self[word] = np.array(self.library.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, the end id after each, and where each text stops."""
        if len(self) > KEPT_WORDS:
            self.clear()
        index, words, stops = coded_words(texts)
        self.learn([w for w in words if w not in self])
        packed = [self[w] for w in words] + [np.array([END_ID], self.kind).tobytes()]
        ids = np.frombuffer(b"".join(packed), self.kind)
        n = np.array([len(p) for p in packed]) // ids.itemsize
        ends = np.cumsum(n[index])
        return ids[np.repeat(np.cumsum(n)[index] - ends, n[index]) + np.arange(ends[-1])], ends[stops - 1]


_words: dict[str, WordIds] = {}  # of this Python worker, by the digest of the tokenizer


def word_ids(shared: tuple[str, str]) -> WordIds:
    if shared[0] not in _words:
        _words.clear()
        _words[shared[0]] = WordIds(shared[1])
    return _words[shared[0]]


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of the best prefix code with at most ``longest`` for each id, zero for those that never occur.

    Package-merge: of each length's list, ids sorted by count and pairs of the next
    longer list, the cheapest items are taken."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit in codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    lists, packages = [], np.zeros(0)
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        lists.append(rank < len(leaves))
        both = both[rank]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(lists):
        n_leaves = int(is_leaf[:take].sum())
        lengths[order[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


class Codebook:
    """Canonical codes and the decoding table for given code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        width = 1 << LONGEST - self.lengths[order]
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(width) - width) >> LONGEST - self.lengths[order]
        fill = (1 << LONGEST) - width.sum()
        self.symbol = np.append(np.repeat(order, width), np.zeros(fill, np.int64)).astype(np.uint32)
        self.bits = np.append(np.repeat(self.lengths[order], width), np.ones(fill, np.int64))

    def encode(self, ids: np.ndarray, n: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """A block for each document, which has ``n`` of the ids, and the bit offsets of its checkpoints."""
        stops = np.cumsum(n)
        bits = self.lengths[ids]
        ends = np.append(0, np.cumsum(bits))
        words = -(-(ends[stops] - ends[stops - n]) // 32)
        base = np.append(0, np.cumsum(words))
        at = ends[:-1] + np.repeat(32 * base[:-1] - ends[stops - n], n)
        code = self.codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(base[-1] + 1, np.uint64)
        out[word[first]] += np.add.reduceat(code >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(code & np.uint64(0xFFFFFFFF), first)
        data = out.astype(">u4").tobytes()
        blocks = [data[4 * a:4 * b] for a, b in zip(base[:-1].tolist(), base[1:].tolist())]
        return blocks, [at[b - k:b:CHECKPOINT] - 32 * a for a, b, k in zip(base[:-1].tolist(), stops.tolist(), n.tolist())]

    def decode(self, blocks: list[bytes], marks: list[np.ndarray], n: np.ndarray) -> list[bytes]:
        """The packed ids of each block."""
        data = np.frombuffer(b"".join(blocks) + bytes(2 * CHECKPOINT + 8), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        base = np.append(0, np.cumsum([8 * len(b) for b in blocks]))[:-1]
        parts = np.array([len(m) for m in marks])
        at = np.concatenate(marks).astype(np.int64) + np.repeat(base, parts)
        ids = np.empty((len(at), CHECKPOINT), "<u4")
        for step in range(min(CHECKPOINT, int(n.max()))):
            pattern = window[at >> 3] >> (32 - LONGEST - (at & 7)).astype(np.uint32) & np.uint32((1 << LONGEST) - 1)
            ids[:, step] = self.symbol[pattern]
            at += self.bits[pattern]
        starts = np.append(0, np.cumsum(parts)).tolist()
        flat = ids.reshape(-1)
        return [flat[CHECKPOINT * a:CHECKPOINT * a + k].tobytes() for a, k in zip(starts, n.tolist())]


def write_token_files(docs: DataFrame, path: str, definition: str) -> None:
    """Write the ids of every whole text under ``path``, and the code lengths beside them.

    ``definition`` is the tokenizer's JSON.  NULL and empty texts hold the end id
    alone; documents without an id come first, and repeated rows are written each."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((hashlib.sha256(definition.encode()).hexdigest(), definition))

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids, stops = words.encode(part.column(1))
                at = pa.py_buffer((np.append(0, stops) * ids.itemsize).astype(np.int64))
                packed = pa.Array.from_buffers(pa.large_binary(), len(stops), [None, at, pa.py_buffer(ids)])
                yield pa.record_batch([part.column(0), np.diff(stops, prepend=0), packed.cast(pa.binary())], ["doc_id", "n_tokens", "ids"])

    plain = cut_lineage(docs.select("doc_id", "text").mapInArrow(tokenise, "doc_id long, n_tokens long, ids binary")
                        .withColumn("row", F.monotonically_increasing_id()))

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Rows with their ids, all in one array, and how many each has."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                n = np.asarray(part.column("n_tokens"))
                packed = b"".join(part.column("ids").to_pylist())
                yield part, np.frombuffer(packed, f"<u{len(packed) // n.sum()}"), n

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for _, ids, _ in parts(batches):
            n = np.bincount(ids, minlength=len(total))
            n[:len(total)] += total
            total = n
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], ["id", "n"])

    totals = plain.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = (np.asarray(totals.column(i)) for i in (0, 1))  # a row for each id of the vocabulary
    counts = np.zeros(ids.max(initial=END_ID) + 1, np.int64)
    counts[ids] = n
    lengths = code_lengths(counts)
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(lengths) if x], "id int, bits int").coalesce(1).write.parquet(f"{path}/codes")
    book = spark.sparkContext.broadcast(Codebook(lengths))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, n in parts(batches):
            blocks, marks = book.value.encode(ids, n)
            marks = pa.array([m.astype(np.int32) for m in marks], pa.list_(pa.int32()))
            yield pa.record_batch([*(part.column(c) for c in ("doc_id", "row", "n_tokens")), pa.array(blocks, pa.binary()), marks],
                                  ["doc_id", "row", "n_tokens", "block", "checkpoints"])

    (plain.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
     .mapInArrow(encode, "doc_id long, row long, n_tokens long, block binary, checkpoints array<int>")
     .withColumn("file", F.spark_partition_id()).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, file, row, n_tokens`` and the packed ``ids`` of every document under ``path``."""
    codes = spark.read.parquet(f"{path}/codes").collect()  # a row for each id of the vocabulary
    lengths = np.zeros(max((r["id"] for r in codes), default=0) + 1, np.uint8)
    for r in codes:
        lengths[r["id"]] = r["bits"]
    book = spark.sparkContext.broadcast(Codebook(lengths))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                marks = [m.values.to_numpy() for m in part.column(5)]
                ids = book.value.decode(part.column(4).to_pylist(), marks, np.asarray(part.column(3)))
                yield pa.record_batch([*part.columns[:4], pa.array(ids, pa.binary())], ["doc_id", "file", "row", "n_tokens", "ids"])

    return (spark.read.parquet(f"{path}/blocks").select("doc_id", "file", "row", "n_tokens", "block", "checkpoints")
            .mapInArrow(decode, "doc_id long, file int, row long, n_tokens long, ids binary"))


def token_positions(tokens: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """``doc_id, start, n_tokens`` and the checksum ``ids_crc32``; ``start`` counts the ids of all documents before.

    ``sizes`` has the same ``file, n_tokens`` at less cost than decoding all ids again."""
    files = (sizes or tokens).groupBy("file").agg(F.sum("n_tokens").alias("ids"))  # a row for each file
    before = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))
    earlier = Window.partitionBy("file").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (tokens.withColumn("inside", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("ids_before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and locate and check each document's ids from them."""
    path = fresh_path(spark, "tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as definition:
        write_token_files(documents(spark, data_dir), path, definition.read())
    tokens = read_token_files(spark, path)
    sizes = spark.read.parquet(f"{path}/blocks").select("file", "n_tokens")
    return token_positions(tokens.select("doc_id", "file", "row", "n_tokens", F.crc32("ids").alias("ids_crc32")), sizes)

"""Byte-level BPE encoding and decoding of whole documents.

A text is cut by the split pattern of the rank file, and each piece is merged on
its own.  Merges run through a rank queue: every merge rank has a bucket of
linked-list positions, a two-level bitmap marks the buckets in use, and the
lowest set bit names the next rank.  Entries that an earlier merge made stale are
skipped when they surface.  A piece of ``n`` bytes costs about ``n log n``, so
one very long piece is no special case.

Documents are independent: the job is one pass without a shuffle, and a lost
executor costs only its own partitions.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.frames import documents, map_texts

# The split pattern that belongs to the rank files, and what it is on ASCII texts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
KEPT_PIECE = 64         # longest piece whose ids are remembered
KEPT_PIECES = 600_000
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks(tokenizers: str | None = None) -> dict[bytes, int]:
    """The ranks in the folder ``tokenizers``, by default the one that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))


def pair_ranks(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """The rank that joins two tokens, for every pair that makes a token."""
    return {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items() for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks}


def merge_piece(ids: list[int], pairs: dict[tuple[int, int], int], places: list[tuple[int, int, int]]) -> list[int]:
    """The tokens of a piece, from those of its single bytes.

    ``places`` holds the word, the bit in it and the word's bit in the top level for each rank."""
    n, join = len(ids), pairs.get
    after, before = list(range(1, n + 1)), list(range(-1, n))
    waiting = list(map(join, zip(ids, ids[1:]))) + [None]  # rank of the pair that starts here, as last queued
    top, words, buckets = 0, {}, {}
    for i, rank in enumerate(waiting):
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                word, bit, top_bit = places[rank]
                words[word] = words[word] | bit if top & top_bit else bit
                top |= top_bit
    while top:
        word = (top & -top).bit_length() - 1
        bits = words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        if len(bucket) > 1:
            i = heappop(bucket)
        else:
            i = bucket[0]
            del buckets[rank]
            words[word] = bits = bits & bits - 1
            if not bits:
                top &= top - 1
        if waiting[i] != rank:
            continue
        gone = after[i]
        ids[i], ids[gone], waiting[gone] = rank, -1, None
        right, left = after[gone], before[i]
        after[i], before[right] = right, i
        waiting[i] = new = join((rank, ids[right])) if right < n else None
        while True:
            if new is not None:
                if new in buckets:
                    heappush(buckets[new], i)
                else:
                    buckets[new] = [i]
                    word, bit, top_bit = places[new]
                    words[word] = words[word] | bit if top & top_bit else bit
                    top |= top_bit
            if left < 0:
                break
            i, left = left, -1
            waiting[i] = new = join((ids[i], rank))
    return [token for token in ids if token >= 0]


class ByteBpe(dict):
    """Encoder and decoder for one rank table.  As a mapping it remembers the packed
    ids of short pieces, and starts afresh when it is full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.pairs = pair_ranks(ranks)
        self.places = [(rank >> 8, 1 << (rank & 255), 1 << (rank >> 8)) for rank in range(max(ranks.values(), default=0) + 1)]
        self.bytes = [ranks.get(bytes([b]), -1) for b in range(256)]
        self.split, self.split_ascii = regex.compile(SPLIT_PATTERN).findall, re.compile(ASCII_PATTERN, re.ASCII).findall
        self.tokens = {rank: token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> bytes:
        ids = merge_piece([self.bytes[b] for b in piece.encode()], self.pairs, self.places)
        packed = np.array(ids, "<u4").tobytes()
        if len(piece) <= KEPT_PIECE:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, (self.split_ascii if text.isascii() else self.split)(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_codecs: dict[str, ByteBpe] = {}  # of this Python worker, by the digest of the ranks


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], carry: Sequence[str] | None = None) -> DataFrame:
    """``doc``, the ``ids`` of its whole text as packed integers, and the bytes they decode to.

    NULL and empty texts give no ids; repeated rows are encoded each."""
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def run(texts: list[str]) -> list:
        if name not in _codecs:
            _codecs.clear()
            _codecs[name] = ByteBpe(table.value)
        codec = _codecs[name]
        packed = list(map(codec.encode, texts))
        return [packed, list(map(codec.decode, packed))]

    return map_texts(docs, "ids binary, decoded binary", run, carry)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    made = encode_documents(documents(spark, data_dir), default_ranks(), carry=["doc_id"])
    return made.select("doc.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are all word sequences, up to ``DEPTH`` long, that occur at least
``LEAST_COUNT`` times in the training texts, so the model grows with the corpus.  They
are counted one length at a time, and only where both shorter sequences in them occur
often enough; bit filters of those are broadcast, and let a few others pass that the
count then drops.  A state is kept if its next words diverge enough from those of its own longest
suffix.  It discounts the counts of next words it has seen often, and leaves the
rest to that suffix, down to the smoothed frequencies of single words.

A text's score is a sum over the sequences in it: each adds what it changes
against its suffix.  These terms are a written table with a row for each sequence.
The most frequent rows, which would crowd one task of a join, are broadcast and
added where the text is read.  Sequences that another filter finds among the other
rows are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.frames import documents, is_remainder, packed
from tablearn.llm.words import split_words
from tablearn.session import cut_lineage, noted_paths, remove_tables

DEPTH = 3
LEAST_COUNT = 4
LEAST_GAIN = 2.0  # nats that a state must save for each next word it keeps
DISCOUNT = 0.5
BROADCAST_SHARE = 5e-7  # of the training tokens; rarer sequences are joined
HELD_SEQUENCES = 1 << 20  # that a task counts before it hands them on
PART_TOKENS = 1 << 20     # of the training texts for each group of sequences counted at once
TURN = 21  # bits by which a sequence's key is turned for each word added
FILTER_BITS = 16  # for each key in a filter
MAX_FILTER_BLOCKS = 1 << 22  # of 64 bits; a fuller filter lets more keys pass that it does not hold
FILTER_SHIFTS = (24, 30, 36)  # where a key holds the numbers of its bits in a block


def turned(key: Column, bits: int) -> Column:
    """``key`` rotated left."""
    bits %= 64
    return F.shiftleft(key, bits).bitwiseOR(F.shiftrightunsigned(key, 64 - bits)) if bits else key


def key_filter(keys: DataFrame) -> np.ndarray:
    """Blocks of 64 bits, in which each ``key`` has set three bits of one block."""
    blocks = min(MAX_FILTER_BLOCKS, 1 << (keys.count() * FILTER_BITS // 64).bit_length())
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {shift}) & 63 as int))") for shift in FILTER_SHIFTS]
    made = (keys.select(F.col("key").bitwiseAND(blocks - 1).alias("block"), reduce(Column.bitwiseOR, bits).alias("bits"))
            .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(blocks, np.int64)
    out[made["block"].to_numpy()] = made["bits"].to_numpy()
    return out


def may_hold(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always true of those that are."""
    bits = reduce(np.bitwise_or, [np.int64(1) << (keys >> shift & 63) for shift in FILTER_SHIFTS])
    return blocks[keys & (len(blocks) - 1)] & bits == bits


def sequences(texts: pa.Array, frequent: Sequence[np.ndarray]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Tokens of each text and, for each length from one word on, sequences' texts, keys and last words.

    All words are given.  ``frequent`` holds filters of the frequent sequences of each
    length from one word on.  Longer sequences are given if they, and all shorter ones
    in them, pass the filters there are.  A key is the key of all words but the last,
    turned, with the last word's hash combined by exclusive or."""
    index, hashes, stops = split_words(texts)
    words, n = hashes[index], np.diff(np.append(0, stops))
    owner = np.repeat(np.arange(len(n)), n)
    first = np.zeros(len(words), bool)
    first[stops - n] = True

    def each() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        yield owner, words, words
        at = np.flatnonzero(may_hold(frequent[0], hashes)[index]) if frequent else np.arange(len(words))
        keys = words[at]
        for length in range(1, DEPTH + 1):
            both = np.flatnonzero((np.diff(at) == 1) & ~first[at[1:]])
            before, at = keys[both].view(np.uint64), at[both + 1]
            keys = (before << np.uint64(TURN) | before >> np.uint64(64 - TURN)).view(np.int64) ^ words[at]
            if length < len(frequent):
                passed = may_hold(frequent[length], keys)
                at, keys = at[passed], keys[passed]
            yield owner[at], keys, words[at]

    return n, each()


@dataclass
class SuffixTree:
    tokens: int    # in training texts
    distinct: int
    frequent: list[np.ndarray]  # filters of the sequences in the tree, for each length from one word on
    terms: DataFrame  # key, n, known, base, model: what each occurrence of a sequence adds to a text's sums
    levels: list[DataFrame] = field(default_factory=list)  # key, first, n, log_p; from two words on also state, suffix
    back_offs: list[DataFrame] = field(default_factory=list)  # state, back_off: log10 factor for next words not kept


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` of every word."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                _, words, _ = next(sequences(batch.column(0).slice(start, 1000), [])[1])
                yield pa.record_batch([*np.unique(words, return_counts=True)], ["word", "n"])

    return cut_lineage(texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def add_up(keys: np.ndarray, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key once, in unsigned order, with its word and the sum of its ``n``."""
    order = np.argsort(keys.view(np.uint64))
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], words[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def packed_counts(held: Sequence[tuple[np.ndarray, np.ndarray]], bits: int) -> pa.RecordBatch:
    """``part, keys, words, n``: counts of keys with equal first ``bits`` in one row, as bytes."""
    keys, words = map(np.concatenate, zip(*held))
    keys, words, n = add_up(keys, words, np.ones(len(keys), np.int64))
    part = (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    stops = np.flatnonzero(np.diff(part)) + 1
    rows = []
    for start, stop in zip([0, *stops], [*stops, len(keys)]):
        order = start + np.argsort(words[start:stop])  # equal words side by side take less room in the shuffle
        rows.append((part[start], *[column[order].tobytes() for column in (keys, words, n)]))
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))], ["part", "keys", "words", "n"])


def count_sequences(texts: DataFrame, frequent: Sequence[np.ndarray], tokens: int) -> DataFrame:
    """``key, word, n``: sequences one word longer than those ``frequent`` has filters of, with their last word.

    Those that occur often enough are given.  Most don't, so counts are shuffled many to a row."""
    shared, length = texts.sparkSession.sparkContext.broadcast(list(frequent)), len(frequent)
    bits = max(4, (tokens // PART_TOKENS).bit_length())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                _, keys, words = next(islice(sequences(batch.column(0).slice(start, 1000), shared.value)[1], length, None))
                if len(keys):
                    held.append((keys, words))
                    size += len(keys)
                if size >= HELD_SEQUENCES:
                    yield packed_counts(held, bits)
                    held, size = [], 0
        if held:
            yield packed_counts(held, bits)

    def total(packed: pa.Table) -> pa.Table:
        keys, words, n = add_up(*[np.frombuffer(b"".join(packed[c].to_pylist()), np.int64) for c in ("keys", "words", "n")])
        often = n >= LEAST_COUNT
        return pa.table([keys[often], words[often], n[often]], ["key", "word", "n"])

    packed = texts.select("text").mapInArrow(run, "part long, keys binary, words binary, n binary")
    return cut_lineage(packed.groupBy("part").applyInArrow(total, "key long, word long, n long"))


def fit_suffix_tree(texts: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """The tree for all of ``texts`` and the table ``word, n`` of every word's count."""
    counts = count_words(texts)
    frequent = [key_filter(counts.where(F.col("n") >= LEAST_COUNT).select(F.col("word").alias("key")))]
    size = counts.agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = size[0] or 0, size[1]
    log_word = lambda n: F.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
    above = counts.select(F.col("word").alias("key"), F.col("word").alias("first"), "n", log_word(F.col("n")).alias("log_p"))
    gained = F.col("log_p") - log_word(F.lit(0))
    terms = above.select("key", "n", F.lit(1).alias("known"), gained.alias("base"), gained.alias("model"))
    levels, back_offs = [above], []
    term = lambda n, model: (n.alias("n"), F.lit(0).alias("known"), F.lit(0.0).alias("base"), model.alias("model"))
    for length in range(2, DEPTH + 2):
        with noted_paths() as passing:
            found = count_sequences(texts, frequent, tokens)
            frequent.append(key_filter(found))
            grams = found.select("key", "n", turned(F.col("key").bitwiseXOR(F.col("word")), -TURN).alias("state"))
            grams = grams.join(above.select(F.col("key").alias("state"), "first", F.col("n").alias("state_n")), "state")
            grams = grams.withColumn("suffix", F.col("key").bitwiseXOR(turned(F.col("first"), TURN * (length - 1))))
            grams = cut_lineage(grams.join(above.select(F.col("key").alias("suffix"), F.col("log_p").alias("log_shorter")), "suffix")
                                .withColumn("own", (F.col("n") - DISCOUNT) / F.col("state_n")))
        shorter = F.pow(F.lit(10.0), "log_shorter")
        rest = lambda p: F.greatest(1 - F.sum(p), F.lit(1e-12))
        states = grams.groupBy("state").agg(
            F.first("state_n").alias("state_n"), F.count("*").alias("kinds"), rest(F.col("own")).alias("rest"), rest(shorter).alias("rest_shorter"),
            F.sum(F.col("own") * F.log(F.col("own") / shorter)).alias("saved"))
        gain = F.col("state_n") * (F.col("saved") + F.col("rest") * F.log(F.col("rest") / F.col("rest_shorter")))
        kept = cut_lineage(states.where(gain > LEAST_GAIN * F.col("kinds"))
                           .select("state", "state_n", F.log10(F.col("rest") / F.col("rest_shorter")).alias("back_off")))
        above = cut_lineage(grams.join(kept.drop("state_n"), "state", "left").select(
            "key", "first", "n", "state", "suffix", "log_shorter", "back_off",
            F.when(F.col("back_off").isNull(), F.col("log_shorter")).otherwise(F.log10("own")).alias("log_p")))
        remove_tables(texts.sparkSession, passing)
        changed = above.where("back_off is not null")
        terms = terms.union(changed.select("key", *term(F.col("n"), F.col("log_p") - F.col("log_shorter") - F.col("back_off"))))
        terms = terms.union(kept.select("state", *term(F.col("state_n"), F.col("back_off"))))
        levels.append(above)
        back_offs.append(kept)
    terms = cut_lineage(terms.groupBy("key").agg(F.max("n").alias("n"), *[F.sum(c).alias(c) for c in ("known", "base", "model")]))
    return SuffixTree(tokens, distinct, frequent, terms, levels, back_offs), counts


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions in sorted ``keys``, or -1.  Each distinct wanted key is looked up once."""
    if not len(keys):
        return np.full(len(wanted), -1)
    place, wanted = pd.factorize(wanted)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)[place]


def score_texts(docs: DataFrame, tree: SuffixTree, carry: Sequence[str] | None = None) -> DataFrame:
    """``doc, n_tokens, n_known, base_score, score`` of each whole text, in log10.

    NULL and empty texts hold the end token alone.  A word never seen in training
    gets the share that smoothing leaves for one unknown word."""
    least = max(LEAST_COUNT, BROADCAST_SHARE * tree.tokens)
    usual = tree.terms.where(F.col("n") >= least).drop("n").sort("key").toArrow()  # at most 1 / BROADCAST_SHARE rows a length
    unusual = tree.terms.where(F.col("n") < least)
    shared = docs.sparkSession.sparkContext.broadcast((tree.frequent, key_filter(unusual), [usual.column(i).to_numpy() for i in range(4)]))
    frame = docs.select(packed(docs, carry), docs["text"].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, joined, (usual, *values) = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                n, found = sequences(part.column(1), frequent)
                sums, others = [np.zeros(len(n)) for _ in values], []
                for length, (owner, keys, _) in enumerate(found, 1):
                    at = find(usual, keys)
                    there = at >= 0
                    for total, value in list(zip(sums, values))[0 if length == 1 else -1:]:  # only words are known and have a base
                        total += np.bincount(owner[there], value[at[there]], minlength=len(n))
                    owner, keys = owner[~there], keys[~there]
                    there = may_hold(joined, keys)
                    others.append((owner[there], keys[there]))
                owner, keys = map(np.concatenate, zip(*others))
                stops = np.append(0, np.cumsum(np.bincount(owner, minlength=len(n)))).astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(stops), pa.array(keys[np.argsort(owner, kind="stable")]))
                yield pa.record_batch([part.column(0), n, sums[0].astype(np.int64), *sums[1:], rest],
                                      ["doc", "n_tokens", "known", "base", "model", "rest"])

    kind = frame.schema["doc"].dataType.simpleString()
    scored = cut_lineage(frame.mapInArrow(run, f"doc {kind}, n_tokens long, known long, base double, model double, rest array<long>")
                         .withColumn("row", F.monotonically_increasing_id()))
    rest = (scored.select("row", F.explode("rest").alias("key")).join(unusual, "key")
            .groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "model")]))
    total = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0))
    unknown = F.col("n_tokens") * F.log10(F.lit(0.5 / (tree.tokens + 0.5 * (tree.distinct + 1))))
    return scored.join(rest, "row", "left").select("doc", "n_tokens", total("known").alias("n_known"),
                                                   (total("base") + unknown).alias("base_score"), (total("model") + unknown).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, with a fifth of them held out of the model."""
    docs = documents(spark, data_dir)
    tree, _ = fit_suffix_tree(docs.where(~is_remainder(docs["doc_id"], 5, 1)))
    scored = score_texts(docs, tree, carry=["doc_id"])
    return scored.select("doc.doc_id", is_remainder(F.col("doc.doc_id"), 5, 1).alias("held_out"), "n_tokens", "n_known",
                         F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")

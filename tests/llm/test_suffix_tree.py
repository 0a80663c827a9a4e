"""Suffix-tree scores: exact counts and base scores, a proper distribution, and a gain on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablearn.llm import suffix_tree, words


def plain(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + [None]


ODD = [None, "", " \n\t ", "A  a\x0bÉ é\r\nb ", "x" * 50_000, "a b " * 20_000, " lead", "trail ", "no break a\x1cb"]


def texts(seed, n):
    rng = random.Random(seed)
    after = {a: "abcdefghab"[i:i + 2] for i, a in enumerate("bdfhaceg")}
    out = []
    for _ in range(n):
        seq = [rng.choice("abcdefgh")]
        while len(seq) < rng.randint(2, 60):
            seq.append(rng.choice(after.get(seq[-1], "abcdefgh")) if rng.random() < 0.9 else f"w{rng.randint(0, 3000)}")
        out.append(" ".join(seq))
    return out


def test_words_and_stops():
    index, hashes, stops = words.split_words(pa.array(ODD))
    expected = [plain(t) for t in ODD]
    assert np.diff(np.append(0, stops)).tolist() == list(map(len, expected))
    names = {}
    for word, h in zip([w for t in expected for w in t], hashes[index].tolist()):
        assert names.setdefault(h, word) == word
    part = words.split_words(pa.array(["É é" * 9] * 5 + ODD).slice(5))
    assert (part[1][part[0]] == hashes[index]).all()
    assert len(words.split_words(pa.array([], pa.string()))[0]) == 0


def test_scores(spark):
    train, held = texts(1, 1500) + ODD[:6], texts(2, 300) + ODD
    schema = "doc_id long, text string, score double"
    tree, counts = suffix_tree.fit_suffix_tree(spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(train)], schema))
    known = Counter(w for t in train for w in plain(t))
    assert (tree.tokens, tree.distinct) == (sum(known.values()), len(known))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(held)], schema)
    got = {r["doc"]["doc_id"]: r for r in suffix_tree.score_texts(docs, tree).collect()}
    total = tree.tokens + 0.5 * (tree.distinct + 1)
    for i, text in enumerate(held):
        tokens = plain(text)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(w in known for w in tokens))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((known[w] + 0.5) / total) for w in tokens))
    usual = range(300)
    assert sum(got[i]["score"] for i in usual) > 0.75 * sum(got[i]["base_score"] for i in usual)


def test_next_words_sum_to_one(spark):
    train = texts(3, 800)
    tree, _ = suffix_tree.fit_suffix_tree(spark.createDataFrame([(t,) for t in train], "text string"))
    assert tree.back_offs[0].count()
    for above, level, back_offs in zip(tree.levels, tree.levels[1:], tree.back_offs):  # what a state keeps and what it leaves to its suffix
        shorter = {r["key"]: 10 ** r["log_p"] for r in above.collect()}
        back_off = {r["state"]: 10 ** r["back_off"] for r in back_offs.collect()}
        kept, left = Counter(dict.fromkeys(shorter, 0.0)), Counter(dict.fromkeys(shorter, 1.0))
        for r in level.collect():
            kept[r["state"]] += 10 ** r["log_p"]
            left[r["state"]] -= shorter[r["suffix"]]
        assert kept.keys() == shorter.keys()
        for state in shorter:
            assert kept[state] + back_off.get(state, 1.0) * left[state] == pytest.approx(1)


def test_sequences_count_alike_at_every_size(spark, monkeypatch):
    """What occurs often enough stays in the tree however large the corpus, and scores alike whether broadcast or joined."""
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts(4, 800))], "doc_id long, text string")
    score = lambda tree: {r["doc"]["doc_id"]: (r["n_known"], r["base_score"], r["score"]) for r in suffix_tree.score_texts(frame, tree).collect()}
    few = score(suffix_tree.fit_suffix_tree(frame)[0])
    monkeypatch.setattr(suffix_tree, "BROADCAST_SHARE", 0.01)  # as in a corpus of which 1% is a lot
    tree, _ = suffix_tree.fit_suffix_tree(frame)
    seen = Counter(tuple(w[i:i + k]) for t in texts(4, 800) for w in [plain(t)] for k in (2, 3, 4) for i in range(len(w) - k + 1))
    assert [level.count() for level in tree.levels[1:]] == [sum(n >= suffix_tree.LEAST_COUNT for s, n in seen.items() if len(s) == k) for k in (2, 3, 4)]
    many = score(tree)
    assert all(many[i] == pytest.approx(few[i]) for i in few)


def test_only_sequences_of_frequent_ones_are_counted(spark):
    """Words and pairs that occur once make no longer sequences, neither where the tree is fitted nor where it scores."""
    odd = pa.array([" ".join(f"w{i}x{j}" for j in range(50)) for i in range(40)] + ["a b c d"] * 4)
    frame = spark.createDataFrame([(t,) for t in odd.to_pylist()], "text string")
    tree, _ = suffix_tree.fit_suffix_tree(frame)
    assert [level.count() for level in tree.levels] == [2005, 4, 3, 2]
    given = [len(keys) for _, keys, _ in suffix_tree.sequences(odd, tree.frequent)[1]]
    assert given[0] == 40 * 51 + 4 * 5 and all(4 * k <= n < 4 * k + 40 for k, n in zip((4, 3, 2), given[1:]))


def test_no_training_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tree, counts = suffix_tree.fit_suffix_tree(none)
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = suffix_tree.score_texts(docs, tree).first()
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)
    assert suffix_tree.score_texts(none, tree).count() == 0


def test_rare_sequences_are_shuffled_many_to_a_row(spark):
    rng = np.random.default_rng(0)
    keys, words = rng.integers(-2**63, 2**63 - 1, (2, 5000))
    packed = suffix_tree.packed_counts([(keys, words), (keys[:10], words[:10])], 4)
    assert packed.num_rows == 16
    parts = [[np.frombuffer(b, np.int64).tolist() for b in packed[c].to_pylist()] for c in ("keys", "words", "n")]
    found = {k: (w, n) for columns in zip(*parts) for k, w, n in zip(*columns)}
    assert found == {k: (w, 1 + (i < 10)) for i, (k, w) in enumerate(zip(keys.tolist(), words.tolist()))}

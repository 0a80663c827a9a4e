"""Near-duplicate groups against all-pairs comparison of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from tablearn.llm import simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    label = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if bin(x ^ prints[j]).count("1") <= distance and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if k == old else k for k in label]
    return label


def some_prints(seed, n):
    rng = random.Random(seed)
    prints = [rng.getrandbits(64) for _ in range(n // 4)] + [0, 2 ** 64 - 1]
    while len(prints) < n:
        x = rng.choice(prints)
        for _ in range(rng.randint(1, 6)):
            x ^= 1 << rng.randrange(64)
        prints.append(x)
    return sorted(set(prints))


def test_fingerprint_of_odd_texts():
    for text in ["", " \n", "one", "One two\tthree", "a b c d", "A b\x0bc  d e f", "é É x y z ß", "a b c d " * 50]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_one_node_matches_all_pairs():
    prints = some_prints(3, 400)
    groups = simhash.node_groups(np.array(prints, np.uint64), np.array([0]), 4)
    assert groups.tolist() == plain_groups(prints, 4)


@pytest.mark.parametrize("node_rows", [50_000, 5])
def test_links_connect_exactly_the_near_ones(spark, node_rows):
    prints = some_prints(5, 300)
    table = spark.createDataFrame([(simhash._signed(x),) for x in prints], "fingerprint long")
    at = {simhash._signed(x): i for i, x in enumerate(prints)}
    label = list(range(len(prints)))
    for a, b in simhash.near_links(table, 4, node_rows).collect():
        old, new = sorted((label[at[a]], label[at[b]]), reverse=True)
        label = [new if k == old else k for k in label]
    assert label == plain_groups(prints, 4)


def test_groups_of_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "a"), (3, base.upper(), "b"), (3, base, "c"), (None, None, "d"), (9, "", "e"), (None, None, "d"),
            (7, "quite another text of several words", "f"), (1, base.replace("w200 ", "x "), "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicate_groups(docs).collect()
    ids = [plain_fingerprint(r[1]) for r in rows]
    label = plain_groups(ids, 4)
    least = {k: min((r[0] for r, x in zip(rows, label) if x == k and r[0] is not None), default=None) for k in label}
    assert sorted((r["doc"]["fingerprint"], r["component_id"]) for r in got) == sorted((r[2], least[k]) for r, k in zip(rows, label))
    assert sum(r["kept"] for r in got) == len(set(label))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0

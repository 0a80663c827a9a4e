"""Groups of similar documents against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from tablearn.llm import shingle_join as sj


def plain_set(text, words):
    w = (text or "").encode().lower().decode().replace("\xa0", "_").split()
    return {" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def plain_groups(rows, words, percent):
    """``rows``: id and text.  Number of shingles and smallest linked id of each."""
    sets = [plain_set(text, words) for _, text in rows]
    label = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    least = {x: min((i for (i, _), y in zip(rows, label) if x == y and i is not None), default=None) for x in label}
    return sorted(((i, len(s), least[x]) for (i, _), s, x in zip(rows, sets, label)), key=str)


def made_up_texts(seed):
    """Chains of ever more edited copies, texts that share passages, short texts, and lone ones."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(900)}"
    passages = [[word() for _ in range(60)] for _ in range(3)]
    texts = []
    for _ in range(12):
        w = [word() for _ in range(rng.choice([3, 8, 40, 150]))]
        for _ in range(rng.randrange(1, 16)):
            texts.append(" ".join(w))
            w = list(w)
            for _ in range(rng.randrange(0, 3)):
                w[rng.randrange(len(w))] = word()
    for _ in range(60):
        w = [x for p in rng.sample(passages, 2) for x in p[:rng.choice([40, 60])]] + [word() for _ in range(rng.randrange(12))]
        texts.append(" ".join(w))
    return texts + [" ".join(word() for _ in range(80)) for _ in range(40)] + ["one", "One", "one two", "A b\x0bc  d\te"]


@pytest.mark.parametrize("seed, words, percent, few, block", [(1, 4, 85, 32, 1024), (2, 4, 85, 4, 9), (3, 5, 80, 1, 1024), (4, 1, 60, 10, 5)])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, seed, words, percent, few, block):
    for name, value in (("FEW", few), ("BLOCK_SETS", block), ("COLUMNS", 50)):
        monkeypatch.setattr(sj, name, value)
    texts = made_up_texts(seed)
    ids = random.Random(seed).sample(range(1000), len(texts))
    rows = list(zip(ids, texts)) + [(None, texts[0]), (5000, None), (5001, ""), (5002, " \n"), (5003, texts[3]), (5003, texts[3])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, digest int")
    got = [(r["doc"]["doc_id"], r["n_shingles"], r["component_id"]) for r in sj.similar_documents(docs, None, words, percent).collect()]
    assert sorted(got, key=str) == plain_groups(rows, words, percent)


def test_long_text_and_no_rows(spark):
    rng = random.Random(9)
    long = [f"w{rng.randrange(10 ** 6)}" for _ in range(200_000)]
    rows = [(2, " ".join(long)), (1, " ".join(long[:190_000])), (3, " ".join(long[:100_000]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc"]["doc_id"]: r["component_id"] for r in sj.similar_documents(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert sj.similar_documents(docs.limit(0)).count() == 0

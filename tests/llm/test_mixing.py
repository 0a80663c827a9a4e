"""The mix against targets and seats worked out step by step."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablearn.llm import mixing


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= full
    return target


@pytest.mark.parametrize("seats", [0, 1, 7, 40, 1000])
def test_seats_go_by_highest_quotients(spark, seats):
    rng = random.Random(seats)
    votes = [rng.choice([1, 3, 3, 10, 400]) for _ in range(23)]
    units = spark.createDataFrame([(0, i, float(v), seats) for i, v in enumerate(votes)], "g int, unit int, votes double, seats int")
    quotients = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(seats)))[:seats]
    expected = Counter(i for _, i in quotients)
    got = {r["unit"]: r["quota"] for r in mixing.apportion(units, ["g"], "votes", "seats").collect()}
    assert got == {i: expected[i] for i in range(len(votes))}


def rows():
    rng = random.Random(1)
    out = [(i, " ".join(["w"] * rng.randint(1, 300)), rng.choice(["a", "a", "a", "b", "é", "z", None]), i) for i in range(400)]
    return out + [(None, None, "a", 1), (5, "", "b", 2), (5, "x y\tz", "only", 3), (5, "x y\tz", "only", 3)]


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, size long").repartition(5)
    got = mixing.mix(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len(re.findall(mixing.WORD, r["doc"]["text"] or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["doc"]["source"]] += r["size"]
        taken[r["doc"]["source"]] += r["taken"]
    target = plain_targets(sizes)
    assert len(got) == len(rows())
    for r in got:
        assert r["source_size"] == sizes[r["doc"]["source"]]
        assert r["target"] == pytest.approx(target[r["doc"]["source"]])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= mixing.BLOCK_TOKENS + 0.01 * target[s]
    again = mixing.mix(docs.repartition(2)).collect()
    assert Counter((r["doc"], r["taken"]) for r in got) == Counter((r["doc"], r["taken"]) for r in again)


def test_mixed_documents_hold_the_words_taken(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, n_chars long")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD))), F.min(F.expr("n_chars = length(text)"))).first()
    assert tuple(words) == (mixing.mix(docs).agg(F.sum("taken")).first()[0], True)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0

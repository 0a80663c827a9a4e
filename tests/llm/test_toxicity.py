"""Toxicity on made-up sentences: held-out accuracy, disguises and exception phrases."""

import random

from pyspark.sql import functions as F

from tablearn.llm import toxicity
from tablearn.llm.frames import is_remainder


def tables(spark):
    rng = random.Random(4)
    common = ["".join(rng.choices(["ba", "no", "tri", "ke", "su", "mel", "or"], k=3)) for _ in range(300)]
    docs, labels = [], []
    for i in range(900):
        words = rng.choices(common, k=rng.randint(10, 300))
        toxic = int(i % 5 == 0)
        for _ in range(len(words) // 60 + 2 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "loser!", "Gruk" + rng.choice(common)]))
        if i % 21 == 4 and not toxic:
            words += ["idiot", "proof", "lock"]
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    docs += [(None, "idiot", 0.5), (2000, None, 0.5), (2001, "", 0.5), (2002, "fine words " * 100_000, 0.5), (2003, "1d1оt you l0ser", 0.5)]
    labels += [(None, 1), (2000, None), (3, 0), (3, None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_labels(spark):
    docs, labels = tables(spark)
    lexicon = toxicity.learn_lexicon(docs, labels, ~is_remainder(labels["doc_id"], 3, 1))
    assert toxicity.fold("idiot proof") in lexicon.exceptions
    held = {r["doc_id"]: r["toxic"] for r in labels.where(is_remainder(labels["doc_id"], 3, 1) & F.col("toxic").isNotNull()).collect()}
    got = toxicity.score_toxicity(docs, lexicon).collect()
    assert len(got) == docs.count()
    score = {r["doc"]["doc_id"]: r["score"] for r in got}
    assert sum((score[i] >= toxicity.TOXIC_SCORE) == bool(t) for i, t in held.items()) >= 0.99 * len(held)
    assert all(score[i] < 0.3 for i in (2000, 2001, 2002)) and score[2003] > 0.7


def test_no_labels(spark):
    docs, labels = tables(spark)
    lexicon = toxicity.learn_lexicon(docs, labels.limit(0), F.lit(True))
    assert toxicity.score_toxicity(docs, lexicon).where("score >= 0.5").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), lexicon).count() == 0

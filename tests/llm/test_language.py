"""Language identification: held-out accuracy, calibration and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tablearn.llm import language

SOUNDS = {"aa": "the of and tion ing er th wh", "bb": "der die und ung keit sch ü pf", "cc": "le la que eau é ment oi ç"}


def rows():
    rng = random.Random(2)
    text = lambda k: " ".join("".join(rng.choices(SOUNDS[k].split(), k=rng.randint(1, 3))) for _ in range(rng.randint(4, 60)))
    out = [(i, text(k), k, "x") for i, k in enumerate(rng.choices(list(SOUNDS), [8, 3, 1], k=600))]
    return out + [(None, "der die ungkeit", None, "x"), (900, None, "aa", "x"), (901, "12 -- 34", "bb", "x"), (901, "", "bb", "x"),
                  (902, "theing wh " * 150_000, None, "x")]


def test_held_out_texts(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string, lang_pred string")
    model = language.fit_language_model(docs, language.in_training(docs["doc_id"]))
    assert (model.weights == 0).mean() > 0.5
    got = language.predict_languages(docs, model).where(language.is_remainder(F.col("doc.doc_id"), 4, 2) | F.col("doc.doc_id").isNull()
                                                        | (F.col("doc.doc_id") >= 900)).collect()
    usual = [r for r in got if r["doc"]["doc_id"] is not None and r["doc"]["doc_id"] < 900]
    assert len(usual) > 100
    assert np.mean([r["lang_pred"] == r["doc"]["lang"] for r in usual]) > 0.97
    assert all(0 < r["score"] <= 1 for r in usual)
    odd = {(r["doc"]["doc_id"], (r["doc"]["text"] or "")[:3]): r["lang_pred"] for r in got if r not in usual}
    assert odd == {(None, "der"): "bb", (900, ""): "und", (901, "12 "): "und", (901, ""): "und", (902, "the"): "aa"}


def test_filter_keeps_clear_texts(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, lang string, extra string")
    kept = language.known_language_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() >= 590 and kept.where("doc_id in (900, 901)").count() == 0
    assert language.known_language_documents(docs.limit(0)).count() == 0


def test_long_texts_count_every_gram():
    used, counts = language.gram_counts("abc" * 500_000)
    assert counts.sum() == 3 * 1_500_000 - 3 and len(used) <= 9

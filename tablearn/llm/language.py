"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed character 1- to 3-grams.  Document
frequencies come from every labelled training text.  The multinomial model is
fitted on a bounded sample of them by follow-the-regularised-leader steps with
elastic-net penalties, which leave most weights exactly zero, and a temperature
fitted on a part of the sample kept aside calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.frames import documents, is_remainder, map_texts

BUCKETS = 1 << 14
SAMPLE_TEXTS = 1500  # texts of each language that the model is fitted on, about
UNKNOWN = "und"
SURE = 0.5           # least probability at which a filter keeps a document


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character 1- to 3-grams of a whole text and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), 1 << 20):
        grams = codes[start:start + (1 << 20) + 2] * np.uint32(2654435761)
        for n in range(3):
            if n:
                grams = (grams[:-1] ^ codes[start + n:start + n + len(grams) - 1]) * np.uint32(2246822519 + 2 * n)
            counts += np.bincount((grams[:1 << 20] >> np.uint32(18)).astype(np.int64), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # bucket x language
    temperature: float = 1.0

    def vector(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[used]
        return x / max(np.sqrt(x @ x), 1e-12)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, counts = gram_counts(text)
        p = softmax(self.vector(used, counts) @ self.weights[used] / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(examples: Sequence[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4, alpha: float = 2.0,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> np.ndarray:
    """Multinomial weights by follow-the-regularised-leader with elastic-net penalties."""
    z, n = np.zeros((2, BUCKETS, classes))

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for used, x, label in examples:
            w = weights(used)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[used] + gradient ** 2
            z[used] += gradient - (np.sqrt(grown) - np.sqrt(n[used])) / alpha * w
            n[used] = grown
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores at which the labels are likeliest."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen[gram_counts(text.as_py())[0]] += 1
            texts += 1
    if texts:
        yield pa.record_batch([pa.array(np.append(np.arange(BUCKETS), -1)), pa.array(np.append(seen, texts))], ["bucket", "n"])


def fit_language_model(docs: DataFrame, training: Column, sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows where ``training`` holds and neither is NULL.

    About ``sample`` texts of each language, chosen by a hash, fit the weights; the
    number of languages bounds what reaches the driver."""
    labelled = docs.where(training & docs["lang"].isNotNull() & docs["text"].isNotNull()).select("doc_id", "text", "lang")
    per_language = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    seen = np.zeros(BUCKETS + 1)
    for r in labelled.select("text").mapInArrow(_frequencies, "bucket long, n long").groupBy("bucket").sum("n").collect():
        seen[r[0]] = r[1]
    model = LanguageModel(languages, np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1, np.zeros((BUCKETS, len(languages))))

    rate = docs.sparkSession.createDataFrame([(k, sample / n) for k, n in per_language.items()], "lang string, rate double")
    chance = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.join(F.broadcast(rate), "lang").where(chance < F.col("rate"))  # a row for each language

    def grams(texts: list[str]) -> list:
        pairs = [gram_counts(t) for t in texts]
        return [[a.astype("<u2").tobytes() for a, _ in pairs], [b.astype("<u4").tobytes() for _, b in pairs]]

    made = map_texts(chosen, "used binary, counts binary", grams, carry=["doc_id", "lang"])
    rows = sorted(made.select("doc.doc_id", "doc.lang", "used", "counts").collect(),
                  key=lambda r: (r["doc_id"] is None, hash(r["doc_id"]) * 2654435761 % (1 << 32), r["lang"]))
    examples = []
    for r in rows:
        used = np.frombuffer(r["used"], "<u2").astype(np.int64)
        if len(used):
            examples.append((used, model.vector(used, np.frombuffer(r["counts"], "<u4")), languages.index(r["lang"])))
    aside = examples[::5] if len(examples) >= 50 else []
    model.weights = fit_ftrl([e for i, e in enumerate(examples) if i % 5 or not aside], len(languages))
    model.temperature = fit_temperature(np.array([x @ model.weights[used] for used, x, _ in aside]),
                                        np.array([label for _, _, label in aside], int))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, carry: Sequence[str] | None = None) -> DataFrame:
    """``doc``, ``lang_pred`` and ``score`` from each whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "lang_pred string, score double",
                     lambda texts: [list(x) for x in zip(*map(shared.value.predict, texts))], carry)


def in_training(doc_id: Column) -> Column:
    return ~is_remainder(doc_id, 4, 2)


def known_language_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no letters or no clear language.

    Without any labelled text there is no model, and all rows stay."""
    model = fit_language_model(docs, in_training(docs["doc_id"]))
    if not model.languages:
        return docs
    return predict_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= SURE)).select("doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the fit."""
    docs = documents(spark, data_dir)
    found = predict_languages(docs, fit_language_model(docs, in_training(docs["doc_id"])), carry=["doc_id"])
    return found.select("doc.doc_id", is_remainder(F.col("doc.doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")

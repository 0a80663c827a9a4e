"""Toxicity by a weighted lexicon, matched after folding disguised letters.

Texts are lower-cased, look-alike letters and digits become the letters they
stand for, and one Aho-Corasick pass finds every entry of the lexicon.  Entries
are words and word beginnings, weighted by how much likelier they are in toxic
documents.  A match inside an exception phrase, such as a harmless idiom, does
not count.  The sum of weights is normalised by length and turned into a
probability.

Lexicon, exceptions and scale are learned from a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from math import exp, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.frames import documents, is_remainder, map_texts
from tablearn.session import cut_lineage, table_path

EVIDENCE = 20  # toxic texts that are enough for an entry; chance puts few stems into so many and hardly a clean one
SAMPLE_TEXTS = 4000  # labelled texts of each class to learn from, about
LONGEST_STEM = 10
TOXIC_SCORE = 0.7

# Letters that look like a Latin one, and digits and signs that replace one.
# "l" folds to "i", because "1" stands for both.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
}
FULL_WIDTH = {chr(0xFF41 + i): LOOK_ALIKES.get(c, c) for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")}
FOLD = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()} | FULL_WIDTH | LOOK_ALIKES)


def fold(text: str) -> str:
    """Lower case with disguises undone and ASCII punctuation as spaces, between two spaces."""
    return f" {text.lower().translate(FOLD)} "


def log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return log((toxic + 0.5) / (n_toxic + 1)) - log((clean + 0.5) / (n_clean + 1))


@dataclass
class Lexicon:
    """Weighted entries and exception phrases, both folded, with ``" "`` as a word's edge."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, float] = (-3.0, 1.0)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def build(self) -> ahocorasick.Automaton:
        if "automaton" not in self.__dict__:
            self.automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self.automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self.automaton.add_word(phrase, (len(phrase), None))
            if self.weights:
                self.automaton.make_automaton()
        return self.automaton

    def matches(self, folded: str) -> list[tuple[int, int, float]]:
        """``(start, end, weight)`` of the entries found outside exception phrases."""
        if not self.weights:
            return []
        found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in self.build().iter(folded)]
        exempt = [x for x in found if x[2] is None]
        return [x for x in found if x[2] is not None and not any(a <= x[0] and x[1] <= b for a, b, _ in exempt)]

    def density(self, text: str) -> float:
        folded = fold(text)
        return log(0.05 + 100 * sum(x[2] for x in self.matches(folded)) / (folded.count(" ") + 20))

    def score(self, text: str) -> float:
        return 1 / (1 + exp(-min(max(self.scale[0] + self.scale[1] * self.density(text), -30), 30)))


def choose_entries(counts: dict[str, tuple[int, int]], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Of all stems and words, the longest that cover as many toxic texts, without those a kept stem already covers."""
    longer: Counter = Counter()
    for stem, (toxic, _) in counts.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], toxic)
    kept: dict[str, float] = {}
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        toxic, clean = counts[stem]
        weight = log_odds(toxic, clean, n_toxic, n_clean)
        if longer[stem] < 0.95 * toxic and not any(kept.get(stem[:i], -9) >= weight - 1.5 for i in range(3, len(stem))):
            kept[stem] = weight
    return kept


def _stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sides = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold(text).split())
            stems = {" " + w[:k] for w in words for k in range(3, min(LONGEST_STEM, len(w)) + 1)}
            sides[toxic].update(stems)
            sides[toxic].update(f" {w[:100]} " for w in words if len(w) > 2)
    stems = list(sides[0] | sides[1])
    if stems:
        yield pa.record_batch([pa.array(stems), *[pa.array([side[s] for s in stems], pa.int64()) for side in sides]],
                              ["stem", "clean", "toxic"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, training: Column, sample: int = SAMPLE_TEXTS) -> Lexicon:
    """Learn from the texts of ``docs`` that ``labels`` marks where ``training`` holds for its ``doc_id``.

    About ``sample`` texts of each class are used, chosen by a hash of the id, and
    repeated texts once.  A document with several labels counts as toxic if one
    says so.  Without texts of both classes the lexicon is empty and scores are low."""
    marked = (labels.where(training & labels["toxic"].isNotNull() & labels["doc_id"].isNotNull())
              .groupBy("doc_id").agg(F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic") == 1, sample / sizes.get(1, 1)).otherwise(sample / sizes.get(0, 1))
    chance = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = F.broadcast(marked.where(chance < rate))  # about 2 * sample ids
    texts = cut_lineage(docs.where(docs["text"].isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
                        .groupBy("text").agg(F.max("toxic").alias("toxic")))
    n = Counter({r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()})
    if not n[0] or not n[1]:
        return Lexicon()
    stems = (texts.mapInArrow(_stems, "stem string, clean long, toxic long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    odds = ((F.col("toxic") + 0.5) / (n[1] + 1)) / ((F.col("clean") + 0.5) / (n[0] + 1))
    rows = stems.where((F.col("toxic") >= max(3, min(EVIDENCE, n[1] // 100))) & (odds >= 8)).collect()
    lexicon = Lexicon(choose_entries({r["stem"]: (r["toxic"], r["clean"]) for r in rows}, n[1], n[0]))

    def phrases(texts: list[str]) -> list:
        out = []
        for folded in map(fold, texts):
            near = set()
            for start, end, _ in lexicon.matches(folded):
                near.add(" " + " ".join(folded[start:end + 60].split()[:2]) + " ")
                near.add(" " + " ".join((folded[max(0, start - 60):start].split()[-1:]) + folded[start:end + 60].split()[:1]) + " ")
            out.append([p for p in near if p.count(" ") == 3])
        return [pa.array(out, pa.list_(pa.string()))]

    around = (map_texts(texts, "phrases array<string>", phrases, ["toxic"]).select("doc.toxic", F.explode("phrases").alias("phrase"))
              .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    lexicon.exceptions = [r["phrase"] for r in around.where("toxic = 0 and n >= 3").collect()]

    measured = map_texts(texts, "density double", lambda texts: [list(map(lexicon.density, texts))], ["toxic"])
    rows = np.array(measured.select("density", "doc.toxic").collect(), float)
    lexicon.scale = fit_scale(rows[:, 0], rows[:, 1])
    return lexicon


def fit_scale(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Intercept and slope of a penalised logistic regression of ``y`` on ``x``."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        beta -= np.linalg.solve(hessian, design.T @ (p - y) + penalty * beta)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, carry: Sequence[str] | None = None) -> DataFrame:
    """``doc`` and the ``score`` of its whole text, from 0 to 1; NULL and empty texts score as free of matches."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return map_texts(docs, "score double", lambda texts: [list(map(shared.value.score, texts))], carry)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of the lexicon."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    lexicon = learn_lexicon(docs, labels, ~is_remainder(labels["doc_id"], 3, 1))
    scored = score_toxicity(docs, lexicon, carry=["doc_id"])
    return scored.select("doc.doc_id", is_remainder(F.col("doc.doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))

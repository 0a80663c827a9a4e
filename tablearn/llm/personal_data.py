"""Personal data by patterns, and by contexts bootstrapped from them.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
These seeds teach which neighbouring words announce an identifier: a word is
trusted as far as its occurrences in the corpus stand beside known identifiers,
and an unknown token with a digit or an at sign as far as trusted words stand
beside it.  The two scores feed each other over the graph of words and tokens for
a few rounds, and tokens next to highly trusted words become finds of their own.

A neighbouring word may be attached, like ``mailto:`` or a comma.  All words are cut
in the same way, so that trust is a true share of a context's occurrences.

Only the short list of mentions and the counts of words are shuffled, never texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.frames import documents, map_texts
from tablearn.llm.words import word_hash
from tablearn.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SEEDS = 3  # different known identifiers beside a word before it is trusted
TRUST = 0.8
NEAR = 100       # characters on each side in which a neighbouring word must end; longer words announce nothing

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only start where a run of digits starts, which spares long runs a second look.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
MENTIONS = "array<struct<kind:int,start:int,end:int,token:long,before:long,after:long,cut_before:int,cut_after:int>>"
MENTIONS_ARROW = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "token": pa.int64(),
                                     "before": pa.int64(), "after": pa.int64(), "cut_before": pa.int32(), "cut_after": pa.int32()}))
SPACE = "\t\n\x0b\x0c\r "
LABEL = re.compile(r"[A-Za-z]+[:=](?=.)")
CUT = r"""^[(<"'\[]|[.,;:!?)>"'\]]$|[:=]"""  # words that core() may shorten


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the personal data known by its form, in order."""
    spans = []
    if "@" in text:
        done = 0
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                spans.append((start, 0, m.end()))
                done = m.end()
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m.group())) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _word(text: str, last: bool) -> int | None:
    """The hash of the last or first word of a stretch of text, if all of it is there."""
    words = text.encode().lower().split()
    if not words or (len(text) >= NEAR and len(words) == 1):
        return None
    return word_hash(words[-1 if last else 0])


def core(token: str) -> tuple[int, int]:
    """Where a token starts and ends without punctuation around it and a label like ``tel:`` before it."""
    start, end = len(token) - len(token.lstrip("(<\"'[")), len(token.rstrip(".,;:!?)>\"']"))
    label = LABEL.match(token, start, end)
    return label.end() if label else start, end


def mentions(text: str) -> list[dict]:
    """Kind, place, hashed text and neighbouring words of known spans and, with kind -1, of other tokens with a digit or an at sign."""
    if not HINT.search(text):
        return []
    found = [(kind, start, end) for start, kind, end in base_spans(text)]
    taken = sorted((start, end) for _, start, end in found)
    done, k = 0, 0
    for m in HINT.finditer(text):
        if m.start() < done:
            continue
        start, end = m.start(), m.end()
        while start > done and text[start - 1] not in SPACE:
            start -= 1
        while end < len(text) and text[end] not in SPACE:
            end += 1
        done = end
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            first, last = core(text[start:end])
            found.append((-1, start + first, start + last))
    names = ("kind", "start", "end", "token", "before", "after", "cut_before", "cut_after")
    starts, ends, out = {0}, {len(text)}, []
    for kind, start, end in found:
        if start < end:  # an attached context counts once, also if mentions of two kinds share it
            cut = start not in starts and text[start - 1] not in SPACE, end not in ends and text[end] not in SPACE
            starts.add(start)
            ends.add(end)
            out.append(dict(zip(names, (kind, start, end, word_hash(text[start:end].lower()), _word(text[max(0, start - NEAR):start], True),
                                        _word(text[end:end + NEAR], False), *map(int, cut)))))
    return out


def context_counts(docs: DataFrame) -> DataFrame:
    """``word, n, n_before, n_after``: occurrences as a whole word, and attached before or after words that are no mentions."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(0).cast(pa.large_string()), ""))
            words, n = pc.value_counts(pc.ascii_split_whitespace(texts).flatten()).flatten()
            yield pa.record_batch([pa.array(map(word_hash, words.to_pylist()), pa.int64()), n, *[pa.array([0] * len(n), pa.int64())] * 2],
                                  ["word", "n", "n_before", "n_after"])
            plain = pc.and_(pc.match_substring_regex(words, CUT), pc.invert(pc.match_substring_regex(words, HINT.pattern)))
            before, after = Counter(), Counter()
            for word, times in zip(words.filter(plain).to_pylist(), n.filter(plain).to_pylist()):
                start, end = core(word)
                if start < end:
                    before[word[:start]] += times
                    after[word[end:]] += times
            cut = [x for x in before.keys() | after.keys() if x]
            yield pa.record_batch([pa.array(map(word_hash, cut), pa.int64()), pa.array([0] * len(cut), pa.int64()),
                                   *[pa.array([side[x] for x in cut], pa.int64()) for side in (before, after)]], ["word", "n", "n_before", "n_after"])

    made = docs.select("text").mapInArrow(run, "word long, n long, n_before long, n_after long")
    return made.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "n_before", "n_after")])


def trusted_words(found: DataFrame, docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``side, word, kind, trust``: words that announce (side 0) or follow (side 1) identifiers of a kind.

    ``found`` has one row for each mention.  Trust is the share of a word's
    occurrences in the corpus that stand beside known or likely identifiers."""
    sides = F.inline(F.array(F.struct(F.lit(0).alias("side"), F.col("before").alias("word"), F.col("cut_before").alias("cut")),
                             F.struct(F.lit(1).alias("side"), F.col("after").alias("word"), F.col("cut_after").alias("cut"))))
    edges = (found.select("kind", "token", sides).where("word is not null")
             .groupBy("side", "word", "token", "kind").agg(F.count("*").alias("n"), F.sum("cut").alias("cut")))
    seeds = edges.where("kind >= 0").groupBy("side", "word", "kind").agg(F.count("*").alias("seeds"), F.sum("n").alias("known"))
    seeds = seeds.where(F.col("seeds") >= LEAST_SEEDS)
    attached = edges.groupBy("side", "word").agg(F.sum("cut").alias("cut"))
    plain = F.col("n") + F.when(F.col("side") == 0, F.col("n_before")).otherwise(F.col("n_after"))
    words = cut_lineage(seeds.join(attached, ["side", "word"]).join(context_counts(docs), "word", "left")
                        .select("side", "word", "kind", "known", (F.col("cut") + F.coalesce(plain, F.lit(0))).alias("occurs")))
    trust = words.withColumn("trust", F.col("known") / F.col("occurs"))
    unknown = cut_lineage(edges.where("kind < 0").drop("kind").join(words.select("side", "word", "kind"), ["side", "word"]))
    for _ in range(rounds):
        likely = (unknown.join(trust, ["side", "word", "kind"]).groupBy("token", "kind")
                  .agg((1 - F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.999)))))).alias("likely")))
        gained = unknown.join(likely, ["token", "kind"]).groupBy("side", "word", "kind").agg(F.sum(F.col("n") * F.col("likely")).alias("gained"))
        trust = cut_lineage(words.join(gained, ["side", "word", "kind"], "left")
                            .withColumn("trust", (F.col("known") + F.coalesce("gained", F.lit(0.0))) / F.col("occurs")).drop("gained"))
    return trust.where(F.col("trust") >= TRUST).select("side", "word", "kind", "trust")


def find_personal_data(docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """``doc`` with its ``base`` spans and ``all_spans``, arrays of ``(start, kind, end)`` in order.

    ``kind`` is a place in ``KINDS``, and positions count code points.  NULL and
    empty texts have no spans.  Of kinds equally trusted, the first listed is taken."""
    made = map_texts(docs, [("found", MENTIONS)], lambda texts: [pa.array(map(mentions, texts), MENTIONS_ARROW)], carry)
    rows = cut_lineage(made.withColumn("row", F.monotonically_increasing_id()))
    found = rows.select("row", F.inline("found"))
    trust = trusted_words(found, docs)
    beside = lambda side, column: trust.where(F.col("side") == side).select(F.col("word").alias(column), F.struct("trust", (-F.col("kind")).alias("k")).alias("t"))
    unknown = found.where("kind < 0")
    likely = unknown.join(beside(0, "before"), "before").select("row", "start", "end", "t").union(
        unknown.join(beside(1, "after"), "after").select("row", "start", "end", "t"))
    more = (likely.groupBy("row", "start", "end").agg(F.max("t").alias("t"))
            .groupBy("row").agg(F.collect_list(F.struct("start", (-F.col("t.k")).cast("int").alias("kind"), "end")).alias("more")))
    base = F.transform(F.filter("found", lambda x: x["kind"] >= 0),
                       lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return (rows.withColumn("base", F.array_sort(base)).join(more, "row", "left")
            .select("doc", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("all_spans")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(documents(spark, data_dir), carry=["doc_id"])
    name = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x["kind"]), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long")
    return found.select("doc.doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("all_spans").alias("spans"))

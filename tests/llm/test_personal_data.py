"""Personal data against direct use of the patterns; all identifiers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tablearn.llm import personal_data as pd

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and plain_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


ODD = ["", "@a.b@c.d", "a@b", "a@b.c@d.e.f", "x" * 40_000 + "@q.zz", "1" * 40_000, "1.2.3.4.5.6.7.8", "0001.2.3.4 256.1.1.1", "+1 (988) 555-2485.",
       "4111 1111 1111 1111", "é 4111-1111-1111-1111 5", "+" * 3000 + "1 23456789", "a.@b.c..d", "1.2.3.4a@b.co 10.0.0.1,"]


def test_spans_equal_the_patterns():
    rng = random.Random(10)
    for text in ODD + ["".join(rng.choices("1234567890 .+-@ab()é\n", k=rng.randint(1, 80))) for _ in range(5000)]:
        assert pd.base_spans(text) == plain(text), text[:80]


def test_contexts_reveal_other_identifiers(spark):
    rng = random.Random(11)
    filler = lambda: " ".join(rng.choices(["in", "the", "house", "of", "7", "1999"], k=12))
    rows = [(i, f"{filler()} mailto u{i}@mail.example.com {filler()} in 10.0.0.{i} {filler()}", "s") for i in range(30)]
    rows += [(100, f"{filler()} mailto bob(at)9mail.example, {filler()}", "s"), (None, None, "s"), (101, "", "s"), (101, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    got = pd.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text, base, spans = r["doc"]["text"] or "", list(map(tuple, r["base"])), list(map(tuple, r["all_spans"]))
        assert base == plain(text)
        if r["doc"]["doc_id"] == 100:
            assert [text[a:b] for a, _, b in spans] == ["bob(at)9mail.example"] and spans[0][1] == 0
        else:
            assert spans == base
    assert pd.find_personal_data(docs.limit(0)).count() == 0


def test_attached_contexts(spark):
    """Made-up texts: a label attached to addresses is a pattern, a comma after them is none."""
    rows = [(i, f"write to mailto:u{i}@mail.example.com or x{i}@mail.example.com, in the house, the garden, or the yard, by noon") for i in range(30)]
    rows += [(i, "built in 1999, sold , and let") for i in range(100, 103)] + [(200, "see mailto:bob(at)9mail.example now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select(F.explode(F.udf(pd.mentions, pd.MENTIONS)("text")).alias("m")).select("m.*")
    trust = {(r["side"], r["word"]): r["trust"] for r in pd.trusted_words(found, docs).collect()}
    assert (0, pd.word_hash("mailto:")) in trust and (1, pd.word_hash(",")) not in trust
    assert all(t <= 1 + 1e-9 for t in trust.values())
    for r in pd.find_personal_data(docs).collect():
        more = [r["doc"]["text"][a:b] for a, k, b in r["all_spans"] if (a, k, b) not in set(map(tuple, r["base"]))]
        assert more == (["bob(at)9mail.example"] if r["doc"]["doc_id"] == 200 else [])


def test_long_tokens_after_a_trusted_word(spark):
    """Made-up addresses: an unknown token is found whole, however long it is."""
    long = "bob(at)9mail.example/" + "z" * 5000
    rows = [(i, f"write mailto u{i}@mail.example.com by noon") for i in range(30)] + [(100, f"write mailto {long} by noon")]
    found = pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc.doc_id = 100").first()
    assert [found["doc"]["text"][a:b] for a, _, b in found["all_spans"]] == [long] and not found["base"]

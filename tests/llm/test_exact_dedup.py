"""Exact duplicate groups against plain grouping of normalised texts."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tablearn.llm import exact_dedup

ROWS = [(4, "a  b\n", "x"), (2, "a b ", "y"), (2, "a b\t", "y"), (9, "a b", "z"), (None, "", "q"), (None, None, "q"),
        (7, " ", "w"), (8, "a\u00a0b ", "v"), (1, "long " * 30_000, "u"), (0, "long\r\n" * 30_000, "u"), (None, "lone", "t")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids),
                   hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)


def found(groups):
    return sorted((str(r["doc_id"]), str(r["first"]["id"]), r["n"], r["digest"]) for r in groups.collect())


def test_groups(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(3)
    assert found(exact_dedup.exact_duplicate_groups(docs)[1]) == expected(ROWS)
    assert exact_dedup.exact_duplicate_groups(docs, files=1)[1].count() == len(ROWS)


def test_texts_that_share_a_digest_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string")
    weak = exact_dedup.exact_duplicate_groups(docs, digest=lambda text: F.length(text).cast("string"))[1]
    assert [x[:3] for x in found(weak)] == [x[:3] for x in expected(ROWS)]


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "2", "7", "8", "9", "None", "None"]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0

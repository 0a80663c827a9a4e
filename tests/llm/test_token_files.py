"""Token files against the tokenizer library, exact round trips and optimal code lengths."""

import os
import random
import zlib
from heapq import heapify, heappop, heappush

import numpy as np
from tokenizers import Tokenizer

from tablearn.llm import token_files
from tablearn.session import fresh_path

ODD = [None, "", "  ", "İstanbul ΣΑΣ Å Å é́", "\x01 a\x01b \x01", "x" * 20_000, "the cat's 12½ hats, " * 9_000, "<|endoftext|> a", "a b\x1cc d",
       "Hello,world...((  it's I'LL 've", "中文字 テスト 🎉🎉"]


def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def test_code_lengths_are_best():
    rng = random.Random(8)
    for n in (2, 3, 40, 1000):
        counts = np.array([rng.randint(1, 50) for _ in range(n)] + [0])
        heap, cost = counts[:-1].tolist(), 0
        heapify(heap)
        while len(heap) > 1:
            both = heappop(heap) + heappop(heap)
            cost += both
            heappush(heap, both)
        assert (token_files.code_lengths(counts) * counts).sum() == cost
    steep = token_files.code_lengths(np.array([1 << i for i in range(40)]))
    assert steep.max() == 16 and sum(2.0 ** -int(x) for x in steep) == 1
    assert token_files.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_files(spark):
    rng = random.Random(9)
    texts = ODD + [" ".join("".join(rng.choices("aeinrst.,'É1", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 900))) for _ in range(200)]
    rows = [(i * 7 % len(texts), t, 1) for i, t in enumerate(texts)] + [(None, "none", 1), (3, "again", 1)]
    library = Tokenizer.from_str(definition())
    library.encode_special_tokens = True
    path = fresh_path(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, block int").repartition(4), path, definition())
    tokens = token_files.read_token_files(spark, path).cache()
    expected = sorted((str(i), np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, t, _ in rows)
    assert sorted((str(r["doc_id"]), bytes(r["ids"])) for r in tokens.collect()) == expected

    from pyspark.sql import functions as F
    placed = token_files.token_positions(tokens.withColumn("ids_crc32", F.crc32("ids"))).collect()
    at = 0
    for r in sorted(placed, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
    ids = [r["doc_id"] for r in sorted(placed, key=lambda r: r["start"])]
    assert ids == [None] + sorted(i for i in ids if i is not None)
    assert {r["ids_crc32"] for r in placed} == {zlib.crc32(x) for _, x in expected}


def test_empty_table(spark):
    path = fresh_path(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, definition())
    assert token_files.read_token_files(spark, path).count() == 0

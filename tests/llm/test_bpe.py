"""Byte-level BPE against the tokenizer library, and exact round trips."""

import os
import random

import numpy as np
import tiktoken

from tablearn.llm import bpe

ODD = ["", " ", "\x1c a\x1d", "a\x85b   c", "  \n\n  x", "a" * 30_000, "é" * 3000 + " 12½ ²", "don't DON'T 's", " 　x ", " " * 4000 + "y",
       "﻿ a", "🎉🎉 ok", "\x1f\x1f a", "áb", "ab" * 20_000 + "\n\t\r\n  ", "0123456789" * 999]


def codecs():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return ranks, tiktoken.Encoding("library", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(6)
    return ODD + ["".join(rng.choices("aeinrst hTE'.,\n\t12é中-_\x1c\x0b", k=rng.randint(1, 300))) for _ in range(400)]


def test_ids_equal_the_library():
    ranks, library = codecs()
    codec = bpe.ByteBpe(ranks)
    for text in texts():
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()


def test_documents(spark):
    ranks, library = codecs()
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts())] + [(None, None, b"x")] * 2, "doc_id long, text string, ids binary")
    got = bpe.encode_documents(docs, ranks).collect()
    assert len(got) == docs.count()
    for r in got:
        text = r["doc"]["text"] or ""
        assert bytes(r["decoded"]) == text.encode()
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == library.encode_ordinary(text)
    assert bpe.encode_documents(docs.limit(0), ranks).count() == 0

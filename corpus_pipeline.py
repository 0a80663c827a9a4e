"""Prepare a text corpus for language-model training.

``STAGES`` are applied in order.  Each gets the session, the documents that the
stage before it kept, and the folder of the tables, and returns a DataFrame that
is written to the shared folder and read again for the next one.  All but the last
return documents in the columns they came in.

A stage leaves intermediate tables that its result is read from.  The next stage
deletes them first, as that result has been written by then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm import bpe, exact_dedup, language, mixing, simhash
from tablearn.llm.frames import documents
from tablearn.session import cut_lineage, noted_paths, remove_tables

_LEFT: list[str] = []  # intermediate tables of the stage before


def tidy(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``run`` as a stage that deletes the intermediate tables of the one before."""
    @wraps(run)
    def stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_tables(spark, _LEFT)
        with noted_paths() as made:
            out = run(spark, docs, data_dir)
        _LEFT.extend(made)
        return out
    return stage


@tidy
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    return language.known_language_documents(docs)


@tidy
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_exact_duplicates(docs)


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.near_duplicate_groups(docs).where("kept").select("doc.*")


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents and parts of them, as often as the weights of their sources ask."""
    return mixing.mixed_documents(docs)


@tidy
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text of the mix, packed as little-endian 32-bit integers, and whether they decode to it."""
    made = bpe.encode_documents(docs, bpe.default_ranks())
    same = F.col("decoded") == F.coalesce("doc.text", F.lit("")).cast("binary")
    return made.select("doc.doc_id", "doc.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", same.alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs

"""Helpers shared by the corpus operators.

Operators keep the input row inside one struct column, ``doc``, and put their
own columns beside it, so an input may carry any extra columns, even ones named
like a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.session import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def is_remainder(doc_id: Column, modulus: int, value: int) -> Column:
    """Whether ``crc32`` of the id's text leaves that remainder; a NULL id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus == value, F.lit(False))


def packed(docs: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The input row, or the named columns of it, as the struct ``doc``."""
    return F.struct(*[docs[f"`{c}`"].alias(c) for c in columns or docs.columns]).alias("doc")


def map_texts(docs: DataFrame, columns: str | Sequence[tuple[str, str]], run: Callable[[list[str]], Sequence],
              carry: Sequence[str] | None = None) -> DataFrame:
    """``doc`` beside what ``run`` returns for a list of whole texts.

    ``columns`` names the new columns and their types; ``run`` returns one array or
    list for each.  A NULL text is passed as an empty one.  ``carry`` names the
    columns of the input row to keep, all by default."""
    row = packed(docs, carry)
    if isinstance(columns, str):
        columns = [tuple(c.split()) for c in columns.split(",")]
    names = [name for name, _ in columns]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                made = run([text or "" for text in part.column(1).to_pylist()])
                yield pa.record_batch([part.column(0), *[pa.array(x) if isinstance(x, list) else x for x in made]],
                                      ["doc", *names])

    frame = docs.select(row, docs["text"].alias("text"))
    kind = frame.schema["doc"].dataType.simpleString()
    return frame.mapInArrow(each, ", ".join(f"{name} {kind}" for name, kind in [("doc", kind), *columns]))


def broadcast_if_small(frame: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A written table of a few narrow columns, marked for broadcast if it is
    counted at ``rows`` or fewer.  Larger ones are joined by a shuffle."""
    return F.broadcast(frame) if frame.count() <= rows else frame

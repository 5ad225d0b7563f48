"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import shared_root

# The ASCII white space between words, as a regular expression: space, tab, line feed, vertical tab, form feed,
# carriage return.
BLANK = r"[\x20\x09-\x0D]"
BLANK_CHARACTERS = " \t\n\x0b\f\r"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, where it outlives lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, the cheapest form to hand to Python; null stays null."""
    return F.col(column).cast("binary").alias(column)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    trimmed = F.btrim(text, F.lit(BLANK_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{BLANK}+"))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    return df.mapInArrow(function, schema)


def sampled_documents(docs: DataFrame, size: int) -> DataFrame:
    """About ``size`` documents, or all if there are fewer: those whose hashed id lies below a cut.

    The choice depends on the ids and the number of documents alone; rows that
    repeat an id are taken together.
    """
    share = min(1.0, size / max(docs.count(), 1))
    return docs.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < int(share * (1 << 53)))

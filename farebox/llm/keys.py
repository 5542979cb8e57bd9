"""Keys that stand for a whole text, and adding columns to a table safely."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """A 128-bit key of a text (null counts as empty), computed in the JVM.

    Results that depend on the text alone are joined back by this key rather
    than by a row id, so repeated and null ids need no special care and equal
    texts are worked on once.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))


def keep_columns(documents: DataFrame, added: list[str]) -> list[str]:
    """The input's columns except those that the operator's own replace."""
    taken = {name.lower() for name in added}
    return [name for name in documents.columns if name.lower() not in taken]


def kept_columns(documents: DataFrame, added: list[str]) -> list[Column]:
    """The same as columns, whatever characters their names hold."""
    return [F.col(f"`{name}`") for name in keep_columns(documents, added)]


def type_of(documents: DataFrame, column: str) -> str:
    """A column's type, as a schema string states it."""
    return documents.select(column).schema[0].dataType.simpleString()


def row_of(documents: DataFrame, added: list[str]) -> Column:
    """The input's remaining columns packed in one struct, so that no working
    column can clash with them."""
    return F.struct(*kept_columns(documents, added))


def with_row(documents: DataFrame, added: list[str]) -> DataFrame:
    """The input's remaining columns as one struct column ``row``."""
    return documents.select(row_of(documents, added).alias("row"))


def row_key(documents: DataFrame) -> Column:
    """A hash of a whole row, but for columns with maps, which have no order."""
    return F.xxhash64(*[F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind])


def row_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of runs that hold up to ``most_bytes`` of
    text, or one longer text: what a Python worker handles at a time."""
    sizes = pc.binary_length(texts.cast(pa.binary())).fill_null(0).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield first, last - first
        first = last

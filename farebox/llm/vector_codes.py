"""Compressing vectors to a few bytes, exactly in integers.

A vector is scaled to whole numbers and cut into equal parts. Each part is
replaced by the number of the nearest entry in that part's codebook. Codebooks
start from given vectors and are refined by averaging the parts assigned to
each entry.

The nearest entry is found on Walsh-Hadamard coefficients of the zero-padded
parts and entries. These are whole numbers, too, and their squared differences
add up to the squared distance times the padded width. They are added in order
of sequency (sign changes); an entry is out as soon as its sum exceeds the
whole distance of an entry already measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from farebox.llm.keys import keep_columns

#: Scaled components beyond this count as this, so that no sum leaves 64 bits.
LARGEST = 1 << 24
#: Vectors that are compared with the codebooks at a time.
ROWS = 4096
ADDED = ["code", "error"]


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The coefficients of each row (its width a power of two) by sequency."""
    width = rows.shape[-1]
    return _transform(rows)[..., np.argsort((np.diff(np.sign(_transform(np.eye(width, dtype=np.int64)))) != 0).sum(axis=1))]


def _transform(rows: np.ndarray) -> np.ndarray:
    half, shape = 1, rows.shape
    while half < shape[-1]:
        pairs = rows.reshape(*shape[:-1], -1, 2, half)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        rows = np.stack([a + b, a - b], axis=-2).reshape(shape)
        half *= 2
    return rows


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equally near ones) and its
    squared distance."""
    width = 1 << max(parts.shape[1] - 1, 0).bit_length()
    x, e = (walsh_hadamard(np.pad(rows, ((0, 0), (0, width - rows.shape[1])))) for rows in (parts, entries))
    sums = (x[:, :1] - e[:, 0]) ** 2
    # The entry that looks best so far is measured in full: no better one can exceed that.
    most = ((x - e[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= most[:, None])
    sums = sums[row, entry]
    for k in range(1, width):
        sums += (x[row, k] - e[entry, k]) ** 2
        left = sums <= most[row]
        row, entry, sums = row[left], entry[left], sums[left]
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(x))))
    best = np.flatnonzero(sums == least[row])
    first = best[np.searchsorted(row[best], np.arange(len(x)))]
    return entry[first], least // width


@dataclass(frozen=True)
class Codebooks:
    """``entries`` has the axes part, entry and position within the part."""

    entries: np.ndarray
    scale: int

    def whole_parts(self, vectors: pa.Array) -> np.ndarray:
        """Scaled vectors, rounded down, with the axes row, part and position."""
        return _whole_parts(vectors, self.entries.shape[0], self.entries.shape[2], self.scale)

    def encode(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Some rows at a time: their parts, codes and squared errors (by row and part)."""
        for start in range(0, len(vectors), ROWS):
            parts = self.whole_parts(vectors.slice(start, ROWS))
            found = [nearest_entries(parts[:, p], own) for p, own in enumerate(self.entries)]
            yield parts, np.stack([code for code, _ in found], axis=1), np.stack([error for _, error in found], axis=1)

    def decode(self, code: bytes) -> list[float]:
        """The vector that a code stands for, zeros at the end included that
        filled up its last part."""
        return (np.concatenate([own[i] for own, i in zip(self.entries, code)]) / self.scale).tolist()


def _whole_parts(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), parts * width), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    out[np.arange(parts * width) < sizes[:, None]] = np.floor(np.clip(values, -LARGEST / scale, LARGEST / scale) * scale)
    return out.reshape(len(vectors), parts, width)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """One round: each entry becomes the average, rounded down, of the parts
    nearest to it. Tasks add up their own rows first, so the sums that are
    shuffled and collected are as many as the codebooks have numbers."""
    shape = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for parts, codes, _ in books.encode(batch["vector"]):
                for p in range(shape[0]):
                    np.add.at(totals[p], codes[:, p], parts[:, p])
                    counts[p] += np.bincount(codes[:, p], minlength=shape[1])
        used = np.repeat(counts.ravel(), shape[2])
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at]), pa.array(used[at])], ["at", "total", "n"])

    found = vectors.mapInArrow(sums, "at long, total long, n long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect()
    entries = books.entries.copy()
    for at, total, n in found:
        entries.flat[at] = int(total) // n
    return replace(books, entries=entries)


def train_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks | None:
    """Codebooks that start from the vectors with the smallest ids (of equal
    ids, the smaller vectors) and are refined ``rounds`` times over all rows.

    Vectors that are null or hold null or non-finite components are passed
    over. Shorter vectors than the longest count as filled up with zeros, as
    do widths that ``parts`` doesn't divide. None if no vector is left.
    """
    if entries > 256:
        raise ValueError("a part's code is one byte, so 256 entries at most")
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector")).where(usable(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    start = _whole_parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts, max(1, -(-longest // parts)), scale)
    books = Codebooks(start.swapaxes(0, 1).copy(), scale)
    for _ in range(rounds):
        books = _refined(rows.select("vector"), books)
    return books


def compress(vectors: DataFrame, books: Codebooks | None, vector_column: str = "embedding") -> DataFrame:
    """Every usable vector's row with its ``code``, a byte for each part, and
    its ``error``, the squared distance between the scaled vector and what the
    code stands for. Other rows go."""
    @F.arrow_udf(StructType([StructField("code", BinaryType()), StructField("error", LongType())]))
    def coded(batch: pa.Array) -> pa.Array:
        codes, errors = [], []
        for _, code, error in books.encode(batch):
            codes += [row.tobytes() for row in code.astype(np.uint8)]
            errors.append(error.sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(np.concatenate([np.empty(0, np.int64), *errors]))], ADDED)

    vector = F.col(f"`{vector_column}`")
    row = F.struct(*[F.col(f"`{name}`") for name in keep_columns(vectors, ADDED)]).alias("row")
    if books is None:
        return vectors.where(F.lit(False)).select(row).select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    return vectors.where(usable(vector)).select(row, coded(vector).alias("found")).select("row.*", "found.code", "found.error")

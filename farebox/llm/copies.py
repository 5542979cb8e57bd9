"""Exact copies by composable polynomial fingerprints.

A text is lower-cased in A-Z and hashed in chunks; chunk hashes combine by
shifting the left one by the length of the right one, so any chunking of a
text gives the same fingerprint and a huge text can be hashed in pieces.
Texts with equal fingerprints are compared chunk by chunk; should two
different texts ever share a fingerprint, SHA-256 tells them apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.keys import kept_columns, row_of, text_key, type_of
from farebox.session import shared_dir

CHUNK_BYTES = 1 << 16
#: Texts of more bytes have their chunks hashed by many tasks.
LONG_BYTES = 1 << 24
#: Two moduli-sized halves make one 62-bit fingerprint.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
ADDED = ["keep_id", "group_size", "kept", "text_sha256"]

_powers: dict[int, np.ndarray] = {}


def _descending_powers(base: int) -> np.ndarray:
    if base not in _powers:
        power, out = 1, []
        for _ in range(CHUNK_BYTES):
            out.append(power)
            power = power * base % PRIME
        _powers[base] = np.array(out[::-1], dtype=np.uint64)
    return _powers[base]


def hash_chunk(chunk: bytes) -> tuple[int, ...]:
    """The polynomial hashes of up to ``CHUNK_BYTES`` bytes, one per base."""
    values = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint64)
    # 65,536 products below 2**39 sum to less than 2**55: no overflow.
    return tuple(int(values @ _descending_powers(b)[CHUNK_BYTES - len(chunk):]) % PRIME for b in BASES)


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """The hashes of a text from those of its two parts."""
    return tuple((a * pow(base, right_length, PRIME) + b) % PRIME
                 for a, b, base in zip(left, right, BASES))


def chunks_of(data: bytes) -> list[bytes]:
    """The text's chunks; an empty text is one empty chunk."""
    return [data[i:i + CHUNK_BYTES] for i in range(0, max(len(data), 1), CHUNK_BYTES)]


def fingerprint(data: bytes) -> int:
    """The 62-bit fingerprint of a whole text."""
    total = (0,) * len(BASES)
    for chunk in chunks_of(data):
        total = combine(total, hash_chunk(chunk), len(chunk))
    return total[0] << 31 | total[1]


def _normalised(column: pa.Array) -> Iterator[bytes]:
    # bytes.lower changes A-Z only.
    return ((value.as_py() or b"").lower() for value in column.cast(pa.binary()))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by its fingerprint, length and digest."""
    for batch in batches:
        found = [(fingerprint(t), len(t), hashlib.sha256(t).hexdigest()) for t in _normalised(batch["text"])]
        prints, lengths, digests = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["id"], pa.array(prints, pa.int64()), pa.array(lengths, pa.int64()),
             pa.array(digests, pa.string())], ["key", "id", "fingerprint", "n_bytes", "text_sha256"])


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk of each text, with the whole text's fingerprint."""
    for batch in batches:
        rows = [(fingerprint(t), len(t), i, c) for t in _normalised(batch["text"])
                for i, c in enumerate(chunks_of(t))]
        prints, lengths, numbers, chunks = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints, pa.int64()), pa.array(lengths, pa.int64()), pa.array(numbers, pa.int32()),
             pa.array(chunks, pa.binary())], ["fingerprint", "n_bytes", "chunk_no", "chunk"])


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of long texts, not hashed yet, a few megabytes at a time."""
    for batch in batches:
        for row, text in enumerate(_normalised(batch["text"])):
            for first in range(0, len(text), CHUNK_BYTES * 64):
                chunks = chunks_of(text[first:first + CHUNK_BYTES * 64])
                numbers = np.arange(len(chunks), dtype=np.int32) + first // CHUNK_BYTES
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array([row] * len(chunks))), pa.array([len(text)] * len(chunks), pa.int64()),
                     pa.array(numbers), pa.array(chunks, pa.binary())], ["key", "n_bytes", "chunk_no", "chunk"])


def _shifted_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's hashes, shifted by the length of the text after it. Their
    sums are the whole text's hashes."""
    for batch in batches:
        found = []
        for n_bytes, number, chunk in zip(*(batch[c].to_pylist() for c in ("n_bytes", "chunk_no", "chunk"))):
            found.append(combine(hash_chunk(chunk), (0,) * len(BASES), n_bytes - number * CHUNK_BYTES - len(chunk)))
        columns = zip(*found) if found else ((),) * len(BASES)
        yield pa.RecordBatch.from_arrays([batch["key"], *[pa.array(c, pa.int64()) for c in columns]], ["key", "high", "low"])


def _long_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``_fingerprints`` tells of (key, id, text) rows, for long texts whose
    chunks are hashed by many tasks; and these chunks, with their fingerprints."""
    # Grouping deals the chunks to tasks, one of each distinct text.
    chunks = (texts.select("key", "text").mapInArrow(_cut_rows, "key struct<a:long,b:long>, n_bytes long, chunk_no int, chunk binary")
              .groupBy("key", "n_bytes", "chunk_no").agg(F.max("chunk").alias("chunk")))
    prints = (chunks.mapInArrow(_shifted_hashes, "key struct<a:long,b:long>, high long, low long").groupBy("key")
              .agg((F.shiftleft(F.sum("high") % PRIME, 31) + F.sum("low") % PRIME).alias("fingerprint")))
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    found = texts.select("key", "id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(lowered, 256).alias("text_sha256"))
    return (found.join(prints, "key").select("key", "id", "fingerprint", "n_bytes", "text_sha256"),
            chunks.join(prints, "key").select("fingerprint", "n_bytes", "chunk_no", "chunk"))


def colliding_fingerprints(chunks: DataFrame) -> DataFrame:
    """(fingerprint, n_bytes) shared by texts that differ in some chunk.

    Equal chunks of one fingerprint and position collapse to one row before
    the shuffle, so a text copied a million times is moved once per task.
    """
    different = chunks.groupBy("fingerprint", "n_bytes", "chunk_no", "chunk").agg(F.lit(1).alias("one"))
    return (different.groupBy("fingerprint", "n_bytes", "chunk_no").agg(F.count("*").alias("n"))
            .where("n > 1").select("fingerprint", "n_bytes").distinct())


def mark_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", long_bytes: int = LONG_BYTES) -> DataFrame:
    """Every row with its group of equal texts: ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null is empty. A
    null id never wins over another; rows that repeat both the winning id and
    its text are all marked kept (``drop_copies`` leaves one). The chunks of
    texts over ``long_bytes`` are hashed by many tasks, with the same result.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(text_key(text).alias("key"), F.col(id_column).alias("id"), text.alias("text"))
    is_long = F.octet_length("text") > long_bytes
    short, (long, long_chunks) = texts.where(~is_long), _long_texts(texts.where(is_long))
    found = (short.mapInArrow(_fingerprints, f"key struct<a:long,b:long>, id {type_of(documents, id_column)}, fingerprint long, "
                                             "n_bytes long, text_sha256 string").union(long)
             .groupBy("key", "fingerprint", "n_bytes", "text_sha256")
             .agg(F.max("id").alias("id"), F.count("*").alias("n")).checkpoint())
    chunks = short.select("text").mapInArrow(_chunk_rows, "fingerprint long, n_bytes long, chunk_no int, chunk binary")
    collided = colliding_fingerprints(chunks.union(long_chunks)).withColumn("collided", F.lit(True))
    found = (found.join(collided, ["fingerprint", "n_bytes"], "left")
             .withColumn("apart", F.when(F.col("collided"), F.col("text_sha256"))))
    same = ["fingerprint", "n_bytes", "apart"]
    groups = found.groupBy(*same).agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    per_text = (found.alias("t").join(groups.alias("g"), [F.col(f"t.{c}").eqNullSafe(F.col(f"g.{c}")) for c in same])
                .select("key", "keep_id", "group_size", "text_sha256"))
    rows = documents.select(row_of(documents, ADDED).alias("row"),
                            F.col(id_column).alias("id"), text_key(F.col(text_column)).alias("key"))
    return rows.join(per_text, "key").select(
        "row.*", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts."""
    return (mark_copies(documents, id_column, text_column).where("kept")
            .dropDuplicates(["text_sha256"]).select(*kept_columns(documents, ADDED)))

"""Near copies by SimHash.

A text's fingerprint has a bit set where more than half of its word
shingles' hashes do. Two fingerprints that differ in at most ``max_bits``
bits link their texts, and linked texts form groups.

Links are found without comparing all pairs. Fingerprints are cut into
blocks; two that link agree in all but ``max_bits`` blocks, so each
fingerprint is filed under every choice of the remaining blocks. Where many
share a file, it is cut again on finer blocks until the free bits bound its
size. Inside a file, a table of distances to reference fingerprints discards
pairs: two fingerprints at distance d differ by at most d in their distance
to any reference. Survivors are compared bit by bit, and each file reports
its links as a forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.keys import kept_columns, row_of, text_key, type_of
from farebox.session import shared_dir

ADDED = ["fingerprint", "component_id"]
#: Shingles hashed at a time, which bounds the memory a long text takes.
PIECE = 1 << 16
#: Reference fingerprints; any fixed spread-out set gives the same links.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i).encode()) for i in range(16)], dtype=np.uint64)
PAIRS_AT_ONCE = 1 << 20


def simhash(data: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text: words are parted by ASCII white
    space and A-Z is lower-cased. A text of fewer words is one shingle; one
    without words has fingerprint 0."""
    words = data.lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    line, ends, starts, at = b" ".join(words), [], [], 0
    for word in words:
        starts.append(at)
        at += len(word)
        ends.append(at)
        at += 1
    ends = ends[shingle_words - 1:] or ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, n, PIECE):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[i:min(i + PIECE, n)], ends[i:i + PIECE])],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _fingerprint_rows(shingle_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(simhash(t.as_py() or b"", shingle_words)) for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["id"], pa.array(prints, pa.int64())],
                                             ["key", "id", "fingerprint"])
    return rows


def _masks(blocks: int, max_bits: int, free: int = -1) -> list[int]:
    """For each choice of blocks that may differ, the mask of all other bits.
    ``free`` limits the cutting to the bits set in it."""
    bits = [i for i in range(64) if free >> i & 1]
    parts = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), blocks)]
    fixed = ~free & (1 << 64) - 1
    return [fixed | sum(p for i, p in enumerate(parts) if i not in gone)
            for gone in combinations(range(blocks), max_bits)]


def _filed(prints: DataFrame, masks: Column) -> DataFrame:
    """Each fingerprint under every mask: (mask, value of the masked bits)."""
    return (prints.select("fingerprint", F.explode(masks).alias("mask"))
            .select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")))


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node it is linked to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links_within(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each group, as (fingerprint, the group's representative).

    ``groups`` is sorted. Row i is compared with row i+1, i+2, ... while both
    lie in one group and are not yet known to hang together.
    """
    size = len(prints)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    root, at, step = np.arange(size), np.arange(size), 0
    found_a, found_b, pending = [], [], 0
    while len(at):
        step += 1
        at = at[at + step < size]
        at = at[groups[at] == groups[at + step]]
        open_pairs = at[root[at] != root[at + step]]
        near = open_pairs
        for pivot in range(table.shape[1]):
            near = near[np.abs(table[near, pivot] - table[near + step, pivot]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            found_a.append(near)
            found_b.append(near + step)
            pending += len(near)
        if pending > PAIRS_AT_ONCE or (pending and step & step - 1 == 0):
            a, b = np.concatenate([root, *found_a]), np.concatenate([np.arange(size), *found_b])
            root, found_a, found_b, pending = _forest(a, b, size), [], [], 0
    if pending:
        root = _forest(np.concatenate([root, *found_a]), np.concatenate([np.arange(size), *found_b]), size)
    linked = root != np.arange(size)
    return prints[linked], prints[root[linked]]


def _linked_rows(max_bits: int):
    """Reads rows sorted by file and yields links; a file is never split over
    two rounds, and rounds hold few rows beyond one file's."""
    def links(prints: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        a, b = links_within(prints.view(np.uint64), groups, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            columns = [np.concatenate([h, batch[c].to_numpy()])
                       for h, c in zip(held, ("mask", "value", "fingerprint"))]
            if not len(columns[0]):
                continue
            new = np.append(True, (np.diff(columns[0]) != 0) | (np.diff(columns[1]) != 0))
            last = int(np.flatnonzero(new)[-1])
            held = [c[last:] for c in columns]
            if last:
                yield links(columns[2][:last], np.cumsum(new)[:last])
        if len(held[0]):
            yield links(held[2], np.zeros(len(held[2]), np.int64))
    return rows


def near_links(prints: DataFrame, max_bits: int = 3, blocks: int = 6, largest_file: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most
    ``max_bits`` bits apart, directly or through others.

    A file of more than ``largest_file`` fingerprints is cut again on four-bit
    blocks of its free bits.
    """
    masks = [_signed(m) for m in _masks(blocks, max_bits)]
    filed = _filed(prints, F.array(*[F.lit(m) for m in masks]))
    sizes = filed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
    filed = filed.join(sizes, ["mask", "value"])
    finer = F.create_map(*[F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)) for m in masks
                           for x in (m, [_signed(f) for f in _masks(8, max_bits, ~m & (1 << 64) - 1)])])
    small = filed.where(F.col("n") <= largest_file).select("fingerprint", "mask", "value")
    large = _filed(filed.where(F.col("n") > largest_file).select("fingerprint", F.col("mask").alias("m")), finer[F.col("m")])
    files = small.union(large)
    return (files.repartition("mask", "value").sortWithinPartitions("mask", "value", "fingerprint")
            .mapInArrow(_linked_rows(max_bits), "a long, b long"))


def mark_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every row with its ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.

    Texts without words have fingerprint zero and link like any other. Null
    ids count only where a group has no other: its component_id is then null.
    """
    shared_dir(documents.sparkSession)
    key = text_key(F.col(text_column))
    texts = (documents.select(key.alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .mapInArrow(_fingerprint_rows(shingle_words), f"key struct<a:long,b:long>, id {type_of(documents, id_column)}, fingerprint long")
             .groupBy("key", "fingerprint").agg(F.min("id").alias("id")).checkpoint())
    prints = texts.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    rooted = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    per_text = (texts.select("key", "fingerprint").join(rooted.join(smallest, "root"), "fingerprint")
                .select("key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
    rows = documents.select(row_of(documents, ADDED).alias("row"), key.alias("key"))
    return rows.join(per_text, "key").select("row.*", "fingerprint", "component_id")


def drop_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with one row left of each group: the one of smallest id.
    Groups without any id keep a row for each fingerprint."""
    marked = mark_near_copies(documents, id_column, text_column, shingle_words, max_bits)
    nameless = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    return (marked.where(F.col(id_column).eqNullSafe(F.col("component_id")))
            .withColumn("fingerprint", nameless).dropDuplicates(["component_id", "fingerprint"])
            .select(*kept_columns(documents, ADDED)))

"""Removing byte passages that stand in the corpus more than once.

A string of ``length`` bytes is repeated if it starts at another place too,
in the same text or another; every byte that a repeated string covers goes.

To compare texts without bringing them together, each string is filed under
an anchor: of the shorter strings inside it, the one of smallest hash. Equal
strings have equal anchors. Neighbouring strings mostly share theirs and travel
as one stretch of text. A stretch that recurs word for word is repeated
throughout; stretches that share an anchor but differ somewhere are searched
with a Burrows-Wheeler transform (see ``passages``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.keys import row_of, text_key
from farebox.llm.passages import repeated_starts

LENGTH = 200
ANCHOR = 64
#: Bytes of text hashed, and indexed, at a time.
BLOCK = 1 << 18
ADDED = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
KEY = "key struct<a:long,b:long>"

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def stretches(data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The stretches of texts laid end to end: anchor hash, fingerprint,
    start, size, and how far into the stretch its anchor stands."""
    n, width = len(data) - anchor + 1, length - anchor + 1
    if n < width:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    words = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1)).copy().view(np.uint64).ravel()
    hashes = np.zeros(n, np.uint64)
    for at in range(0, anchor, 8):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX + words[at:at + n] * np.uint64(_BASE)
    hashes = (hashes ^ hashes >> np.uint64(31)) * _MIX
    hashes ^= hashes >> np.uint64(32)
    # The smallest hash of each window, with its place in the low bits.
    place_bits = np.uint64((1 << 24) - 1)
    least, size = hashes & ~place_bits | np.arange(n, dtype=np.uint64), 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n - width + 1], least[width - size:])
    place = (least & place_bits).astype(np.int64)
    # A string that reaches into the next text is none.
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(place)]
    whole = np.arange(length, length + len(place)) <= ends[text]
    new = np.append(True, (np.diff(place) != 0) | (np.diff(text) != 0) | (np.diff(whole) != 0))
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(place)) + length - 1
    starts, stops = starts[whole[starts]], stops[whole[starts]]
    up, down = _power_table(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_random[data] * up[:len(data)])])
    prints = (sums[stops] - sums[starts]) * down[starts]
    prints ^= prints >> np.uint64(32)
    return hashes[place[starts]].view(np.int64), prints.view(np.int64), starts, stops - starts, place[starts] - starts


def _anchored(length: int, anchor: int):
    """The stretches of each text. Long texts are cut into overlapping
    segments, so that no string is lost."""
    def segments(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        for row, text in enumerate(batch["text"].cast(pa.binary())):
            text = text.as_py()
            for at in range(0, max(len(text) - length + 1, 0), BLOCK):
                yield row, at, text[at:at + BLOCK + length - 1]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for segment in segments(batch):
                held.append(segment)
                size += len(segment[2])
                if size >= BLOCK:
                    yield found(batch, held)
                    held, size = [], 0
            if held:
                yield found(batch, held)

    def found(batch: pa.RecordBatch, held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        row, offset = (np.array([s[i] for s in held]) for i in (0, 1))
        ends = np.cumsum([len(s[2]) for s in held])
        anchors, prints, starts, sizes, centres = stretches(
            np.frombuffer(b"".join(s[2] for s in held), np.uint8), ends, length, anchor)
        of = np.searchsorted(ends, starts, side="right")
        begins = np.concatenate([[0], ends[:-1]])
        take = pa.array(row[of] if len(of) else np.empty(0, np.int64))
        return pa.RecordBatch.from_arrays(
            [batch["key"].take(take), batch["copies"].take(take), pa.array(anchors), pa.array(prints),
             pa.array(starts - begins[of] + offset[of] if len(of) else starts, pa.int64()),
             pa.array(sizes, pa.int32()), pa.array(centres, pa.int32())],
            ["key", "copies", "anchor", "print", "start", "size", "centre"])
    return rows


def _joined(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans' union, as few spans; touching ones join."""
    start = stop = None
    for a, b in sorted(spans):
        if stop is None or a > stop:
            if stop is not None:
                yield start, stop
            start, stop = a, b
        stop = max(stop, b)
    if stop is not None:
        yield start, stop


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches to compare, and the spans of recurring
    ones, which have no bytes and pass through the search as they are."""
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    for batch in batches:
        texts, out = batch["text"].cast(pa.binary()), []
        for row, marks in enumerate(batch["marks"]):
            marks, text = marks.as_py(), texts[row].as_py()
            out += [(row, m["anchor"], m["start"], 0, m["centre"], m["weight"], text[m["start"]:m["start"] + m["size"]])
                    for m in marks if m["compare"]]
            again = _joined([(m["start"], m["start"] + m["size"]) for m in marks if m["weight"] > 1])
            out += [(row, marks[0]["anchor"], start, stop, 0, 0, None) for start, stop in again]
        rows, *columns = zip(*out) if out else ((),) * 7
        yield pa.RecordBatch.from_arrays(
            [batch["key"].take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
            ["key", "anchor", "start", "stop", "centre", "weight", "stretch"])


def _related(group: list[tuple[int, int, int, bytes]], low: int, high: int, length: int) -> Iterator[tuple[bool, list]]:
    """Lists of (row, first start, last start + 1): strings whose anchor stands
    ``low`` to ``high`` bytes in and that may be repeated, as the bytes common
    to all these strings of a stretch recur. A list too large to index is cut
    further, in the end down to single strings, which are then equal for sure."""
    alike = defaultdict(list)
    for member in group:
        _, centre, _, stretch = member
        first, last = max(0, centre - high + 1), min(len(stretch) - length + 1, centre - low + 1)
        if first < last:
            alike[stretch[centre - low:centre - high + 1 + length]].append((member, first, last))
    for members in alike.values():
        if len(members) == 1 or all(m[2] > 1 for m, _, _ in members):
            continue
        if high - low == 1 or sum(last - first + length for _, first, last in members) <= BLOCK:
            yield high - low == 1, [(m[0], first, last) for m, first, last in members]
        else:
            middle, some = (low + high) // 2, [m for m, _, _ in members]
            yield from _related(some, low, middle, length)
            yield from _related(some, middle, high, length)


def _searched(length: int, anchor: int):
    """Repeated strings of stretches sorted by anchor, as (key, start, stop)."""
    width = length - anchor + 1

    def search(held: pa.Table) -> pa.RecordBatch:
        held = held.filter(pc.greater(held["weight"], 0))
        anchors, begins = held["anchor"].to_numpy(), held["start"].to_numpy()
        weights, texts = held["weight"].to_pylist(), held["stretch"].to_pylist()
        members = list(zip(range(len(held)), held["centre"].to_pylist(), weights, texts))
        edges = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1, [len(anchors)]]).tolist()
        found: list[tuple[int, int, int]] = []
        waiting: list[tuple[int, int, int]] = []

        def settle() -> None:
            hits = repeated_starts([texts[r][a:b - 1 + length] for r, a, b in waiting], [weights[r] for r, _, _ in waiting], length)
            for (row, first, _), hit in zip(waiting, hits):
                if weights[row] == 1 and hit.any():
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))) + first
                    found.extend((row, a, b) for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()))
            waiting.clear()

        size = 0
        for a, b in zip(edges, edges[1:]):
            for low, high in ((0, width // 2), (width // 2, width)):
                for sure, pieces in _related(members[a:b], low, high, length):
                    if sure:
                        found.extend(pieces)
                        continue
                    waiting += pieces
                    size += sum(last - first + length for _, first, last in pieces)
                    if size >= BLOCK:
                        settle()
                        size = 0
        if waiting:
            settle()
        rows, starts, stops = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays(
            [held["key"].combine_chunks().take(pa.array(rows)), pa.array(begins[rows] + starts),
             pa.array(begins[rows] + stops + length - 1)], ["key", "start", "stop"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            yield batch.filter(pc.equal(batch["weight"], 0)).select(["key", "start", "stop"])
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            anchors = held["anchor"].to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if last:
                yield search(held.slice(0, last))
                held = held.slice(last)
        if held:
            yield search(held)
    return rows


def _cut(length: int):
    """Takes the repeated spans out of each text. Of a text that has copies all
    strings are repeated."""
    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_bytes:binary>")
    def cut(texts: pa.Array, copies: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, n, found in zip(texts.cast(pa.binary()), copies.to_pylist(), spans):
            text, at, kept, runs = text.as_py(), 0, [], 0
            whole = [(0, len(text))] if n > 1 and len(text) >= length else None
            for start, stop in whole or _joined([(s["start"], s["stop"]) for s in found.as_py() or ()]):
                kept.append(text[at:start])
                at, runs = stop, runs + 1
            kept.append(text[at:])
            left = b"".join(kept)
            out.append((len(text), len(text) - len(left), runs, left))
        columns = zip(*out) if out else ((),) * 4
        return pa.StructArray.from_arrays([*map(pa.array, columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ADDED)
    return cut


def remove_repeats(documents: DataFrame, text_column: str = "text", length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Every row with ``kept_bytes``, what is left of its text's UTF-8 bytes,
    ``n_bytes`` before, ``n_removed``, and ``n_spans`` removed runs.

    Strings are judged on the input, not on what is left, and all places of a
    repeated string go. Null texts are empty; texts shorter than ``length``
    stay whole, and texts that occur twice go whole otherwise.
    """
    # Nullable like a key that comes back from a Python worker: joins of the two then need no cast, nor a shuffle for it.
    key = text_key(F.col(text_column)).cast("struct<a:bigint,b:bigint>")
    # All that reads the texts reads this one shuffle of them, so each use needs all three columns.
    texts = (documents.select(key.alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .groupBy("key").agg(F.max("text").alias("text"), F.count("*").alias("copies")))
    filed = texts.mapInArrow(_anchored(length, anchor), f"{KEY}, copies long, anchor long, print long, start long, size int, centre int")
    same, related = Window.partitionBy("anchor", "print"), Window.partitionBy("anchor")
    counted = (filed.repartition("anchor")
               .withColumns({"n": F.sum("copies").over(same), "turn": F.row_number().over(same.orderBy("start"))})
               .withColumns({"fewest": F.min("n").over(related), "least": F.min("print").over(related), "most": F.max("print").over(related)}))
    # Of equal stretches one is enough to compare the others with.
    compare = F.expr("least != most and fewest = 1 and turn = 1")
    marks = (counted.where((F.col("n") > 1) & (F.col("copies") == 1) | compare).groupBy("key")
             .agg(F.collect_list(F.struct("anchor", "start", "size", "centre", F.least("n", F.lit(2)).cast("int").alias("weight"),
                                         compare.alias("compare"))).alias("marks")))
    spans = (texts.join(marks, "key")
             .mapInArrow(_fetched, f"{KEY}, anchor long, start long, stop long, centre int, weight int, stretch binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_searched(length, anchor), f"{KEY}, start long, stop long")
             .groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    # The texts stay where their shuffle put them; only the other columns in use move to them.
    rows = documents.select(row_of(documents, ADDED).alias("row"), key.alias("key"))
    found = rows.join(texts.join(spans, "key", "left"), "key")
    return found.select("row", _cut(length)("text", "copies", "spans").alias("cut")).select("row.*", "cut.*")

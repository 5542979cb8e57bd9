"""Nearest vectors by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each shifted against the others, so that close vectors are likely to
stand close on one of them. Spark range-partitions each order; a query looks
at the window of keys around it, and the windows' finds merge.

The windows give each query a distance that its k-th neighbour can't exceed.
An exact pass then deals all vectors to shelves of a bounded size, one task
each, and the queries stream past every shelf. A shelf is held in blocks cut
from the first curve: a block whose enclosing ball lies beyond that distance is
passed over, and elsewhere only vectors within it are ranked. Where vectors have
structure, few blocks are left; where they have none, the result is still exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

CURVES = 4
PROJECTED, BITS = 8, 7
#: Neighbours on each side of a query on a curve.
REACH = 128
#: Vectors of a block, and queries compared with it at once.
BLOCK_ROWS, ASKED_ROWS = 4096, 256
#: Vectors of a shelf, as bytes of their components in double precision.
SHELF_BYTES = 1 << 27
PAIR = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer cells (rows by dimensions)."""
    x = cells.T.astype(np.int64).copy()
    bit = 1 << bits - 1
    while bit > 1:
        low = bit - 1
        for axis in x:
            inverted = (axis & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swapped)
            axis ^= swapped
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for i in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> i & 1, (1 << i) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for i in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> i & 1
    return keys


def usable(vector: Column) -> Column:
    """True for vectors with a non-zero component and without null, NaN or
    infinite ones."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pairs(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(ids, pa.int64()),
                                       pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])


def _on_curves(centre: np.ndarray, spread: float, curves: Sequence[int] = range(CURVES)):
    """Copies each vector to the given curves, with its key there."""
    random = np.random.default_rng(11)
    turns = [np.linalg.qr(random.normal(size=(len(centre), len(centre))))[0][:, :PROJECTED] for _ in range(CURVES)]
    shifts = random.uniform(0, 1, (CURVES, turns[0].shape[1]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"]) - centre
            for curve in curves:
                # Eight standard deviations span the cells; the shift moves them by up to one.
                placed = (vectors @ turns[curve] / spread + 4 + shifts[curve]) / 9 * (1 << BITS)
                keys = hilbert_keys(np.clip(placed, 0, (1 << BITS) - 1).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve, np.int32)), pa.array(keys), batch["vec_id"], batch["is_query"],
                     batch["vector"]], ["curve", "key", "vec_id", "is_query", "vector"])
    return rows


def _window_pairs(k: int):
    """For rows in curve order, each query's nearest within its window."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        searched = 0

        def search(table: pa.Table, first: int, last: int) -> pa.RecordBatch:
            table = table.combine_chunks()
            curve, ids = table["curve"].to_numpy(), table["vec_id"].to_numpy()
            vectors, found = _matrix(table["vector"].combine_chunks()), []
            for at in np.flatnonzero(table["is_query"].to_numpy()[first:last]) + first:
                near = np.arange(max(0, at - REACH), min(len(ids), at + REACH + 1))
                near = near[(curve[near] == curve[at]) & (ids[near] != ids[at])]
                scores = np.sqrt(((vectors[near] - vectors[at]) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], scores))[:k]
                found.append((np.full(len(best), ids[at]), ids[near][best], scores[best]))
            return _pairs(*(np.concatenate(c) for c in zip(*found))) if found else _pairs([], [], [])

        for batch in batches:
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            # Rows whose window may go on in the next batch wait for it.
            ready = max(searched, len(held) - REACH)
            yield search(held, searched, ready)
            drop = max(0, ready - REACH)
            held, searched = held.slice(drop), ready - drop
        if held:
            yield search(held, searched, len(held))
    return rows


class _Block:
    """Some vectors of a shelf and the ball around them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.squares = (vectors ** 2).sum(axis=1)
        self.centre = vectors.mean(axis=0)
        self.radius = np.sqrt(((vectors - self.centre) ** 2).sum(axis=1).max())

    def near(self, ids: np.ndarray, asked: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
        """(query positions, ids, scores): up to k of the nearest vectors within each query's bound."""
        reach = np.sqrt(((asked - self.centre) ** 2).sum(axis=1)) - self.radius
        rows = np.flatnonzero(reach <= bounds * (1 + 1e-9) + 1e-12)
        if not len(rows):
            return []
        own = (asked[rows] ** 2).sum(axis=1)
        # Squared distances as a matrix product, less the query's own square. Rounding may
        # blur them by so much; which vectors are in is settled by their exact distances.
        blur = 8 * (asked.shape[1] + 4) * np.finfo(float).eps * (own + self.squares.max())
        limits = bounds[rows] ** 2 * (1 + 1e-9) - own + blur
        beyond = self.squares - 2 * (asked[rows] @ self.vectors.T) > limits[:, None]
        at, of = np.nonzero(~beyond)
        found = []
        for start in range(0, len(at), 1 << 16):
            query, vector = rows[at[start:start + (1 << 16)]], of[start:start + (1 << 16)]
            other = self.ids[vector] != ids[query]
            query, vector = query[other], vector[other]
            scores = np.sqrt(((self.vectors[vector] - asked[query]) ** 2).sum(axis=1))
            found.append(_first_of_each(query, self.ids[vector], scores, k))
        return found


def _first_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, scores, query))
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], ids[order][first], scores[order][first]


def _shelf_pairs(k: int):
    """The nearest of each shelf for each query. A shelf's vectors come first,
    then the queries, of which a few are held at a time."""
    def search(shelf: list[_Block], part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, asked, bounds = part["vec_id"].to_numpy(), _matrix(part["vector"]), part["bound"].to_numpy()
        for at in range(0, len(part), ASKED_ROWS):
            some = slice(at, at + ASKED_ROWS)
            found = [f for block in shelf for f in block.near(ids[some], asked[some], bounds[some], k)]
            if found:
                query, near, scores = _first_of_each(*(np.concatenate(c) for c in zip(*found)), k)
                yield _pairs(ids[some][query], near, scores)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shelf = None, []
        for batch in batches:
            shelves, asks = batch["shelf"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((np.diff(shelves) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in pairwise([0, *turns.tolist(), len(batch)]):
                if start == end:
                    continue
                if shelves[start] != current:
                    current, shelf = shelves[start], []
                if asks[start]:
                    yield from search(shelf, batch.slice(start, end - start))
                    continue
                for at in range(start, end, BLOCK_ROWS):
                    part = batch.slice(at, min(BLOCK_ROWS, end - at))
                    shelf.append(_Block(part["vec_id"].to_numpy().copy(), _matrix(part["vector"])))
    return rows


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def window_neighbours(placed: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score, rank) from the curves' windows alone."""
    width = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(width, "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    return _nearest(ordered.mapInArrow(_window_pairs(k), PAIR), k)


class _Placed:
    """Usable vectors of the most common length, and where curves put them."""

    def __init__(self, rows: DataFrame, kind: str, length: int, count: int):
        self.rows, self.kind, self.length, self.count = rows, kind, length, count
        spread = (rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis")
                  .agg(F.mean("x").alias("mean"), F.stddev_pop("x").alias("spread")).orderBy("axis").toPandas())
        self.centre = spread["mean"].to_numpy()
        self.width = float(np.sqrt((spread["spread"] ** 2).mean())) or 1.0

    def on_curves(self, curves: Sequence[int] = range(CURVES)) -> DataFrame:
        """(curve, key, vec_id, is_query, vector)"""
        return self.rows.mapInArrow(_on_curves(self.centre, self.width, curves),
                                    f"curve int, key long, vec_id long, is_query boolean, vector {self.kind}")


def place_vectors(vectors: DataFrame, is_query: Column, id_column: str, vector_column: str) -> _Placed | None:
    """All usable vectors that have the most common number of components; None if there are none."""
    # Single precision stays as it is until distances are taken: half as much to shuffle.
    kind = "array<float>" if isinstance(vectors.select(vector_column).schema[0].dataType.elementType, FloatType) else "array<double>"
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          F.col(vector_column).cast(kind).alias("vector")).where(usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return common and _Placed(rows.where(F.size("vector") == common["n"]), kind, common["n"], common["count"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other vectors by Euclidean distance:
    query_id, rank (from 1), vec_id, score; ties go to the smaller id.

    ``is_query`` marks the rows to search for. Vectors that are null, zero,
    hold null or non-finite components or have an uncommon length take no
    part. Rows with a repeated id count as one vector per distinct distance.
    """
    spark = vectors.sparkSession
    placed = place_vectors(vectors, is_query, id_column, vector_column)
    if placed is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = window_neighbours(placed.on_curves(), k)
    # A query with fewer finds than asked for has no bound yet.
    bounds = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("bound"))
    # As many shelves as their size asks for, and enough to keep every core busy.
    shelves = max(-(-placed.count * placed.length * 8 // SHELF_BYTES),
                  min(spark.sparkContext.defaultParallelism, -(-placed.count // BLOCK_ROWS)))
    held = placed.on_curves([0]).select(F.pmod(F.xxhash64("vec_id", "key"), F.lit(shelves)).cast("int").alias("shelf"), F.lit(False).alias("asks"),
                                        "key", "vec_id", F.lit(0.0).alias("bound"), "vector")
    asked = (placed.rows.where("is_query").join(bounds, F.col("vec_id") == F.col("query_id"), "left")
             .select(F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("shelf"), F.lit(True).alias("asks"),
                     F.lit(0).cast("long").alias("key"), "vec_id", F.coalesce("bound", F.lit(float("inf"))).alias("bound"), "vector"))
    pairs = (held.union(asked).repartitionById(shelves, "shelf").sortWithinPartitions("shelf", "asks", "key", "vec_id")
             .mapInArrow(_shelf_pairs(k), PAIR))
    return _nearest(pairs, k).select("query_id", "rank", "vec_id", "score")

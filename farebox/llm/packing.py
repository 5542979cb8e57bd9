"""Packing texts into padded batches.

Texts of similar length share a bucket and are padded to its longest text.
Dynamic programming over the histogram of all lengths picks the buckets that
waste least padding; inside each bucket, batches fill up to a token budget.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.keys import row_key, row_of
from farebox.llm.token_counts import token_count
from farebox.session import new_run_dir

#: Lengths below 2**BIN_BITS are counted one by one, longer ones in bins whose
#: width is at most 1/2**(BIN_BITS-1) of the length: some thousand bins at most.
BIN_BITS = 7
#: Rows that one task numbers at most, on average.
SHARD_ROWS = 100_000
ADDED = ["n_tokens", "padded_tokens", "batch_id", "batch_slot"]


@dataclass(frozen=True)
class Bucket:
    """Texts of ``shortest_bin`` to the bin of ``padded_tokens``."""

    first_bin: int
    last_bin: int
    padded_tokens: int
    rows: int


def count_words(text: Column) -> Column:
    """Words parted by white space; 0 for null and blank texts."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long")


def _length_bin(length: Column) -> Column:
    """A number that grows with the length and is exact for short ones."""
    shift = F.greatest(F.length(F.bin(length)) - BIN_BITS, F.lit(0))
    return (shift * (1 << BIN_BITS - 1) + F.floor(length / F.pow(F.lit(2), shift))).cast("int")


def length_buckets(longest: np.ndarray, rows: np.ndarray, tokens: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The first and last bin of at most ``most`` buckets with the least
    padding in total. ``longest``, ``rows`` and ``tokens`` describe the bins,
    shortest first."""
    n = len(longest)
    before_rows = np.concatenate([[0.0], np.cumsum(rows, dtype=float)])
    before_tokens = np.concatenate([[0.0], np.cumsum(tokens, dtype=float)])
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    starts = []
    for _ in range(min(most, n)):
        new, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        new[0] = 0.0
        for end in range(1, n + 1):
            padding = longest[end - 1] * (before_rows[end] - before_rows[:end]) - (before_tokens[end] - before_tokens[:end])
            cost = best[:end] + padding
            start[end] = int(cost.argmin())
            new[end] = cost[start[end]]
        best = new
        starts.append(start)
    out, end = [], n
    for start in reversed(starts):
        if end:
            out.append((int(start[end]), end - 1))
            end = int(start[end])
    return out[::-1]


def pack_tokens(documents: DataFrame, ranks: dict[bytes, int], budget_tokens: int = 65_536, buckets: int = 16,
                text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """``pack`` with the lengths that ``byte_pairs.encode`` gives the texts.

    The counted rows are stored first, as packing reads them twice and counting
    costs far more than reading.
    """
    kept = documents if keep_text else documents.drop(text_column)
    path = f"{new_run_dir(documents.sparkSession, 'packing')}/lengths"
    documents.select(row_of(kept, ADDED).alias("row"), row_key(documents).alias("key"),
                     token_count(F.col(f"`{text_column}`"), ranks).alias("n_tokens")).write.parquet(path)
    return _packed(documents.sparkSession.read.parquet(path), budget_tokens, buckets)


def plan_buckets(lengths: DataFrame, buckets: int = 16) -> list[Bucket]:
    """The buckets for a column ``n_tokens``, from the histogram of all rows."""
    histogram = (lengths.groupBy(_length_bin(F.col("n_tokens")).alias("bin"))
                 .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("rows"), F.sum("n_tokens").alias("tokens"))
                 .orderBy("bin").toPandas())
    if histogram.empty:
        return []
    columns = [histogram[c].to_numpy() for c in ("longest", "rows", "tokens")]
    return [Bucket(int(histogram.bin[a]), int(histogram.bin[b]), int(columns[0][b]), int(columns[1][a:b + 1].sum()))
            for a, b in length_buckets(*columns, buckets)]


def pack(documents: DataFrame, budget_tokens: int = 65_536, buckets: int = 16, text_column: str = "text",
         n_tokens: Column | None = None) -> DataFrame:
    """Every row with its ``n_tokens``, the length ``padded_tokens`` it is
    padded to, its ``batch_id`` and its place ``batch_slot`` in the batch.

    A batch holds texts of one bucket, at most ``budget_tokens`` with padding;
    a text over the budget is a batch of its own. Empty and null texts have
    length 0 and share the shortest bucket. ``n_tokens`` gives the lengths of
    another tokenizer; words are counted otherwise.
    """
    length = count_words(F.col(f"`{text_column}`")) if n_tokens is None else F.coalesce(n_tokens, F.lit(0)).cast("long")
    return _packed(documents.select(row_of(documents, ADDED).alias("row"), row_key(documents).alias("key"), length.alias("n_tokens")),
                   budget_tokens, buckets)


def _packed(rows: DataFrame, budget_tokens: int, buckets: int) -> DataFrame:
    """Packs rows of (row, key, n_tokens). Equally long texts are ordered by
    the hash of their row, so a task that runs again deals them alike."""
    plan = plan_buckets(rows.select("n_tokens"), buckets)
    if not plan:
        empty = F.lit(None).cast("long")
        return rows.select("row.*", "n_tokens", empty.alias("padded_tokens"), F.lit(None).cast("string").alias("batch_id"),
                           empty.alias("batch_slot"))
    # Each bucket is numbered in shards, so that no task gets a whole large one.
    choices = F.array(*[F.struct(F.lit(i).alias("bucket"), F.lit(b.last_bin).alias("last"),
                                 F.lit(b.padded_tokens).cast("long").alias("padded"),
                                 F.lit(max(1, budget_tokens // max(1, b.padded_tokens))).cast("long").alias("batch_rows"),
                                 F.lit(-(-b.rows // SHARD_ROWS)).alias("shards")) for i, b in enumerate(plan)])
    first = F.element_at(F.filter(choices, lambda b: b["last"] >= F.col("bin")), 1)
    placed = (rows.withColumn("bin", _length_bin(F.col("n_tokens"))).withColumn("bucket", first)
              .withColumn("shard", F.pmod("key", F.col("bucket.shards"))))
    order = Window.partitionBy("bucket.bucket", "shard").orderBy("n_tokens", "key")
    place = F.row_number().over(order) - 1
    return placed.withColumn("place", place).select(
        "row.*", "n_tokens", F.col("bucket.padded").alias("padded_tokens"),
        F.concat_ws("-", "bucket.bucket", "shard", F.floor(F.col("place") / F.col("bucket.batch_rows"))).alias("batch_id"),
        F.pmod(F.col("place"), F.col("bucket.batch_rows")).alias("batch_slot"))

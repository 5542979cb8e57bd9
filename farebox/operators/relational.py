"""Relational building blocks over trip and zone frames.

Joins from trips to zones broadcast the zone side only after checking its
row count against a bound; a larger side falls back to a shuffled join that
adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``small`` if it holds at most ``max_rows`` rows.

    The check is a count over the small side only (one cheap job). Beyond
    the bound the frame is returned as is and the planner chooses.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def _on(left: DataFrame, right: DataFrame, key: str | tuple[str, str]) -> Column:
    lk, rk = (key, key) if isinstance(key, str) else key
    return left[lk] == right[rk]


def among(columns: Sequence[str], rows: Sequence[Sequence]) -> Column:
    """Whether the columns' values together are one of ``rows``. As a plain
    condition it prunes partitions and row groups."""
    found = F.lit(False)
    for row in rows:
        same = [F.col(c) == F.lit(value) for c, value in zip(columns, row)]
        found = found | reduce(and_, same)
    return found


def join_inner(trips: DataFrame, zones: DataFrame, key: tuple[str, str]) -> DataFrame:
    """Attach zone columns; trips without a matching zone are dropped."""
    z = sized_broadcast(zones)
    return trips.join(z, _on(trips, z, key), "inner")


def join_left(trips: DataFrame, zones: DataFrame, key: tuple[str, str]) -> DataFrame:
    """Attach zone columns; trips without a matching zone get NULL."""
    z = sized_broadcast(zones)
    return trips.join(z, _on(trips, z, key), "left")


def join_anti(trips: DataFrame, zones: DataFrame, key: tuple[str, str]) -> DataFrame:
    """Trips whose key matches no zone (NULL keys included)."""
    z = sized_broadcast(zones)
    return trips.join(z, _on(trips, z, key), "left_anti")


def join_pickup_dropoff(
    trips: DataFrame,
    zones: DataFrame,
    pickup_key: str,
    dropoff_key: str,
    zone_key: str = "LocationID",
    columns: Sequence[str] = ("Borough", "Zone"),
    how: str = "inner",
) -> DataFrame:
    """Join one zone dimension twice, once per trip end.

    Zone columns come out prefixed ``pickup_`` and ``dropoff_`` (lower case).
    """
    z = sized_broadcast(zones.select(zone_key, *columns))
    pu = z.select(F.col(zone_key).alias("_pu_key"),
                  *[F.col(c).alias(f"pickup_{c.lower()}") for c in columns])
    do = z.select(F.col(zone_key).alias("_do_key"),
                  *[F.col(c).alias(f"dropoff_{c.lower()}") for c in columns])
    out = trips.join(pu, trips[pickup_key] == pu["_pu_key"], how)
    out = out.join(do, out[dropoff_key] == do["_do_key"], how)
    return out.drop("_pu_key", "_do_key")


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """``COUNT(*)`` as one row, also on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(col)).alias(name or f"distinct_{col}"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """``SELECT DISTINCT col``; NULL is a value."""
    return df.select(col).distinct()


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str | Column], measures: dict[str, str]) -> DataFrame:
    """One sum per output name; an all-NULL group sums to NULL."""
    return df.groupBy(*keys).agg(*[F.sum(src).alias(out) for out, src in measures.items()])


def global_max(df: DataFrame, expr: Column, name: str) -> DataFrame:
    return df.agg(F.max(expr).alias(name))


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under a total order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most one row per key even when a key
    is hot.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``by``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*by).limit(k)


def bottom_k(df: DataFrame, by: str, k: int, ties: Sequence[Column] = ()) -> DataFrame:
    return df.orderBy(F.col(by).asc(), *ties).limit(k)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

"""Gap-based sessions over event times, distributed across time buckets.

A session of one key is a maximal run of events in which each event follows
the previous one by at most ``gap``. A plain ``lag`` over a window
partitioned by the key would send every event of a hot key to one task.
Instead:

1. events are counted per (key, event time), combined in each task before
   the shuffle, so repeated or simultaneous events of a hot key travel as
   one weighted row; a time bucket then holds at most one row per distinct
   instant, however many events share it;
2. the weighted instants are cut into segments inside (key, time bucket)
   partitions, which spreads a hot key over as many tasks as it has
   buckets;
3. the few segments per key are merged across bucket edges by a second,
   small window.

The segment frame is grouped on columns that include the bucket keys, so it
reuses the bucket shuffle's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int,
               bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per ``key`` over timestamp column ``ts``.

    Output columns: ``key``, ``window_start`` (first event time),
    ``window_end`` (last event time plus the gap) and ``num_trips``.
    Events exactly ``gap`` apart share a session. NULL keys form their own
    key; rows with a NULL time are ignored.
    """
    gap = int(gap_seconds) * 1_000_000
    width = int(bucket_seconds) * 1_000_000
    ev = (df.select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_t"))
          .filter(F.col("_t").isNotNull())
          .groupBy("_k", "_t").agg(F.count(F.lit(1)).alias("_w"))
          .withColumn("_b", F.floor(F.col("_t") / F.lit(width))))

    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    ev = ev.withColumn(
        "_new", F.coalesce((F.col("_t") - F.lag("_t").over(in_bucket)) > gap,
                           F.lit(False)).cast("int"))
    ev = ev.withColumn("_seg", F.sum("_new").over(in_bucket.rowsBetween(_UNBOUNDED, _CURRENT)))
    seg = ev.groupBy("_k", "_b", "_seg").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.sum("_w").alias("_n"))

    per_key = Window.partitionBy("_k").orderBy("_lo")
    seg = seg.withColumn("_prev_hi", F.max("_hi").over(per_key.rowsBetween(_UNBOUNDED, -1)))
    seg = seg.withColumn(
        "_start", F.coalesce((F.col("_lo") - F.col("_prev_hi")) > gap, F.lit(True)).cast("int"))
    seg = seg.withColumn("_sid", F.sum("_start").over(per_key.rowsBetween(_UNBOUNDED, _CURRENT)))

    out = seg.groupBy("_k", "_sid").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("_n"))
    return out.select(
        F.timestamp_micros("_lo").alias("window_start"),
        F.timestamp_micros(F.col("_hi") + gap).alias("window_end"),
        F.col("_k").alias(key),
        F.col("_n").cast("long").alias("num_trips"),
    )


def merge_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """Join sessions of the same ``key`` that touch or overlap, as those of
    separately counted events do. Columns as ``sessionize`` gives them; as
    ``window_end`` lies a gap after the last event, a session that begins by
    then goes on with the one before."""
    per_key = Window.partitionBy(key).orderBy("window_start", "window_end")
    marked = sessions.withColumn("_end", F.max("window_end").over(per_key.rowsBetween(_UNBOUNDED, -1)))
    marked = marked.withColumn("_start", F.coalesce(F.col("window_start") > F.col("_end"), F.lit(True)).cast("int"))
    marked = marked.withColumn("_sid", F.sum("_start").over(per_key.rowsBetween(_UNBOUNDED, _CURRENT)))
    return marked.groupBy(key, "_sid").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
        F.sum("num_trips").alias("num_trips")).select("window_start", "window_end", key, "num_trips")

"""Analytical questions over trips and zones.

Each question is a frame-to-frame function with the question's literals as
parameters. Top-k answers order by every output column, so ties resolve the
same way on every run and partitioning; Spark plans ``orderBy().limit(k)``
as a bounded top-k per task followed by a merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.scalar import duration_seconds, nan_to_null, round_hours
from farebox.operators.clean import filter_on_date, filter_time_range
from farebox.operators.relational import sized_broadcast


def short_trip_count(trips: DataFrame, start: str = "2025-11-01", end: str = "2025-12-01",
                     max_miles: float = 1.0, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips picked up in ``[start, end)`` with distance at most ``max_miles``."""
    t = filter_time_range(trips.select(pickup, "trip_distance"), pickup, start, end)
    t = nan_to_null(t, ["trip_distance"])
    return t.agg(F.count_if(F.col("trip_distance") <= max_miles).alias("short_trips"))


def longest_trip_day(trips: DataFrame, start: str = "2025-11-01", end: str = "2025-12-01",
                     below: float = 100.0, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Pickup day and distance of the longest trip under ``below`` miles; earliest day on ties."""
    t = filter_time_range(trips.select(pickup, "trip_distance"), pickup, start, end)
    t = nan_to_null(t, ["trip_distance"]).filter(F.col("trip_distance") < below)
    t = t.select(F.to_date(pickup).alias("pickup_day"), "trip_distance")
    return t.orderBy(F.col("trip_distance").desc(), F.col("pickup_day").asc()).limit(1)


def top_revenue_zone(trips: DataFrame, zones: DataFrame, day: str = "2025-11-18",
                     pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Zone name with the largest total amount on ``day``; trips without a zone form a NULL zone."""
    t = filter_on_date(trips.select(pickup, "PULocationID", "total_amount"), pickup, day)
    z = sized_broadcast(zones.select("LocationID", "Zone"))
    joined = t.join(z, t["PULocationID"] == z["LocationID"], "left")
    per_zone = joined.groupBy(F.col("Zone").alias("pickup_zone")).agg(
        F.sum("total_amount").alias("total_revenue"))
    return per_zone.orderBy(F.col("total_revenue").desc_nulls_last(),
                            F.col("pickup_zone").asc_nulls_first()).limit(1)


def largest_tip_dropoff(trips: DataFrame, zones: DataFrame, start: str = "2025-11-01",
                        end: str = "2025-12-01", pickup_zone: str | None = None,
                        pickup_zone_id: int = 74,
                        pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Drop-off zone of the largest positive tip among trips from one pickup zone name.

    The zone name defaults to that of ``pickup_zone_id``; every id carrying
    the name qualifies. Both trip ends must match a zone.
    """
    t = filter_time_range(trips.select(pickup, "PULocationID", "DOLocationID", "tip_amount"),
                          pickup, start, end)
    t = nan_to_null(t, ["tip_amount"]).filter(F.col("tip_amount") > 0)
    if pickup_zone is None:
        name = zones.filter(F.col("LocationID") == pickup_zone_id).select("Zone")
    else:
        name = zones.sparkSession.createDataFrame([(pickup_zone,)], "Zone string")
    pick_ids = sized_broadcast(zones.join(name, "Zone", "left_semi").select(
        F.col("LocationID").alias("_pu")))
    drop = sized_broadcast(zones.select(F.col("LocationID").alias("_do"),
                                        F.col("Zone").alias("dropoff_zone")))
    joined = (t.join(pick_ids, t["PULocationID"] == pick_ids["_pu"], "inner")
              .join(drop, t["DOLocationID"] == drop["_do"], "inner"))
    best = joined.select("dropoff_zone", F.col("tip_amount").alias("largest_tip"))
    return best.orderBy(F.col("largest_tip").desc(), F.col("dropoff_zone").asc_nulls_first()).limit(1)


def sample_trips_with_zone(trips: DataFrame, zones: DataFrame, n: int = 5,
                           pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Any ``n`` trips with their pickup zone, to eyeball the trip-zone join."""
    z = sized_broadcast(zones.select("LocationID", "Zone"))
    t = trips.select("VendorID", pickup, "PULocationID")
    return t.join(z, t["PULocationID"] == z["LocationID"], "inner") \
        .select("VendorID", pickup, "Zone").limit(n)


def total_records(table: DataFrame) -> DataFrame:
    """Row count; reads no column values."""
    return table.agg(F.count(F.lit(1)).alias("total_records"))


def distinct_pickup_locations(table: DataFrame) -> DataFrame:
    """Exact count of distinct non-NULL pickup ids; reads one column."""
    return table.select("PULocationID").agg(
        F.count_distinct("PULocationID").alias("distinct_pickup_locations"))


def zero_fare_count(table: DataFrame) -> DataFrame:
    """Trips whose fare is exactly zero (negative zero counts)."""
    return table.select("fare_amount").agg(
        F.count_if(F.col("fare_amount") == 0.0).alias("zero_fares"))


def vendors_in_dropoff_range(table: DataFrame, lo: str = "2024-03-01", hi: str = "2024-03-15",
                             dropoff: str = "tpep_dropoff_datetime",
                             day_col: str | None = None) -> DataFrame:
    """Distinct vendors with drop-off in the closed range ``[lo 00:00:00, hi 00:00:00]``.

    On a table partitioned by drop-off day, pass ``day_col``: the matching
    day predicate lets Spark prune to the partitions in range, which it
    cannot infer from the timestamp predicate alone.
    """
    cond = F.col(dropoff).between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    if day_col is not None:
        cond = cond & F.col(day_col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return table.filter(cond).select("VendorID").distinct()


def trips_on_day(trips: DataFrame, day: str = "2025-11-15",
                 pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips picked up on one calendar day."""
    return filter_on_date(trips.select(pickup), pickup, day).agg(
        F.count(F.lit(1)).alias("trip_count"))


def longest_trip_hours(trips: DataFrame, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Longest duration in hours, rounded half up to two places; no outlier filter."""
    secs = trips.select(duration_seconds(pickup, dropoff).alias("_s"))
    return secs.agg(F.max("_s").alias("_m")).select(round_hours("_m").alias("max_duration_hours"))


def least_frequent_zones(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` zone names with the fewest pickups; zones without pickups never appear."""
    z = sized_broadcast(zones.select("LocationID", "Zone"))
    t = trips.select("PULocationID")
    per_zone = t.join(z, t["PULocationID"] == z["LocationID"], "inner").groupBy("Zone").agg(
        F.count(F.lit(1)).alias("trip_count"))
    return per_zone.orderBy(F.col("trip_count").asc(), F.col("Zone").asc()).limit(k)


def busiest_pickup_windows(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` fullest (window, location) rows; a location may repeat."""
    top = counts.orderBy(F.col("num_trips").desc(), F.col("window_start").asc(),
                         F.col("PULocationID").asc_nulls_first()).limit(k)
    return top.select("PULocationID", "num_trips")


def largest_session(sessions: DataFrame) -> DataFrame:
    """The session with the most trips (not the longest in time)."""
    top = sessions.orderBy(F.col("num_trips").desc(), F.col("window_start").asc(),
                           F.col("PULocationID").asc_nulls_first()).limit(1)
    return top.select("PULocationID", "num_trips")


def top_tip_hour(totals: DataFrame) -> DataFrame:
    """The hour with the largest tip total; all-NULL hours never win."""
    return totals.filter(F.col("total_tip_amount").isNotNull()).orderBy(
        F.col("total_tip_amount").desc(), F.col("window_start").asc()).limit(1)

"""Summaries of monthly files that answer questions without reading trips.

Each monthly file has its own part in a stored summary, under the year and
month of its name, so a reloaded month replaces its part alone. Parts hold
things that can be merged over any months: sketches of distinct values, sketches
of a column's distribution, and totals per zone and day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.scalar import nan_to_null
from farebox.operators.relational import sized_broadcast
from farebox.plans.warehouse import with_file_month
from farebox.schemas import MONEY
from farebox.sinks.lake import replace_period

FILE_MONTH = ["year", "month"]
#: Of 2**14 registers: distinct counts are off by 0.8% (one standard deviation).
DISTINCT_BITS = 14
#: Ranks in a distribution sketch of this size are off by about 0.3 points.
SKETCH_SIZE = 1000
#: Two distributions are compared at this many places of each.
COMPARED = 200


def store_summary(summary: DataFrame, path: str) -> None:
    """Store the parts of the summary's months; other months keep theirs."""
    replace_period(summary, path, FILE_MONTH)


def first_day() -> Column:
    return F.make_date("year", "month", F.lit(1))


def distinct_sketches(trips: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """One row per file month with sketches of its pickup locations and of its
    trip keys (vendor and pickup second, for rows with a vendor)."""
    key = F.when(F.col("VendorID").isNotNull(), F.xxhash64("VendorID", F.date_format(pickup, "yyyy-MM-dd HH:mm:ss")))
    return with_file_month(trips).groupBy(*FILE_MONTH).agg(
        F.hll_sketch_agg("PULocationID", DISTINCT_BITS).alias("pickup_locations"), F.hll_sketch_agg(key, DISTINCT_BITS).alias("trip_keys"))


def distinct_by_range(sketches: DataFrame) -> DataFrame:
    """Distinct values in every run of months, from the months' sketches: one
    merge more for each month that a run grows by."""
    months = sketches.select(first_day().alias("last_month"), "pickup_locations", "trip_keys")
    starts = [r[0] for r in months.select("last_month").distinct().collect()]
    begun = F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("last_month"))
    runs = months.withColumn("first_month", F.explode(begun)) if starts else months.withColumn("first_month", F.col("last_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select("first_month", "last_month", *[
        F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).alias(c) for c in ("pickup_locations", "trip_keys")])


def value_sketches(trips: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file month and column: its rows, its values that are
    neither NULL nor NaN, and a sketch of their distribution."""
    rows = nan_to_null(with_file_month(trips).select(*FILE_MONTH, *columns))
    measures = [x for i, c in enumerate(columns) for x in (
        F.count(c).alias(f"n{i}"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(f"sketch{i}"))]
    whole = rows.groupBy(*FILE_MONTH).agg(F.count("*").alias("n_rows"), *measures)
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"), F.col(f"sketch{i}").alias("sketch"))
                     for i, c in enumerate(columns)])
    return whole.select(*FILE_MONTH, "n_rows", F.inline(each))


def column_drift(sketches: DataFrame) -> DataFrame:
    """Per month and column: the share of missing values, three quantiles, and
    the largest difference between the shares of values up to any point in this
    month and in the latest earlier one that has values."""
    filled = F.when(F.col("n_values") > 0, F.col("sketch"))
    earlier = Window.partitionBy("column_name").orderBy(*FILE_MONTH).rowsBetween(Window.unboundedPreceding, -1)
    both = sketches.withColumn("now", filled).withColumn("before", F.last("now", ignorenulls=True).over(earlier))
    places = F.array(*[F.lit(i / COMPARED) for i in range(COMPARED + 1)])
    drawn = both.withColumns({f"{c}_values": F.when(F.col(c).isNotNull(), F.kll_sketch_get_quantile_double(c, places)) for c in ("now", "before")})

    def share_up_to(point: Column, values: str) -> Column:
        return F.size(F.filter(values, lambda value: value <= point)) / COMPARED

    points = F.array_distinct(F.concat("now_values", "before_values"))
    apart = F.transform(points, lambda point: F.abs(share_up_to(point, "now_values") - share_up_to(point, "before_values")))
    quantiles = [F.when(F.col("now").isNotNull(), F.kll_sketch_get_quantile_double("now", F.lit(share))).alias(name)
                 for name, share in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))]
    return drawn.select(F.date_format(first_day(), "yyyy-MM").alias("month"), "column_name",
                        (1 - F.col("n_values") / F.col("n_rows")).alias("null_share"), *quantiles,
                        F.array_max(apart).alias("drift"))


def zone_day_totals(trips: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips and exact revenue per file month, pickup zone id and pickup date."""
    rows = nan_to_null(with_file_month(trips).select(*FILE_MONTH, "PULocationID", pickup, "total_amount"))
    return rows.groupBy(*FILE_MONTH, "PULocationID", F.to_date(pickup).alias("day")).agg(
        F.count("*").alias("trips"), F.coalesce(F.sum(F.col("total_amount").try_cast(MONEY)), F.lit(0)).cast(MONEY).alias("revenue"))


def running_totals(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone name, for each day with trips: all trips and revenue up to it.
    Zone ids that share borough and name are one zone."""
    named = totals.join(sized_broadcast(zones.select("LocationID", "Borough", "Zone")), F.col("PULocationID") == F.col("LocationID"))
    daily = named.groupBy("Borough", "Zone", "day").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("Borough", "Zone").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("Borough", "Zone", "day", F.sum("trips").over(so_far).alias("trips"),
                        F.sum("revenue").over(so_far).cast(MONEY).alias("revenue"))


def revenue_by_period(running: DataFrame, zones: DataFrame, periods: list[tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Trips and revenue per zone name and period (first and last day, both
    included): the running totals at its end less those before its start.
    Periods may overlap; zones without trips have zeros."""
    spark = running.sparkSession
    wanted = spark.createDataFrame(periods, "first_day date, last_day date").distinct()
    edges = wanted.select("first_day", "last_day", F.inline(F.array(
        F.struct(F.date_sub("first_day", 1).alias("day"), F.lit(-1).alias("sign")), F.struct(F.col("last_day").alias("day"), F.lit(1).alias("sign")))))
    names = zones.select("Borough", "Zone").distinct()
    asked = names.join(F.broadcast(edges))  # every zone has every period's two edges
    none = F.lit(None)
    rows = running.withColumn("sign", none.cast("int")).unionByName(asked, allowMissingColumns=True)
    # A day's total comes before the edges on that day.
    until = Window.partitionBy("Borough", "Zone").orderBy("day", F.col("sign").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = rows.select("Borough", "Zone", "first_day", "last_day", "sign", *[
        (F.coalesce(F.last(c, ignorenulls=True).over(until), F.lit(0)) * F.col("sign")).alias(c) for c in ("trips", "revenue")])
    return at.where("sign is not null").groupBy("first_day", "last_day", "Borough", "Zone").agg(
        F.sum("trips").cast("long").alias("trip_count"), F.sum("revenue").cast(MONEY).alias("revenue"))

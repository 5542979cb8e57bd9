"""Demand and payment profiles over staged trips and the trip fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.jobs.common import table
from farebox.jobs.models import FACT_TRIPS_SQL, STAGED_FHV_SQL, planned_fact_trips, planned_trip_ends
from farebox.plans import fact_reports, models

# Staged 2019 for-hire trips per dispatching base and pickup month.
FHV_BASE_MONTHLY_TRIPS_SQL = f"""
SELECT dispatching_base_num, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trip_count
FROM ({STAGED_FHV_SQL}) GROUP BY 1, 2, 3
"""

# Fact trips and revenue per service and hour of the day.
HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT service_type, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_revenue
FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2
"""

# Yellow rows per monthly file and payment code, with the code's share of the file.
PAYMENT_TYPE_MIX_SQL = """
SELECT source_file, payment_type, CAST(count(*) AS BIGINT) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM yellow_trips GROUP BY source_file, payment_type
"""


# The ten busiest (pickup zone, drop-off zone) routes per service in the trip fact.
TOP_ROUTES_SQL = f"""
SELECT * FROM (
  SELECT service_type,
         CAST(row_number() OVER (PARTITION BY service_type
                                 ORDER BY count(*) DESC, pickup_zone, dropoff_zone) AS INTEGER)
           AS route_rank,
         pickup_zone, dropoff_zone, CAST(count(*) AS BIGINT) AS trip_count
  FROM ({FACT_TRIPS_SQL}) GROUP BY service_type, pickup_zone, dropoff_zone
) WHERE route_rank <= 10
"""


# Percentiles of a known zone's daily pickups over the 731 days of 2024 and 2025.
ZONE_DAILY_DEMAND_PERCENTILES_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
daily AS (SELECT pickup_location_id AS id, CAST(pickup_datetime AS DATE) AS day, count(*) AS n FROM fact GROUP BY 1, 2),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)),
zones AS (SELECT CAST("LocationID" AS BIGINT) AS id, "Borough" AS borough, "Zone" AS zone FROM taxi_zones
          WHERE "Borough" <> 'Unknown'),
ranked AS (SELECT z.id, z.borough, z.zone, list_sort(list(coalesce(daily.n, 0))) AS v
           FROM zones z CROSS JOIN days LEFT JOIN daily ON daily.id = z.id AND daily.day = days.day GROUP BY 1, 2, 3)
SELECT id AS pickup_location_id, borough, zone, v[366] AS p50_pickups, v[658] AS p90_pickups, v[724] AS p99_pickups,
       v[731] AS max_pickups
FROM ranked
"""

# Per service and day, the most trips under way at once and when that was first so.
PEAK_TRIPS_SQL = f"""
WITH trips AS (SELECT service_type, CAST(pickup_datetime AS TIMESTAMP) AS t0, CAST(dropoff_datetime AS TIMESTAMP) AS t1
               FROM ({FACT_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime),
parts AS (SELECT service_type, t0, t1,
                 unnest(range(date_trunc('day', t0)::TIMESTAMP, t1, INTERVAL 1 DAY)) AS day FROM trips),
turns AS (SELECT service_type, day, greatest(t0, day) AS moment, 1 AS change FROM parts
          UNION ALL SELECT service_type, day, t1, -1 FROM parts WHERE t1 < day + INTERVAL 1 DAY),
instants AS (SELECT service_type, day, moment, sum(change) AS change FROM turns GROUP BY 1, 2, 3),
levels AS (SELECT service_type, day, moment, sum(change) OVER (PARTITION BY service_type, day ORDER BY moment) AS n FROM instants)
SELECT service_type, CAST(day AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak_trips, arg_min(moment, (-n, moment)) AS peak_time
FROM levels GROUP BY service_type, day
"""


def fhv_base_monthly_trips(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Staged for-hire trips per dispatching base and pickup month.

    Two bases carry a third of the rows; the count is combined per task
    before the shuffle, so their groups never gather raw rows in one task.
    """
    staged = models.stage_fhv(table(spark, root, "fhv_trips"), year)
    return staged.groupBy(
        "dispatching_base_num",
        F.year("pickup_datetime").alias("pickup_year"),
        F.month("pickup_datetime").alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips and revenue per service and pickup hour of the day (wall clock)."""
    return fact_reports.hourly_profile(planned_fact_trips(spark, root))


def top_routes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest (pickup zone, drop-off zone) routes of each service."""
    return fact_reports.top_routes(planned_trip_ends(spark, root), k)


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per monthly file and payment code, and the code's share of the file.

    The share's window runs over the aggregated rows (a few per file), never
    over trips.
    """
    per_code = table(spark, root, "yellow_trips").groupBy("source_file", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"))
    per_file = Window.partitionBy("source_file")
    return per_code.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(per_file))


def zone_daily_demand_percentiles(spark: SparkSession, root: str, first: str = "2024-01-01",
                                  last: str = "2025-12-31") -> DataFrame:
    """Percentiles of each known zone's daily pickups, for capacity planning."""
    zones = models.known_zones(models.dim_zones(table(spark, root, "taxi_zones")))
    return fact_reports.daily_demand_percentiles(planned_trip_ends(spark, root), zones, first, last)


def zone_demand_forecast(spark: SparkSession, root: str, month: str = "2025-12-01") -> DataFrame:
    """Forecast and actual pickups of each known zone for every day of a month."""
    zones = models.known_zones(models.dim_zones(table(spark, root, "taxi_zones")))
    return fact_reports.demand_forecast(planned_trip_ends(spark, root), zones, month)


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """The most trips of each service under way at once, day by day."""
    return fact_reports.peak_in_progress(planned_trip_ends(spark, root))


# Per zone and day of the trip fact: departures, arrivals and the cabs that must stand there at midnight.
CAB_SHORTFALL_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_TRIPS_SQL}) WHERE dropoff_datetime > pickup_datetime),
m AS (SELECT pickup_location_id AS location_id, pickup_zone AS zone, pickup_datetime AS moment, 1 AS d, 0 AS a FROM f
      UNION ALL SELECT dropoff_location_id, dropoff_zone, dropoff_datetime, 0, 1 FROM f),
s AS (SELECT *, CAST(moment AS DATE) AS day, sum(d - a) OVER (PARTITION BY location_id, CAST(moment AS DATE) ORDER BY moment) AS short FROM m)
SELECT location_id, zone, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(greatest(max(short), 0) AS BIGINT) AS cabs_needed
FROM s GROUP BY 1, 2, 3
"""


def zone_cab_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Free cabs that each zone needs at midnight, to plan moving them overnight."""
    return fact_reports.cab_shortfall(planned_trip_ends(spark, root))


def predict_trip_durations(spark: SparkSession, root: str, month: str = "2025-12-01") -> DataFrame:
    """Predicted and actual minutes of a month's trips, learned from earlier ones."""
    return fact_reports.duration_predictions(planned_fact_trips(spark, root), month)

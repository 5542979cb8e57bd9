"""Data-quality jobs over the raw trip tables and the zone lookup."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import run_dir, table
from farebox.operators.clean import drop_invalid_trips as keep_valid_trips
from farebox.operators.quality import (
    check_accepted_values,
    duplicate_keys,
    profile_columns,
    shared_names,
    stray_rows_per_file,
)
from farebox.schemas import YELLOW_RAW

log = logging.getLogger("farebox")

# Name, type and NULL count of every yellow column (NaN is a value).
YELLOW_COLUMN_PROFILE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{f.name}', '{f.dataType.simpleString()}')"
    for i, f in enumerate(YELLOW_RAW.fields)
) + ") c(ordinal, column_name, data_type) JOIN (SELECT * FROM (UNPIVOT (SELECT " + ", ".join(
    f'CAST(count(*) - count("{f.name}") AS BIGINT) AS "{f.name}"' for f in YELLOW_RAW.fields
) + " FROM yellow_trips) ON COLUMNS(*) INTO NAME column_name VALUE null_count)) USING (column_name)"

# Green trips with positive distance and total (NaN and NULL fail).
VALID_GREEN_TRIPS_SQL = """
SELECT * FROM green_trips
WHERE trip_distance > 0 AND total_amount > 0
  AND CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan' AND CAST(total_amount AS VARCHAR) NOT ILIKE '%nan'
"""

_YELLOW_COLUMNS = ", ".join(f'"{f.name}"' for f in YELLOW_RAW.fields)

# Yellow keys (vendor, pickup second) held by more than one row.
DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT "VendorID", tpep_pickup_datetime, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT {_YELLOW_COLUMNS}, count(*) AS n FROM yellow_trips
      WHERE "VendorID" IS NOT NULL GROUP BY ALL)
GROUP BY "VendorID", tpep_pickup_datetime
HAVING sum(n) > 1
"""

# Yellow payment types outside the four documented codes.
PAYMENT_TYPES_OUTSIDE_LIST_SQL = """
SELECT payment_type AS value, CAST(count(*) AS BIGINT) AS row_count
FROM yellow_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4)
GROUP BY payment_type
"""

_FILE_MONTH = "regexp_extract(source_file, '(\\d{4}-\\d{2})\\.', 1)"

# Per monthly file: rows, rows picked up outside the file's month, pickup range.
STRAY_MONTH_ROWS_SQL = f"""
SELECT service, source_file, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE strftime(pickup, '%Y-%m') <> {_FILE_MONTH}) AS BIGINT)
         AS stray_rows,
       min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup
FROM (SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
      UNION ALL
      SELECT 'green', source_file, lpep_pickup_datetime FROM green_trips)
GROUP BY service, source_file
"""

# Zone names held by two or more location ids.
SHARED_ZONE_NAMES_SQL = """
SELECT "Zone", CAST(count(*) AS BIGINT) AS id_count, min("LocationID") AS min_id,
       max("LocationID") AS max_id
FROM taxi_zones GROUP BY "Zone" HAVING count(*) > 1
"""

# Trip keys (vendor, pickup second) used by both green and yellow raw trips.
CROSS_SERVICE_KEY_COLLISIONS_SQL = """
SELECT g.vendor_id, g.pickup_datetime, g.green_rows, y.yellow_rows
FROM (SELECT "VendorID" AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
             CAST(count(*) AS BIGINT) AS green_rows
      FROM green_trips WHERE "VendorID" IS NOT NULL GROUP BY 1, 2) g
JOIN (SELECT "VendorID" AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
             CAST(count(*) AS BIGINT) AS yellow_rows
      FROM yellow_trips WHERE "VendorID" IS NOT NULL GROUP BY 1, 2) y
USING (vendor_id, pickup_datetime)
"""


def profile_trip_columns(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and NULL count of every yellow column, in one pass."""
    return profile_columns(table(spark, root, "yellow_trips"))


def drop_invalid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Land green trips with positive distance and total; log how many were dropped.

    The drops are counted by an observation on the same pass that writes
    the kept rows; the kept rows are returned read back from the landing.
    """
    kept, obs = keep_valid_trips(table(spark, root, "green_trips"))
    path = f"{run_dir(spark, 'valid_green_trips')}/valid"
    kept.write.mode("overwrite").parquet(path)
    metrics = obs.get
    log.info("dropped %s of %s green trips as invalid", metrics["dropped_rows"],
             metrics["input_rows"])
    return spark.read.parquet(path)


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Yellow (vendor, pickup second) keys held by more than one row."""
    y = table(spark, root, "yellow_trips").filter(F.col("VendorID").isNotNull())
    return duplicate_keys(y, ["VendorID", "tpep_pickup_datetime"], y.columns)


def code_values_outside_list(spark: SparkSession, root: str, column: str = "payment_type",
                             accepted: tuple[int, ...] = (1, 2, 3, 4),
                             table_name: str = "yellow_trips") -> DataFrame:
    """Values of a code column outside its accepted list, with row counts."""
    return check_accepted_values(table(spark, root, table_name), column, accepted)


def stray_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file, rows picked up outside the file's own month."""
    yellow = stray_rows_per_file(table(spark, root, "yellow_trips"), "yellow",
                                 "tpep_pickup_datetime")
    green = stray_rows_per_file(table(spark, root, "green_trips"), "green",
                                "lpep_pickup_datetime")
    return yellow.unionByName(green)


def shared_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Zone names carried by more than one location id."""
    return shared_names(table(spark, root, "taxi_zones"))


def cross_service_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys used by both green and yellow raw trips, with rows per service.

    Each side is aggregated per key before the join, so the join sees one
    row per key and service however many copies a key has.
    """
    g = (table(spark, root, "green_trips").filter(F.col("VendorID").isNotNull())
         .groupBy(F.col("VendorID").alias("vendor_id"),
                  F.col("lpep_pickup_datetime").alias("pickup_datetime"))
         .agg(F.count(F.lit(1)).alias("green_rows")))
    y = (table(spark, root, "yellow_trips").filter(F.col("VendorID").isNotNull())
         .groupBy(F.col("VendorID").alias("vendor_id"),
                  F.col("tpep_pickup_datetime").alias("pickup_datetime"))
         .agg(F.count(F.lit(1)).alias("yellow_rows")))
    return g.join(y, ["vendor_id", "pickup_datetime"]).select(
        "vendor_id", "pickup_datetime", "green_rows", "yellow_rows")


def approx_distinct_trip_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct yellow (vendor, pickup second) keys.

    One pass with a fixed-size sketch per task and no shuffle of keys;
    standard error ``rsd`` (1%) keeps the estimate well within 5%.
    """
    y = table(spark, root, "yellow_trips").filter(F.col("VendorID").isNotNull())
    key = F.struct("VendorID", "tpep_pickup_datetime")
    return y.agg(F.approx_count_distinct(key, rsd).alias("approx_distinct_keys"))

"""Jobs that answer from stored monthly summaries or from a layout for filters."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import run_dir, table
from farebox.plans import layout, summaries
from farebox.sinks.lake import replace_table, stored_table


def periods_of(years: tuple[int, ...] = (2024, 2025)) -> list[tuple[datetime.date, datetime.date]]:
    """Every calendar month, quarter and year of the given years."""
    def period(year: int, first: int, months: int) -> tuple[datetime.date, datetime.date]:
        last = first + months - 1
        return datetime.date(year, first, 1), datetime.date(year, last, calendar.monthrange(year, last)[1])

    return [period(year, first, months) for year in years for months in (1, 3, 12) for first in range(1, 13, months)]


# Trips and revenue of every zone name in every month, quarter and year of 2024 and 2025.
ZONE_REVENUE_SQL = f"""
WITH p(first_day, last_day) AS (VALUES {", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in periods_of())}),
t AS (SELECT CAST(lpep_pickup_datetime AS DATE) AS day, z."Borough", z."Zone",
             CASE WHEN CAST(total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(total_amount AS DECIMAL(38,9)) END AS amount
      FROM green_trips JOIN taxi_zones z ON "PULocationID" = z."LocationID")
SELECT p.first_day, p.last_day, n."Borough", n."Zone", CAST(count(t.day) AS BIGINT) AS trip_count, coalesce(sum(t.amount), 0) AS revenue
FROM p CROSS JOIN (SELECT DISTINCT "Borough", "Zone" FROM taxi_zones) n
LEFT JOIN t ON t."Borough" IS NOT DISTINCT FROM n."Borough" AND t."Zone" = n."Zone" AND t.day BETWEEN p.first_day AND p.last_day
GROUP BY ALL
"""


def distinct_counts_by_month_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup locations and trip keys of every run of monthly files,
    estimated from one stored summary per month."""
    path = f"{run_dir(spark, 'distinct_sketches')}/months"
    summaries.store_summary(summaries.distinct_sketches(table(spark, root, "yellow_trips")), path)
    return summaries.distinct_by_range(spark.read.parquet(path))


def monthly_column_drift(spark: SparkSession, root: str) -> DataFrame:
    """How every measure of the yellow files is distributed per month, and how
    far it moved since the month before, from stored summaries."""
    trips, path = table(spark, root, "yellow_trips"), f"{run_dir(spark, 'value_sketches')}/months"
    measures = [c for c, kind in trips.dtypes if kind == "double" and c != "RatecodeID"]
    summaries.store_summary(summaries.value_sketches(trips, measures), path)
    return summaries.column_drift(spark.read.parquet(path))


def zone_revenue_by_period(spark: SparkSession, root: str, periods=None) -> DataFrame:
    """Trips and revenue per pickup zone for any periods, from running totals
    that are stored once and rebuilt from the months' totals on a reload."""
    loc, zones = run_dir(spark, "zone_totals"), table(spark, root, "taxi_zones")
    summaries.store_summary(summaries.zone_day_totals(table(spark, root, "green_trips")), f"{loc}/months")
    replace_table(summaries.running_totals(spark.read.parquet(f"{loc}/months"), zones), "zone_running_totals", f"{loc}/running")
    return summaries.revenue_by_period(stored_table(spark, "zone_running_totals"), zones, periods or periods_of())


def lay_out_trips_for_filters(spark: SparkSession, root: str) -> DataFrame:
    """Store the yellow trips for filters on vendor, pickup zone or drop-off
    day, and report how many rows each filter matches and has to read."""
    path = f"{run_dir(spark, 'filter_layout')}/yellow_trips"
    filters = {"VendorID": F.col("VendorID"), "PULocationID": F.col("PULocationID"), "dropoff_day": F.unix_date(F.to_date("tpep_dropoff_datetime"))}
    layout.write_for_filters(table(spark, root, "yellow_trips"), path, filters)
    found = layout.rows_read(spark, path, filters)
    day = F.date_from_unix_date(F.col("value").cast("int")).cast("string")
    text = F.when(F.col("filter_column") == "dropoff_day", day).otherwise(F.col("value").cast("string"))
    return found.select("filter_column", text.alias("filter_value"), "matching_rows", "read_rows")

"""The yellow warehouse over January to June 2024.

Months are landed as files in a year/month lake, exposed in place as an
external table, copied into a native table and into one partitioned by
drop-off day and clustered by vendor. Questions then read only what they
need: a count reads the file name alone, a distinct count one column more,
and the drop-off range query only the day partitions in range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import YELLOW_HALF_YEAR_FILES, of_files, run_dir, table
from farebox.plans import questions as q
from farebox.plans.warehouse import build_yellow_tables
from farebox.sinks.lake import write_clustered

_FILES = ", ".join(f"'{f}'" for f in YELLOW_HALF_YEAR_FILES)
_HALF_YEAR = f"(SELECT * FROM yellow_trips WHERE source_file IN ({_FILES}))"

# Rows of the six January-June 2024 yellow files.
TOTAL_RECORDS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_records FROM {_HALF_YEAR}"

# Distinct non-NULL pickup ids of the six files.
DISTINCT_PICKUP_LOCATIONS_SQL = f"""
SELECT CAST(count(DISTINCT "PULocationID") AS BIGINT) AS distinct_pickup_locations FROM {_HALF_YEAR}
"""

# Trips of the six files with a fare of exactly zero.
ZERO_FARES_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fares FROM {_HALF_YEAR}
"""

# Distinct vendors with drop-off from 2024-03-01 00:00:00 to 2024-03-15 00:00:00 inclusive.
VENDORS_IN_DROPOFF_RANGE_SQL = f"""
SELECT DISTINCT "VendorID" FROM {_HALF_YEAR}
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00'
                                AND TIMESTAMP '2024-03-15 00:00:00'
"""

# Row and distinct pickup counts, the same for each of the three tables.
WAREHOUSE_TABLE_COUNTS_SQL = f"""
SELECT t.table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT "PULocationID") AS BIGINT) AS distinct_pickup_locations
FROM {_HALF_YEAR} y,
     (VALUES ('external_yellow_tripdata'), ('yellow_tripdata_non_partitioned'),
             ('yellow_tripdata_partitioned_clustered')) t(table_name)
GROUP BY t.table_name
"""

# The four half-year answers in one row.
HALF_YEAR_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT "PULocationID") AS BIGINT) AS distinct_pickup_locations,
       CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fares,
       (SELECT list(DISTINCT "VendorID" ORDER BY "VendorID") FROM {_HALF_YEAR}
         WHERE "VendorID" IS NOT NULL AND tpep_dropoff_datetime BETWEEN
               TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00') AS march_vendors,
       (SELECT count(*) > 0 FROM {_HALF_YEAR}
         WHERE "VendorID" IS NULL AND tpep_dropoff_datetime BETWEEN
               TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00')
           AS null_vendor_in_range
FROM {_HALF_YEAR}
"""


def half_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the six monthly files, picked in the scan by their file name."""
    return of_files(table(spark, root, "yellow_trips"), YELLOW_HALF_YEAR_FILES)


def total_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the January-June 2024 yellow files; the count reads no column but the file name."""
    return q.total_records(half_year(spark, root))


def distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct pickup ids of the six months, reading only that column."""
    return q.distinct_pickup_locations(half_year(spark, root))


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Trips of the six months with a fare of exactly zero."""
    return q.zero_fare_count(half_year(spark, root))


def partitioned_half_year(spark: SparkSession, root: str, job: str) -> dict[str, DataFrame]:
    raw = table(spark, root, "yellow_trips")
    return build_yellow_tables(spark, raw, YELLOW_HALF_YEAR_FILES, run_dir(spark, job))


def vendors_in_dropoff_range(spark: SparkSession, root: str, lo: str = "2024-03-01",
                             hi: str = "2024-03-15") -> DataFrame:
    """Distinct vendors with drop-off in ``[lo, hi]``, reading only those day partitions."""
    raw = half_year(spark, root)
    path = f"{run_dir(spark, 'vendors_in_range')}/partitioned"
    write_clustered(raw, path, "tpep_dropoff_datetime", ["VendorID"], day_col="dropoff_day",
                    tie_break=["tpep_pickup_datetime"])
    return q.vendors_in_dropoff_range(spark.read.parquet(path), lo, hi, day_col="dropoff_day")


def build_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the three yellow tables and report their row and distinct pickup counts."""
    tables = partitioned_half_year(spark, root, "warehouse")
    parts = [t.agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_distinct("PULocationID").alias("distinct_pickup_locations"))
             .select(F.lit(name).alias("table_name"), "row_count", "distinct_pickup_locations")
             for name, t in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def yellow_half_year_warehouse_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the three tables and answer the four half-year questions in one row."""
    tables = partitioned_half_year(spark, root, "half_year_report")
    native = tables["yellow_tripdata_non_partitioned"]
    part = tables["yellow_tripdata_partitioned_clustered"]
    in_range = part.filter(
        F.col("tpep_dropoff_datetime").between(F.lit("2024-03-01").cast("timestamp_ntz"),
                                               F.lit("2024-03-15").cast("timestamp_ntz"))
        & F.col("dropoff_day").between(F.lit("2024-03-01").cast("date"),
                                       F.lit("2024-03-15").cast("date")))
    vendors = in_range.agg(
        F.array_sort(F.collect_set("VendorID")).alias("march_vendors"),
        F.max(F.col("VendorID").isNull()).alias("null_vendor_in_range"))
    counts = native.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("PULocationID").alias("distinct_pickup_locations"),
        F.count_if(F.col("fare_amount") == 0.0).alias("zero_fares"))
    one = F.lit(1).alias("_one")
    return counts.select("*", one).join(vendors.select(
        one, F.col("march_vendors"),
        F.coalesce("null_vendor_in_range", F.lit(False)).alias("null_vendor_in_range")),
        "_one").select("total_records", "distinct_pickup_locations", "zero_fares",
                           "march_vendors", "null_vendor_in_range")


def approx_distinct_pickup_locations(spark: SparkSession, root: str,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup ids of the six months (1% standard error)."""
    return half_year(spark, root).agg(F.approx_count_distinct("PULocationID", rsd).alias(
        "approx_distinct_pickup_locations"))

"""Model jobs: staging views, the zone dimension, facts and their reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.common import GREEN_NOVEMBER_FILE, run_dir, table
from farebox.operators.quality import data_test_failures
from farebox.operators.relational import union_all
from farebox.plans import fact_reports, models
from farebox.plans.warehouse import (
    build_models,
    days_of,
    land_months,
    months_holding,
    read_lake,
    restrict_to_days,
    with_file_month,
    write_day_index,
)
from farebox.schemas import STAGED_FHV, STAGED_GREEN, STAGED_YELLOW, TRIP_ENDS, ZONE_COLUMNS
from farebox.sinks.lake import clear_month, create_view, replace_table, write_partitioned, writer_tasks

REVENUE_COLUMNS = ["pickup_date", "Borough", "Zone", "daily_revenue", "total_distance", "trip_count"]

# Revenue, distance and trips per pickup day and zone over raw green trips.
DAILY_ZONE_REVENUE_SQL = """
SELECT CAST(t.lpep_pickup_datetime AS DATE) AS pickup_date, z."Borough" AS "Borough",
       z."Zone" AS "Zone",
       sum(CASE WHEN CAST(t.total_amount AS VARCHAR) ILIKE '%nan' THEN NULL ELSE t.total_amount END) AS daily_revenue,
       sum(CASE WHEN CAST(t.trip_distance AS VARCHAR) ILIKE '%nan' THEN NULL ELSE t.trip_distance END) AS total_distance,
       CAST(count(*) AS BIGINT) AS trip_count
FROM green_trips t JOIN taxi_zones z ON t."PULocationID" = z."LocationID"
GROUP BY 1, 2, 3
"""

# The zone dimension: lookup rows with 'Boro' replaced by 'Green' in service_zone.
ZONE_DIMENSION_SQL = """
SELECT "LocationID" AS locationid, "Borough" AS borough, "Zone" AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""


def _no_nan(c: str) -> str:
    return f'CASE WHEN CAST("{c}" AS VARCHAR) ILIKE \'%nan\' THEN NULL ELSE "{c}" END'


def _as_long(c: str) -> str:
    return f"TRY_CAST(trunc({_no_nan(c)}) AS BIGINT)"


def _as_money(c: str) -> str:
    return f"TRY_CAST({_no_nan(c)} AS DECIMAL(38,9))"


def _survivor_order(columns: list[str]) -> str:
    lead = ["dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    rest = [c for c in columns if c not in lead and c != "trip_id"]
    return ", ".join(f"{c} ASC NULLS FIRST" for c in lead + rest)


def _staged_taxi_sql(raw: str, prefix: str, columns: list[str]) -> str:
    exprs = {
        "trip_id": f"""md5(concat_ws('-', CAST("VendorID" AS VARCHAR),
                       strftime({prefix}_pickup_datetime, '%Y-%m-%d %H:%M:%S')))""",
        "vendor_id": '"VendorID"',
        "rate_code_id": _as_long("RatecodeID"),
        "pickup_location_id": '"PULocationID"',
        "dropoff_location_id": '"DOLocationID"',
        "pickup_datetime": f"{prefix}_pickup_datetime",
        "dropoff_datetime": f"{prefix}_dropoff_datetime",
        "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": _as_long("passenger_count"),
        "trip_type": _as_long("trip_type"),
        "payment_type_id": _as_long("payment_type"),
    }
    select = ",\n    ".join(f"{exprs.get(c) or _as_money(c)} AS {c}" for c in columns)
    return f"""
SELECT * FROM (
  SELECT
    {select}
  FROM {raw} WHERE "VendorID" IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_survivor_order(columns)}) = 1
"""


# Staged green trips: typed, renamed, one row per (vendor, pickup second).
STAGED_GREEN_SQL = _staged_taxi_sql("green_trips", "lpep", STAGED_GREEN)

# Staged yellow trips: typed, renamed, one row per (vendor, pickup second).
STAGED_YELLOW_SQL = _staged_taxi_sql("yellow_trips", "tpep", STAGED_YELLOW)

_WALL_CLOCK = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _fhv_time(c: str) -> str:
    return (f"""CASE WHEN regexp_full_match("{c}", '{_WALL_CLOCK}')
            THEN try_strptime("{c}", '%Y-%m-%d %H:%M:%S') END""")


def _fhv_id(c: str) -> str:
    return (f"""CASE WHEN regexp_full_match("{c}", '-?[0-9]+(\\.0)?')
            THEN TRY_CAST(regexp_extract("{c}", '^(-?[0-9]+)', 1) AS BIGINT) END""")


# Staged for-hire trips of 2019: parsed text, one row per (base, pickup second).
STAGED_FHV_SQL = f"""
SELECT * FROM (
  SELECT md5(concat_ws('-', dispatching_base_num, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')))
           AS trip_id, *
  FROM (
    SELECT dispatching_base_num,
           {_fhv_time("pickup_datetime")} AS pickup_datetime,
           {_fhv_time("dropOff_datetime")} AS dropoff_datetime,
           {_fhv_id("PUlocationID")} AS pickup_location_id,
           {_fhv_id("DOlocationID")} AS dropoff_location_id,
           CAST(CASE WHEN "SR_Flag" IN ('1', '1.0') THEN 1 END AS BIGINT) AS sr_flag,
           "Affiliated_base_number" AS affiliated_base_number
    FROM fhv_trips
  ) WHERE dispatching_base_num IS NOT NULL AND year(pickup_datetime) = 2019
) QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_survivor_order(STAGED_FHV)}) = 1
"""

_KNOWN_ZONES = """(SELECT "LocationID" AS locationid, "Borough" AS borough, "Zone" AS zone
  FROM taxi_zones WHERE "Borough" IS NOT NULL AND "Borough" <> 'Unknown')"""

# The trip fact: staged services by name, both ends in known zones, one row per trip key.
FACT_TRIPS_SQL = f"""
WITH g AS ({STAGED_GREEN_SQL}), y AS ({STAGED_YELLOW_SQL}),
u AS (SELECT *, 'Green' AS service_type FROM g
      UNION ALL BY NAME SELECT *, 'Yellow' AS service_type FROM y)
SELECT {", ".join("u." + c for c in STAGED_GREEN)}, u.service_type,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM u JOIN {_KNOWN_ZONES} pz ON u.pickup_location_id = pz.locationid
       JOIN {_KNOWN_ZONES} dz ON u.dropoff_location_id = dz.locationid
QUALIFY row_number() OVER (PARTITION BY u.trip_id
                           ORDER BY u.pickup_datetime, u.service_type) = 1
"""

# The for-hire fact: staged 2019 for-hire trips with both ends in known zones.
FACT_FHV_TRIPS_SQL = f"""
WITH f AS ({STAGED_FHV_SQL})
SELECT f.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM f JOIN {_KNOWN_ZONES} pz ON f.pickup_location_id = pz.locationid
       JOIN {_KNOWN_ZONES} dz ON f.dropoff_location_id = dz.locationid
"""

# Trips, revenue and distance of the trip fact per service and pickup month.
MONTHLY_SERVICE_REVENUE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS total_revenue,
       CAST(sum(trip_distance) AS DECIMAL(38,9)) AS total_distance
FROM f GROUP BY 1, 2, 3
"""

# Fact trips per (pickup borough, drop-off borough) pair.
BOROUGH_FLOW_COUNTS_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT pickup_borough, dropoff_borough, CAST(count(*) AS BIGINT) AS trip_count
FROM f GROUP BY 1, 2
"""

# Row counts per service through raw, staged and fact layers.
SERVICE_RECONCILIATION_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT 'green' AS service, (SELECT count(*) FROM green_trips)::BIGINT AS raw_rows,
       (SELECT count(*) FROM ({STAGED_GREEN_SQL}))::BIGINT AS staged_rows,
       (SELECT count(*) FROM f WHERE service_type = 'Green')::BIGINT AS fact_rows
UNION ALL
SELECT 'yellow', (SELECT count(*) FROM yellow_trips)::BIGINT,
       (SELECT count(*) FROM ({STAGED_YELLOW_SQL}))::BIGINT,
       (SELECT count(*) FROM f WHERE service_type = 'Yellow')::BIGINT
UNION ALL
SELECT 'fhv', (SELECT count(*) FROM fhv_trips)::BIGINT,
       (SELECT count(*) FROM ({STAGED_FHV_SQL}))::BIGINT,
       (SELECT count(*) FROM ({FACT_FHV_TRIPS_SQL}))::BIGINT
"""


def _models_of(spark: SparkSession, root: str, job: str) -> dict[str, DataFrame]:
    return build_models(
        spark, table(spark, root, "green_trips"), table(spark, root, "yellow_trips"),
        table(spark, root, "fhv_trips"), table(spark, root, "taxi_zones"), run_dir(spark, job))


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_tripdata``."""
    create_view(models.stage_green(table(spark, root, "green_trips")), "stg_green_tripdata")
    return spark.table("stg_green_tripdata")


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_tripdata``."""
    create_view(models.stage_yellow(table(spark, root, "yellow_trips")), "stg_yellow_tripdata")
    return spark.table("stg_yellow_tripdata")


def stage_fhv_trips(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Staged for-hire trips of one pickup year, published as ``stg_fhv_tripdata``."""
    create_view(models.stage_fhv(table(spark, root, "fhv_trips"), year), "stg_fhv_tripdata")
    return spark.table("stg_fhv_tripdata")


def build_zone_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension, written as table ``dim_zones`` (full refresh)."""
    loc = run_dir(spark, "dim_zones")
    replace_table(models.dim_zones(table(spark, root, "taxi_zones")), "dim_zones", loc)
    return spark.read.parquet(loc)


def build_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """The green and yellow trip fact, written as table ``fact_trips``."""
    fact = models.fact_trips(models.stage_green(table(spark, root, "green_trips")),
                             models.stage_yellow(table(spark, root, "yellow_trips")),
                             models.dim_zones(table(spark, root, "taxi_zones")))
    loc = run_dir(spark, "fact_trips")
    replace_table(fact, "fact_trips", loc)
    return spark.read.parquet(loc)


def build_fact_fhv_trips(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """The for-hire trip fact, written as table ``fact_fhv_trips``."""
    fact = models.fact_fhv_trips(models.stage_fhv(table(spark, root, "fhv_trips"), year),
                                 models.dim_zones(table(spark, root, "taxi_zones")))
    loc = run_dir(spark, "fact_fhv_trips")
    replace_table(fact, "fact_fhv_trips", loc)
    return spark.read.parquet(loc)


def daily_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: daily revenue per pickup zone, stored as ``fact_daily_revenue`` by day."""
    rev = models.daily_zone_revenue(table(spark, root, "green_trips"),
                                    table(spark, root, "taxi_zones"))
    loc = run_dir(spark, "fact_daily_revenue")
    write_partitioned(rev, loc, "pickup_date", name="fact_daily_revenue")
    return spark.read.parquet(loc).select(*REVENUE_COLUMNS)


# The declared data tests of every model: (model, test, column, accepted values).
MODEL_TESTS = {
    "taxi_zone_lookup": [("unique", "locationid", None), ("not_null", "locationid", None)],
    "stg_green_tripdata": [("unique", "trip_id", None)] + [
        ("not_null", c, None) for c in ("trip_id", "vendor_id", "pickup_location_id",
                                        "dropoff_location_id")],
    "stg_yellow_tripdata": [("unique", "trip_id", None)] + [
        ("not_null", c, None) for c in ("trip_id", "vendor_id", "pickup_location_id",
                                        "dropoff_location_id")],
    "stg_fhv_tripdata": [("unique", "trip_id", None)] + [
        ("not_null", c, None) for c in ("trip_id", "dispatching_base_num",
                                        "pickup_location_id", "dropoff_location_id")],
    "dim_zones": [("unique", "locationid", None)] + [
        ("not_null", c, None) for c in ("locationid", "borough", "zone", "service_zone")],
    "fact_trips": [("unique", "trip_id", None)] + [
        ("not_null", c, None) for c in ("trip_id", "service_type", "pickup_location_id",
                                        "dropoff_location_id")]
    + [("accepted_values", "service_type", ["Green", "Yellow"])],
    "fact_fhv_trips": [("unique", "trip_id", None)] + [
        ("not_null", c, None) for c in ("trip_id", "dispatching_base_num",
                                        "pickup_location_id", "dropoff_location_id")],
}


_MODEL_SQL = {
    "taxi_zone_lookup": 'SELECT "LocationID" AS locationid FROM taxi_zones',
    "stg_green_tripdata": STAGED_GREEN_SQL,
    "stg_yellow_tripdata": STAGED_YELLOW_SQL,
    "stg_fhv_tripdata": STAGED_FHV_SQL,
    "dim_zones": ZONE_DIMENSION_SQL,
    "fact_trips": FACT_TRIPS_SQL,
    "fact_fhv_trips": FACT_FHV_TRIPS_SQL,
}


def _failures_sql(model: str, test: str, col: str, arg) -> str:
    src = f"({_MODEL_SQL[model]})"
    if test == "unique":
        count = (f"(SELECT count(*) FROM (SELECT {col} FROM {src} WHERE {col} IS NOT NULL "
                 f"GROUP BY {col} HAVING count(*) > 1))")
    elif test == "not_null":
        count = f"(SELECT count(*) FROM {src} WHERE {col} IS NULL)"
    else:
        values = ", ".join(f"'{v}'" for v in arg)
        count = f"(SELECT count(*) FROM {src} WHERE {col} IS NOT NULL AND {col} NOT IN ({values}))"
    return (f"SELECT '{model}' AS model, '{test}' AS test, '{col}' AS column_name, "
            f"CAST({count} AS BIGINT) AS failures")


# Failures of every declared data test over the models.
MODEL_DATA_TESTS_SQL = "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    _failures_sql(m, t, c, a) for m, tests in MODEL_TESTS.items() for t, c, a in tests) + "\n)"


def run_data_tests(frames: dict[str, DataFrame]) -> DataFrame:
    """Every declared test over stored models: failures per test, and whether it passed."""
    parts = [data_test_failures(frames[m], m, [(t, c, a) for t, c, a in tests])
             for m, tests in MODEL_TESTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def run_model_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Build and store every model, then run the 33 declared tests over them."""
    frames = _models_of(spark, root, "models")
    frames["taxi_zone_lookup"] = table(spark, root, "taxi_zones").withColumnRenamed(
        "LocationID", "locationid")
    return run_data_tests(frames)


def planned_fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact as a plan over the raw tables (not stored)."""
    return models.fact_trips(models.stage_green(table(spark, root, "green_trips")),
                             models.stage_yellow(table(spark, root, "yellow_trips")),
                             models.dim_zones(table(spark, root, "taxi_zones")))


def planned_trip_ends(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact's times and places alone: the same trips, with less to
    shuffle. Rows of one trip that tie on these columns are alike in them."""
    return models.fact_trips(models.stage_green(table(spark, root, "green_trips"), TRIP_ENDS),
                             models.stage_yellow(table(spark, root, "yellow_trips"), TRIP_ENDS),
                             models.dim_zones(table(spark, root, "taxi_zones")),
                             [*TRIP_ENDS, "service_type", *ZONE_COLUMNS])


def monthly_service_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and distance of the trip fact per service and pickup month."""
    return fact_reports.monthly_service_revenue(planned_fact_trips(spark, root))


def borough_flow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips per (pickup borough, drop-off borough) pair."""
    return fact_reports.borough_flows(planned_trip_ends(spark, root))


def service_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per service through the raw, staged and fact layers."""
    zones = models.dim_zones(table(spark, root, "taxi_zones"))
    raw = {name: table(spark, root, f"{name}_trips") for name in ("green", "yellow", "fhv")}
    fhv = models.stage_fhv(raw["fhv"], columns=TRIP_ENDS)
    staged = {"green": models.stage_green(raw["green"], TRIP_ENDS), "yellow": models.stage_yellow(raw["yellow"], TRIP_ENDS),
              "fhv": fhv}
    facts = union_all(planned_trip_ends(spark, root).select(F.lower("service_type").alias("service")),
                      models.fact_fhv_trips(fhv, zones, TRIP_ENDS).select(F.lit("fhv").alias("service")))

    def layer(frames: dict[str, DataFrame], name: str) -> DataFrame:
        return union_all(*[df.agg(F.count(F.lit(1)).alias(name)).withColumn("service", F.lit(s)) for s, df in frames.items()])
    counts = layer(raw, "raw_rows").join(layer(staged, "staged_rows"), "service").join(
        facts.groupBy("service").agg(F.count(F.lit(1)).alias("fact_rows")), "service", "left")
    return counts.select("service", "raw_rows", "staged_rows", F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"))


def refresh_revenue_days(spark: SparkSession, lake: str, day_index: str, new_rows: DataFrame,
                         zones: DataFrame, revenue_table: str, revenue_path: str,
                         pickup: str = "lpep_pickup_datetime",
                         reloaded: tuple[int, int] | None = None) -> None:
    """Reload one month into the raw lake and rewrite only the affected revenue days.

    Affected days are the pickup dates of the month's old rows (read from
    the day index, which is updated only once the refresh is done, so a
    rerun after a failure finds them again) and of its new rows. Each affected day
    is recomputed from every raw row of that day, whatever its file: the day
    index names the months holding those days, so only those month
    partitions are read. Only the affected day partitions are overwritten;
    a day left without rows is overwritten with nothing. ``reloaded`` names the
    file's (year, month), which a file without rows can't tell.
    """
    if reloaded is None:
        month = with_file_month(new_rows).select("year", "month").distinct()
    else:
        month = spark.createDataFrame([reloaded], "year int, month int")
    old_days = (spark.read.parquet(day_index).join(month, ["year", "month"], "left_semi")
                .select("pickup_date").distinct().checkpoint(eager=True))
    emptied = reloaded is not None and new_rows.isEmpty()
    if emptied:
        clear_month(spark, lake, *reloaded)
    else:
        land_months(new_rows, lake, keep_source_file=True)
    affected = old_days.unionByName(days_of(new_rows, pickup)).distinct().checkpoint(eager=True)
    months = sorted(set(months_holding(spark, day_index, affected)) | {(r["year"], r["month"]) for r in month.collect()})
    raw = read_lake(spark, lake)
    in_months = None
    for y, m in months:
        cond = (F.col("year") == y) & (F.col("month") == m)
        in_months = cond if in_months is None else in_months | cond
    raw = raw.filter(in_months)
    fresh = models.daily_zone_revenue(restrict_to_days(raw, affected, pickup), zones, pickup)
    fresh = fresh.checkpoint(eager=True)
    (fresh.repartition(writer_tasks(fresh), "pickup_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date")
     .parquet(revenue_path))
    vanished = affected.join(fresh.select("pickup_date").distinct(), "pickup_date", "left_anti")
    measures = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in fresh.dtypes
                         if c != "pickup_date")
    for row in vanished.collect():
        spark.sql(f"INSERT OVERWRITE TABLE {revenue_table} PARTITION "
                  f"(pickup_date = DATE '{row['pickup_date'].isoformat()}') "
                  f"SELECT {measures} WHERE false")
    days = [r["pickup_date"].isoformat() for r in fresh.select("pickup_date").distinct().collect()]
    if days:
        added = " ".join(f"PARTITION (pickup_date = DATE '{day}')" for day in days)
        spark.sql(f"ALTER TABLE {revenue_table} ADD IF NOT EXISTS {added}")
    spark.catalog.refreshTable(revenue_table)
    # Last: a run that fails before this point finds the old days again.
    if emptied:
        clear_month(spark, day_index, *reloaded)
    else:
        write_day_index(new_rows, day_index, pickup)


def refresh_daily_revenue_for_month(spark: SparkSession, root: str,
                                    source_file: str = GREEN_NOVEMBER_FILE) -> DataFrame:
    """Reload one green monthly file and rewrite only the affected revenue days.

    The job first lands every green file in a raw lake and stores the full
    daily revenue table, as a running warehouse would hold them; then it
    reloads ``source_file`` and refreshes the days that file touches.
    """
    loc = run_dir(spark, "refresh_daily_revenue")
    green = table(spark, root, "green_trips")
    zones = table(spark, root, "taxi_zones")
    lake = land_months(green, f"{loc}/lake/green", keep_source_file=True)
    day_index = f"{loc}/lake/green_pickup_days"
    write_day_index(read_lake(spark, lake), day_index, "lpep_pickup_datetime")
    revenue_path = f"{loc}/fact_daily_revenue"
    write_partitioned(models.daily_zone_revenue(read_lake(spark, lake), zones),
                      revenue_path, "pickup_date", name="fact_daily_revenue")
    new_rows = green.filter(F.col("source_file") == source_file)
    year, month = re.search(r"(\d{4})-(\d{2})\.", source_file).groups()
    refresh_revenue_days(spark, lake, day_index, new_rows, zones, "fact_daily_revenue",
                         revenue_path, reloaded=(int(year), int(month)))
    return spark.read.parquet(revenue_path).select(*REVENUE_COLUMNS)

"""Warehouse layouts: the monthly lake, stored models and derived tables.

The lake keeps each service under ``<root>/<service>/year=YYYY/month=MM``,
with year and month taken from the file a row arrived in, never from the
row's own times, so a stray row cannot overwrite another month. Queries
over a set of months then prune to those partitions, and a row count reads
no column values.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.scalar import file_period
from farebox.operators.relational import sized_broadcast
from farebox.plans import models
from farebox.sinks.lake import replace_period, replace_table, stored_table, write_clustered, writer_tasks
from farebox.sources.catalog import external_table

MODEL_NAMES = ("stg_green_tripdata", "stg_yellow_tripdata", "stg_fhv_tripdata",
               "dim_zones", "fact_trips", "fact_fhv_trips")


def with_file_month(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``year`` and ``month`` parsed from each row's monthly file name."""
    year, month = file_period(F.col(file_col))
    return df.withColumns({"year": year, "month": month})


def land_months(df: DataFrame, lake: str, files: Sequence[str] | None = None,
                keep_source_file: bool = False) -> str:
    """Land rows of monthly files in a year/month partitioned lake folder.

    Each landed month replaces its partition only (dynamic overwrite), so
    reloading a month is idempotent and other months stay as they were.
    """
    rows = df if files is None else df.filter(F.col("source_file").isin(list(files)))
    rows = with_file_month(rows)
    if not keep_source_file:
        rows = rows.drop("source_file")
    replace_period(rows, lake)
    return lake


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """A landed lake; ``year`` and ``month`` come back as partition columns."""
    return spark.read.parquet(lake)


def build_yellow_tables(spark: SparkSession, raw: DataFrame, files: Sequence[str],
                        location: str) -> dict[str, DataFrame]:
    """External, native and partitioned-clustered tables over monthly yellow files.

    * ``external_yellow_tripdata``: the landed month files, queried in place;
      dropping the table keeps the files.
    * ``yellow_tripdata_non_partitioned``: a stored copy.
    * ``yellow_tripdata_partitioned_clustered``: stored partitioned by the
      drop-off day and sorted by vendor within each day.
    """
    lake = land_months(raw, f"{location}/lake/yellow", files, keep_source_file=True)
    ext = external_table(spark, "external_yellow_tripdata", lake, partitioned=True)
    copies = [
        lambda: replace_table(ext, "yellow_tripdata_non_partitioned", f"{location}/native"),
        lambda: write_clustered(ext, f"{location}/partitioned", "tpep_dropoff_datetime",
                                ["VendorID"], day_col="dropoff_day",
                                name="yellow_tripdata_partitioned_clustered",
                                tie_break=["tpep_pickup_datetime"]),
    ]
    # The two copies only read the landed files, so Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=len(copies)) as pool:
        list(pool.map(lambda write: write(), copies))
    return {
        "external_yellow_tripdata": ext,
        "yellow_tripdata_non_partitioned": stored_table(spark, "yellow_tripdata_non_partitioned"),
        "yellow_tripdata_partitioned_clustered": stored_table(spark, "yellow_tripdata_partitioned_clustered"),
    }


def build_models(spark: SparkSession, green: DataFrame, yellow: DataFrame, fhv: DataFrame,
                 zones: DataFrame, location: str, fhv_year: int = 2019) -> dict[str, DataFrame]:
    """Store every staging and core model once.

    Models don't depend on each other's tables, so their writes are submitted
    together and Spark runs the jobs side by side. The trip fact stages the
    raw rows again instead of reading the stored trips: these are several times
    as wide, and the fact would have to shuffle them.
    """
    def dealt(raw: DataFrame, pickup: str) -> DataFrame:
        return models.dealt_by_trip(raw, pickup, writer_tasks(raw))

    within = ["trip_slot"]
    trips = {"stg_green_tripdata": models.stage_green(dealt(green, "lpep_pickup_datetime"), within=within),
             "stg_yellow_tripdata": models.stage_yellow(dealt(yellow, "tpep_pickup_datetime"), within=within)}
    dim, staged_fhv = models.dim_zones(zones), models.stage_fhv(fhv, fhv_year)
    fact = models.fact_trips(*trips.values(), dim, within=within)
    level = {name: df.drop(*within) for name, df in (trips | {"fact_trips": fact}).items()} | {"stg_fhv_tripdata": staged_fhv, "dim_zones": dim}

    def store(level: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            list(pool.map(lambda kv: replace_table(kv[1], kv[0], f"{location}/{kv[0]}"),
                          level.items()))
        return {name: stored_table(spark, name) for name in level}

    out = store(level)
    # This fact needs no shuffle of its own: it reads the stored trips.
    out |= store({"fact_fhv_trips": models.fact_fhv_trips(out["stg_fhv_tripdata"], out["dim_zones"])})
    return out


def write_day_index(rows: DataFrame, path: str, pickup: str) -> None:
    """Record which pickup dates each landed month holds, replacing those months.

    The index is tiny (a row per month and day) and lets a refresh read only
    the months that hold a given day instead of scanning the whole lake.
    """
    index = (with_file_month(rows) if "year" not in rows.columns else rows) \
        .select("year", "month", F.to_date(pickup).alias("pickup_date")).distinct()
    replace_period(index, path)


def months_holding(spark: SparkSession, index_path: str, days: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) partitions whose rows include any of ``days``.

    The answer is bounded by the number of landed months, so it is brought
    to the driver and used as a partition filter.
    """
    index = spark.read.parquet(index_path)
    hit = index.join(sized_broadcast(days), "pickup_date", "left_semi")
    return [(r["year"], r["month"]) for r in hit.select("year", "month").distinct().collect()]


def days_of(df: DataFrame, pickup: str) -> DataFrame:
    """Distinct pickup dates of a frame."""
    return df.select(F.to_date(pickup).alias("pickup_date")).distinct()


def restrict_to_days(df: DataFrame, days: DataFrame, pickup: str) -> DataFrame:
    """Rows whose pickup date is one of ``days`` (a size-checked broadcast semi join)."""
    d = sized_broadcast(days)
    return df.join(d, F.to_date(df[pickup]) == d["pickup_date"], "left_semi")

"""Shared helpers of the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import configure, new_run_dir
from farebox.sources.files import read_table

log = logging.getLogger("farebox")

YELLOW_HALF_YEAR_FILES = [f"yellow_tripdata_2024-{m:02d}.parquet" for m in range(1, 7)]
YELLOW_NOVEMBER_FILE = "yellow_tripdata_2025-11.parquet"
GREEN_NOVEMBER_FILE = "green_tripdata_2025-11.parquet"
GREEN_OCTOBER_FILE = "green_tripdata_2025-10.parquet"

# Every month of the trip feeds: 2024-2025 for yellow and green, 2019-2020 for for-hire.
TAXI_MONTHS = [(y, m) for y in (2024, 2025) for m in range(1, 13)]
FHV_MONTHS = [(y, m) for y in (2019, 2020) for m in range(1, 13)]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def run_dir(spark: SparkSession, job: str) -> str:
    configure(spark)
    return new_run_dir(spark, job)


def month_file(service: str, year: int, month: int, ext: str) -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}{ext}"


def of_files(df: DataFrame, files: list[str]) -> DataFrame:
    """Rows of the given monthly files (pushed down to the Parquet scan)."""
    return df.filter(F.col("source_file").isin(files))

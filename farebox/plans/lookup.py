"""The zone lookup seed: loaded from CSV into a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sinks.lake import replace_table, stored_table
from farebox.sources.files import scan_csv


def load_zone_lookup(spark: SparkSession, csv_path: str, location: str,
                     name: str = "taxi_zone_lookup") -> DataFrame:
    """Read the lookup CSV (header, inferred types) and replace the seed table.

    ``N/A`` stays text; an empty field is NULL; blanks and accents are kept.
    """
    replace_table(scan_csv(spark, csv_path), name, location)
    return stored_table(spark, name)

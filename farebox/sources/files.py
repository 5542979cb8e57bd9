"""File readers.

Parquet reads keep Catalyst's column pruning and filter pushdown: callers
select and filter after the read and the scan only decodes what is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.clean import conform_schema
from farebox.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A Parquet file or folder, whole or by column subset."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


# Parser setting that keeps an empty field (NULL) apart from a quoted empty
# text: with a marker no field holds, unquoted empty fields still read as
# NULL while ``""`` reads as the empty string.
_DISTINCT_EMPTY = "\u0000"


def scan_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """A CSV with a header and inferred types (a lookup-sized file).

    Type inference costs an extra pass, so it is meant for small lookups.
    An empty field is NULL, a quoted empty field is empty text, and the text
    ``N/A`` stays text unless ``null_value`` says otherwise.
    """
    reader = (spark.read.option("header", True).option("inferSchema", True)
              .option("nullValue", _DISTINCT_EMPTY if null_value is None else null_value))
    return reader.csv(path)


def scan_csv_gzip(spark: SparkSession, path: str | list[str],
                  schema: T.StructType | None = None) -> DataFrame:
    """Gzip CSV: comma, one header row, quoted fields may hold line breaks.

    Without a schema every column is text, with the header's own spelling.
    An empty field is NULL and a quoted empty field is empty text.
    Gzip does not split, so each file is one task: many months read in one
    job run in parallel.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("mode", "FAILFAST")
              .option("nullValue", _DISTINCT_EMPTY))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    return reader.csv(path)


MONTH_FILE_TEMPLATE = "{root}/{service}_tripdata_{y:04d}-{m:02d}.csv.gz"
Period = tuple[int, int]


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if its path doesn't exist."""
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def union_months(months: dict[Period, DataFrame]) -> DataFrame:
    """Monthly frames as one, matched by column name whatever their order and
    case; ``year`` and ``month`` name the file's period."""
    dated = [df.withColumns({"year": F.lit(y), "month": F.lit(m)}) for (y, m), df in months.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dated)


def _present(found: dict[Period, DataFrame | None], what: str, skip_missing: bool) -> dict[Period, DataFrame]:
    missing = sorted(period for period, df in found.items() if df is None)
    if missing and not skip_missing:
        raise FileNotFoundError(f"no {what} files for months {missing}")
    return {period: df for period, df in found.items() if df is not None}


def open_csv_months(spark: SparkSession, root: str, service: str, periods: Sequence[Period],
                    template: str = MONTH_FILE_TEMPLATE, skip_missing: bool = False) -> dict[Period, DataFrame]:
    """Each month's gzip CSV file under its own header; only headers are read.

    A requested month without a file raises, unless ``skip_missing``.
    """
    def path(y: int, m: int) -> str:
        return template.format(root=root.rstrip("/"), service=service, y=y, m=m)
    found = {(y, m): if_present(lambda y=y, m=m: scan_csv_gzip(spark, path(y, m))) for y, m in periods}
    return _present(found, service, skip_missing)


def scan_csv_months(spark: SparkSession, root: str, service: str, periods: Sequence[Period],
                    template: str = MONTH_FILE_TEMPLATE) -> DataFrame:
    """Many monthly gzip CSV files read as one table of text, in one job."""
    return union_months(open_csv_months(spark, root, service, periods, template))


def scan_periods(spark: SparkSession, root: str, service: str,
                 periods: Sequence[Period], schema: T.StructType,
                 skip_missing: bool = False) -> DataFrame:
    """Monthly files of one service, Parquet or gzip CSV, read as one table.

    Each ``<service>_tripdata_<period>`` file is opened with its own column
    types and then conformed by name to ``schema``, so months written with
    other types line up. A requested month without a file raises, unless
    ``skip_missing``; with no file at all it raises in any case.
    """
    def month(y: int, m: int) -> DataFrame | None:
        name = f"{root.rstrip('/')}/{service}_tripdata_{y:04d}-{m:02d}"
        stored = if_present(lambda: spark.read.parquet(f"{name}.parquet"))
        return stored if stored is not None else if_present(lambda: scan_csv_gzip(spark, f"{name}.csv.gz"))

    found = _present({(y, m): month(y, m) for y, m in periods}, service, skip_missing)
    if not found:
        raise FileNotFoundError(f"no {service} files under {root}")
    return union_months({period: conform_schema(df, schema) for period, df in found.items()})

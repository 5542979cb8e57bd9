"""Monthly jobs over stored trip tables: load a month, correct months, look trips up."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.scalar import nan_to_null
from farebox.jobs import models as jobs
from farebox.jobs.common import month_file, run_dir, table
from farebox.operators.quality import data_test_failures
from farebox.operators.relational import union_all
from farebox.plans import models, refresh
from farebox.plans.corrections import MONTH, Delivery, month_report, publish_deliveries
from farebox.plans.warehouse import with_file_month
from farebox.schemas import FACT_TRIPS
from farebox.sinks.lake import replace_table, stored_table, write_partitioned, writer_tasks
from farebox.sources.catalog import external_table

NOVEMBER = (2025, 11)


def _without_month(sql: str, month: tuple[int, int] = NOVEMBER) -> str:
    """The statement over the trip tables without one month's files."""
    for service in refresh.SERVICES:
        rest = f"(SELECT * FROM {service}_trips WHERE source_file <> '{month_file(service, *month, '.parquet')}')"
        sql = sql.replace(f"FROM {service}_trips", f"FROM {rest}")
    return sql


_REFRESHED = {
    "yellow_tripdata": "SELECT * FROM yellow_trips",
    "green_tripdata": "SELECT * FROM green_trips",
    "stg_yellow_tripdata": jobs.STAGED_YELLOW_SQL,
    "stg_green_tripdata": jobs.STAGED_GREEN_SQL,
    "fact_trips": jobs.FACT_TRIPS_SQL,
    "fact_daily_revenue": jobs.DAILY_ZONE_REVENUE_SQL,
}

# Rows of each table without and with November 2025, and its failed data tests.
MONTHLY_RUN_SQL = f"WITH tests AS ({jobs.MODEL_DATA_TESTS_SQL})" + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM ({_without_month(sql)}))::BIGINT AS rows_before,
       (SELECT count(*) FROM ({sql}))::BIGINT AS rows_after,
       (SELECT count(*) FROM tests WHERE model = '{name}' AND NOT passed)::BIGINT AS failed_tests""" for name, sql in _REFRESHED.items())

# Disputed payments of November 2025 by trip key, with the fact's trip of that key.
DISPUTED_TRIPS_SQL = f"""
WITH f AS ({jobs.FACT_TRIPS_SQL}),
d AS (SELECT "VendorID" AS vendor_id, lpep_pickup_datetime AS pickup_datetime FROM green_trips
      WHERE source_file = 'green_tripdata_2025-11.parquet' AND payment_type = 4 AND "VendorID" IS NOT NULL
      UNION ALL SELECT "VendorID", tpep_pickup_datetime FROM yellow_trips
      WHERE source_file = 'yellow_tripdata_2025-11.parquet' AND payment_type = 4 AND "VendorID" IS NOT NULL)
SELECT d.vendor_id, d.pickup_datetime, CAST(count(*) AS BIGINT) AS disputed_rows, bool_or(f.trip_id IS NOT NULL) AS in_fact,
       max(f.service_type) AS service_type, max(f.pickup_zone) AS pickup_zone, max(f.dropoff_zone) AS dropoff_zone,
       max(f.payment_type_id) AS payment_type_id, max(f.total_amount) AS total_amount
FROM d LEFT JOIN f ON d.vendor_id = f.vendor_id AND d.pickup_datetime = f.pickup_datetime GROUP BY 1, 2
"""


def _split_month(spark: SparkSession, root: str, month: tuple[int, int]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Both services' rows of earlier loads, and those of the month's files."""
    before, arrived = {}, {}
    for service in refresh.SERVICES:
        rows = table(spark, root, f"{service}_trips")
        ours = F.col("source_file") == month_file(service, *month, ".parquet")
        before[service], arrived[service] = rows.where(~ours), rows.where(ours)
    return before, arrived


def refresh_trip_fact_for_month(spark: SparkSession, root: str, year: int = 2025, month: int = 11) -> DataFrame:
    """Bring the stored trip fact up to date when a month's files arrive.

    The job first stores the tables without that month, as a running warehouse
    holds them; then the month is merged in by trip key. Only parts of the fact
    with a trip that came, went or changed are written.
    """
    location, zones = run_dir(spark, "refresh_trip_fact"), table(spark, root, "taxi_zones")
    before, arrived = _split_month(spark, root, (year, month))
    refresh.build_trip_tables(spark, before, zones, location)
    refresh.refresh_trip_fact(spark, location, arrived, (year, month), zones)
    for service, rows in arrived.items():
        refresh.land_trip_month(spark, location, service, rows, (year, month))
    return stored_table(spark, refresh.FACT).select(*FACT_TRIPS)


def monthly_warehouse_run(spark: SparkSession, root: str, year: int = 2025, month: int = 11) -> DataFrame:
    """The scheduled monthly load: merge the month's trips into the staged and
    fact tables, refresh the revenue of its days, land its files in the raw
    tables, and test the results. One row per table with its rows before and
    after and its failed tests. A run that fails can be repeated as a whole.
    """
    location, zones = run_dir(spark, "monthly_run"), table(spark, root, "taxi_zones")
    before, arrived = _split_month(spark, root, (year, month))
    refresh.build_trip_tables(spark, before, zones, location)
    lakes, revenue = {f"{s}_tripdata": f"{location}/lake/{s}" for s in refresh.SERVICES}, f"{location}/fact_daily_revenue"
    write_partitioned(models.daily_zone_revenue(before["green"], zones), revenue, "pickup_date", name="fact_daily_revenue")

    def tables() -> dict[str, DataFrame]:
        raw = {name: external_table(spark, name, path, partitioned=True) for name, path in lakes.items()}
        return raw | {name: stored_table(spark, name) for name in _REFRESHED if name not in lakes}

    def counts() -> dict[str, int]:
        frames = tables()
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            return dict(zip(frames, pool.map(lambda frame: frame.count(), frames.values())))

    rows_before = counts()
    refresh.refresh_trip_fact(spark, location, arrived, (year, month), zones)
    # This lands the green month, too: it needs the days of the month's earlier rows.
    jobs.refresh_revenue_days(spark, f"{location}/lake/green", f"{location}/days/green", arrived["green"], zones,
                              "fact_daily_revenue", revenue, reloaded=(year, month))
    refresh.land_trip_month(spark, location, "yellow", arrived["yellow"], (year, month))
    rows_after, frames = counts(), tables()
    tests = union_all(*[data_test_failures(frames[name], name, jobs.MODEL_TESTS[name]) for name in frames if name in jobs.MODEL_TESTS])
    failed = {r["model"]: r["n"] for r in tests.groupBy("model").agg(F.count_if(F.col("failures") > 0).alias("n")).collect()}
    return spark.createDataFrame([(name, rows_before[name], rows_after[name], failed.get(name, 0)) for name in frames],
                                 "table_name string, rows_before long, rows_after long, failed_tests long")


def find_trips(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (vendor_id, pickup_datetime, ...) with the fact's trip
    of that key, if there is one, as a struct ``trip``.

    The fact is stored by pickup date, so only the keys' dates are read: at most
    as many as there are calendar days. Vendor and time themselves are compared.
    """
    wanted = refresh.in_parts(keys)
    days = [r[0] for r in wanted.select(refresh.PART).distinct().collect()]
    held = fact.where(F.col(refresh.PART).isin(days) if days else F.lit(False))
    trips = held.select(refresh.PART, "vendor_id", "pickup_datetime", F.struct(*[c for c in fact.columns if c != refresh.PART]).alias("trip"))
    return wanted.join(trips, [refresh.PART, "vendor_id", "pickup_datetime"], "left").drop(refresh.PART)


def trace_disputed_trips(spark: SparkSession, root: str, year: int = 2025, month: int = 11, dispute: int = 4) -> DataFrame:
    """A month's disputed payments by trip key, with the trip that the stored
    fact holds under the key. That can be another trip than the disputed one,
    as the fact keeps one trip per key."""
    fact = jobs.planned_fact_trips(spark, root)
    location = run_dir(spark, "disputed")
    refresh.store_in_parts(refresh.in_parts(fact), refresh.FACT, f"{location}/{refresh.FACT}",
                           sum(table(spark, root, f"{s}_trips").count() for s in refresh.SERVICES))
    _, arrived = _split_month(spark, root, (year, month))
    disputed = union_all(*[
        nan_to_null(rows).where((F.col("payment_type") == dispute) & F.col("VendorID").isNotNull())
        .select(F.col("VendorID").cast("long").alias("vendor_id"), F.col(refresh.SERVICES[service][3]).cast("timestamp").alias("pickup_datetime"))
        for service, rows in arrived.items()])
    keys = disputed.groupBy("vendor_id", "pickup_datetime").agg(F.count("*").alias("disputed_rows"))
    return find_trips(stored_table(spark, refresh.FACT), keys).select(
        "vendor_id", "pickup_datetime", "disputed_rows", F.col("trip").isNotNull().alias("in_fact"), "trip.service_type",
        "trip.pickup_zone", "trip.dropoff_zone", "trip.payment_type_id", "trip.total_amount")


def publish_corrected_months(spark: SparkSession, trips: DataFrame, deliveries: list[Delivery],
                             name: str = "published_yellow_tripdata") -> DataFrame:
    """Publish monthly trips as a table by month, then put corrected files in
    place of its months: each in one step, and only if it is complete."""
    location = run_dir(spark, "corrected_months")
    stored = with_file_month(trips).drop("source_file")
    replace_table(stored.repartition(writer_tasks(stored)), name, f"{location}/{name}", partition_by=MONTH)
    months = stored_table(spark, name).select(*MONTH).distinct().checkpoint()
    status = publish_deliveries(spark, name, deliveries, f"{location}/corrected")
    return month_report(stored_table(spark, name), months, status)

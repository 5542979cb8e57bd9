"""Loading and correcting months of stored tables. All trips are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from farebox.jobs import models as jobs
from farebox.jobs import monthly
from farebox.jobs.common import run_dir
from farebox.plans import models, refresh
from farebox.plans.corrections import KEPT_OLD, REPLACED, Delivery, publish_deliveries
from farebox.schemas import FACT_TRIPS, GREEN_RAW, YELLOW_RAW, ZONES
from farebox.sinks.lake import create_view, replace_table, stored_table
from farebox.sinks.publish import point_partitions
from farebox.sources.catalog import external_table
from tests.helpers import rows_of

SCHEMAS = {"green": (GREEN_RAW, "lpep"), "yellow": (YELLOW_RAW, "tpep")}
NOVEMBER = (2025, 11)


def trips(spark, service: str, *rows: tuple):
    """Trips of (file month, vendor, pickup, drop-off second, pickup zone, total)."""
    schema, prefix = SCHEMAS[service]
    filled = []
    for month, vendor, pickup, seconds, zone, total in rows:
        start = datetime.datetime.fromisoformat(pickup)
        known = {f"{prefix}_pickup_datetime": start, f"{prefix}_dropoff_datetime": start + datetime.timedelta(seconds=seconds), "VendorID": vendor,
                 "PULocationID": zone, "DOLocationID": 1, "total_amount": total, "source_file": f"{service}_tripdata_{month}.parquet"}
        filled.append(tuple(known.get(f.name) for f in schema))
    return spark.createDataFrame(filled, schema)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "Queens", "A", "x"), (2, "Bronx", "B", "x"), (264, "Unknown", "N", "x")], ZONES)


@pytest.fixture(scope="module")
def before(spark):
    return {
        "green": trips(spark, "green", ("2025-10", 1, "2025-10-05 08:00:00", 600, 1, 10.0), ("2025-10", 1, "2025-10-31 23:59:59", 600, 2, 11.0),
                       ("2025-10", 2, "2025-10-09 10:00:00", 600, 1, 12.0)),
        "yellow": trips(spark, "yellow", ("2025-10", 1, "2025-10-31 23:59:59", 900, 1, 20.0), ("2025-10", 2, "2025-10-20 12:00:00", 900, 2, 21.0))}


@pytest.fixture(scope="module")
def arrived(spark):
    return {
        # The first row ends earlier than October's trip of its key, so it decides the key, but its zone is
        # unknown: the green trip goes and the yellow one of the key comes back.
        "green": trips(spark, "green", ("2025-11", 1, "2025-10-31 23:59:59", 60, 264, 1.0), ("2025-11", 1, "2025-11-02 07:00:00", 60, 1, 2.0),
                       ("2025-11", 1, "2025-11-02 07:00:00", 60, 1, 2.0)),
        "yellow": trips(spark, "yellow", ("2025-11", 7, "2003-01-01 00:00:00", 60, 2, 3.0), ("2025-11", None, "2025-10-20 12:00:00", 60, 2, 4.0))}


def fact_now(spark):
    return rows_of(stored_table(spark, refresh.FACT).select(*FACT_TRIPS))


def rebuilt(frames: list[dict], zones):
    whole = {service: frames[0][service].unionByName(frames[1][service]) for service in SCHEMAS}
    return rows_of(models.fact_trips(models.stage_green(whole["green"]), models.stage_yellow(whole["yellow"]), models.dim_zones(zones)))


def files_by_day(spark) -> dict:
    rows = stored_table(spark, refresh.FACT).select(refresh.PART, F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {r[0].isoformat(): r["file"] for r in rows}


def load(spark, location, frames, zones) -> list[str]:
    days = refresh.refresh_trip_fact(spark, location, frames, NOVEMBER, zones)
    for service, rows in frames.items():
        refresh.land_trip_month(spark, location, service, rows, NOVEMBER)
    return [day.isoformat() for day in days]


def test_month_is_merged_by_trip(spark, zones, before, arrived):
    location = run_dir(spark, "test_refresh")
    refresh.build_trip_tables(spark, before, zones, location)
    files = files_by_day(spark)
    assert load(spark, location, arrived, zones) == ["2003-01-01", "2025-10-31", "2025-11-02"]
    assert fact_now(spark) == rebuilt([before, arrived], zones)
    shared = stored_table(spark, refresh.FACT).where("pickup_date = date'2025-10-31'").collect()
    assert [(r.service_type, float(r.total_amount)) for r in shared] == [("Yellow", 20.0)]
    after = files_by_day(spark)
    assert all(after[day] == files[day] for day in ("2025-10-05", "2025-10-09", "2025-10-20"))

    assert load(spark, location, arrived, zones) == []  # the same month again
    assert files_by_day(spark) == after

    # The month's corrected file lacks the row with the unknown zone, so October's green trip is back.
    corrected = {"green": arrived["green"].where("PULocationID = 1"), "yellow": arrived["yellow"].limit(0)}
    assert load(spark, location, corrected, zones) == ["2003-01-01", "2025-10-31"]
    assert fact_now(spark) == rebuilt([before, corrected], zones)
    assert "2003-01-01" not in files_by_day(spark)


def test_failed_load_can_be_repeated(spark, zones, before, arrived, monkeypatch):
    location = run_dir(spark, "test_repeat")
    refresh.build_trip_tables(spark, before, zones, location)
    publish = refresh._publish

    def fails(spark, name, folder, days):
        if name != refresh.FACT:
            raise OSError("made up for the test")
        publish(spark, name, folder, days)

    monkeypatch.setattr(refresh, "_publish", fails)
    with pytest.raises(OSError):
        load(spark, location, arrived, zones)
    monkeypatch.setattr(refresh, "_publish", publish)
    load(spark, location, arrived, zones)
    assert fact_now(spark) == rebuilt([before, arrived], zones)


def test_found_trips_are_compared_by_key(spark, zones, before):
    location = run_dir(spark, "test_find")
    refresh.build_trip_tables(spark, before, zones, location)
    keys = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP'2025-10-05 08:00:00'), (2L, TIMESTAMP'2025-10-05 08:00:00'),
                        (1L, TIMESTAMP'1999-01-01 00:00:00') AS t(vendor_id, pickup_datetime)""")
    found = monthly.find_trips(stored_table(spark, refresh.FACT), keys)
    assert {(r.vendor_id, r.pickup_datetime.year): r.trip and float(r.trip.total_amount) for r in found.collect()} == {
        (1, 2025): 10.0, (2, 2025): None, (1, 1999): None}
    assert "pickup_date" in found._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_tables_are_stored_beside_session_views_of_their_names(spark):
    location = run_dir(spark, "test_shadowed")
    rows = spark.range(4).select("id", (F.col("id") % 2).cast("int").alias("month"))
    for name in ("test_shadowed", "test_shadowed_files"):
        create_view(spark.range(1), name)
    replace_table(rows, "test_shadowed", f"{location}/table", partition_by=["month"])
    rows.where("month = 1").write.partitionBy("month").parquet(f"{location}/new")
    point_partitions(spark, "test_shadowed", ["month"], f"{location}/new", [(1,)], [(0,)])
    assert rows_of(stored_table(spark, "test_shadowed")) == [(1, 1), (3, 1)]
    for _ in range(2):
        assert external_table(spark, "test_shadowed_files", f"{location}/new", partitioned=True).count() == 2
    assert spark.table("test_shadowed").count() == spark.table("test_shadowed_files").count() == 1


def test_only_sound_corrections_are_published(spark):
    location = run_dir(spark, "test_corrections")
    rows = spark.range(40).select("id", F.lit(1.0).alias("total_amount"), F.lit(2025).alias("year"), (F.col("id") % 4 + 1).cast("int").alias("month"))
    replace_table(rows, "test_published", f"{location}/table", partition_by=["year", "month"])
    for name, n in (("good", 3), ("short", 5), ("none", 0)):
        spark.range(n).select("id", F.lit(2.0).alias("total_amount")).write.parquet(f"{location}/{name}")
    spark.range(2).write.parquet(f"{location}/other_columns")
    reader = stored_table(spark, "test_published").where("month = 1")
    reader.explain()  # planned before the load: goes on with the old files
    status = publish_deliveries(spark, "test_published", [
        Delivery(2025, 1, f"{location}/good", 3), Delivery(2025, 2, f"{location}/short", 9), Delivery(2025, 3, f"{location}/other_columns", 2),
        Delivery(2025, 4, f"{location}/none", 0), Delivery(2026, 1, f"{location}/missing", 1)], f"{location}/corrected")
    assert status == {(2025, 1): REPLACED, (2025, 2): KEPT_OLD, (2025, 3): KEPT_OLD, (2025, 4): REPLACED, (2026, 1): KEPT_OLD}
    assert len(reader.collect()) == 10
    assert {tuple(r) for r in stored_table(spark, "test_published").groupBy("month", "total_amount").count().collect()} == {
        (1, 2.0, 3), (2, 1.0, 10), (3, 1.0, 10)}


@pytest.mark.parametrize("job, sql", [
    (monthly.refresh_trip_fact_for_month, jobs.FACT_TRIPS_SQL), (monthly.monthly_warehouse_run, monthly.MONTHLY_RUN_SQL),
    (monthly.trace_disputed_trips, monthly.DISPUTED_TRIPS_SQL)])
def test_monthly_job_equals_sql(spark, odd, job, sql):
    from tests.conftest import duck
    from tests.helpers import sql_rows
    assert rows_of(job(spark, odd)) == sql_rows(duck(odd), sql)

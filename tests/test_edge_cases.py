"""Hand-made edge cases, each with its expected answer worked out by hand.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os
import time

from pyspark.sql import functions as F
from farebox.plans import models, questions
from farebox.schemas import FHV_TEXT, MESSAGES, YELLOW_RAW
from tests.test_streaming import message


def test_for_hire_staging_keeps_only_the_given_year(spark):
    rows = [("B1", t, None, "1", "2", None, None) for t in
            ("2018-12-31 23:59:59", "2019-01-01 00:00:00", "2020-01-01 00:00:00")]
    staged = models.stage_fhv(spark.createDataFrame(rows, FHV_TEXT), 2019).collect()
    assert [r["pickup_datetime"] for r in staged] == [dt.datetime(2019, 1, 1)]


def test_distance_bounds(spark):
    t0 = dt.datetime(2025, 11, 2)
    df = spark.createDataFrame([(t0, 1.0), (t0, 100.0), (t0, 99.0)],
                               "lpep_pickup_datetime timestamp_ntz, trip_distance double")
    assert questions.short_trip_count(df).first()[0] == 1
    assert questions.longest_trip_day(df).first()["trip_distance"] == 99.0


def test_zone_without_trips_is_absent_and_shared_names_merge(spark):
    zones = spark.createDataFrame([(1, "A", "Twin", None), (2, "A", "Twin", None),
                                   (3, "B", "Empty", None)], "LocationID int, Borough string, "
                                  "Zone string, service_zone string")
    trips = spark.createDataFrame([(1,), (2,), (2,)], "PULocationID long")
    rows = [tuple(r) for r in questions.least_frequent_zones(trips, zones).collect()]
    assert rows == [("Twin", 3)]


def _publish_batches(spark, folder, batches):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _at(offset, hh, mm, ss, zone=7):
    t0 = dt.datetime(2025, 10, 1)
    return message(offset, (dt.datetime(2025, 10, 1, hh, mm, ss) - t0).total_seconds() / 60
                   - 600, zone)


def test_yellow_money_stays_under_its_own_names(spark):
    row = {f.name: None for f in YELLOW_RAW.fields}
    row.update(VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 1, 1, 1),
               tpep_dropoff_datetime=dt.datetime(2024, 1, 1, 2), PULocationID=1, DOLocationID=1,
               fare_amount=1.0, extra=2.0, mta_tax=3.0, tip_amount=4.0, tolls_amount=5.0,
               improvement_surcharge=6.0, total_amount=7.0, congestion_surcharge=8.0,
               trip_distance=9.0, source_file="yellow_tripdata_2024-01.parquet")
    yellow = spark.createDataFrame([tuple(row[f.name] for f in YELLOW_RAW.fields)], YELLOW_RAW)
    zones = spark.createDataFrame([(1, "A", "Z", "Yellow Zone")], "LocationID int, "
                                  "Borough string, Zone string, service_zone string")
    green = spark.createDataFrame([], yellow.schema).withColumnsRenamed(
        {"tpep_pickup_datetime": "lpep_pickup_datetime",
         "tpep_dropoff_datetime": "lpep_dropoff_datetime"}).withColumns(
        {"trip_type": F.lit(None).cast("double"), "ehail_fee": F.lit(None).cast("double")})
    fact = models.fact_trips(models.stage_green(green), models.stage_yellow(yellow),
                             models.dim_zones(zones)).first()
    got = {c: float(fact[c]) for c in ("fare_amount", "extra", "mta_tax", "tip_amount",
                                       "tolls_amount", "improvement_surcharge", "total_amount",
                                       "congestion_surcharge", "trip_distance")}
    assert got == {"fare_amount": 1, "extra": 2, "mta_tax": 3, "tip_amount": 4,
                   "tolls_amount": 5, "improvement_surcharge": 6, "total_amount": 7,
                   "congestion_surcharge": 8, "trip_distance": 9}
    assert fact["trip_type"] is None and fact["ehail_fee"] is None


def test_dedupe_survivor_does_not_depend_on_partitioning(spark):
    rows = [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, m), p, 2, 1.0, 2.0,
             "yellow_tripdata_2024-01.parquet") for m in (9, 3, 3, 7) for p in (5, 4)]
    schema = ("VendorID long, tpep_pickup_datetime timestamp_ntz, "
              "tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, "
              "fare_amount double, total_amount double, source_file string")
    base = spark.createDataFrame(rows, schema)
    full = base.select(*[F.col(f.name) if f.name in base.columns else
                         F.lit(None).cast(f.dataType).alias(f.name) for f in YELLOW_RAW.fields])
    answers = set()
    for n in (1, 3, 7):
        r = models.stage_yellow(full.repartition(n).sortWithinPartitions(F.rand(n))).first()
        answers.add((r["dropoff_datetime"], r["pickup_location_id"]))
    assert answers == {(dt.datetime(2024, 1, 1, 0, 3), 4)}


def test_staging_survives_a_value_too_large_for_its_type(spark):
    # A made-up corrupt row: a passenger count and a fare no column type can hold.
    row = {f.name: None for f in YELLOW_RAW.fields}
    row.update(VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 1, 1, 1),
               tpep_dropoff_datetime=dt.datetime(2024, 1, 1, 2), passenger_count=1e20,
               fare_amount=1e35, total_amount=2.5, source_file="yellow_tripdata_2024-01.parquet")
    raw = spark.createDataFrame([tuple(row[f.name] for f in YELLOW_RAW.fields)], YELLOW_RAW)
    staged = models.stage_yellow(raw).first()
    assert staged["passenger_count"] is None and staged["fare_amount"] is None
    assert float(staged["total_amount"]) == 2.5

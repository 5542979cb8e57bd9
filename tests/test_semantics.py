"""Hand-computed answers on a tiny, made-up table root with odd rows.

The rows are invented for the test: NULL vendors, NaN distances, exact
copies, zone ids missing from the lookup, a NULL pickup id, ids sharing a
zone name, and times on range boundaries.
"""

from __future__ import annotations

import datetime as dt
import math
import pathlib

import pytest

from farebox.jobs import models, quality, warehouse
from farebox.schemas import GREEN_RAW, YELLOW_RAW, ZONES

D = dt.datetime
NAN = math.nan


def green(vendor, pu_time, pu, do, dist, total, tip=0.0, src="green_tripdata_2025-11.parquet",
          do_time=None):
    row = {f.name: None for f in GREEN_RAW.fields}
    row.update(VendorID=vendor, lpep_pickup_datetime=pu_time,
               lpep_dropoff_datetime=do_time or pu_time + dt.timedelta(minutes=10),
               PULocationID=pu, DOLocationID=do, trip_distance=dist, total_amount=total,
               tip_amount=tip, source_file=src)
    return tuple(row[f.name] for f in GREEN_RAW.fields)


def yellow(vendor, pu_time, do_time, pu, fare, src="yellow_tripdata_2024-03.parquet"):
    row = {f.name: None for f in YELLOW_RAW.fields}
    row.update(VendorID=vendor, tpep_pickup_datetime=pu_time, tpep_dropoff_datetime=do_time,
               PULocationID=pu, DOLocationID=1, fare_amount=fare, total_amount=fare,
               source_file=src)
    return tuple(row[f.name] for f in YELLOW_RAW.fields)


@pytest.fixture(scope="module")
def tiny_root(spark, scratch_dir):
    root = f"{scratch_dir}/tiny"
    zones = [(1, "Alpha", "North", "Boro Zone"), (2, "Alpha", "Twin", "Yellow Zone"),
             (3, "Beta", "Twin", "Boro Zone"), (4, "Unknown", "Nowhere", "N/A"),
             (5, None, "Blank ", None)]
    g = [
        green(2, D(2025, 11, 18, 8), 1, 2, 1.0, 10.0, tip=3.0),
        green(2, D(2025, 11, 18, 8), 1, 2, 1.0, 10.0, tip=3.0),       # exact copy
        green(1, D(2025, 11, 18, 9), 2, 3, NAN, 7.0, tip=5.0),        # NaN distance
        green(1, D(2025, 11, 18, 10), 3, 1, 0.0, 7.5),
        green(None, D(2025, 11, 18, 11), 0, 1, 2.0, 40.0),            # no zone, no vendor
        green(2, D(2025, 11, 18, 12), None, 1, 3.0, 1.0),             # NULL pickup id
        green(2, D(2025, 11, 30, 23, 59, 59), 1, 4, 99.5, 5.0, tip=9.0),
        green(2, D(2025, 12, 1), 1, 2, 0.5, 5.0),                     # outside November
        green(1, D(2024, 3, 5, 7), 5, 5, 4.0, 12.0, src="green_tripdata_2024-03.parquet"),
    ]
    y = [
        yellow(1, D(2024, 3, 1), D(2024, 3, 1, 0, 5), 1, 0.0),
        yellow(2, D(2024, 3, 14, 23), D(2024, 3, 15), 2, -0.0),        # drop-off on the bound
        yellow(7, D(2024, 3, 15), D(2024, 3, 15, 0, 0, 1), 3, 5.0),   # just after the bound
        yellow(None, D(2024, 3, 2), D(2024, 3, 2, 1), 266, 8.0),
        yellow(1, D(2024, 3, 5, 7), D(2024, 3, 5, 8), 1, 9.0),        # key shared with green
    ]
    spark.createDataFrame(zones, ZONES).write.parquet(f"{root}/taxi_zones.parquet")
    spark.createDataFrame(g, GREEN_RAW).write.parquet(f"{root}/green_trips.parquet")
    spark.createDataFrame(y, YELLOW_RAW).write.parquet(f"{root}/yellow_trips.parquet")
    return root


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_daily_revenue_merges_names_per_borough_and_skips_nan(spark, tiny_root):
    rows = {(r["pickup_date"], r["Borough"], r["Zone"]): r
            for r in models.daily_zone_revenue(spark, tiny_root).collect()}
    north = rows[(dt.date(2025, 11, 18), "Alpha", "North")]
    assert (north["daily_revenue"], north["total_distance"], north["trip_count"]) == (20.0, 2.0, 2)
    twin_alpha = rows[(dt.date(2025, 11, 18), "Alpha", "Twin")]
    assert twin_alpha["total_distance"] is None and twin_alpha["trip_count"] == 1
    assert (dt.date(2025, 11, 18), "Beta", "Twin") in rows
    assert rows[(dt.date(2024, 3, 5), None, "Blank ")]["trip_count"] == 1
    assert sum(r["trip_count"] for r in rows.values()) == 7


def test_dropoff_range_is_closed_at_the_first_instant(spark, tiny_root):
    root = tiny_root
    import farebox.jobs.common as common
    files = common.YELLOW_HALF_YEAR_FILES
    assert "yellow_tripdata_2024-03.parquet" in files
    got = {r["VendorID"] for r in warehouse.vendors_in_dropoff_range(spark, root).collect()}
    assert got == {1, 2, None}


def test_zero_fares_count_negative_zero(spark, tiny_root):
    assert one(warehouse.zero_fare_count(spark, tiny_root))["zero_fares"] == 2


def test_fact_prefers_green_for_a_shared_key_and_drops_unknown_zones(spark, tiny_root, scratch_dir):
    from farebox.plans import models as m
    g = spark.read.parquet(f"{tiny_root}/green_trips.parquet")
    y = spark.read.parquet(f"{tiny_root}/yellow_trips.parquet")
    z = spark.read.parquet(f"{tiny_root}/taxi_zones.parquet")
    fact = m.fact_trips(m.stage_green(g), m.stage_yellow(y), m.dim_zones(z))
    rows = fact.collect()
    assert len({r["trip_id"] for r in rows}) == len(rows)
    shared = [r for r in rows if r["pickup_datetime"] == D(2024, 3, 5, 7)]
    # The green trip with that key goes to zone 5 (NULL borough) and is dropped,
    # so the yellow trip keeps the key.
    assert [r["service_type"] for r in shared] == ["Yellow"]
    assert all(r["pickup_borough"] not in (None, "Unknown") for r in rows)
    assert all(r["dropoff_zone"] != "Nowhere" for r in rows)


def test_staging_collapses_copies_and_drops_null_vendors(spark, tiny_root):
    staged = models.stage_green_trips(spark, tiny_root).collect()
    assert len(staged) == 7
    assert all(r["vendor_id"] is not None for r in staged)
    nan_row = [r for r in staged if r["pickup_datetime"] == D(2025, 11, 18, 9)][0]
    assert nan_row["trip_distance"] is None


def test_cross_service_collision(spark, tiny_root):
    rows = quality.cross_service_key_collisions(spark, tiny_root).collect()
    assert [(r["vendor_id"], r["pickup_datetime"], r["green_rows"], r["yellow_rows"])
            for r in rows] == [(1, D(2024, 3, 5, 7), 1, 1)]


def test_refresh_rewrites_only_affected_days_and_empties_vanished_ones(spark, tiny_root,
                                                                       scratch_dir):
    from pyspark.sql import functions as F

    from farebox.jobs.models import REVENUE_COLUMNS, refresh_revenue_days
    from farebox.plans import models as m
    from farebox.plans.warehouse import land_months, read_lake, write_day_index
    from farebox.sinks.lake import write_partitioned
    from tests.helpers import rows_of

    loc = f"{scratch_dir}/refresh"
    g = spark.read.parquet(f"{tiny_root}/green_trips.parquet")
    z = spark.read.parquet(f"{tiny_root}/taxi_zones.parquet")
    lake = land_months(g, f"{loc}/lake", keep_source_file=True)
    index = f"{loc}/days"
    write_day_index(read_lake(spark, lake), index, "lpep_pickup_datetime")
    revenue = f"{loc}/revenue"
    write_partitioned(m.daily_zone_revenue(read_lake(spark, lake), z), revenue, "pickup_date",
                      name="tiny_daily_revenue")
    untouched = {p.name for p in pathlib.Path(revenue).iterdir()
                 if p.name.startswith("pickup_date=2024")}
    before = {n: sorted(f.stat().st_mtime_ns for f in (pathlib.Path(revenue) / n)
                        .iterdir()) for n in untouched}
    # The reloaded November file lost its 30 November trip and gained one on 5 November.
    nov = g.filter(F.col("source_file") == "green_tripdata_2025-11.parquet")
    new = nov.filter(F.to_date("lpep_pickup_datetime") != F.lit("2025-11-30").cast("date")) \
        .unionByName(nov.limit(1).withColumn(
            "lpep_pickup_datetime", F.lit("2025-11-05 07:00:00").cast("timestamp_ntz")))
    refresh_revenue_days(spark, lake, index, new, z, "tiny_daily_revenue", revenue)
    # Running the same reload again (as after a failed attempt) changes nothing.
    refresh_revenue_days(spark, lake, index, new, z, "tiny_daily_revenue", revenue)
    others = g.filter(F.col("source_file") != "green_tripdata_2025-11.parquet")
    expected = m.daily_zone_revenue(others.unionByName(new), z)
    got = spark.read.parquet(revenue).select(*REVENUE_COLUMNS)
    assert rows_of(got) == rows_of(expected.select(*REVENUE_COLUMNS))
    for n in untouched:
        now = sorted(f.stat().st_mtime_ns for f in (pathlib.Path(revenue) / n)
                     .iterdir())
        assert now == before[n]
    # The file comes once more, now without rows.
    refresh_revenue_days(spark, lake, index, new.limit(0), z, "tiny_daily_revenue", revenue, reloaded=(2025, 11))
    left = m.daily_zone_revenue(others, z).select(*REVENUE_COLUMNS)
    assert rows_of(spark.read.parquet(revenue).select(*REVENUE_COLUMNS)) == rows_of(left)
    assert rows_of(spark.table("tiny_daily_revenue").select(*REVENUE_COLUMNS)) == rows_of(left)

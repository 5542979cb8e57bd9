"""Lake loads, file rewrites, CSV statistics and database loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_clustered_days_split_a_run_of_identical_rows(spark, scratch_dir):
    import datetime as dt
    from farebox.sinks.lake import write_clustered
    # Made-up rows: one trip copied 4,000 times plus a few others on the same day.
    t = dt.datetime(2024, 3, 2, 8)
    rows = [(1, t, t)] * 4000 + [(2, t, t + dt.timedelta(hours=1))] * 10
    df = spark.createDataFrame(rows, "VendorID long, tpep_pickup_datetime timestamp_ntz, "
                               "tpep_dropoff_datetime timestamp_ntz").repartition(4)
    path = f"{scratch_dir}/clustered_copies"
    write_clustered(df, path, "tpep_dropoff_datetime", ["VendorID"], day_col="dropoff_day",
                    tie_break=["tpep_pickup_datetime"])
    files = (spark.read.parquet(path).groupBy("_metadata.file_name")
             .agg(F.count(F.lit(1)).alias("n"), F.min("VendorID").alias("lo"),
                  F.max("VendorID").alias("hi")).collect())
    assert sum(r["n"] for r in files) == 4010
    assert max(r["n"] for r in files) < 4000
    assert spark.read.parquet(path).columns == ["VendorID", "tpep_pickup_datetime",
                                                "tpep_dropoff_datetime", "dropoff_day"]


def test_periods_mix_parquet_and_csv_months(spark, sf001, scratch_dir):
    from farebox.schemas import YELLOW_RAW
    from farebox.sources.files import scan_periods
    root = f"{scratch_dir}/mixed_months"
    y = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    month = {m: y.filter(F.col("source_file") == f"yellow_tripdata_2024-0{m}.parquet")
             .drop("source_file") for m in (1, 2, 3)}
    month[1].write.parquet(f"{root}/yellow_tripdata_2024-01.parquet")
    # February is written with its codes as double, as a drifted month would be.
    month[2].withColumns({c: F.col(c).cast("double") for c in ("payment_type", "PULocationID")}) \
        .write.parquet(f"{root}/yellow_tripdata_2024-02.parquet")
    month[3].write.option("header", True).option("compression", "gzip") \
        .csv(f"{root}/yellow_tripdata_2024-03.csv.gz")
    schema = YELLOW_RAW
    rows = scan_periods(spark, root, "yellow", [(2024, 1), (2024, 2), (2024, 3)], schema)
    counts = {(r["year"], r["month"]): r["count"] for r in rows.groupBy("year", "month").count()
              .collect()}
    assert counts == {(2024, m): month[m].count() for m in (1, 2, 3)}
    assert dict(rows.dtypes)["payment_type"] == "bigint"
    for m in (2, 3):
        read = rows.filter(F.col("month") == m).drop("year", "month", "source_file")
        assert read.exceptAll(month[m]).count() == 0 and month[m].exceptAll(read).count() == 0
    with pytest.raises(FileNotFoundError):
        scan_periods(spark, root, "yellow", [(2024, 1), (2024, 4)], schema)
    assert scan_periods(spark, root, "yellow", [(2024, 1), (2024, 4)], schema,
                        skip_missing=True).count() == month[1].count()


def test_external_table_create_if_absent_keeps_the_first(spark, sf001, scratch_dir):
    from farebox.sources.catalog import external_table
    a = f"{scratch_dir}/ext_a"
    b = f"{scratch_dir}/ext_b"
    spark.range(2).write.parquet(a)
    spark.range(5).write.parquet(b)
    assert external_table(spark, "ext_once", a).count() == 2
    assert external_table(spark, "ext_once", b, replace=False).count() == 2
    assert external_table(spark, "ext_once", b).count() == 5


def test_landing_a_second_month_keeps_the_first(spark, scratch_dir):
    from farebox.sinks.lake import write_lake
    for month in (1, 2, 2):
        target = write_lake(spark.range(3).selectExpr("id", "2024 year", f"{month} month"), f"{scratch_dir}/two_months", "green")
    assert sorted((r.month, r["count"]) for r in spark.read.parquet(target).groupBy("month").count().collect()) == [(1, 3), (2, 3)]


def test_a_second_session_keeps_the_settings_of_the_first(spark):
    from farebox.session import session_with
    other = session_with(spark, {"spark.sql.shuffle.partitions": "3"})
    assert other.conf.get("spark.sql.shuffle.partitions") == "3" and spark.conf.get("spark.sql.shuffle.partitions") != "3"
    assert other.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert other.conf.get("spark.sql.parquet.outputTimestampType") == spark.conf.get("spark.sql.parquet.outputTimestampType")

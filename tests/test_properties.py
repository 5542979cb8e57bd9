"""Bounds and laws that hold for any input: estimates, samples, round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from farebox.jobs import quality, streams, warehouse
from farebox.jobs.common import YELLOW_HALF_YEAR_FILES


def test_trip_key_estimate_within_five_percent(spark, sf001):
    est = quality.approx_distinct_trip_keys(spark, sf001).first()[0]
    y = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter("VendorID IS NOT NULL")
    exact = y.select("VendorID", "tpep_pickup_datetime").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_pickup_estimate_within_five_percent(spark, sf001):
    est = warehouse.approx_distinct_pickup_locations(spark, sf001).first()[0]
    y = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter(
        F.col("source_file").isin(YELLOW_HALF_YEAR_FILES))
    exact = y.select("PULocationID").dropna().distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_dropping_the_external_table_keeps_its_files(spark, sf001):
    warehouse.build_warehouse_tables(spark, sf001).collect()
    location = spark.sql("DESCRIBE TABLE EXTENDED external_yellow_tripdata") \
        .filter("col_name = 'Location'").first()["data_type"]
    spark.sql("DROP TABLE external_yellow_tripdata")
    assert spark.read.parquet(location).count() > 0


def test_published_messages_write_every_field(spark, sf001):
    import farebox.streaming.topic as topic
    g = spark.read.parquet(f"{sf001}/green_trips.parquet").filter(
        F.col("source_file") == "green_tripdata_2025-10.parquet")
    texts = [r[0] for r in topic.trip_message_values(g).collect()]
    assert len(texts) == g.count()
    for t in texts:
        assert list(json.loads(t)) == topic.PUBLISHED_FIELDS
    assert any("null" in t for t in texts)
    assert streams.publish_trips_to_topic(spark, sf001).count() == g.count()


def test_a_managed_table_is_never_dropped_for_an_external_one(spark):
    import pytest

    from farebox.sources.catalog import external_table
    spark.range(3).write.mode("overwrite").saveAsTable("kept_managed_table")
    with pytest.raises(ValueError):
        external_table(spark, "kept_managed_table", "/nonexistent")
    assert spark.table("kept_managed_table").count() == 3


def test_a_managed_table_is_never_replaced_by_a_stored_model(spark):
    import pytest

    from farebox.sinks.lake import replace_table
    spark.range(2).write.mode("overwrite").saveAsTable("kept_managed_model")
    with pytest.raises(ValueError):
        replace_table(spark.range(5), "kept_managed_model", "/tmp/never-written")
    assert spark.table("kept_managed_model").count() == 2


def test_outputs_follow_the_output_setting(spark, sf001, scratch_dir):
    from farebox.jobs import models
    from farebox.session import OUTPUT_DIR_SETTING
    spark.conf.set(OUTPUT_DIR_SETTING, f"{scratch_dir}/outputs")
    try:
        models.build_zone_dimension(spark, sf001).count()
        files = spark.read.parquet(f"{scratch_dir}/outputs/dim_zones-*").inputFiles()
        assert files and all(f"{scratch_dir}/outputs/" in f for f in files)
    finally:
        spark.conf.unset(OUTPUT_DIR_SETTING)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from farebox.jobs import models, streams
    from tests.helpers import rows_of
    jobs = [models.daily_zone_revenue, models.stage_green_trips, streams.batch_pickup_sessions,
            quality.duplicate_trip_keys]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows_of(job(spark, sf001)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_dedupe_is_idempotent_and_union_keeps_service_sums(spark, sf001):
    from farebox.operators.relational import union_all
    from farebox.plans import models as m
    from farebox.schemas import STAGED_GREEN
    from tests.helpers import rows_of
    green = m.stage_green(spark.read.parquet(f"{sf001}/green_trips.parquet"))
    again = m.first_per_trip(green, STAGED_GREEN)
    assert rows_of(again) == rows_of(green)
    yellow = m.stage_yellow(spark.read.parquet(f"{sf001}/yellow_trips.parquet"))
    both = union_all(green.withColumn("service_type", F.lit("Green")),
                     yellow.withColumn("service_type", F.lit("Yellow")))
    sums = {r["service_type"]: r["s"] for r in
            both.groupBy("service_type").agg(F.sum("total_amount").alias("s")).collect()}
    assert sums["Green"] == green.agg(F.sum("total_amount")).first()[0]
    assert sums["Yellow"] == yellow.agg(F.sum("total_amount")).first()[0]


def test_forecast_beats_the_count_of_four_weeks_before(spark, sf001):
    from farebox.jobs import demand
    from farebox.jobs.models import planned_trip_ends
    rows = demand.zone_demand_forecast(spark, sf001).toPandas()
    trips = planned_trip_ends(spark, sf001).selectExpr("pickup_location_id", "to_date(pickup_datetime) + 28 AS day").toPandas()
    before = trips.groupby(["pickup_location_id", "day"]).size().rename("naive").reset_index()
    both = rows.merge(before, "left", ["pickup_location_id", "day"]).fillna({"naive": 0})
    assert len(rows) == len(both) == 31 * rows.pickup_location_id.nunique()
    assert ((both.predicted_pickups - both.actual_pickups) ** 2).mean() <= ((both.naive - both.actual_pickups) ** 2).mean()

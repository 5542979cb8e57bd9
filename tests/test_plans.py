"""Physical plans: pruning, pushdown, broadcasts and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from farebox.jobs import models, warehouse
from farebox.jobs.common import table
from farebox.plans import models as plans
from tests.helpers import rows_of


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_count_reads_only_the_file_name(spark, sf001):
    p = plan(warehouse.total_records(spark, sf001))
    assert "ReadSchema: struct<source_file:string>" in p


def test_distinct_pickups_reads_one_column(spark, sf001):
    p = plan(warehouse.distinct_pickup_locations(spark, sf001))
    assert "ReadSchema: struct<PULocationID:bigint,source_file:string>" in p


def test_dropoff_range_prunes_day_partitions(spark, sf001):
    df = warehouse.vendors_in_dropoff_range(spark, sf001)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(dropoff_day" in p
    assert "dropoff_day#" in p and "2024-03-01" in p and "2024-03-15" in p
    df.collect()


def test_zone_join_is_a_broadcast(spark, sf001):
    green = spark.read.parquet(f"{sf001}/green_trips.parquet")
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet")
    from farebox.plans.models import daily_zone_revenue
    p = plan(daily_zone_revenue(green, zones))
    assert "BroadcastHashJoin" in p
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,PULocationID:bigint," in p


def test_staging_dedupe_limits_before_the_shuffle(spark, sf001):
    p = plan(models.stage_yellow_trips(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_stored_fact_times_allow_row_group_skipping(spark, sf001, scratch_dir):
    import pyarrow.parquet as pq
    import glob
    fact = models.build_fact_trips(spark, sf001)
    path = f"{scratch_dir}/fact_copy"
    fact.write.mode("overwrite").parquet(path)
    meta = pq.ParquetFile(glob.glob(f"{path}/*.parquet")[0]).metadata
    col = [meta.row_group(0).column(i) for i in range(meta.num_columns)
           if meta.row_group(0).column(i).path_in_schema == "pickup_datetime"][0]
    assert col.physical_type == "INT64" and col.statistics.has_min_max


def test_messages_are_parsed_once(spark, sf001):
    from farebox.streaming.topic import decode_trip_messages
    messages = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        decode_trip_messages(messages).explain()
    assert buf.getvalue().count("from_json(") == 1


def test_dealt_rows_need_no_other_shuffle(spark, sf001):
    raw = {s: table(spark, sf001, f"{s}_trips") for s in ("green", "yellow")}
    dim = plans.dim_zones(table(spark, sf001, "taxi_zones"))
    within = ["trip_slot"]
    dealt = plans.fact_trips(plans.stage_green(plans.dealt_by_trip(raw["green"], "lpep_pickup_datetime", 4), within=within),
                              plans.stage_yellow(plans.dealt_by_trip(raw["yellow"], "tpep_pickup_datetime", 4), within=within), dim, within=within)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2
    whole = plans.fact_trips(plans.stage_green(raw["green"]), plans.stage_yellow(raw["yellow"]), dim)
    assert rows_of(dealt.drop(*within)) == rows_of(whole)

"""Small operators on tiny made-up frames, each with its answer worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.scalar import date_of, encode_json, period_labels, year_of
from farebox.operators import relational
from farebox.sinks.lake import append_table, create_view
from farebox.sources.catalog import sql_over_views


@pytest.fixture
def trips(spark):
    rows = [(1, dt.datetime(2024, 3, 1, 0, 0), 5.0, "a"), (2, dt.datetime(2024, 3, 15, 0, 0), None, "b"),
            (2, dt.datetime(2024, 3, 15, 0, 0, 1), 7.0, None), (None, dt.datetime(2024, 2, 29, 23), 1.0, "a")]
    return spark.createDataFrame(rows, "vendor long, ts timestamp_ntz, amount double, tag string")


def test_aggregates_and_top_k(trips):
    assert relational.count_rows(trips).first()[0] == 4
    assert relational.count_distinct(trips, "vendor").first()[0] == 2
    assert relational.distinct_values(trips, "vendor").count() == 3
    by_vendor = {r["vendor"]: r["total"] for r in relational.group_sum(
        trips, ["vendor"], {"total": "amount"}).collect()}
    assert by_vendor == {1: 5.0, 2: 7.0, None: 1.0}
    assert {r["vendor"]: r["count"] for r in relational.group_count(trips, ["vendor"])
            .collect()} == {1: 1, 2: 2, None: 1}
    assert relational.global_max(trips, F.col("amount"), "m").first()["m"] == 7.0
    top = relational.top_k(trips.dropna(subset=["amount"]), [F.col("amount").desc()], 2)
    assert [r["amount"] for r in top.collect()] == [7.0, 5.0]
    bottom = relational.bottom_k(trips.dropna(subset=["amount"]), "amount", 1)
    assert [r["amount"] for r in bottom.collect()] == [1.0]
    assert relational.preview(trips, 3).count() == 3


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "k long, fare double")
    b = spark.createDataFrame([(3,)], "k long")
    rows = sorted(tuple(r) for r in relational.union_all(a, b).collect())
    assert rows == [(1, 2.0), (3, None)]


def test_time_labels_and_json(trips):
    r = trips.select(date_of("ts").alias("d"), year_of("ts").alias("y"),
                     *[c.alias(n) for c, n in zip(period_labels("ts"), ("yyyy", "mm"))]).first()
    assert (r["d"], r["y"], r["yyyy"], r["mm"]) == (dt.date(2024, 3, 1), 2024, "2024", "03")
    text = trips.select(encode_json(trips.select("vendor", "amount", "tag")).alias("j")).collect()
    assert json.loads(text[1]["j"]) == {"vendor": 2, "amount": None, "tag": "b"}


def test_views_and_appends(spark, trips, scratch_dir):
    create_view(trips, "tiny_trips_view")
    out = sql_over_views(spark, "SELECT count(*) AS n FROM tiny_trips_view t JOIN other o "
                                "ON t.vendor = o.vendor", other=trips.select("vendor").distinct())
    assert out.first()["n"] == 3
    path = f"{scratch_dir}/appended"
    append_table(trips, "tiny_appended", path)
    append_table(trips, "tiny_appended", path)
    assert spark.table("tiny_appended").count() == 8

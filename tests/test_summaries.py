"""Answers from stored monthly summaries against exact ones."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.jobs import summaries as jobs
from farebox.jobs.common import run_dir, table
from farebox.plans import layout, summaries
from tests.conftest import duck
from tests.helpers import rows_of, sql_rows

RANGES_SQL = """
WITH t AS (SELECT CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE) AS m, * FROM yellow_trips),
m AS (SELECT DISTINCT m FROM t)
SELECT a.m, b.m, count(DISTINCT "PULocationID"), count(DISTINCT CASE WHEN "VendorID" IS NOT NULL THEN ("VendorID", tpep_pickup_datetime) END)
FROM m a JOIN m b ON a.m <= b.m JOIN t ON t.m BETWEEN a.m AND b.m GROUP BY 1, 2
"""


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_distinct_counts_of_any_months(spark, root):
    exact = {(a, b): counts for a, b, *counts in duck(root).execute(RANGES_SQL).fetchall()}
    got = {(r.first_month, r.last_month): (r.pickup_locations, r.trip_keys) for r in jobs.distinct_counts_by_month_range(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for pair in exact for a, b in zip(got[pair], exact[pair]))


def test_column_drift_is_near_the_exact_one(spark, root):
    trips = pq.read_table(f"{root}/yellow_trips.parquet")
    months = np.array([name[-15:-8] for name in trips["source_file"].to_pylist()])
    got = {(r.month, r.column_name): r for r in jobs.monthly_column_drift(spark, root).collect()}
    names = [f.name for f in trips.schema if str(f.type) == "double" and f.name != "RatecodeID"]
    assert got.keys() == {(month, name) for month in set(months) for name in names}
    for name in names:
        values, before = trips[name].to_numpy(), None
        for month in sorted(set(months)):
            ours, r = values[months == month], got[month, name]
            kept = np.sort(ours[~np.isnan(ours.astype(float))])
            assert r.null_share == pytest.approx(1 - len(kept) / len(ours))
            if not len(kept):
                assert (r.p05, r.p50, r.p95, r.drift) == (None,) * 4
                continue
            for share, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
                assert (kept < value).mean() <= share + 0.01 and (kept <= value).mean() >= share - 0.01
            if before is None:
                assert r.drift is None
            else:
                points = np.union1d(kept, before)
                exact = np.abs(np.searchsorted(kept, points, "right") / len(kept) - np.searchsorted(before, points, "right") / len(before)).max()
                assert abs(r.drift - exact) <= 0.03, (month, name)
            before = kept


def test_reloaded_month_replaces_its_summary_alone(spark, odd):
    path, trips = f"{run_dir(spark, 'test_summary')}/months", table(spark, odd, "green_trips")
    may = F.col("source_file") == "green_tripdata_2024-05.parquet"
    summaries.store_summary(summaries.zone_day_totals(trips), path)
    whole = rows_of(spark.read.parquet(path))
    summaries.store_summary(summaries.zone_day_totals(trips.where(may).limit(3)), path)
    now = spark.read.parquet(path)
    assert now.where("year = 2024 and month = 5").agg(F.sum("trips")).first()[0] == 3
    summaries.store_summary(summaries.zone_day_totals(trips.where(may)), path)
    assert rows_of(spark.read.parquet(path)) == whole


def test_zone_revenue_equals_sql(spark, root):
    assert rows_of(jobs.zone_revenue_by_period(spark, root)) == sql_rows(duck(root), jobs.ZONE_REVENUE_SQL)


def test_split_periods_add_up(spark, odd):
    draw = random.Random(4)
    days = sorted(datetime.date(2024, 1, 1) + datetime.timedelta(days=draw.randint(0, 700)) for _ in range(6))
    one = datetime.timedelta(days=1)
    parts = [(a, b - one) for a, b in zip(days, days[1:]) if a < b]
    rows = jobs.zone_revenue_by_period(spark, odd, [(days[0], days[-1] - one), *parts]).collect()
    sums = defaultdict(lambda: [0, 0])
    for r in rows:
        whole = (r.first_day, r.last_day) == (days[0], days[-1] - one)
        for i, value in enumerate((r.trip_count, r.revenue)):
            sums[r.Borough, r.Zone][i] += value if whole else -value
    assert all(left == [0, 0] for left in sums.values())


def test_filters_read_part_of_the_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(layout, "LEAST_FILES", 32)
    trips, path = table(spark, sf001, "yellow_trips"), f"{run_dir(spark, 'test_layout')}/trips"
    filters = {"VendorID": F.col("VendorID"), "PULocationID": F.col("PULocationID")}
    layout.write_for_filters(trips, path, filters)
    assert rows_of(spark.read.parquet(path)) == rows_of(trips)
    # What the files' own statistics say.
    blocks = []
    for file in spark.read.parquet(path).inputFiles():
        footer = pq.ParquetFile(file.removeprefix("file://")).metadata
        for i in range(footer.num_row_groups):
            group = footer.row_group(i)
            blocks.append((group.num_rows, {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}))
    reads = defaultdict(list)
    for r in layout.rows_read(spark, path, filters).collect():
        exact = sum(n for n, columns in blocks if columns[r.filter_column].has_min_max
                    and columns[r.filter_column].min <= r.value <= columns[r.filter_column].max)
        assert r.matching_rows <= r.read_rows == exact
        reads[r.filter_column].append(exact)
    assert all(np.mean(found) <= trips.count() / 2 for found in reads.values())

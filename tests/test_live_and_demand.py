"""Live revenue, cab shortfall and predicted durations. Messages are made up."""

from __future__ import annotations

import datetime
import statistics

import pytest
from pyspark.sql import functions as F

from farebox.jobs import demand, models, streams
from farebox.jobs.common import run_dir, table
from farebox.plans.fact_reports import duration_predictions
from farebox.sinks.lake import stored_table
from farebox.streaming import archive, live
from tests.conftest import duck
from tests.helpers import rows_of, sql_rows


@pytest.mark.parametrize("job, sql", [(streams.live_daily_zone_revenue, streams.LIVE_REVENUE_SQL),
                                      (demand.zone_cab_shortfall, demand.CAB_SHORTFALL_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_equals_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert rows_of(job(spark, root)) == sql_rows(duck(root), sql)


def test_month_file_takes_the_messages_place(spark, odd):
    loc, name, zones = run_dir(spark, "test_live"), "test_live_revenue", table(spark, odd, "taxi_zones")
    green = table(spark, odd, "green_trips")
    october = F.col("source_file") == "green_tripdata_2025-10.parquet"
    live.store_file_totals(green.where(~october), f"{loc}/totals")
    files, messages = spark.read.parquet(f"{loc}/totals"), archive.read_archive(spark, f"{loc}/archive")
    live.create_live_revenue(name, f"{loc}/table", files, messages, zones)
    value = '{"lpep_pickup_datetime":"%s 10:00:00","PULocationID":1,"total_amount":5.5}'
    batch = spark.createDataFrame([(1, value % "2025-10-03"), (2, value % "1999-01-01"), (3, value % "2025-10-03")], "msg_offset long, value string")
    write = archive.archive_writer(f"{loc}/archive", f"{loc}/quarantine", lambda session, days: live.refresh_days(
        session, name, days, files, archive.read_archive(session, f"{loc}/archive"), zones))
    for batch_id in (0, 0):  # the same micro-batch again
        write(batch, batch_id)
    assert stored_table(spark, name).agg(F.sum("live_trips")).first()[0] == 2
    live.settle_month(spark, name, green.where(october), f"{loc}/totals", archive.read_archive(spark, f"{loc}/archive"), zones)
    settled = stored_table(spark, name)
    assert settled.agg(F.sum("live_trips")).first()[0] == 0
    assert settled.where("pickup_date = date'1999-01-01'").count() == 0
    sums = ["pickup_date", "Borough", "Zone", "daily_revenue", "total_distance", "trip_count"]
    assert rows_of(settled.select(*sums)) == sql_rows(duck(odd), models.DAILY_ZONE_REVENUE_SQL)


def test_predictions_beat_the_overall_median(spark, sf001):
    fact = models.planned_fact_trips(spark, sf001).where("dropoff_datetime > pickup_datetime").select("pickup_datetime", "dropoff_datetime").collect()
    start, end = datetime.datetime(2025, 12, 1), datetime.datetime(2026, 1, 1)

    def minutes(r) -> float:
        return (r.dropoff_datetime - r.pickup_datetime).total_seconds() / 60

    overall = statistics.median(minutes(r) for r in fact if r.dropoff_datetime < start)
    actual = [minutes(r) for r in fact if start <= r.pickup_datetime < end]
    found = demand.predict_trip_durations(spark, sf001).collect()
    assert sorted(round(r.actual_minutes, 6) for r in found) == sorted(round(x, 6) for x in actual)
    assert all(0 < r.predicted_minutes < 1e6 for r in found)
    error = statistics.median(abs(r.predicted_minutes - r.actual_minutes) for r in found)
    assert error <= 0.8 * statistics.median(abs(x - overall) for x in actual)


def test_later_trips_change_no_prediction(spark):
    def predicted(last_minutes: int) -> float:
        rows = [(1, f"2025-11-{day:02d} 08:00:00", day, 2.0) for day in range(1, 20)] + [(2, "2025-12-03 08:00:00", last_minutes, 2.0)]
        fact = spark.createDataFrame(rows, "vendor_id long, p string, m int, trip_distance double").selectExpr(
            "vendor_id", "timestamp(p) AS pickup_datetime", "timestampadd(MINUTE, m, timestamp(p)) AS dropoff_datetime", "trip_distance",
            "'Green' AS service_type")
        return duration_predictions(fact, "2025-12-01").first().predicted_minutes

    assert predicted(5) == predicted(500) == 10

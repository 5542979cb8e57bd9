"""Reports over the trip fact; each takes the fact as a frame (stored or planned)."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_service_revenue(fact: DataFrame) -> DataFrame:
    """Trips, revenue and distance per service and pickup month, summed exactly as decimals."""
    return fact.groupBy(
        "service_type",
        F.year("pickup_datetime").alias("pickup_year"),
        F.month("pickup_datetime").alias("pickup_month"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").cast("decimal(38,9)").alias("total_revenue"),
        F.sum("trip_distance").cast("decimal(38,9)").alias("total_distance"),
    )


def borough_flows(fact: DataFrame) -> DataFrame:
    """Trips per (pickup borough, drop-off borough) pair."""
    return fact.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trip_count"))


def hourly_profile(fact: DataFrame) -> DataFrame:
    """Trips and revenue per service and pickup hour of the day."""
    return fact.groupBy("service_type", F.hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").cast("decimal(38,9)").alias("total_revenue"))


def top_routes(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (pickup zone, drop-off zone) routes of each service.

    Routes are counted with a partial aggregate; the ranking window runs
    over one row per route (at most zones squared per service), not trips.
    Ties rank by pickup zone, then drop-off zone.
    """
    routes = fact.groupBy("service_type", "pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trip_count"))
    rank = Window.partitionBy("service_type").orderBy(
        F.col("trip_count").desc(), "pickup_zone", "dropoff_zone")
    return routes.withColumn("route_rank", F.row_number().over(rank)).filter(
        F.col("route_rank") <= k).select("service_type", "route_rank", "pickup_zone",
                                         "dropoff_zone", "trip_count")


def _zone_days(fact: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Pickups per zone id and day, for the days from ``first`` to ``last``."""
    return (fact.select("pickup_location_id", F.to_date("pickup_datetime").alias("day"))
            .where(F.col("day").between(F.lit(first), F.lit(last)))
            .groupBy("pickup_location_id", "day").agg(F.count(F.lit(1)).alias("pickups")))


def daily_demand_percentiles(fact: DataFrame, zones: DataFrame, first: str, last: str) -> DataFrame:
    """Per zone, the median, 90th and 99th percentile and maximum of its daily pickups.

    A percentile is the smallest daily value that so many of all days don't
    exceed; days without pickups count as 0. A zone's values are gathered only
    after counting, so there is at most one per day.
    """
    start, end = datetime.date.fromisoformat(first), datetime.date.fromisoformat(last)
    days = (end - start).days + 1
    values = _zone_days(fact, start, end).groupBy("pickup_location_id").agg(
        F.sort_array(F.collect_list("pickups")).alias("pickups"))

    def percentile(percent: int) -> Column:
        place = F.lit(-(-days * percent // 100) - days) + F.size("pickups")
        value = F.when(place > 0, F.element_at("pickups", F.greatest(place, F.lit(1))))
        return F.coalesce(value, F.lit(0)).cast("long")
    return (zones.select(F.col("locationid").cast("long").alias("pickup_location_id"), "borough", "zone")
            .join(values, "pickup_location_id", "left")
            .select("pickup_location_id", "borough", "zone", percentile(50).alias("p50_pickups"), percentile(90).alias("p90_pickups"),
                    percentile(99).alias("p99_pickups"), percentile(100).alias("max_pickups")))


def demand_forecast(fact: DataFrame, zones: DataFrame, month: str, weeks: int = 8) -> DataFrame:
    """Each zone's pickups per day of a month, predicted and actual.

    The prediction is the zone's mean on the same weekday over the ``weeks``
    weeks before the month, so no later trip touches it.
    """
    start = datetime.date.fromisoformat(month).replace(day=1)
    end = (start + datetime.timedelta(days=31)).replace(day=1) - datetime.timedelta(days=1)
    daily = _zone_days(fact, start - datetime.timedelta(weeks=weeks), end)
    before = (daily.where(F.col("day") < F.lit(start)).groupBy("pickup_location_id", F.dayofweek("day").alias("weekday"))
              .agg((F.sum("pickups") / weeks).alias("predicted_pickups")))
    wanted = zones.select(F.col("locationid").cast("long").alias("pickup_location_id"),
                          F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")).withColumn("weekday", F.dayofweek("day"))
    return (wanted.join(before, ["pickup_location_id", "weekday"], "left").join(daily, ["pickup_location_id", "day"], "left")
            .select("pickup_location_id", "day", F.coalesce("predicted_pickups", F.lit(0.0)).alias("predicted_pickups"),
                    F.coalesce("pickups", F.lit(0)).cast("long").alias("actual_pickups")))


def peak_in_progress(fact: DataFrame) -> DataFrame:
    """Per service and day, the largest number of trips under way at once and
    the first instant it was reached.

    A trip is under way from its pickup up to, not including, its drop-off, on
    every day it touches. Starts and ends are first summed per instant, so a
    day's window holds one row per second at most, however many trips it saw.
    """
    trips = fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime")).select(
        "service_type", "pickup_datetime", "dropoff_datetime",
        F.explode(F.sequence(F.to_date("pickup_datetime"), F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))))
        .alias("day"))
    ends_today = F.to_date("dropoff_datetime") == F.col("day")
    turns = F.array(F.struct(F.greatest("pickup_datetime", F.col("day").cast("timestamp")).alias("at"), F.lit(1).alias("change")),
                    F.when(ends_today, F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
    instants = (trips.select("service_type", "day", F.inline(F.array_compact(turns)))
                .groupBy("service_type", "day", "at").agg(F.sum("change").alias("change")))
    until = Window.partitionBy("service_type", "day").orderBy("at")
    return (instants.withColumn("trips", F.sum("change").over(until)).groupBy("service_type", "day")
            .agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_time")))


def cab_shortfall(fact: DataFrame) -> DataFrame:
    """Per zone and day, the free cabs that must stand there at midnight so
    that every pickup finds one, with the day's departures and arrivals.

    Cabs are needed where a day's departures so far outnumber its arrivals so
    far; a cab that arrives at the instant of a departure can serve it. Trips
    are first summed per zone and instant, so a window holds one row per second
    of a day at most. Trips that don't end after they begin are left out.
    """
    moves = fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime")).select(F.inline(F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), F.col("pickup_zone").alias("zone"), F.col("pickup_datetime").alias("at"),
                 F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), F.col("dropoff_zone").alias("zone"), F.col("dropoff_datetime").alias("at"),
                 F.lit(0).alias("departures"), F.lit(1).alias("arrivals")))))
    zone_day = ["location_id", "zone", F.to_date("at").alias("day")]
    instants = moves.groupBy(*zone_day, "at").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    so_far = Window.partitionBy("location_id", "zone", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (instants.withColumn("short", F.sum(F.col("departures") - F.col("arrivals")).over(so_far)).groupBy("location_id", "zone", "day")
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.greatest(F.max("short"), F.lit(0)).cast("long").alias("cabs_needed")))


def duration_predictions(fact: DataFrame, month: str, least_trips: int = 50) -> DataFrame:
    """How long each trip of a month takes, predicted at its pickup, beside the
    time it took, in minutes.

    The prediction is the median of trips of about the same length (steps of a
    tenth of its doubling) that ended before the month began: those of the same
    service and hour of the day where there are ``least_trips`` of them, else
    all of that length, else all trips. Only what is known at pickup is used.
    """
    start = datetime.date.fromisoformat(month).replace(day=1)
    end = (start + datetime.timedelta(days=31)).replace(day=1)
    miles = F.col("trip_distance").cast("double")
    minutes = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 60e6
    trips = fact.where(F.col("dropoff_datetime") > F.col("pickup_datetime")).select(
        "vendor_id", "pickup_datetime", "dropoff_datetime", "service_type", F.hour("pickup_datetime").alias("hour"), minutes.alias("minutes"),
        F.when(miles > 0, F.floor(F.log2(miles) * 10)).otherwise(-1000).cast("int").alias("length"))  # -1000: not known
    known = trips.where(F.col("dropoff_datetime") < F.lit(start).cast("timestamp"))
    wanted = trips.where((F.col("pickup_datetime") >= F.lit(start).cast("timestamp")) & (F.col("pickup_datetime") < F.lit(end).cast("timestamp")))
    median = F.percentile_approx("minutes", 0.5, 1000)
    alike, overall = ["length", "service_type", "hour"], known.agg(median).first()[0]
    near = known.groupBy(*alike).agg(median.alias("near"), F.count("*").alias("n")).where(F.col("n") >= least_trips).drop("n")
    far = known.groupBy("length").agg(median.alias("far"))
    return wanted.join(near, alike, "left").join(far, "length", "left").select(
        "vendor_id", "pickup_datetime", F.coalesce("near", "far", F.lit(overall), F.lit(1.0)).alias("predicted_minutes"),
        F.col("minutes").alias("actual_minutes"))

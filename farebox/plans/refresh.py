"""Keeping the stored trip fact up to date month by month.

Staged trips and the fact are stored in parts, one per pickup date. A trip's
key holds its pickup second, so all rows of a key, whichever file or service
they come from, belong to one part. When a month arrives, its staged rows are
merged by key into the parts they fall in; the fact is worked out anew only for
parts in which a trip changed. Other parts keep their files.

The steps run in an order that lets a failed load be repeated: the fact is
published before the staged trips it comes from, and the raw month lands last.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import among, join_pickup_dropoff, union_all
from farebox.plans import models
from farebox.plans.warehouse import land_months, months_holding, read_lake, restrict_to_days, write_day_index
from farebox.schemas import STAGED_GREEN, STAGED_YELLOW
from farebox.sinks.lake import clear_month, replace_table, stored_table, writer_tasks
from farebox.sinks.publish import partition_values, point_partitions, write_aside

PART = "pickup_date"
FACT = "fact_trips"
#: Per service: its staged table, staging, columns and raw pickup time.
SERVICES = {
    "green": ("stg_green_tripdata", models.stage_green, STAGED_GREEN, "lpep_pickup_datetime"),
    "yellow": ("stg_yellow_tripdata", models.stage_yellow, STAGED_YELLOW, "tpep_pickup_datetime"),
}
#: The part of trips without a pickup time.
NO_DATE = datetime.date(1000, 1, 1)


def in_parts(trips: DataFrame) -> DataFrame:
    """Trips with the part that they are stored in."""
    return trips.withColumn(PART, F.coalesce(F.to_date("pickup_datetime"), F.lit(NO_DATE)))


def _of_parts(trips: DataFrame, days: list[datetime.date]) -> DataFrame:
    return trips.where(F.col(PART).isin(days) if days else F.lit(False))


def _days(trips: DataFrame) -> list[datetime.date]:
    """The parts that trips fall in: as many as there are calendar days at most."""
    return [r[0] for r in trips.select(PART).distinct().collect()]


def build_trip_tables(spark: SparkSession, raw: dict[str, DataFrame], zones: DataFrame, location: str) -> None:
    """Store the raw lake, the staged trips and the fact from all ``raw`` rows.

    Raw rows are dealt by the part that they fall in, so that staging, the
    fact's choice of one trip per key and the write need no other shuffle.
    """
    def land(service: str) -> DataFrame:
        pickup = SERVICES[service][3]
        rows = read_lake(spark, land_months(raw[service], f"{location}/lake/{service}", keep_source_file=True))
        write_day_index(rows, f"{location}/days/{service}", pickup)
        return rows

    with ThreadPoolExecutor(max_workers=len(SERVICES) + 1) as pool:  # these tables don't depend on each other
        rows = dict(zip(SERVICES, pool.map(land, SERVICES)))
        pieces = _pieces(sum(pool.map(DataFrame.count, rows.values())))
        within, staged = [PART, "piece"], {}
        for service, (_, stage, columns, pickup) in SERVICES.items():
            by = {PART: F.coalesce(F.to_date(pickup), F.lit(NO_DATE)), "piece": F.pmod(models.trip_slot(pickup), F.lit(pieces))}
            staged[service] = stage(models.dealt_by_trip(rows[service], pickup, writer_tasks(zones), by), columns, within)
        tables = {SERVICES[service][0]: trips for service, trips in staged.items()}
        tables[FACT] = models.fact_trips(staged["green"], staged["yellow"], models.dim_zones(zones), within=within)
        list(pool.map(lambda table: replace_table(table[1].drop("piece"), table[0], f"{location}/{table[0]}", partition_by=[PART]), tables.items()))


def _pieces(rows: int) -> int:
    """Files for each part: one, and one more for each billion rows of the
    table, so that two years' days have some million rows a file."""
    return 1 + rows // 10**9


def store_in_parts(trips: DataFrame, name: str, path: str, rows: int) -> None:
    """Store trips as a table of parts."""
    piece = F.pmod(F.xxhash64("trip_id"), F.lit(_pieces(rows)))
    replace_table(trips.repartition(writer_tasks(trips), PART, piece), name, path, partition_by=[PART])


def _merged(spark: SparkSession, location: str, service: str, arrived: DataFrame, month: tuple[int, int], folder: str) -> list[datetime.date]:
    """Write the parts that the month touches, with its trips merged in, under
    ``folder``; return these parts.

    A trip that an earlier delivery of the month decided, but this one doesn't
    hold in the same form, is chosen again from all other months' rows.
    """
    name, stage, columns, pickup = SERVICES[service]
    new = in_parts(stage(arrived)).checkpoint()
    raw = read_lake(spark, f"{location}/lake/{service}")
    this_month = (F.col("year") == month[0]) & (F.col("month") == month[1])
    before = in_parts(stage(raw.where(this_month)))
    same = [before[c].eqNullSafe(new[c]) for c in columns]
    gone = before.join(new, same, "left_anti").select("trip_id", PART).checkpoint()
    days = sorted({*_days(new), *_days(gone)})
    stored = _of_parts(stored_table(spark, name), days)
    if not gone.isEmpty():
        dates = gone.select(PART).distinct()
        held = [(y, m) for y, m in months_holding(spark, f"{location}/days/{service}", dates) if (y, m) != month]
        others = raw.where(among(["year", "month"], held))
        again = in_parts(stage(restrict_to_days(others, dates, pickup))).join(gone, "trip_id", "left_semi")
        stored = union_all(stored.join(gone, "trip_id", "left_anti"), again)
    write_aside(in_parts(models.first_per_trip(union_all(stored, new).select(*columns), columns)), folder, [PART])
    return days


def _changed_days(before: DataFrame, after: DataFrame, columns: list[str], zones: DataFrame) -> tuple[list, list]:
    """The parts in which a trip came, went or changed, and those of them in
    which such a trip has both ends in known zones, so that the fact may hold it."""
    def whole(trips: DataFrame, side: str) -> DataFrame:
        return trips.select("trip_id", F.struct(*columns, PART).alias(side))

    differ = (whole(before, "old").join(whole(after, "new"), "trip_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
              .select(F.inline(F.array_compact(F.array("old", "new")))).checkpoint())
    placed = join_pickup_dropoff(differ, models.known_zones(zones), "pickup_location_id", "dropoff_location_id",
                                 zone_key="locationid", columns=("borough",))
    return _days(differ), _days(placed)


def refresh_trip_fact(spark: SparkSession, location: str, arrived: dict[str, DataFrame], month: tuple[int, int],
                      zones: DataFrame) -> list[datetime.date]:
    """Merge a month's files of both services into the staged trips and the
    fact; return the parts of the fact that were written.

    Loading the same month again writes none; a corrected file replaces what
    the month's earlier one brought. The lake must still hold the month as it
    was: ``land_trip_month`` comes afterwards.
    """
    run, dim = f"{location}/loads/{uuid.uuid4().hex[:12]}", models.dim_zones(zones)
    touched, changed, fact_days = {}, {}, set()
    for service, (name, _, columns, _) in SERVICES.items():
        touched[service] = _merged(spark, location, service, arrived[service], month, f"{run}/{name}")
        if touched[service]:
            table = stored_table(spark, name)
            after = spark.read.schema(table.schema).parquet(f"{run}/{name}")
            changed[service], placed = _changed_days(_of_parts(table, touched[service]), after, columns, dim)
            fact_days.update(placed)
    if fact_days:
        staged = []
        for service, (name, *_) in SERVICES.items():
            table = stored_table(spark, name)
            kept = _of_parts(table, sorted(fact_days - set(touched[service])))
            merged = spark.read.schema(table.schema).parquet(f"{run}/{name}") if touched[service] else table.limit(0)
            staged.append(kept.unionByName(_of_parts(merged, sorted(fact_days))))
        write_aside(in_parts(models.fact_trips(*staged, dim)), f"{run}/{FACT}", [PART])
        _publish(spark, FACT, f"{run}/{FACT}", fact_days)
    for service, days in changed.items():
        _publish(spark, SERVICES[service][0], f"{run}/{SERVICES[service][0]}", set(days))
    return sorted(fact_days)


def land_trip_month(spark: SparkSession, location: str, service: str, arrived: DataFrame, month: tuple[int, int]) -> None:
    """Replace a month of a service's raw lake and of its index of pickup days."""
    lake, index = f"{location}/lake/{service}", f"{location}/days/{service}"
    if arrived.isEmpty():
        clear_month(spark, lake, *month)
        clear_month(spark, index, *month)
    else:
        land_months(arrived, lake, keep_source_file=True)
        write_day_index(arrived, index, SERVICES[service][3])


def _publish(spark: SparkSession, name: str, folder: str, days: set[datetime.date]) -> None:
    written = spark.read.schema(stored_table(spark, name).schema).parquet(folder)
    filled = {day for day, in partition_values(written, [PART])} if days else set()
    point_partitions(spark, name, [PART], folder, [(day,) for day in sorted(days & filled)], [(day,) for day in sorted(days - filled)])

"""Staging and core models of the trip warehouse.

Staging types, renames and deduplicates each service; the core layer adds
the zone dimension and the trip facts. Every model is a function from
frames to a frame, so a fact table is one Catalyst plan: the staging
dedupes shuffle on the trip key, the zone joins are broadcasts of a
size-checked dimension, and the fact dedupe runs on the partitioning the
staging left (the union and the broadcast joins keep it), without another
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.scalar import nan_to_null, parse_integer_text, parse_timestamp, replace_text, surrogate_key
from farebox.operators.relational import dedupe_first, join_pickup_dropoff, sized_broadcast, union_all
from farebox.schemas import (
    FACT_FHV_TRIPS,
    FACT_TRIPS,
    MONEY,
    STAGED_FHV,
    STAGED_GREEN,
    STAGED_YELLOW,
)

_MONEY_COLUMNS = (
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge",
)


def dealt_by_trip(raw: DataFrame, pickup: str, tasks: int, by: dict[str, Column] | None = None) -> DataFrame:
    """Raw taxi rows dealt to ``tasks`` so that all rows of a trip key meet.

    ``by`` names columns to add and deal by; a trip's rows must agree in them.
    Staging can then choose each trip's row in place (its ``within``), so that
    only the raw columns are shuffled, without keys and decimals.
    """
    by = by or {"trip_slot": trip_slot(pickup)}
    return raw.where(F.col("VendorID").isNotNull()).withColumns(by).repartition(tasks, *by)


def trip_slot(pickup: str) -> Column:
    """A number that all rows of a vendor and pickup second share."""
    return F.xxhash64("VendorID", F.date_trunc("second", pickup))


def first_per_trip(df: DataFrame, columns: list[str], key: str = "trip_id", within: Sequence[str] = ()) -> DataFrame:
    """One row per trip key, survivor chosen by a total order.

    The order is drop-off time, pickup id, drop-off id, then every other
    column in output order, ascending with NULLs first, so the survivor is
    deterministic; rows equal on all of them are exact copies.
    """
    lead = ["dropoff_datetime", "pickup_location_id", "dropoff_location_id"]
    rest = [c for c in columns if c not in lead and c != key]
    order: list[Column] = [F.col(c).asc_nulls_first() for c in lead + rest]
    return dedupe_first(df, [*within, key], order)


def _stage_taxi(raw: DataFrame, pickup: str, dropoff: str, columns: list[str], within: Sequence[str]) -> DataFrame:
    """Shared staging of green and yellow trips. ``within`` names columns that
    a trip's rows share and that ``raw`` is dealt by; they are kept."""
    df = nan_to_null(raw.filter(F.col("VendorID").isNotNull()))
    # try_cast: a value a long or decimal(38,9) cannot hold becomes NULL
    # instead of failing the whole job on one corrupt row.
    def as_long(c: str) -> Column:
        return F.col(c).try_cast("long")

    src = {
        "vendor_id": as_long("VendorID"),
        "rate_code_id": as_long("RatecodeID"),
        "pickup_location_id": as_long("PULocationID"),
        "dropoff_location_id": as_long("DOLocationID"),
        "pickup_datetime": F.col(pickup).cast("timestamp"),
        "dropoff_datetime": F.col(dropoff).cast("timestamp"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": as_long("passenger_count"),
        "trip_type": as_long("trip_type") if "trip_type" in raw.columns else None,
        "payment_type_id": as_long("payment_type"),
    }
    for c in _MONEY_COLUMNS:
        if c in raw.columns:
            src[c] = F.col(c).try_cast(MONEY)
    staged = df.select(
        surrogate_key("VendorID", F.date_format(F.col(pickup), "yyyy-MM-dd HH:mm:ss")).alias("trip_id"),
        *[src[c].alias(c) for c in columns if c != "trip_id"], *within,
    )
    return first_per_trip(staged, columns, within=within)


def stage_green(raw: DataFrame, columns: list[str] = STAGED_GREEN, within: Sequence[str] = ()) -> DataFrame:
    """Staged green trips: 21 typed columns, one row per (vendor, pickup second)."""
    return _stage_taxi(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime", columns, within)


def stage_yellow(raw: DataFrame, columns: list[str] = STAGED_YELLOW, within: Sequence[str] = ()) -> DataFrame:
    """Staged yellow trips: 19 typed columns, one row per (vendor, pickup second)."""
    return _stage_taxi(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", columns, within)


def stage_fhv(raw: DataFrame, year: int = 2019, columns: list[str] = STAGED_FHV) -> DataFrame:
    """Staged for-hire trips from CSV text: 8 typed columns, one pickup year.

    Times parse only in the exact wire form; location ids accept integer
    text with an optional ``.0``; base codes are kept byte for byte.
    """
    pickup = parse_timestamp("pickup_datetime")
    df = raw.select(
        F.col("dispatching_base_num"),
        pickup.alias("pickup_datetime"),
        parse_timestamp("dropOff_datetime").alias("dropoff_datetime"),
        parse_integer_text("PUlocationID").alias("pickup_location_id"),
        parse_integer_text("DOlocationID").alias("dropoff_location_id"),
        F.when(F.col("SR_Flag").isin("1", "1.0"), F.lit(1).cast("long")).alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    ).filter(F.col("dispatching_base_num").isNotNull()
             & (F.year("pickup_datetime") == F.lit(year)))
    staged = df.select(
        surrogate_key("dispatching_base_num",
                      F.date_format("pickup_datetime", "yyyy-MM-dd HH:mm:ss")).alias("trip_id"),
        *[c for c in columns if c != "trip_id"],
    )
    return first_per_trip(staged, columns)


def dim_zones(lookup: DataFrame) -> DataFrame:
    """The zone dimension: every lookup row; ``Boro`` becomes ``Green`` in service_zone."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


def known_zones(dim: DataFrame) -> DataFrame:
    """Zones whose borough is neither ``Unknown`` nor NULL."""
    return dim.filter(F.col("borough").isNotNull() & (F.col("borough") != "Unknown"))


def fact_trips(green: DataFrame, yellow: DataFrame, dim: DataFrame, columns: list[str] = FACT_TRIPS, within: Sequence[str] = ()) -> DataFrame:
    """The trip fact over staged green and yellow trips.

    Services are unioned by name (yellow gets NULL trip_type and ehail_fee),
    both trip ends are joined to known zones, then one row per trip key is
    kept: Green before Yellow for a key used by both. ``within`` names columns
    that a trip's rows share and that both services are dealt by; they are kept.
    """
    trips = union_all(
        green.withColumn("service_type", F.lit("Green")),
        yellow.withColumn("service_type", F.lit("Yellow")),
    )
    joined = join_pickup_dropoff(trips, known_zones(dim), "pickup_location_id",
                                 "dropoff_location_id", zone_key="locationid",
                                 columns=("borough", "zone"))
    deduped = dedupe_first(joined, [*within, "trip_id"],
                           [F.col("pickup_datetime").asc_nulls_first(),
                            F.col("service_type").asc_nulls_first()])
    return deduped.select(*columns, *within)


def fact_fhv_trips(fhv: DataFrame, dim: DataFrame, columns: list[str] = FACT_FHV_TRIPS) -> DataFrame:
    """The for-hire fact: staged rows with both ends in known zones, no second dedupe."""
    joined = join_pickup_dropoff(fhv, known_zones(dim), "pickup_location_id",
                                 "dropoff_location_id", zone_key="locationid",
                                 columns=("borough", "zone"))
    return joined.select(*columns)


def daily_zone_revenue(trips: DataFrame, zones: DataFrame,
                       pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Revenue, distance and trips per pickup day and pickup zone.

    Raw trips, no dedupe, inner-joined to the zone lookup on the pickup id;
    NaN amounts count as NULL. The aggregation is partial per task before
    the shuffle, so a zone holding a large share of trips is combined
    map-side.
    """
    t = nan_to_null(trips.select(pickup, "PULocationID", "total_amount", "trip_distance"))
    z = sized_broadcast(zones.select("LocationID", "Borough", "Zone"))
    joined = t.join(z, t["PULocationID"] == z["LocationID"], "inner")
    return joined.groupBy(
        F.to_date(pickup).alias("pickup_date"), "Borough", "Zone",
    ).agg(
        F.sum("total_amount").alias("daily_revenue"),
        F.sum("trip_distance").alias("total_distance"),
        F.count(F.lit(1)).alias("trip_count"),
    )

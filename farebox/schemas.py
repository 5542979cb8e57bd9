"""Declared schemas and column lists of the trip services."""

from __future__ import annotations

from pyspark.sql import types as T

YELLOW_RAW = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

GREEN_RAW = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("ehail_fee", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_type", T.DoubleType()),
    T.StructField("trip_type", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

# For-hire files are read as text, with the CSV header's own spelling.
FHV_TEXT_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "dropOff_datetime",
    "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number",
]
FHV_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in FHV_TEXT_COLUMNS])

ZONES = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The eight trip fields carried by a topic message, with their wire types.
TRIP_MESSAGE_FIELDS = T.StructType([
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

# Wire format of every trip time, in and out of the topic and the CSV files.
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"
WALL_CLOCK_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

MONEY = "decimal(38,9)"

# Staged column order of each service, after the trip key.
STAGED_GREEN = [
    "trip_id", "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type_id", "congestion_surcharge",
]
STAGED_YELLOW = [c for c in STAGED_GREEN if c not in ("trip_type", "ehail_fee")]
STAGED_FHV = [
    "trip_id", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
    "pickup_location_id", "dropoff_location_id", "sr_flag", "affiliated_base_number",
]
# When and where a trip began and ended.
TRIP_ENDS = ["trip_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime"]
ZONE_COLUMNS = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
FACT_TRIPS = STAGED_GREEN + ["service_type"] + ZONE_COLUMNS
FACT_FHV_TRIPS = STAGED_FHV + ZONE_COLUMNS

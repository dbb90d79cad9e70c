"""Schemas of the snapshot log, the station record and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The log envelope: one row per message, as a Kafka source or the file log yields it.
ENVELOPE = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

POSITION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

# One station record of the station-status API; every field is nullable and read by name.
STATION_RECORD = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("contract_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("position", POSITION),
        T.StructField("banking", T.BooleanType()),
        T.StructField("bonus", T.BooleanType()),
        T.StructField("bike_stands", T.IntegerType()),
        T.StructField("available_bike_stands", T.IntegerType()),
        T.StructField("available_bikes", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_update", T.LongType()),
    ]
)

RECORD_FIELDS = [f.name for f in STATION_RECORD.fields]

# Readings: the record flattened, with the log position of its message.
READING_COLUMNS = [
    "partition", "offset", "pos", "timestamp", "number", "contract_name", "name", "address",
    "lat", "lng", "banking", "bonus", "bike_stands", "available_bike_stands", "available_bikes",
    "status", "last_update",
]

# One contract (city network) of the contract-list API.
CONTRACT_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("commercial_name", T.StringType()),
        T.StructField("cities", T.ArrayType(T.StringType())),
        T.StructField("country_code", T.StringType()),
    ]
)

# Station-hour activity as the hourly aggregation emits it.
HOURLY_ACTIVITY = T.StructType(
    [
        T.StructField("Cont_name", T.StringType()),
        T.StructField("Station_name", T.StringType()),
        T.StructField("Date_ID", T.LongType()),
        T.StructField("OUT_Bikes", T.IntegerType()),
        T.StructField("IN_Bikes", T.IntegerType()),
        T.StructField("Station_status", T.StringType()),
        T.StructField("Capacity", T.IntegerType()),
    ]
)

# Column widths of the warehouse's VARCHAR columns, per table.
CONTRACT_WIDTHS = {"Cont_name": 25, "Commercial_name": 25, "Country_code": 10}
STATION_WIDTHS = {"Cont_name": 25, "Station_name": 100, "Station_address": 200}
FACT_WIDTHS = {"Station_status": 25, "Cont_name": 25}

# Warehouse tables as stored (lower-case physical names).
WH_CONTRACTS = T.StructType(
    [
        T.StructField("cont_name", T.StringType()),
        T.StructField("commercial_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)
WH_STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("cont_name", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("station_address", T.StringType()),
        T.StructField("banking", T.BooleanType()),
        T.StructField("bonus", T.BooleanType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
WH_DATES = T.StructType(
    [
        T.StructField("date_id", T.LongType()),
        T.StructField("year_", T.IntegerType()),
        T.StructField("month_", T.IntegerType()),
        T.StructField("day_", T.IntegerType()),
        T.StructField("dayname", T.IntegerType()),
        T.StructField("hour_", T.IntegerType()),
    ]
)
WH_FACTS = T.StructType(
    [
        T.StructField("out_bikes", T.IntegerType()),
        T.StructField("in_bikes", T.IntegerType()),
        T.StructField("station_status", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("cont_name", T.StringType()),
    ]
)

"""Hourly station activity: bikes taken and returned from net changes between readings.

A station-hour is the readings of one (contract, station name) within one UTC clock hour,
in log order (timestamp, partition, offset, array position).  The change between two
consecutive readings is the ``delta``; decreases count as bikes taken (``OUT_Bikes``) and
increases as bikes returned (``IN_Bikes``).  A rental and a return between two polls
cancel out, and restocking counts as returns: the measure is net change, not trips.

The window that computes the deltas and the aggregate that sums them share their keys, so
the plan has one shuffle and no Python stage.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow import functions as DF
from dockflow.operators.series import hour_buckets, with_neighbour
from dockflow.operators.snapshots import LOG_ORDER
from dockflow.operators.snapshots import readings as parse_readings
from dockflow.schemas import HOURLY_ACTIVITY
from dockflow.session import one_task_per_executor

STATION_KEYS = ["contract_name", "name"]
ACTIVITY_FIELDS = ["contract_name", "name", "bike_stands", "available_bikes", "status"]


def with_hour(readings: DataFrame) -> DataFrame:
    """Add ``hour``: the epoch second of the UTC hour of the message time."""
    return readings.withColumn("hour", DF.hour_key("timestamp"))


def availability_delta(readings: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Each reading with ``delta`` = available bikes minus the previous reading's, same station-hour.

    Null for the first reading of a station-hour and whenever either value is null.

    ``hot`` optionally lists station-hours (contract_name, name, hour) too large for one
    window task, as :func:`hot_station_hours` finds them.  Those are split by message: each
    message's records of the group form a bucket, and the bucket edges take the previous
    value from the group's preceding message, so no task holds a whole hot group.
    """
    r = with_hour(readings)
    w = Window.partitionBy(*STATION_KEYS, "hour").orderBy(*LOG_ORDER)
    if hot is None:
        return r.withColumn("delta", F.col("available_bikes") - F.lag("available_bikes").over(w))
    keys = [*STATION_KEYS, "hour"]
    cond = None
    for k in keys:
        term = r[k].eqNullSafe(hot[k])
        cond = term if cond is None else cond & term
    cold = r.join(hot, cond, "left_anti")
    big = r.join(hot, cond, "left_semi").withColumn("__msg", F.struct("timestamp", "partition", "offset"))
    cold = cold.withColumn("delta", F.col("available_bikes") - F.lag("available_bikes").over(w))
    split = with_neighbour(big, keys, "__msg", ["pos"], ["available_bikes"], prefix="__prev_")
    split = split.withColumn("delta", F.col("available_bikes") - F.col("__prev_available_bikes")).drop(
        "__msg", "__prev_available_bikes")
    return cold.unionByName(split)


# Hot station-hours kept as a broadcast list; beyond this many the list is joined normally.
MAX_BROADCAST_HOT = 100_000


def hot_station_hours(envelope: DataFrame, fraction: float = 0.01, threshold: int = 2_000_000,
                      seed: int = 17) -> DataFrame | None:
    """Station-hours estimated to hold more than ``threshold`` readings, or None.

    Parses a ``fraction`` sample of the messages (the sample only steers the plan; every
    reading is still processed) and scales the per-group counts up.  The result has at most
    one row per ``threshold * fraction`` sampled readings; up to ``MAX_BROADCAST_HOT`` rows
    are collected and broadcast, a longer list is checkpointed and joined normally.
    """
    sample = parse_readings(one_task_per_executor(envelope.sample(fraction=fraction, seed=seed)), ["contract_name", "name"])
    counts = with_hour(sample).groupBy(*STATION_KEYS, "hour").agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.where(F.col("__n") / F.lit(fraction) > F.lit(threshold)).select(*STATION_KEYS, "hour")
    found = hot.limit(MAX_BROADCAST_HOT + 1).collect()
    if not found:
        return None
    if len(found) > MAX_BROADCAST_HOT:
        return hot.checkpoint(eager=True)
    spark = envelope.sparkSession
    return F.broadcast(spark.createDataFrame(found, hot.schema))


def availability_delta_carry_over(readings: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """As :func:`availability_delta`, but the previous reading is sought across hour edges.

    The first reading of an hour takes its delta from the last reading of the station
    before it, in whichever earlier hour that lies.  ``hot`` station-hours are bucketed
    by message (see :func:`~dockflow.operators.series.hour_buckets`).
    """
    r = hour_buckets(with_hour(readings), STATION_KEYS, hot)
    nb = with_neighbour(r, STATION_KEYS, "__bucket", ["timestamp", "partition", "offset", "pos"],
                        ["available_bikes"], prefix="prev_")
    return (nb.withColumn("delta", F.col("available_bikes") - F.col("prev_available_bikes"))
            .drop("prev_available_bikes", "__bucket"))


def aggregate_station_hours(deltas: DataFrame) -> DataFrame:
    """Sum deltas per station-hour into the activity measures.

    OUT_Bikes and IN_Bikes are 0, never null, when there is no change.  Station_status is
    the most frequent non-null status, ties to the lowest value; Capacity the largest
    non-null ``bike_stands``.  Null contract or station names form groups of their own.
    """
    d = F.col("delta")
    return deltas.groupBy(*STATION_KEYS, "hour").agg(
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).cast("int").alias("OUT_Bikes"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("int").alias("IN_Bikes"),
        F.mode("status", deterministic=True).alias("Station_status"),
        F.max("bike_stands").alias("Capacity"),
    ).select(
        F.col("contract_name").alias("Cont_name"),
        F.col("name").alias("Station_name"),
        F.col("hour").alias("Date_ID"),
        "OUT_Bikes", "IN_Bikes", "Station_status", "Capacity",
    )


# Changes are taken within slices of so many seconds.  An hour needs one shuffle only; logs that hold
# millions of readings of one station-hour need shorter slices.
SLICE_SECONDS = DF.SECONDS_PER_HOUR


def station_hours(readings: DataFrame, carry_over: bool = False) -> DataFrame:
    """Activity of each station-hour, with the last known number of bikes (``last_bikes``).

    Changes are summed within each slice.  The first and last reading of each slice then
    give the changes between slices and, with ``carry_over``, those between a station's hours.
    """
    r, part = with_hour(readings), "hour"
    if SLICE_SECONDS < DF.SECONDS_PER_HOUR:
        part = "slice"
        r = r.withColumn(part, F.floor(DF.epoch_seconds("timestamp") / SLICE_SECONDS))
    w = Window.partitionBy(*STATION_KEYS, part).orderBy(*LOG_ORDER)
    d, bikes, edge = F.col("delta"), F.col("available_bikes"), F.struct(part, "available_bikes")
    r = (r.withColumn("delta", bikes - F.lag(bikes).over(w)).withColumn("opens", F.lag(F.lit(1)).over(w).isNull())
         .withColumn("closes", F.lead(F.lit(1)).over(w).isNull()))
    hours = r.groupBy(*STATION_KEYS, "hour").agg(
        F.coalesce(F.sum(F.when(d < 0, -d)), F.lit(0)).alias("taken"), F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).alias("returned"),
        F.mode("status", deterministic=True).alias("Station_status"), F.max("bike_stands").alias("Capacity"),
        F.array_sort(F.collect_list(F.when(F.col("opens"), edge))).alias("firsts"),
        F.array_sort(F.collect_list(F.when(F.col("closes"), edge))).alias("lasts"),
        F.max_by(bikes, F.when(bikes.isNotNull(), F.struct(*LOG_ORDER))).alias("last_bikes"))
    before = F.lag(F.element_at("lasts", -1)["available_bikes"]).over(Window.partitionBy(*STATION_KEYS).orderBy("hour"))
    hours = hours.withColumn("before", before if carry_over else F.lit(None).cast("int"))
    befores = F.concat(F.array("before"), F.transform("lasts", lambda e: e["available_bikes"]))
    hours = hours.withColumn("between", F.zip_with("firsts", befores, lambda a, b: a["available_bikes"] - b))

    def summed(own: str, sign: int) -> Column:
        return (F.col(own) + F.aggregate("between", F.lit(0).cast("long"), lambda t, x: t + F.greatest(F.coalesce(x * sign, F.lit(0)), F.lit(0)))).cast("int")

    return hours.select(F.col("contract_name").alias("Cont_name"), F.col("name").alias("Station_name"), F.col("hour").alias("Date_ID"),
                        summed("taken", -1).alias("OUT_Bikes"), summed("returned", 1).alias("IN_Bikes"), "Station_status", "Capacity", "last_bikes")


def hourly_activity(readings: DataFrame) -> DataFrame:
    """Station-hour activity (Cont_name, Station_name, Date_ID, OUT_Bikes, IN_Bikes, Station_status, Capacity)."""
    return station_hours(readings).drop("last_bikes")


def hourly_activity_carry_over(readings: DataFrame) -> DataFrame:
    """Station-hour activity that also counts the change across each hour edge."""
    return station_hours(readings, carry_over=True).drop("last_bikes")


def activity_measures(key: tuple, group: pa.Table) -> pa.Table:
    """The hourly measures of one whole station-hour, as an Arrow group function.

    ``key`` holds (contract_name, name, hour); ``group`` the readings of the group already
    in log order.
    """
    bikes = group.column("available_bikes").to_numpy(zero_copy_only=False).astype("float64")
    delta = np.diff(bikes)
    out_b = int(-delta[delta < 0].sum())
    in_b = int(delta[delta > 0].sum())
    status = group.column("status").drop_null()
    mode = None
    if len(status):
        counts = pc.value_counts(status)
        values, freq = counts.field("values").to_pylist(), counts.field("counts").to_pylist()
        top = max(freq)
        mode = min(v for v, c in zip(values, freq) if c == top)
    capacity = pc.max(group.column("bike_stands")).as_py()
    return pa.table({
        "Cont_name": pa.array([key[0]], pa.string()), "Station_name": pa.array([key[1]], pa.string()),
        "Date_ID": pa.array([key[2]], pa.int64()), "OUT_Bikes": pa.array([out_b], pa.int32()),
        "IN_Bikes": pa.array([in_b], pa.int32()), "Station_status": pa.array([mode], pa.string()),
        "Capacity": pa.array([capacity], pa.int32()),
    })


def ship_by_value(fn: Callable) -> None:
    """Send a group function's module to Python workers with the function itself.

    Executors then need no installed copy of this package to run the function.
    """
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__.startswith("dockflow"):
        cloudpickle.register_pickle_by_value(module)


def grouped_station_hours(
    readings: DataFrame,
    fn: Callable[[tuple, pa.Table], pa.Table] = activity_measures,
    schema=HOURLY_ACTIVITY,
) -> DataFrame:
    """Hand each whole station-hour, sorted into log order, to an Arrow group function.

    An extension point for measures that column expressions cannot state: ``fn`` gets the
    group key as plain Python values and the group's readings as a ``pyarrow.Table`` in
    (timestamp, partition, offset, pos) order, and returns rows of ``schema``.  Spark
    shuffles by station-hour and streams each group to a Python worker over Arrow, so a
    group must fit in a worker's memory; a station-hour is bounded by the polls of one hour.
    """
    r = with_hour(readings).select(*STATION_KEYS, "hour", *LOG_ORDER, "available_bikes", "status", "bike_stands")
    ship_by_value(fn)
    order = [(c, "ascending") for c in LOG_ORDER]

    def run(key, table):
        return fn(tuple(k.as_py() for k in key), table.sort_by(order))

    return r.groupBy(*STATION_KEYS, "hour").applyInArrow(run, schema=schema)


def station_daily_activity(activity: DataFrame) -> DataFrame:
    """OUT_Bikes and IN_Bikes per station and UTC day, with the number of station-hours."""
    return (activity.withColumn("day", DF.day_of_key("Date_ID"))
            .groupBy("Cont_name", "Station_name", "day")
            .agg(F.sum("OUT_Bikes").cast("bigint").alias("OUT_Bikes"),
                 F.sum("IN_Bikes").cast("bigint").alias("IN_Bikes"),
                 F.count(F.lit(1)).alias("hours")))


def contract_hourly_activity(activity: DataFrame) -> DataFrame:
    """Network-wide flows per contract and hour, with active and closed station counts."""
    return activity.groupBy("Cont_name", "Date_ID").agg(
        F.sum("OUT_Bikes").cast("bigint").alias("OUT_Bikes"),
        F.sum("IN_Bikes").cast("bigint").alias("IN_Bikes"),
        F.countDistinct("Station_name").alias("stations"),
        F.count(F.when(F.col("Station_status") == "CLOSED", 1)).alias("closed_stations"),
    )


def country_daily_activity(activity: DataFrame, contracts: DataFrame) -> DataFrame:
    """Flows per country and UTC day; ``contracts`` holds Cont_name and Country_code.

    The contract list grows with the number of networks, not with the data, so its join is
    left to the planner, which broadcasts it when its measured size is small.
    """
    c = contracts.select(F.col("Cont_name").alias("__c"),
                         F.upper(F.regexp_replace(F.col("Country_code"), r"^\s+|\s+$", "")).alias("country"))
    joined = activity.join(c, activity["Cont_name"] == c["__c"], "left")
    return (joined.withColumn("day", DF.day_of_key("Date_ID"))
            .groupBy("country", "day")
            .agg(F.sum("OUT_Bikes").cast("bigint").alias("OUT_Bikes"),
                 F.sum("IN_Bikes").cast("bigint").alias("IN_Bikes"),
                 F.countDistinct("Cont_name").alias("contracts")))


def top_busy_stations(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most bikes taken per contract and day.

    A ``row_number`` filter lets Spark keep only the top ``k`` per group before the
    shuffle (window group limit), so a big network moves ``k`` rows per task.
    """
    d = daily.where(F.col("Cont_name").isNotNull() & F.col("Station_name").isNotNull())
    w = Window.partitionBy("Cont_name", "day").orderBy(F.col("OUT_Bikes").desc(), F.col("Station_name").asc())
    return (d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("Cont_name", "day", F.col("rank").cast("int").alias("rank"), "Station_name", "OUT_Bikes"))


def calendar_rows(readings: DataFrame) -> DataFrame:
    """One calendar row per UTC hour that holds readings, keyed by true epoch seconds."""
    hours = readings.select(DF.hour_key("timestamp").alias("Date_ID")).distinct()
    parts = DF.calendar_parts(F.col("Date_ID"))
    return hours.select("Date_ID", *[c.alias(n) for n, c in parts.items()])

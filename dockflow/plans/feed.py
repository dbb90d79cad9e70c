"""Jobs over the snapshot log (``station_feed``): readings, activity and message checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import activity as A
from dockflow.operators import history as H
from dockflow.operators import nearest as N
from dockflow.operators import rebalancing as R
from dockflow.operators import shortages as SH
from dockflow.operators import snapshots as S
from dockflow.operators import stations as ST
from dockflow.operators import summaries as SU
from dockflow.session import one_task_per_executor, scratch_path
from dockflow.sources import read_table, table_path
from dockflow.sources.log import ingest_landed, publish_log, read_log

FEED = "station_feed"


def stored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot log envelope as it is split on disk."""
    return read_log(spark, table_path(data_dir, FEED))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot log envelope, spread over the cluster's cores when the scan is narrow."""
    return spread(spark, stored_log(spark, data_dir))


def bodies(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The log's messages for jobs that parse their bodies, all or with ``start <= timestamp < end``.

    To decode one row group, a task may hold three times the group's largest Parquet page, and a page
    of long messages can have hundreds of megabytes.  Each such task gets an executor to itself.
    """
    log = stored_log(spark, data_dir)
    return spread(spark, one_task_per_executor(log if start is None else S.scan_range(log, start, end)))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than there are cores.

    A Parquet split never cuts a row group, and one row group can hold hundreds of
    messages of a few hundred kilobytes each, whose JSON parsing dominates every job.
    A small log therefore gets one cheap shuffle so that all cores parse; a large log
    already has many more splits than cores and is left alone.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def feed_readings(spark: SparkSession, data_dir: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Readings of the whole log, parsed with only ``fields`` of the record."""
    return S.readings(bodies(spark, data_dir), fields)


def readings_and_hot(spark: SparkSession, data_dir: str, fields: Sequence[str]):
    """Readings parsed with ``fields``, and the oversized station-hours found from a sample.

    The sample is drawn from the stored log as it is split on disk, before any spreading
    shuffle, so only the sampled messages are parsed.
    """
    return feed_readings(spark, data_dir, fields), A.hot_station_hours(stored_log(spark, data_dir))


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per array element of every message, all twelve record fields."""
    return feed_readings(spark, data_dir)


def log_scan_range(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    """Messages with ``start <= timestamp < end``; an empty range returns no rows."""
    return S.scan_range(feed(spark, data_dir), start, end)


def contract_readings(spark: SparkSession, data_dir: str, contract: str) -> DataFrame:
    """Readings of one contract, matched exactly on its name."""
    return S.contract_filter(station_readings(spark, data_dir), contract)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid snapshot message of each log partition."""
    return S.latest_snapshot(feed(spark, data_dir))


def availability_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its change in available bikes within its station-hour."""
    r = feed_readings(spark, data_dir, ["contract_name", "name", "available_bikes"])
    return A.availability_delta(r, A.hot_station_hours(stored_log(spark, data_dir))).select(
        "partition", "offset", "pos", "contract_name", "name", "hour", "available_bikes", "delta")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken and returned, usual status and capacity per station and hour."""
    return A.hourly_activity(feed_readings(spark, data_dir, A.ACTIVITY_FIELDS))


def hourly_activity_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly activity computed by an Arrow group function over each whole station-hour."""
    return A.grouped_station_hours(feed_readings(spark, data_dir, A.ACTIVITY_FIELDS))


def hourly_activity_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly activity that also counts the change across each hour edge."""
    return A.hourly_activity_carry_over(feed_readings(spark, data_dir, A.ACTIVITY_FIELDS))


def calendar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One calendar row per UTC hour holding readings."""
    return A.calendar_rows(S.valid_snapshots(bodies(spark, data_dir)))


def station_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken and returned per station and UTC day."""
    return A.station_daily_activity(hourly_activity(spark, data_dir))


def contract_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide flows per contract and hour."""
    return A.contract_hourly_activity(hourly_activity(spark, data_dir))


def top_busy_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest stations per contract and UTC day."""
    return A.top_busy_stations(station_daily_activity(spark, data_dir), k)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty messages with the first reason that applies."""
    return S.quarantine(bodies(spark, data_dir))


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once: equal bytes and time in one partition."""
    return S.repeated_messages(feed(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived after a message with a later time, and by how much."""
    return S.late_messages(feed(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str, gap_seconds: float = 900) -> DataFrame:
    """Stretches without messages longer than ``gap_seconds`` per partition."""
    return S.poll_gaps(feed(spark, data_dir), gap_seconds)


READING_KEYS = ["partition", "offset", "pos", "timestamp", "contract_name", "name"]


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a station's reported status."""
    return ST.status_transitions(*readings_and_hot(spark, data_dir, ["contract_name", "name", "status"]))


def capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change in a station's number of docks."""
    return ST.capacity_changes(*readings_and_hot(spark, data_dir, ["contract_name", "name", "bike_stands"]))


def large_bike_jumps(spark: SparkSession, data_dir: str, threshold: int = 8) -> DataFrame:
    """Readings where available bikes moved by at least ``threshold``."""
    r, hot = readings_and_hot(spark, data_dir, ["contract_name", "name", "available_bikes"])
    return ST.large_bike_jumps(r, threshold, hot)


def stale_stations(spark: SparkSession, data_dir: str, threshold_seconds: float = 600) -> DataFrame:
    """Readings whose station time lags the message time, per station and day."""
    return ST.stale_stations(feed_readings(spark, data_dir, ["contract_name", "name", "last_update"]), threshold_seconds)


def station_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance of each station name."""
    return ST.station_lifespan(feed_readings(spark, data_dir, ["contract_name", "name", "number"]))


def unresolved_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed stations the warehouse Stations table cannot resolve."""
    return ST.unresolved_stations(feed_readings(spark, data_dir, ["contract_name", "name"]),
                                  read_table(spark, data_dir, "wh_stations"))


def approx_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stations reporting per contract and day."""
    return ST.approx_distinct_stations(feed_readings(spark, data_dir, ["contract_name", "name"]))


def availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of available bikes per station and day."""
    return ST.availability_quantiles(feed_readings(spark, data_dir, ["contract_name", "name", "available_bikes"]))


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of docks holding a bike per station and hour."""
    return ST.station_occupancy(feed_readings(spark, data_dir, ["contract_name", "name", "available_bikes", "bike_stands"]))


def empty_full_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds with no bikes or no free docks per station and day."""
    return ST.empty_full_time(*readings_and_hot(
        spark, data_dir, ["contract_name", "name", "available_bikes", "available_bike_stands"]))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract totals over the newest valid snapshot of each partition."""
    snap = S.latest_snapshot(feed(spark, data_dir))
    return ST.network_summary(S.readings(snap, ["contract_name", "bike_stands", "available_bike_stands",
                                                "available_bikes", "status"]))


def lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map look-up answered with the station's latest reading at request time."""
    r = feed_readings(spark, data_dir, ["contract_name", "name", "available_bikes", "available_bike_stands",
                                        "lat", "lng"])
    return ST.lookup_answers(read_table(spark, data_dir, "map_lookups"), r)


def log_publish(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    """Publish the snapshot log's messages to a file log laid out by UTC day; returns the log."""
    return publish_log(spark, stored_log(spark, data_dir), log_path)


def landed_snapshot_ingest(spark: SparkSession, landed_dir: str, log_path: str) -> DataFrame:
    """Append the landed response files not yet in the log; returns the log."""
    return ingest_landed(spark, landed_dir, log_path)


def daily_network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network and UTC day: bikes taken and returned, stations, share of station-time empty or full."""
    return ST.daily_network_kpis(station_daily_activity(spark, data_dir), empty_full_time(spark, data_dir))


def station_offline_spells(spark: SparkSession, data_dir: str, min_seconds: float = 1800) -> DataFrame:
    """Stations whose station time stayed frozen for over ``min_seconds`` while the feed kept polling."""
    return ST.offline_spells(feed_readings(spark, data_dir, ["contract_name", "name", "last_update"]), min_seconds)


def availability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's states with the time they held: one row per stretch of readings without change."""
    return H.availability_history(feed_readings(spark, data_dir, ["contract_name", "number", *H.STATE]))


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes not taken from empty stations, and not returned to full ones, per station and day."""
    return H.unmet_demand(feed_readings(spark, data_dir, ["contract_name", "number", "available_bikes", "available_bike_stands"]))


def nearby_shortages(spark: SparkSession, data_dir: str, radius_m: float = 250.0) -> DataFrame:
    """Seconds per station and day without a bike, or a free dock, at the station or within walking distance."""
    fields = ["contract_name", "number", "available_bikes", "available_bike_stands", "status", "lat", "lng"]
    return SH.nearby_shortages(feed_readings(spark, data_dir, fields), radius_m)


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per network and hour, the bikes docked, the size of the fleet and how many of its bikes are in use."""
    return H.fleet_in_use(feed_readings(spark, data_dir, ["contract_name", "number", "available_bikes"]))


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stations will run empty or full next hour, and the bikes to move between them."""
    return R.rebalancing_need(A.station_hours(feed_readings(spark, data_dir, A.ACTIVITY_FIELDS), carry_over=True))


def nearest_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each map look-up, the nearest free bike and the nearest free dock at that moment."""
    return N.nearest_available(read_table(spark, data_dir, "map_lookups"), feed(spark, data_dir))


def store_daily_summaries(spark: SparkSession, data_dir: str, path: str) -> None:
    """Add each network's daily summaries of the whole log to the table at ``path``."""
    readings = feed_readings(spark, data_dir, ["contract_name", "name", "available_bikes"])
    SU.daily_summaries(readings).write.mode("append").parquet(path)


def date_range_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and typical bike numbers of each network for every range of days, from stored daily summaries."""
    path = scratch_path(spark, "daily-summaries")
    store_daily_summaries(spark, data_dir, path)
    return SU.all_ranges(spark.read.parquet(path))

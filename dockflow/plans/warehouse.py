"""Warehouse jobs: integrity checks, dimension loads and the daily fact load.

The load jobs store into a :class:`~dockflow.sources.warehouse.Warehouse`.  On first use
the warehouse adopts the stored tables that a load needs from the data folder (``wh_contracts``,
``wh_stations``, ``wh_dates``, ``wh_facts``); afterwards it is the warehouse's own state
that the loads read and extend, so every load can be rerun and changes nothing the
second time.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow import functions as DF
from dockflow.operators import activity as A
from dockflow.operators import dimensions as D
from dockflow.operators import integrity as I
from dockflow.operators import snapshots as S
from dockflow.operators import models as M
from dockflow.operators import repair as R
from dockflow.operators import traffic as TR
from dockflow.plans.feed import bodies, feed_readings, hourly_activity
from dockflow.schemas import FACT_WIDTHS
from dockflow.sources import read_table
from dockflow.sources.warehouse import Warehouse

WH_TABLES = ["wh_contracts", "wh_stations", "wh_dates", "wh_facts"]
DIMENSIONS = ("contracts", "stations")
FACT_COLUMNS = ["OUT_Bikes", "IN_Bikes", "Station_status", "Capacity", "Date_ID", "Station_ID", "Cont_name"]


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in WH_TABLES}


def open_warehouse(spark: SparkSession, data_dir: str, root: str, *tables: str) -> Warehouse:
    """The warehouse at ``root``, adopting those of the data folder's stored ``tables`` that it lacks."""
    return Warehouse(spark, root).adopt({t: read_table(spark, data_dir, f"wh_{t}") for t in tables})


# -- integrity checks over the stored tables ------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per declared key column of the stored tables."""
    return I.check_not_null(stored_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values stored more than once."""
    return I.check_unique(stored_tables(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that point at no parent row."""
    return I.check_foreign_key(stored_tables(spark, data_dir))


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored date rows whose key is not positive."""
    return I.check_predicate(read_table(spark, data_dir, "wh_dates"))


def warehouse_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation count of every declared rule, zero counts included."""
    return I.integrity_report(stored_tables(spark, data_dir))


def date_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored date rows whose key disagrees with their calendar parts."""
    return I.date_key_audit(read_table(spark, data_dir, "wh_dates"))


def fact_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored fact rows with their number of copies."""
    return I.fact_history_dedup(read_table(spark, data_dir, "wh_facts"))


def warehouse_repair(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Repair the stored warehouse into Parquet tables below ``root``, a new folder; returns the facts.

    ``quarantine`` there holds the fact rows that could not be repaired, as stored, with the rule they fail.
    """
    t = stored_tables(spark, data_dir)
    done = R.repair(t["wh_facts"], t["wh_stations"], t["wh_contracts"], t["wh_dates"])
    for name in ("facts", "stations", "dates", "quarantine"):
        getattr(done, name).write.parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/facts")


def warehouse_activity_report(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Traffic of the repaired warehouse, stored below ``root``, with subtotals by place and time."""
    return TR.activity_report(warehouse_repair(spark, data_dir, root), read_table(spark, data_dir, "wh_contracts"))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flows per stored station, weekday and hour."""
    return I.hour_of_week_profile(read_table(spark, data_dir, "wh_facts"))


def restrict_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested contract changes that stored facts block."""
    return I.restrict_change(read_table(spark, data_dir, "contract_changes"), read_table(spark, data_dir, "wh_facts"))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations left after deleting the contracts whose deletion is allowed."""
    return I.cascade_delete(read_table(spark, data_dir, "wh_stations"), read_table(spark, data_dir, "contract_changes"),
                            read_table(spark, data_dir, "wh_facts"))


def cascade_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with contract renames applied, chains followed."""
    return I.cascade_update(read_table(spark, data_dir, "wh_stations"), read_table(spark, data_dir, "contract_changes"))


# -- dimensions from the landed documents ---------------------------------------------

def contract_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract rows from the landed contract documents."""
    return D.contract_dimension(read_table(spark, data_dir, "contract_docs"))


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static station attributes from the landed station pages."""
    return D.station_dimension(read_table(spark, data_dir, "station_docs"))


def check_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings longer than their warehouse column in the rows each load would store."""
    c = contract_dimension(spark, data_dir)
    s = station_dimension(spark, data_dir)
    f = read_table(spark, data_dir, "wh_facts")
    cols = [("contract_dimension", c, col, w) for col, w in D.CONTRACT_WIDTHS.items()]
    cols += [("station_dimension", s, col, w) for col, w in D.STATION_WIDTHS.items()]
    cols += [("wh_facts", f, "station_status", 25), ("wh_facts", f, "cont_name", 25)]
    return I.check_width(cols)


def _contracts_after(spark: SparkSession, data_dir: str, stored: DataFrame):
    return D.contract_load(contract_dimension(spark, data_dir), stored)


def new_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations new to the warehouse, numbered after the largest stored ID."""
    new = D.number_new_stations(station_dimension(spark, data_dir), read_table(spark, data_dir, "wh_stations"))
    return new.select("Station_ID", "Cont_name", "Station_name")


def station_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station candidates the static dimension load refuses, with the first failed rule."""
    after, _, _ = _contracts_after(spark, data_dir, read_table(spark, data_dir, "wh_contracts"))
    checked = D.apply_station_rules(station_dimension(spark, data_dir), after)
    return checked.where(F.col("rule").isNotNull()).select("Cont_name", "Station_name", "Station_address", "rule")


def contract_dimension_load(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Store new contracts; return the Contracts table after the load."""
    wh = open_warehouse(spark, data_dir, root, "contracts")
    _load_contracts(wh, spark, data_dir)
    return _contracts_view(wh)


def _contracts_view(wh: Warehouse) -> DataFrame:
    return wh.read("contracts").select(F.col("cont_name").alias("Cont_name"),
                                       F.col("commercial_name").alias("Commercial_name"),
                                       F.col("country_code").alias("Country_code"))


def _load_contracts(wh: Warehouse, spark: SparkSession, data_dir: str) -> DataFrame:
    stored = wh.read("contracts")
    after, new, rejects = _contracts_after(spark, data_dir, stored)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    if not new.isEmpty():
        wh.write_version("contracts", after.select(F.col("Cont_name").alias("cont_name"),
                                                   F.col("Commercial_name").alias("commercial_name"),
                                                   F.col("Country_code").alias("country_code")))
    wh.write_version("contract_rejects", rejects)
    new.unpersist()
    return _contracts_view(wh)


def _station_stored_names(df: DataFrame) -> DataFrame:
    return df.select(F.col("Station_ID").alias("station_id"), F.col("Cont_name").alias("cont_name"),
                     F.col("Station_name").alias("station_name"), F.col("Station_address").alias("station_address"),
                     F.col("Banking").alias("banking"), F.col("Bonus").alias("bonus"),
                     F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"))


def static_dimension_load(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load contracts, then stations, numbering only new stations; return Stations after the load."""
    wh = open_warehouse(spark, data_dir, root, *DIMENSIONS)
    contracts_after = _load_contracts(wh, spark, data_dir)
    stored = wh.read("stations")
    after, new, rejects = D.station_load(station_dimension(spark, data_dir), contracts_after, stored)
    after = after.checkpoint(eager=True)
    if after.count() != stored.count():
        wh.write_version("stations", _station_stored_names(after))
    wh.write_version("station_rejects", rejects)
    return D.stored_as_dimension(wh.read("stations"))


def station_dimension_upsert(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Merge the newest landed station attributes into Stations; IDs never change."""
    wh = open_warehouse(spark, data_dir, root, *DIMENSIONS)
    contracts_after = _load_contracts(wh, spark, data_dir)
    stored = wh.read("stations")
    checked = D.apply_station_rules(station_dimension(spark, data_dir), contracts_after)
    accepted = checked.where(F.col("rule").isNull()).drop("rule")
    merged = D.station_upsert(accepted, stored).checkpoint(eager=True)
    wh.write_version("stations", _station_stored_names(merged))
    return D.stored_as_dimension(wh.read("stations"))


def nearby_stations(spark: SparkSession, data_dir: str, radius_m: float = 250.0) -> DataFrame:
    """Pairs of stations within walking distance."""
    return D.nearby_stations(station_dimension(spark, data_dir), radius_m)


def station_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of station attributes across landed pages."""
    return D.station_history(read_table(spark, data_dir, "station_docs"))


def country_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per country and UTC day."""
    return A.country_daily_activity(hourly_activity(spark, data_dir), contract_dimension(spark, data_dir))


# -- the daily fact load ---------------------------------------------------------------

def day_bounds(run_date: str | dt.date) -> tuple[str, str, str]:
    """(day, start, end) of a UTC day as literals the session parses the same in any zone."""
    day = dt.date.fromisoformat(str(run_date))
    nxt = day + dt.timedelta(days=1)
    return day.isoformat(), f"{day.isoformat()} 00:00:00+00:00", f"{nxt.isoformat()} 00:00:00+00:00"


def day_activity(spark: SparkSession, data_dir: str, run_date) -> DataFrame:
    """Hourly activity over the run day's messages only (the bounds reach the scan)."""
    _, start, end = day_bounds(run_date)
    return A.hourly_activity(S.readings(bodies(spark, data_dir, start, end), A.ACTIVITY_FIELDS))


def attach_station_ids(activity: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach Station_ID by exact (contract, station name); unmatched rows keep a null ID.

    The Stations table grows with the number of networks, not with the data; the
    planner broadcasts it when its measured size is under the broadcast threshold and
    otherwise shuffles both sides.
    """
    s = stations.select(F.col("cont_name").alias("Cont_name"), F.col("station_name").alias("Station_name"),
                        F.col("station_id").alias("Station_ID"))
    return activity.join(s, ["Cont_name", "Station_name"], "left")


def station_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly activity of the whole log with the stored Station_ID attached (null when unmatched)."""
    return attach_station_ids(hourly_activity(spark, data_dir), read_table(spark, data_dir, "wh_stations"))


def apply_fact_rules(keyed: DataFrame, contracts: DataFrame) -> DataFrame:
    """Station-hours with ``rule``: the first failed fact rule, or null when storable."""
    known = contracts.select(F.col("cont_name").alias("__k")).distinct().withColumn("__known", F.lit(True))
    j = keyed.join(known, keyed["Cont_name"] == known["__k"], "left").drop("__k")
    wide = DF.too_wide(F.col("Station_status"), FACT_WIDTHS["Station_status"]) | DF.too_wide(
        F.col("Cont_name"), FACT_WIDTHS["Cont_name"])
    rule = (F.when(F.col("Station_ID").isNull(), "unresolved_station")
            .when(F.col("__known").isNull(), "unknown_contract")
            .when(wide, "too_wide"))
    return j.withColumn("rule", rule).drop("__known")


def _stored_fact_view(df: DataFrame) -> DataFrame:
    return df.select(F.col("out_bikes").alias("OUT_Bikes"), F.col("in_bikes").alias("IN_Bikes"),
                     F.col("station_status").alias("Station_status"), F.col("capacity").alias("Capacity"),
                     F.col("date_id").alias("Date_ID"), F.col("station_id").alias("Station_ID"),
                     F.col("cont_name").alias("Cont_name"))


def daily_fact_rejects(spark: SparkSession, data_dir: str, run_date) -> DataFrame:
    """Station-hours of the run day the fact load does not store, with the first failed rule."""
    act = day_activity(spark, data_dir, run_date)
    keyed = attach_station_ids(act, read_table(spark, data_dir, "wh_stations"))
    checked = apply_fact_rules(keyed, read_table(spark, data_dir, "wh_contracts"))
    return checked.where(F.col("rule").isNotNull()).select(*FACT_COLUMNS, "Station_name", "rule")


def new_date_rows(activity: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """Calendar rows of the activity's hours whose keys are not stored yet."""
    hours = activity.select("Date_ID").distinct()
    parts = DF.calendar_parts(F.col("Date_ID"))
    rows = hours.select("Date_ID", *[c.alias(n) for n, c in parts.items()])
    return rows.join(stored_dates.select(F.col("date_id").alias("Date_ID")), "Date_ID", "left_anti")


def _store_dates(wh: Warehouse, rows: DataFrame) -> None:
    stored = rows.select(F.col("Date_ID").alias("date_id"), F.col("Year_").alias("year_"),
                         F.col("Month_").alias("month_"), F.col("Day_").alias("day_"),
                         F.col("DayName").alias("dayname"), F.col("Hour_").alias("hour_"))
    wh.append_days("dates", stored, DF.day_of_key("date_id"))


def date_dimension_load(spark: SparkSession, data_dir: str, run_date, root: str) -> DataFrame:
    """Append one date row per hour of the run day that has readings and no stored key."""
    wh = open_warehouse(spark, data_dir, root, "dates")
    _, start, end = day_bounds(run_date)
    hours = A.calendar_rows(S.valid_snapshots(bodies(spark, data_dir, start, end)))
    rows = new_date_rows(hours, wh.read("dates")).checkpoint(eager=True)
    if not rows.isEmpty():
        _store_dates(wh, rows)
    return rows


def load_day(wh: Warehouse, spark: SparkSession, data_dir: str, run_date) -> None:
    """Store one UTC day: its new date rows first, then its facts and rejects (replacing the day)."""
    day, _, _ = day_bounds(run_date)
    act = day_activity(spark, data_dir, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = new_date_rows(act, wh.read("dates")).checkpoint(eager=True)
        if not dates.isEmpty():
            _store_dates(wh, dates)
        keyed = attach_station_ids(act, wh.read("stations"))
        checked = apply_fact_rules(keyed, wh.read("contracts")).checkpoint(eager=True)
        facts = checked.where(F.col("rule").isNull()).select(
            F.col("OUT_Bikes").alias("out_bikes"), F.col("IN_Bikes").alias("in_bikes"),
            F.col("Station_status").alias("station_status"), F.col("Capacity").alias("capacity"),
            F.col("Date_ID").alias("date_id"), F.col("Station_ID").alias("station_id"),
            F.col("Cont_name").alias("cont_name"))
        wh.replace_day("facts", facts, day)
        wh.replace_day("fact_rejects", checked.where(F.col("rule").isNotNull()), day)
    finally:
        act.unpersist()


def daily_fact_load(spark: SparkSession, data_dir: str, run_date, root: str) -> DataFrame:
    """Build, validate and store one UTC day of facts; return the facts stored for that day."""
    wh = open_warehouse(spark, data_dir, root, *DIMENSIONS, "dates", "facts")
    load_day(wh, spark, data_dir, run_date)
    day, _, _ = day_bounds(run_date)
    return _stored_fact_view(wh.read_day("facts", day))


def fact_backfill(spark: SparkSession, data_dir: str, first_day, last_day, root: str) -> DataFrame:
    """Load every UTC day from ``first_day`` to ``last_day`` in order, skipping days already done.

    A day counts as done once its marker is written after its facts, so a stopped
    backfill resumes at the first unfinished day and never loads a day twice.
    """
    wh = open_warehouse(spark, data_dir, root, *DIMENSIONS, "dates", "facts")
    d0 = dt.date.fromisoformat(str(first_day))
    d1 = dt.date.fromisoformat(str(last_day))
    done = set()
    if wh.exists("load_log"):
        done = {r["day"] for r in wh.spark.read.parquet(wh.path("load_log")).select(
            F.col("day").cast("string").alias("day")).distinct().collect()}
    day = d0
    while day <= d1:
        if day.isoformat() not in done:
            load_day(wh, spark, data_dir, day)
            marker = spark.range(1).select(F.lit(day.isoformat()).cast("date").alias("loaded"))
            wh.replace_days("load_log", marker, F.lit(day.isoformat()).cast("date"))
        day += dt.timedelta(days=1)
    facts = spark.read.parquet(wh.path("facts"))
    rng = (F.col("day") >= F.lit(d0.isoformat()).cast("date")) & (F.col("day") <= F.lit(d1.isoformat()).cast("date"))
    return _stored_fact_view(facts.where(rng).drop("day"))


# -- learned views ------------------------------------------------------------------------

def _station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.station_hours(hourly_activity(spark, data_dir), read_table(spark, data_dir, "wh_facts"),
                           read_table(spark, data_dir, "wh_stations"), read_table(spark, data_dir, "wh_dates"))


def station_usage_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Usage types of stations from their 24-hour flow profiles (feed and stored history)."""
    return M.usage_clusters(_station_hours(spark, data_dir).checkpoint(eager=True), k)


def departures_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour bikes taken per station."""
    return M.departures_forecast(_station_hours(spark, data_dir).checkpoint(eager=True))


def empty_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk that each station runs out of bikes within the next hour."""
    r = feed_readings(spark, data_dir, ["contract_name", "name", "available_bikes", "bike_stands"])
    return M.empty_risk(r, _station_hours(spark, data_dir).checkpoint(eager=True))

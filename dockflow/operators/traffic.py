"""Bike traffic of the warehouse with subtotals by place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow import functions as DF

PLACES = {"all": [], "country": ["country"], "contract": ["country", "cont_name"], "station": ["country", "cont_name", "station_id"]}
TIMES = {"all": [], "month": ["month"], "day": ["month", "day"]}


def activity_report(facts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Bikes taken and returned, stations and station-hours for every pair of a place level and a time level.

    ``facts`` should hold each station-hour once, as a repaired warehouse does: then the
    rows of a finer level add up to those of a coarser one.  Columns finer than a row's level
    are null; ``place_level`` tells them from an unknown country.  Facts are summed by station
    and day before the subtotals are formed.
    """
    code = F.upper(F.regexp_replace("country_code", r"^\s+|\s+$", ""))
    countries = contracts.groupBy("cont_name").agg(F.max(code).alias("country"))
    days = (facts.withColumn("day", DF.day_of_key("date_id")).groupBy("cont_name", "station_id", "day")
            .agg(F.sum("out_bikes").alias("out_bikes"), F.sum("in_bikes").alias("in_bikes"), F.count("*").alias("station_hours"))
            .join(countries, "cont_name", "left").withColumn("month", F.trunc("day", "month")).withColumn("station", F.col("station_id")))
    sets = [[F.col(c) for c in place + time] for place in PLACES.values() for time in TIMES.values()]
    columns = ["country", "cont_name", "station_id", "month", "day"]

    def level(names: dict[str, list[str]]):
        """The finest level whose last column is grouped by."""
        finest_first = [(name, cols[-1]) for name, cols in reversed(names.items()) if cols]
        return F.coalesce(*[F.when(F.grouping(c) == 0, name) for name, c in finest_first], F.lit("all"))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)

    report = days.groupingSets(sets, *columns).agg(
        level(PLACES).alias("place_level"), level(TIMES).alias("time_level"), total("out_bikes"), total("in_bikes"),
        F.countDistinct("station").alias("stations"), total("station_hours"))
    return report.where("station_hours > 0").select(
        "place_level", "time_level", "country", "cont_name", F.col("station_id").cast("bigint").alias("station_id"),
        F.coalesce("day", "month").alias("period"), "out_bikes", "in_bikes", "stations", "station_hours")

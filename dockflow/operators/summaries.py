"""Small daily summaries of each network, from which any range of days is answered without the log.

A summary holds two sketches that can be merged: one of the station names seen and one of
the distribution of available bikes.  Summaries of one day may be stored in several parts, so
late readings are added by storing the summary of those readings alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow import functions as DF

# Names: 2**13 registers, a standard error of about 1 %.  Bikes: ranks within about 0.3 % for 99 of 100 questions.
NAME_BITS, BIKE_ITEMS = 13, 1024


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One row of a few kilobytes per contract and UTC day of ``readings``."""
    # The name sketch passes over empty strings, which are names here.
    name = F.concat(F.lit("="), F.col("name"))
    return (readings.where(F.col("contract_name").isNotNull())
            .groupBy("contract_name", DF.utc_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg(name, NAME_BITS).alias("stations"),
                 F.count("available_bikes").alias("counted"),
                 F.kll_sketch_agg_bigint(F.col("available_bikes").cast("bigint"), BIKE_ITEMS).alias("bikes")))


def _merged() -> dict[str, Column]:
    return {"readings": F.sum("readings"), "stations": F.hll_union_agg("stations"), "counted": F.sum("counted"),
            "bikes": F.kll_merge_agg_bigint("bikes", BIKE_ITEMS)}


def _answers() -> list[Column]:
    bikes = lambda q: F.when(F.col("counted") > 0, F.kll_sketch_get_quantile_bigint("bikes", F.lit(q))).cast("int")
    return [F.col("readings"), F.hll_sketch_estimate("stations").cast("double").alias("approx_stations"),
            bikes(0.5).alias("p50"), bikes(0.9).alias("p90")]


def between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Readings, stations and typical bike numbers of each contract from ``first_day`` to ``last_day``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.groupBy("contract_name").agg(*(c.alias(n) for n, c in _merged().items())).select("contract_name", *_answers())


def all_ranges(summaries: DataFrame) -> DataFrame:
    """The same answers for every pair of days on which a contract has readings.

    Each first day's ranges grow by one stored day at a time, so no day is merged twice into one.
    """
    days = summaries.groupBy("contract_name", "day").agg(*(c.alias(n) for n, c in _merged().items()))
    starts = summaries.select("contract_name", F.col("day").alias("first_day")).distinct()
    pairs = days.join(starts, "contract_name").where(F.col("day") >= F.col("first_day"))
    so_far = Window.partitionBy("contract_name", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = pairs.select("contract_name", "first_day", F.col("day").alias("last_day"),
                         *(c.over(so_far).alias(n) for n, c in _merged().items()))
    return grown.select("contract_name", "first_day", "last_day", *_answers())

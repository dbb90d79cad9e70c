"""Repair of a star schema whose loads ran without constraints.

Every fact row is judged against the declared rules, in order; the first one it fails names
the row in quarantine.  What remains gets the station and hour that it was meant for, repeats
fold into one row, and keys that still hold several different rows go to quarantine too.  The
repaired tables keep every rule, so a second repair changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow import functions as DF
from dockflow.schemas import FACT_WIDTHS, WH_FACTS

KEY = ["date_id", "station_id", "cont_name"]
COLUMNS = WH_FACTS.fieldNames()
HALF_DAY = DF.SECONDS_PER_DAY // 2


@dataclass(frozen=True)
class Repaired:
    """``facts``, ``stations`` and ``dates`` as they should be stored, and ``quarantine``: fact rows as they were, with their ``rule``."""

    facts: DataFrame
    stations: DataFrame
    dates: DataFrame
    quarantine: DataFrame


def station_merges(stations: DataFrame) -> DataFrame:
    """``(station_id, merged_id)``: stations of equal network, name and address share the smallest ID."""
    same = Window.partitionBy("cont_name", "station_name", "station_address")
    whole = F.col("cont_name").isNotNull() & F.col("station_name").isNotNull()
    return (stations.where("station_id is not null").withColumn("least", F.min("station_id").over(same))
            .groupBy("station_id").agg(F.min(F.when(whole, F.col("least")).otherwise(F.col("station_id"))).alias("merged_id")))


def shifted_hours(dates: DataFrame) -> DataFrame:
    """``(date_id, true_id)`` of date rows that describe the hour twelve hours after their key, on the same day."""
    later = F.col("date_id") + HALF_DAY
    parts = DF.calendar_parts(later)
    agrees = (F.col("year_") == parts["Year_"]) & (F.col("month_") == parts["Month_"]) & (F.col("day_") == parts["Day_"]) & (F.col("hour_") == parts["Hour_"])
    return dates.where(agrees & (DF.day_of_key("date_id") == DF.day_of_key(later))).select("date_id", later.alias("true_id")).distinct()


def repair(facts: DataFrame, stations: DataFrame, contracts: DataFrame, dates: DataFrame) -> Repaired:
    """Repair the warehouse's tables.  The judged facts are checkpointed, as rows and keys are both taken from them."""
    merges = station_merges(stations)
    known = contracts.select("cont_name", F.lit(True).alias("known")).where("cont_name is not null").distinct()
    rule = F.when(F.col("date_id").isNull(), "null date_id").when(F.col("station_id").isNull(), "null station_id").when(
        F.col("cont_name").isNull(), "null cont_name").when(F.col("date_id") <= 0, "date_id not positive").when(
        F.col("merged_id").isNull(), "unknown station_id").when(F.col("known").isNull(), "unknown cont_name").when(
        DF.too_wide("station_status", FACT_WIDTHS["Station_status"]), "station_status too wide").when(
        DF.too_wide("cont_name", FACT_WIDTHS["Cont_name"]), "cont_name too wide")
    judged = (facts.select(*COLUMNS).join(merges, "station_id", "left").join(known, "cont_name", "left")
              .join(shifted_hours(dates), "date_id", "left").withColumn("rule", rule)
              .select(F.struct(*COLUMNS).alias("stored"), "rule", "out_bikes", "in_bikes", "station_status", "capacity",
                      F.coalesce("true_id", "date_id").alias("date_id"), F.col("merged_id").alias("station_id"), "cont_name").checkpoint())
    good = judged.where("rule is null")
    # One row per key, with the number of different rows that claim it.
    keys = good.select(*COLUMNS).distinct().groupBy(*KEY).agg(F.count("*").alias("claims"), F.first(F.struct(*COLUMNS)).alias("row"))
    mixed = keys.groupBy("date_id").agg((2 * F.count(F.when(F.col("claims") > 1, 1)) > F.count("*")).alias("mixed"))
    keys = keys.join(mixed, "date_id").checkpoint()
    kept = keys.where("claims = 1 and not mixed").select("row.*")
    doubtful = keys.where("claims > 1 or mixed").select(*KEY, F.when(F.col("mixed"), "hour mixed with another").otherwise("key held by several rows").alias("why"))
    quarantine = judged.where("rule is not null").select("stored.*", "rule").union(
        good.join(doubtful, KEY).select("stored.*", F.col("why").alias("rule")))
    hours = kept.select("date_id").distinct()
    parts = DF.calendar_parts(F.col("date_id"))
    return Repaired(kept, stations.join(merges.where("station_id = merged_id").select("station_id"), "station_id", "left_semi").select(stations.columns),
                    hours.select("date_id", *[c.alias(n.lower()) for n, c in parts.items()]), quarantine)

"""Alerts for stations that drop out of the feed while their network is still being reported.

A station is silent from a snapshot on that leaves it out and is more than a set time newer
than the last one that listed it.  Each micro-batch looks only at the gaps between a
station's listings: most stations are in every snapshot and have none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators import snapshots as S
from dockflow.operators.activity import ship_by_value
from dockflow.streaming.jobs import read_batches
from dockflow.streaming.tables import prune_versions, publish, read_latest

STATION = ["partition", "contract_name", "number"]
SILENT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("contract_name", T.StringType()),
    T.StructField("number", T.IntegerType()), T.StructField("last_seen", T.TimestampType())])
SEEN_SCHEMA = T.StructType([*(SILENT_SCHEMA[c] for c in [*STATION, "last_seen"]), T.StructField("alerted", T.BooleanType())])
HITS = "partition int, offset long, micros long, contract_name string, number int, seen_micros long"
SLICES = 32  # groups that the stations of a log partition are spread over
NO_OFFSET = 2**63 - 1


def first_later(times: np.ndarray, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """For each query, the first place from ``start`` on where ``times`` exceeds ``bound``; ``len(times)`` if none does."""
    spans = [times]  # spans[k][i] is the maximum of the 2**k times from i on
    while len(spans[-1]) > 2 ** (len(spans) - 1):
        half = 2 ** (len(spans) - 1)
        spans.append(np.maximum(spans[-1][:-half], spans[-1][half:]))
    place = start.copy()
    for k in reversed(range(len(spans))):
        inside = np.flatnonzero(place < len(spans[k]))
        skip = inside[spans[k][place[inside]] <= bound[inside]]
        place[skip] += 2**k
    return place


def _missed(gaps: pd.DataFrame, snapshots: pd.DataFrame) -> pd.DataFrame:
    """The snapshot that ends each gap's allowed silence, for the gaps that have one."""
    snapshots = snapshots.sort_values("offset")
    offsets, times = snapshots["offset"].to_numpy("int64"), snapshots["micros"].to_numpy("int64")
    place = np.searchsorted(offsets, gaps["after"].to_numpy("int64"), side="right")
    place = first_later(times, place, gaps["bound"].to_numpy("int64")) if len(times) else place
    found = place < len(times)
    gaps, place = gaps[found], place[found]
    inside = offsets[place] < gaps["before"].to_numpy("int64")
    gaps, place = gaps[inside], place[inside]
    return pd.DataFrame({"partition": gaps["partition"], "offset": offsets[place], "micros": times[place],
                         "contract_name": gaps["contract_name"], "number": gaps["number"], "seen_micros": gaps["seen_micros"]})


def silent_stations(listed: DataFrame, seen: DataFrame, silent_seconds: float) -> DataFrame:
    """Alerts raised by a batch's snapshots.

    ``listed`` has one row per record (``partition, offset, timestamp, contract_name,
    number``), ``seen`` the stations known before, with ``last_seen`` and whether an alert for
    it was ``alerted``.
    """
    snapshots = listed.select("partition", "offset", "timestamp").dropDuplicates(["partition", "offset"])
    after = F.lead("offset").over(Window.partitionBy("partition").orderBy("offset"))
    following = snapshots.select("partition", "offset", after.alias("following"))
    rows = (listed.where("contract_name is not null and number is not null").select(*STATION, "offset", "timestamp").distinct()
            .join(following, ["partition", "offset"]).withColumn("alerted", F.lit(False))
            .unionByName(seen.select(*STATION, F.lit(-1).cast("bigint").alias("offset"), F.col("last_seen").alias("timestamp"),
                                     F.lit(None).cast("bigint").alias("following"), "alerted")))
    station = Window.partitionBy(*STATION)
    in_order = station.orderBy("offset")
    micros = F.unix_micros(F.max("timestamp").over(in_order))
    gaps = (rows.withColumn("seen_micros", micros).withColumn("before", F.lead("offset").over(in_order))
            .withColumn("told", F.max(F.when(F.col("alerted"), F.unix_micros("timestamp"))).over(station))
            .where("not (before <=> following) or offset = -1").where("told is null or seen_micros <> told")
            .select(*STATION, F.col("offset").alias("after"), F.coalesce("before", F.lit(NO_OFFSET)).alias("before"), "seen_micros",
                    (F.col("seen_micros") + F.lit(round(silent_seconds * 1e6))).alias("bound"),
                    F.pmod(F.hash("contract_name", "number"), F.lit(SLICES)).alias("slice")))
    clock = snapshots.select(F.col("partition").alias("log"), "offset", F.unix_micros("timestamp").alias("micros"),
                             F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    ship_by_value(_missed)
    hits = gaps.groupBy("partition", "slice").cogroup(clock.groupBy("log", "slice")).applyInPandas(_missed, HITS)
    # A station that only came back in a late message was last seen when it was before: one alert for both gaps.
    first = hits.groupBy(*STATION, "seen_micros").agg(F.min(F.struct("offset", "micros")).alias("m"))
    return first.select("partition", "m.offset", F.timestamp_micros("m.micros").alias("timestamp"), "contract_name", "number",
                        F.timestamp_micros("seen_micros").alias("last_seen"))


def silent_station_alerts(stream: DataFrame, root: str, checkpoint: str, silent_seconds: float = 1800,
                          trigger: dict | None = None, keep_versions: int = 3) -> StreamingQuery:
    """Raise one alert when a station has been left out of its log partition's snapshots for over ``silent_seconds``.

    A station that comes back and vanishes again raises another.  A gap in the whole feed
    raises none for the stations listed right after it.  Alerts are stored by batch under
    ``root/alerts`` and the stations' last listings as versions under ``root/seen``, so a batch
    that is run again after a stop replaces its own alerts.  Messages of a log partition must
    arrive in offset order.
    """
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        listed = S.readings(batch, ["contract_name", "number"]).drop("pos").persist()
        seen = read_latest(spark, f"{root}/seen", SEEN_SCHEMA, batch_id)
        seen = spark.createDataFrame([], SEEN_SCHEMA) if seen is None else seen
        path = f"{root}/alerts/batch={batch_id}"
        silent_stations(listed, seen, silent_seconds).write.mode("overwrite").parquet(path)
        told = spark.read.schema(SILENT_SCHEMA).parquet(path).select(*STATION, "last_seen", F.lit(True).alias("alerted"))
        now = listed.where("contract_name is not null and number is not null").select(
            *STATION, F.col("timestamp").alias("last_seen"), F.lit(False).alias("alerted"))
        newest = now.unionByName(seen).unionByName(told).groupBy(*STATION).agg(F.max(F.struct("last_seen", "alerted")).alias("s"))
        publish(newest.select(*STATION, "s.*"), f"{root}/seen", batch_id)
        listed.unpersist()
        prune_versions(spark, f"{root}/seen", keep_versions)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "40 seconds"})).start())


def read_silent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far."""
    return read_batches(spark, f"{root}/alerts", SILENT_SCHEMA)

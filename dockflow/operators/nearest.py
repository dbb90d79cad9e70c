"""The nearest station with a free bike or dock at the moment of each look-up.

At any moment the map shows the newest valid snapshot of every log partition.  Only the
snapshots that some look-up saw are parsed.  The search then goes in growing rings: stations
and look-ups fall into cubes of a grid around the Earth's centre, a look-up asks the 27 cubes
around it, and whoever finds nothing within one cube's length asks again in a coarser grid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow import functions as DF
from dockflow.operators.snapshots import readings, valid_snapshots

# Lengths of the cubes in metres; beyond the last one all of a network's stations are asked.
RINGS = (500.0, 2_000.0, 10_000.0)
FIELDS = ["contract_name", "name", "lat", "lng", "available_bikes", "available_bike_stands", "status"]
SHOWN = ["partition", "offset"]


def shown_snapshots(lookups: DataFrame, envelope: DataFrame) -> DataFrame:
    """``(lookup_id, contract_name, name, partition, offset)``: what the map showed to each look-up, per log partition.

    Look-ups and messages meet in the hour of their time; only an hour's newest message is
    carried into the hours after it.
    """
    sent = valid_snapshots(envelope).select("partition", "timestamp", "offset").checkpoint()
    asked = (lookups.where(F.col("contract").isNotNull() & F.col("station_name").isNotNull())
             .select("lookup_id", F.col("requested_at").alias("timestamp"), F.col("contract").alias("contract_name"), F.col("station_name").alias("name"))
             .join(sent.select("partition").distinct(), how="cross"))  # a log has a fixed number of partitions
    message = F.struct("timestamp", "offset")
    both = (asked.withColumn("message", F.lit(None).cast("struct<timestamp:timestamp,offset:bigint>"))
            .unionByName(sent.select("partition", "timestamp", message.alias("message")), allowMissingColumns=True)
            .withColumn("hour", DF.hour_key("timestamp")))
    within = Window.partitionBy("partition", "hour").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    newest = (sent.groupBy("partition", DF.hour_key("timestamp").alias("hour")).agg(F.max(message).alias("last"))
              .unionByName(asked.select("partition", DF.hour_key("timestamp").alias("hour")).distinct(), allowMissingColumns=True)
              .groupBy("partition", "hour").agg(F.max("last").alias("last")))
    before = F.max("last").over(Window.partitionBy("partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    seen = both.withColumn("same", F.max("message").over(within)).where("lookup_id is not null")
    return (seen.join(newest.select("partition", "hour", before.alias("before")), ["partition", "hour"])
            .select("lookup_id", "contract_name", "name", "partition", F.coalesce("same", "before")["offset"].alias("offset"))
            .where("offset is not null"))


def _cube(length: float) -> Column:
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)
    return F.struct(*[F.floor(a * DF.EARTH_RADIUS_M / length).alias(n) for a, n in zip(axes, "xyz")])


def _around(cube: Column) -> Column:
    steps = F.array(*[F.struct(*[F.lit(s).alias(n) for s, n in zip((x, y, z), "xyz")])
                      for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    return F.explode(F.transform(steps, lambda s: F.struct(*[(cube[n] + s[n]).alias(n) for n in "xyz"])))


def _nearest(asking: DataFrame, stations: DataFrame, keys: list[str]) -> DataFrame:
    """The nearest of the stations with equal ``keys``; of equally near ones, the first name."""
    here = asking.withColumnsRenamed({"lat": "from_lat", "lng": "from_lng"})
    metres = DF.haversine_m("from_lat", "from_lng", "lat", "lng")
    return (here.join(stations, keys).groupBy("lookup_id", "free")
            .agg(F.min(F.struct(metres.alias("metres"), F.col("station").alias("station"))).alias("best")))


def nearest_available(lookups: DataFrame, envelope: DataFrame) -> DataFrame:
    """``(lookup_id, bike_station, bike_metres, dock_station, dock_metres)`` for every look-up of a station then shown.

    The station itself counts, at 0 metres, if it is not closed and has a free bike (or
    dock).  Name and distance are null where no other station can be found or measured.
    """
    seen = shown_snapshots(lookups, envelope).checkpoint()
    wanted = seen.select(*SHOWN, "contract_name").distinct()
    shown = readings(envelope.join(wanted.select(*SHOWN).distinct(), SHOWN, "left_semi"), FIELDS)
    shown = shown.join(wanted, [*SHOWN, "contract_name"], "left_semi")
    is_open = F.coalesce(F.col("status") != "CLOSED", F.lit(True))
    free = F.array_compact(F.array(F.when(is_open & (F.col("available_bikes") > 0), F.lit("bike")),
                                   F.when(is_open & (F.col("available_bike_stands") > 0), F.lit("dock"))))
    shown = shown.select(*SHOWN, "pos", "contract_name", "name", "lat", "lng", free.alias("free")).checkpoint()
    itself = (seen.join(shown, [*SHOWN, "contract_name", "name"]).groupBy("lookup_id")
              .agg(F.min(F.struct("partition", "pos", "name", "lat", "lng", "free", "contract_name")).alias("s")).select("lookup_id", "s.*").checkpoint())
    stations = (shown.where("name is not null and lat is not null and lng is not null")
                .select(*SHOWN, "contract_name", F.col("name").alias("station"), "lat", "lng", F.explode("free").alias("free")))
    asking = (itself.select("lookup_id", "lat", "lng", F.explode(F.array_except(F.array(F.lit("bike"), F.lit("dock")), "free")).alias("free"))
              .where("lat is not null and lng is not null").join(seen.select("lookup_id", "contract_name", *SHOWN), "lookup_id")).checkpoint()
    found = []
    for length in RINGS:
        near = _nearest(asking.withColumn("cube", _around(_cube(length))), stations.withColumn("cube", _cube(length)),
                        [*SHOWN, "contract_name", "free", "cube"])
        # A cube's length away, stations may lie outside the ring.
        found.append(near.where(F.col("best.metres") <= length).checkpoint())
        asking = asking.join(found[-1], ["lookup_id", "free"], "left_anti").checkpoint()
    found.append(_nearest(asking, stations, [*SHOWN, "contract_name", "free"]))
    own = itself.select("lookup_id", F.explode("free").alias("free"), F.struct(F.lit(0.0).alias("metres"), F.col("name").alias("station")).alias("best"))
    best = reduce(DataFrame.unionByName, [own, *found])

    def of(kind: str) -> Column:
        return F.max(F.when(F.col("free") == kind, F.col("best")))

    answers = best.groupBy("lookup_id").agg(of("bike").alias("b"), of("dock").alias("d"))
    return itself.select("lookup_id").join(answers, "lookup_id", "left").select(
        "lookup_id", F.col("b.station").alias("bike_station"), F.col("b.metres").alias("bike_metres"),
        F.col("d.station").alias("dock_station"), F.col("d.metres").alias("dock_metres"))

"""The map page's queries over one contract's current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.keys import dense_number

# The marker drawn for every station on the map: a 128 x 128 pixel icon anchored at its bottom.
MARKER_WIDTH = 128
MARKER_HEIGHT = 128
MARKER_ANCHOR_Y = 128


def serving_view(state: DataFrame, icon_url: str) -> DataFrame:
    """Map-ready rows: name, the two counts, lat and lon, and a constant marker descriptor."""
    icon = F.struct(F.lit(icon_url).cast("string").alias("url"), F.lit(MARKER_WIDTH).alias("width"),
                    F.lit(MARKER_HEIGHT).alias("height"), F.lit(MARKER_ANCHOR_Y).alias("anchorY"))
    return state.select("partition", "offset", "pos", "name", "available_bikes", "available_bike_stands",
                        F.col("lat").alias("lat"), F.col("lng").alias("lon"), icon.alias("icon_data"))


def _first_named(state: DataFrame, name: str | None) -> DataFrame:
    if name is None:
        return state.limit(0)
    hits = state.where(F.col("name") == F.lit(name))
    best = hits.agg(F.min_by(F.struct(*hits.columns), F.struct("partition", "pos")).alias("r"))
    return best.where(F.col("r").isNotNull()).select("r.*")


def station_location(state: DataFrame, name: str | None) -> DataFrame:
    """Coordinates of the first station with exactly this name; no rows when none matches."""
    return _first_named(state, name).select("lat", F.col("lng").alias("lon"))


def station_availability(state: DataFrame, name: str | None) -> DataFrame:
    """Free bikes and free docks of the first station with exactly this name."""
    return _first_named(state, name).select("available_bikes", "available_bike_stands")


def station_directory(state: DataFrame) -> DataFrame:
    """Station names with their 1-based position in code-point order, nulls last, repeats kept."""
    keyed = state.select("name", F.col("name").isNull().alias("__null"), "partition", "offset", "pos")
    numbered = dense_number(keyed, ["__null", "name", "partition", "offset", "pos"], 0, "position")
    return numbered.select(F.col("position").cast("int").alias("position"), "name")

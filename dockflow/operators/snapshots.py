"""From log messages to station readings, and checks on the messages themselves.

A message body is a whole API response: a JSON array with one record per station.  A
body that is a clean array of objects is parsed in one pass; any other body is parsed in
two steps, first into the JSON text of each element and then each element into a record,
so that one malformed element spoils only its own row and an error object is rejected
instead of becoming an all-null station.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow import functions as DF
from dockflow.operators.series import with_neighbour, with_prefix_max
from dockflow.schemas import READING_COLUMNS, STATION_RECORD

LOG_ORDER = ["timestamp", "partition", "offset", "pos"]


def record_schema(fields: Sequence[str] | None = None) -> T.StructType:
    """The station record narrowed to ``fields`` (``lat``/``lng`` select ``position``)."""
    if fields is None:
        return STATION_RECORD
    wanted = set(fields)
    if {"lat", "lng"} & wanted:
        wanted.add("position")
    return T.StructType([f for f in STATION_RECORD.fields if f.name in wanted])


def _flat_columns(schema: T.StructType) -> list[Column]:
    cols = []
    for f in schema.fields:
        if f.name == "position":
            cols += [F.col("r.position.lat").alias("lat"), F.col("r.position.lng").alias("lng")]
        elif f.name == "last_update":
            cols.append(DF.epoch_millis_to_timestamp(F.col("r.last_update")).alias("last_update"))
        else:
            cols.append(F.col("r." + f.name).alias(f.name))
    return cols


def parse_elements(text: Column, schema: T.StructType) -> Column:
    """The records of a JSON array body as ``array<struct>``; null when the body is not an array.

    Most bodies are clean arrays of objects and are parsed in one pass.  A body that one
    pass cannot take (an element that is not an object, say) is parsed in two steps,
    first into the JSON text of each element and then each element into a record, so
    that one malformed element spoils only its own row.  Both paths give the same rows.
    ``text`` has passed :func:`~dockflow.functions.whole_json_array`; it occurs several times
    here, so it should be a plain column.
    """
    direct = F.when(F.ltrim(text).startswith("["), DF.json_record_parse(text, T.ArrayType(schema)))
    split = F.transform(DF.json_array_split(text), lambda e: DF.json_record_parse(e, schema))
    return F.coalesce(direct, split)


def readings(envelope: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One reading per array element of each message, with the message's log position.

    ``fields`` narrows the parsed record to the columns a job needs; the JSON parser then
    skips the others.  Bodies that are not a JSON array, and ``[]``, give no rows; an
    element that is not an object gives a row of nulls.
    """
    schema = record_schema(fields)
    # Spark evaluates an explode's argument as written, so a body decoded inside it would be
    # decoded, and held in memory, once for every place that names it.
    keys = ["partition", "offset", "timestamp"]
    texts = (envelope.select(*keys, DF.payload_decode("value").alias("text"))
             .select(*keys, DF.whole_json_array("text").alias("text")))
    parsed = texts.select(*keys, F.posexplode(parse_elements(F.col("text"), schema)).alias("pos", "r"))
    out = parsed.select("partition", "offset", "pos", "timestamp", *_flat_columns(schema))
    cols = [c for c in READING_COLUMNS if c in out.columns]
    return out.select(*cols)


def body_array_length(value="value") -> Column:
    """Number of elements when the decoded body is a JSON array, else null."""
    return F.json_array_length(DF.whole_json_array(DF.payload_decode(value)))


def valid_snapshots(envelope: DataFrame) -> DataFrame:
    """Messages whose body is a JSON array with at least one element."""
    return envelope.where(body_array_length("value") > 0)


def latest_positions(envelope: DataFrame, reach: int = DF.SECONDS_PER_HOUR) -> DataFrame:
    """(partition, timestamp, offset) of the newest valid message of each log partition.

    Bodies are read from the newest messages backwards: the last ``reach`` seconds of each
    log partition first, then stretches 16 times as long for the partitions that had no
    valid message yet.  Everything else reads the small columns only.
    """
    left = envelope.groupBy("partition").agg(
        F.max("timestamp").alias("newest"), F.min("timestamp").alias("oldest")).checkpoint()
    found = []
    while not found or not left.isEmpty():
        start = F.timestamp_micros(F.unix_micros("newest") - F.lit(reach * 1_000_000))
        first = left.agg(F.unix_micros(F.min(start)).alias("t")).first()["t"]
        recent = (envelope.where(F.col("timestamp") >= F.timestamp_micros(F.lit(first).cast("bigint")))
                  .join(left.select("partition", start.alias("start")), "partition").where("timestamp >= start"))
        best = valid_snapshots(recent).groupBy("partition").agg(F.max(F.struct("timestamp", "offset")).alias("m")).checkpoint()
        found.append(best.select("partition", "m.timestamp", "m.offset"))
        left = left.where(F.col("oldest") < start).join(best, "partition", "left_anti").checkpoint()
        reach *= 16
    return reduce(DataFrame.union, found)


# A log has a fixed, configured number of partitions; up to this many winners are broadcast.
MAX_BROADCAST_PARTITIONS = 100_000


def latest_snapshot(envelope: DataFrame) -> DataFrame:
    """The newest valid message of each log partition by (timestamp, offset).

    A late message counts by its own timestamp; among repeated copies the highest offset
    wins.  The winners' positions are found first; the bodies are then fetched with a
    time filter at the oldest winner, which the Parquet reader uses to skip older row
    groups, and a join on the (at most one per log partition) winning positions.
    """
    winners = latest_positions(envelope).checkpoint(eager=True)
    span = winners.agg(F.min(F.unix_micros("timestamp")).alias("lo"), F.count(F.lit(1)).alias("n")).first()
    if span["n"] == 0:
        return envelope.limit(0).select("value", "timestamp", "partition", "offset")
    keys = F.broadcast(winners) if span["n"] <= MAX_BROADCAST_PARTITIONS else winners
    recent = envelope.where(F.col("timestamp") >= F.timestamp_micros(F.lit(span["lo"])))
    return recent.join(keys, ["partition", "timestamp", "offset"], "left_semi").select(
        "value", "timestamp", "partition", "offset")


def scan_range(envelope: DataFrame, start, end) -> DataFrame:
    """Messages with ``start <= timestamp < end``; the bounds reach the Parquet scan."""
    return envelope.where((F.col("timestamp") >= F.lit(start).cast("timestamp"))
                          & (F.col("timestamp") < F.lit(end).cast("timestamp")))


def contract_filter(df: DataFrame, contract: str, column: str = "contract_name") -> DataFrame:
    """Rows of one contract, matched exactly; null names never match."""
    return df.where(F.col(column) == F.lit(contract))


# Typed fields whose JSON value must be a number or a boolean.
_TYPED_FIELDS = ["number", "banking", "bonus", "bike_stands", "available_bike_stands", "available_bikes", "last_update"]
# Variants keep the kind of each value, which tells "1" from 1 and "true" from true.
_KIND_SCHEMA = T.StructType(
    [T.StructField(f, T.VariantType()) for f in _TYPED_FIELDS]
    + [T.StructField("position", T.StructType([T.StructField("lat", T.VariantType()), T.StructField("lng", T.VariantType())]))]
)
# Numbers of any size and form pass as doubles, so only a value of another kind is null.
_TYPED_SCHEMA = T.StructType([
    T.StructField(f.name, f.dataType if isinstance(f.dataType, (T.BooleanType, T.StructType)) else T.DoubleType())
    for f in record_schema(_TYPED_FIELDS + ["position"]).fields])
# A quoted value after a typed field name: a cheap test that picks the messages worth the
# exact per-record check (JSON escapes quotes inside strings, so text cannot fake it).
_STRING_IN_TYPED_FIELD = '"(' + "|".join(_TYPED_FIELDS + ["lat", "lng"]) + r')"\s*:\s*"'


def _has_string(record: Column) -> Column:
    """Whether a typed field of the record itself holds a string."""
    fields = [record[f] for f in _TYPED_FIELDS] + [record["position"][c] for c in ("lat", "lng")]
    return F.coalesce(reduce(Column.__or__, [F.coalesce(F.schema_of_variant(f) == "STRING", F.lit(False)) for f in fields]), F.lit(False))


def _slow_reason(text: Column, value: Column) -> Column:
    """Reason for a body that one array-of-objects pass cannot parse."""
    arr = DF.json_array_split(DF.whole_json_array(text))

    def is_object(e: Column) -> Column:
        return F.coalesce(F.ltrim(e).startswith("{"), F.lit(False))

    return (
        F.when(arr.isNull(), "not_array")
        .when(F.size(arr) == 0, "empty_array")
        .when(~DF.is_valid_utf8(value), "invalid_utf8")
        .when(F.exists(arr, lambda e: ~is_object(e)), "bad_element")
        .when(text.rlike(_STRING_IN_TYPED_FIELD)
              & F.exists(arr, lambda e: is_object(e) & _has_string(F.from_json(e, _KIND_SCHEMA))), "bad_field")
    )


def quarantine(envelope: DataFrame) -> DataFrame:
    """Faulty messages with the first reason that applies.

    Reasons in order: ``not_array``, ``empty_array``, ``invalid_utf8``, ``bad_element``
    (an element that is not an object) and ``bad_field`` (a string where a number or a
    boolean is expected).  Missing fields, JSON nulls and unknown fields are no fault.
    Every test is a per-row expression, so the work needs no shuffle.  Bodies that parse
    in one pass as an array of objects (or nulls) are checked from that parse; the rest
    are split into elements first.  The exact per-field test runs only on bodies where a
    quoted value follows a typed field name.
    """
    text = DF.payload_decode("value")
    value = F.col("value")
    typed = DF.json_record_parse(DF.whole_json_array(text), T.ArrayType(_TYPED_SCHEMA))
    one_pass = F.ltrim(text).startswith("[") & typed.isNotNull()
    fast = (
        F.when(F.size(typed) == 0, "empty_array")
        .when(~DF.is_valid_utf8(value), "invalid_utf8")
        .when(F.exists(typed, lambda e: e.isNull()), "bad_element")
        .when(text.rlike(_STRING_IN_TYPED_FIELD)
              & F.exists(F.from_json(text, T.ArrayType(_KIND_SCHEMA)), _has_string), "bad_field")
    )
    reason = F.when(one_pass, fast).otherwise(_slow_reason(text, value))
    # A filter on the reason would evaluate it twice.
    return envelope.select("partition", "offset", "timestamp", F.explode(F.array_compact(F.array(reason))).alias("reason"))


def repeated_messages(envelope: DataFrame) -> DataFrame:
    """Groups of messages with equal bytes and equal message time in one partition.

    The bytes are compared by their SHA-256 digest and length, so the shuffle carries a
    fixed-size key instead of whole message bodies.
    """
    keyed = envelope.select("partition", "timestamp", "offset",
                            F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("n"))
    return (keyed.groupBy("partition", "timestamp", "digest", "n")
            .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("partition", "timestamp", "first_offset", "copies"))


def late_messages(envelope: DataFrame, block: int = 65536) -> DataFrame:
    """Messages preceded (by offset, same partition) by a message with a later timestamp."""
    msgs = envelope.select("partition", "offset", "timestamp")
    withmax = with_prefix_max(msgs, ["partition"], "offset", "timestamp", "__seen", block)
    return (withmax.where(F.col("__seen") > F.col("timestamp"))
            .select("partition", "offset", "timestamp",
                    DF.seconds_between("__seen", "timestamp").alias("lateness_seconds")))


def poll_gaps(envelope: DataFrame, gap_seconds: float) -> DataFrame:
    """Stretches longer than ``gap_seconds`` between consecutive distinct message times per partition."""
    times = envelope.select("partition", "timestamp").distinct().withColumn("__hour", DF.hour_key("timestamp"))
    nb = with_neighbour(times, ["partition"], "__hour", ["timestamp"], ["timestamp"], prefix="prev_")
    gaps = nb.select("partition", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
                     DF.seconds_between("timestamp", "prev_timestamp").alias("gap_seconds"))
    return gaps.where(F.col("gap_seconds") > F.lit(float(gap_seconds)))

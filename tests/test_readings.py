import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dockflow import functions as DF
from dockflow.operators import snapshots as S
from dockflow.plans import feed
from dockflow.schemas import ENVELOPE, READING_COLUMNS
from tests import brute
from tests.helpers import as_counter, rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)


def envelope(spark, bodies):
    """Messages made up for the test: (partition, offset, seconds after T0, body bytes)."""
    rows = [(b, T0 + dt.timedelta(seconds=s), p, o) for p, o, s, b in bodies]
    return spark.createDataFrame(rows, ENVELOPE)


def rec(**kw):
    base = {"number": 1, "contract_name": "c", "name": "s", "address": "a", "position": {"lat": 1.0, "lng": 2.0},
            "banking": True, "bonus": False, "bike_stands": 10, "available_bike_stands": 4, "available_bikes": 6,
            "status": "OPEN", "last_update": 1772445600123}
    base.update(kw)
    return base


def body(*records):
    return json.dumps(list(records)).encode()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_readings_match_plain_parser(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = rows_of(feed.station_readings(spark, d), READING_COLUMNS)
    want = as_counter(tuple(r[c] for c in READING_COLUMNS) for r in brute.readings(d))
    assert got == want


def test_odd_elements_and_fields(spark):
    odd = (b'[{"number": 5, "available_bikes": "x", "position": {"lng": 4.5, "lat": 3.5}, "extra": 1},'
           b' null, 7, {"name": "caf\xc3\xa9 \xff", "banking": "true"}]')
    env = envelope(spark, [(0, 0, 0, odd), (0, 1, 1, b"[]"), (0, 2, 2, b""), (0, 3, 3, b'{"error": 1}'),
                           (0, 4, 4, b"<html>"), (0, 5, 5, b'[{"name": "a"}, {"na')])
    rows = {(r.offset, r.pos): r for r in S.readings(env).collect()}
    assert set(rows) == {(0, 0), (0, 1), (0, 2), (0, 3)}
    assert rows[(0, 0)].number == 5 and rows[(0, 0)].available_bikes is None
    assert (rows[(0, 0)].lat, rows[(0, 0)].lng) == (3.5, 4.5)
    assert all(v is None for k, v in rows[(0, 1)].asDict().items() if k not in ("partition", "offset", "pos", "timestamp"))
    assert rows[(0, 2)].number is None
    assert rows[(0, 3)].name == "café �" and rows[(0, 3)].banking is None


def test_last_update_keeps_milliseconds(spark):
    env = envelope(spark, [(0, 0, 0, body(rec(last_update=1772445600123)))])
    r = S.readings(env).first()
    assert r.last_update.replace(tzinfo=UTC) == dt.datetime(2026, 3, 2, 10, 0, 0, 123000, tzinfo=UTC)


def test_quarantine_reasons(spark):
    env = envelope(spark, [
        (0, 0, 0, b""), (0, 1, 1, b"[]"), (0, 2, 2, b'[{"name": "\xff"}]'), (0, 3, 3, body(rec(), 7)),
        (0, 4, 4, body(rec(available_bikes="x"))), (0, 5, 5, body(rec(), rec(extra={"bikes": "1"}))),
        (0, 6, 6, body(rec(position={"lat": "n", "lng": 1.0}))), (0, 7, 7, b"<html></html>"),
        (0, 8, 8, body(rec(name=None, status=None)))])
    got = {r.offset: r.reason for r in S.quarantine(env).collect()}
    assert got == {0: "not_array", 1: "empty_array", 2: "invalid_utf8", 3: "bad_element", 4: "bad_field",
                   6: "bad_field", 7: "not_array"}


def test_latest_snapshot_skips_bad_and_late(spark):
    env = envelope(spark, [(0, 0, 10, body(rec())), (0, 1, 20, b"[]"), (0, 2, 5, body(rec(name="late"))),
                           (1, 0, 3, body(rec())), (1, 1, 3, body(rec())), (2, 0, 0, b"oops")])
    got = {(r.partition, r.offset) for r in S.latest_snapshot(env).collect()}
    assert got == {(0, 0), (1, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_snapshot_matches_plain(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r.partition, r.offset) for r in feed.latest_snapshot(spark, d).collect()}
    want = {(p, m["offset"]) for p, m in brute.latest_snapshot(d).items()}
    assert got == want


def test_repeated_and_late_messages(spark):
    env = envelope(spark, [(0, 0, 0, b"a"), (0, 1, 0, b"a"), (0, 2, 60, b"a"), (0, 3, 30, b"b"),
                           (0, 4, 90, b""), (0, 5, 90, b""), (1, 0, 0, b"a")])
    rep = {(r.partition, r.first_offset, r.copies) for r in S.repeated_messages(env).collect()}
    assert rep == {(0, 0, 2), (0, 4, 2)}
    late = {(r.offset, r.lateness_seconds) for r in S.late_messages(env, block=2).collect()}
    assert late == {(3, 30.0)}


def test_late_messages_blocks_agree(spark, data_root):
    env = feed.feed(spark, f"{data_root}/sf0.01")
    a = rows_of(S.late_messages(env, block=3))
    b = rows_of(S.late_messages(env, block=1 << 20))
    assert a == b


def test_poll_gaps(spark):
    env = envelope(spark, [(0, 0, 0, b"x"), (0, 1, 600, b"x"), (0, 2, 4000, b"x"), (0, 3, 3000, b"x"),
                           (0, 4, 9000, b""), (1, 0, 0, b"x")])
    got = {(r.partition, r.gap_seconds) for r in S.poll_gaps(env, 900).collect()}
    assert got == {(0, 2400.0), (0, 1000.0), (0, 5000.0)}


def test_scan_range_pushes_bounds(spark, small_dir):
    df = feed.log_scan_range(spark, small_dir, "2026-03-02 00:00:00+00:00", "2026-03-02 06:00:00+00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "timestamp" in plan
    assert df.where(F.col("timestamp") >= "2026-03-02 06:00:00+00:00").count() == 0


def test_scan_range_empty(spark, small_dir):
    assert feed.log_scan_range(spark, small_dir, "2030-01-01 00:00:00+00:00", "2030-01-02 00:00:00+00:00").count() == 0


def test_a_quoted_nan_is_no_number(spark):
    from dockflow.operators.snapshots import readings
    # A made-up message.
    body = bytearray(b'[{"name": "a", "position": {"lat": "NaN", "lng": 1.5}}, 7]')
    log = spark.createDataFrame([(0, 1, body)], "partition int, offset long, value binary").selectExpr(
        "*", "timestamp'2026-03-01 00:00:00Z' as timestamp")
    assert [(r.name, r.lat, r.lng) for r in readings(log).orderBy("pos").collect()] == [("a", None, 1.5), (None, None, None)]


def test_an_array_with_something_after_it_is_none(spark):
    # Made-up bodies: whole arrays first, then arrays that something follows.
    whole = ['[{"name": "a"}]', ' [{"name": "a", "x": [1], "y": "]z"}] \n', '[1, [2], {"name": "b"}]']
    more = ['[{"name": "a"}] trailing', '[{"name": "a"}][{"name": "b"}]', '[{"name": "a"}], [1]', '[{"name": "a"}] x ]']
    log = spark.createDataFrame([(bytearray(b.encode()), 0, k) for k, b in enumerate(whole + more)],
                                "value binary, partition int, offset long").withColumn("timestamp", F.current_timestamp())
    assert {r.offset for r in S.readings(log, ["name"]).collect()} == {0, 1, 2}
    assert {r.offset for r in S.valid_snapshots(log).collect()} == {0, 1, 2}
    reasons = {r.offset: r.reason for r in S.quarantine(log).collect()}
    assert reasons == {2: "bad_element", 3: "not_array", 4: "not_array", 5: "not_array", 6: "not_array"}


def test_only_strings_are_bad_fields(spark):
    # Made-up records: quoted numbers and booleans, then values of other kinds beside a quoted one of an unknown field.
    other = ', "x": {"number": "7"}}]'
    bodies = ['[{"available_bikes": 2.5' + other, '[{"number": "7"}]', '[{"position": {"lat": "NaN"}}]', '[{}, {"banking": "true"}]',
              '[{"available_bikes": true' + other, '[{"number": [1]' + other, '[{"position": "here"' + other, '[{"bonus": null' + other]
    log = spark.createDataFrame([(bytearray(b.encode()), 0, k) for k, b in enumerate(bodies)],
                                "value binary, partition int, offset long").withColumn("timestamp", F.current_timestamp())
    assert {r.offset: r.reason for r in S.quarantine(log).collect()} == dict.fromkeys([1, 2, 3], "bad_field")


def plain_reason(value):
    """Why a message is faulty, from Python's own JSON parser."""
    records = brute.body_array(value)
    if not records:
        return "not_array" if records is None else "empty_array"
    if bytes(value).decode("utf-8", "replace").encode() != bytes(value):
        return "invalid_utf8"
    if not all(isinstance(r, dict) for r in records):
        return "bad_element"
    typed = ["number", "banking", "bonus", "bike_stands", "available_bike_stands", "available_bikes", "last_update"]
    places = [r["position"] for r in records if isinstance(r.get("position"), dict)]
    strings = [r.get(f) for r in records for f in typed] + [p.get(f) for p in places for f in ("lat", "lng")]
    return "bad_field" if any(isinstance(v, str) for v in strings) else None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quarantine_matches_plain(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = [(m["partition"], m["offset"], plain_reason(m["value"])) for m in brute.table(d, "station_feed")]
    got = rows_of(feed.payload_quarantine(spark, d), ["partition", "offset", "reason"])
    assert got == as_counter([w for w in want if w[2]]) and got


def test_latest_snapshot_far_behind_faulty_messages(spark):
    # Made-up log: partition 0 had its last good message 90 days before its newest, partition 1 never had one.
    rows = [(b"[{}]", 0, 0, 0), (b"[{}]", 0, 1, 86400), *((b"oops", p, k, 86400 * k) for p in (0, 1) for k in range(2, 91))]
    log = spark.createDataFrame([(bytearray(v), p, o, t) for v, p, o, t in rows],
                                "value binary, partition int, offset long, t long").withColumn(
        "timestamp", F.timestamp_seconds("t")).drop("t")
    assert [(r.partition, r.offset) for r in S.latest_snapshot(log).collect()] == [(0, 1)]


def test_each_body_is_decoded_once(spark, small_dir):
    r = S.readings(spark.read.parquet(f"{small_dir}/station_feed.parquet"), ["name"])
    plan = r._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("makeValid") == 1


@pytest.mark.parametrize("text, whole", [
    ("[1]", True), ("[1]  ", True), ("[1]\n", True), ('["]"]', True), ("[[1], [2]] ", True), ("]", True),
    ("[1] x", False), ("[1] [2]", False), ("[1", False), ("", False), (None, False)])
def test_texts_that_end_with_their_array(spark, text, whole):
    row = spark.createDataFrame([(text,)], "text string").select(DF.whole_json_array("text").alias("t")).first()
    assert row.t == (text if whole else None)

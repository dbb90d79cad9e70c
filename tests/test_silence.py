"""Alerts for silent stations against a plain walk through the log."""

import json
import random

import numpy as np
import pytest
from dockflow.sources.log import publish_log, stream_log
from dockflow.streaming import silence
from tests import brute
from tests.helpers import as_counter, rows_of

DRAIN = {"availableNow": True}


def expected(messages, limit):
    """Every alert, by looking at every known station at every snapshot."""
    snapshots = {}
    for r in brute.readings_of(messages):
        listed = snapshots.setdefault((r["partition"], r["offset"]), (r["timestamp"], set()))[1]
        if r["contract_name"] is not None and r["number"] is not None:
            listed.add((r["contract_name"], r["number"]))
    seen, told, out = {}, set(), []
    for (partition, offset), (at, listed) in sorted(snapshots.items()):
        for (p, *station), last in seen.items():
            key = (p, *station, last)
            if p == partition and tuple(station) not in listed and (at - last).total_seconds() > limit and key not in told:
                told.add(key)
                out.append((partition, offset, at, *station, last))
        for s in listed:
            seen[partition, *s] = max(at, seen.get((partition, *s), at))
    return as_counter(out)


def test_alerts_across_restarts(spark, scratch):
    # Made-up log: stations come and go at random, and some messages are late by up to two hours.
    rng, messages = random.Random(5), []
    for offset in range(90):
        for partition in (0, 1):
            gone = {n for n in range(6) if (offset // (4 + n)) % 3 == 1}
            body = [{"contract_name": "c", "number": n} for n in range(6) if n not in gone and rng.random() < 0.8] or [{}]
            late = rng.choice([0, 0, 0, 0, 60, 120])
            messages.append((bytearray(json.dumps(body).encode()), 1_770_000_000 + 600 * offset - 60 * late, partition, offset))
    log = f"{scratch}/log"
    for start in range(0, 180, 60):
        part = spark.createDataFrame(messages[start:start + 60], "value binary, s long, partition int, offset long")
        publish_log(spark, part.selectExpr("value", "timestamp_seconds(s) as timestamp", "partition", "offset").coalesce(1), log)
        q = silence.silent_station_alerts(stream_log(spark, log), f"{scratch}/out", f"{scratch}/cp", 1800, DRAIN)
        q.awaitTermination()
        assert q.exception() is None
    rows = [{"value": v, "timestamp": silence_time(s), "partition": p, "offset": o} for v, s, p, o in messages]
    want = expected(rows, 1800)
    assert len(want) > 20 and rows_of(silence.read_silent_alerts(spark, f"{scratch}/out")) == want


def silence_time(seconds):
    return brute.dt.datetime.fromtimestamp(seconds, brute.UTC)


def test_first_later_place():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 7, 8, 50):
        times, start, bound = rng.integers(0, 20, n), rng.integers(0, n + 1, 200), rng.integers(-1, 21, 200)
        want = [next((i for i in range(s, n) if times[i] > b), n) for s, b in zip(start, bound)]
        assert silence.first_later(times, start, bound).tolist() == want

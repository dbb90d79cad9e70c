import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockflow.plans import feed
from tests import brute
from tests.helpers import as_counter, rows_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd(data_root):
    d = f"{data_root}/odd"
    return d, brute.readings(d)


def _change_rows(pairs, value, extra=None):
    out = []
    for a, b in pairs:
        if a[value] != b[value] and (extra is None or extra(a, b)):
            out.append((b["partition"], b["offset"], b["pos"], b["contract_name"], b["name"], b["timestamp"],
                        a[value], b[value]))
    return as_counter(out)


def test_status_transitions(spark, odd):
    d, rows = odd
    assert rows_of(feed.status_transitions(spark, d)) == _change_rows(brute.series_changes(rows, "status"), "status")


def test_capacity_changes(spark, odd):
    d, rows = odd
    assert rows_of(feed.capacity_changes(spark, d)) == _change_rows(
        brute.series_changes(rows, "bike_stands"), "bike_stands")


def test_large_bike_jumps(spark, odd):
    d, rows = odd
    want = []
    for a, b in brute.series_changes(rows, "available_bikes"):
        ch = b["available_bikes"] - a["available_bikes"]
        if abs(ch) >= 8:
            want.append((b["partition"], b["offset"], b["pos"], b["contract_name"], b["name"], b["timestamp"],
                         a["available_bikes"], b["available_bikes"], ch))
    assert rows_of(feed.large_bike_jumps(spark, d)) == as_counter(want)


def test_stale_stations(spark, odd):
    d, rows = odd
    acc = defaultdict(lambda: [0, 0, None])
    for r in brute.named(rows):
        a = acc[(r["contract_name"], r["name"], r["timestamp"].date())]
        a[0] += 1
        if r["last_update"] is not None:
            lag = (r["timestamp"] - r["last_update"]).total_seconds()
            a[1] += lag > 600
            a[2] = lag if a[2] is None else max(a[2], lag)
    assert rows_of(feed.stale_stations(spark, d)) == as_counter((*k, *v) for k, v in acc.items())


def test_lifespan_and_unresolved(spark, odd):
    d, rows = odd
    acc = {}
    for r in brute.named(rows):
        a = acc.setdefault((r["contract_name"], r["name"]), [r["timestamp"], r["timestamp"], 0, set()])
        a[0], a[1] = min(a[0], r["timestamp"]), max(a[1], r["timestamp"])
        a[2] += 1
        if r["number"] is not None:
            a[3].add(r["number"])
    assert rows_of(feed.station_lifespan(spark, d)) == as_counter(
        (k[0], k[1], v[0], v[1], v[2], len(v[3])) for k, v in acc.items())
    known = {(s["cont_name"], s["station_name"]) for s in brute.table(d, "wh_stations")}
    assert rows_of(feed.unresolved_stations(spark, d)) == as_counter(
        (k[0], k[1], v[0], v[1], v[2]) for k, v in acc.items() if k not in known)


def test_occupancy(spark, odd):
    d, rows = odd
    acc = defaultdict(lambda: [[], 0])
    for r in brute.named(rows):
        a = acc[(r["contract_name"], r["name"], brute.hour_key(r["timestamp"]))]
        a[1] += 1
        if r["available_bikes"] is not None and r["bike_stands"] is not None and r["bike_stands"] > 0:
            a[0].append(r["available_bikes"] / r["bike_stands"])
    want = as_counter((*k, sum(v[0]) / len(v[0]) if v[0] else None, v[1]) for k, v in acc.items())
    assert rows_of(feed.station_occupancy(spark, d)) == want


def test_empty_full_time(spark, odd):
    d, rows = odd
    want = as_counter((*k, *v) for k, v in brute.empty_full_time(rows).items())
    got = rows_of(feed.empty_full_time(spark, d))
    assert {k[:3] for k in got} == {k[:3] for k in want}
    gm = {k[:3]: k[3:] for k in got}
    for k in want:
        assert gm[k[:3]] == pytest.approx(k[3:], abs=1e-3)


def test_quantiles_within_error(spark, odd):
    d, rows = odd
    groups = defaultdict(list)
    for r in brute.named(rows):
        if r["available_bikes"] is not None:
            groups[(r["contract_name"], r["name"], r["timestamp"].date())].append(r["available_bikes"])
    got = {(r.contract_name, r.name, r.day): r for r in feed.availability_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n = len(vals)
        assert got[k].readings == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            assert v in vals
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n
            assert sum(x < v for x in vals) <= q * n + 0.01 * n


def test_approx_distinct_within_five_percent(spark, odd):
    d, rows = odd
    groups = defaultdict(set)
    for r in rows:
        if r["contract_name"] is not None:
            groups[(r["contract_name"], r["timestamp"].date())].add(r["name"])
    got = {(r.contract_name, r.day): r.approx_stations for r in feed.approx_distinct_stations(spark, d).collect()}
    assert set(got) == set(groups)
    for k, names in groups.items():
        exact = len({n for n in names if n is not None})
        assert abs(got[k] - exact) <= 0.05 * exact


def test_network_summary(spark, odd):
    d, _ = odd
    acc = defaultdict(lambda: [0, 0, 0, 0, 0, None])
    for p, m in brute.latest_snapshot(d).items():
        for el in brute.body_array(m["value"]):
            r = brute.parse_record(el)
            a = acc[r["contract_name"]]
            a[0] += 1
            a[1] += r["available_bikes"] or 0
            a[2] += r["available_bike_stands"] or 0
            a[3] += r["bike_stands"] or 0
            a[4] += r["status"] == "CLOSED"
            ts = brute._ts(m["timestamp"])
            a[5] = ts if a[5] is None else max(a[5], ts)
    assert rows_of(feed.network_summary(spark, d)) == as_counter((k, *v) for k, v in acc.items())


def test_lookup_answers(spark, odd):
    d, rows = odd
    by_station = defaultdict(list)
    for r in rows:
        by_station[(r["contract_name"], r["name"])].append(r)
    want = []
    for lk in brute.table(d, "map_lookups"):
        t = brute._ts(lk["requested_at"])
        cands = [r for r in by_station.get((lk["contract"], lk["station_name"]), []) if r["timestamp"] <= t]
        if lk["contract"] is None or lk["station_name"] is None or not cands:
            want.append((lk["lookup_id"], False, None, None, None, None, None))
            continue
        best = max(cands, key=lambda r: (r["timestamp"], r["partition"], r["offset"], -r["pos"]))
        want.append((lk["lookup_id"], True, best["timestamp"], best["available_bikes"],
                     best["available_bike_stands"], best["lat"], best["lng"]))
    assert rows_of(feed.lookup_answers(spark, d)) == as_counter(want)
    assert feed.lookup_answers(spark, d).where(F.col("matched")).count() > 0


def test_daily_network_kpis_adds_up(spark, odd):
    d, _ = odd
    k = feed.daily_network_kpis(spark, d)
    daily = feed.station_daily_activity(spark, d).where(F.col("Cont_name").isNotNull() & F.col("Station_name").isNotNull())
    assert k.agg(F.sum("bikes_taken")).first()[0] == daily.agg(F.sum("OUT_Bikes")).first()[0]
    assert k.where((F.col("empty_share") < 0) | (F.col("empty_share") > 1) | (F.col("full_share") > 1)).count() == 0
    keys = {(r.contract_name, r.day) for r in k.collect()}
    assert len(keys) == k.count()


def test_offline_spells(spark, odd):
    d, rows = odd
    acc = {}
    for r in brute.named(rows):
        if r["last_update"] is None:
            continue
        a = acc.setdefault((r["contract_name"], r["name"], r["last_update"]), [r["timestamp"], r["timestamp"], 0])
        a[0], a[1] = min(a[0], r["timestamp"]), max(a[1], r["timestamp"])
        a[2] += 1
    want = as_counter((*k, v[0], v[1], v[2], (v[1] - v[0]).total_seconds()) for k, v in acc.items()
                      if (v[1] - v[0]).total_seconds() > 1800)
    got = rows_of(feed.station_offline_spells(spark, d))
    assert got == want and want

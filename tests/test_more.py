import datetime as dt
import json
from collections import defaultdict

import pytest

from dockflow.plans import feed
from dockflow.plans import warehouse as W
from tests import brute
from tests.helpers import as_counter, rows_of

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def messages(d):
    return [dict(m, timestamp=brute._ts(m["timestamp"])) for m in brute.table(d, "station_feed")]


def test_repeated_messages_plain(spark, folder):
    groups = defaultdict(list)
    for m in messages(folder):
        groups[(m["partition"], m["timestamp"], m["value"])].append(m["offset"])
    want = as_counter((k[0], k[1], min(v), len(v)) for k, v in groups.items() if len(v) > 1)
    assert rows_of(feed.repeated_messages(spark, folder)) == want


def test_late_messages_plain(spark, folder):
    by_part = defaultdict(list)
    for m in messages(folder):
        by_part[m["partition"]].append(m)
    want = []
    for ms in by_part.values():
        ms.sort(key=lambda m: m["offset"])
        seen = None
        for m in ms:
            if seen is not None and seen > m["timestamp"]:
                want.append((m["partition"], m["offset"], m["timestamp"], (seen - m["timestamp"]).total_seconds()))
            seen = m["timestamp"] if seen is None else max(seen, m["timestamp"])
    assert rows_of(feed.late_messages(spark, folder)) == as_counter(want)


def test_poll_gaps_plain(spark, folder):
    by_part = defaultdict(set)
    for m in messages(folder):
        by_part[m["partition"]].add(m["timestamp"])
    want = []
    for p, ts in by_part.items():
        ts = sorted(ts)
        for a, b in zip(ts, ts[1:]):
            if (b - a).total_seconds() > 900:
                want.append((p, a, b, (b - a).total_seconds()))
    assert rows_of(feed.poll_gaps(spark, folder, 900)) == as_counter(want)


def test_station_history_plain(spark, folder):
    pages = []
    for d in brute.table(folder, "station_docs"):
        try:
            arr = json.loads(d["body"])
        except ValueError:
            continue
        if isinstance(arr, list):
            pages.append((brute._ts(d["fetched_at"]), d["doc_id"], arr))
    pages.sort(key=lambda p: (p[0], p[1]))
    open_v, out = {}, []
    for fetched, _, arr in pages:
        best = {}
        for pos, el in enumerate(arr):
            r = brute.parse_record(el)
            if r["contract_name"] is None or r["name"] is None:
                continue
            k = (r["contract_name"], r["name"])
            key = (r["number"] is None, r["number"] or 0, pos)
            if k not in best or key < best[k][0]:
                best[k] = (key, r)
        for k, (_, r) in best.items():
            vals = (r["address"], r["banking"], r["bonus"], r["lat"], r["lng"], r["bike_stands"])
            if k in open_v and open_v[k][0] == vals:
                continue
            if k in open_v:
                out[open_v[k][1]][-1] = fetched
            out.append([*k, *vals, fetched, None])
            open_v[k] = (vals, len(out) - 1)
    assert rows_of(W.station_history_scd2(spark, folder)) == as_counter(tuple(v) for v in out)


def test_country_daily_plain(spark, folder):
    contracts = brute.contract_dimension(folder)
    acc = defaultdict(lambda: [0, 0, set()])
    for (c, s, h), (o, i, _, _) in brute.hourly_activity(brute.readings(folder)).items():
        code = contracts.get(c, (None, None, None))[2] if c is not None else None
        country = code.strip().upper() if code is not None else None
        day = dt.datetime.fromtimestamp(h, UTC).date()
        a = acc[(country, day)]
        a[0] += o
        a[1] += i
        if c is not None:
            a[2].add(c)
    want = as_counter((k[0], k[1], v[0], v[1], len(v[2])) for k, v in acc.items())
    assert rows_of(W.country_daily_activity(spark, folder)) == want


def test_backfill_equals_daily_loads(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    days = sorted({m["timestamp"].date() for m in messages(d)})
    back = rows_of(W.fact_backfill(spark, d, days[0], days[-1], str(tmp_path / "a")))
    again = rows_of(W.fact_backfill(spark, d, days[0], days[-1], str(tmp_path / "a")))
    daily = sum((rows_of(W.daily_fact_load(spark, d, day, str(tmp_path / f"d{i}"))) for i, day in enumerate(days)),
                start=as_counter([]))
    assert back == again == daily


def test_date_dimension_load_appends_missing_hours_once(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    day = dt.date(2026, 3, 2)
    hours = {brute.hour_key(r["timestamp"]) for r in brute.readings(d) if r["timestamp"].date() == day}
    stored = {r["date_id"] for r in brute.table(d, "wh_dates")}
    want = sorted(h for h in hours if h not in stored)
    root = str(tmp_path / "wh")
    got = sorted(r.Date_ID for r in W.date_dimension_load(spark, d, day, root).collect())
    assert got == want
    assert W.date_dimension_load(spark, d, day, root).count() == 0

"""Plain-Python versions of the jobs, row by row, used as the expected answers in tests.

They read the Parquet files with pyarrow and recompute every result the slow, obvious
way: parse each message with the json module, sort each series and walk it.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
INT_FIELDS = ["number", "bike_stands", "available_bike_stands", "available_bikes"]
BOOL_FIELDS = ["banking", "bonus"]
STR_FIELDS = ["contract_name", "name", "address", "status"]


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _ts(v):
    if v is None:
        return None
    return v if v.tzinfo else v.replace(tzinfo=UTC)


def _int(v, bits=32):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    lim = 2 ** (bits - 1)
    return v if -lim <= v < lim else None


def _dbl(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _str(v):
    if isinstance(v, str):
        return v
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_record(el):
    rec = {f: None for f in INT_FIELDS + BOOL_FIELDS + STR_FIELDS + ["lat", "lng", "last_update"]}
    if not isinstance(el, dict):
        return rec
    for f in INT_FIELDS:
        rec[f] = _int(el.get(f))
    for f in BOOL_FIELDS:
        v = el.get(f)
        rec[f] = v if isinstance(v, bool) else None
    for f in STR_FIELDS:
        rec[f] = _str(el.get(f))
    pos = el.get("position")
    if isinstance(pos, dict):
        rec["lat"], rec["lng"] = _dbl(pos.get("lat")), _dbl(pos.get("lng"))
    lu = _int(el.get("last_update"), 64)
    rec["last_update"] = None if lu is None else dt.datetime.fromtimestamp(lu / 1000, UTC).replace(
        microsecond=(lu % 1000) * 1000)
    return rec


def body_array(value):
    if value is None:
        return None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def readings(data_dir):
    return readings_of(table(data_dir, "station_feed"))


def readings_of(messages):
    out = []
    for m in messages:
        arr = body_array(m["value"])
        if not arr:
            continue
        for pos, el in enumerate(arr):
            r = parse_record(el)
            r.update(partition=m["partition"], offset=m["offset"], pos=pos, timestamp=_ts(m["timestamp"]))
            out.append(r)
    return out


def epoch(ts):
    return int(ts.timestamp() // 1)


def hour_key(ts):
    s = math.floor(ts.timestamp())
    return s - s % 3600


def log_order(r):
    return (r["timestamp"], r["partition"], r["offset"], r["pos"])


def _mode(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    c = Counter(vals)
    top = max(c.values())
    return min(v for v, n in c.items() if n == top)


def hourly_activity(rows, carry_over=False):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["contract_name"], r["name"], hour_key(r["timestamp"]))].append(r)
    prev_of = {}
    if carry_over:
        series = defaultdict(list)
        for r in rows:
            series[(r["contract_name"], r["name"])].append(r)
        for s in series.values():
            s.sort(key=log_order)
            for a, b in zip(s, s[1:]):
                prev_of[id(b)] = a["available_bikes"]
    out = {}
    for k, g in groups.items():
        g.sort(key=log_order)
        o = i = 0
        for idx, r in enumerate(g):
            if carry_over:
                p = prev_of.get(id(r))
            else:
                p = g[idx - 1]["available_bikes"] if idx else None
            if p is None or r["available_bikes"] is None:
                continue
            d = r["available_bikes"] - p
            if d < 0:
                o -= d
            else:
                i += d
        caps = [r["bike_stands"] for r in g if r["bike_stands"] is not None]
        out[k] = (o, i, _mode([r["status"] for r in g]), max(caps) if caps else None)
    return out


def latest_snapshot(data_dir):
    best = {}
    for m in table(data_dir, "station_feed"):
        arr = body_array(m["value"])
        if not arr:
            continue
        key = (_ts(m["timestamp"]), m["offset"])
        if m["partition"] not in best or key > best[m["partition"]][0]:
            best[m["partition"]] = (key, m)
    return {p: v[1] for p, v in best.items()}


def named(rows):
    return [r for r in rows if r["contract_name"] is not None and r["name"] is not None]


def series_changes(rows, value):
    series = defaultdict(list)
    for r in named(rows):
        if r[value] is not None:
            series[(r["contract_name"], r["name"])].append(r)
    out = []
    for s in series.values():
        s.sort(key=log_order)
        for a, b in zip(s, s[1:]):
            out.append((a, b))
    return out


def empty_full_time(rows):
    series = defaultdict(list)
    for r in named(rows):
        series[(r["contract_name"], r["name"])].append(r)
    out = defaultdict(lambda: [0.0, 0.0, 0.0])
    for k, s in series.items():
        s.sort(key=log_order)
        for idx, r in enumerate(s):
            start = r["timestamp"]
            end = s[idx + 1]["timestamp"] if idx + 1 < len(s) else start
            day = start.date()
            out[(k[0], k[1], day)]
            while True:
                d0 = dt.datetime.combine(day, dt.time(), UTC)
                d1 = d0 + dt.timedelta(days=1)
                lo, hi = max(start, d0), min(end, d1)
                secs = max((hi - lo).total_seconds(), 0.0)
                acc = out[(k[0], k[1], day)]
                acc[0] += secs
                if r["available_bikes"] == 0:
                    acc[1] += secs
                if r["available_bike_stands"] == 0:
                    acc[2] += secs
                if end <= d1:
                    break
                day = day + dt.timedelta(days=1)
    return out


def contract_dimension(data_dir):
    best = {}
    for d in table(data_dir, "contract_docs"):
        try:
            arr = json.loads(d["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            if not isinstance(el, dict) or not isinstance(el.get("name"), str):
                continue
            key = (_ts(d["fetched_at"]), d["doc_id"], -pos)
            if el["name"] not in best or key > best[el["name"]][0]:
                best[el["name"]] = (key, (el["name"], _str(el.get("commercial_name")), _str(el.get("country_code"))))
    return {k: v[1] for k, v in best.items()}


def station_dimension(data_dir):
    best = {}
    for d in table(data_dir, "station_docs"):
        try:
            arr = json.loads(d["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            r = parse_record(el)
            if r["contract_name"] is None or r["name"] is None:
                continue
            num = r["number"]
            key = (-_ts(d["fetched_at"]).timestamp(), -d["doc_id"], num is None, num or 0, pos)
            k = (r["contract_name"], r["name"])
            if k not in best or key < best[k][0]:
                best[k] = (key, (r["contract_name"], r["name"], r["address"], r["banking"], r["bonus"],
                                 r["lat"], r["lng"]))
    return {k: v[1] for k, v in best.items()}


def haversine(lat1, lng1, lat2, lng2, radius=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * radius * math.asin(min(1.0, math.sqrt(a)))

"""Station history, unmet demand, moves between stations, nearest stations and warehouse repair against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from dockflow.operators import nearest
from dockflow.operators import repair as R
from dockflow.plans import feed
from dockflow.plans import warehouse as W
from tests import brute
from tests.helpers import as_counter, rows_of

STATE = ["name", "bike_stands", "available_bike_stands", "available_bikes", "status"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, brute.readings(d)


def series(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=brute.log_order):
        if r["contract_name"] is not None and r["number"] is not None:
            out[r["contract_name"], r["number"]].append(r)
    return out


def test_availability_history(spark, log):
    d, rows = log
    want = []
    for key, s in series(rows).items():
        runs = []
        for r in s:
            state = [r[c] for c in STATE]
            if not runs or runs[-1][0] != state:
                runs.append((state, []))
            runs[-1][1].append(r)
        for (state, run), after in zip(runs, runs[1:] + [None]):
            first = run[0]
            want.append((*key, first["partition"], first["offset"], first["pos"], *state, first["timestamp"],
                         after and after[1][0]["timestamp"], run[-1]["timestamp"], len(run)))
    got = feed.availability_history(spark, d)
    assert rows_of(got) == as_counter(want)
    assert got.selectExpr("sum(readings)").first()[0] == sum(map(len, series(rows).values()))


def test_unmet_demand(spark, log):
    d, rows = log
    want = {}
    for key, s in series(rows).items():
        pieces = []
        for a, b in zip(s, s[1:]):
            start, end = a["timestamp"].timestamp(), b["timestamp"].timestamp()
            known = a["available_bikes"] is not None and b["available_bikes"] is not None
            change, at = b["available_bikes"] - a["available_bikes"] if known else 0, start
            while at < end:
                to = min(end, (at // 3600 + 1) * 3600)
                pieces.append((a, int(at // 3600), to - at, change * (to - at) / (end - start)))
                at = to
        for column, sign in (("available_bikes", -1), ("available_bike_stands", 1)):
            time, moved = Counter(), Counter()
            for a, hour, secs, change in pieces:
                if a[column] is not None and a[column] > 0:
                    for k in (hour % 24, "all"):
                        time[k] += secs
                        moved[k] += max(0, sign * change)
            for a, hour, secs, _ in pieces:
                row = want.setdefault((*key, dt.date(1970, 1, 1) + dt.timedelta(hour // 24)), {-1: 0.0, 1: 0.0})
                if a[column] == 0:
                    k = hour % 24 if time[hour % 24] else "all"
                    row[sign] = row[sign] + secs * moved[k] / time[k] if time[k] and row[sign] is not None else None
    got = {tuple(r[:3]): (r.missed_taken, r.missed_returned) for r in feed.unmet_demand(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (taken, returned) in got.items():
        assert taken == pytest.approx(want[k][-1], abs=1e-6) and returned == pytest.approx(want[k][1], abs=1e-6)


def test_fleet_in_use(spark, log):
    d, rows = log
    networks, want = defaultdict(list), {}
    for (contract, _), s in series([r for r in rows if r["available_bikes"] is not None]).items():
        networks[contract] += [(a["timestamp"].timestamp(), b["timestamp"].timestamp(), a["available_bikes"]) for a, b in zip(s, s[1:])]
    for contract, held in networks.items():
        edges = {t for a, b, _ in held for t in (a, b)}
        edges |= set(range(int(min(edges, default=0) // 3600 + 1) * 3600, int(max(edges, default=0)) + 1, 3600))
        edges, hours = sorted(edges), defaultdict(list)
        for start, end in zip(edges, edges[1:]):
            docked = [n for a, b, n in held if a <= start and end <= b]
            if docked:
                hours[int(start // 3600 * 3600)].append((sum(docked), end - start))
        for hour, parts in hours.items():
            fleet = max(n for h, ps in hours.items() if hour - 23 * 3600 <= h <= hour for n, _ in ps)
            mean = sum(n * t for n, t in parts) / sum(t for _, t in parts)
            want[contract, hour] = (max(n for n, _ in parts), mean, fleet, fleet - mean)
    got = {(r[0], r[1]): tuple(r[2:]) for r in feed.fleet_in_use(spark, d).collect()}
    assert want and got.keys() == want.keys()
    for k, values in got.items():
        assert values == pytest.approx(want[k], abs=1e-3)


@pytest.mark.parametrize("radius", [250.0, 1500.0])
def test_nearby_shortages(spark, log, radius):
    d, rows = log
    held, place, want = defaultdict(dict), {}, {}
    for (contract, number), s in series(rows).items():
        held[contract][number] = [(a["timestamp"].timestamp(), b["timestamp"].timestamp(), a) for a, b in zip(s, s[1:]) if a["timestamp"] < b["timestamp"]]
        place[contract, number] = next(((r["lat"], r["lng"]) for r in reversed(s) if None not in (r["lat"], r["lng"])), None)
    for contract, stations in held.items():
        edges = {t for spans in stations.values() for a, b, _ in spans for t in (a, b)}
        edges = sorted(edges | {t // 86400 * 86400 for t in edges})
        state = {n: {} for n in stations}
        for n, spans in stations.items():
            for a, b, r in spans:
                state[n].update((t, r) for t in edges if a <= t < b)
        for n in stations:
            here = place[contract, n]
            near = [m for m in stations if m != n and here and place[contract, m] and brute.haversine(*here, *place[contract, m]) <= radius]
            for start, end in zip(edges, edges[1:]):
                if start in state[n]:
                    r, row = state[n][start], want.setdefault((contract, n, dt.date(1970, 1, 1) + dt.timedelta(start // 86400)), [0.0] * 3)
                    row[0] += end - start
                    for k, c in enumerate(("available_bikes", "available_bike_stands"), 1):
                        others = [state[m][start] for m in near if start in state[m]]
                        if (r["status"] == "CLOSED" or r[c] == 0) and not any((o[c] or 0) > 0 and o["status"] != "CLOSED" for o in others):
                            row[k] += end - start
    got = {tuple(r[:3]): list(r[3:]) for r in feed.nearby_shortages(spark, d, radius).collect()}
    assert got.keys() == want.keys() and any(w[1] for w in want.values())
    for k, values in got.items():
        assert values == pytest.approx(want[k], abs=1e-3)


def test_rebalancing_moves(spark, log):
    d, rows = log
    activity, last = brute.hourly_activity(rows, carry_over=True), {}
    for r in sorted(rows, key=brute.log_order):
        if r["available_bikes"] is not None:
            last[r["contract_name"], r["name"], brute.hour_key(r["timestamp"])] = r["available_bikes"]
    sides, hours = defaultdict(lambda: ([], [])), {k[2] for k in activity}
    for key, (_, _, status, capacity) in activity.items():
        contract, name, hour = key
        if contract is None or name is None or not capacity or capacity < 0 or status == "CLOSED" or key not in last:
            continue
        past = [activity[contract, name, h][1] - activity[contract, name, h][0] for h in hours
                if h < hour and (h - hour) % 86400 == 3600 and (contract, name, h) in activity]
        expected = last[key] + (sum(past) / len(past) if past else 0)
        if expected <= 0 or expected >= capacity:
            sides[contract, hour + 3600][expected <= 0].append((-math.ceil(capacity / 2), name))
    want = []
    for (contract, hour), (givers, takers) in sides.items():
        queues = [[[name, -less] for less, name in sorted(side)] for side in (givers, takers)]
        while queues[0] or queues[1]:
            bikes = min(q[0][1] for q in queues if q)
            want.append((contract, hour, *[q[0][0] if q else None for q in queues], bikes))
            for q in queues:
                if q:
                    q[0][1] -= bikes
                    if not q[0][1]:
                        q.pop(0)
    assert rows_of(feed.station_rebalancing_need(spark, d)) == as_counter(want) and want


@pytest.mark.parametrize("rings", [(500.0, 2_000.0, 10_000.0), (50.0, 100.0), ()])
def test_nearest_available(spark, log, monkeypatch, rings):
    monkeypatch.setattr(nearest, "RINGS", rings)
    d, rows = log
    by_message, valid = defaultdict(list), defaultdict(set)
    for r in rows:
        by_message[r["partition"], r["offset"]].append(r)
        valid[r["partition"]].add((r["timestamp"], r["offset"]))
    want = []
    for q in brute.table(d, "map_lookups"):
        at = brute._ts(q["requested_at"])
        newest = [(p, max(m for m in ms if m[0] <= at)) for p, ms in valid.items() if any(m[0] <= at for m in ms)]
        shown = [r for p, m in newest for r in by_message[p, m[1]] if r["contract_name"] is not None and r["contract_name"] == q["contract"]]
        itself = min((r for r in shown if r["name"] is not None and r["name"] == q["station_name"]), key=lambda r: (r["partition"], r["pos"]), default=None)
        if itself is None:
            continue
        row = [q["lookup_id"]]
        for column in ("available_bikes", "available_bike_stands"):
            def free(r):
                return (r[column] or 0) > 0 and r["status"] != "CLOSED"
            best = (0.0, itself["name"]) if free(itself) else min(
                ((brute.haversine(itself["lat"], itself["lng"], r["lat"], r["lng"]), r["name"]) for r in shown
                 if free(r) and None not in (r["name"], r["lat"], r["lng"], itself["lat"], itself["lng"])), default=(None, None))
            row += [best[1], best[0]]
        want.append(row)
    assert want and rows_of(feed.nearest_available(spark, d)) == as_counter(want)


def test_warehouse_repair(spark, log, scratch):
    d, _ = log
    t = {n: brute.table(d, f"wh_{n}") for n in ("facts", "stations", "contracts", "dates")}
    least, merged = {}, {}
    for s in sorted((s for s in t["stations"] if s["station_id"] is not None), key=lambda s: s["station_id"]):
        name = (s["cont_name"], s["station_name"], s["station_address"])
        merged[s["station_id"]] = least.setdefault(name, s["station_id"]) if None not in name[:2] else s["station_id"]
    contracts, hours = {c["cont_name"] for c in t["contracts"]}, {}
    for r in t["dates"]:
        later = dt.datetime.fromtimestamp(r["date_id"] + 43200, dt.timezone.utc)
        if (later.year, later.month, later.day, later.hour) == (r["year_"], r["month_"], r["day_"], r["hour_"]) and r["date_id"] % 86400 < 43200:
            hours[r["date_id"]] = r["date_id"] + 43200
    rows, bad = set(), 0
    for f in t["facts"]:
        if (None in (f["date_id"], f["station_id"], f["cont_name"]) or f["date_id"] <= 0 or f["station_id"] not in merged
                or f["cont_name"] not in contracts or any(len((f[c] or "").rstrip(" ")) > 25 for c in ("station_status", "cont_name"))):
            bad += 1
            continue
        rows.add((f["out_bikes"], f["in_bikes"], f["station_status"], f["capacity"], hours.get(f["date_id"], f["date_id"]),
                  merged[f["station_id"]], f["cont_name"]))
    claims = Counter(r[4:] for r in rows)
    total, several = Counter(k[0] for k in claims), Counter(k[0] for k, n in claims.items() if n > 1)
    want = [r for r in rows if claims[r[4:]] == 1 and 2 * several[r[4]] <= total[r[4]]]
    got = W.warehouse_repair(spark, d, scratch)
    assert rows_of(got) == as_counter(want)
    stored = {n: spark.read.parquet(f"{scratch}/{n}") for n in ("facts", "stations", "dates", "quarantine")}
    assert stored["quarantine"].where("rule not like 'key%' and rule not like 'hour%'").count() == bad
    # The repaired tables keep every rule, and a second repair finds nothing to do.
    again = R.repair(stored["facts"], stored["stations"], spark.read.parquet(f"{d}/wh_contracts.parquet"), stored["dates"])
    assert again.quarantine.isEmpty()
    for name in ("facts", "stations", "dates"):
        assert rows_of(getattr(again, name)) == rows_of(stored[name])
    assert stored["facts"].join(stored["dates"], "date_id", "left_anti").isEmpty()
    assert stored["facts"].join(stored["stations"], "station_id", "left_anti").isEmpty()


def test_activity_report(spark, log, scratch):
    d, _ = log
    got = W.warehouse_activity_report(spark, d, scratch)
    country = {c["cont_name"]: c["country_code"] and c["country_code"].strip().upper() for c in brute.table(d, "wh_contracts")}
    groups = defaultdict(list)
    for f in spark.read.parquet(f"{scratch}/facts").collect():
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=f.date_id)).date()
        place = (country.get(f.cont_name), f.cont_name, f.station_id)
        for n, name in enumerate(["all", "country", "contract", "station"]):
            for time, period in (("all", None), ("month", day.replace(day=1)), ("day", day)):
                groups[(name, time, *place[:n], *[None] * (3 - n), period)].append(f)
    want = [(*k, sum(f.out_bikes or 0 for f in fs), sum(f.in_bikes or 0 for f in fs), len({f.station_id for f in fs}), len(fs))
            for k, fs in groups.items()]
    assert want and rows_of(got) == as_counter(want)

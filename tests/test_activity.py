import pytest
from pyspark.sql import functions as F

from dockflow.operators import activity as A
from dockflow.plans import feed
from tests import brute
from tests.helpers import as_counter, rows_of

COLS = ["Cont_name", "Station_name", "Date_ID", "OUT_Bikes", "IN_Bikes", "Station_status", "Capacity"]


def expected(rows, carry_over=False):
    return as_counter((k[0], k[1], k[2], *v) for k, v in brute.hourly_activity(rows, carry_over).items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_activity_matches_plain(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(feed.hourly_activity(spark, d), COLS) == expected(brute.readings(d))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_carry_over_matches_plain(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(feed.hourly_activity_carry_over(spark, d), COLS) == expected(brute.readings(d), True)


def test_grouped_function_equals_native(spark, data_root):
    d = f"{data_root}/odd"
    assert rows_of(feed.hourly_activity_grouped(spark, d), COLS) == rows_of(feed.hourly_activity(spark, d), COLS)


def test_availability_delta_nulls_break_chain(spark, data_root):
    d = f"{data_root}/odd"
    got = rows_of(feed.availability_delta(spark, d), ["partition", "offset", "pos", "delta"])
    rows = brute.readings(d)
    groups = {}
    for r in rows:
        groups.setdefault((r["contract_name"], r["name"], brute.hour_key(r["timestamp"])), []).append(r)
    want = []
    for g in groups.values():
        g.sort(key=brute.log_order)
        for i, r in enumerate(g):
            p = g[i - 1]["available_bikes"] if i else None
            d_ = None if p is None or r["available_bikes"] is None else r["available_bikes"] - p
            want.append((r["partition"], r["offset"], r["pos"], d_))
    assert got == as_counter(want)


def test_flows_are_net_change_without_nulls(spark, data_root):
    """Without nulls, IN - OUT equals the last minus the first reading of the hour."""
    r = feed.feed_readings(spark, f"{data_root}/sf0.001", A.ACTIVITY_FIELDS).where(
        F.col("available_bikes").isNotNull() & F.col("name").isNotNull() & F.col("contract_name").isNotNull())
    act = A.hourly_activity(r)
    ends = (A.with_hour(r).groupBy("contract_name", "name", "hour").agg(
        (F.max_by("available_bikes", F.struct("timestamp", "partition", "offset", "pos"))
         - F.min_by("available_bikes", F.struct("timestamp", "partition", "offset", "pos"))).alias("net")))
    j = act.join(ends, (act.Cont_name == ends.contract_name) & (act.Station_name == ends.name)
                 & (act.Date_ID == ends.hour))
    assert j.where(F.col("IN_Bikes") - F.col("OUT_Bikes") != F.col("net")).count() == 0
    assert act.where((F.col("IN_Bikes") < 0) | (F.col("OUT_Bikes") < 0)).count() == 0


def test_repartitioned_input_changes_nothing(spark, data_root):
    d = f"{data_root}/sf0.001"
    r = feed.feed_readings(spark, d, A.ACTIVITY_FIELDS)
    assert rows_of(A.hourly_activity(r.repartition(7)), COLS) == rows_of(A.hourly_activity(r), COLS)


def test_hourly_plan_has_one_shuffle_and_no_python(spark, small_dir):
    plan = feed.hourly_activity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    body = plan.split("Exchange RoundRobinPartitioning")[0]
    assert body.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_calendar_rows(spark, data_root):
    d = f"{data_root}/odd"
    got = rows_of(feed.calendar_rows(spark, d))
    hours = {brute.hour_key(r["timestamp"]) for r in brute.readings(d)}
    import datetime as dt
    want = []
    for h in hours:
        t = dt.datetime.fromtimestamp(h, dt.timezone.utc)
        want.append((h, t.year, t.month, t.day, (t.isoweekday() % 7) + 1, t.hour))
    assert got == as_counter(want)


def test_station_daily_and_top_busy(spark, data_root):
    d = f"{data_root}/sf0.001"
    daily = feed.station_daily_activity(spark, d)
    top = feed.top_busy_stations(spark, d, 3).collect()
    best = {}
    for r in daily.where(F.col("Cont_name").isNotNull() & F.col("Station_name").isNotNull()).collect():
        best.setdefault((r.Cont_name, r.day), []).append((-r.OUT_Bikes, r.Station_name))
    want = set()
    for k, v in best.items():
        for i, (o, s) in enumerate(sorted(v)[:3]):
            want.add((k[0], k[1], i + 1, s, -o))
    assert {(r.Cont_name, r.day, r.rank, r.Station_name, r.OUT_Bikes) for r in top} == want
    total = feed.hourly_activity(spark, d).agg(F.sum("OUT_Bikes")).first()[0]
    assert daily.agg(F.sum("OUT_Bikes")).first()[0] == total


def test_contract_hourly_counts(spark, data_root):
    d = f"{data_root}/odd"
    act = feed.hourly_activity(spark, d).collect()
    got = rows_of(feed.contract_hourly_activity(spark, d))
    acc = {}
    for r in act:
        a = acc.setdefault((r.Cont_name, r.Date_ID), [0, 0, set(), 0])
        a[0] += r.OUT_Bikes
        a[1] += r.IN_Bikes
        if r.Station_name is not None:
            a[2].add(r.Station_name)
        a[3] += r.Station_status == "CLOSED"
    assert got == as_counter((k[0], k[1], v[0], v[1], len(v[2]), v[3]) for k, v in acc.items())


def test_top_k_limits_groups_before_the_shuffle(spark, small_dir):
    plan = feed.top_busy_stations(spark, small_dir, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_run_day_bounds_reach_the_scan(spark, small_dir):
    from dockflow.plans import warehouse as W
    plan = W.day_activity(spark, small_dir, "2026-03-02")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("GreaterThanOrEqual(timestamp" in s and "LessThan(timestamp" in s for s in scan)


def test_answers_do_not_depend_on_session_zone(spark, small_dir):
    from dockflow.plans import warehouse as W
    jobs = [feed.hourly_activity, feed.calendar_rows, feed.stale_stations, feed.empty_full_time,
            feed.station_daily_activity, W.date_key_audit, W.hour_of_week_profile]
    utc = [rows_of(j(spark, small_dir)) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [rows_of(j(spark, small_dir)) for j in jobs]
        day = rows_of(W.day_activity(spark, small_dir, "2026-03-02"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
    assert day == rows_of(W.day_activity(spark, small_dir, "2026-03-02"))


@pytest.mark.parametrize("seconds", [60, 1200])
@pytest.mark.parametrize("carry", [False, True])
def test_activity_does_not_depend_on_slices(spark, data_root, monkeypatch, seconds, carry):
    monkeypatch.setattr(A, "SLICE_SECONDS", seconds)
    r = feed.feed_readings(spark, f"{data_root}/odd", A.ACTIVITY_FIELDS)
    got = A.hourly_activity_carry_over(r) if carry else A.hourly_activity(r)
    assert rows_of(got, COLS) == expected(brute.readings(f"{data_root}/odd"), carry)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hot_station_hours_split_by_message_give_same_answer(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    env = feed.feed(spark, d)
    hot = A.hot_station_hours(env, fraction=1.0, threshold=3)
    assert hot is not None
    r = feed.feed_readings(spark, d, A.ACTIVITY_FIELDS)
    plain = rows_of(A.availability_delta(r), ["partition", "offset", "pos", "delta"])
    assert rows_of(A.availability_delta(r, hot), ["partition", "offset", "pos", "delta"]) == plain

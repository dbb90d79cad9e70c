"""Answers from daily summaries against exact counts and ranks."""

from collections import defaultdict
import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.operators import summaries
from dockflow.plans import feed
from tests import brute


def check(row, readings):
    names = {r["name"] for r in readings} - {None}
    bikes = [r["available_bikes"] for r in readings if r["available_bikes"] is not None]
    assert row.readings == len(readings)
    assert abs(row.approx_stations - len(names)) <= 0.05 * len(names)
    for q, v in ((0.5, row.p50), (0.9, row.p90)):
        if not bikes:
            assert v is None
            continue
        n = len(bikes)
        assert v in bikes and sum(x <= v for x in bikes) >= (q - 0.01) * n and sum(x < v for x in bikes) <= (q + 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_range_of_days(spark, data_root, folder):
    days = defaultdict(lambda: defaultdict(list))
    for r in brute.readings(f"{data_root}/{folder}"):
        if r["contract_name"] is not None:
            days[r["contract_name"]][r["timestamp"].date()].append(r)
    got = {(r.contract_name, r.first_day, r.last_day): r
           for r in feed.date_range_availability(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == {(c, a, b) for c, known in days.items() for a in known for b in known if a <= b}
    for (contract, first, last), row in got.items():
        check(row, [r for day, rows in days[contract].items() if first <= day <= last for r in rows])


def test_late_readings_are_added_to_stored_days(spark, scratch):
    rows = [("lyon", f"s{k % 3000}" if k % 3000 else "", None if k % 7 == 0 else k % 40, dt.datetime(2024, 5, 1 + k % 4, 12))
            for k in range(9000)] + [("nantes", None, None, dt.datetime(2024, 5, 2, 1)), (None, "x", 1, dt.datetime(2024, 5, 2, 1))]
    names = ["contract_name", "name", "available_bikes", "timestamp"]
    readings = spark.createDataFrame(rows, "contract_name string, name string, available_bikes int, timestamp timestamp")
    late = F.coalesce(F.col("available_bikes"), F.lit(0)) > 30
    for part in (readings.where(~late), readings.where(late)):
        summaries.daily_summaries(part).write.mode("append").parquet(f"{scratch}/days")
    stored = spark.read.parquet(f"{scratch}/days")
    got = {r.contract_name: r for r in summaries.between(stored, "2024-05-02", "2024-05-03").collect()}
    assert set(got) == {"lyon", "nantes"}
    for contract, row in got.items():
        check(row, [dict(zip(names, r)) for r in rows if r[0] == contract and r[3].day in (2, 3)])
    whole = {(r.contract_name, r.first_day.day, r.last_day.day): r for r in summaries.all_ranges(stored).collect()}
    assert len(whole) == 11 and whole["lyon", 2, 3].readings == got["lyon"].readings
    assert summaries.all_ranges(stored.limit(0)).count() == 0

import os

import pyarrow.parquet as pq

import pytest

from dockflow.plans import feed
from dockflow.sources.log import (BATCH_SETTING, ENVELOPE_COLUMNS, ingest_landed, landed_file_name, publish_log, read_log,
                                  scan_log_range, stream_log)
from tests.helpers import rows_of


@pytest.mark.parametrize("read", [
    lambda spark, d: feed.feed(spark, d),
    lambda spark, d: read_log(spark, f"{d}/station_feed.parquet"),
    lambda spark, d: stream_log(spark, f"{d}/station_feed.parquet"),
])
def test_few_long_messages_are_decoded_at_a_time(spark, small_dir, read):
    spark.conf.unset(BATCH_SETTING)
    read(spark, small_dir)
    assert int(spark.conf.get(BATCH_SETTING)) * 250_000 < 10_000_000


def test_smaller_batches_of_the_session_are_kept(spark, small_dir):
    spark.conf.set(BATCH_SETTING, 5)
    feed.feed(spark, small_dir)
    assert spark.conf.get(BATCH_SETTING) == "5"
    spark.conf.unset(BATCH_SETTING)


def test_publish_log_twice_keeps_each_position_once(spark, small_dir, tmp_path):
    msgs = spark.read.parquet(f"{small_dir}/station_feed.parquet")
    path = str(tmp_path / "log")
    publish_log(spark, msgs, path)
    again = publish_log(spark, msgs, path)
    assert rows_of(again, ENVELOPE_COLUMNS) == rows_of(msgs, ENVELOPE_COLUMNS)
    days = {r.day for r in again.select("day").distinct().collect()}
    assert len(days) >= 1
    one = scan_log_range(spark, path, "2026-03-02 00:00:00+00:00", "2026-03-02 06:00:00+00:00")
    assert "day" in one._jdf.queryExecution().executedPlan().toString().lower()


def test_landed_files_round_trip(spark, small_dir, tmp_path):
    land = tmp_path / "landed"
    land.mkdir()
    rows = pq.read_table(f"{small_dir}/station_feed.parquet").to_pylist()
    for r in rows:
        micros = int(r["timestamp"].timestamp() * 1_000_000)
        (land / landed_file_name(r["partition"], r["offset"], micros)).write_bytes(r["value"] or b"")
    (land / "notes.json").write_bytes(b"[]")
    (land / "0-1-x.json").write_bytes(b"[]")
    log = str(tmp_path / "log")
    first = ingest_landed(spark, str(land), log)
    second = ingest_landed(spark, str(land), log)
    want = rows_of(spark.read.parquet(f"{small_dir}/station_feed.parquet"), ENVELOPE_COLUMNS)
    assert rows_of(first, ENVELOPE_COLUMNS) == want
    assert rows_of(second, ENVELOPE_COLUMNS) == want
    assert len(os.listdir(land)) == len(rows) + 2


def test_empty_landed_file_is_a_message(spark, tmp_path):
    land = tmp_path / "landed"
    land.mkdir()
    (land / landed_file_name(3, 7, 1772445600000000)).write_bytes(b"")
    (land / landed_file_name(3, 8, 1772445630000000)).write_bytes(b"[]")
    got = sorted((r.partition, r.offset, bytes(r.value)) for r in ingest_landed(spark, str(land), str(tmp_path / "log")).collect())
    assert got == [(3, 7, b""), (3, 8, b"[]")]

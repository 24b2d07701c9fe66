"""Extreme times, other time zones and several writers on one table."""

import datetime as dt
import os
import time

import pytest

from vidpulse.operators import reports, sessions
from vidpulse.plans import storage
from vidpulse.streaming import jobs as SJ

EVENTS = "tsclient long, tsserver long, sessid string, event string, value string"
DAY = 86_400_000
MAY = 1_777_852_800_000  # 2026-05-04


def test_late_dates_stay_in_sessions_and_days(spark):
    far = 9_100_000_000_000
    log = spark.createDataFrame([(far, far, "s", "video_name", "t"), (far + 5, far, "s", "playing", "1,1")], EVENTS)
    assert sessions.session_summary(log).select("start_ms").first()[0] == far + 5
    days = storage.with_day(spark.createDataFrame([(-(2**63),), (-(10**15),), (10**17,), (0,)], "tsserver long"))
    assert [r.day for r in days.collect()] == [10101, 10101, 99991231, 19700101]


def test_timeline_keeps_the_smallest_time(spark):
    log = spark.createDataFrame([(-(2**63), 0, "s", "a", ""), (5, 0, "s", "b", "")], EVENTS)
    assert [(r.pos, r.event) for r in reports.session_timeline(log, "s").orderBy("pos").collect()] == [(1, "a"), (2, "b")]


@pytest.fixture()
def new_york():
    old = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if old is None else os.environ.update(TZ=old)
    time.tzset()


def test_trend_range_is_utc(spark, data_root, new_york):
    mart = spark.read.parquet(f"{data_root}/sf0.001/hourly_video_metrics.parquet")
    video = mart.groupBy("video_id").count().orderBy("count", ascending=False).first()[0]
    found = reports.video_trend(mart, video, dt.datetime(2026, 5, 10), 2)
    exact = mart.where(f"video_id = '{video}' and metric_hour >= timestamp'2026-05-08 00:00:00' and metric_hour < timestamp'2026-05-10 00:00:00'")
    assert found.count() == exact.count() > 0 and found.exceptAll(exact.select(found.columns)).isEmpty()


def test_streams_on_one_table_keep_each_others_rows(spark, scratch_dir):
    name = f"edges_{os.getpid()}_{time.time_ns()}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/db'")
    table = storage.create_event_log(spark, f"{name}.event_log")
    for writer, batch, sessid in (("a", 0, "x"), ("b", 0, "y"), ("a", 0, "x"), ("a", 1, "z")):
        rows = spark.createDataFrame([(MAY, MAY, sessid, "pause", "1")], EVENTS)
        storage.append_events(rows, table, storage.stream_load_id(writer, batch))
    assert sorted(r.sessid for r in spark.table(table).collect()) == ["x", "y", "z"]


def test_batch_without_a_long_session_keeps_its_hours(spark, scratch_dir):
    name = f"mart_{os.getpid()}_{time.time_ns()}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/db'")
    empty = spark.createDataFrame([], storage.MART_DDL)
    tables = SJ.create_mart_tables(spark, name, empty, f"{scratch_dir}/seed")
    end = MAY + 12 * DAY
    long = [(MAY, MAY, "long", "video_name", "film")] + [(t, t, "long", "playing", f"{t},1") for t in range(MAY + 1000, end + 5 * 3_600_000, 1_200_000)]
    short = [(end, end, "short", "video_name", "clip"), (end + 1000, end + 1000, "short", "playing", "1,1")]
    SJ.mart_batch(spark.createDataFrame(long, EVENTS), 0, tables, f"{scratch_dir}/m")
    hours = storage.read_mart(spark, tables.mart).where("video_name = 'film'").count()
    SJ.mart_batch(spark.createDataFrame(short, EVENTS), 1, tables, f"{scratch_dir}/m")
    mart = storage.read_mart(spark, tables.mart)
    assert mart.where("video_name = 'film'").count() == hours > 280 and mart.where("video_name = 'clip'").count() > 0

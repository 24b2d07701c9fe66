"""Approximate queries stay within their stated error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from vidpulse import queries as Q
from vidpulse.functions import timeparts as TP
from vidpulse.operators import reach
from vidpulse.plans import jobs
from vidpulse.sources.tables import read_table
from vidpulse.sql.session_model import VIDEO_REACH_SQL
from vidpulse.streaming import jobs as SJ


def _close(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 2)


def test_daily_active_sessions(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    log = read_table(spark, folder, "event_log")
    exact = {r.day: (r.s, r.d) for r in log.groupBy(TP.day_int(F.col("tsserver")).alias("day")).agg(
        F.count_distinct("sessid").alias("s"),
        F.count_distinct(F.when(F.col("event") == "uadev", F.col("value"))).alias("d")).collect()}
    got = {r.day: (r.sessions, r.devices) for r in Q.daily_active_sessions_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for day, (s, d) in exact.items():
        assert _close(got[day][0], s) and _close(got[day][1], d)


def test_hourly_unique_devices_approx(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {(r.metric_hour, r.video_id): (r.sessions, r.unique_devices) for r in Q.hourly_unique_devices(spark, folder).collect()}
    approx = {(r.metric_hour, r.video_id): (r.sessions, r.unique_devices)
              for r in Q.hourly_unique_devices_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, (s, d) in exact.items():
        assert approx[k][0] == s and _close(approx[k][1], d)


def _assert_reach(rows, folder):
    exact = {r[:2]: r[2:] for r in duckdb_rows(folder, VIDEO_REACH_SQL)[1]}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    assert found.keys() == exact.keys() and len(found) == len(rows)
    for key, (name, *counts) in exact.items():
        assert found[key][0] == name and all(map(_close, found[key][1:], counts))


def test_video_reach(spark, data_root):
    for name in ("sf0.1", "odd"):
        folder = os.path.join(data_root, name)
        _assert_reach(Q.video_reach(spark, folder).collect(), folder)


def test_video_reach_of_a_log_loaded_in_portions(spark, data_root):
    """Portions that cut through sessions, one of them loaded twice."""
    folder = os.path.join(data_root, "sf0.001")
    rs = jobs.run_space(spark, "portions")
    tables = SJ.create_mart_tables(spark, rs.database, read_table(spark, folder, "hourly_video_metrics"), rs.path("seed"))
    log = read_table(spark, folder, "event_log")
    for number, part in enumerate((1, 0, 1)):
        SJ.mart_batch(log.filter(F.pmod(F.xxhash64(*log.columns), F.lit(2)) == part), number, tables, rs.path("merges"))
    _assert_reach(reach.video_reach(spark.table(tables.devices)).collect(), folder)


def test_ingest_delay_quantiles_by_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    log = read_table(spark, folder, "event_log").filter("tsserver > 0 AND tsclient > 0")
    delays = {}
    for r in log.select(TP.ts_of(TP.floor_to(F.col("tsserver"), 3_600_000)).alias("h"),
                        (F.col("tsserver") - F.col("tsclient")).alias("d")).collect():
        delays.setdefault(r.h, []).append(r.d)
    out = Q.ingest_delay_by_hour(spark, folder).collect()
    assert {r.hour for r in out} == set(delays)
    for r in out:
        ds = sorted(delays[r.hour])
        n = len(ds)
        assert r.events == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks, (r.hour, q, v)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)

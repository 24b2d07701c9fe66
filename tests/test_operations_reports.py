"""Alerts, failure causes, release comparison, recovery of rejected events and the nightly job."""

import json
import os
import statistics
from collections import defaultdict

import pytest

from tests import bruteforce as B
from vidpulse import queries as Q
from vidpulse.operators import reports
from vidpulse.plans import jobs, storage
from vidpulse.schemas import MART_COLUMNS
from vidpulse.sources.tables import read_table
from vidpulse.streaming import common


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_alerts_match_a_plain_search(spark, data_root):
    mart = read_table(spark, os.path.join(data_root, "sf0.01"), "hourly_video_metrics")
    values = defaultdict(list)
    for r in mart.collect():
        for name, value, base in (("video_startup_time_avg_ms", r.video_startup_time_avg_ms, r.plays),
                                  ("rebuffering_ratio", r.rebuffering_ratio, r.active_plays),
                                  ("start_failure_rate", r.video_start_failures / r.attempts if r.attempts and r.video_start_failures is not None else None, r.attempts)):
            if base and base > 0 and value is not None and abs(value) < float("inf"):
                values[r.video_id, name].append((r.metric_hour, float(value)))
    want = {}
    for (video, name), rows in values.items():
        for hour, value in rows:
            base = [v for h, v in rows if 0 < (hour - h).total_seconds() <= 3 * 86400]
            if len(base) >= 6 and value > statistics.fmean(base) + 2 * statistics.pstdev(base) + 1e-9:
                want[hour, video, name] = len(base)
    found = reports.mart_quality_alerts(mart, 3, 6, 2).collect()
    assert want and {(r.metric_hour, r.video_id, r.measure): r.baseline_hours for r in found} == want


def test_error_causes_add_up_to_the_outcomes(spark, folder):
    sums = "sum(video_start_failures)", "sum(video_playback_failures)"
    causes = Q.daily_error_causes(spark, folder)
    assert causes.selectExpr(*sums).first() == Q.hourly_session_outcomes(spark, folder).selectExpr(*sums).first()
    assert causes.where("devices > video_start_failures + video_playback_failures").isEmpty()


def test_rebuffering_effect(spark, folder):
    played, active, waiting = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in Q.hourly_slices(spark, folder).collect():
        length = r.slice_end_ms - r.slice_start_ms
        played[r.sessid] += length * (r.state == "playing")
        waiting[r.sessid] += length * (r.state == "buffering" and r.active)
    points = defaultdict(list)
    for s in Q.session_summary(spark, folder).where("start_ms is not null").collect():
        busy = played[s.sessid] + waiting[s.sessid]
        points[s.video_id].append((waiting[s.sessid] / busy if busy else 0.0, played[s.sessid] / 60_000))
    found = {r.video_id: r for r in Q.rebuffering_effect_on_watch_time(spark, folder).collect()}
    assert found.keys() == points.keys()
    for video, own in points.items():
        x, y = zip(*own)
        r = found[video]
        assert (r.plays, r.mean_ratio, r.mean_minutes) == (len(own), pytest.approx(statistics.fmean(x)), pytest.approx(statistics.fmean(y)))
        if len(set(x)) == 1:
            assert r.correlation is None and r.minutes_per_point is None
        else:
            assert r.minutes_per_point == pytest.approx(statistics.linear_regression(x, y).slope / 100, abs=2e-6)
            assert r.correlation == (None if len(set(y)) == 1 else pytest.approx(statistics.correlation(x, y), abs=2e-6))


def test_release_attempts_are_all_sessions(spark, folder):
    releases = Q.daily_release_quality(spark, folder).collect()
    mart = Q.requests_to_hourly_metrics(spark, folder).selectExpr("sum(attempts)", "sum(plays)", "sum(video_start_failures)").first()
    assert tuple(mart) == tuple(sum(r[c] for r in releases) for c in ("attempts", "plays", "video_start_failures"))
    assert all(r.release == "" or "/" in r.release for r in releases) and len({r.release for r in releases}) > 1


def _item(**changes):
    return {"tsclient": 5, "tsserver": 1, "sessid": "s", "event": "playing", "value": "v"} | changes


def test_good_events_of_rejected_bodies(spark):
    # Rejected bodies made up for the test.
    bodies = [json.dumps([_item(), _item(tsclient="5"), 7, None, _item(value=""), _item(sessid="t")]), "[]", "null", "{}",
              json.dumps([_item()]) + "x", json.dumps([_item(), _item()])]
    envelope = {"tsclient": 9, "tsserver": 9, "sessid": "MALFORMED_JSON_ERROR", "event": "MALFORMED"}
    rows = [(0, i, 1, json.dumps(envelope | {"value": b})) for i, b in enumerate(bodies)]
    rows += [rows[0], (1, 0, 1, json.dumps(envelope | {"event": "other", "value": bodies[0]}))]
    records = spark.createDataFrame(rows, "topic_partition int, topic_offset long, broker_ms long, message string")
    rs = jobs.run_space(spark, "recover_test")
    log, index = storage.create_event_log(spark, rs.table("log")), common.create_offset_index(spark, rs.table("offsets"))
    found = jobs.recover_job(records, log, index, 1, rs.path("one")).collect()
    assert sorted((r.topic_offset, r.event_index, r.sessid, r.tsserver) for r in found) == [
        (0, 0, "s", 9), (0, 5, "t", 9), (5, 0, "s", 9), (5, 1, "s", 9)]
    assert [B.validate_body(json.dumps([x]))[1] for x in json.loads(bodies[0])].count(None) == 2
    jobs.recover_job(records, log, index, 1, rs.path("again"))
    assert jobs.recover_job(records, log, index, 2, rs.path("two")).isEmpty()
    assert spark.table(log).count() == 4


def test_nightly_job_keeps_frozen_days(spark, folder):
    rows = lambda df, cond: sorted(map(str, df.where(cond).select(*MART_COLUMNS).collect()))
    found, late = Q.nightly_mart_and_expiry(spark, folder), "metric_hour >= '2026-05-12'"
    stored = read_table(spark, folder, "hourly_video_metrics")
    assert rows(found, f"not {late}") == rows(stored, f"not {late}")
    assert rows(found, late) == rows(Q.refresh_hourly_video_metrics(spark, folder), late)


def test_renamed_events_and_keys(spark, folder):
    plain = {name: name for name in Q.DEPLOYMENT_ROLES.values()}
    rows = lambda df: sorted(map(str, df.collect()))
    same = Q.deployment_hourly_metrics(spark, folder, (Q.C.LIVE_KEY_DIGEST,), plain)
    assert rows(same) == rows(Q.requests_to_hourly_metrics(spark, folder))
    assert Q.deployment_hourly_metrics(spark, folder, ("",), plain).isEmpty()

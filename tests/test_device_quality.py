"""Reports on the session model, recomputed row by row from the published sessions, slices and intervals."""

import datetime as dt
from collections import defaultdict

from vidpulse import queries as Q

HOUR = 3_600_000


def _hour(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms - ms % HOUR)


def test_device_quality(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sessions = {r.sessid: r for r in Q.session_summary(spark, folder).collect()}
    touched, startup = defaultdict(set), defaultdict(list)
    label = lambda s: s.uadev.split("/")[0] if s.uadev and "/" in s.uadev else ""
    for s in sessions.values():
        if s.attempt_ms is not None:
            touched[_hour(s.attempt_ms), label(s)].add(s.sessid)
        if s.start_ms is not None:
            touched[_hour(s.start_ms), label(s)].add(s.sessid)
            startup[_hour(s.start_ms), label(s)].append(max(0, s.start_ms - s.attempt_ms))
    for r in Q.hourly_slices(spark, folder).select("sessid", "metric_hour").distinct().collect():
        touched[r.metric_hour, label(sessions[r.sessid])].add(r.sessid)
    found = Q.hourly_device_quality(spark, folder).collect()
    mean = lambda xs: (2 * sum(xs) + len(xs)) // (2 * len(xs)) if xs else 0
    assert {(r.metric_hour, r.device_class): (r.sessions, r.plays, r.startup_time_avg_ms) for r in found} == {
        k: (len(v), len(startup[k]), mean(startup[k])) for k, v in touched.items()}
    assert all(0 <= r.rebuffering_ratio <= 1 for r in found)


def test_session_lengths(spark, data_root):
    folder = f"{data_root}/sf0.001"
    played = defaultdict(int)
    for r in Q.playback_intervals(spark, folder).where("state = 'playing'").collect():
        played[r.sessid] += r.end_ms - r.start_ms
    lengths = defaultdict(list)
    for s in Q.session_summary(spark, folder).where("start_ms is not null").collect():
        lengths[_hour(s.start_ms).date(), s.video_id].append(played[s.sessid] / 60_000)
    found = Q.session_length_distribution(spark, folder).collect()
    assert {(r.metric_day, r.video_id): r.plays for r in found} == {k: len(v) for k, v in lengths.items()}
    for r in found:
        own = lengths[r.metric_day, r.video_id]
        for q in (25, 50, 75, 95):
            value = r[f"p{q}_minutes"]
            assert value in own
            assert sum(x < value for x in own) <= q * len(own) / 100 + 1 and sum(x <= value for x in own) >= q * len(own) / 100 - 1

"""One session across an hour boundary, with every measure worked out by hand.

The session is made up for the test.
"""

import datetime as dt

import pytest

from tests.helpers import events
from vidpulse.operators import metrics as M
from vidpulse.operators.sessions import SessionModel

S = "s" * 32
DAY = "2026-05-10T"
SESSION = [
    (DAY + "10:58:58", S, "video_name", "La La Land"),
    (DAY + "10:58:58", S, "uadev", "tv"),
    (DAY + "10:58:58", S, "bitrate", "2000"),
    (DAY + "10:58:58", S, "framerate", "30"),
    (DAY + "10:59:00", S, "playing", "1,5.00"),
    (DAY + "11:01:00", S, "buffering", "1"),
    (DAY + "11:01:06", S, "bitrate", "1000"),
    (DAY + "11:01:06", S, "playing", "1,5.00"),
    (DAY + "11:02:06", S, "seek", "40"),
    (DAY + "11:02:07", S, "buffering", "1"),
    (DAY + "11:02:11", S, "playing", "1,5.00"),
    (DAY + "11:03:11", S, "ended", "1"),
]


@pytest.fixture(scope="module")
def mart_rows(spark):
    model = SessionModel(events(spark, SESSION))
    return {r["period_ms"]: r.asDict() for r in M.mart(model).collect()}


def test_two_hours(mart_rows):
    assert len(mart_rows) == 2


def _hour(h):
    return int(dt.datetime(2026, 5, 10, h, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_first_hour(mart_rows):
    r = mart_rows[_hour(10)]
    assert (r["attempts"], r["plays"], r["active_plays"], r["concurrent_plays"], r["unique_devices"]) == (1, 1, 1, 1, 1)
    assert r["ended_plays"] == 0
    assert r["total_minutes"] == pytest.approx(1.0)
    assert r["minutes_ended_play"] == 0.0
    assert r["video_startup_time_avg_ms"] == 2000
    assert r["video_restart_time_avg_ms"] == 0
    assert (r["video_start_failures"], r["video_playback_failures"], r["exit_before_video_start"]) == (0, 0, 0)
    assert r["average_bitrate_kbps"] == pytest.approx(2000)
    assert r["rebuffering_ratio"] == 0 and r["connection_induced_rebuffering_ratio"] == 0
    assert r["average_frame_rate"] == pytest.approx(30)


def test_second_hour(mart_rows):
    r = mart_rows[_hour(11)]
    assert (r["attempts"], r["plays"], r["active_plays"], r["concurrent_plays"], r["unique_devices"]) == (0, 0, 1, 1, 1)
    assert r["ended_plays"] == 1
    assert r["total_minutes"] == pytest.approx(3.0)
    assert r["minutes_ended_play"] == pytest.approx(4.0)
    assert r["video_startup_time_avg_ms"] == 0
    assert r["video_restart_time_avg_ms"] == 5000
    assert r["average_bitrate_kbps"] == pytest.approx(4000 / 3)
    assert r["rebuffering_ratio"] == pytest.approx(10 / 190, rel=1e-6)
    assert r["connection_induced_rebuffering_ratio"] == pytest.approx(6 / 190, rel=1e-6)
    assert r["average_frame_rate"] == pytest.approx(30)


def test_video_identity(mart_rows):
    import hashlib

    for r in mart_rows.values():
        assert r["video_id"] == hashlib.md5("La La Land".encode()).hexdigest()
        assert r["video_name"] == "La La Land"


def test_daily_grain(spark):
    from vidpulse import config as C

    model = SessionModel(events(spark, SESSION), period_ms=C.DAY_MS)
    [r] = M.mart(model).collect()
    assert (r["attempts"], r["plays"], r["active_plays"], r["ended_plays"], r["concurrent_plays"],
            r["unique_devices"]) == (1, 1, 1, 1, 1, 1)
    assert r["total_minutes"] == pytest.approx(4.0)
    assert r["minutes_ended_play"] == pytest.approx(4.0)
    assert (r["video_startup_time_avg_ms"], r["video_restart_time_avg_ms"]) == (2000, 5000)
    assert r["average_bitrate_kbps"] == pytest.approx((2000 * 120 + 1000 * 120) / 240)
    assert r["rebuffering_ratio"] == pytest.approx(10 / 250, rel=1e-6)
    assert r["connection_induced_rebuffering_ratio"] == pytest.approx(6 / 250, rel=1e-6)
    assert r["average_frame_rate"] == pytest.approx(30)

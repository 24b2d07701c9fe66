"""The two-level session scan agrees with a plain per-session computation.

All sessions below are made up for the test, generated from a fixed seed.
"""

import random

import pytest

from tests.helpers import EVENT_SCHEMA
from vidpulse.operators import sessions as S

STATE = {"video_name", "playing", "buffering", "seek", "pause", "ended", "error"}
T0 = 1_778_400_000_000


def _events(seed=17):
    rnd = random.Random(seed)
    names = ["playing", "buffering", "seek", "pause", "bitrate", "framerate", "heartbeat", "Playing", "uadev"]
    rows = []
    # A hot session: thousands of rows over three hours, many on equal timestamps.
    t = T0
    hot = "h" * 32
    rows.append((t, t + 5, hot, "video_name", "Premiere"))
    for i in range(3000):
        t += rnd.choice([0, 0, 1, 7, 250, 1000, 60_000, 2_400_000 if i % 700 == 0 else 3])
        ev = rnd.choice(names)
        val = {"bitrate": rnd.choice(["2500", " 3000", "2500.0", "auto", ""]),
               "framerate": rnd.choice(["30", "24", "x"])}.get(ev, str(rnd.randint(0, 9)))
        rows.append((t, t + rnd.choice([5, 900]), hot, ev, val))
        if i % 50 == 0:
            rows.append(rows[-1])
    rows.append((t, t + 5, hot, "ended", "1"))
    rows.append((t, t + 5, hot, "error", "x"))
    rows.append((t + 10, t + 15, hot, "playing", "after the end"))
    # Small sessions with ties, late titles, no titles and skewed clocks.
    for k in range(40):
        sid = f"s{k:031d}"
        base = T0 + rnd.randint(0, 5_000_000)
        for j in range(rnd.randint(1, 30)):
            ts = base + rnd.choice([0, 1, 500, 90_000]) * j
            ev = rnd.choice(names + ["video_name", "ended", "error"])
            lag = 8 * 86_400_000 if rnd.random() < 0.05 else 100
            rows.append((ts, ts + lag, sid, ev, str(rnd.randint(0, 3))))
    return rows


def _brute(rows):
    by = {}
    for tc, ts, sid, ev, val in rows:
        if abs(ts - tc) <= 604_800_000:
            by.setdefault(sid, set()).add((tc, ev, val))
    intervals, summaries = {}, {}
    for sid, evs in by.items():
        order = sorted(evs, key=lambda r: (r[0], r[1] in ("ended", "error"), r[1].encode(), r[2].encode()))
        kept = []
        for r in order:
            kept.append(r)
            if r[1] in ("ended", "error"):
                break
        titles = [r for r in kept if r[1] == "video_name"]
        if not titles:
            continue
        plays = [r for r in kept if r[1] == "playing"]
        term = kept[-1] if kept[-1][1] in ("ended", "error") else None
        dev = [r for r in kept if r[1] == "uadev"]
        summaries[sid] = (titles[0][2], dev[0][2] if dev else None, titles[0][0], plays[0][0] if plays else None,
                          term[1] if term else None, term[0] if term else None, kept[-1][0])
        state = br = fr = None
        for i, (tc, ev, val) in enumerate(kept):
            if ev in STATE:
                state = ev
            if ev == "bitrate":
                try:
                    v = val.strip(" \t\n\r\f\v")
                    if v and all(c in "0123456789.+-eE" for c in v):
                        br = float(v)
                except ValueError:
                    pass
            if ev == "framerate" and val.strip().replace(".", "", 1).isdigit():
                fr = float(val.strip())
            end = tc if i == len(kept) - 1 else min(kept[i + 1][0], tc + 1_800_000)
            intervals[(sid, i)] = (tc, end, state, br, fr)
    return intervals, summaries


@pytest.fixture(scope="module")
def data(spark):
    rows = _events()
    return spark.createDataFrame(rows, EVENT_SCHEMA), _brute(rows)


@pytest.mark.parametrize("bucket_ms", [1_000, 60_000, 3_600_000])
def test_intervals_match(data, bucket_ms):
    log, (want, _) = data
    got = {(r.sessid, r.seq): (r.start_ms, r.end_ms, r.state, r.bitrate_kbps, r.frame_rate)
           for r in S.playback_intervals(log, bucket_ms=bucket_ms).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:3]


def test_summary_matches(data):
    log, (_, want) = data
    got = {r.sessid: (r.title, r.uadev, r.attempt_ms, r.start_ms, r.terminal, r.terminal_ms, r.last_ms)
           for r in S.session_summary(log).collect()}
    assert got == want
    assert got["h" * 32][4] == "ended"

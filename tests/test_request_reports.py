"""Request-derived reports and registries agree with a Python version over whole tables."""

import collections
import datetime as dt
import json
import os

import pytest

from tests import bruteforce as B
from vidpulse import queries as Q
from vidpulse.config import LIVE_KEY_DIGEST
from vidpulse.sources.tables import read_table

WS = " \t\n\r\f\u000b"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    rows = read_table(spark, folder, "requests").collect()
    verdicts = {r.request_id: B.validate_body(r.body) for r in rows}
    return folder, rows, verdicts


def _admitted(r):
    return r.api_key_sha256 == LIVE_KEY_DIGEST


def _valid(verdicts, r):
    ok, reason, _ = verdicts[r.request_id]
    return reason is None


def _ip(ff):
    return "" if ff is None else ff.split(",", 1)[0].strip(WS)


def test_receipts_and_reconciliation(spark, case):
    folder, rows, v = case
    rec = {r.request_id: tuple(r)[1:] for r in Q.request_receipts(spark, folder).collect()}
    acc = {r.request_id: tuple(r)[1:] for r in Q.ingest_reconciliation(spark, folder).collect()}
    for r in rows:
        ok, reason, items = v[r.request_id]
        if not _admitted(r):
            assert rec[r.request_id] == (401, "error", 0) and acc[r.request_id] == ("unauthorized", 0, 0)
        elif reason is None:
            assert rec[r.request_id] == (202, "queued", len(items))
            assert acc[r.request_id] == ("accepted", len(items), 0)
        else:
            assert rec[r.request_id] == (202, "queued", 1) and acc[r.request_id] == ("rejected", 0, 1)


def test_client_ip_volume(spark, case):
    folder, rows, v = case
    want = collections.defaultdict(lambda: [0, 0, None, None])
    for r in rows:
        if _admitted(r):
            w = want[_ip(r.forwarded_for)]
            w[0] += 1
            w[1] += 0 if _valid(v, r) else 1
            w[2] = r.received_ms if w[2] is None else min(w[2], r.received_ms)
            w[3] = r.received_ms if w[3] is None else max(w[3], r.received_ms)
    got = {r.client_ip: [r.requests, r.rejected, r.first_ms, r.last_ms] for r in Q.client_ip_volume(spark, folder).collect()}
    assert got == dict(want)


def test_gateway_load_per_minute(spark, case):
    folder, rows, v = case
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        m = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.received_ms - r.received_ms % 60000)
        w = want[m]
        w[0] += 1
        w[4] += len(r.body.encode("utf-8", "surrogatepass"))
        if _admitted(r):
            w[1] += 1
            if _valid(v, r):
                w[3] += len(v[r.request_id][2])
            else:
                w[2] += 1
    got = {r.minute: [r.requests, r.admitted, r.rejected, r.events, r.body_bytes]
           for r in Q.gateway_load_per_minute(spark, folder).collect()}
    assert got == dict(want)


def test_session_registries(spark, case):
    folder, rows, v = case
    every, first = {}, {}
    for r in rows:
        if _admitted(r) and _valid(v, r):
            items = v[r.request_id][2]
            for it in items:
                last, n = every.get(it[2], (None, 0))
                every[it[2]] = (r.received_ms if last is None else max(last, r.received_ms), n + 1)
            s = items[0][2]
            last, n = first.get(s, (None, 0))
            first[s] = (r.received_ms if last is None else max(last, r.received_ms), n + 1)
    assert {r.sessid: (r.last_seen_ms, r.events) for r in Q.session_last_seen(spark, folder).collect()} == every
    assert {r.sessid: (r.last_seen_ms, r.requests) for r in Q.request_session_last_seen(spark, folder).collect()} == first


def test_active_sessions_window(spark, case):
    folder, rows, v = case
    times = sorted(r.received_ms for r in rows if _admitted(r) and _valid(v, r))
    now = times[len(times) // 2]
    window = 3_600_000
    seen = {}
    for r in rows:
        if _admitted(r) and _valid(v, r) and r.received_ms <= now:
            for it in v[r.request_id][2]:
                seen[it[2]] = max(seen.get(it[2], r.received_ms), r.received_ms)
    want = {s: t for s, t in seen.items() if t > now - window}
    got = {r.sessid: r.last_seen_ms for r in Q.active_sessions(spark, folder, now_ms=now, window_ms=window).collect()}
    assert got == want and want


def test_topic_messages_and_dead_letters(spark, case):
    folder, rows, v = case
    msgs = Q.route_requests_to_topics(spark, folder).collect()
    by_id = collections.defaultdict(list)
    for m in msgs:
        decoded = json.loads(m.message)
        assert (decoded["tsclient"], decoded["tsserver"], decoded["sessid"], decoded["event"], decoded["value"]) == \
            (m.tsclient, m.tsserver, m.sessid, m.event, m.value)
        by_id[m.request_id].append(m)
    letters = {r.request_id: r for r in Q.dead_letters_from_requests(spark, folder).collect()}
    for r in rows:
        if not _admitted(r):
            assert r.request_id not in by_id and r.request_id not in letters
            continue
        ok, reason, items = v[r.request_id]
        got = by_id[r.request_id]
        if reason is None:
            assert [m.topic for m in got] == ["raw"] * len(items)
            assert r.request_id not in letters
        else:
            assert len(got) == 1 and got[0].topic == "dlq" and got[0].value == r.body
            assert got[0].sessid == "MALFORMED_JSON_ERROR" and got[0].tsclient == r.received_ms
            d = letters[r.request_id]
            assert (d.tsserver, d.gateway_ip, d.uadev, d.error_reason, d.raw_payload) == \
                (r.received_ms, _ip(r.forwarded_for), r.user_agent or "", reason, r.body)


def test_daily_api_key_usage(spark, case):
    folder, rows, v = case
    expected = {}
    for r in rows:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.received_ms)).date()
        accepted = r.api_key_sha256 in Q.DEPLOYMENT_KEYS
        own = expected.setdefault((day, r.api_key_sha256), [accepted, 0, 0, 0, set(), r.received_ms])
        own[1] += 1
        own[2] += accepted and not _valid(v, r)
        own[3] += len(v[r.request_id][2]) if accepted and _valid(v, r) else 0
        own[4].add(_ip(r.forwarded_for))
        own[5] = max(own[5], r.received_ms)
    found = Q.daily_api_key_usage(spark, folder).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {k: (*o[:4], len(o[4]), o[5]) for k, o in expected.items()}
    assert len(found) == len(expected)

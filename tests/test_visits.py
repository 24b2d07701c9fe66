"""Visits kept by a stream equal those found from all requests at once."""

import json
import os
import random
import uuid

import pytest

from vidpulse import config as C
from vidpulse import queries as Q
from vidpulse.operators import ingest
from vidpulse.plans import jobs
from vidpulse.schemas import REQUESTS_DDL
from vidpulse.sources.tables import read_table
from vidpulse.streaming import visits


def plain_visits(requests, idle):
    """``requests``: (received_ms, list of sessids), valid ones only."""
    latest, times = max((t for t, _ in requests), default=0), {}
    for at, sessids in requests:
        for sessid in set(sessids):
            times.setdefault(sessid, []).append((at, sessids.count(sessid)))
    out = []
    for sessid, seen in times.items():
        visit = None
        for at, events in sorted(seen):
            if visit and at - visit[2] <= idle:
                visit[2:] = [at, visit[3] + 1, visit[4] + events]
            else:
                visit = [sessid, at, at, 1, events]
                out.append(visit)
    return sorted(tuple(v) for v in out if latest - v[2] > idle)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_requests(spark, seed):
    """Made-up requests in random order; the second micro-batch is repeated, as after a failure."""
    rng, idle = random.Random(seed), 1000
    requests = [(rng.randrange(86_390_000, 86_430_000), rng.choices("abcde", k=rng.randint(1, 3))) for _ in range(90)]
    body = lambda sessids: json.dumps([{"tsclient": 5, "sessid": s, "event": "e", "value": "v"} for s in sessids])
    rows = [(i, at, C.LIVE_KEY_DIGEST, None, None, body(sessids)) for i, (at, sessids) in enumerate(requests)]
    rows += [(900, 99_000_000, C.LIVE_KEY_DIGEST, None, None, "[]"), (901, 99_000_000, None, None, None, body("a"))]
    rs = jobs.run_space(spark, "visits_" + uuid.uuid4().hex[:6])
    tables = visits.create_visit_tables(spark, rs.database)
    for number, part in ((0, 0), (1, 1), (1, 1), (2, 2), (3, 3)):
        batch = spark.createDataFrame([r for r in rows if r[0] % 3 == part], REQUESTS_DDL)
        visits.visit_batch(batch, number, tables, idle, rs.path("parts"))
    found = visits.closed_visits(spark.table(tables.closed)).collect()
    assert sorted(map(tuple, found)) == plain_visits(requests, idle)
    still_open = spark.table(tables.open).filter("load_id = 2")
    assert still_open.filter(f"last_seen_ms < {max(at for at, _ in requests) - idle}").isEmpty()
    assert spark.table(tables.open).select("load_id").distinct().count() <= 2


def test_stream_over_landed_requests(spark, data_root):
    folder = os.path.join(data_root, "odd")
    events, requests = ingest.ingest_requests(read_table(spark, folder, "requests")), {}
    for r in events.collect():
        requests.setdefault((r.request_id, r.tsserver), []).append(r.sessid)
    found = Q.stream_session_visits(spark, folder).collect()
    assert sorted(map(tuple, found)) == plain_visits([(at, s) for (_, at), s in requests.items()], visits.IDLE_MS)

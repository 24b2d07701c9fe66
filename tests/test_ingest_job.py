"""The whole ingestion job writes both logs as the operators define them."""

import json
import os

from vidpulse.operators import ingest
from vidpulse.plans import jobs, storage
from vidpulse.sources.tables import read_table


def test_ingest_job_writes_both_logs(spark, data_root):
    requests = read_table(spark, os.path.join(data_root, "odd"), "requests")
    rs = jobs.run_space(spark, "ingest_job_test")
    ev = storage.create_event_log(spark, rs.table("event_log"))
    inv = storage.create_invalid_log(spark, rs.table("invalid_event_log"))
    returned = jobs.ingest_job(requests, ev, inv, rs.path("validated"))
    want = ingest.ingest_requests(requests)
    assert returned.count() == want.count() == spark.table(ev).count()
    stored = sorted(tuple(r) for r in spark.table(ev).select("tsclient", "tsserver", "sessid", "event", "value").collect())
    assert stored == sorted(tuple(r) for r in want.select("tsclient", "tsserver", "sessid", "event", "value").collect())
    rejected = {r.request_id: r for r in ingest.validated(ingest.admitted(requests)).filter("NOT valid").collect()}
    letters = spark.table(inv).collect()
    assert len(letters) == len(rejected)
    bodies = sorted(r.body for r in rejected.values())
    wrapped = []
    for d in letters:
        env = json.loads(d.raw_payload)
        assert (d.gateway_ip, d.uadev, d.error_reason) == ("API_INTERNAL_GATEWAY", "DLQ_ERROR_AGENT", "MALFORMED")
        assert env["sessid"] == "MALFORMED_JSON_ERROR" and env["event"] == "MALFORMED"
        assert env["tsclient"] == env["tsserver"] == d.tsserver
        wrapped.append(env["value"])
    assert sorted(wrapped) == bodies


def test_published_messages_land_per_topic(spark, data_root):
    requests = read_table(spark, os.path.join(data_root, "sf0.001"), "requests")
    rs = jobs.run_space(spark, "publish_test")
    outbox = jobs.route_job(requests, rs.path("outbox"), rs.path("topics"), rs.table("published"))
    for topic in ("raw", "dlq"):
        lines = sorted(r.value for r in spark.read.text(rs.path(f"topics/topic={topic}")).collect())
        want = sorted(r.message for r in outbox.filter(f"topic = '{topic}'").collect())
        assert lines == want and lines
        for line in lines[:50]:
            assert set(json.loads(line)) == {"tsclient", "tsserver", "sessid", "event", "value"}

"""Monitoring queries agree with Python versions over whole tables."""

import collections
import hashlib
import json
import os

import pytest

from tests import bruteforce as B
from vidpulse import queries as Q
from vidpulse.config import LIVE_KEY_DIGEST
from vidpulse.sources.tables import read_table

WS = " \t\n\r\f\u000b"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_request_retry_report(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    groups = collections.defaultdict(list)
    for r in read_table(spark, folder, "requests").collect():
        if r.api_key_sha256 == LIVE_KEY_DIGEST:
            ip = "" if r.forwarded_for is None else r.forwarded_for.split(",", 1)[0].strip(WS)
            digest = hashlib.sha256(r.body.encode("utf-8", "surrogatepass")).hexdigest()
            groups[(ip, digest)].append((r.received_ms, r.request_id))
    want = {}
    for k, v in groups.items():
        if len(v) > 1:
            v.sort()
            want[k] = (len(v), v[0][1], v[0][0], v[-1][0])
    got = {(r.client_ip, r.body_sha256): (r.requests, r.first_request_id, r.first_ms, r.last_ms)
           for r in Q.request_retry_report(spark, folder).collect()}
    assert got == want and want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dead_letter_specific_reasons(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    rows = read_table(spark, folder, "invalid_event_log").collect()
    want = collections.Counter()
    for r in rows:
        reason = r.error_reason
        d = B.decode_message(r.raw_payload)
        if d is not None and d[2] == "MALFORMED_JSON_ERROR" and d[3] == "MALFORMED":
            reason = B.validate_body(d[4])[1]
        want[(r.tsserver, r.error_reason, reason)] += 1
    got = collections.Counter((r.tsserver, r.error_reason, r.specific_reason)
                              for r in Q.dead_letter_specific_reasons(spark, folder).collect())
    assert got == want
    assert any(k[1] == "MALFORMED" and k[2] not in (None, "MALFORMED") for k in want)


def test_topic_partition_lag_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    seen = {}
    for r in read_table(spark, folder, "raw_messages").collect():
        seen[(r.topic_partition, r.topic_offset)] = r
    want = collections.Counter()
    for r in seen.values():
        d = B.decode_message(r.message)
        if d is not None and d[1] > 0:
            want[(r.topic_partition, r.broker_ms - r.broker_ms % 3_600_000)] += 1
    got = {(r.topic_partition, int(r.hour.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)): r.records
           for r in Q.topic_partition_lag(spark, folder).collect()}
    assert got == dict(want)

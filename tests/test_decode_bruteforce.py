"""Topic decoding agrees with a row-at-a-time Python version on whole tables."""

import os

import pytest

from tests import bruteforce as B
from vidpulse.operators import decode
from vidpulse.sources.tables import read_table
from vidpulse.sources.topics import distinct_records

CASES = [(f, t) for f in ("sf0.01", "odd") for t in ("raw_messages", "dlq_messages")]


@pytest.mark.parametrize("folder,table", CASES)
def test_decode_matches_python(spark, data_root, folder, table):
    records = distinct_records(read_table(spark, os.path.join(data_root, folder), table))
    plain = records.collect()
    expected_raw = {}
    for r in plain:
        d = B.decode_message(r.message)
        if d is not None:
            expected_raw[(r.topic_partition, r.topic_offset)] = (d, r.message)
    if table == "raw_messages":
        got = {(r.topic_partition, r.topic_offset): (r.tsclient, r.tsserver, r.sessid, r.event, r.value)
               for r in decode.decode_raw(records).collect()}
        want = {k: v[0] for k, v in expected_raw.items()}
    else:
        got = {(r.topic_partition, r.topic_offset): (r.tsserver, r.gateway_ip, r.uadev, r.error_reason, r.raw_payload)
               for r in decode.decode_dlq(records).collect()}
        want = {}
        for k, ((tc, ts, sessid, event, value), msg) in expected_raw.items():
            want[k] = (ts, value if event == "geoip" else "API_INTERNAL_GATEWAY",
                       value if event == "uadev" else "DLQ_ERROR_AGENT", event if event != "" else sessid, msg)
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:3]
    undecodable = {(r.topic_partition, r.topic_offset) for r in decode.undecodable(records, ("topic_partition", "topic_offset")).collect()}
    assert undecodable == {(r.topic_partition, r.topic_offset) for r in plain} - set(want)

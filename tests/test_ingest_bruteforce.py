"""Validation and item decoding agree with a row-at-a-time Python version on whole tables."""

import os

import pytest

from tests import bruteforce as B
from vidpulse.config import LIVE_KEY_DIGEST
from vidpulse.operators import ingest
from vidpulse.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def requests(spark, data_root, request):
    return read_table(spark, os.path.join(data_root, request.param), "requests")


def test_validation_matches_python(requests):
    got = {r.request_id: (r.valid, r.error_reason, r.event_count)
           for r in ingest.request_validation(requests).collect()}
    want = {}
    for r in requests.select("request_id", "api_key_sha256", "body").collect():
        if r.api_key_sha256 != LIVE_KEY_DIGEST:
            continue
        ok, reason, items = B.validate_body(r.body)
        want[r.request_id] = (reason is None, reason, len(items) if ok else 0)
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_parsed_items_match_python(requests):
    got = sorted(tuple(r) for r in ingest.parse_request_bodies(requests).collect())
    want = []
    for r in requests.select("request_id", "body").collect():
        ok, _, items = B.validate_body(r.body)
        if ok:
            want.extend((r.request_id, i, *it) for i, it in enumerate(items))
    assert got == sorted(want)


def test_accepted_events_are_stamped(requests):
    rows = ingest.ingest_requests(requests).join(requests.select("request_id", "received_ms"), "request_id").collect()
    assert rows and all(r.tsserver == r.received_ms for r in rows)

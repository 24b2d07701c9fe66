"""Table-driven edge cases of request validation and topic decoding.

All bodies and messages below are made up for the test.
"""

import pytest

from vidpulse.config import LIVE_KEY_DIGEST
from vidpulse.operators import decode, ingest

E = '{"tsclient":1,"sessid":"s","event":"e","value":"v"}'
REQ = ("request_id bigint, received_ms bigint, api_key_sha256 string, forwarded_for string, "
       "user_agent string, body string")

# (body, valid, reason, event_count)
CASES = [
    (f"[{E}]", True, None, 1),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":"v","extra":[1,{"a":2}]}]', True, None, 1),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":" "}]', True, None, 1),
    ('[{"tsclient":1,"SessID":"s","EVENT":"e","Value":"v"}]', True, None, 1),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":"v","tsserver":9}]', True, None, 1),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":"v","value":"w"}]', True, None, 1),
    (f"[{E},{E}]", True, None, 2),
    (f"  [ {E} ]\n", True, None, 1),
    ("hello gateway", False, "MALFORMED_JSON", 0),
    ("", False, "MALFORMED_JSON", 0),
    (E, False, "MALFORMED_JSON", 0),
    ("[1]", False, "MALFORMED_JSON", 0),
    (f"[{E}] x", False, "MALFORMED_JSON", 0),
    (f"[{E}]]", False, "MALFORMED_JSON", 0),
    (f"[{E}],0]", False, "MALFORMED_JSON", 0),
    ("[{'tsclient':1,'sessid':'s','event':'e','value':'v'}]", False, "MALFORMED_JSON", 0),
    ('[{"tsclient":"1","sessid":"s","event":"e","value":"v"}]', False, "MALFORMED_JSON", 0),
    ('[{"tsclient":1.0,"sessid":"s","event":"e","value":"v"}]', False, "MALFORMED_JSON", 0),
    ('[{"tsclient":1e3,"sessid":"s","event":"e","value":"v"}]', False, "MALFORMED_JSON", 0),
    ('[{"tsclient":9223372036854775808,"sessid":"s","event":"e","value":"v"}]', False, "MALFORMED_JSON", 0),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":5}]', False, "MALFORMED_JSON", 0),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":"v","tsserver":"x"}]', False, "MALFORMED_JSON", 0),
    ('[{"tsclient":true,"sessid":"s","event":"e","value":"v"}]', False, "MALFORMED_JSON", 0),
    ("[]", False, "EMPTY_BATCH", 0),
    ("null", False, "EMPTY_BATCH", 0),
    ("[{}]", False, "INVALID_TSCLIENT", 1),
    ("[null]", False, "INVALID_TSCLIENT", 1),
    ('[{"tsclient":0,"sessid":"s","event":"e","value":"v"}]', False, "INVALID_TSCLIENT", 1),
    ('[{"tsclient":-1,"sessid":"s","event":"e","value":"v"}]', False, "INVALID_TSCLIENT", 1),
    ('[{"tsclient":1,"sessid":"","event":"e","value":"v"}]', False, "MISSING_SESSID", 1),
    ('[{"tsclient":1,"sessid":"","event":"","value":"v"}]', False, "MISSING_SESSID", 1),
    ('[{"tsclient":1,"sessid":"s","event":"","value":"v"}]', False, "MISSING_EVENT", 1),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":""}]', False, "MISSING_VALUE", 1),
    ('[{"tsclient":1,"sessid":"s","event":"e","value":null}]', False, "MISSING_VALUE", 1),
    (f'[{E},{{"tsclient":1,"sessid":"s","event":"e","value":""}},{{}}]', False, "MISSING_VALUE", 3),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(i, 1000 + i, LIVE_KEY_DIGEST, None, None, body) for i, (body, *_rest) in enumerate(CASES)]
    rows.append((len(CASES), 5, None, None, None, f"[{E}]"))
    rows.append((len(CASES) + 1, 5, LIVE_KEY_DIGEST.upper(), None, None, f"[{E}]"))
    rows.append((len(CASES) + 2, 5, "", None, None, f"[{E}]"))
    df = spark.createDataFrame(rows, REQ)
    return df, {r.request_id: (r.valid, r.error_reason, r.event_count) for r in ingest.request_validation(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(verdicts, i):
    body, valid, reason, count = CASES[i]
    assert verdicts[1][i] == (valid, reason, count), body


def test_unadmitted_requests_give_nothing(verdicts):
    df, v = verdicts
    assert set(v) == set(range(len(CASES)))
    events = ingest.ingest_requests(df)
    assert events.filter(f"request_id >= {len(CASES)}").count() == 0


def test_stamping_and_order(verdicts):
    df, _ = verdicts
    rows = ingest.ingest_requests(df).filter("request_id = 4 OR request_id = 6").orderBy("request_id", "event_index").collect()
    assert [(r.request_id, r.event_index, r.tsserver) for r in rows] == [(4, 0, 1004), (6, 0, 1006), (6, 1, 1006)]


def test_lone_surrogate_becomes_replacement_character(spark):
    body = '[{"tsclient":1,"sessid":"s","event":"video_name","value":"a\\ud800b \\ud83c\\udfac \\\\ud800"}]'
    df = spark.createDataFrame([(1, 5, LIVE_KEY_DIGEST, None, None, body)], REQ)
    [row] = ingest.ingest_requests(df).collect()
    assert row.value == "a�b \U0001f3ac \\ud800"


MESSAGES = [
    ("{}", (0, 0, "", "", "")),
    ('  {"tsclient":5,"tsserver":6,"sessid":"s","event":"e","value":"v"} ', (5, 6, "s", "e", "v")),
    ('{"tsclient":"5","TsClient":7,"sessid":1,"event":null,"value":["x"]}', (0, 0, "", "", "")),
    ('{"tsclient":1.5,"tsserver":1e3,"value":"a","value":"b"}', (0, 0, "", "", "b")),
    ('{"event":"e\\u003c\\u0026"}', (0, 0, "", "e<&", "")),
    ("not json", None), ("[{}]", None), ("5", None), ("null", None), ('{"a":1} x', None), ('{"a":', None), ("", None),
]


def test_topic_decoding_cases(spark):
    # Messages made up for the test.
    df = spark.createDataFrame([(0, i, 0, m) for i, (m, _) in enumerate(MESSAGES)],
                               "topic_partition int, topic_offset bigint, broker_ms bigint, message string")
    got = {r.topic_offset: (r.tsclient, r.tsserver, r.sessid, r.event, r.value) for r in decode.decode_raw(df).collect()}
    want = {i: out for i, (_, out) in enumerate(MESSAGES) if out is not None}
    assert got == want
    dropped = {r.topic_offset for r in decode.undecodable(df, ("topic_offset",)).collect()}
    assert dropped == {i for i, (_, out) in enumerate(MESSAGES) if out is None}


def test_dead_letter_decoding_cases(spark):
    # Messages made up for the test.
    msgs = ['{"tsclient":1,"tsserver":1,"sessid":"MALFORMED_JSON_ERROR","event":"MALFORMED","value":"oops"}',
            '{"event":"geoip","value":"192.0.2.1"}', '{"event":"uadev","value":"tv"}', '{"sessid":"s"}',
            '{"tsserver":"9","event":""}', "[1]"]
    df = spark.createDataFrame([(0, i, 0, m) for i, m in enumerate(msgs)],
                               "topic_partition int, topic_offset bigint, broker_ms bigint, message string")
    got = {r.topic_offset: (r.tsserver, r.gateway_ip, r.uadev, r.error_reason, r.raw_payload)
           for r in decode.decode_dlq(df).collect()}
    assert got == {
        0: (1, "API_INTERNAL_GATEWAY", "DLQ_ERROR_AGENT", "MALFORMED", msgs[0]),
        1: (0, "192.0.2.1", "DLQ_ERROR_AGENT", "geoip", msgs[1]),
        2: (0, "API_INTERNAL_GATEWAY", "tv", "uadev", msgs[2]),
        3: (0, "API_INTERNAL_GATEWAY", "DLQ_ERROR_AGENT", "s", msgs[3]),
        4: (0, "API_INTERNAL_GATEWAY", "DLQ_ERROR_AGENT", "", msgs[4]),
    }


def test_two_row_sample_session(spark):
    from tests.helpers import EVENT_SCHEMA
    from vidpulse.operators import metrics as M
    from vidpulse.operators.sessions import SessionModel

    # A two-event session made up for the test.
    sid = "f" * 32
    log = spark.createDataFrame([(1783682317183, 1783682320000, sid, "video_name", "La La Land"),
                                 (1783682318587, 1783682320002, sid, "playing", "1783682318587,5.00")], EVENT_SCHEMA)
    [row] = M.mart(SessionModel(log)).collect()
    assert (row.attempts, row.plays, row.video_startup_time_avg_ms) == (1, 1, 1404)

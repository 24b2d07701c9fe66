"""Physical-plan properties: no Python evaluation, no shuffle in ingestion and decoding."""

import os

import pytest

from vidpulse import queries as Q
from vidpulse.operators import decode, ingest
from vidpulse.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PURE = ["request_validation", "parse_request_bodies", "route_requests_to_topics", "request_receipts",
        "session_summary", "playback_intervals", "hourly_slices", "hourly_concurrency", "daily_video_metrics",
        "video_dimension", "parse_playing_value", "undecodable_messages", "hourly_session_outcomes"]


@pytest.mark.parametrize("name", PURE)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def _exchanges(plan: str):
    return [line.strip() for line in plan.splitlines() if "Exchange" in line]


def test_ingestion_and_decoding_do_not_shuffle_by_key(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    requests = read_table(spark, folder, "requests")
    raw = read_table(spark, folder, "raw_messages")
    for df in (ingest.ingest_requests(requests), ingest.request_validation(requests),
               ingest.dead_letters_from_requests(requests), decode.decode_raw(raw), decode.decode_dlq(raw)):
        # A single small file is only spread round-robin over the cores before the parse.
        assert all("RoundRobinPartitioning" in e for e in _exchanges(_plan(df)))


def test_split_input_is_not_reshuffled(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    n = spark.sparkContext.defaultParallelism
    path = os.path.join(scratch_dir, "requests")
    read_table(spark, folder, "requests").repartition(n).write.parquet(path)
    requests = spark.read.schema(read_table(spark, folder, "requests").schema).parquet(path)
    if requests.rdd.getNumPartitions() >= n:
        assert _exchanges(_plan(ingest.ingest_requests(requests))) == []


def test_key_check_reaches_the_scan(spark, data_root):
    requests = read_table(spark, os.path.join(data_root, "sf0.001"), "requests")
    plan = _plan(ingest.admitted(requests))
    assert "PushedFilters: [IsNotNull(api_key_sha256), EqualTo(api_key_sha256," in plan


def test_body_is_parsed_once(spark, data_root):
    requests = read_table(spark, os.path.join(data_root, "sf0.001"), "requests")
    plan = _plan(ingest.ingest_requests(requests))
    assert plan.count("parseJson") == 1


def test_intervals_shuffle_the_log_once(spark, data_root):
    """Both levels of the scan read the same shuffled rows; the static plan shows it."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        exchanges = _exchanges(_plan(Q.playback_intervals(spark, os.path.join(data_root, "sf0.001"))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    dealt = [e for e in exchanges if "REPARTITION_BY_COL" in e]
    assert len(dealt) == 2 and sum("ReusedExchange" in e for e in dealt) == 1
    assert not any("tsclient" in e for e in exchanges if "ReusedExchange" not in e)

"""Streaming jobs equal their batch jobs after several micro-batches, a stop and a restart."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vidpulse import queries as Q
from vidpulse.operators import decode, ingest
from vidpulse.plans import jobs, storage
from vidpulse.sources.tables import read_table, stream_table
from vidpulse.sources.topics import distinct_records
from vidpulse.streaming import common
from vidpulse.streaming import jobs as SJ


def split_into_files(src: str, folder: str, parts: int, shuffle_seed: int | None = None):
    """Write the rows of one Parquet file as ``parts`` files; returns their paths in order."""
    folder = folder.removeprefix("file:")
    table = pq.read_table(src)
    if shuffle_seed is not None:
        import numpy as np

        order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
        table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.staged")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def land(paths):
    """Make staged files visible to the stream source (renamed into place, as a lander does)."""
    for p in paths:
        os.replace(p, p[: -len(".staged")] + ".parquet")


def _stream(spark, folder, name):
    return stream_table(spark, folder, name, file_glob="*.parquet", max_files_per_trigger=1)


@pytest.fixture()
def space(spark):
    return jobs.run_space(spark, "test_" + uuid.uuid4().hex[:6])


def test_ingest_stream_restart_equals_batch(spark, data_root, space):
    src = os.path.join(data_root, "sf0.01", "requests.parquet")
    folder = space.path("landing")
    files = split_into_files(src, folder, 4, shuffle_seed=7)
    tables = SJ.create_ingest_tables(spark, space.database)
    land(files[:2])
    common.run_until_idle(SJ.start_ingest(_stream(spark, folder, "requests"), tables, space.path("ckpt")))
    land(files[2:])
    common.run_until_idle(SJ.start_ingest(_stream(spark, folder, "requests"), tables, space.path("ckpt")))
    requests = read_table(spark, os.path.join(data_root, "sf0.01"), "requests")
    want = ingest.ingest_requests(requests)
    got = common.read_output(spark, tables.accepted)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
    letters = spark.table(tables.invalid_log).count()
    assert letters == ingest.validated(ingest.admitted(requests)).filter("NOT valid").count()
    assert spark.table(tables.event_log).count() == want.count()


@pytest.mark.parametrize("name,kind", [("raw_messages", "raw"), ("dlq_messages", "dlq")])
def test_decode_stream_restart_and_redelivery(spark, data_root, space, name, kind):
    src = os.path.join(data_root, "odd", f"{name}.parquet")
    folder = space.path("landing")
    files = split_into_files(src, folder, 3)
    # A later file redelivers the records of the first one.
    redelivered = os.path.join(folder.removeprefix("file:"), "part-009.staged")
    pq.write_table(pq.read_table(files[0]), redelivered)
    tables = SJ.create_decode_tables(spark, space.database, kind)
    land(files[:2])
    common.run_until_idle(SJ.start_decode(_stream(spark, folder, name), tables, kind, space.path("ckpt")))
    land(files[2:] + [redelivered])
    common.run_until_idle(SJ.start_decode(_stream(spark, folder, name), tables, kind, space.path("ckpt")))
    records = distinct_records(read_table(spark, os.path.join(data_root, "odd"), name))
    want = decode.decode_raw(records) if kind == "raw" else decode.decode_dlq(records)
    got = common.read_output(spark, tables.output)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)


def test_new_checkpoint_adds_nothing_twice(spark, data_root, space):
    """Redelivered records of an earlier stream stay out, and its output stays, whatever ids the new stream's batches have."""
    src = os.path.join(data_root, "odd", "raw_messages.parquet")
    folder = space.path("landing")
    files = split_into_files(src, folder, 3, shuffle_seed=5)
    tables = SJ.create_decode_tables(spark, space.database, "raw")
    land(files[:2])
    common.run_until_idle(SJ.start_decode(_stream(spark, folder, "raw_messages"), tables, "raw", space.path("one")))
    land(files[2:])
    common.run_until_idle(SJ.start_decode(_stream(spark, folder, "raw_messages"), tables, "raw", space.path("two")))
    records = distinct_records(read_table(spark, os.path.join(data_root, "odd"), "raw_messages"))
    want = decode.decode_raw(records)
    got = common.read_output(spark, tables.output)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
    assert spark.table(tables.log).count() == want.count()


def test_processed_offsets_are_few_ranges(spark, space):
    """Whatever the order in which records arrive, the index ends as one range per run without gaps."""
    index = common.create_offset_index(spark, space.table("offsets"))
    offsets = [(p, o) for p in (0, 1) for o in range(1_999_000, 2_001_000) if o != 2_000_500]
    records = spark.createDataFrame([(p, o, 1, "m") for p, o in offsets], "topic_partition int, topic_offset long, broker_ms long, message string")
    for part in range(3):
        batch = records.filter(F.xxhash64("topic_offset") % 3 <= part).unionByName(records.limit(5))
        common.record_offsets(common.new_records(batch, index), index)
    common.record_offsets(records, index)
    kept = sorted((r.topic_partition, r.first_offset, r.last_offset) for r in spark.table(index).collect())
    assert kept == [(p, a, b) for p in (0, 1) for a, b in ((1_999_000, 2_000_499), (2_000_501, 2_000_999))]
    late = records.limit(1).withColumn("topic_offset", F.lit(2_000_500).cast("long")).unionByName(records)
    assert [r.topic_offset for r in common.new_records(late, index).collect()] == [2_000_500]


def test_decode_batch_replay_is_idempotent(spark, data_root, space):
    records = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_messages")
    tables = SJ.create_decode_tables(spark, space.database, "raw")
    SJ.decode_batch(records, 5, tables, "raw")
    SJ.decode_batch(records, 5, tables, "raw")
    n = distinct_records(records).join(decode.decode_raw(distinct_records(records)).select("topic_partition"), "topic_partition").count()
    assert n > 0
    once = decode.decode_raw(distinct_records(records)).count()
    assert common.read_output(spark, tables.output).count() == once
    assert spark.table(tables.log).count() == once
    SJ.decode_batch(records, 6, tables, "raw")
    assert common.read_output(spark, tables.output).count() == once


def test_session_registry_stream_equals_batch(spark, data_root, space):
    src = os.path.join(data_root, "sf0.01", "requests.parquet")
    folder = space.path("landing")
    files = split_into_files(src, folder, 3, shuffle_seed=3)
    table = space.table("registry")
    land(files[:1])
    common.run_until_idle(SJ.start_session_registry(_stream(spark, folder, "requests"), table, space.path("ckpt")))
    land(files[1:])
    common.run_until_idle(SJ.start_session_registry(_stream(spark, folder, "requests"), table, space.path("ckpt")))
    want = ingest.session_last_seen(read_table(spark, os.path.join(data_root, "sf0.01"), "requests"))
    got = SJ.current_registry(spark, table)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)


def test_dead_letter_rate_stream_equals_batch(spark, data_root, space):
    src = os.path.join(data_root, "odd", "dlq_messages.parquet")
    folder = space.path("landing")
    files = split_into_files(src, folder, 3, shuffle_seed=1)
    counts, index = SJ.create_rate_tables(spark, space.database)
    land(files[:2])
    common.run_until_idle(SJ.start_dead_letter_rate(_stream(spark, folder, "dlq_messages"), counts, index, space.path("ckpt")))
    land(files[2:])
    common.run_until_idle(SJ.start_dead_letter_rate(_stream(spark, folder, "dlq_messages"), counts, index, space.path("ckpt")))
    from vidpulse import config as C
    from vidpulse.functions import timeparts as TP

    rows = decode.decode_dlq(distinct_records(read_table(spark, os.path.join(data_root, "odd"), "dlq_messages")))
    want = rows.groupBy(TP.ts_of(TP.floor_to(F.col("tsserver"), C.HOUR_MS)).alias("hour"), "error_reason").count()
    got = SJ.current_rates(spark, counts)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)


def test_mart_stream_with_late_rows_equals_refresh(spark, data_root, space):
    base = os.path.join(data_root, "sf0.001")
    folder = space.path("landing")
    files = split_into_files(os.path.join(base, "event_log.parquet"), folder, 3, shuffle_seed=11)
    stored = read_table(spark, base, "hourly_video_metrics")
    tables = SJ.create_mart_tables(spark, space.database, stored, space.path("seed"))
    land(files[:2])
    common.run_until_idle(SJ.start_mart_refresh(_stream(spark, folder, "event_log"), tables, space.path("ckpt"),
                                                space.path("merges")))
    land(files[2:])
    common.run_until_idle(SJ.start_mart_refresh(_stream(spark, folder, "event_log"), tables, space.path("ckpt"),
                                                space.path("merges")))
    want = Q.refresh_hourly_video_metrics(spark, base)
    got = storage.read_mart(spark, tables.mart)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)


@pytest.mark.parametrize("name", ["raw_messages", "dlq_messages"])
def test_topic_scan_stream_each_offset_once(spark, data_root, space, name):
    src = os.path.join(data_root, "odd", f"{name}.parquet")
    folder = space.path("landing")
    files = split_into_files(src, folder, 3, shuffle_seed=2)
    out, index = SJ.create_scan_tables(spark, space.database, name)
    land(files[:1])
    common.run_until_idle(SJ.start_topic_scan(_stream(spark, folder, name), out, index, space.path("ckpt")))
    land(files[1:])
    common.run_until_idle(SJ.start_topic_scan(_stream(spark, folder, name), out, index, space.path("ckpt")))
    want = distinct_records(read_table(spark, os.path.join(data_root, "odd"), name))
    got = common.read_output(spark, out)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)


def test_request_scan_as_stream(spark, data_root, space):
    folder = os.path.join(data_root, "sf0.01")
    stream = stream_table(spark, folder, "requests")
    q = stream.writeStream.format("memory").queryName("landed_requests_" + uuid.uuid4().hex[:6]) \
        .option("checkpointLocation", space.path("ckpt")).trigger(availableNow=True).start()
    common.run_until_idle(q)
    got = spark.table(q.name).collect()
    want = Q.request_scan(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_mart_stream_reads_only_days_of_its_sessions(spark, space):
    from tests.helpers import EVENT_SCHEMA
    from vidpulse.schemas import MART_DDL, struct_of

    day = 86_400_000
    tables = SJ.create_mart_tables(spark, space.database, spark.createDataFrame([], struct_of(MART_DDL)), space.path("seed"))
    view = lambda sessid, at: [(at * day + i, at * day + i, sessid, e, v) for i, e, v in ((1, "video_name", "t"), (5, "playing", "5,0"), (900, "ended", "x"))]
    far = 3_472_000  # a day in the year 11476
    for number, rows in enumerate((view("a", 20_000), view("b", 20_040), view("a", 20_020)[:1] + view("c", far), view("b", 20_040))):
        SJ.mart_batch(spark.createDataFrame(rows, EVENT_SCHEMA), number, tables, space.path("merges"))
    rows, days = SJ.touched_rows(spark.createDataFrame(view("b", 20_040), EVENT_SCHEMA), tables)
    assert days == [20_040] and rows.select("sessid").distinct().collect() == [("b",)]
    scans = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line and "tsclient" in line]
    assert scans and all("PartitionFilters: [isnotnull(day" in line and "20241113)" in line for line in scans)
    mart = storage.read_mart(spark, tables.mart).select(F.unix_date(F.to_date("metric_hour")).alias("day"), "attempts")
    assert sorted(map(tuple, mart.collect())) == [(20_000, 1), (20_040, 1), (far, 1)]


def test_mart_stream_keeps_frozen_dates(spark, data_root, space):
    import datetime as dt

    base = os.path.join(data_root, "sf0.001")
    stored = read_table(spark, base, "hourly_video_metrics")
    tables = SJ.create_mart_tables(spark, space.database, stored, space.path("seed"))
    cut = dt.date(2026, 5, 10)
    batch = read_table(spark, base, "event_log")
    SJ.mart_batch(batch, 1, tables, space.path("merges"), frozen_before=cut)
    mart = storage.read_mart(spark, tables.mart)
    before = mart.filter(F.to_date("metric_hour") < F.lit(cut))
    old = stored.filter(F.to_date("metric_hour") < F.lit(cut))
    assert sorted(map(tuple, before.collect()), key=repr) == sorted(map(tuple, old.collect()), key=repr)
    after = mart.filter(F.to_date("metric_hour") >= F.lit(cut))
    want = Q.refresh_hourly_video_metrics(spark, base).filter(F.to_date("metric_hour") >= F.lit(cut))
    assert_same_rows([tuple(r) for r in after.collect()], [tuple(r) for r in want.collect()], after.columns)

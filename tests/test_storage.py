"""Stored layouts, retention and the mart upsert."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import EVENT_SCHEMA
from vidpulse import queries as Q
from vidpulse.operators import reports
from vidpulse.plans import jobs, storage
from vidpulse.schemas import EVENT_COLUMNS, MART_COLUMNS
from vidpulse.sources.tables import read_table

NOW = 1_779_062_400_000  # 2026-05-18 00:00 UTC
CUTOFF = NOW - 7 * 86_400_000


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_layout_round_trip_and_day_pruning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    log = read_table(spark, folder, "event_log")
    rs = jobs.run_space(spark, "layout_test")
    storage.write_layout(log, rs.path("log"), EVENT_COLUMNS, storage.EVENT_LOG_SORT)
    stored = storage.read_layout(spark, rs.path("log"), EVENT_COLUMNS)
    assert sorted(map(tuple, stored.select(*EVENT_COLUMNS).collect())) == sorted(map(tuple, log.collect()))
    q = reports.events_by_type_range(stored, "seek", 1_778_457_600_000, 1_778_544_000_000)
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(day" in plan and "20260511" in plan
    assert q.count() == log.filter((F.col("event") == "seek") & (F.col("tsserver") >= 1_778_457_600_000)
                                   & (F.col("tsserver") < 1_778_544_000_000)).count()


def test_layout_files_are_sorted_within_day(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "event_log")
    rs = jobs.run_space(spark, "sorted_test")
    storage.write_layout(log, rs.path("log"), EVENT_COLUMNS, storage.EVENT_LOG_SORT, partitions=1)
    files = spark.read.parquet(rs.path("log")).withColumn("f", F.input_file_name())
    for f in [r.f for r in files.select("f").distinct().limit(5).collect()]:
        rows = [(r.event, r.tsserver, r.sessid) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows)


def test_retention_boundary(spark):
    rows = [(1, 0, "a", "e", "v"), (1, CUTOFF, "b", "e", "v"), (1, CUTOFF + 999, "c", "e", "v"),
            (1, CUTOFF + 1000, "d", "e", "v"), (1, NOW, "e", "e", "v"), (1, CUTOFF - 86_400_000, "f", "e", "v"),
            (1, CUTOFF + 1000, "d", "e", "v")]
    log = spark.createDataFrame(rows, EVENT_SCHEMA)
    rs = jobs.run_space(spark, "expire_test")
    table = rs.table("event_log")
    jobs.load_log(spark, log, table, "events")
    out = storage.expire_table(spark, table, NOW, 7, rs.path("boundary"))
    kept = sorted(r.sessid for r in spark.table(table).collect())
    assert kept == ["d", "d", "e"]
    assert 19700101 in out["dropped_days"]
    days = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert not any(d.startswith("day=1970") for d in days)


def _mart_row(hour, video, attempts):
    from vidpulse.schemas import MEASURES

    values = {n: (0.0 if t in ("DOUBLE", "FLOAT") else 0) for n, t in MEASURES}
    values["attempts"] = attempts
    return (hour, video, "name", *[values[n] for n in MART_COLUMNS[3:]])


def test_upsert_replaces_recomputed_keys_and_keeps_others(spark):
    from vidpulse.schemas import MART_DDL, struct_of

    h1, h2 = dt.datetime(2026, 5, 10, 10), dt.datetime(2026, 5, 11, 10)
    stored = spark.createDataFrame([_mart_row(h1, "a", 1), _mart_row(h1, "b", 2), _mart_row(h2, "c", 3)],
                                   struct_of(MART_DDL))
    new = spark.createDataFrame([_mart_row(h1, "a", 10), _mart_row(h1, "d", 4)], struct_of(MART_DDL))
    rs = jobs.run_space(spark, "upsert_test")
    table = storage.create_mart(spark, rs.table("mart"))
    jobs.seed_mart(stored, table)
    storage.upsert_mart(spark, table, new, rs.path("merge"))
    got = {(r.metric_hour, r.video_id): r.attempts for r in storage.read_mart(spark, table).collect()}
    assert got == {(h1, "a"): 10, (h1, "b"): 2, (h1, "d"): 4, (h2, "c"): 3}


def test_refresh_keeps_one_row_per_key(spark, data_root):
    out = Q.refresh_hourly_video_metrics(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() == out.select("metric_hour", "video_id").distinct().count()
    stored = read_table(spark, os.path.join(data_root, "sf0.001"), "hourly_video_metrics")
    assert out.join(stored, ["metric_hour", "video_id"], "left_semi").count() == stored.count()


def test_dead_letter_range_reads_only_its_days(spark, data_root):
    from vidpulse.schemas import INVALID_LOG_COLUMNS

    folder = os.path.join(data_root, "sf0.01")
    log = read_table(spark, folder, "invalid_event_log")
    rs = jobs.run_space(spark, "dl_layout_test")
    storage.write_layout(log, rs.path("log"), INVALID_LOG_COLUMNS, storage.INVALID_LOG_SORT)
    stored = storage.read_layout(spark, rs.path("log"), INVALID_LOG_COLUMNS)
    q = reports.errors_by_reason_range(stored, "MALFORMED", 1_778_457_600_000, 1_778_630_400_000)
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(day" in plan and "20260511" in plan and "20260512" in plan
    assert q.count() == log.filter((F.col("error_reason") == "MALFORMED") & (F.col("tsserver") >= 1_778_457_600_000)
                                   & (F.col("tsserver") < 1_778_630_400_000)).count()


def test_session_lookup_skips_files(spark):
    """Files of one day hold ranges of server time; only Bloom filters tell in which ones a session stands."""
    rs, day = jobs.run_space(spark, "bloom_test"), 1_778_457_600_000
    log = spark.range(240_000).select(F.col("id").alias("tsclient"), (F.lit(day) + F.col("id")).alias("tsserver"),
                                      F.md5(F.col("id").cast("string")).alias("sessid"), F.lit("e").alias("event"), F.lit("v").alias("value"))
    storage.write_layout(log, rs.path("log"), EVENT_COLUMNS, storage.EVENT_LOG_SORT, partitions=6)
    jobs.load_log(spark, log.repartition(1), rs.table("log"), "events")
    sessid = log.filter("tsclient = 100000").first().sessid
    for stored in (storage.read_layout(spark, rs.path("log"), EVENT_COLUMNS), spark.table(rs.table("log"))):
        for wanted, least, most in ((sessid, 1, 240_000), ("absent", 0, 0)):
            found = stored.filter(F.col("sessid") == wanted)
            assert len(found.collect()) == least
            scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
            read = scan.metrics().get("numOutputRows").get().value()
            assert read <= most
            if wanted == sessid and "load_id" not in stored.columns:
                assert read <= 80_000


def test_stopped_publish_goes_on(spark):
    """The second part fails after its messages were written; each message still ends in its topic once."""
    rs = jobs.run_space(spark, "publish_test")
    messages = spark.createDataFrame([("raw" if i % 5 else "dlq", f"m{i % 30}") for i in range(100)], "topic string, message string")
    outbox, calls = jobs.store_outbox(messages, rs.path("outbox"), 4), []

    def send(rows, part):
        jobs.publish_messages(rows, rs.path("topics"), part)
        calls.append(part)
        if len(calls) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        jobs.publish_outbox(outbox, rs.table("published"), send)
    assert jobs.publish_outbox(outbox, rs.table("published"), send) == [1, 2, 3]
    assert jobs.publish_outbox(outbox, rs.table("published"), send) == [] and calls == [0, 1, 1, 2, 3]
    sent = spark.read.text(rs.path("topics")).select("topic", "value")
    assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, messages.collect()))

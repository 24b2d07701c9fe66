"""Upkeep jobs on stored logs: what they leave, and what a stop at any point leaves."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import EVENT_SCHEMA
from vidpulse.plans import jobs, rewrites, storage, upkeep
from vidpulse.schemas import EVENT_COLUMNS, INVALID_LOG_DDL

DAY = 86_400_000


def rows_of(df):
    return sorted(map(tuple, df.select(*EVENT_COLUMNS).collect()))


@pytest.fixture()
def log(spark):
    """An event log in six loads over three days, with repeats."""
    rs = jobs.run_space(spark, "upkeep_test")
    table = storage.create_event_log(spark, rs.table("event_log"))
    for load in range(6):
        rows = [(i, (i % 3 + 20_000) * DAY + i, f"s{i % 5}", "eb"[i % 2], f"v{i % 7}") for i in range(load, 60, 4)]
        storage.append_events(spark.createDataFrame(rows, EVENT_SCHEMA), table, load)
    return table


@pytest.mark.parametrize("target", [upkeep.TARGET_BYTES, 4000])
def test_compaction_keeps_rows_and_order(spark, log, target):
    before = rows_of(spark.table(log))
    found = upkeep.compact_log(spark, log, storage.EVENT_LOG_SORT, target)
    assert rows_of(spark.table(log)) == rows_of(rewrites.read_log(spark, log)) == before
    assert len(found) == 3 and sum(f[1] for f in found) == len(before)
    assert all(1 <= after <= files and files > 3 for _, _, files, after in found)
    if target == upkeep.TARGET_BYTES:
        assert all(f[3] == 1 for f in found)
        assert all(f[2] == f[3] == 1 for f in upkeep.compact_log(spark, log, storage.EVENT_LOG_SORT))
    else:
        assert any(f[3] > 1 for f in found)
    ranges = []
    for (path,) in spark.table(log).select("_metadata.file_path").distinct().collect():
        keys = [(r.event, r.tsserver, r.sessid) for r in spark.read.parquet(path).collect()]
        assert keys == sorted(keys)
        ranges.append((keys[0][1] // DAY, keys[0], keys[-1]))
    assert all(a[2] <= b[1] for a, b in zip(sorted(ranges), sorted(ranges)[1:]) if a[0] == b[0])


@pytest.mark.parametrize("stop", ["_set_state", "insert_overwriting_partitions", "drop_partitions"])
@pytest.mark.parametrize("calls", [0, 1])
def test_stop_midway_loses_and_doubles_nothing(spark, log, monkeypatch, stop, calls):
    """The job fails at its first or second call of each step; readers and the next run see whole rows."""
    before, left = rows_of(spark.table(log)), [calls]
    module = rewrites if stop == "_set_state" else storage
    real = getattr(module, stop)

    def failing(*args):
        if left[0] == 0:
            raise InterruptedError
        left[0] -= 1
        return real(*args)

    monkeypatch.setattr(module, stop, failing)
    if stop == "drop_partitions" and calls:
        upkeep.compact_log(spark, log, storage.EVENT_LOG_SORT)
    else:
        with pytest.raises(InterruptedError):
            upkeep.compact_log(spark, log, storage.EVENT_LOG_SORT)
    monkeypatch.undo()
    assert rows_of(rewrites.read_log(spark, log)) == before
    found = upkeep.compact_log(spark, log, storage.EVENT_LOG_SORT)
    assert rows_of(spark.table(log)) == before and all(f[3] == 1 for f in found)


def test_replayed_load_after_compaction(spark, log):
    """A stream that repeats its last micro-batch doesn't double rows that were merged meanwhile."""
    before = rows_of(spark.table(log))
    again = spark.table(log).filter("load_id = 5").select(*EVENT_COLUMNS).collect()
    upkeep.compact_log(spark, log, storage.EVENT_LOG_SORT)
    storage.append_events(spark.createDataFrame(again, EVENT_SCHEMA), log, 5)
    assert rows_of(spark.table(log)) == before


def test_erasing_clients(spark):
    """Addresses, sessions and payloads are made up for the test."""
    rs = jobs.run_space(spark, "erase_test")
    ev, inv = rs.table("event_log"), rs.table("invalid_event_log")
    events = [(1, DAY, "a", "geoip", " 192.0.2.1\n"), (2, 2 * DAY, "a", "e", "v"), (2, 2 * DAY, "a", "e", "v"), (3, DAY, "b", "geoip", "192.0.2.10"),
              (4, DAY, "", "geoip", "192.0.2.1"), (5, DAY, "", "e", "v"), (6, 3 * DAY, "b", "e", "a"), (6, 3 * DAY, "b", "e", "a")]
    letters = [(DAY, "192.0.2.1 ", "u", "r", "x"), (DAY, "ip", "u", "r", '{"sessid":"a"}'), (DAY, "ip", "u", "r", "ab 192.0.2.10"),
               (DAY, "ip", "u", "r", "from 192.0.2.1, b"), (DAY, "ip", "u", "r", "ab 192.0.2.10")]
    jobs.load_log(spark, spark.createDataFrame(events, EVENT_SCHEMA), ev, "events")
    jobs.load_log(spark, spark.createDataFrame(letters, INVALID_LOG_DDL), inv, "dead_letters")
    found = upkeep.erase_clients(spark, ev, inv, ("192.0.2.1",), rs.path("one"))
    assert sorted(map(tuple, found.collect())) == [("event_log", 19700102, 2, 2), ("event_log", 19700103, 2, 0), ("event_log", 19700104, 0, 2),
                                                   ("invalid_event_log", 19700102, 3, 2)]
    assert rows_of(spark.table(ev)) == sorted([events[3], *events[5:]])
    assert [r.raw_payload for r in spark.table(inv).collect()] == ["ab 192.0.2.10"] * 2
    again = upkeep.erase_clients(spark, ev, inv, ("192.0.2.1",), rs.path("two"))
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_backfill_adds_missing_copies_once(spark):
    rs, now = jobs.run_space(spark, "backfill_test"), 20_000 * DAY
    event = lambda i, age=1: (i, now - age * DAY, f"s{i}", "e", "v")
    jobs.load_log(spark, spark.createDataFrame([event(1), event(2), event(2), event(2)], EVENT_SCHEMA), rs.table("log"), "events")
    topic = spark.createDataFrame([event(1), event(1), event(1), event(2), event(3), event(4, 9)], EVENT_SCHEMA)
    found = upkeep.backfill_events(spark, rs.table("log"), topic, now, rs.path("one"))
    assert sorted((r.sessid, r.topic_copies, r.log_copies, r.missing) for r in found.collect()) == [("s1", 3, 1, 2), ("s3", 1, 0, 1)]
    assert rows_of(spark.table(rs.table("log"))) == sorted([event(1)] * 3 + [event(2)] * 3 + [event(3)])
    assert upkeep.backfill_events(spark, rs.table("log"), topic, now, rs.path("two")).isEmpty()

"""Concurrency kept as changes equals the one computed from the whole log."""

import os
import uuid

from pyspark.sql import functions as F

from tests.helpers import events
from vidpulse import queries as Q
from vidpulse.plans import jobs
from vidpulse.sources.tables import read_table
from vidpulse.streaming import audience


def _tables(spark):
    return audience.create_audience_tables(spark, jobs.run_space(spark, "audience_" + uuid.uuid4().hex[:6]).database)


def test_portions_that_cut_through_sessions(spark, data_root):
    """The second portion is loaded twice, and the changes are merged before it is loaded a third time."""
    folder = os.path.join(data_root, "sf0.001")
    log, tables = read_table(spark, folder, "event_log"), _tables(spark)
    expected = sorted(map(tuple, Q.hourly_concurrency(spark, folder).collect()), key=str)
    part = F.pmod(F.xxhash64("sessid", "tsclient"), F.lit(3))
    for number in (0, 1, 1, 2, 2):
        audience.audience_batch(log.filter(part == number), number, tables)
        if number == 2:
            audience.merge_changes(spark, tables.changes, most_loads=1)
    assert sorted(map(tuple, audience.hourly_audience(spark, tables.changes).collect()), key=str) == expected
    loads = spark.table(tables.changes).groupBy("day").agg(F.count_distinct("load_id").alias("n"))
    assert loads.filter("n > 1").isEmpty()


def test_a_late_session_and_a_late_end(spark):
    """Made-up events: b arrives late, then an end that cuts a short, which lowers the peak again."""
    tables, day = _tables(spark), "2026-05-10T10:"
    session = lambda name, start, end: [(day + start, name, "video_name", "T"), (day + start, name, "playing", "0,0"), (day + end, name, "pause", "x")]
    peak = lambda: [(r.active_plays, r.concurrent_plays) for r in audience.hourly_audience(spark, tables.changes).collect()]
    audience.audience_batch(events(spark, session("a", "00:00", "20:00")), 0, tables)
    assert peak() == [(1, 1)]
    audience.audience_batch(events(spark, session("b", "10:00", "15:00")), 1, tables)
    assert peak() == [(2, 2)]
    audience.audience_batch(events(spark, [(day + "05:00", "a", "ended", "x")]), 2, tables)
    assert peak() == [(2, 1)]

"""Laws the mart and the session model keep on whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from vidpulse import queries as Q
from vidpulse.operators import metrics as M
from vidpulse.operators.sessions import SessionModel
from vidpulse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def test_mart_laws(spark, folder):
    m = Q.build_hourly_video_metrics(spark, folder)
    totals = m.agg(*[F.sum(c).alias(c) for c in ("attempts", "plays", "video_start_failures",
                                                  "exit_before_video_start")]).first()
    assert totals.attempts == totals.plays + totals.video_start_failures + totals.exit_before_video_start
    assert m.filter("concurrent_plays > active_plays").count() == 0
    assert m.filter("connection_induced_rebuffering_ratio > rebuffering_ratio + 1e-7").count() == 0
    assert m.filter("rebuffering_ratio < 0 OR rebuffering_ratio > 1").count() == 0
    measures = [c for c in m.columns if c not in ("metric_hour", "video_id", "video_name")]
    assert m.filter(" OR ".join(f"{c} IS NULL OR {c} < 0" for c in measures)).count() == 0
    assert m.filter("length(video_id) > 32 OR length(video_name) > 100").count() == 0
    assert m.count() == m.select("metric_hour", "video_id").distinct().count()


def test_slices_keep_interval_time(spark, folder):
    model = SessionModel(read_table(spark, folder, "event_log"))
    iv = model.intervals.groupBy("sessid", "seq").agg(F.first(F.col("end_ms") - F.col("start_ms")).alias("len"))
    sl = model.slices.groupBy("sessid", "seq").agg(F.sum(F.col("slice_end_ms") - F.col("slice_start_ms")).alias("len"))
    bad = iv.filter("len > 0").join(sl, ["sessid", "seq"], "left").filter(
        sl["len"].isNull() | (iv["len"] != sl["len"]))
    assert bad.count() == 0


def test_watch_time_sums_to_all_playing_time(spark, folder):
    model = SessionModel(read_table(spark, folder, "event_log"))
    total = M.watch_time(model).agg(F.sum("total_minutes")).first()[0]
    playing = model.intervals.filter("state = 'playing'").agg(F.sum(F.col("end_ms") - F.col("start_ms"))).first()[0]
    assert total == pytest.approx(playing / 60000.0)


def test_row_order_does_not_matter(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    log = read_table(spark, folder, "event_log")
    a = M.mart(SessionModel(log)).collect()
    b = M.mart(SessionModel(log.orderBy(F.rand(5)).repartition(7))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_every_request_accounted_for(spark, folder):
    r = Q.ingest_reconciliation(spark, folder)
    assert r.count() == read_table(spark, folder, "requests").count()
    assert r.filter("events_out > 0 AND dead_letters = 1").count() == 0
    assert r.filter("outcome != 'unauthorized' AND events_out = 0 AND dead_letters = 0").count() == 0

"""Reports over the logs and the mart agree with plain Python over small rows made up here."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vidpulse.operators import reports
from vidpulse.plans import jobs
from vidpulse.schemas import MART_DDL, MEASURE_NAMES, TABLE_DDL

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS


def day_of(ms):
    return int((dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).strftime("%Y%m%d"))


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    rows = [(rng.randrange(3 * WEEK_MS), rng.randrange(3 * WEEK_MS), rng.choice(["a", "b", ""]), rng.choice(["playing", "Playing", "stop"]), str(i))
            for i in range(300)]
    edges = [(0, WEEK_MS, "a", "stop", "edge"), (0, WEEK_MS + 1, "a", "stop", "edge"), (WEEK_MS + 1, 0, "a", "stop", "edge")]
    return rows + rows[:20] + rows[:5] + edges


def test_event_reports(spark, events):
    log = spark.createDataFrame(events, TABLE_DDL["event_log"])
    assert {tuple(r) for r in reports.duplicate_event_report(log).collect()} == {(*e, n) for e, n in Counter(events).items() if n > 1}
    skewed = [tuple(r) for r in reports.clock_skew_events(log).collect()]
    assert Counter(skewed) == Counter((*e, e[1] - e[0]) for e in events if abs(e[1] - e[0]) > WEEK_MS)
    volume, sessions = Counter(), defaultdict(set)
    for _, server, session, event, _ in events:
        volume[day_of(server), event] += 1
        sessions[day_of(server), event].add(session)
    assert {tuple(r) for r in reports.event_log_daily_volume(log).collect()} == {(*k, n, len(sessions[k])) for k, n in volume.items()}


def test_dead_letter_counts(spark):
    rows = [(i % 4 * DAY_MS, "ip", "ua", "MALFORMED" if i % 3 else "malformed", None if i % 7 == 0 else f"body {i % 5}") for i in range(60)]
    log = spark.createDataFrame(rows, "tsserver long, gateway_ip string, uadev string, error_reason string, raw_payload string")
    letters, payloads = Counter(), defaultdict(set)
    for server, _, _, reason, payload in rows:
        letters[day_of(server), reason] += 1
        payloads[day_of(server), reason] |= {payload} - {None}
    assert {tuple(r) for r in reports.dead_letter_reason_counts(log).collect()} == {(*k, n, len(payloads[k])) for k, n in letters.items()}


def mart_of(spark, rows):
    """Mart rows from (hour, video, measures by name); other measures are 0."""
    zeros = {name: 0 for name in MEASURE_NAMES}
    flat = spark.createDataFrame([(h, v, *(None if x is None else float(x) for x in (zeros | m).values())) for h, v, m in rows],
                                 "hour long, video_id string, " + ", ".join(f"{n} double" for n in MEASURE_NAMES))
    named = flat.withColumn("metric_hour", F.timestamp_seconds(F.col("hour") * 3600)).withColumn("video_name", F.upper("video_id"))
    fields = spark.createDataFrame([], MART_DDL).schema
    return named.select(*[F.col(f.name).cast(f.dataType) for f in fields])


def hours(df):
    return df.withColumn("metric_hour", F.unix_seconds("metric_hour") / 3600)


def test_newest_rows_and_top_videos(spark):
    rng = random.Random(4)
    rows = [(h, v, {"total_minutes": rng.choice([None, 0, 1, 2, 5])}) for h in range(0, 72, 5) for v in "abcde"]
    mart = mart_of(spark, rows)
    newest = [(r.metric_hour, r.video_id) for r in hours(reports.latest_hours(mart, 7)).collect()]
    assert sorted(newest) == sorted((h, v) for h, v, _ in sorted(rows, key=lambda r: (-r[0], r[1]))[:7])
    minutes = Counter()
    for h, v, m in rows:
        minutes[h // 24, v] += m["total_minutes"] or 0
    expected = set()
    for day in range(3):
        best = sorted("abcde", key=lambda v: (-minutes[day, v], v))[:3]
        expected |= {(dt.date(1970, 1, 1 + day), i + 1, v, v.upper(), float(minutes[day, v])) for i, v in enumerate(best)}
    assert {tuple(r) for r in reports.top_videos_by_watch_time(mart, 3).collect()} == expected


def test_broken_mart_rows(spark):
    mart = mart_of(spark, [
        (1, "fine", {"active_plays": 2, "concurrent_plays": 2, "rebuffering_ratio": 1, "connection_induced_rebuffering_ratio": 1}),
        (1, "null", {"plays": None}),
        (1, "negative", {"total_minutes": -1}),
        (1, "peak", {"active_plays": 1, "concurrent_plays": 2}),
        (1, "range", {"rebuffering_ratio": 1.5}),
        (1, "both", {"rebuffering_ratio": 0.5, "connection_induced_rebuffering_ratio": 1.5}),
    ])
    assert {(r.video_id, r.rule) for r in reports.mart_consistency_check(mart).collect()} == {
        ("null", "null_measure"), ("negative", "negative"), ("peak", "peak_above_active"), ("range", "ratio_range"),
        ("both", "ratio_range"), ("both", "connection_above_total")}


@pytest.mark.parametrize("kind", ["raw", "dlq"])
def test_decoding_counts_in_its_only_pass(spark, kind, scratch_dir):
    """Of 12 offsets, each delivered twice, three hold texts that aren't one object."""
    from vidpulse.plans import storage

    texts = ['{"tsserver": 5, "event": "stop"}'] * 9 + ["{", "[]", '{} {}']
    records = spark.createDataFrame([(0, i, 7, t) for i, t in enumerate(texts)] * 2, TABLE_DDL["raw_messages"])
    create = storage.create_event_log if kind == "raw" else storage.create_invalid_log
    table = create(spark, f"default.decoded_{kind}_{scratch_dir[-8:].replace('-', '_')}")
    rows, counts = jobs.decode_job(records, kind, table, scratch_dir + "/decode")
    assert rows.count() == spark.table(table).count() == 9
    assert counts == {"records": 12, "dropped": 3}

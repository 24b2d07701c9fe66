"""Reads, lookups and volume reports over the event log, the dead-letter log and the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.plans.ordering import global_row_number
from vidpulse.schemas import EVENT_COLUMNS, INVALID_LOG_COLUMNS, MART_COLUMNS, MEASURE_NAMES


def event_log_scan(log: DataFrame) -> DataFrame:
    """Every stored event with its five columns, repeats kept."""
    return log.select(*EVENT_COLUMNS)


def invalid_log_scan(log: DataFrame) -> DataFrame:
    """Reason and payload of every stored dead letter."""
    return log.select("error_reason", "raw_payload")


def _day_bounds(log: DataFrame, from_ms: int, to_ms: int):
    """A predicate on ``day`` matching the range, so a day-partitioned table skips other days."""
    if "day" not in log.columns or to_ms <= from_ms:
        return F.lit(True)
    return F.col("day").between(TP.day_int_of_ms(from_ms), TP.day_int_of_ms(to_ms - 1))


def events_by_type_range(log: DataFrame, name: str, from_ms: int, to_ms: int) -> DataFrame:
    """Events named exactly ``name`` with ``from_ms <= tsserver < to_ms``, repeats kept."""
    cond = (_day_bounds(log, from_ms, to_ms) & (F.col("event") == F.lit(name))
            & (F.col("tsserver") >= F.lit(from_ms)) & (F.col("tsserver") < F.lit(to_ms)))
    return log.filter(cond).select(*EVENT_COLUMNS)


def errors_by_reason_range(log: DataFrame, reason: str, from_ms: int, to_ms: int) -> DataFrame:
    """Dead letters of one exact reason with ``from_ms <= tsserver < to_ms``, repeats kept."""
    cond = (_day_bounds(log, from_ms, to_ms) & (F.col("error_reason") == F.lit(reason))
            & (F.col("tsserver") >= F.lit(from_ms)) & (F.col("tsserver") < F.lit(to_ms)))
    return log.filter(cond).select(*INVALID_LOG_COLUMNS)


def duplicate_event_report(log: DataFrame) -> DataFrame:
    """Full rows stored more than once, with their number of copies."""
    return (log.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def event_log_daily_volume(log: DataFrame) -> DataFrame:
    """Rows and distinct sessions per server day and exact event name."""
    return (log.groupBy(TP.day_int(F.col("tsserver")).alias("day"), "event")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sessid").alias("sessions")))


def dead_letter_reason_counts(log: DataFrame) -> DataFrame:
    """Dead letters and distinct payloads per server day and exact reason.

    Payloads are told apart by their SHA-256 digests, so whole request bodies aren't shuffled.
    """
    payload = F.unhex(F.sha2("raw_payload", 256))
    return (log.groupBy(TP.day_int(F.col("tsserver")).alias("day"), "error_reason")
            .agg(F.count(F.lit(1)).alias("dead_letters"), F.count_distinct(payload).alias("distinct_payloads")))


def clock_skew_events(log: DataFrame, limit_ms: int = C.MAX_CLOCK_SKEW_MS) -> DataFrame:
    """Events whose clocks differ by more than ``limit_ms``; skew_ms = tsserver - tsclient."""
    return (log.filter(~TP.within_skew(F.col("tsclient"), F.col("tsserver"), limit_ms))
            .select(*EVENT_COLUMNS, F.try_subtract(F.col("tsserver"), F.col("tsclient")).alias("skew_ms")))


def ingest_delay_by_hour(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per server hour: events and approximate p50/p95/p99 of tsserver - tsclient."""
    rows = log.filter((F.col("tsserver") > 0) & (F.col("tsclient") > 0)) \
        .withColumn("delay_ms", F.col("tsserver") - F.col("tsclient"))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    out = (rows.groupBy(TP.ts_of(TP.floor_to(F.col("tsserver"), C.HOUR_MS)).alias("hour"))
           .agg(F.count(F.lit(1)).alias("events"), q.alias("q")))
    return out.select("hour", "events", F.col("q")[0].cast("bigint").alias("p50_ms"),
                      F.col("q")[1].cast("bigint").alias("p95_ms"), F.col("q")[2].cast("bigint").alias("p99_ms"))


def daily_active_sessions_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions and devices per server day (HyperLogLog++)."""
    device = F.when(F.col("event") == F.lit(C.DEVICE_EVENT), F.col("value"))
    return (log.groupBy(TP.day_int(F.col("tsserver")).alias("day"))
            .agg(F.approx_count_distinct("sessid", rsd).alias("sessions"),
                 F.approx_count_distinct(device, rsd).alias("devices")))


def video_dimension(log: DataFrame) -> DataFrame:
    """Every non-empty title with its id, stored name, audience and first server time."""
    titles = log.filter((F.col("event") == F.lit(C.TITLE_EVENT)) & (F.col("value") != F.lit("")))
    return (titles.groupBy(F.col("value").alias("title"))
            .agg(F.count_distinct("sessid").alias("sessions"),
                 F.min(F.when(F.col("tsserver") > 0, F.col("tsserver"))).alias("first_seen_ms"))
            .select("title", F.md5(F.encode("title", "UTF-8")).alias("video_id"),
                    F.substring("title", 1, 100).alias("video_name"), "sessions", "first_seen_ms"))


def parse_playing_value(log: DataFrame) -> DataFrame:
    """Each 'playing' row with its value split into a client time and a number."""
    parts = F.split(F.col("value"), ",")
    return (log.filter(F.col("event") == F.lit(C.PLAYING_EVENT))
            .select(*EVENT_COLUMNS, TP.int64_text_or_null(F.get(parts, 0)).alias("play_ms"),
                    TP.play_number(F.col("value")).alias("play_number")))


def busiest_key(df: DataFrame, key: str) -> DataFrame:
    """One-row DataFrame: the ``key`` value with the most rows, ties to the smallest."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc(key)).limit(1).select(key)


def session_timeline(log: DataFrame, sessid: DataFrame | str) -> DataFrame:
    """One session's stored rows in client-time order, ``pos`` from 1.

    ``sessid`` is a value or a one-row DataFrame. Positions are numbered per minute of client
    time and offset by the counts of earlier minutes, so even a session holding a large share
    of the log is spread over many tasks.
    """
    if isinstance(sessid, str):
        rows = log.filter(F.col("sessid") == F.lit(sessid))
    else:
        rows = log.join(F.broadcast(sessid), "sessid", "left_semi")
    order = ["tsclient", "event", "value", "tsserver"]
    numbered = global_row_number(rows.select(*EVENT_COLUMNS), order, "pos", F.coalesce(TP.floor_to(F.col("tsclient"), 60_000), F.col("tsclient")))
    return numbered.select("pos", *EVENT_COLUMNS)


def video_trend(mart: DataFrame, video_id: DataFrame | str, now: dt.datetime, days: int) -> DataFrame:
    """One video's mart rows with ``now - days <= metric_hour < now``, unchanged.

    A ``now`` without a time zone is UTC, whatever zone the process runs in.
    """
    now = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    start = now - dt.timedelta(days=days)
    rows = mart.filter((F.col("metric_hour") >= F.lit(start)) & (F.col("metric_hour") < F.lit(now)))
    if isinstance(video_id, str):
        rows = rows.filter(F.col("video_id") == F.lit(video_id))
    else:
        rows = rows.join(F.broadcast(video_id), "video_id", "left_semi")
    return rows.select(*MART_COLUMNS)


def latest_hours(mart: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest mart rows, ties to the smaller video id (a top-k read)."""
    return mart.orderBy(F.desc("metric_hour"), F.asc("video_id")).limit(n).select(*MART_COLUMNS)


def top_videos_by_watch_time(mart: DataFrame, k: int) -> DataFrame:
    """Per UTC day, the ``k`` videos with the most stored minutes, ranked from 1."""
    from pyspark.sql import Window

    daily = (mart.groupBy(F.to_date("metric_hour").alias("day"), "video_id")
             .agg(F.sum(F.coalesce(F.col("total_minutes"), F.lit(0.0))).alias("minutes"),
                  F.min("video_name").alias("video_name")))
    w = Window.partitionBy("day").orderBy(F.desc("minutes"), F.asc("video_id"))
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("day", "rank", "video_id", "video_name", "minutes")


def mart_consistency_check(mart: DataFrame) -> DataFrame:
    """One row per stored mart row and rule it breaks."""
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for m in MEASURE_NAMES:
        any_null = any_null | F.col(m).isNull()
        any_negative = any_negative | F.coalesce(F.col(m) < 0, F.lit(False))
    rr, cr = F.col("rebuffering_ratio"), F.col("connection_induced_rebuffering_ratio")
    out_of_range = F.coalesce((rr < 0) | (rr > 1), F.lit(False)) | F.coalesce((cr < 0) | (cr > 1), F.lit(False))
    rules = F.array_compact(F.array(
        F.when(any_null, F.lit("null_measure")),
        F.when(any_negative, F.lit("negative")),
        F.when(F.coalesce(F.col("concurrent_plays") > F.col("active_plays"), F.lit(False)), F.lit("peak_above_active")),
        F.when(out_of_range, F.lit("ratio_range")),
        F.when(F.coalesce(cr > rr, F.lit(False)), F.lit("connection_above_total")),
    ))
    return mart.select("metric_hour", "video_id", F.explode(rules).alias("rule"))


def mart_quality_alerts(mart: DataFrame, days: int, min_hours: int, sigmas: float) -> DataFrame:
    """Video hours with a measure far above that video's own level in the ``days`` before.

    The level is the mean of the earlier values plus ``sigmas`` population standard deviations,
    and needs ``min_hours`` of them. Null, NaN and infinite values count as missing. A window
    holds the hours of one video, so it grows with the time span only.
    """
    from pyspark.sql import Window

    def present(name: str, value, cond: str):
        return F.when(F.expr(cond), F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")))

    measures = F.array_compact(F.array(
        present("video_startup_time_avg_ms", F.col("video_startup_time_avg_ms"), "plays > 0"),
        present("rebuffering_ratio", F.col("rebuffering_ratio"), "active_plays > 0"),
        present("start_failure_rate", F.try_divide("video_start_failures", "attempts"), "attempts > 0")))
    rows = mart.select("metric_hour", "video_id", F.inline(measures)).filter(F.abs("value") < F.lit(float("inf")))
    span = Window.partitionBy("video_id", "measure").orderBy(F.unix_micros("metric_hour")).rangeBetween(-days * C.DAY_MS * 1000, -1)
    least, equal = F.min("value").over(span), F.min("value").over(span) == F.max("value").over(span)
    level = rows.select("*", F.count("value").over(span).alias("baseline_hours"),
                        F.when(equal, least).otherwise(F.avg("value").over(span)).alias("baseline_mean"),
                        F.when(equal, F.lit(0.0)).otherwise(F.stddev_pop("value").over(span)).alias("baseline_sd"))
    high = F.col("value") > F.col("baseline_mean") + F.lit(float(sigmas)) * F.col("baseline_sd")
    return level.filter((F.col("baseline_hours") >= min_hours) & high)

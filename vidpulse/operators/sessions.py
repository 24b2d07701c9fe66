"""Viewing sessions, playback intervals and time slices derived from the event log.

Model
-----
Rows more than seven days away from their server time are ignored, repeats of
``(sessid, tsclient, event, value)`` are dropped, and each session is ordered by
``(tsclient, terminal last, event, value)``. The first ``ended`` or ``error`` is the
session's terminal; rows after it are ignored. Each kept row opens an interval up to the
next kept row (at most 30 minutes); intervals carry the playback state and the latest
bitrate and frame rate, and are cut into slices at period boundaries (UTC hours or days).

Scale
-----
A single session (a lobby screen, say) may hold a large share of all rows, so nothing here
funnels a whole session through one task:

* the session summary is a plain ``groupBy(sessid)`` of ``min``/``max`` aggregates, which
  Spark pre-aggregates on the map side;
* positions, next-row times and carried values are computed by a two-level scan: windows
  over ``(sessid, time bucket)`` for the rows, then a window over the small per-bucket table
  for what crosses bucket edges. No group of rows is larger than one session-bucket.

Rows are shuffled once, by ``(sessid, time bucket)``: repeats are dropped, both levels of the
scan run and their results are joined where the rows then are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP

# Width of the time buckets of the two-level scan. Most sessions fall into one or two, so that the
# per-bucket table is much smaller than the rows.
DEFAULT_BUCKET_MS = 1_800_000


def usable_rows(log: DataFrame) -> DataFrame:
    """``(sessid, tsclient, event, value)`` of the rows whose clocks agree within seven days, repeats included."""
    kept = log.filter(TP.within_skew(F.col("tsclient"), F.col("tsserver")) & TP.in_timestamp_range(F.col("tsclient")))
    return kept.select("sessid", "tsclient", "event", "value")


def _is_terminal() -> Column:
    return F.col("event").isin(*C.TERMINAL_EVENTS)


def _first(cond: Column, *fields: Column) -> Column:
    return F.min(F.when(cond, F.struct(*fields)))


def summarize_sessions(rows: DataFrame) -> DataFrame:
    """Per-session facts from :func:`usable_rows`, by aggregation only; repeats change none of them.

    A non-terminal row is kept when its ``tsclient`` is at most the terminal's, so the
    first title, device and playback are kept exactly when they are no later than it.
    """
    ev, ts, val = F.col("event"), F.col("tsclient"), F.col("value")
    agg = rows.groupBy("sessid").agg(
        _first(_is_terminal(), ts.alias("ts"), ev.alias("event"), val.alias("value")).alias("term"),
        _first(ev == F.lit(C.TITLE_EVENT), ts.alias("ts"), val.alias("value")).alias("title_first"),
        _first(ev == F.lit(C.DEVICE_EVENT), ts.alias("ts"), val.alias("value")).alias("device_first"),
        _first(ev == F.lit(C.PLAYING_EVENT), ts.alias("ts"), val.alias("value")).alias("play_first"),
        F.max(ts).alias("max_ts"),
    )
    term = F.col("term")

    def kept(first: str) -> Column:
        return F.col(first).isNotNull() & (term.isNull() | (F.col(first)["ts"] <= term["ts"]))

    out = agg.filter(kept("title_first")).select(
        "sessid",
        F.col("title_first")["value"].alias("title"),
        F.md5(F.encode(F.col("title_first")["value"], "UTF-8")).alias("video_id"),
        F.when(kept("device_first"), F.col("device_first")["value"]).alias("uadev"),
        F.col("title_first")["ts"].alias("attempt_ms"),
        F.when(kept("play_first"), F.col("play_first")["ts"]).alias("start_ms"),
        term["event"].alias("terminal"),
        term["ts"].alias("terminal_ms"),
        F.coalesce(term["ts"], F.col("max_ts")).alias("last_ms"),
        F.when(kept("play_first"), F.col("play_first")["value"]).alias("start_value"),
        term["value"].alias("terminal_value"),
    )
    return out


SUMMARY_COLUMNS = ["sessid", "title", "video_id", "uadev", "attempt_ms", "start_ms", "terminal", "terminal_ms", "last_ms"]


def _interval_rows(rows: DataFrame, bucket_ms: int) -> DataFrame:
    """Level one of the scan: per (session, bucket) positions and carried values of the distinct rows."""
    ev, val = F.col("event"), F.col("value")
    # Only the rows' own columns are shuffled, and the same ones for each use, so that one shuffle serves all.
    dealt = rows.select("sessid", TP.floor_to(F.col("tsclient"), bucket_ms).alias("bucket"), "tsclient", "event", "value") \
        .filter("sessid IS NOT NULL AND bucket IS NOT NULL").repartition("sessid", "bucket")
    staged = dealt.distinct().withColumn("is_term", _is_terminal()).select(
        "sessid", "bucket", "tsclient", "event", "value", "is_term",
        F.when(ev.isin(*C.STATE_EVENTS), ev).alias("state_ev"),
        F.when(ev == F.lit(C.BITRATE_EVENT), TP.decimal_or_null(val)).alias("br_ev"),
        F.when(ev == F.lit(C.FRAMERATE_EVENT), TP.decimal_or_null(val)).alias("fr_ev"),
        F.when(ev.isin(C.SEEK_EVENT, C.PLAYING_EVENT),
               F.struct(ev.alias("event"), F.col("tsclient").alias("ts"),
                        F.when(ev == F.lit(C.PLAYING_EVENT), TP.play_number(val)).alias("number"))).alias("sp_ev"),
    )
    order = [F.col("tsclient"), F.col("is_term"), F.col("event"), F.col("value")]
    w = Window.partitionBy("sessid", "bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return staged.select(
        "sessid", "bucket", "tsclient", "event", "value", "is_term",
        (F.row_number().over(w) - 1).alias("rn"),
        F.lead("tsclient").over(w).alias("next_in_bucket"),
        F.last("state_ev", ignorenulls=True).over(upto).alias("state_b"),
        F.last("br_ev", ignorenulls=True).over(upto).alias("br_b"),
        F.last("fr_ev", ignorenulls=True).over(upto).alias("fr_b"),
        F.last("sp_ev", ignorenulls=True).over(before).alias("sp_before_b"),
        F.coalesce(F.col("sp_ev"), F.last("sp_ev", ignorenulls=True).over(before)).alias("sp_upto_b"),
    )


def _bucket_carry(level1: DataFrame) -> DataFrame:
    """Level two: per (session, bucket) what the earlier and later buckets contribute."""
    key = F.struct("tsclient", "is_term", "event", "value")
    per_bucket = level1.groupBy("sessid", "bucket").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("tsclient").alias("first_ts"),
        F.max_by(F.struct("state_b", "br_b", "fr_b", "sp_upto_b"), key).alias("last"),
    )
    w = Window.partitionBy("sessid").orderBy("bucket")
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        "sessid", "bucket",
        F.coalesce(F.sum("cnt").over(prev), F.lit(0)).alias("seq_off"),
        F.lead("first_ts").over(w).alias("next_bucket_ts"),
        F.last(F.col("last")["state_b"], ignorenulls=True).over(prev).alias("state_c"),
        F.last(F.col("last")["br_b"], ignorenulls=True).over(prev).alias("br_c"),
        F.last(F.col("last")["fr_b"], ignorenulls=True).over(prev).alias("fr_c"),
        F.last(F.col("last")["sp_upto_b"], ignorenulls=True).over(prev).alias("sp_c"),
    )


def build_intervals(rows: DataFrame, sessions: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Kept rows of titled sessions as intervals, with session facts attached.

    Columns: sessid, seq, start_ms, end_ms, state, bitrate_kbps, frame_rate, event, value,
    sp_before (latest earlier seek/playing row), video_id, session_start_ms, start_value.
    Titles and devices stay in the session table; measures join them per video or session.
    """
    level1 = _interval_rows(rows, bucket_ms)
    facts = sessions.select("sessid", "video_id", F.col("start_ms").alias("session_start_ms"),
                            "start_value", "terminal", "terminal_ms", "terminal_value")
    # Session facts go to the small bucket table; the row-level join is on (sessid, bucket),
    # which no single session can skew beyond one bucket.
    carry = _bucket_carry(level1).join(facts, "sessid")
    j = level1.join(carry, ["sessid", "bucket"])
    next_ts = F.coalesce(F.col("next_in_bucket"), F.col("next_bucket_ts"))
    is_terminal_row = F.col("is_term") & (F.col("tsclient") == F.col("terminal_ms")) & \
        (F.col("event") == F.col("terminal")) & (F.col("value") == F.col("terminal_value"))
    kept = F.col("terminal").isNull() | (F.col("tsclient") < F.col("terminal_ms")) | \
        ((F.col("tsclient") == F.col("terminal_ms")) & (~F.col("is_term") | is_terminal_row))
    end = F.when(is_terminal_row | next_ts.isNull(), F.col("tsclient")) \
        .otherwise(F.least(next_ts, F.col("tsclient") + F.lit(C.MAX_INTERVAL_MS)))
    return j.filter(kept).select(
        "sessid", (F.col("seq_off") + F.col("rn")).cast("int").alias("seq"),
        F.col("tsclient").alias("start_ms"), end.alias("end_ms"),
        F.coalesce("state_b", "state_c").alias("state"),
        F.coalesce("br_b", "br_c").alias("bitrate_kbps"),
        F.coalesce("fr_b", "fr_c").alias("frame_rate"),
        "event", "value",
        F.coalesce("sp_before_b", "sp_c").alias("sp_before"),
        "video_id", "session_start_ms", "start_value",
    )


INTERVAL_COLUMNS = ["sessid", "seq", "start_ms", "end_ms", "state", "bitrate_kbps", "frame_rate"]


def cut_slices(intervals: DataFrame, period_ms: int) -> DataFrame:
    """Cut non-empty intervals at multiples of ``period_ms``; map-side, no shuffle.

    Intervals are at most 30 minutes long, shorter than any period, so each gives one or two
    slices. Adds period_ms (slice's period start), slice_start_ms, slice_end_ms, active.
    """
    if C.MAX_INTERVAL_MS > period_ms:
        raise ValueError("period shorter than the longest interval")
    s, e = F.col("start_ms"), F.col("end_ms")
    boundary = TP.floor_to(s, period_ms) + F.lit(period_ms)
    first = F.struct(TP.floor_to(s, period_ms).alias("period_ms"), s.alias("slice_start_ms"),
                     F.least(e, boundary).alias("slice_end_ms"))
    second = F.struct(boundary.alias("period_ms"), boundary.alias("slice_start_ms"), e.alias("slice_end_ms"))
    parts = F.when(e > boundary, F.array(first, second)).otherwise(F.array(first))
    cut = intervals.filter(e > s).select("*", F.inline(parts))
    active = F.col("session_start_ms").isNotNull() & (F.col("slice_start_ms") >= F.col("session_start_ms"))
    return cut.withColumn("active", active)


@dataclass
class SessionModel:
    """Lazily built sessions, intervals and slices of one event log, shared by the measures.

    With ``stage_dir`` set, the sessions and intervals are written there once and read back,
    so the several measures of a mart read compact staged files instead of each replaying the
    scan, deduplication and scan windows, and a lost executor costs a re-read rather than a
    replay of the whole lineage.
    """

    log: DataFrame
    period_ms: int = C.HOUR_MS
    bucket_ms: int = DEFAULT_BUCKET_MS
    stage_dir: str | None = None

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, stored under ``stage_dir`` if there is one."""
        if self.stage_dir is None:
            return df
        path = f"{self.stage_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def rows(self) -> DataFrame:
        return usable_rows(self.log)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.staged(summarize_sessions(self.rows), "sessions")

    @cached_property
    def intervals(self) -> DataFrame:
        return self.staged(build_intervals(self.rows, self.sessions, self.bucket_ms), "intervals")

    @cached_property
    def slices(self) -> DataFrame:
        return cut_slices(self.intervals, self.period_ms)


def session_summary(log: DataFrame) -> DataFrame:
    """One row per titled session: title, id, device, attempt/start/terminal times."""
    return SessionModel(log).sessions.select(*SUMMARY_COLUMNS)


def playback_intervals(log: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per kept row of a titled session: its interval, state, bitrate and frame rate."""
    return SessionModel(log, bucket_ms=bucket_ms).intervals.select(*INTERVAL_COLUMNS)


def hourly_slices(log: DataFrame) -> DataFrame:
    """Intervals cut at UTC hour boundaries of client time, with the active flag."""
    return slice_columns(SessionModel(log).slices)


def slice_columns(sl: DataFrame) -> DataFrame:
    """The published columns of hour slices."""
    return sl.select("sessid", "seq", TP.ts_of(F.col("period_ms")).alias("metric_hour"),
                     "slice_start_ms", "slice_end_ms", "video_id", "state", "bitrate_kbps", "frame_rate", "active")

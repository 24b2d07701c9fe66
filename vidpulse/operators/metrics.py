"""Per-period, per-video audience and quality measures, and the mart that combines them.

The period is a UTC hour for the hourly mart and a UTC day for the daily one; every measure
is computed from sessions and slices of that period (never summed from finer periods).
Each measure is first aggregated to ``(period, video)`` grain; the mart unions these small
contributions and groups them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.operators.sessions import SessionModel
from vidpulse.schemas import MEASURE_NAMES

KEY = ["period_ms", "video_id"]


def _period(ms: Column, model: SessionModel) -> Column:
    return TP.floor_to(ms, model.period_ms)


def _name(title: Column) -> Column:
    return F.substring(title, 1, 100)


def _rounded_mean(total: Column, count: Column) -> Column:
    """Mean of non-negative integers rounded half up, exactly in integer arithmetic."""
    num = total.cast("bigint") * 2 + count
    den = count.cast("bigint") * 2
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def _round_half_up_mean(total: Column, count: Column) -> Column:
    """The rounded mean as INT; a mean beyond its range (24.8 days in ms) is the largest INT."""
    return F.least(_rounded_mean(total, count), F.lit(2**31 - 1)).cast("int")


def _outcome_rows(model: SessionModel) -> DataFrame:
    """One row per counted session event: (period_ms, video_id, video_name, measure flags)."""
    s = model.sessions
    started = F.col("start_ms").isNotNull()
    term = F.col("terminal")
    names = ["attempts", "plays", "ended_plays", "video_start_failures", "video_playback_failures",
             "exit_before_video_start"]
    cases = [
        ("attempts", F.col("attempt_ms"), F.lit(True)),
        ("plays", F.col("start_ms"), started),
        ("ended_plays", F.col("terminal_ms"), started & (term == F.lit(C.ENDED_EVENT))),
        ("video_start_failures", F.col("terminal_ms"), ~started & (term == F.lit(C.ERROR_EVENT))),
        ("video_playback_failures", F.col("terminal_ms"), started & (term == F.lit(C.ERROR_EVENT))),
        ("exit_before_video_start", F.col("last_ms"), ~started & F.coalesce(term != F.lit(C.ERROR_EVENT), F.lit(True))),
    ]
    startup = F.greatest(F.col("start_ms") - F.col("attempt_ms"), F.lit(0))
    empty = F.array().cast("array<struct<m:string,period_ms:bigint,startup_ms:bigint>>")
    # Each session yields up to three rows (attempt, start, end); a generator keeps it one pass.
    parts = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("m"), _period(ms, model).alias("period_ms"),
                              (startup if name == "plays" else F.lit(None).cast("bigint")).alias("startup_ms")))
        for name, ms, cond in cases]))
    rows = s.select("video_id", _name(F.col("title")).alias("video_name"),
                    F.inline(F.coalesce(parts, empty)))
    return rows.select("period_ms", "video_id", "video_name", "startup_ms",
                       *[(F.col("m") == F.lit(n)).cast("int").alias(n) for n in names])


def session_outcomes(model: SessionModel) -> DataFrame:
    """attempts, plays, ended_plays, the two failure counts and exits before start, with the
    startup-time sum of the plays; one row per (period, video) with any count above 0."""
    names = ["attempts", "plays", "ended_plays", "video_start_failures", "video_playback_failures",
             "exit_before_video_start"]
    g = _outcome_rows(model).groupBy(*KEY).agg(
        F.min("video_name").alias("video_name"),
        *[F.sum(n).cast("bigint").alias(n) for n in names],
        F.sum("startup_ms").alias("startup_ms_sum"))
    return g.withColumn("video_startup_time_avg_ms",
                        F.when(F.col("plays") > 0, _round_half_up_mean(F.col("startup_ms_sum"), F.col("plays"))))


def startup_time(model: SessionModel) -> DataFrame:
    """plays and the mean time from attempt to first playback, per period of the start."""
    return session_outcomes(model).filter(F.col("plays") > 0).select(*KEY, "plays", "video_startup_time_avg_ms")


def restart_rows(model: SessionModel) -> DataFrame:
    """Playback rows after the first that follow a seek, with the time since that seek."""
    i = model.intervals
    is_first = (F.col("start_ms") == F.col("session_start_ms")) & (F.col("value") == F.col("start_value"))
    cond = (F.col("event") == F.lit(C.PLAYING_EVENT)) & ~F.coalesce(is_first, F.lit(False)) & \
        (F.col("sp_before")["event"] == F.lit(C.SEEK_EVENT))
    return i.filter(cond).select("sessid", "video_id", "start_ms",
                                 (F.col("start_ms") - F.col("sp_before")["ts"]).alias("restart_ms"))


def restart_time(model: SessionModel) -> DataFrame:
    """restarts and their mean time from seek to playback, per period of the playback."""
    g = restart_rows(model).groupBy(_period(F.col("start_ms"), model).alias("period_ms"), "video_id").agg(
        F.count(F.lit(1)).alias("restarts"), F.sum("restart_ms").alias("restart_ms_sum"))
    return g.withColumn("video_restart_time_avg_ms", _round_half_up_mean(F.col("restart_ms_sum"), F.col("restarts")))


def _length() -> Column:
    return F.col("slice_end_ms") - F.col("slice_start_ms")


def session_periods(model: SessionModel) -> DataFrame:
    """Slices summed per (period, video, session): the shared input of the slice measures.

    Playing and rebuffering times, weighted bitrate and frame-rate sums and the active flag
    of one session in one period. Partial aggregation collapses a long session's slices on
    the map side, so later aggregations see at most one row per session and period.
    """
    ln = _length()
    playing = F.col("state") == F.lit(C.PLAYING_EVENT)
    buffering = F.col("active") & (F.col("state") == F.lit(C.BUFFERING_EVENT))
    # Buffering after a seek is caused by the seek, not by the connection. An interval in
    # buffering state opened by a non-state row (a bitrate change, say) has the same latest
    # earlier seek/playing row as the buffering row that set the state.
    after_seek = F.coalesce(F.col("sp_before")["event"] == F.lit(C.SEEK_EVENT), F.lit(False))

    def total(cond: Column, value: Column = ln) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))

    return model.slices.groupBy(*KEY, "sessid").agg(
        F.max(F.col("active").cast("int")).alias("active"),
        total(playing).cast("bigint").alias("play_ms"),
        total(buffering).cast("bigint").alias("rebuffer_ms"),
        total(buffering & ~after_seek).cast("bigint").alias("connection_rebuffer_ms"),
        total(playing & F.col("bitrate_kbps").isNotNull(), F.col("bitrate_kbps") * ln).cast("double").alias("br_weighted"),
        total(playing & F.col("bitrate_kbps").isNotNull()).cast("bigint").alias("br_ms"),
        total(playing & F.col("frame_rate").isNotNull(), F.col("frame_rate") * ln).cast("double").alias("fr_weighted"),
        total(playing & F.col("frame_rate").isNotNull()).cast("bigint").alias("fr_ms"),
    )


def _slice_totals(model: SessionModel, sp: DataFrame | None = None) -> DataFrame:
    sp = session_periods(model) if sp is None else sp
    g = sp.groupBy(*KEY).agg(
        F.sum("play_ms").alias("play_ms"),
        F.sum(F.when(F.col("active") == 1, F.col("play_ms"))).alias("active_play_ms"),
        F.sum("rebuffer_ms").alias("rebuffer_ms"),
        F.sum("connection_rebuffer_ms").alias("connection_rebuffer_ms"),
        F.sum("br_weighted").alias("br_weighted"), F.sum("br_ms").alias("br_ms"),
        F.sum("fr_weighted").alias("fr_weighted"), F.sum("fr_ms").alias("fr_ms"),
        F.sum("active").alias("active_plays"))
    denom = F.col("active_play_ms") + F.col("rebuffer_ms")
    return g.select(
        *KEY, F.col("play_ms").cast("bigint").alias("play_ms"),
        (F.col("play_ms") / F.lit(60_000.0)).alias("total_minutes"),
        F.coalesce(F.try_divide(F.col("br_weighted"), F.col("br_ms")), F.lit(0.0)).alias("average_bitrate_kbps"),
        F.coalesce(F.try_divide(F.col("fr_weighted"), F.col("fr_ms")), F.lit(0.0)).cast("float").alias("average_frame_rate"),
        F.col("active_play_ms").cast("bigint").alias("active_play_ms"),
        F.col("rebuffer_ms").cast("bigint").alias("rebuffer_ms"),
        F.col("connection_rebuffer_ms").cast("bigint").alias("connection_rebuffer_ms"),
        F.when(denom > 0, F.col("rebuffer_ms") / denom).otherwise(F.lit(0.0)).cast("float").alias("rebuffering_ratio"),
        F.when(denom > 0, F.col("connection_rebuffer_ms") / denom).otherwise(F.lit(0.0)).cast("float")
        .alias("connection_induced_rebuffering_ratio"),
        F.col("active_plays").cast("bigint").alias("active_plays"))


def watch_time(model: SessionModel) -> DataFrame:
    """Playing time with time-weighted bitrate and frame rate, per period with playback."""
    return _slice_totals(model).filter(F.col("play_ms") > 0).select(
        *KEY, "play_ms", "total_minutes", "average_bitrate_kbps", "average_frame_rate")


def rebuffering(model: SessionModel) -> DataFrame:
    """Playing, rebuffering and connection-induced rebuffering time per period with an active slice."""
    return _slice_totals(model).filter(F.col("active_plays") > 0).select(
        *KEY, F.col("active_play_ms").alias("play_ms"), "rebuffer_ms", "connection_rebuffer_ms",
        "rebuffering_ratio", "connection_induced_rebuffering_ratio")


def active_edges(model: SessionModel) -> DataFrame:
    """Where active slices begin (change 1) and end (-1), per period and video."""
    return model.slices.filter(F.col("active")).select(*KEY, F.inline(F.array(
        F.struct(F.col("slice_start_ms").alias("t"), F.lit(1).alias("change")),
        F.struct(F.col("slice_end_ms").alias("t"), F.lit(-1).alias("change")))))


def peak_level(edges: DataFrame, key: list[str], bucket_ms: int = 60_000) -> DataFrame:
    """The highest sum of changes up to any instant ``t``, per key.

    Changes are netted per instant, then the running sum is built in two levels: within each
    minute (a window over at most one row per millisecond of that minute) and across the
    minutes of the key (a window over one row per minute). No window partition grows with the
    number of changes at an instant.
    """
    net = edges.groupBy(*key, TP.floor_to(F.col("t"), bucket_ms).alias("minute"), "t") \
        .agg(F.sum("change").alias("change")).filter(F.col("change") != 0)
    within = Window.partitionBy(*key, "minute").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_minute = net.withColumn("level_in_minute", F.sum("change").over(within)).groupBy(*key, "minute").agg(
        F.sum("change").alias("minute_change"), F.max("level_in_minute").alias("minute_peak"))
    across = Window.partitionBy(*key).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    levels = per_minute.withColumn("before", F.coalesce(F.sum("minute_change").over(across), F.lit(0)))
    return levels.groupBy(*key).agg(F.max(F.col("before") + F.col("minute_peak")).cast("int").alias("peak"))


def peak_concurrency(model: SessionModel) -> DataFrame:
    """Peak number of sessions active at one instant, per period.

    Slices of one session never overlap, so the number of active slices containing an
    instant is the number of distinct sessions.
    """
    return peak_level(active_edges(model), KEY).withColumnRenamed("peak", "concurrent_plays")


def concurrency(model: SessionModel) -> DataFrame:
    """Distinct active sessions and their peak at one instant, per period."""
    active = session_periods(model).filter(F.col("active") == 1).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("active_plays"))
    return active.join(peak_concurrency(model), KEY, "left").select(
        *KEY, "active_plays", F.coalesce(F.col("concurrent_plays"), F.lit(1)).cast("int").alias("concurrent_plays"))


def touches(model: SessionModel, sp: DataFrame | None = None) -> DataFrame:
    """(period, video, session, device) for every session touching a period."""
    sp = session_periods(model) if sp is None else sp
    attempts = model.sessions.select(_period(F.col("attempt_ms"), model).alias("period_ms"), "video_id", "sessid")
    touched = sp.select(*KEY, "sessid").unionByName(attempts).distinct()
    return touched.join(model.sessions.select("sessid", "uadev"), "sessid")


def unique_devices(model: SessionModel, approx_rsd: float | None = None, sp: DataFrame | None = None) -> DataFrame:
    """Touching sessions and their distinct devices per period (attempt or any slice)."""
    dev = F.approx_count_distinct("uadev", approx_rsd) if approx_rsd else F.count_distinct("uadev")
    return touches(model, sp).groupBy(*KEY).agg(F.count(F.lit(1)).alias("sessions"), dev.alias("unique_devices"))


def minutes_ended_play(model: SessionModel, sp: DataFrame | None = None) -> DataFrame:
    """Mean whole-session playing minutes of started sessions that ended, per period of the end."""
    sp = session_periods(model) if sp is None else sp
    s = model.sessions.filter(F.col("start_ms").isNotNull() & (F.col("terminal") == F.lit(C.ENDED_EVENT)))
    play = sp.groupBy("sessid").agg(F.sum("play_ms").alias("session_play_ms"))
    j = s.select("sessid", "video_id", "terminal_ms").join(play, "sessid", "left")
    g = j.groupBy(_period(F.col("terminal_ms"), model).alias("period_ms"), "video_id").agg(
        F.count(F.lit(1)).alias("ended_plays"),
        F.coalesce(F.sum("session_play_ms"), F.lit(0)).alias("play_ms_sum"))
    return g.select(*KEY, "ended_plays",
                    (F.col("play_ms_sum") / F.col("ended_plays") / F.lit(60_000.0)).alias("minutes_ended_play"))


_MART_TYPES = dict([(n, t) for n, t in [
    ("attempts", "bigint"), ("plays", "bigint"), ("active_plays", "bigint"), ("ended_plays", "bigint"),
    ("concurrent_plays", "int"), ("unique_devices", "bigint"), ("total_minutes", "double"),
    ("minutes_ended_play", "double"), ("video_startup_time_avg_ms", "int"), ("video_restart_time_avg_ms", "int"),
    ("video_start_failures", "bigint"), ("video_playback_failures", "bigint"), ("exit_before_video_start", "bigint"),
    ("average_bitrate_kbps", "double"), ("rebuffering_ratio", "float"),
    ("connection_induced_rebuffering_ratio", "float"), ("average_frame_rate", "float")]])


def video_names(model: SessionModel) -> DataFrame:
    """One row per video: its stored name (the title's first 100 characters)."""
    return model.sessions.groupBy("video_id").agg(F.min(_name(F.col("title"))).alias("video_name"))


def mart(model: SessionModel) -> DataFrame:
    """All 17 measures per (period_ms, video_id, video_name); 0 where a measure has no row.

    Each contribution is already at (period, video) grain, so the mart is one union and one
    small aggregation; names come from a one-row-per-video table. Three measures share the
    per-session sums, which are stored once where the model is.
    """
    sp = model.staged(session_periods(model), "session-periods")
    contributions = [
        session_outcomes(model).drop("startup_ms_sum", "video_name"),
        restart_time(model).select(*KEY, "video_restart_time_avg_ms"),
        _slice_totals(model, sp).select(*KEY, "total_minutes", "average_bitrate_kbps", "average_frame_rate",
                                        "rebuffering_ratio", "connection_induced_rebuffering_ratio", "active_plays"),
        peak_concurrency(model),
        unique_devices(model, sp=sp).select(*KEY, "unique_devices"),
        minutes_ended_play(model, sp).select(*KEY, "minutes_ended_play"),
    ]
    u = contributions[0]
    for c in contributions[1:]:
        u = u.unionByName(c, allowMissingColumns=True)
    grouped = u.groupBy(*KEY).agg(*[F.max(n).alias(n) for n in MEASURE_NAMES])
    out = grouped.join(video_names(model), "video_id")
    return out.select(*KEY, "video_name",
                      *[F.coalesce(F.col(n), F.lit(0)).cast(_MART_TYPES[n]).alias(n) for n in MEASURE_NAMES])


def device_class() -> Column:
    """The text before the first '/' of a session's device; '' without one."""
    return F.coalesce(F.when(F.instr(F.col("uadev"), "/") > 0, F.substring_index("uadev", "/", 1)), F.lit(""))


def device_quality(model: SessionModel) -> DataFrame:
    """Sessions, plays, mean startup time and rebuffering ratio per period and device class.

    The class is the text before the first '/' of the session's device ('' without one). A
    session counts in a period in which it was attempted or started or has a slice.
    """
    s = model.sessions
    startup = F.greatest(F.col("start_ms") - F.col("attempt_ms"), F.lit(0)).alias("startup_ms")
    none = F.lit(None).cast("bigint")
    attempts = s.filter("attempt_ms is not null").select(
        _period(F.col("attempt_ms"), model).alias("period_ms"), "sessid", none.alias("startup_ms"), none.alias("active_play_ms"), none.alias("rebuffer_ms"))
    plays = s.filter("start_ms is not null").select(
        _period(F.col("start_ms"), model).alias("period_ms"), "sessid", startup, none.alias("active_play_ms"), none.alias("rebuffer_ms"))
    sliced = session_periods(model).select(
        "period_ms", "sessid", none.alias("startup_ms"), F.when(F.col("active") == 1, F.col("play_ms")).alias("active_play_ms"), "rebuffer_ms")
    per_session = attempts.unionByName(plays).unionByName(sliced).groupBy("period_ms", "sessid").agg(
        *[F.sum(c).alias(c) for c in ("startup_ms", "active_play_ms", "rebuffer_ms")])
    g = per_session.join(s.select("sessid", device_class().alias("device_class")), "sessid").groupBy("period_ms", "device_class").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("startup_ms").alias("plays"), F.sum("startup_ms").alias("total"),
        F.coalesce(F.sum("active_play_ms"), F.lit(0)).alias("play_ms"), F.coalesce(F.sum("rebuffer_ms"), F.lit(0)).alias("rebuffer_ms"))
    time = F.col("play_ms") + F.col("rebuffer_ms")
    mean = F.when(F.col("plays") > 0, _rounded_mean(F.col("total"), F.col("plays"))).otherwise(F.lit(0))
    return g.select("period_ms", "device_class", "sessions", "plays", mean.cast("bigint").alias("startup_time_avg_ms"),
                    F.when(time > 0, F.col("rebuffer_ms") / time).otherwise(F.lit(0.0)).cast("float").alias("rebuffering_ratio"))


def session_lengths(model: SessionModel) -> DataFrame:
    """Per UTC day of the start and video, approximate quantiles of the minutes that started sessions play."""
    started = model.sessions.filter("start_ms is not null").select("sessid", "video_id", "title", "start_ms")
    length = F.col("end_ms") - F.col("start_ms")
    played = model.intervals.filter(F.col("state") == F.lit(C.PLAYING_EVENT)).groupBy("sessid").agg(F.sum(length).alias("ms"))
    minutes = F.coalesce(F.col("ms"), F.lit(0)) / F.lit(60_000.0)
    rows = started.join(played, "sessid", "left").select(
        F.to_date(TP.ts_of(F.col("start_ms"))).alias("metric_day"), "video_id", _name(F.col("title")).alias("video_name"), minutes.alias("minutes"))
    g = rows.groupBy("metric_day", "video_id").agg(
        F.min("video_name").alias("video_name"), F.count(F.lit(1)).alias("plays"),
        F.percentile_approx("minutes", [0.25, 0.5, 0.75, 0.95], 10_000).alias("q"))
    return g.select("metric_day", "video_id", "video_name", "plays",
                    *[F.col("q")[i].alias(f"p{q}_minutes") for i, q in enumerate((25, 50, 75, 95))])


def _session_totals(model: SessionModel) -> DataFrame:
    """Per session with slices: playing time, active playing time and rebuffering time over all its slices."""
    return session_periods(model).groupBy("sessid").agg(
        F.sum("play_ms").alias("play_ms"), F.sum(F.when(F.col("active") == 1, F.col("play_ms"))).alias("active_play_ms"),
        F.sum("rebuffer_ms").alias("rebuffer_ms"))


def error_causes(model: SessionModel) -> DataFrame:
    """Per UTC day and reported error, the sessions it stopped before and after playback began."""
    failed = model.sessions.filter(F.col("terminal") == F.lit(C.ERROR_EVENT))
    started = F.col("start_ms").isNotNull()
    return failed.groupBy(F.to_date(TP.ts_of(F.col("terminal_ms"))).alias("metric_day"), F.col("terminal_value").alias("error_value")).agg(
        F.count_if(~started).alias("video_start_failures"), F.count_if(started).alias("video_playback_failures"),
        F.count_distinct("video_id").alias("videos"), F.count_distinct("uadev").alias("devices"))


def rebuffering_effect(model: SessionModel) -> DataFrame:
    """Per video, how watched minutes go with the rebuffering ratio over its started sessions.

    ``correlation`` and ``minutes_per_point`` (change in minutes per percentage point of rebuffering)
    are null when all ratios are equal; when only the minutes are equal, they are null and 0.
    """
    started = model.sessions.filter("start_ms is not null").select("sessid", "video_id", _name(F.col("title")).alias("video_name"))
    busy = F.col("active_play_ms") + F.col("rebuffer_ms")
    rows = started.join(_session_totals(model), "sessid", "left").select(
        "video_id", "video_name", (F.coalesce("play_ms", F.lit(0)) / F.lit(60_000.0)).alias("minutes"),
        F.when(busy > 0, F.col("rebuffer_ms") / busy).otherwise(F.lit(0.0)).alias("ratio"))
    g = rows.groupBy("video_id").agg(
        F.min("video_name").alias("video_name"), F.count(F.lit(1)).alias("plays"),
        F.avg("minutes").alias("mean_minutes"), F.avg("ratio").alias("mean_ratio"),
        F.covar_pop("ratio", "minutes").alias("covariance"), F.stddev_pop("ratio").alias("sd_ratio"), F.stddev_pop("minutes").alias("sd_minutes"),
        (F.min("ratio") < F.max("ratio")).alias("ratios_differ"), (F.min("minutes") < F.max("minutes")).alias("minutes_differ"))
    correlation = F.try_divide(F.col("covariance"), F.col("sd_ratio") * F.col("sd_minutes"))
    slope = F.try_divide(F.col("covariance"), F.col("sd_ratio") * F.col("sd_ratio")) / F.lit(100.0)
    return g.select("video_id", "video_name", "plays", "mean_minutes", "mean_ratio",
                    F.when(F.col("ratios_differ") & F.col("minutes_differ"), F.round(correlation, 6)).alias("correlation"),
                    F.when(F.col("ratios_differ"), F.when(F.col("minutes_differ"), F.round(slope, 6)).otherwise(F.lit(0.0))).alias("minutes_per_point"))


def release_quality(model: SessionModel, releases: DataFrame) -> DataFrame:
    """Attempts, failures, startup time and rebuffering per UTC day of the attempt and player release.

    ``releases`` has one row (sessid, release) per session; sessions without one count under ''.
    """
    failed, started = F.col("terminal") == F.lit(C.ERROR_EVENT), F.col("start_ms").isNotNull()
    startup = F.when(started, F.greatest(F.col("start_ms") - F.col("attempt_ms"), F.lit(0)))
    rows = model.sessions.join(releases, "sessid", "left").join(_session_totals(model), "sessid", "left")
    g = rows.groupBy(F.to_date(TP.ts_of(F.col("attempt_ms"))).alias("metric_day"), F.coalesce("release", F.lit("")).alias("release")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(started).alias("plays"),
        F.count_if(~started & failed).alias("video_start_failures"), F.count_if(started & failed).alias("video_playback_failures"),
        F.sum(startup).alias("startup_ms"), F.coalesce(F.sum("active_play_ms"), F.lit(0)).alias("play_ms"),
        F.coalesce(F.sum("rebuffer_ms"), F.lit(0)).alias("rebuffer_ms"))
    busy = F.col("play_ms") + F.col("rebuffer_ms")
    mean = F.when(F.col("plays") > 0, _rounded_mean(F.col("startup_ms"), F.col("plays"))).otherwise(F.lit(0))
    return g.select("metric_day", "release", "attempts", "plays", "video_start_failures", "video_playback_failures",
                    mean.cast("bigint").alias("startup_time_avg_ms"),
                    F.when(busy > 0, F.col("rebuffer_ms") / busy).otherwise(F.lit(0.0)).cast("float").alias("rebuffering_ratio"))

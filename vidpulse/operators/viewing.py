"""Reports on what is watched and delivered, and on what failing sessions have in common."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.operators import metrics as M
from vidpulse.operators.sessions import SessionModel

SLOT_MS = 300_000
MINUTE_MS = 60_000
# Positions in a video from this second on are taken for clock times or errors.
LONGEST_VIDEO_S = 86_400
TRAITS = ("network", "device_class", "video_id")


def _cut(rows: DataFrame, start: Column, end: Column, length: int) -> DataFrame:
    """``rows`` once per span of ``length`` ms that [start, end) overlaps: adds piece (at, start_ms, end_ms)."""
    spans = F.sequence(TP.floor_div(start, length), TP.floor_div(end - 1, length))
    pieces = F.transform(spans, lambda i: F.struct((i * length).alias("at"), F.greatest(start, i * length).alias("start_ms"),
                                                   F.least(end, (i + 1) * length).alias("end_ms")))
    return rows.withColumn("piece", F.explode(pieces))


def delivered_traffic(model: SessionModel) -> DataFrame:
    """Per five minutes of client time, the sessions playing, their peak, the mean traffic, and its month's 95th percentile.

    The percentile counts all five-minute slots of the UTC month, those without playback as 0.
    """
    playing = model.intervals.filter((F.col("state") == F.lit(C.PLAYING_EVENT)) & (F.col("bitrate_kbps") > 0) & (F.col("end_ms") > F.col("start_ms")))
    rows = _cut(playing.select("sessid", "start_ms", "end_ms", "bitrate_kbps"), F.col("start_ms"), F.col("end_ms"), SLOT_MS)
    rows = rows.select("sessid", "bitrate_kbps", F.col("piece.at").alias("slot_ms"), "piece.start_ms", "piece.end_ms")
    per_session = rows.groupBy("slot_ms", "sessid").agg(F.sum(F.col("bitrate_kbps") * (F.col("end_ms") - F.col("start_ms"))).alias("kbit"))
    slots = per_session.groupBy("slot_ms").agg(F.count(F.lit(1)).alias("sessions"), (F.sum("kbit") / SLOT_MS / 1000).alias("mean_mbps"))
    edges = rows.select("slot_ms", F.inline(F.array(F.struct(F.col("start_ms").alias("t"), F.lit(1).alias("change")),
                                                    F.struct(F.col("end_ms").alias("t"), F.lit(-1).alias("change")))))
    slots = slots.join(M.peak_level(edges, ["slot_ms"]), "slot_ms").withColumn("slot", TP.ts_of(F.col("slot_ms")))

    month = F.trunc(F.to_date("slot"), "month")
    of_month = Window.partitionBy("month")  # at most 8,928 slots
    in_month = F.dayofmonth(F.last_day("month")) * (C.DAY_MS // SLOT_MS)
    place = F.ceil(in_month * 95 / 100) - (in_month - F.count(F.lit(1)).over(of_month))
    ranked = slots.withColumn("month", month).withColumn("place", place).withColumn(
        "rank", F.row_number().over(of_month.orderBy("mean_mbps", "slot")))
    billed = F.max(F.when(F.col("rank") == F.col("place"), F.col("mean_mbps"))).over(of_month)
    return ranked.select("slot", "sessions", F.col("peak").alias("peak_sessions"), "mean_mbps",
                         F.coalesce(billed, F.lit(0.0)).alias("month_p95_mbps"))


def video_watch_map(model: SessionModel) -> DataFrame:
    """Per minute of each video, the sessions that played it and for how long, repeated viewing included.

    A session's position follows from its latest 'playing' event, which says where in the video it began.
    """
    own = F.col("event") == F.lit(C.PLAYING_EVENT)
    number = F.when(own, TP.play_number(F.col("value"))).otherwise(F.col("sp_before.number"))
    since = F.when(own, F.col("start_ms")).otherwise(F.col("sp_before.ts"))
    playing = model.intervals.filter((F.col("state") == F.lit(C.PLAYING_EVENT)) & (F.col("end_ms") > F.col("start_ms")))
    placed = playing.withColumn("number", number).filter((F.col("number") >= 0) & (F.col("number") < LONGEST_VIDEO_S)).select(
        "sessid", "video_id", (F.round(F.col("number") * 1000).cast("bigint") + F.col("start_ms") - since).alias("begin"),
        (F.col("end_ms") - F.col("start_ms")).alias("length"))
    rows = _cut(placed, F.col("begin"), F.col("begin") + F.col("length"), MINUTE_MS)
    minute, watched = TP.floor_div(F.col("piece.at"), MINUTE_MS), F.col("piece.end_ms") - F.col("piece.start_ms")
    per_session = rows.groupBy("video_id", minute.alias("video_minute"), "sessid").agg(F.sum(watched).alias("ms"))
    minutes = per_session.groupBy("video_id", "video_minute").agg(F.count(F.lit(1)).alias("viewers"), F.sum("ms").alias("watched_ms"))
    videos = model.sessions.groupBy("video_id").agg(F.min(F.substring("title", 1, 100)).alias("video_name"), F.count("start_ms").alias("started"))
    return minutes.join(videos, "video_id").select("video_id", "video_minute", "video_name", "viewers", "watched_ms",
                                                   (F.col("viewers") / F.col("started")).alias("viewer_share"))


def session_traits(model: SessionModel) -> DataFrame:
    """One row per session: metric_day of its attempt, its network, device class and video, and whether it failed."""
    located = model.rows.filter(F.col("event") == F.lit(C.CLIENT_IP_EVENT)).select("sessid", "tsclient", "value")
    address = located.join(model.sessions.select("sessid", "terminal_ms"), "sessid").filter("terminal_ms IS NULL OR tsclient <= terminal_ms")
    address = address.groupBy("sessid").agg(F.min(F.struct("tsclient", "value"))["value"].alias("address"))
    network = F.coalesce(F.regexp_extract("address", r"(?s)^(.*)[.:]", 1), F.lit(""))
    return model.sessions.join(address, "sessid", "left").select(
        F.to_date(TP.ts_of(F.col("attempt_ms"))).alias("metric_day"), network.alias("network"), M.device_class().alias("device_class"), "video_id",
        F.coalesce(F.col("terminal") == F.lit(C.ERROR_EVENT), F.lit(False)).alias("failed"))


def failure_hotspots(model: SessionModel, factor: float = 1.5, min_sessions: int = 5) -> DataFrame:
    """Groups of sessions with one, two or three traits in common that fail at least ``factor`` times as often as all of their day.

    A group within a wider hot group of the day isn't listed. Traits that a group leaves open are null.
    """
    counts = [F.sum("sessions").alias("sessions"), F.sum("failures").alias("failures")]
    cells = session_traits(model).groupBy("metric_day", *TRAITS).agg(F.count(F.lit(1)).alias("sessions"), F.count_if("failed").alias("failures"))
    days = cells.groupBy("metric_day").agg(F.sum("sessions").alias("day_sessions"), F.sum("failures").alias("day_failures"))
    # Bit i of ``fixed`` says that a group fixes trait i; the key holds '' for the others.
    key = ["metric_day", "fixed", *TRAITS]
    fixes = lambda column, i: F.getbit(F.col(column), F.lit(i)) == 1
    groups = cells.withColumn("fixed", F.explode(F.sequence(F.lit(1), F.lit(7))))
    groups = groups.select("metric_day", "fixed", *[F.when(fixes("fixed", i), F.col(t)).otherwise("").alias(t) for i, t in enumerate(TRAITS)],
                           "sessions", "failures").groupBy(*key).agg(*counts).join(days, "metric_day")
    ratio, exact = Fraction(str(factor)), lambda name: F.col(name).cast("decimal(15,0)")
    often = exact("failures") * exact("day_sessions") * ratio.denominator >= exact("day_failures") * exact("sessions") * ratio.numerator
    hot = groups.filter((F.col("sessions") >= min_sessions) & (F.col("failures") > 0) & often)
    wider = F.filter(F.sequence(F.lit(1), F.lit(6)), lambda m: (m.bitwiseAND(F.col("fixed")) == m) & (m != F.col("fixed")))
    narrow = hot.select(*key, F.explode(wider).alias("wider"))
    narrow = narrow.select(*[F.col(c).alias(f"own_{c}") for c in key], "metric_day", F.col("wider").alias("fixed"),
                           *[F.when(fixes("wider", i), F.col(t)).otherwise("").alias(t) for i, t in enumerate(TRAITS)])
    within = narrow.join(hot.select(*key), key, "left_semi").select(*[F.col(f"own_{c}").alias(c) for c in key]).distinct()
    return hot.join(within, key, "left_anti").select(
        "metric_day", *[F.when(fixes("fixed", i), F.col(t)).alias(t) for i, t in enumerate(TRAITS)],
        "sessions", "failures", "day_sessions", "day_failures")

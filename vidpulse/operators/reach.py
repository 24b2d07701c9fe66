"""Distinct devices over any range of days, from stored sketches.

A sketch of a video's devices in an hour takes up to 16 KB, however many devices there are, and sketches
combine: the devices of any range of hours are counted from their union, with a standard error
of 0.8 % (small counts are exact). They keep their answers when the events themselves have expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import timeparts as TP
from vidpulse.operators import metrics as M
from vidpulse.operators.sessions import SessionModel

# Base-2 logarithm of a sketch's number of registers.
SKETCH_SIZE = 14


def device_sketches(model: SessionModel) -> DataFrame:
    """The devices of the sessions that touched a video in each hour, as sketches."""
    sketches = M.touches(model).groupBy(*M.KEY).agg(F.hll_sketch_agg("uadev", SKETCH_SIZE).alias("devices"))
    return sketches.join(M.video_names(model), "video_id").select(
        TP.ts_of(F.col("period_ms")).alias("metric_hour"), "video_id", "video_name", "devices")


def video_reach(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per day and video with a sketch, the distinct devices within the last days: ``devices_<n>d`` for each span."""
    daily = sketches.groupBy(F.to_date("metric_hour").alias("metric_day"), "video_id").agg(
        F.min("video_name").alias("video_name"), F.hll_union_agg("devices").alias("devices"))
    days = Window.partitionBy("video_id").orderBy(F.unix_date("metric_day"))
    reached = {f"devices_{n}d": F.hll_sketch_estimate(F.hll_union_agg("devices").over(days.rangeBetween(1 - n, 0))) for n in spans}
    return daily.select("metric_day", "video_id", "video_name", *(c.alias(name) for name, c in reached.items()))

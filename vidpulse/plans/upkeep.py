"""Upkeep of the stored logs: merging small files, erasing clients' data, and filling gaps.

Every job can stop at any point and be started again: rows are replaced in one step
(:mod:`vidpulse.plans.rewrites`), and what is left to do is found from the stored logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.plans import rewrites, storage
from vidpulse.schemas import EVENT_COLUMNS, INVALID_LOG_COLUMNS

TARGET_BYTES = 128 << 20
COMPACTION_DDL = "log STRING, day INT, rows BIGINT, files_before BIGINT, files_after BIGINT"
# Runs of characters that addresses and session ids consist of.
WORD_PATTERN = r"[0-9A-Za-z.:_-]+"


def files_by_day(spark: SparkSession, table: str) -> dict[int, tuple[int, int, int]]:
    """Per day of a log: its rows, data files and their bytes. Only file footers are read."""
    files = spark.table(table).groupBy("day", "_metadata.file_path", "_metadata.file_size").count()
    days = files.groupBy("day").agg(F.sum("count"), F.count(F.lit(1)), F.sum("file_size"))
    return {row[0]: (row[1], row[2], row[3]) for row in days.collect()}


def compact_log(spark: SparkSession, table: str, sort: list[str], target_bytes: int = TARGET_BYTES) -> list[tuple]:
    """Merge the files of each day into as few as ``target_bytes`` allows, in the log's sort order.

    Days smaller than that are written together, one file each. A larger day is cut at quantiles of the
    sort order, so its files hold ranges that don't overlap. Days of one file are left alone. Returns
    ``(day, rows, files before, files after)`` per day.
    """
    rewrites.finish_rewrite(spark, table)
    before = files_by_day(spark, table)
    small = [day for day, (_, files, size) in before.items() if files > 1 and size < target_bytes and day is not None]
    large = {day: min(files, -(-size // target_bytes)) for day, (_, files, size) in before.items()
             if files > 1 and size >= target_bytes and day is not None}
    loads = [p for p in storage.partitions_of(spark, table) if p[0] in large or p[0] in small]
    if not loads:
        return [(day, rows, files, files) for day, (rows, files, _) in before.items()]
    loads = spark.createDataFrame(loads, "day INT, load_id BIGINT")
    # Only what stands in the listed loads is merged; rows appended meanwhile keep their own partitions.
    rows = rewrites.read_log(spark, table).join(F.broadcast(loads), ["day", "load_id"], "left_semi").drop("load_id")
    merged = [rows.filter(F.col("day") == day).repartitionByRange(parts, *sort).sortWithinPartitions("day", *sort)
              for day, parts in large.items()]
    if small:
        merged.append(rows.filter(F.col("day").isin(small)).repartition(len(small), "day").sortWithinPartitions("day", *sort))
    rewrites.replace_partitions(table, loads, *merged)
    after = files_by_day(spark, table)
    return [(day, after[day][0], files, after[day][1]) for day, (_, files, _) in before.items()]


def _without(spark: SparkSession, table: str, sort: list[str], erased: DataFrame, report: str) -> DataFrame:
    """Rewrite the partitions of a log that hold erased rows; returns day, rows_erased and rows_left.

    ``erased`` is the log with its columns, day, load_id and the flag ``erase``.
    """
    counts = erased.groupBy("day", "load_id").agg(F.count_if("erase").alias("rows_erased"), F.count_if(~F.col("erase")).alias("rows_left"))
    counts.write.mode("errorifexists").parquet(report)
    counts = spark.read.parquet(report)
    touched = counts.filter("rows_erased > 0").select("day", "load_id")
    if not touched.isEmpty():
        kept = erased.join(touched, ["day", "load_id"], "left_semi").filter(~F.col("erase")).drop("erase", "load_id")
        rewrites.replace_partitions(table, touched, kept.hint("rebalance", "day").sortWithinPartitions("day", *sort))
    return counts.groupBy("day").agg(F.sum("rows_erased").alias("rows_erased"), F.sum("rows_left").alias("rows_left"))


def erase_clients(spark: SparkSession, event_log: str, invalid_log: str, addresses: tuple[str, ...], scratch: str) -> DataFrame:
    """Erase the sessions seen at ``addresses`` from both logs: log, day, rows_erased, rows_left.

    The event log says which sessions these are, so it is rewritten last: a job that stopped before
    still finds them when it is started again.
    """
    for table in (event_log, invalid_log):
        rewrites.finish_rewrite(spark, table)

    def listed(column: str) -> Column:
        return F.coalesce(F.btrim(column, F.lit(TP.WHITE_SPACE)).isin(*addresses), F.lit(False))

    events, letters = rewrites.read_log(spark, event_log), rewrites.read_log(spark, invalid_log)
    located = (F.col("event") == C.CLIENT_IP_EVENT) & listed("value")
    sessions = events.filter(located).filter("sessid != ''").select("sessid").distinct()
    sessions.write.mode("errorifexists").parquet(scratch + "/sessions")
    sessions = spark.read.parquet(scratch + "/sessions")

    # Payloads are known by their digests, so that words and matches travel without them.
    digest = F.sha2(F.col("raw_payload"), 256)
    words = letters.select(digest.alias("digest"), F.explode(F.array_distinct(F.regexp_extract_all("raw_payload", F.lit(f"({WORD_PATTERN})")))).alias("word"))
    sought = sessions.toDF("word").unionByName(spark.createDataFrame([(a,) for a in addresses], "word STRING"))
    named = words.join(sought, "word", "left_semi").select("digest").distinct().withColumn("named", F.lit(True))
    letters = letters.withColumn("digest", digest).join(named, "digest", "left").withColumn(
        "erase", listed("gateway_ip") | F.coalesce("named", F.lit(False)))
    letters = letters.select(*INVALID_LOG_COLUMNS, "day", "load_id", "erase")
    found = [_without(spark, invalid_log, storage.INVALID_LOG_SORT, letters, scratch + "/letters").withColumn("log", F.lit("invalid_event_log"))]

    events = events.join(sessions.withColumn("gone", F.lit(True)), "sessid", "left").withColumn(
        "erase", F.coalesce(F.col("gone") | located, F.col("gone"), located, F.lit(False)))
    events = events.select(*EVENT_COLUMNS, "day", "load_id", "erase")
    found.append(_without(spark, event_log, storage.EVENT_LOG_SORT, events, scratch + "/events").withColumn("log", F.lit("event_log")))
    return found[0].unionByName(found[1]).select("log", "day", "rows_erased", "rows_left")


def backfill_events(spark: SparkSession, event_log: str, expected: DataFrame, now_ms: int, scratch: str) -> DataFrame:
    """Append the copies of ``expected`` events that a log lacks, unless they have expired by ``now_ms``.

    Returns the events that were lacking, with their copies expected, stored before and missing. Only
    days that may hold expected events are read from the log.
    """
    rewrites.finish_rewrite(spark, event_log)
    first_day = TP.day_int_of_ms(now_ms - C.EVENT_LOG_RETENTION_DAYS * C.DAY_MS)
    wanted = storage.kept_after_expiry(expected.select(*EVENT_COLUMNS), now_ms, C.EVENT_LOG_RETENTION_DAYS)
    stored = rewrites.read_log(spark, event_log).filter(F.col("day") >= first_day).select(*EVENT_COLUMNS)
    copies = wanted.withColumn("in_log", F.lit(0)).unionByName(stored.withColumn("in_log", F.lit(1))).groupBy(*EVENT_COLUMNS).agg(
        F.count_if(F.col("in_log") == 0).alias("topic_copies"), F.count_if(F.col("in_log") == 1).alias("log_copies"))
    missing = copies.withColumn("missing", F.col("topic_copies") - F.col("log_copies")).filter("missing > 0")
    missing.write.mode("errorifexists").parquet(scratch)
    missing = spark.read.parquet(scratch)
    added = missing.select(*EVENT_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), "missing")))
    storage.append_events(added, event_log, storage.new_load_id())
    return missing

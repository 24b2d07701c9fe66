"""Hourly concurrency kept as changes that add up, so that a late session costs no recomputation.

A stored change says by how much the number of active sessions of a video rises or falls at an instant.
Changes can be added in any order. When new events change a session, the stream stores the difference between
what the session adds with them and what it added before; nothing else is read again, neither the
hour nor the date. Readers sum the changes of the hours they ask for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions import timeparts as TP
from vidpulse.operators import metrics as M
from vidpulse.operators.sessions import SessionModel
from vidpulse.plans import rewrites, storage
from vidpulse.schemas import EVENT_COLUMNS
from vidpulse.streaming import common

INSTANT = [*M.KEY, "t"]
# Loads after which the changes of a day, or the index of sessions, are merged.
MERGED_LOADS = 100


@dataclass
class AudienceTables:
    event_log: str
    session_days: str
    changes: str


def create_audience_tables(spark: SparkSession, database: str) -> AudienceTables:
    """The event log, an index of the server days on which a session's rows stand, and the changes by client day."""
    t = AudienceTables(f"{database}.event_log", f"{database}.session_server_days", f"{database}.audience_changes")
    storage.create_event_log(spark, t.event_log)
    common.create_keyed_output(spark, t.session_days, "sessid STRING, day INT")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {t.changes} (period_ms BIGINT, video_id STRING, t BIGINT, change BIGINT, entered BIGINT, "
              f"day INT, load_id BIGINT) USING parquet PARTITIONED BY (day, load_id)")
    return t


def summed(changes: DataFrame) -> DataFrame:
    """One row per instant with a change; those that cancel out are left out."""
    totals = changes.groupBy(*INSTANT).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("change", "entered")])
    return totals.filter("change != 0 OR entered != 0")


def audience_changes(log: DataFrame) -> DataFrame:
    """What the sessions of ``log`` add: changes of the active sessions, and sessions that entered an hour (at its start)."""
    model = SessionModel(log)
    entered = model.slices.filter("active").select(*M.KEY, "sessid").distinct().select(
        *M.KEY, F.col("period_ms").alias("t"), F.lit(0).alias("change"), F.lit(1).alias("entered"))
    return M.active_edges(model).withColumn("entered", F.lit(0)).unionByName(entered)


def audience_batch(batch: DataFrame, batch_id: int, tables: AudienceTables, writer: str = "") -> None:
    """Store by how much a micro-batch changes the audience, then append it to the log.

    The log takes the batch last, and rows of the batch's own load don't count as earlier ones, so a
    repeated micro-batch finds the same difference again and replaces what it stored.
    """
    spark, load_id = batch.sparkSession, storage.stream_load_id(writer, batch_id)
    staged = batch.select(*EVENT_COLUMNS).persist()
    try:
        if not storage.merged_days(spark, tables.event_log, load_id):  # else both steps had ended before
            _store_changes(staged, tables, load_id)
        storage.append_events(staged, tables.event_log, load_id)
        if len(spark.sql(f"SHOW PARTITIONS {tables.session_days}").collect()) > MERGED_LOADS:
            common.replace_index(spark.table(tables.session_days).drop("load_id").distinct(), tables.session_days)
        merge_changes(spark, tables.changes)
    finally:
        staged.unpersist()


def _store_changes(staged: DataFrame, tables: AudienceTables, load_id: int) -> None:
    spark = staged.sparkSession
    sessions, index = staged.select("sessid").distinct(), spark.table(tables.session_days)
    days = [r[0] for r in index.join(sessions, "sessid", "left_semi").select("day").distinct().collect()]
    stored = rewrites.read_log(spark, tables.event_log).filter(F.col("day").isin(days) & (F.col("load_id") != load_id))
    earlier = stored.join(sessions, "sessid", "left_semi").select(*EVENT_COLUMNS)
    undone = audience_changes(earlier).withColumn("change", -F.col("change")).withColumn("entered", -F.col("entered"))
    changes = summed(audience_changes(earlier.unionByName(staged)).unionByName(undone)).withColumn("day", TP.day_int(F.col("period_ms")))
    merged = storage.merged_days(spark, tables.changes, load_id)
    common.write_batch_output(changes.filter(~F.col("day").isin(merged)).hint("rebalance", "day"), tables.changes, load_id)
    common.write_batch_output(storage.with_day(staged).select("sessid", "day").distinct(), tables.session_days, load_id)


def merge_changes(spark: SparkSession, table: str, most_loads: int = MERGED_LOADS) -> None:
    """Sum the changes of the days that hold more than ``most_loads`` loads, each into one."""
    rewrites.finish_rewrite(spark, table)
    loads: dict[int, list[tuple[int, int]]] = {}
    for partition in storage.partitions_of(spark, table):
        loads.setdefault(partition[0], []).append(partition)
    crowded = [p for of_day in loads.values() if len(of_day) > most_loads for p in of_day]
    if crowded:
        partitions = spark.createDataFrame(crowded, "day INT, load_id BIGINT")
        rows = rewrites.read_log(spark, table).filter(F.col("day").isin([day for day, _ in crowded]))
        rewrites.replace_partitions(table, partitions, summed(rows).withColumn("day", TP.day_int(F.col("period_ms"))).hint("rebalance", "day"))


def hourly_audience(spark: SparkSession, table: str) -> DataFrame:
    """Active sessions and their peak at one instant, per hour and video, from the stored changes."""
    changes = summed(rewrites.read_log(spark, table))
    active = changes.groupBy(*M.KEY).agg(F.sum("entered").alias("active_plays")).filter("active_plays > 0")
    return active.join(M.peak_level(changes, M.KEY), M.KEY).select(
        TP.ts_of(F.col("period_ms")).alias("metric_hour"), "video_id", "active_plays", F.col("peak").alias("concurrent_plays"))


def start_audience(events_stream: DataFrame, tables: AudienceTables, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the changes current while events stream into the log."""
    return common.start(events_stream, lambda df, bid: audience_batch(df, bid, tables, checkpoint), checkpoint, **kw)

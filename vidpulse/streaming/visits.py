"""Finished visits of each session, kept right while requests stream in, late ones too.

Requests of a session belong to one visit while no gap between them is longer than the idle time.
What is known of a visit (its span, requests and events) combines with what a later
micro-batch brings, so requests themselves aren't kept. Live state holds the open visits
only: a visit leaves it once newer requests of any session are past its end by the idle time. A
late request takes the stored visits that it touches back in, and they are stored anew.

Every micro-batch starts from the live state that the one before it left, and writes under its own id.
One that is repeated after a failure therefore replaces what it wrote.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions import timeparts as TP
from vidpulse.operators import ingest
from vidpulse.plans.storage import insert_overwriting_partitions
from vidpulse.streaming import common

IDLE_MS = 1_800_000
VISIT = ["sessid", "first_seen_ms", "last_seen_ms", "requests", "events"]
VISIT_DDL = "sessid STRING, first_seen_ms BIGINT, last_seen_ms BIGINT, requests BIGINT, events BIGINT"


@dataclass
class VisitTables:
    """Open visits per micro-batch, and the log of changes to closed visits by the day of their end."""

    open: str
    closed: str


def create_visit_tables(spark: SparkSession, database: str) -> VisitTables:
    t = VisitTables(f"{database}.open_visits", f"{database}.closed_visits")
    common.create_keyed_output(spark, t.open, VISIT_DDL)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {t.closed} ({VISIT_DDL}, change INT, day INT, load_id BIGINT) "
              f"USING parquet PARTITIONED BY (day, load_id)")
    return t


def joined_visits(parts: DataFrame, idle_ms: int) -> DataFrame:
    """Parts of visits (columns VISIT) put together where no gap is longer than ``idle_ms``."""
    in_order = Window.partitionBy("sessid").orderBy("first_seen_ms", "last_seen_ms")
    reached = F.max("last_seen_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_seen_ms") - reached > idle_ms, F.lit(True)).cast("int")
    rows = parts.withColumn("opens", opens)
    rows = rows.withColumn("visit", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.groupBy("sessid", "visit").agg(
        F.min("first_seen_ms").alias("first_seen_ms"), F.max("last_seen_ms").alias("last_seen_ms"),
        F.sum("requests").alias("requests"), F.sum("events").alias("events")).select(*VISIT)


def visit_parts(requests: DataFrame, idle_ms: int) -> DataFrame:
    """What admitted valid requests add to visits, one row per session and span of the idle time.

    Requests within one such span are always of one visit. Counting them first, partly before the shuffle,
    keeps a session with a large share of all requests small in the steps that follow.
    """
    checked = ingest.validated(ingest.admitted(requests))
    own = F.when(F.col("valid"), F.col("items.sessid"))
    rows = checked.select("received_ms", own.alias("all")).select("received_ms", "all", F.explode(F.array_distinct("all")).alias("sessid"))
    rows = rows.select("received_ms", "sessid", F.size(F.filter("all", lambda x: x == F.col("sessid"))).alias("n"))
    return rows.groupBy("sessid", TP.floor_to(F.col("received_ms"), max(idle_ms, 1)).alias("span")).agg(
        F.min("received_ms").alias("first_seen_ms"), F.max("received_ms").alias("last_seen_ms"),
        F.count(F.lit(1)).alias("requests"), F.sum("n").alias("events")).select(*VISIT)


def closed_visits(changes: DataFrame) -> DataFrame:
    """The visits that stand after all changes."""
    return changes.groupBy(*VISIT).agg(F.sum("change").alias("change")).filter("change > 0").select(*VISIT)


def visit_batch(batch: DataFrame, batch_id: int, tables: VisitTables, idle_ms: int, scratch: str) -> None:
    """Bring a micro-batch of requests into the open and closed visits."""
    spark, folder = batch.sparkSession, f"{scratch}/{batch_id}-{os.urandom(4).hex()}"
    visit_parts(batch, idle_ms).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(VISIT_DDL).parquet(f"{folder}/parts")
    earliest = parts.agg(F.min("first_seen_ms")).first()[0]
    if earliest is None:
        return
    # Closed visits that late requests can touch end after the earliest request less the idle time.
    reopened = spark.table(tables.closed).filter((F.col("load_id") < batch_id) & (F.col("day") >= TP.day_int_of_ms(earliest - idle_ms)))
    reopened = closed_visits(reopened.join(parts.select("sessid").distinct(), "sessid", "left_semi"))
    states = sorted(int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {tables.open}").collect())
    before = [s for s in states if s < batch_id][-1:]
    live = spark.table(tables.open).filter(F.col("load_id").isin(before)).select(*VISIT)
    joined = joined_visits(parts.unionByName(reopened).unionByName(live), idle_ms)
    joined.write.parquet(f"{folder}/joined")
    joined = spark.read.schema(VISIT_DDL).parquet(f"{folder}/joined")
    latest = joined.agg(F.max("last_seen_ms")).first()[0]
    over = F.lit(latest) - F.col("last_seen_ms") > idle_ms
    changes = joined.filter(over).withColumn("change", F.lit(1)).unionByName(reopened.withColumn("change", F.lit(-1)))
    changes = changes.groupBy(*VISIT).agg(F.sum("change").cast("int").alias("change")).filter("change != 0")
    changes = changes.withColumn("day", TP.day_int(F.col("last_seen_ms"))).withColumn("load_id", F.lit(batch_id).cast("bigint"))
    insert_overwriting_partitions(changes.hint("rebalance", "day"), tables.closed)
    common.write_batch_output(joined.filter(~over), tables.open, batch_id)
    for state in states:
        if state < batch_id and [state] != before:
            spark.sql(f"ALTER TABLE {tables.open} DROP IF EXISTS PARTITION (load_id={state})")


def start_visits(requests_stream: DataFrame, tables: VisitTables, checkpoint: str, scratch: str, idle_ms: int = IDLE_MS, **kw) -> StreamingQuery:
    """Keep the visits current. The tables belong to one checkpoint, whose micro-batches are numbered in order."""
    return common.start(requests_stream, lambda df, bid: visit_batch(df, bid, tables, idle_ms, scratch), checkpoint, **kw)

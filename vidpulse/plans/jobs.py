"""Whole batch jobs: they read inputs, write the stored tables and return their result.

Intermediate results that feed several writes are staged as Parquet in the job's run folder
(under the session's shared ``spark.checkpoint.dir``): the expensive parse then runs once,
and a lost executor costs a re-read of the staged files, not a replay of the whole lineage.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.operators import decode, ingest
from vidpulse.operators import metrics as M
from vidpulse.operators.sessions import SessionModel
from vidpulse.plans import storage
from vidpulse.schemas import EVENT_COLUMNS, INVALID_LOG_COLUMNS, MART_COLUMNS, MEASURE_NAMES
from vidpulse.sources.topics import distinct_records
from vidpulse.streaming import common

# Parts of an outbox: what a publish that stopped may have to send again is one of them.
OUTBOX_PARTS = 8


@dataclass
class RunSpace:
    """A database and a folder private to one job run."""

    database: str
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def run_space(spark: SparkSession, name: str) -> RunSpace:
    folder = C.run_dir(spark, name)
    database = f"vidpulse_{name}_{os.urandom(5).hex()}"
    storage.create_database(spark, database, f"{folder}/warehouse")
    return RunSpace(database, folder)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_job(requests: DataFrame, event_log: str, invalid_log: str, scratch: str,
               load_id: int | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Admit and validate requests once, append accepted events and envelope dead letters.

    ``keys`` are the digests of the accepted API keys (default: the live key's).

    Returns the accepted events (request_id, event_index and the five event columns).
    """
    load = storage.new_load_id() if load_id is None else load_id
    # Accepted requests keep their decoded items; only rejected ones keep the body, which
    # their dead letter wraps.
    checked = ingest.validated(ingest.admitted(requests, *keys)).select(
        "request_id", "received_ms", F.when(~F.col("valid"), F.col("body")).alias("body"), "valid", "items")
    staged = stage(checked, scratch)
    events = ingest.accepted_events(staged)
    storage.append_events(events, event_log, load)
    storage.append_dead_letters(ingest.envelope_dead_letters(staged), invalid_log, load)
    return events


def dead_letter_job(requests: DataFrame, invalid_log: str, scratch: str) -> DataFrame:
    """Append diagnostic dead letters (specific reason, client IP, agent) to a log table."""
    letters = stage(ingest.dead_letters_from_requests(requests), scratch)
    storage.append_dead_letters(letters, invalid_log, storage.new_load_id())
    return letters


def store_outbox(messages: DataFrame, outbox: str, parts: int = OUTBOX_PARTS) -> DataFrame:
    """Store topic messages in an outbox, dealt over ``parts`` that are published one after the other."""
    dealt = messages.withColumn("part", F.pmod(F.xxhash64("message", F.monotonically_increasing_id()), F.lit(parts)).cast("int"))
    dealt.write.mode("errorifexists").partitionBy("part").parquet(outbox)
    return messages.sparkSession.read.parquet(outbox)


def publish_outbox(outbox: DataFrame, ledger: str, send: Callable[[DataFrame, int], None]) -> list[int]:
    """Publish the parts of an outbox that the ledger table doesn't list yet; returns them.

    ``send`` gets the messages of a part and its number. A part is acknowledged when ``send`` has returned,
    so a publish that stopped goes on with the part at which it stopped, and ``send`` must replace what an earlier
    try left of it (:func:`publish_messages` does; a Kafka topic may get the messages of this one part again).
    """
    spark = outbox.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ledger} (messages BIGINT, part INT) USING parquet PARTITIONED BY (part)")
    sent = {int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {ledger}").collect()}
    left = sorted({r["part"] for r in outbox.select("part").distinct().collect()} - sent)
    for part in left:
        messages = outbox.filter(F.col("part") == part)
        send(messages.drop("part"), part)
        storage.insert_overwriting_partitions(messages.groupBy("part").agg(F.count(F.lit(1)).alias("messages")), ledger)
    return left


def publish_messages(messages: DataFrame, folder: str, part: int = 0) -> None:
    """Publish keyless topic messages as text files, one folder per topic and part, replacing the part's earlier ones.

    This is the offline form of :func:`publish_to_kafka`.
    """
    messages.select("topic", F.lit(part).alias("part"), F.col("message").alias("value")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("topic", "part").text(folder)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topics: dict[str, str]) -> None:
    """Write keyless messages to Kafka, ``topics`` mapping 'raw'/'dlq' to topic names.

    No key column is written, so the producer spreads messages over partitions. Needs the
    Kafka connector on the classpath; compression and acknowledgements are producer options.
    """
    name = F.lit(None).cast("string")
    for kind, topic in topics.items():
        name = F.when(F.col("topic") == F.lit(kind), F.lit(topic)).otherwise(name)
    (messages.select(name.alias("topic"), F.col("message").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.compression.type", "zstd").option("kafka.acks", "all").save())


def route_job(requests: DataFrame, outbox: str, topics: str, ledger: str) -> DataFrame:
    """Build the topic messages once, keep them in an outbox and publish them."""
    staged = store_outbox(ingest.route_requests_to_topics(requests), outbox)
    publish_outbox(staged, ledger, lambda messages, part: publish_messages(messages, topics, part))
    return staged.drop("part")


def decode_job(records: DataFrame, kind: str, log_table: str, scratch: str, load_id: int | None = None):
    """Decode one topic's records (each offset once) and append them to its log table.

    Each message is parsed once: the pass that decodes also counts.

    Returns ``(rows, counts)``: the decoded rows with their offsets, and a dict with the number
    of distinct records and of undecodable ones that were dropped.
    """
    load = storage.new_load_id() if load_id is None else load_id
    observed, obs = decode.observe_drops(distinct_records(records), f"{kind}_decode_{os.urandom(3).hex()}")
    if kind == "raw":
        rows = stage(decode.decode_raw(observed), scratch + "/rows")
        storage.append_events(rows, log_table, load)
    else:
        rows = stage(decode.decode_dlq(observed), scratch + "/rows")
        storage.append_dead_letters(rows, log_table, load)
    return rows, obs.get


def to_hourly(mart: DataFrame) -> DataFrame:
    return mart.select(TP.ts_of(F.col("period_ms")).alias("metric_hour"), "video_id", "video_name", *MEASURE_NAMES)


def to_daily(mart: DataFrame) -> DataFrame:
    day = F.date_from_unix_date((F.col("period_ms") / F.lit(C.DAY_MS)).cast("int"))
    return mart.select(day.alias("metric_day"), "video_id", "video_name", *MEASURE_NAMES)


def hourly_mart(log: DataFrame, stage_dir: str | None = None) -> DataFrame:
    return to_hourly(M.mart(SessionModel(log, stage_dir=stage_dir)))


def daily_mart(log: DataFrame, stage_dir: str | None = None) -> DataFrame:
    return to_daily(M.mart(SessionModel(log, period_ms=C.DAY_MS, stage_dir=stage_dir)))


def build_mart_job(log: DataFrame, mart_table: str, scratch: str) -> None:
    """Compute the hourly mart from an event log and store it by date."""
    storage.write_mart(hourly_mart(log, scratch), mart_table)


def refresh_mart_job(spark: SparkSession, log: DataFrame, mart_table: str, scratch: str) -> list:
    """Recompute the mart from the whole log and upsert it, keeping keys it does not produce."""
    return storage.upsert_mart(spark, mart_table, hourly_mart(log, scratch + "/model"), scratch + "/merge")


def seed_mart(stored: DataFrame, mart_table: str) -> None:
    storage.write_mart(stored.select(*MART_COLUMNS), mart_table)


def load_log(spark: SparkSession, df: DataFrame, table: str, kind: str) -> None:
    """Store an existing log (all rows, repeats kept) in a day-partitioned log table."""
    if kind == "events":
        storage.create_event_log(spark, table)
        storage.append_events(df.select(*EVENT_COLUMNS), table, storage.new_load_id())
    else:
        storage.create_invalid_log(spark, table)
        storage.append_dead_letters(df.select(*INVALID_LOG_COLUMNS), table, storage.new_load_id())


def with_roles(events: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Events renamed to the roles that the session model knows; '' for names without one."""
    names = F.create_map(*[F.lit(x) for pair in roles.items() for x in pair])
    return events.withColumn("event", F.coalesce(F.try_element_at(names, F.col("event")), F.lit("")))


def recover_job(records: DataFrame, log_table: str, index_table: str, run_id: int, scratch: str) -> DataFrame:
    """Append the good events of rejected bodies to the event log, each dead letter once.

    The index remembers the offsets of completed runs, which later ones skip. A run that
    failed is repeated with its own ``run_id`` and replaces what it wrote.
    """
    fresh = stage(common.new_records(records, index_table), scratch + "/records")
    events = stage(decode.recovered_events(fresh), scratch + "/events")
    storage.append_events(events, log_table, storage.stream_load_id("recovered dead letters", run_id))
    common.record_offsets(fresh, index_table)
    return events


def nightly_job(spark: SparkSession, event_log: str, invalid_log: str, mart_table: str, now_ms: int, scratch: str) -> None:
    """Refresh the mart from the stored event log, then expire both logs.

    Days whose events may have begun to expire are frozen: their mart rows stay as stored,
    since a partial log would erase their history.
    """
    frozen_day = (now_ms - C.EVENT_LOG_RETENTION_DAYS * C.DAY_MS) // C.DAY_MS
    first_open = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=frozen_day + 1)
    mart = hourly_mart(spark.table(event_log).select(*EVENT_COLUMNS), scratch + "/model")
    storage.upsert_mart(spark, mart_table, mart.filter(F.col("metric_hour") >= F.lit(first_open)), scratch + "/merge")
    storage.expire_table(spark, event_log, now_ms, C.EVENT_LOG_RETENTION_DAYS, scratch + "/events")
    storage.expire_table(spark, invalid_log, now_ms, C.INVALID_LOG_RETENTION_DAYS, scratch + "/letters")


def release_quality_job(requests: DataFrame, scratch: str) -> DataFrame:
    """Quality per day and player release; a session has the release of its earliest request that names one."""
    release = F.substring_index("user_agent", " ", 1)
    checked = ingest.validated(ingest.admitted(requests)).select("request_id", "received_ms", "valid", "items", release.alias("release"))
    staged = stage(checked, scratch + "/validated")
    named = staged.filter(F.col("valid") & F.contains("release", F.lit("/"))).select(
        "received_ms", "request_id", "release", F.explode(F.array_distinct("items.sessid")).alias("sessid"))
    first = named.groupBy("sessid").agg(F.min(F.struct("received_ms", "request_id", "release")).alias("first"))
    model = SessionModel(ingest.accepted_events(staged), stage_dir=scratch + "/model")
    return M.release_quality(model, first.select("sessid", "first.release"))

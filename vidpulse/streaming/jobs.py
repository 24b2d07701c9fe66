"""The continuous jobs: ingestion, topic decoding, session registry, mart refresh, rates."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.operators import decode, ingest, reach
from vidpulse.operators import metrics as M
from vidpulse.operators.sessions import SessionModel
from vidpulse.plans import storage
from vidpulse.schemas import EVENT_COLUMNS, INVALID_LOG_COLUMNS
from vidpulse.streaming import common


@dataclass
class IngestTables:
    """Where the ingestion stream writes: the two logs and the accepted-event output."""

    event_log: str
    invalid_log: str
    accepted: str


def create_ingest_tables(spark: SparkSession, database: str) -> IngestTables:
    t = IngestTables(f"{database}.event_log", f"{database}.invalid_event_log", f"{database}.accepted_events")
    storage.create_event_log(spark, t.event_log)
    storage.create_invalid_log(spark, t.invalid_log)
    common.create_keyed_output(spark, t.accepted, "request_id BIGINT, event_index INT, tsclient BIGINT, "
                                                  "tsserver BIGINT, sessid STRING, event STRING, value STRING")
    return t


def ingest_batch(batch: DataFrame, batch_id: int, tables: IngestTables, writer: str = "") -> None:
    """One micro-batch of ingestion: validate once, then write events and dead letters."""
    load_id = storage.stream_load_id(writer, batch_id)
    v = ingest.validated(ingest.admitted(batch)).persist()
    try:
        events = ingest.accepted_events(v)
        storage.append_events(events, tables.event_log, load_id)
        storage.append_dead_letters(ingest.envelope_dead_letters(v), tables.invalid_log, load_id)
        common.write_batch_output(events, tables.accepted, load_id)
    finally:
        v.unpersist()


def start_ingest(requests_stream: DataFrame, tables: IngestTables, checkpoint: str, **kw) -> StreamingQuery:
    """Continuously admit, validate, stamp and split requests into the logs."""
    return common.start(requests_stream, lambda df, bid: ingest_batch(df, bid, tables, checkpoint), checkpoint, **kw)


@dataclass
class DecodeTables:
    """Where a topic-decoding stream writes: its log, its keyed output and its offset index."""

    log: str
    output: str
    index: str


def create_decode_tables(spark: SparkSession, database: str, kind: str) -> DecodeTables:
    if kind == "raw":
        t = DecodeTables(f"{database}.event_log", f"{database}.raw_decoded", f"{database}.raw_offsets")
        storage.create_event_log(spark, t.log)
        ddl = "topic_partition INT, topic_offset BIGINT, tsclient BIGINT, tsserver BIGINT, sessid STRING, event STRING, value STRING"
    else:
        t = DecodeTables(f"{database}.invalid_event_log", f"{database}.dlq_decoded", f"{database}.dlq_offsets")
        storage.create_invalid_log(spark, t.log)
        ddl = ("topic_partition INT, topic_offset BIGINT, tsserver BIGINT, gateway_ip STRING, uadev STRING, "
               "error_reason STRING, raw_payload STRING")
    common.create_keyed_output(spark, t.output, ddl)
    common.create_offset_index(spark, t.index)
    return t


def decode_batch(batch: DataFrame, batch_id: int, tables: DecodeTables, kind: str, writer: str = "") -> None:
    """One micro-batch of topic decoding, each record once across batches and restarts."""
    load_id = storage.stream_load_id(writer, batch_id)
    fresh = common.new_records(batch, tables.index).persist()
    try:
        if kind == "raw":
            rows = decode.decode_raw(fresh)
            storage.append_events(rows, tables.log, load_id)
        else:
            rows = decode.decode_dlq(fresh)
            storage.append_dead_letters(rows, tables.log, load_id)
        common.write_batch_output(rows, tables.output, load_id)
        common.record_offsets(fresh, tables.index)
    finally:
        fresh.unpersist()


def start_decode(records_stream: DataFrame, tables: DecodeTables, kind: str, checkpoint: str, **kw) -> StreamingQuery:
    """Continuously decode one topic's records into its log."""
    return common.start(records_stream, lambda df, bid: decode_batch(df, bid, tables, kind, checkpoint), checkpoint, **kw)


def start_session_registry(requests_stream: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep last-seen time and event count per session, as keyed streaming state.

    The aggregation runs in update mode; each micro-batch's changed keys are written under
    its batch id, and :func:`current_registry` reads the latest version of every key.
    """
    spark = requests_stream.sparkSession
    common.create_keyed_output(spark, table, "sessid STRING, last_seen_ms BIGINT, events BIGINT")
    events = ingest.ingest_requests(requests_stream)
    agg = events.groupBy("sessid").agg(F.max("tsserver").alias("last_seen_ms"), F.count(F.lit(1)).alias("events"))
    def handler(df: DataFrame, bid: int) -> None:
        common.write_batch_output(df, table, bid)

    writer = agg.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    if kw.get("available_now", True):
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_registry(spark: SparkSession, table: str) -> DataFrame:
    """Latest state of each session in the registry's update log."""
    t = spark.table(table)
    return t.groupBy("sessid").agg(F.max_by(F.struct("last_seen_ms", "events"), "load_id").alias("s")) \
        .select("sessid", F.col("s")["last_seen_ms"].alias("last_seen_ms"), F.col("s")["events"].alias("events"))


def create_rate_tables(spark: SparkSession, database: str) -> tuple[str, str]:
    counts = common.create_keyed_output(spark, f"{database}.dead_letter_hourly_counts",
                                        "hour TIMESTAMP, error_reason STRING, dead_letters BIGINT")
    index = common.create_offset_index(spark, f"{database}.dead_letter_rate_offsets")
    return counts, index


def rate_batch(batch: DataFrame, batch_id: int, counts: str, index: str, writer: str = "") -> None:
    """One micro-batch of hourly dead-letter counts: new records only, counted per hour."""
    fresh = common.new_records(batch, index).persist()
    try:
        rows = decode.decode_dlq(fresh)
        hourly = rows.groupBy(TP.ts_of(TP.floor_to(F.col("tsserver"), C.HOUR_MS)).alias("hour"), "error_reason") \
            .agg(F.count(F.lit(1)).alias("dead_letters"))
        common.write_batch_output(hourly, counts, storage.stream_load_id(writer, batch_id))
        common.record_offsets(fresh, index)
    finally:
        fresh.unpersist()


def start_dead_letter_rate(records_stream: DataFrame, counts: str, index: str, checkpoint: str, **kw) -> StreamingQuery:
    """Continuously count decoded dead letters per server hour and reason."""
    return common.start(records_stream, lambda df, bid: rate_batch(df, bid, counts, index, checkpoint), checkpoint, **kw)


def current_rates(spark: SparkSession, counts: str) -> DataFrame:
    """Hourly dead-letter counts so far: the sum of the per-batch increments."""
    return spark.table(counts).groupBy("hour", "error_reason").agg(F.sum("dead_letters").cast("bigint").alias("dead_letters"))


@dataclass
class MartTables:
    event_log: str
    mart: str
    base: str
    spans: str
    devices: str


# Loads after which the index of session days is merged.
MERGED_LOADS = 100


def create_mart_tables(spark: SparkSession, database: str, starting_mart: DataFrame, scratch: str) -> MartTables:
    """Event log, its index of session days, device sketches, and the mart, seeded from ``starting_mart`` (kept as the base)."""
    t = MartTables(f"{database}.event_log", f"{database}.hourly_video_metrics", f"{database}.hourly_video_metrics_base",
                   f"{database}.session_days", f"{database}.device_sketches")
    storage.create_event_log(spark, t.event_log)
    storage.create_mart(spark, t.mart)
    storage.create_mart(spark, t.base)
    storage.create_device_sketches(spark, t.devices)
    common.create_keyed_output(spark, t.spans, "sessid STRING, client_day BIGINT, day INT")
    if spark.table(t.base).limit(1).count() == 0:
        storage.write_mart(starting_mart, t.base)
        storage.write_mart(spark.table(t.base).select(*[c for c in spark.table(t.base).columns if c != "metric_date"]),
                           t.mart)
    return t


def session_days(events: DataFrame) -> DataFrame:
    """Which days of client time a session's rows of a server day can add to: sessid, client_day, day.

    ``client_day`` counts from 1970. A row adds to the time from its own clock to the longest interval after it.
    """
    usable = TP.within_skew(F.col("tsclient"), F.col("tsserver")) & TP.in_timestamp_range(F.col("tsclient"))
    ends = [TP.floor_div(F.col("tsclient") + after, C.DAY_MS) for after in (0, C.MAX_INTERVAL_MS)]
    rows = storage.with_day(events.filter(usable)).select("sessid", F.explode(F.array_distinct(F.array(*ends))).alias("client_day"), "day")
    return rows.distinct()


def touched_rows(batch: DataFrame, tables: MartTables) -> tuple[DataFrame, list[int]]:
    """Rows of the sessions in ``batch`` and of every session sharing a client day with them, and these days.

    New rows can change everything that their session adds to the mart, on all its days, and a day is
    recomputed from all sessions on it, each in full. The index tells which sessions these are and on which
    server days their rows stand, so only these days of the log are read.
    """
    spark = batch.sparkSession
    index = spark.table(tables.spans)
    own = index.join(session_days(batch).select("sessid").distinct(), "sessid", "left_semi")
    days = sorted(r[0] for r in own.select("client_day").distinct().collect())
    log = spark.table(tables.event_log)
    if not days:
        return log.limit(0), []
    sessions = index.filter(F.col("client_day").isin(days)).select("sessid").distinct()
    stored_on = [r[0] for r in index.join(sessions, "sessid", "left_semi").select("day").distinct().collect()]
    return log.filter(F.col("day").isin(stored_on)).join(sessions, "sessid", "left_semi").select(*EVENT_COLUMNS), days


def mart_batch(batch: DataFrame, batch_id: int, tables: MartTables, scratch_root: str,
               frozen_before: dt.date | None = None, writer: str = "") -> None:
    """Append the batch to the log, recompute the mart and device sketches of the dates its sessions touch.

    Dates before ``frozen_before`` are never recomputed. Set it to the first date whose
    events retention may already have removed, so a late row cannot rebuild such a date
    from a partial log and erase its history.
    """
    spark = batch.sparkSession
    staged, load_id = batch.select(*EVENT_COLUMNS).persist(), storage.stream_load_id(writer, batch_id)
    try:
        storage.append_events(staged, tables.event_log, load_id)
        common.write_batch_output(session_days(staged), tables.spans, load_id)
        if len(spark.sql(f"SHOW PARTITIONS {tables.spans}").collect()) > MERGED_LOADS:
            common.replace_index(spark.table(tables.spans).drop("load_id").distinct(), tables.spans)
        rows, days = touched_rows(staged, tables)
        if frozen_before is not None:
            days = [d for d in days if d >= (frozen_before - dt.date(1970, 1, 1)).days]
        if not days:
            return
        scratch = f"{scratch_root}/batch-{batch_id}-{os.urandom(4).hex()}"
        model = SessionModel(rows, stage_dir=scratch + "/model")
        recomputed = M.mart(model)
        recomputed = recomputed.select(TP.ts_of(F.col("period_ms")).alias("metric_hour"),
                                       *[c for c in recomputed.columns if c != "period_ms"])
        recomputed = recomputed.filter(F.unix_date(F.to_date("metric_hour")).isin(days))
        base = spark.table(tables.base).filter(storage.on_dates("metric_date", days)).drop("metric_date")
        storage.upsert_mart(spark, tables.mart, recomputed, scratch + "/merge", base=base, days=days)
        sketches = reach.device_sketches(model).filter(F.unix_date(F.to_date("metric_hour")).isin(days))
        sketches.write.mode("errorifexists").parquet(scratch + "/devices")
        sketches = spark.read.parquet(scratch + "/devices")
        storage.drop_empty_dates(sketches, tables.devices, days)
        storage.write_device_sketches(sketches, tables.devices)
    finally:
        staged.unpersist()


def start_mart_refresh(events_stream: DataFrame, tables: MartTables, checkpoint: str, scratch_root: str,
                       frozen_before: dt.date | None = None, **kw) -> StreamingQuery:
    """Keep the mart current while events stream into the log, revising dates late rows touch."""
    return common.start(events_stream, lambda df, bid: mart_batch(df, bid, tables, scratch_root, frozen_before, checkpoint),
                        checkpoint, **kw)


def create_scan_tables(spark: SparkSession, database: str, kind: str) -> tuple[str, str]:
    """Output and offset index of a topic-scan stream."""
    out = common.create_keyed_output(spark, f"{database}.{kind}_records",
                                     "topic_partition INT, topic_offset BIGINT, broker_ms BIGINT, message STRING")
    index = common.create_offset_index(spark, f"{database}.{kind}_scan_offsets")
    return out, index


def scan_batch(batch: DataFrame, batch_id: int, output: str, index: str, writer: str = "") -> None:
    """One micro-batch of a topic scan: records not seen before, text unchanged."""
    fresh = common.new_records(batch, index).persist()
    try:
        common.write_batch_output(fresh, output, storage.stream_load_id(writer, batch_id))
        common.record_offsets(fresh, index)
    finally:
        fresh.unpersist()


def start_topic_scan(records_stream: DataFrame, output: str, index: str, checkpoint: str, **kw) -> StreamingQuery:
    """Continuously land a topic's records, each (partition, offset) once across restarts."""
    return common.start(records_stream, lambda df, bid: scan_batch(df, bid, output, index, checkpoint), checkpoint, **kw)

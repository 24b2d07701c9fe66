"""Stored tables: day-partitioned logs, retention, the date-partitioned mart and its upsert.

Logs are catalog tables partitioned by server day and by ``load_id``, the identity of the
write that produced the rows (a batch job run or a streaming micro-batch). Appends replace
exactly the ``(day, load_id)`` partitions they write, so replaying a failed write never
doubles rows, and duplicates present in the input are kept as they are.

The mart is partitioned by the UTC date of ``metric_hour`` and sorted by
``(video_id, metric_hour)`` within each date, which serves both per-video trends and
newest-hours reads. Upserts rewrite only the dates that received new rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse import config as C
from vidpulse.functions import timeparts as TP
from vidpulse.schemas import EVENT_COLUMNS, INVALID_LOG_COLUMNS, MART_COLUMNS, MART_DDL, SKETCH_DDL

EVENT_LOG_SORT = ["event", "tsserver", "sessid"]
INVALID_LOG_SORT = ["error_reason", "tsserver"]
# Parquet keeps Bloom filters of the session ids of large files, in which they are too many for a dictionary:
# the log isn't sorted by session first, so a lookup of one session skips files by these alone.
SESSION_FILTERS = {"parquet.bloom.filter.enabled#sessid": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
# Partitions dropped by one command.
DROPPED_AT_ONCE = 500


def insert_overwriting_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df`` into ``table`` by column name, replacing only the partitions it writes.

    ``insertInto`` matches columns by position and a partitioned table keeps its partition
    columns last, so the frame is first put in the table's own column order.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def create_database(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def create_event_log(spark: SparkSession, table: str) -> str:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (tsclient BIGINT, tsserver BIGINT, sessid STRING, "
              f"event STRING, value STRING, day INT, load_id BIGINT) USING parquet "
              f"OPTIONS ({', '.join(f"'{k}' '{v}'" for k, v in SESSION_FILTERS.items())}) PARTITIONED BY (day, load_id)")
    return table


def create_invalid_log(spark: SparkSession, table: str) -> str:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (tsserver BIGINT, gateway_ip STRING, uadev STRING, "
              f"error_reason STRING, raw_payload STRING, day INT, load_id BIGINT) USING parquet "
              f"PARTITIONED BY (day, load_id)")
    return table


def create_mart(spark: SparkSession, table: str) -> str:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({MART_DDL}, metric_date DATE) USING parquet "
              f"PARTITIONED BY (metric_date)")
    return table


def new_load_id() -> int:
    """A random load id for a batch job run; jobs on different machines don't share one."""
    return -1 - (int.from_bytes(os.urandom(8)) >> 2)


def stream_load_id(writer: str, batch_id: int) -> int:
    """The load id of a stream's micro-batch.

    ``writer`` names the stream (its checkpoint). A replayed micro-batch has the id it had before;
    another stream on the same table, or a new checkpoint, never has it.
    """
    return int.from_bytes(hashlib.sha256(f"{writer}#{batch_id}".encode()).digest()[:8]) >> 2


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``: the UTC date of ``floor(tsserver / 1000)`` seconds as yyyyMMdd."""
    return df.withColumn("day", TP.day_int(F.col("tsserver")))


def partitions_of(spark: SparkSession, table: str) -> list[tuple[int, int]]:
    """The ``(day, load_id)`` partitions of a log; rows without a day stay out."""
    specs = [dict(kv.split("=", 1) for kv in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return [(int(s["day"]), int(s["load_id"])) for s in specs if s["day"] != "__HIVE_DEFAULT_PARTITION__"]


def replaced_table(table: str) -> str:
    """The table that lists the partitions of a log whose rows were merged or rewritten."""
    return f"{table[:-1]}_replaced`" if table.endswith("`") else f"{table}_replaced"


def merged_days(spark: SparkSession, table: str, load_id: int) -> list[int]:
    """Days for which a log's rows of ``load_id`` now stand in other partitions."""
    ledger = replaced_table(table)
    if not spark.catalog.tableExists(ledger.replace("`", "")):
        return []
    return [r["day"] for r in spark.table(ledger).filter(F.col("load_id") == load_id).select("day").distinct().collect()]


def drop_partitions(spark: SparkSession, table: str, partitions: list[tuple[int, int]]) -> None:
    """Drop ``(day, load_id)`` partitions, many with one command."""
    specs = [f"PARTITION (day={day}, load_id={load_id})" for day, load_id in partitions]
    for at in range(0, len(specs), DROPPED_AT_ONCE):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs[at:at + DROPPED_AT_ONCE])}")


def _append(df: DataFrame, table: str, columns: list[str], sort: list[str], load_id: int) -> None:
    """Append rows by day.

    The ``rebalance`` hint lets adaptive execution cut the rows into partitions of the
    advisory size per day, splitting a large day over many tasks and merging small ones.
    Without it, every task would write a small file into every day it holds.
    """
    staged = with_day(df.select(*columns)).withColumn("load_id", F.lit(load_id).cast("bigint"))
    merged = merged_days(df.sparkSession, table, load_id)
    if merged:  # a repeated micro-batch whose first rows were compacted since
        staged = staged.filter(~F.coalesce(F.col("day").isin(merged), F.lit(False)))
    staged = staged.hint("rebalance", "day")
    insert_overwriting_partitions(staged.sortWithinPartitions("day", *sort), table)


def append_events(df: DataFrame, table: str, load_id: int) -> None:
    """Append event rows; replaying the same ``load_id`` replaces its own rows only."""
    _append(df, table, EVENT_COLUMNS, EVENT_LOG_SORT, load_id)


def append_dead_letters(df: DataFrame, table: str, load_id: int) -> None:
    """Append dead-letter rows; replaying the same ``load_id`` replaces its own rows only."""
    _append(df, table, INVALID_LOG_COLUMNS, INVALID_LOG_SORT, load_id)


def partitions_for(df: DataFrame, target_bytes: int = 256 << 20) -> int:
    """Number of output partitions giving files of about ``target_bytes``.

    Uses the optimizer's size estimate of ``df``, never fewer than the shuffle-partition
    setting, so the layout scales with the input instead of a fixed count.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return floor
    return max(floor, -(-size // target_bytes))


def write_layout(df: DataFrame, path: str, columns: list[str], sort: list[str], partitions: int | None = None) -> None:
    """Store rows at a new ``path`` partitioned by day, range-sorted by ``(day, *sort)``.

    Range partitioning gives each task a contiguous slice of the sort order, so the files of
    a day hold disjoint key ranges and their Parquet statistics skip well. The number of
    ranges follows the input size (:func:`partitions_for`).
    """
    n = partitions or partitions_for(df)
    staged = with_day(df.select(*columns))
    staged = staged.repartitionByRange(n, "day", *sort).sortWithinPartitions("day", *sort)
    filters = SESSION_FILTERS if "sessid" in columns else {}
    staged.write.mode("errorifexists").partitionBy("day").options(compression="zstd", **filters).parquet(path)


def read_layout(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns, "day")


def _staged_copy(df: DataFrame, scratch: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(scratch)
    return df.sparkSession.read.parquet(scratch)


def kept_after_expiry(df: DataFrame, now_ms: int, days: int) -> DataFrame:
    """Rows that survive expiry: ``floor(tsserver / 1000) * 1000 > now_ms - days``."""
    cutoff = now_ms - days * C.DAY_MS
    return df.filter(TP.floor_to(F.col("tsserver"), 1000) > F.lit(cutoff))


def expire_table(spark: SparkSession, table: str, now_ms: int, days: int, scratch: str) -> dict:
    """Apply retention to a day-partitioned log table.

    Days wholly before the cutoff's day are dropped as partitions; only the cutoff's own day
    is rewritten (from a staged copy of its surviving rows); later days are untouched.
    Returns the dropped and rewritten days.
    """
    cutoff = now_ms - days * C.DAY_MS
    cutoff_day = TP.day_int_of_ms(cutoff)
    parts = partitions_of(spark, table)
    expired = [p for p in parts if p[0] < cutoff_day]
    drop_partitions(spark, table, expired)
    boundary = spark.table(table).filter(F.col("day") == F.lit(cutoff_day))
    survivors = _staged_copy(kept_after_expiry(boundary, now_ms, days), scratch)
    # Each partition is replaced as a whole; only those left without rows are dropped afterwards.
    insert_overwriting_partitions(survivors, table)
    filled = {r[0] for r in survivors.select("load_id").distinct().collect()}
    drop_partitions(spark, table, [p for p in parts if p[0] == cutoff_day and p[1] not in filled])
    return {"dropped_days": sorted({day for day, _ in expired}), "rewritten_day": cutoff_day}


def mart_with_date(mart: DataFrame) -> DataFrame:
    return mart.select(*MART_COLUMNS).withColumn("metric_date", F.to_date("metric_hour"))


def write_mart(mart: DataFrame, table: str) -> None:
    """Replace the mart's dates present in ``mart`` with its rows (one row per key)."""
    staged = mart_with_date(mart).hint("rebalance", "metric_date").sortWithinPartitions("metric_date", "video_id", "metric_hour")
    insert_overwriting_partitions(staged, table)


def merged_mart(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """New rows plus the stored rows whose key has no new row, stored nulls kept."""
    key = ["metric_hour", "video_id"]
    kept = stored.select(*MART_COLUMNS).join(new_rows.select(*key), key, "left_anti")
    return new_rows.select(*MART_COLUMNS).unionByName(kept)


def on_dates(column: str, days: list[int]) -> Column:
    """Condition that a date column has one of the given dates, in days since 1970; it prunes partitions."""
    return F.col(column).isin(*[F.date_from_unix_date(F.lit(day)) for day in days])


def upsert_mart(spark: SparkSession, table: str, new_rows: DataFrame, scratch: str,
                base: DataFrame | None = None, days: list[int] | None = None) -> list[int]:
    """Upsert ``new_rows`` into the mart table, rewriting only the dates they touch.

    ``base`` is the mart that stored keys fall back to (default: the table itself).
    ``days`` lists the dates to rewrite (default: the dates of ``new_rows``) in days since 1970, as
    players' clocks may show years that Python's dates can't hold; a listed date left without
    rows is dropped. The new rows are staged under ``scratch``, so they are computed
    once, and so is the merge, because a table cannot be overwritten while it is being read.
    """
    new_rows = _staged_copy(mart_with_date(new_rows), scratch + "/new")
    if days is None:
        days = [r[0] for r in new_rows.select(F.unix_date("metric_date")).distinct().collect()]
    if not days:
        return []
    source = spark.table(table) if base is None else mart_with_date(base)
    stored = source.filter(on_dates("metric_date", days))
    merged = merged_mart(new_rows.drop("metric_date"), stored.drop("metric_date"))
    staged = _staged_copy(merged, scratch + "/merged")
    drop_empty_dates(staged, table, days)
    write_mart(staged, table)
    return sorted(days)


def drop_empty_dates(rows: DataFrame, table: str, days: list[int]) -> None:
    """Drop those of the given dates (in days since 1970) from a table by date that ``rows`` leave empty."""
    spark = rows.sparkSession
    filled = {r[0] for r in rows.select(F.unix_date(F.to_date("metric_hour"))).distinct().collect()}
    for day in set(days) - filled:
        date = spark.range(1).select(F.date_from_unix_date(F.lit(day)).cast("string")).first()[0]
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (metric_date = '{date}')")


def create_device_sketches(spark: SparkSession, table: str) -> str:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({SKETCH_DDL}, metric_date DATE) USING parquet PARTITIONED BY (metric_date)")
    return table


def write_device_sketches(sketches: DataFrame, table: str) -> None:
    """Replace the dates present in ``sketches`` with its rows."""
    dated = sketches.withColumn("metric_date", F.to_date("metric_hour")).hint("rebalance", "metric_date")
    insert_overwriting_partitions(dated.sortWithinPartitions("metric_date", "video_id", "metric_hour"), table)


def read_mart(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*MART_COLUMNS)

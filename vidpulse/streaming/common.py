"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.plans.storage import DROPPED_AT_ONCE, insert_overwriting_partitions, new_load_id
from vidpulse.sources.topics import KEY

# Offsets per topic partition that are numbered and matched together.
OFFSET_BLOCK = 1_000_000


def run_until_idle(query: StreamingQuery, timeout_s: int | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def start(df: DataFrame, handler, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def create_offset_index(spark: SparkSession, table: str) -> str:
    """Table of the offsets already processed, as ranges per topic partition."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (topic_partition INT, first_offset BIGINT, last_offset BIGINT, "
              f"load_id BIGINT) USING parquet PARTITIONED BY (load_id)")
    return table


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of distinct records as ranges without gaps, cut at blocks so that no task numbers a whole partition."""
    block = F.floor(F.col("topic_offset") / OFFSET_BLOCK)
    place = F.row_number().over(Window.partitionBy("topic_partition", "block").orderBy("topic_offset"))
    rows = records.select(*KEY).withColumn("block", block)
    return rows.withColumn("run", F.col("topic_offset") - place).groupBy("topic_partition", "block", "run").agg(
        F.min("topic_offset").alias("first_offset"), F.max("topic_offset").alias("last_offset")).drop("block", "run")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of one topic partition that overlap or adjoin become one."""
    in_order = Window.partitionBy("topic_partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = ranges.withColumn("opens", F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int"))
    rows = rows.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.groupBy("topic_partition", "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run")


def new_records(batch: DataFrame, index_table: str) -> DataFrame:
    """Records of a micro-batch not processed before, by this or any other stream on the same tables.

    Copies within the batch collapse; copies of records seen before are dropped by a join with
    the processed ranges, matched by blocks of offsets. Only blocks within the batch's own span count,
    so the cost follows the batch, not the history.
    """
    spark = batch.sparkSession
    distinct = batch.dropDuplicates(KEY).withColumn("block", F.floor(F.col("topic_offset") / OFFSET_BLOCK))
    span = distinct.groupBy("topic_partition").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    seen = spark.table(index_table).drop("load_id").join(F.broadcast(span), "topic_partition")  # a row per topic partition
    low, high = (F.floor(F.col(c) / OFFSET_BLOCK) for c in ("first_offset", "last_offset"))
    seen = seen.withColumn("low", F.greatest("low", low)).withColumn("high", F.least("high", high)).filter("low <= high")
    seen = seen.select("topic_partition", "first_offset", "last_offset", F.explode(F.sequence("low", "high")).alias("block"))
    seen = seen.toDF("seen_partition", "first_offset", "last_offset", "seen_block")
    match = ((F.col("topic_partition") == F.col("seen_partition")) & (F.col("block") == F.col("seen_block"))
             & F.col("topic_offset").between(F.col("first_offset"), F.col("last_offset")))
    return distinct.join(seen, match, "left_anti").drop("block")


def record_offsets(records: DataFrame, index_table: str) -> None:
    """Remember the batch's offsets, merged with those known before."""
    known = records.sparkSession.table(index_table).drop("load_id")
    replace_index(merged_ranges(known.unionByName(offset_ranges(records))), index_table)


def replace_index(rows: DataFrame, index_table: str) -> None:
    """Write an index anew, then drop its earlier rows.

    ``rows`` cover what the index held. A stop between the two steps leaves both, which changes nothing
    for an index that is read as a set.
    """
    spark = rows.sparkSession
    earlier = [row[0] for row in spark.sql(f"SHOW PARTITIONS {index_table}").collect()]
    insert_overwriting_partitions(rows.coalesce(1).withColumn("load_id", F.lit(new_load_id()).cast("bigint")), index_table)
    for at in range(0, len(earlier), DROPPED_AT_ONCE):
        specs = ", ".join(f"PARTITION ({p})" for p in earlier[at:at + DROPPED_AT_ONCE])
        spark.sql(f"ALTER TABLE {index_table} DROP IF EXISTS {specs}")


def create_keyed_output(spark: SparkSession, table: str, ddl: str) -> str:
    """Output table of a streaming job, partitioned by the load id of the micro-batch that wrote it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, load_id BIGINT) USING parquet PARTITIONED BY (load_id)")
    return table


def write_batch_output(df: DataFrame, table: str, load_id: int) -> None:
    """Replace the output rows of a micro-batch (idempotent on replay)."""
    insert_overwriting_partitions(df.withColumn("load_id", F.lit(load_id).cast("bigint")), table)


def read_output(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop("load_id")

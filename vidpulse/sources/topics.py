"""Topic records as landed: each (partition, offset) is one record, copies are redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame

KEY = ["topic_partition", "topic_offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic_partition, topic_offset); redelivered copies collapse.

    Copies are identical rows, so any survivor is right. The aggregate is partial before the
    shuffle, so a record redelivered many times costs one row per map task.
    """
    return records.dropDuplicates(KEY)


def kafka_records(spark, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, stream: bool = True) -> DataFrame:
    """A Kafka topic as (topic_partition, topic_offset, broker_ms, message), value read as text.

    Progress lives in the streaming query's checkpoint, so a restart resumes where it stopped
    instead of skipping to the latest offset; ``starting_offsets`` only applies to a new
    checkpoint. Needs the Kafka connector on the classpath.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.unix_millis(F.col("timestamp")).alias("broker_ms"), F.col("value").cast("string").alias("message"))

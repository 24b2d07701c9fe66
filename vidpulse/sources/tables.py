"""Batch and streaming readers with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.schemas import TABLE_DDL, struct_of


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(struct_of(TABLE_DDL[name])).parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a CPU-heavy step at least one input partition per core.

    A small landed file can be a single Parquet row group and hence a single task; the JSON
    parse that follows would then run on one core. When the scan has fewer partitions than
    the cluster's default parallelism, rows are spread round-robin; large inputs, which
    already have many splits, are left as they are. So is the output of a shuffle, whose partitions
    adaptive execution sets; counting them would run it.
    """
    if df.isStreaming or df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return df
    spark = df.sparkSession
    n = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Landed gateway requests at ``path`` (a Parquet file or folder), schema fixed."""
    return spark.read.schema(struct_of(TABLE_DDL["requests"])).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of one table kind in ``folder`` as a stream.

    Files matching ``file_glob`` (default ``<name>.parquet``) are read, and new matching files
    are picked up by later micro-batches. The schema is fixed, never inferred;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = (spark.readStream.schema(struct_of(TABLE_DDL[name])).format("parquet")
              .option("pathGlobFilter", file_glob or f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)

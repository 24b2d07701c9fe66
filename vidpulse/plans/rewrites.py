"""Replacing many partitions of a stored log in one step.

Logs are partitioned by ``(day, load_id)``, so merging a day's loads or erasing rows replaces several
partitions. The catalog can't swap these together. A rewrite therefore goes through three states,
kept as a property of the table, which the catalog changes at once:

1. *writing*: the new rows are written under a load id of their own, which readers leave out;
2. *published*: readers take the new rows and leave out the replaced partitions;
3. the replaced partitions are dropped, and the property is removed.

:func:`read_log` gives the right rows in every state. A job that stopped midway is undone (before it
was published) or completed (after) by :func:`finish_rewrite`, which every new rewrite calls first. One
rewrite runs at a time; appends may go on beside it, as they have other load ids.

A second table lists the replaced partitions. It is kept, so that a stream that repeats a micro-batch
after its rows were merged doesn't add them again (:func:`storage.merged_days`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.plans import storage

STATE = "vidpulse.rewrite"


def _state(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """The state ('writing' or 'published') and load id of the rewrite under way."""
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row["key"] == STATE:
            state, load_id = row["value"].split(":")
            return state, int(load_id)
    return None


def _set_state(spark: SparkSession, table: str, state: str, load_id: int) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{STATE}' = '{state}:{load_id}')")


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a stored log with their ``day`` and ``load_id``, whether or not a rewrite is under way."""
    rows, state = spark.table(table), _state(spark, table)
    if state is None:
        return rows
    if state[0] == "writing":
        return rows.filter(F.col("load_id") != state[1])
    replaced = spark.table(storage.replaced_table(table)).filter(F.col("rewrite_id") == state[1]).select("day", "load_id")
    return rows.join(F.broadcast(replaced), ["day", "load_id"], "left_anti").select(*rows.columns)


def finish_rewrite(spark: SparkSession, table: str) -> None:
    """Undo a rewrite that stopped before it was published, or complete one that stopped after."""
    state = _state(spark, table)
    if state is None:
        return
    name, load_id = state
    if name == "published":
        replaced = spark.table(storage.replaced_table(table)).filter(F.col("rewrite_id") == load_id)
        storage.drop_partitions(spark, table, [(r["day"], r["load_id"]) for r in replaced.select("day", "load_id").collect()])
    else:
        storage.drop_partitions(spark, table, [p for p in storage.partitions_of(spark, table) if p[1] == load_id])
        spark.sql(f"ALTER TABLE {storage.replaced_table(table)} DROP IF EXISTS PARTITION (rewrite_id={load_id})")
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{STATE}')")


def replace_partitions(table: str, partitions: DataFrame, *rows: DataFrame) -> None:
    """Replace ``partitions`` (day, load_id) of a log by ``rows``: frames with the log's columns and day.

    The frames are written one after the other, their own partitioning and order kept. They hold
    different days, and may read the log, but only through :func:`read_log`.
    """
    spark = partitions.sparkSession
    finish_rewrite(spark, table)
    ledger, load_id = storage.replaced_table(table), storage.new_load_id()
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ledger} (day INT, load_id BIGINT, rewrite_id BIGINT) USING parquet PARTITIONED BY (rewrite_id)")
    _set_state(spark, table, "writing", load_id)
    replaced = partitions.select("day", "load_id").distinct().coalesce(1).withColumn("rewrite_id", F.lit(load_id).cast("bigint"))
    storage.insert_overwriting_partitions(replaced, ledger)
    for frame in rows:
        storage.insert_overwriting_partitions(frame.withColumn("load_id", F.lit(load_id).cast("bigint")), table)
    _set_state(spark, table, "published", load_id)
    finish_rewrite(spark, table)

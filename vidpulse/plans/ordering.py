"""Global positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[str], name: str, bucket: Column) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole DataFrame.

    ``bucket`` must be a non-decreasing function of ``order`` (for example the first order
    column rounded down to a minute). Rows are numbered within their bucket by a window
    partitioned by bucket; a window over the small per-bucket count table gives each bucket
    its offset. No task holds more than one bucket, and the result is deterministic.
    """
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = staged.withColumn("_rn", F.row_number().over(w))
    counts = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    joined = numbered.join(offsets, "_bucket")
    return joined.withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_bucket", "_rn", "_off")

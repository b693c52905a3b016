"""Ordered sequences within a group, split so that one huge group never fills one task.

A window partitioned by a client sends all of that client's rows to one task.
Here the rows of a group are first cut into buckets by a column that follows
the order (the month of the service date): each bucket is numbered with its own
window, and a small table of per-bucket row counts and last rows stitches the
buckets together. A group holding a third of all rows is then spread over as
many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(df: DataFrame, group: list[str], bucket: Column, order: list[str],
                    carry: list[str]) -> DataFrame:
    """Add ``position`` (1-based, within ``group`` under ``order``) and ``prev_<c>`` for each ``carry`` column.

    ``bucket`` must be non-decreasing along ``order`` within a group (for
    example the month of the first order column). ``order`` must be a total
    order within a group for positions to be unique; ascending, NULLs first,
    as Spark orders by default.
    """
    keys = group + ["_bucket"]
    local_w = Window.partitionBy(*keys).orderBy(*order)
    local = df.withColumn("_bucket", bucket).withColumn("_local_pos", F.row_number().over(local_w))
    for c in carry:
        local = local.withColumn(f"_local_prev_{c}", F.lag(c).over(local_w))
    last_row = F.max(F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_last_{c}") for c in carry]))
    stats = local.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), last_row.alias("_last"))
    bucket_w = Window.partitionBy(*group).orderBy("_bucket")
    offsets = stats.select(
        *keys,
        F.coalesce(F.sum("_n").over(bucket_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         .alias("_offset"),
        *[F.lag(F.col("_last")[f"_last_{c}"]).over(bucket_w).alias(f"_bucket_prev_{c}") for c in carry])
    out = local.join(offsets, keys, "inner").withColumn("position", F.col("_local_pos") + F.col("_offset"))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_local_pos") == 1, F.col(f"_bucket_prev_{c}"))
                             .otherwise(F.col(f"_local_prev_{c}")))
    helpers = ["_bucket", "_local_pos", "_offset"] + [f"_local_prev_{c}" for c in carry] \
        + [f"_bucket_prev_{c}" for c in carry]
    return out.drop(*helpers)

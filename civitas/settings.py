"""Session settings for running the jobs on a large cluster.

The jobs never hard-code partition counts. Instead, adaptive execution starts
every shuffle with many partitions and coalesces them to the advisory size at
run time, splits skewed join partitions, and converts joins to broadcasts only
when a side's measured size is under the threshold. The figures below suit
fact tables in the tens of terabytes on executors with 4-8 GB per core.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Start wide, let adaptive execution merge small partitions after each shuffle.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # A hot key's partition is split when it is 5x the median and over 512 MB.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Broadcast only sides measured below this size; larger sides are shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoint files go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Bloom-filter runtime filters prune the fact-table side of selective joins.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def apply(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Add the cluster settings (and any overrides) to a session builder."""
    for k, v in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(k, v)
    return builder

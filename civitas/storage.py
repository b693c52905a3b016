"""Where jobs write, and how they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor, and a restarted driver, sees the same files. Each run
gets its own fresh sub-folder; nothing is ever overwritten in place, so a plan
never reads a path that it is also writing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for job output."""


def shared_root(spark: SparkSession) -> str:
    """The shared output folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return a DataFrame reading it back.

    Reading back cuts the lineage: later steps start from the stored files
    instead of recomputing the plan, and a lost executor only costs a re-read.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def mark_complete(spark: SparkSession, path: str, tables: list[str]) -> None:
    """Write the completion marker of a multi-table snapshot, after all its tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
    spark.createDataFrame([(stamp, tables)], "completed_at string, tables array<string>") \
        .coalesce(1).write.mode("errorifexists").json(f"{path}/_COMPLETE")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the snapshot at ``path`` carries its completion marker."""
    try:
        return spark.read.schema("completed_at string").json(f"{path}/_COMPLETE").limit(1).count() == 1
    except Exception:
        return False

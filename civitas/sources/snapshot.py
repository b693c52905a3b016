"""Immutable snapshots: a folder per version of all tables, complete only once marked.

A snapshot is written to a new folder, table by table, with service_usage
partitioned by year of service so date-bounded reports prune whole years. The
completion marker is written last; readers refuse a folder without it, so a
half-written snapshot is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas import catalog, storage


class IncompleteSnapshot(RuntimeError):
    """The folder lacks its completion marker."""


def write_snapshot(spark: SparkSession, db: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write every table of ``db`` under ``path`` and mark the snapshot complete; returns reads of it."""
    stored = {}
    for name, df in db.items():
        cols = catalog.table(name).column_names
        if name == "service_usage":
            with_year = df.select(*cols).withColumn("service_year", F.year("service_date"))
            stored[name] = storage.write_table(with_year, f"{path}/{name}", ["service_year"]).select(*cols)
        else:
            stored[name] = storage.write_table(df.select(*cols), f"{path}/{name}")
    storage.mark_complete(spark, path, list(db))
    return stored


def read_snapshot(spark: SparkSession, path: str, names=None) -> dict[str, DataFrame]:
    """Typed reads of a complete snapshot's tables."""
    if not storage.is_complete(spark, path):
        raise IncompleteSnapshot(f"{path} has no completion marker")
    names = catalog.TABLE_NAMES if names is None else names
    out = {}
    for name in names:
        t = catalog.table(name)
        schema = t.schema
        if name == "service_usage":
            schema = schema.add("service_year", T.IntegerType())
        out[name] = spark.read.schema(schema).parquet(f"{path}/{name}").select(*t.column_names)
    return out

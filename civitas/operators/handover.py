"""One self-contained set of rows per ministry, to hand over when responsibilities move.

A set starts with what a ministry is responsible for: its units, institutions
and their staff, services, uses and registrations. It then takes in every row
that its rows refer to, so that no reference breaks on the other side. Rows
taken in this way bring what they refer to themselves, but nothing that refers
to them. References only lead from tables loaded later to tables loaded earlier,
so one pass over the tables in that order reaches them all.

Sets are kept as pairs of a ministry and a key until the end, far fewer than the
rows behind them.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas import catalog, storage

SET = "set_ministry_id"

# What each table's rows belong to: a column and the table it names, parents first.
OWNERS: dict[str, list[tuple[str, str]]] = {
    "directorate": [("ministry_id", "ministry")],
    "agency": [("ministry_id", "ministry")],
    "institution": [("ministry_id", "ministry")],
    "sector": [("directorate_id", "directorate")],
    "department": [("sector_id", "sector"), ("agency_id", "agency")],
    "employee": [("department_id", "department"), ("institution_id", "institution")],
}
# Rows of these tables go wherever the institution goes that they belong to.
OF_INSTITUTION = ("service", "service_usage", "institution_client")


def _all(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts).distinct()


def handover_keys(db: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """For each table, pairs of a ministry (``SET``) and the value of the column by which rows join its set.

    That column is the key, so all rows with one id go together, or the
    institution for services, uses and registrations. The pairs are written
    below ``path``, each table's once.
    """
    ministry = db["ministry"].select(F.col("ministry_id").alias(SET), "ministry_id").where(F.col(SET).isNotNull()).distinct()
    owned = {"ministry": ministry}
    for name, owners in OWNERS.items():
        key = catalog.TABLES[name].key[0]
        owned[name] = storage.write_table(_all([
            db[name].select(key, F.col(column).alias("_owner")).distinct()
            .join(owned[parent].select(SET, F.col(catalog.TABLES[parent].key[0]).alias("_owner")), "_owner").select(SET, key)
            for column, parent in owners]).where(F.col(key).isNotNull()), f"{path}/owned/{name}")

    members = {name: owned["institution"] for name in OF_INSTITUTION}
    referred: dict[str, list[DataFrame]] = {name: [owned[name]] if name in owned else [] for name in catalog.TABLES}
    for name, table in sorted(catalog.TABLES.items(), key=lambda item: -item[1].level):
        if name not in members:
            key = table.key[0]
            known = db[name].select(key).distinct()
            members[name] = storage.write_table(_all(referred[name]).join(known, key, "left_semi").select(SET, key),
                                                f"{path}/members/{name}")
        own = members[name].columns[1]
        for fk in catalog.foreign_keys_of(name):
            if fk.parent in OF_INSTITUTION:
                continue  # A use's service belongs to the same institution, and so to the same sets.
            column = F.explode(fk.columns[0]) if fk.is_list else F.col(fk.columns[0])
            target = fk.parent_columns[0]
            pairs = db[name].select(F.col(own).alias("_own"), column.alias("_to")).where("_to IS NOT NULL").distinct()
            referred[fk.parent].append(pairs.join(members[name].select(SET, F.col(own).alias("_own")), "_own")
                                       .select(SET, F.col("_to").alias(target)))
    return members


def _written(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The rows of one table in all sets; ``SET`` is NULL for rows in none."""
    columns = [f"{c.name} {c.dtype.simpleString()}" for c in catalog.TABLES[name].columns]
    return spark.read.schema(", ".join([f"{SET} bigint", *columns])).parquet(f"{path}/tables/{name}")


def write_handover(db: dict[str, DataFrame], path: str) -> DataFrame:
    """Write every ministry's twelve tables, and the rows in no set, below ``path``; returns the row counts.

    ``read_handover`` reads one set back. The counts have one row for each
    ministry and table, zeros included, and one for each table without a
    ministry: the rows in no set. A row in several sets is written to each.
    """
    spark = db["ministry"].sparkSession
    sets = db["ministry"].select(F.col("ministry_id").alias(SET)).unionByName(spark.createDataFrame([(None,)], f"{SET} bigint")).distinct()
    parts = []
    for name, members in handover_keys(db, path).items():
        rows = db[name].join(members, members.columns[1], "left").select(SET, *db[name].columns)
        rows.write.mode("errorifexists").partitionBy(SET).parquet(f"{path}/tables/{name}")
        # A zero for each set keeps those without rows in the counts.
        parts.append(_written(spark, path, name).select(SET, F.lit(1).alias("n")).unionByName(sets.withColumn("n", F.lit(0)))
                     .groupBy(F.col(SET).alias("ministry_id")).agg(F.sum("n").alias("rows"))
                     .select("ministry_id", F.lit(name).alias("table_name"), "rows"))
    return functools.reduce(DataFrame.unionByName, parts)


def read_handover(spark: SparkSession, path: str, ministry_id: int | None) -> dict[str, DataFrame]:
    """The twelve tables of one ministry's set, or with None the rows that are in no set."""
    return {name: _written(spark, path, name).where(F.col(SET).eqNullSafe(F.lit(ministry_id).cast("long")))
            .select(*table.column_names) for name, table in catalog.TABLES.items()}

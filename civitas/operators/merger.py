"""Merging institutions: everything that belongs to one is carried over to another."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas import catalog, storage

# The tables whose rows belong to an institution, and the rest of the key that the survivor must not hold yet.
CARRIED = {"employee": [], "service": ["service_id"], "service_usage": ["oib", "employee_id", "service_id", "service_date"],
           "institution_client": ["oib"]}


def _refuse_chains(orders: DataFrame) -> None:
    ends = orders.select(F.col("institution_id").alias("id")).unionAll(orders.select("into_id"))
    if repeated := ends.groupBy("id").count().where("count > 1").first():
        raise ValueError(f"institution {repeated['id']} is in several orders; carry them out one after another")


def _carry(table: DataFrame, name: str, orders: DataFrame) -> DataFrame:
    """The merged institutions' rows of one table, with ``into_id`` and whether they are ``dropped``."""
    going = table.join(orders, "institution_id")
    rest = CARRIED[name]
    if not rest:
        return going.withColumn("dropped", F.lit(False))
    # A NULL in the rest of the key matches nothing, so such rows move.
    held = (table.withColumnRenamed("institution_id", "into_id").join(orders.select("into_id"), "into_id", "left_semi")
            .select("into_id", *rest).distinct().withColumn("_held", F.lit(True)))
    return going.join(held, ["into_id", *rest], "left").withColumn("dropped", F.col("_held").isNotNull()).drop("_held")


def _merge_sites(institution: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new institution table, and per merged institution its sites that the survivor lacked or had."""
    def sites(ids: str) -> DataFrame:
        listed = institution.select(F.col("institution_id").alias(ids), F.explode("location_ids").alias("location_id"))
        return listed.where("location_id IS NOT NULL").join(orders.select(ids), ids, "left_semi").distinct()

    judged = (sites("institution_id").join(orders, "institution_id")
              .join(sites("into_id").withColumn("_held", F.lit(True)), ["into_id", "location_id"], "left")
              .select("institution_id", "into_id", "location_id", F.col("_held").isNotNull().alias("dropped")))
    gained = judged.groupBy(F.col("into_id").alias("institution_id")).agg(F.sort_array(F.collect_set("location_id")).alias("_gained"))
    own = F.coalesce("location_ids", F.array().cast("array<bigint>"))
    merged = (institution.join(orders.select("institution_id"), "institution_id", "left_anti").join(gained, "institution_id", "left")
              .withColumn("location_ids", F.when(F.col("_gained").isNull(), F.col("location_ids"))
                          .otherwise(F.concat(own, F.array_except("_gained", own)))))
    return merged.select(*institution.columns), judged


def merge_institutions(db: dict[str, DataFrame], orders: DataFrame, path: str) -> DataFrame:
    """Merge each order's ``institution_id`` into its ``into_id`` and write the five tables concerned below ``path``.

    Staff, services, uses and registrations get the survivor's id. A row is
    dropped instead if the survivor already had one with the same rest of the
    key, so no key is repeated and no reference breaks; ``<path>/dropped/<table>``
    keeps those rows as they were. The survivor also gains the sites it lacks.
    An institution may be in one order only (else ``ValueError``). Returns one
    row per merged institution and table with the rows, or for 'institution'
    the sites, ``moved`` and ``dropped``.
    """
    orders = orders.select("institution_id", "into_id").distinct()
    _refuse_chains(orders)
    institution, logs = _merge_sites(db["institution"], orders)
    storage.write_table(institution, f"{path}/institution")
    logs = {"institution": logs}
    for name in CARRIED:
        columns = catalog.TABLES[name].column_names
        log = logs[name] = storage.write_table(_carry(db[name].select(*columns), name, orders), f"{path}/carried/{name}")
        moved = log.where("NOT dropped").withColumn("institution_id", F.col("into_id")).select(*columns)
        staying = db[name].join(orders.select("institution_id"), "institution_id", "left_anti").select(*columns)
        storage.write_table(staying.unionByName(moved), f"{path}/{name}")
        storage.write_table(log.where("dropped").select(*columns), f"{path}/dropped/{name}")
    counts = []
    for name, log in logs.items():
        # A row of zeros for each order keeps institutions without rows in the report.
        rows = log.select("institution_id", "into_id", (~F.col("dropped")).cast("long").alias("moved"), F.col("dropped").cast("long").alias("dropped"))
        none = orders.select("institution_id", "into_id", F.lit(0).cast("long").alias("moved"), F.lit(0).cast("long").alias("dropped"))
        counts.append(rows.unionByName(none).groupBy("institution_id", "into_id").agg(F.sum("moved").alias("moved"), F.sum("dropped").alias("dropped"))
                      .select("institution_id", F.lit(name).alias("table_name"), "into_id", "moved", "dropped"))
    return functools.reduce(DataFrame.unionByName, counts)

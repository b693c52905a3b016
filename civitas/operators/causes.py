"""Which faults make a validated load reject the rows beneath them."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas import catalog, storage
from civitas.functions.columns import all_set, key_text

CAUSE = ["cause_table", "cause_key"]


def reject_causes(rejected: dict[str, DataFrame], path: str) -> DataFrame:
    """Per faulty key with rejected rows beneath it: how many it blocks, and how many it alone keeps out.

    ``rejected`` holds each table's rejected rows with their ``reasons``. A key is
    a cause if one of its rows has a fault of its own, that is any reason but a
    rejected parent. Rows lie beneath it if they refer to it directly or through
    other rejected rows. ``freed_rows`` counts those without a fault of their
    own that lie beneath no other cause.

    Tables are taken parents first. Rows with the same references are counted
    before they meet the causes above them, and only the causes above each key,
    stored below ``path``, pass to the next table.
    """
    above: dict[str, DataFrame] = {}
    counts = []
    parents = {fk.parent for fk in catalog.FOREIGN_KEYS if not fk.is_list}
    for name, table in sorted(catalog.TABLES.items(), key=lambda item: item[1].level):
        references = [fk for fk in catalog.foreign_keys_of(name) if not fk.is_list]
        key = list(table.key) if name in parents else []
        columns = list(dict.fromkeys([*key, *[c for fk in references for c in fk.columns]]))
        own = F.exists("reasons", lambda reason: ~reason.startswith("parent_rejected:"))
        groups = rejected[name].groupBy(*columns, own.alias("own")).agg(F.count(F.lit(1)).alias("rows"))
        found = [groups.join(above[fk.parent].withColumnsRenamed(dict(zip(fk.parent_columns, fk.columns))), list(fk.columns))
                 .select(*groups.columns, *CAUSE) for fk in references]
        if found:
            beneath = storage.write_table(functools.reduce(DataFrame.unionByName, found).distinct(), f"{path}/beneath/{name}")
            counts.append(beneath.select(*CAUSE, F.col("rows").alias("blocked_rows"), F.lit(0).cast("long").alias("freed_rows")))
            # The smallest of one cause is that cause.
            alone = (beneath.where("NOT own").groupBy(*groups.columns).agg(F.count(F.lit(1)).alias("_causes"), F.min(F.struct(*CAUSE)).alias("_cause"))
                     .where("_causes = 1"))
            counts.append(alone.select("_cause.*", F.lit(0).cast("long").alias("blocked_rows"), F.col("rows").alias("freed_rows")))
        if key:
            faults = groups.where(F.col("own") & all_set(key)).select(*key, F.lit(name).alias("cause_table"), key_text(key).alias("cause_key"))
            passed = [faults, beneath.where(all_set(key)).select(*key, *CAUSE)] if found else [faults]
            above[name] = storage.write_table(functools.reduce(DataFrame.unionByName, passed).distinct(), f"{path}/above/{name}")
    return (functools.reduce(DataFrame.unionByName, counts).groupBy(F.col("cause_table").alias("table_name"), F.col("cause_key").alias("row_key"))
            .agg(F.sum("blocked_rows").alias("blocked_rows"), F.sum("freed_rows").alias("freed_rows")))

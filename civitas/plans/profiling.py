"""Profiles that measure declared properties of the model on the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas import catalog
from civitas.functions.columns import all_set

# Declared one-to-many relationships: name, parent table, parent key columns,
# child table, child columns (same order as the parent key).
RELATIONSHIPS = [
    ("ministry_directorate", "ministry", ["ministry_id"], "directorate", ["ministry_id"]),
    ("ministry_agency", "ministry", ["ministry_id"], "agency", ["ministry_id"]),
    ("ministry_institution", "ministry", ["ministry_id"], "institution", ["ministry_id"]),
    ("directorate_sector", "directorate", ["directorate_id"], "sector", ["directorate_id"]),
    ("sector_department", "sector", ["sector_id"], "department", ["sector_id"]),
    ("agency_department", "agency", ["agency_id"], "department", ["agency_id"]),
    ("department_employee", "department", ["department_id"], "employee", ["department_id"]),
    ("institution_employee", "institution", ["institution_id"], "employee", ["institution_id"]),
    ("institution_service", "institution", ["institution_id"], "service", ["institution_id"]),
    ("client_usage", "client", ["oib"], "service_usage", ["oib"]),
    ("employee_usage", "employee", ["employee_id"], "service_usage", ["employee_id"]),
    ("service_usage", "service", ["service_id", "institution_id"], "service_usage",
     ["service_id", "institution_id"]),
]


def cardinality_profile(db: dict[str, DataFrame]) -> DataFrame:
    """Per declared one-to-many relationship: parents, childless parents and least/most/mean children.

    Children are counted per key with a partial aggregate before the join, so a
    parent with a third of all children costs no more than any other.
    """
    parts = []
    for name, parent, pkey, child, ccols in RELATIONSHIPS:
        parents = db[parent].select(*pkey).where(all_set(pkey)).distinct()
        counts = (db[child].where(all_set(ccols)).groupBy(*[F.col(c).alias(p) for c, p in zip(ccols, pkey)])
                  .agg(F.count(F.lit(1)).alias("children")))
        per_parent = parents.join(counts, pkey, "left").select(
            F.coalesce("children", F.lit(0).cast("long")).alias("children"))
        parts.append(per_parent.agg(
            F.count(F.lit(1)).alias("parents"), F.count_if(F.col("children") == 0).alias("childless"),
            F.min("children").alias("min_children"), F.max("children").alias("max_children"),
            F.avg("children").cast("double").alias("mean_children"))
            .select(F.lit(name).alias("relationship"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def volume_report(db: dict[str, DataFrame], bounds: tuple[int, int] = catalog.VOLUME_BOUNDS) -> DataFrame:
    """Row count and distinct keys per table, checked against the design's volume bounds (advisory)."""
    lo, hi = bounds
    parts = []
    for name, t in catalog.TABLES.items():
        df = db[name]
        # One pass: group by the key (NULL keys form their own groups), then
        # total the rows and count the groups whose key is complete.
        per_key = df.groupBy(*t.key).agg(F.count(F.lit(1)).alias("n"), all_set(t.key).alias("complete"))
        parts.append(per_key.agg(F.sum("n").cast("long").alias("row_count"),
                                 F.count_if("complete").alias("distinct_keys")).select(
            F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"),
            "distinct_keys",
            F.coalesce("row_count", F.lit(0).cast("long")).between(lo, hi).alias("within_bounds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of what each profile returns, over the tables as views.

def _cardinality_sql() -> str:
    parts = []
    for name, parent, pkey, child, ccols in RELATIONSHIPS:
        pk = ", ".join(pkey)
        set_p = " AND ".join(f"{c} IS NOT NULL" for c in pkey)
        set_c = " AND ".join(f"{c} IS NOT NULL" for c in ccols)
        on = " AND ".join(f"p.{p} = c.{c}" for p, c in zip(pkey, ccols))
        parts.append(
            f"SELECT '{name}', count(*), count(*) FILTER (WHERE n = 0), min(n), max(n), avg(n) FROM ("
            f"SELECT p.*, (SELECT count(*) FROM {child} c WHERE {set_c} AND {on}) AS n "
            f"FROM (SELECT DISTINCT {pk} FROM {parent} WHERE {set_p}) p)")
    return "\nUNION ALL\n".join(parts)


CARDINALITY_PROFILE_SQL = _cardinality_sql()

VOLUME_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}', (SELECT count(*) FROM {name}), (SELECT count(*) FROM (SELECT DISTINCT {', '.join(t.key)} "
    f"FROM {name} WHERE {' AND '.join(c + ' IS NOT NULL' for c in t.key)})), "
    f"(SELECT count(*) FROM {name}) BETWEEN {catalog.VOLUME_BOUNDS[0]} AND {catalog.VOLUME_BOUNDS[1]}"
    for name, t in catalog.TABLES.items())

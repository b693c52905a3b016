"""Following the model's relationships: parent lookups, bridges and the organisation tree.

Each relationship is an equi-join. Lookups that may hold repeated parent rows
are first reduced to one row per key (smallest attribute wins), so a repeated
parent never multiplies the child rows. The organisation tree has a fixed
depth of three, so its closure is three joins, not a recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.columns import (
    SERVICE_KEY,
    USE_COLUMNS,
    all_set,
    distinct_uses,
    epoch_days_between,
    institution_ministry,
    institution_sites,
    key_text,
    parent_kind,
    service_prices,
)


def _prefixed(parent: DataFrame, key: str, cols: list[str], prefix: str) -> DataFrame:
    return parent.select(key, *[F.col(c).alias(prefix + c) for c in cols])


def join_parent(child: DataFrame, parent: DataFrame, key: str, cols: list[str], prefix: str) -> DataFrame:
    """Inner join across a mandatory foreign key, adding prefixed parent columns."""
    return child.join(_prefixed(parent, key, cols, prefix), key, "inner").select(
        *child.columns, *[prefix + c for c in cols])


def join_optional_parent(child: DataFrame, parent: DataFrame, key: str, cols: list[str],
                         prefix: str) -> DataFrame:
    """Left join across an optional foreign key; children without a parent keep NULL parent columns."""
    return child.join(_prefixed(parent, key, cols, prefix), key, "left").select(
        *child.columns, *[prefix + c for c in cols])


def service_catalog(service: DataFrame, institution: DataFrame) -> DataFrame:
    """Each service row of an existing institution, with the institution's name and tier."""
    inst = institution.groupBy("institution_id").agg(F.min("name").alias("institution_name"),
                                                     F.min("tier").alias("tier"))
    return service.join(inst, "institution_id", "inner").select(
        "institution_id", "institution_name", "tier", "service_id",
        F.col("name").alias("service_name"), "price", "description")


def build_bridge(institution: DataFrame) -> DataFrame:
    """The institution-site bridge: distinct non-NULL (institution_id, location_id) pairs."""
    return institution_sites(institution)


def institution_locations(institution: DataFrame, site: DataFrame) -> DataFrame:
    """One row per institution and address of each existing site it lists."""
    return (build_bridge(institution).join(site.distinct(), "location_id", "inner")
            .select("institution_id", "location_id", "address", "postal_code", "municipality", "county"))


def institution_clients(institution_client: DataFrame, institution: DataFrame, client: DataFrame) -> DataFrame:
    """One row per registered (institution, client) pair and client row, with the client's details."""
    pairs = (institution_client.select("institution_id", "oib")
             .where(F.col("institution_id").isNotNull() & F.col("oib").isNotNull()).distinct()
             .join(institution.select("institution_id"), "institution_id", "left_semi"))
    return pairs.join(client.distinct(), "oib", "inner").select(
        "institution_id", "oib", "first_name", "last_name", "email")


def department_lineage(department: DataFrame, sector: DataFrame, directorate: DataFrame,
                       agency: DataFrame, ministry: DataFrame) -> DataFrame:
    """Per department: its kind of parent and its directorate and ministry up either branch.

    A ministry is only reported when every link up the branch exists; a
    department with both parents (an arc violation) gets no ministry.
    """
    ministries = ministry.select("ministry_id").distinct().withColumn("m_ok", F.lit(True))
    sec = sector.groupBy("sector_id").agg(F.min("directorate_id").alias("s_directorate_id"),
                                          F.lit(True).alias("s_ok"))
    dirm = (directorate.join(ministries, "ministry_id", "left_semi")
            .groupBy(F.col("directorate_id").alias("s_directorate_id"))
            .agg(F.min("ministry_id").alias("d_ministry_id")))
    agm = (agency.join(ministries, "ministry_id", "left_semi")
           .groupBy("agency_id").agg(F.min("ministry_id").alias("a_ministry_id")))
    kind = parent_kind("sector_id", "agency_id", "sector", "agency")
    joined = (department.select("department_id", "sector_id", "agency_id")
              .join(sec, "sector_id", "left")
              .join(dirm, "s_directorate_id", "left")
              .join(agm, "agency_id", "left"))
    return joined.select(
        "department_id",
        kind.alias("parent_kind"),
        "sector_id", "agency_id",
        F.when(kind == "sector", F.col("s_directorate_id")).alias("directorate_id"),
        F.when(kind == "sector", F.col("d_ministry_id"))
         .when(kind == "agency", F.col("a_ministry_id")).alias("ministry_id"),
    )


def employee_workplace(employee: DataFrame, institution: DataFrame, department: DataFrame,
                       sector: DataFrame, directorate: DataFrame, agency: DataFrame,
                       ministry: DataFrame) -> DataFrame:
    """Per employee id: workplace kind, workplace id and name, and the ministry by any path.

    Repeated rows of one employee are resolved to the row with the smallest
    department_id, then institution_id (NULLs last), using an aggregate rather
    than a window so one employee with many rows never fills one task.
    """
    rows = (employee.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.min(F.struct(
        F.col("department_id").isNull().alias("no_dep"), "department_id",
        F.col("institution_id").isNull().alias("no_inst"), "institution_id")).alias("r"))
        .select("employee_id", F.col("r.department_id").alias("department_id"),
                F.col("r.institution_id").alias("institution_id")))
    kind = parent_kind("institution_id", "department_id", "institution", "department")
    inst = (institution.groupBy("institution_id").agg(F.min("name").alias("i_name"))
            .join(institution_ministry(institution, ministry).withColumnRenamed("ministry_id", "i_ministry_id"),
                  "institution_id", "left"))
    dep = (department.groupBy("department_id").agg(F.min("name").alias("d_name"))
           .join(department_lineage(department, sector, directorate, agency, ministry)
                 .groupBy("department_id").agg(F.min("ministry_id").alias("d_ministry_id")),
                 "department_id", "left"))
    joined = rows.join(inst, "institution_id", "left").join(dep, "department_id", "left")
    return joined.select(
        "employee_id",
        kind.alias("workplace_kind"),
        F.when(kind == "institution", F.col("institution_id"))
         .when(kind == "department", F.col("department_id")).alias("workplace_id"),
        F.when(kind == "institution", F.col("i_name"))
         .when(kind == "department", F.col("d_name")).alias("workplace_name"),
        F.when(kind == "institution", F.col("i_ministry_id"))
         .when(kind == "department", F.col("d_ministry_id")).alias("ministry_id"),
    )


def org_edges(ministry: DataFrame, directorate: DataFrame, agency: DataFrame, sector: DataFrame,
              department: DataFrame) -> DataFrame:
    """Parent-to-child edges between organisation units whose parent row exists.

    A unit is (kind, id) because ids overlap between unit tables. A department
    with both a sector and an agency violates its arc and gets no edge.
    """
    def edges(child, child_kind, child_id, fk, parent, parent_kind_, parent_id, extra=None):
        c = child.where(F.col(fk).isNotNull())
        if extra is not None:
            c = c.where(extra)
        c = c.join(parent.select(F.col(parent_id).alias(fk)).distinct(), fk, "left_semi")
        return c.select(F.lit(parent_kind_).alias("ancestor_kind"), F.col(fk).alias("ancestor_id"),
                        F.lit(child_kind).alias("descendant_kind"), F.col(child_id).alias("descendant_id"))
    single = ~(F.col("sector_id").isNotNull() & F.col("agency_id").isNotNull())
    parts = [
        edges(directorate, "directorate", "directorate_id", "ministry_id", ministry, "ministry", "ministry_id"),
        edges(agency, "agency", "agency_id", "ministry_id", ministry, "ministry", "ministry_id"),
        edges(sector, "sector", "sector_id", "directorate_id", directorate, "directorate", "directorate_id"),
        edges(department, "department", "department_id", "sector_id", sector, "sector", "sector_id", single),
        edges(department, "department", "department_id", "agency_id", agency, "agency", "agency_id", single),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def org_closure(ministry: DataFrame, directorate: DataFrame, agency: DataFrame, sector: DataFrame,
                department: DataFrame) -> DataFrame:
    """Every ancestor-descendant pair of organisation units, 1 to 3 edges apart."""
    e1 = org_edges(ministry, directorate, agency, sector, department)
    step = e1.select(F.col("ancestor_kind").alias("mid_kind"), F.col("ancestor_id").alias("mid_id"),
                     F.col("descendant_kind").alias("next_kind"), F.col("descendant_id").alias("next_id"))

    def extend(paths):
        return (paths.join(step, (paths.descendant_kind == step.mid_kind) & (paths.descendant_id == step.mid_id))
                .select("ancestor_kind", "ancestor_id", F.col("next_kind").alias("descendant_kind"),
                        F.col("next_id").alias("descendant_id"), (F.col("depth") + 1).alias("depth")))
    d1 = e1.withColumn("depth", F.lit(1))
    d2 = extend(d1)
    d3 = extend(d2)
    return (d1.unionByName(d2).unionByName(d3)
            .groupBy("ancestor_kind", "ancestor_id", "descendant_kind", "descendant_id")
            .agg(F.min("depth").cast("int").alias("depth")))


def usage_detail(usage: DataFrame, client: DataFrame, employee: DataFrame, service: DataFrame,
                 institution: DataFrame, ministry: DataFrame) -> DataFrame:
    """One wide row per use with client, employee, service, price, institution and ministry.

    Every lookup is reduced to one row per key first, so the join keeps exactly
    one row per use; a missing parent gives NULL attributes, never a lost use.
    """
    cl = client.groupBy("oib").agg(F.min("last_name").alias("client_last_name"))
    em = employee.groupBy("employee_id").agg(F.min("last_name").alias("employee_last_name"))
    sv = service.groupBy(*SERVICE_KEY).agg(F.min("name").alias("service_name"), F.max("price").alias("price"))
    mn = ministry.groupBy("ministry_id").agg(F.min("name").alias("ministry_name"))
    it = (institution.groupBy("institution_id").agg(F.min("name").alias("institution_name"))
          .join(institution_ministry(institution, ministry), "institution_id", "left")
          .join(mn, "ministry_id", "left"))
    return (distinct_uses(usage)
            .join(cl, "oib", "left").join(em, "employee_id", "left")
            .join(sv, SERVICE_KEY, "left").join(it, "institution_id", "left")
            .select("service_date", "oib", "employee_id", "service_id", "institution_id", "insurance",
                    "client_last_name", "employee_last_name", "service_name", "price",
                    "institution_name", "ministry_id", "ministry_name"))


def parents_by_activity(parent: DataFrame, child: DataFrame, parent_key: list[str], child_columns: list[str],
                        active: bool) -> DataFrame:
    """Distinct parent keys that some child row refers to (``active``) or that none does.

    Child references are reduced to distinct values before the semi or anti
    join, so the shuffle carries one row per referenced key.
    """
    refs = (child.select(*[F.col(c).alias(p) for c, p in zip(child_columns, parent_key)])
            .where(all_set(parent_key)).distinct())
    keys = parent.select(*parent_key).where(all_set(parent_key)).distinct()
    return keys.join(refs, parent_key, "left_semi" if active else "left_anti")


def unused_services(service: DataFrame, usage: DataFrame) -> DataFrame:
    """Service keys that no usage row refers to (the same code at another institution does not count)."""
    return parents_by_activity(service, usage, SERVICE_KEY, SERVICE_KEY, active=False)


def clients_never_served(client: DataFrame, usage: DataFrame, institution_client: DataFrame) -> DataFrame:
    """Clients in no usage row, with how many institutions register them."""
    never = parents_by_activity(client, usage, ["oib"], ["oib"], active=False)
    reg = institution_client.groupBy("oib").agg(F.countDistinct("institution_id").alias("registered_at"))
    return never.join(reg, "oib", "left").select(
        "oib", F.coalesce("registered_at", F.lit(0).cast("long")).alias("registered_at"))


def usage_mismatches(usage: DataFrame, employee: DataFrame, institution_client: DataFrame) -> DataFrame:
    """Uses whose employee does not work at the use's institution, or whose client is not registered there."""
    works = (employee.select("employee_id", "institution_id")
             .where(F.col("employee_id").isNotNull() & F.col("institution_id").isNotNull())
             .distinct().withColumn("works_here", F.lit(True)))
    reg = (institution_client.select("institution_id", "oib")
           .where(F.col("institution_id").isNotNull() & F.col("oib").isNotNull())
           .distinct().withColumn("registered_here", F.lit(True)))
    flagged = (distinct_uses(usage)
               .join(works, ["employee_id", "institution_id"], "left")
               .join(reg, ["institution_id", "oib"], "left")
               .select("service_date", "oib", "employee_id", "service_id", "institution_id", "insurance",
                       F.col("works_here").isNull().alias("employee_elsewhere"),
                       F.col("registered_here").isNull().alias("client_unregistered")))
    return flagged.where(F.col("employee_elsewhere") | F.col("client_unregistered"))


def usage_time_faults(usage: DataFrame, employee: DataFrame) -> DataFrame:
    """Uses dated before their employee was hired, or recorded before the day of the service began (UTC).

    Copies and resends are one use, which counts as early if any of them is. The
    earliest hire date of an employee's rows counts.
    """
    hired = employee.groupBy("employee_id").agg(F.min("hire_date").alias("hired"))
    return (usage.groupBy(*USE_COLUMNS).agg(F.min("received_at").alias("received_at")).join(hired, "employee_id", "left")
            .select(*USE_COLUMNS, F.coalesce(F.col("service_date") < F.col("hired"), F.lit(False)).alias("before_hire"),
                    F.coalesce(epoch_days_between("service_date", "received_at") < 0, F.lit(False)).alias("received_early"))
            .where("before_hire OR received_early"))


def normalize_extract(wide: DataFrame, mapping: dict[str, tuple[list[str], list[str]]]) -> tuple[dict, DataFrame]:
    """Split a flat extract into keyed tables and report keys whose attributes disagree.

    ``mapping`` maps each table to (key columns, attribute columns) of the
    extract. Each rebuilt table is made distinct; a key held by more than one
    distinct row is a conflict. Returns (tables, conflicts).
    """
    tables, conflicts = {}, None
    for name, (key, attrs) in mapping.items():
        t = wide.select(*key, *attrs).distinct()
        tables[name] = t
        c = (t.groupBy(*key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
             .select(F.lit(name).alias("table_name"), key_text(key).alias("key_text"), "versions"))
        conflicts = c if conflicts is None else conflicts.unionByName(c)
    return tables, conflicts


# DuckDB statements of what each query returns, over the tables as views.

_SITE_PAIRS = ("pairs AS (SELECT DISTINCT institution_id, loc AS location_id FROM "
               "(SELECT institution_id, unnest(location_ids) AS loc FROM institution) "
               "WHERE loc IS NOT NULL AND institution_id IS NOT NULL)")
_INST_MINISTRY = ("im AS (SELECT institution_id, min(ministry_id) AS ministry_id FROM institution "
                  "WHERE ministry_id IN (SELECT ministry_id FROM ministry) GROUP BY 1)")
_USES = ("uses AS (SELECT DISTINCT service_date, oib, employee_id, service_id, institution_id, insurance "
         "FROM service_usage)")

INSTITUTION_MINISTRY_JOIN_SQL = """
SELECT i.institution_id, i.tier, i.name, i.description, i.ministry_id, i.contact, i.location_ids,
       m.name, m.minister, m.contact
FROM institution i JOIN ministry m ON m.ministry_id = i.ministry_id
"""

DIRECTORATE_MINISTRY_JOIN_SQL = """
SELECT d.directorate_id, d.ministry_id, d.director, d.contact, d.name, m.name, m.minister, m.contact
FROM directorate d LEFT JOIN ministry m ON m.ministry_id = d.ministry_id
"""

SERVICE_CATALOG_SQL = """
SELECT s.institution_id, i.name, i.tier, s.service_id, s.name, s.price, s.description
FROM service s JOIN (SELECT institution_id, min(name) AS name, min(tier) AS tier FROM institution GROUP BY 1) i
  ON i.institution_id = s.institution_id
"""

BRIDGE_PAIRS_SQL = f"WITH {_SITE_PAIRS} SELECT institution_id, location_id FROM pairs"

INSTITUTION_LOCATIONS_SQL = f"""
WITH {_SITE_PAIRS}
SELECT p.institution_id, p.location_id, s.address, s.postal_code, s.municipality, s.county
FROM pairs p JOIN (SELECT DISTINCT * FROM site) s ON s.location_id = p.location_id
"""

INSTITUTION_CLIENTS_SQL = """
WITH p AS (SELECT DISTINCT institution_id, oib FROM institution_client
           WHERE institution_id IS NOT NULL AND oib IS NOT NULL
             AND institution_id IN (SELECT institution_id FROM institution))
SELECT p.institution_id, p.oib, c.first_name, c.last_name, c.email
FROM p JOIN (SELECT DISTINCT * FROM client) c ON c.oib = p.oib
"""

ORG_CLOSURE_SQL = """
WITH e AS (
  SELECT 'ministry' AS ak, ministry_id AS aid, 'directorate' AS dk, directorate_id AS did FROM directorate
    WHERE ministry_id IN (SELECT ministry_id FROM ministry)
  UNION SELECT 'ministry', ministry_id, 'agency', agency_id FROM agency
    WHERE ministry_id IN (SELECT ministry_id FROM ministry)
  UNION SELECT 'directorate', directorate_id, 'sector', sector_id FROM sector
    WHERE directorate_id IN (SELECT directorate_id FROM directorate)
  UNION SELECT 'sector', sector_id, 'department', department_id FROM department
    WHERE agency_id IS NULL AND sector_id IN (SELECT sector_id FROM sector)
  UNION SELECT 'agency', agency_id, 'department', department_id FROM department
    WHERE sector_id IS NULL AND agency_id IN (SELECT agency_id FROM agency)),
p AS (SELECT ak, aid, dk, did, 1 AS depth FROM e
      UNION ALL SELECT a.ak, a.aid, b.dk, b.did, 2 FROM e a JOIN e b ON b.ak = a.dk AND b.aid = a.did
      UNION ALL SELECT a.ak, a.aid, c.dk, c.did, 3 FROM e a JOIN e b ON b.ak = a.dk AND b.aid = a.did
                JOIN e c ON c.ak = b.dk AND c.aid = b.did)
SELECT ak, aid, dk, did, CAST(min(depth) AS INTEGER) FROM p GROUP BY 1, 2, 3, 4
"""

USAGE_DETAIL_SQL = f"""
WITH {_USES}, {_INST_MINISTRY}
SELECT u.service_date, u.oib, u.employee_id, u.service_id, u.institution_id, u.insurance,
       c.last_name, e.last_name, s.name, s.price, i.name, im.ministry_id, m.name
FROM uses u
LEFT JOIN (SELECT oib, min(last_name) AS last_name FROM client GROUP BY 1) c ON c.oib = u.oib
LEFT JOIN (SELECT employee_id, min(last_name) AS last_name FROM employee GROUP BY 1) e
  ON e.employee_id = u.employee_id
LEFT JOIN (SELECT service_id, institution_id, min(name) AS name, max(price) AS price FROM service GROUP BY 1, 2) s
  ON s.service_id = u.service_id AND s.institution_id = u.institution_id
LEFT JOIN (SELECT institution_id, min(name) AS name FROM institution GROUP BY 1) i
  ON i.institution_id = u.institution_id
LEFT JOIN im ON im.institution_id = u.institution_id
LEFT JOIN (SELECT ministry_id, min(name) AS name FROM ministry GROUP BY 1) m ON m.ministry_id = im.ministry_id
"""

UNUSED_SERVICES_SQL = """
SELECT DISTINCT s.service_id, s.institution_id FROM service s
WHERE NOT EXISTS (SELECT 1 FROM service_usage u WHERE u.service_id = s.service_id
                  AND u.institution_id = s.institution_id)
"""

CLIENTS_NEVER_SERVED_SQL = """
SELECT c.oib, (SELECT count(DISTINCT r.institution_id) FROM institution_client r WHERE r.oib = c.oib)
FROM (SELECT DISTINCT oib FROM client WHERE oib IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM service_usage u WHERE u.oib = c.oib)
"""

USAGE_MISMATCHES_SQL = f"""
WITH {_USES},
f AS (SELECT u.*,
        NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = u.employee_id
                    AND e.institution_id = u.institution_id) AS employee_elsewhere,
        NOT EXISTS (SELECT 1 FROM institution_client r WHERE r.institution_id = u.institution_id
                    AND r.oib = u.oib) AS client_unregistered
      FROM uses u)
SELECT * FROM f WHERE employee_elsewhere OR client_unregistered
"""

USAGE_TIME_FAULTS_SQL = """
WITH u AS (SELECT service_date, oib, employee_id, service_id, institution_id, insurance, min(received_at) AS received_at
           FROM service_usage GROUP BY ALL),
h AS (SELECT employee_id, min(hire_date) AS hired FROM employee GROUP BY 1)
SELECT u.* EXCLUDE (received_at), coalesce(service_date < hired, false) AS before_hire,
       coalesce(epoch_us(received_at) < epoch_us(CAST(service_date AS TIMESTAMP)), false) AS received_early
FROM u LEFT JOIN h USING (employee_id) WHERE before_hire OR received_early
"""

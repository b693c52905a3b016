"""Reports over service usage, staffing, coverage and the organisation.

Every report is one lazy DataFrame plan. Aggregations are written so that
Spark can pre-aggregate before each shuffle: a hot institution or client only
makes its partial aggregate bigger, never a single task's input. Small lookup
tables (ministries, institutions, services) are joined without hints, so
Catalyst and adaptive execution broadcast them only while their measured size
stays under the broadcast threshold and fall back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.columns import (
    SERVICE_KEY,
    distinct_uses,
    institution_ministry,
    institution_sites,
    normalised_text,
    oib_text,
    parent_kind,
    service_prices,
)
from civitas.operators.navigation import employee_workplace

VALUE = "decimal(22,2)"


def usage_summary(usage: DataFrame, service: DataFrame, institution: DataFrame,
                  ministry: DataFrame) -> DataFrame:
    """Uses, distinct clients and list value per ministry, institution and insurance.

    A use is counted once however often it was resent. Only uses of an existing
    service key count; a key's price is its largest non-NULL price. Insurance
    is grouped exactly as recorded (NULL is its own group). An institution with
    no valid ministry lands in the NULL ministry group.
    """
    priced = distinct_uses(usage).join(service_prices(service), SERVICE_KEY, "inner")
    per_institution = priced.groupBy("institution_id", "insurance").agg(
        F.count(F.lit(1)).alias("uses"),
        F.countDistinct("oib").alias("clients"),
        F.sum("price").cast(VALUE).alias("list_value"),
    )
    return (per_institution.join(institution_ministry(institution, ministry), "institution_id", "left")
            .select("ministry_id", "institution_id", "insurance", "uses", "clients", "list_value"))


USAGE_SUMMARY_SQL = """
WITH uses AS (SELECT DISTINCT service_date, oib, employee_id, service_id, institution_id, insurance
              FROM service_usage),
prices AS (SELECT service_id, institution_id, max(price) AS price FROM service GROUP BY 1, 2),
inst_min AS (SELECT i.institution_id, min(i.ministry_id) AS ministry_id FROM institution i
             WHERE i.ministry_id IN (SELECT ministry_id FROM ministry) GROUP BY 1)
SELECT m.ministry_id, u.institution_id, u.insurance, count(*) AS uses, count(DISTINCT u.oib) AS clients,
       CAST(sum(p.price) AS DECIMAL(22,2)) AS list_value
FROM uses u JOIN prices p ON p.service_id = u.service_id AND p.institution_id = u.institution_id
LEFT JOIN inst_min m ON m.institution_id = u.institution_id
GROUP BY m.ministry_id, u.institution_id, u.insurance
"""


def institution_scorecard(institution: DataFrame, usage: DataFrame, service: DataFrame,
                          institution_client: DataFrame, employee: DataFrame) -> DataFrame:
    """One row per institution: uses, clients, registered clients, staff, services, sites, list value."""
    ids = institution.select("institution_id").where(F.col("institution_id").isNotNull()).distinct()
    uses = (distinct_uses(usage).join(service_prices(service), SERVICE_KEY, "left")
            .groupBy("institution_id").agg(F.count(F.lit(1)).alias("uses"),
                                           F.countDistinct("oib").alias("clients"),
                                           F.sum("price").cast(VALUE).alias("list_value")))
    registered = institution_client.groupBy("institution_id").agg(F.countDistinct("oib").alias("registered"))
    staff = employee.groupBy("institution_id").agg(F.countDistinct("employee_id").alias("staff"))
    services = service.groupBy("institution_id").agg(F.countDistinct("service_id").alias("services"))
    sites = institution_sites(institution).groupBy("institution_id").agg(F.count(F.lit(1)).alias("sites"))
    out = ids
    for part in (uses, registered, staff, services, sites):
        out = out.join(part, "institution_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "institution_id",
        *[F.coalesce(c, zero).alias(c) for c in ("uses", "clients", "registered", "staff", "services", "sites")],
        "list_value")


def ministry_overview(ministry: DataFrame, institution: DataFrame, employee: DataFrame,
                      department: DataFrame, sector: DataFrame, directorate: DataFrame,
                      agency: DataFrame, usage: DataFrame, service: DataFrame) -> DataFrame:
    """Per ministry: institutions, staff by any path, uses and list value, plus an unassigned group.

    The four measures are computed separately, stacked with zeros and summed
    per ministry, so the NULL (unassigned) group is grouped like any other.
    """
    inst_min = institution_ministry(institution, ministry)
    inst = (institution.select("institution_id").where(F.col("institution_id").isNotNull()).distinct()
            .join(inst_min, "institution_id", "left"))
    staff = employee_workplace(employee, institution, department, sector, directorate, agency, ministry)
    uses = (distinct_uses(usage).join(inst_min, "institution_id", "left")
            .join(service_prices(service), SERVICE_KEY, "left"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast(VALUE)
    parts = [
        ministry.select("ministry_id").distinct().select("ministry_id", zero.alias("institutions"),
                                                         zero.alias("staff"), zero.alias("uses"),
                                                         none.alias("list_value")),
        inst.groupBy("ministry_id").agg(F.countDistinct("institution_id").alias("institutions"))
            .select("ministry_id", "institutions", zero.alias("staff"), zero.alias("uses"),
                    none.alias("list_value")),
        staff.groupBy("ministry_id").agg(F.countDistinct("employee_id").alias("staff"))
             .select("ministry_id", zero.alias("institutions"), "staff", zero.alias("uses"),
                     none.alias("list_value")),
        uses.groupBy("ministry_id").agg(F.count(F.lit(1)).alias("uses"), F.sum("price").alias("list_value"))
            .select("ministry_id", zero.alias("institutions"), zero.alias("staff"), "uses",
                    F.col("list_value").cast(VALUE).alias("list_value")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("ministry_id").agg(
        F.sum("institutions").cast("long").alias("institutions"),
        F.sum("staff").cast("long").alias("staff"),
        F.sum("uses").cast("long").alias("uses"),
        F.sum("list_value").cast(VALUE).alias("list_value"))


def headcount_rollup(employee: DataFrame, institution: DataFrame, department: DataFrame,
                     sector: DataFrame, directorate: DataFrame, agency: DataFrame,
                     ministry: DataFrame) -> DataFrame:
    """Staff by ministry, workplace kind and workplace with subtotals and a grand total.

    ``level`` is the number of rolled-up columns (0 finest, 3 grand total), which
    tells a subtotal apart from a genuinely unassigned NULL.
    """
    wp = employee_workplace(employee, institution, department, sector, directorate, agency, ministry)
    rolled = wp.rollup("ministry_id", "workplace_kind", "workplace_id").agg(
        F.countDistinct("employee_id").alias("staff"), F.grouping_id().alias("gid"))
    level = (F.col("gid").bitwiseAND(1) + F.shiftright("gid", 1).bitwiseAND(1)
             + F.shiftright("gid", 2).bitwiseAND(1)).cast("int")
    return rolled.select("ministry_id", "workplace_kind", "workplace_id", level.alias("level"), "staff")


def insurance_cube(usage: DataFrame, service: DataFrame, institution: DataFrame) -> DataFrame:
    """Uses and list value for every combination of institution tier, insurance and year.

    ``grouping`` is a bit mask of the rolled-up columns: 4 tier, 2 insurance, 1 year.
    """
    tiers = institution.groupBy("institution_id").agg(F.min("tier").alias("tier"))
    # Each use is counted before the cube makes eight copies of every row.
    counted = (distinct_uses(usage).where(F.col("service_date").isNotNull())
               .groupBy(*SERVICE_KEY, "insurance", F.year("service_date").alias("year")).agg(F.count(F.lit(1)).alias("uses")))
    cells = (counted.join(service_prices(service), SERVICE_KEY, "left").join(tiers, "institution_id", "left")
             .groupBy("tier", "insurance", "year").agg(F.sum("uses").alias("uses"), F.sum(F.col("price") * F.col("uses")).alias("value")))
    return cells.cube("tier", "insurance", "year").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("uses").alias("uses"),
        F.sum("value").cast(VALUE).alias("list_value"),
    ).select("tier", "insurance", "year", "grouping", "uses", "list_value")


def _institution_counties(institution: DataFrame, site: DataFrame) -> DataFrame:
    """Distinct (institution_id, county) through the institution's existing listed sites."""
    return (institution_sites(institution)
            .join(site.select("location_id", "county"), "location_id", "inner")
            .select("institution_id", "county").distinct())


def county_coverage(institution: DataFrame, site: DataFrame, institution_client: DataFrame) -> DataFrame:
    """Distinct institutions and registered clients per county; an institution counts in each of its counties."""
    inst_county = _institution_counties(institution, site)
    institutions = inst_county.groupBy("county").agg(F.countDistinct("institution_id").alias("institutions"))
    registered = institution_client.where(F.col("oib").isNotNull()).select("institution_id", "oib").distinct()
    clients = (inst_county.join(registered, "institution_id", "inner").select("county", "oib").distinct()
               .groupBy("county").agg(F.count(F.lit(1)).alias("clients")))
    return (institutions.join(clients, "county", "left")
            .select("county", "institutions", F.coalesce("clients", F.lit(0).cast("long")).alias("clients")))


def _uses_per_client(usage: DataFrame) -> DataFrame:
    """Uses counted per institution and client, so that joins with several places per institution multiply fewer rows."""
    return distinct_uses(usage).groupBy("institution_id", "oib").agg(F.count(F.lit(1)).alias("uses"))


def county_usage(usage: DataFrame, institution: DataFrame, site: DataFrame) -> DataFrame:
    """Uses, clients and institutions per county of the institution where each use happened.

    Counts only: a use counts once in every county of its institution, so money
    summed across counties would be counted several times.
    """
    inst_county = _institution_counties(institution, site)
    return (_uses_per_client(usage).join(inst_county, "institution_id", "inner")
            .groupBy("county").agg(F.sum("uses").alias("uses"),
                                   F.countDistinct("oib").alias("clients"),
                                   F.countDistinct("institution_id").alias("institutions")))


def staff_tenure(employee: DataFrame) -> DataFrame:
    """Staff per workplace and hire-year decade, one row per employee (earliest hire date wins)."""
    first = employee.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.min(F.struct(
        F.col("hire_date").isNull().alias("no_date"), "hire_date",
        F.col("department_id").isNull().alias("no_dep"), "department_id",
        F.col("institution_id").isNull().alias("no_inst"), "institution_id")).alias("r"))
    r = F.col("r")
    kind = parent_kind(r["institution_id"], r["department_id"], "institution", "department")
    wid = (F.when(kind == "institution", r["institution_id"])
           .when(kind == "department", r["department_id"]))
    decade = (F.floor(F.year(r["hire_date"]) / 10) * 10).cast("int")
    return (first.select("employee_id", kind.alias("workplace_kind"), wid.alias("workplace_id"),
                         decade.alias("decade"))
            .groupBy("workplace_kind", "workplace_id", "decade")
            .agg(F.countDistinct("employee_id").alias("staff")))


def org_directory(ministry: DataFrame, directorate: DataFrame, agency: DataFrame, sector: DataFrame,
                  department: DataFrame, institution: DataFrame) -> DataFrame:
    """All organisation units and institutions as one directory: kind, id, name, head, contact."""
    def part(df, kind, id_col, head):
        head_col = F.col(head) if head else F.lit(None).cast("string")
        return df.select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), "name",
                         head_col.alias("head"), "contact")
    parts = [part(ministry, "ministry", "ministry_id", "minister"),
             part(directorate, "directorate", "directorate_id", "director"),
             part(agency, "agency", "agency_id", "director"),
             part(sector, "sector", "sector_id", "chief"),
             part(department, "department", "department_id", "manager"),
             part(institution, "institution", "institution_id", None)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def person_directory(client: DataFrame, employee: DataFrame) -> DataFrame:
    """Clients and employees as one list; the personal number keeps its leading zeros."""
    clients = client.distinct().select(
        F.lit("client").alias("kind"), oib_text("oib").alias("display_id"),
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"), "email")
    staff = employee.distinct().select(
        F.lit("employee").alias("kind"), F.col("employee_id").cast("string").alias("display_id"),
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"), "email")
    return clients.unionByName(staff)


def registered_vs_served(institution_client: DataFrame, usage: DataFrame) -> DataFrame:
    """Each (institution, client) pair labelled registered_only, served_only or both."""
    def pairs(df, flag):
        return (df.select("institution_id", "oib")
                .where(F.col("institution_id").isNotNull() & F.col("oib").isNotNull())
                .distinct().withColumn(flag, F.lit(True)))
    both = pairs(institution_client, "registered").join(pairs(usage, "served"),
                                                        ["institution_id", "oib"], "full_outer")
    status = (F.when(F.col("registered") & F.col("served"), "both")
              .when(F.col("registered"), "registered_only").otherwise("served_only"))
    return both.select("institution_id", "oib", status.alias("status"))


def service_price_spread(service: DataFrame) -> DataFrame:
    """Per catalogue service code: how many institutions price it, and the spread of their prices."""
    priced = service_prices(service).where(F.col("price").isNotNull())
    spread = priced.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("institutions"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), (F.sum("price").cast("double") / F.count("price")).alias("avg_price"))
    names = service.groupBy("service_id").agg(F.countDistinct("name").alias("names"))
    return spread.join(names, "service_id", "left").select(
        "service_id", "institutions", "min_price", "max_price", "avg_price",
        F.coalesce("names", F.lit(0).cast("long")).alias("names"))


def shared_emails(client: DataFrame) -> DataFrame:
    """E-mail addresses held by several clients, ignoring case and surrounding white space."""
    norm = normalised_text("email")
    return (client.select(norm.alias("address"), "oib", "email")
            .where(F.col("address").isNotNull() & (F.col("address") != ""))
            .groupBy("address").agg(F.countDistinct("oib").alias("clients"),
                                     F.countDistinct("email").alias("spellings"))
            .where(F.col("clients") >= 2)
            .select(F.col("address").alias("email"), "clients", "spellings"))



def spelling_variants(df: DataFrame, column: str, normalise=None) -> DataFrame:
    """One row per stored spelling of a free-text column, with the normalised value it stands for.

    ``normalise`` maps a column to its canonical form (default: surrounding
    white space removed, lower case). ``variants`` is the number of distinct
    stored spellings sharing the normalised value, so values entered in
    several ways stand out. NULL stays NULL and is its own group.
    """
    per_spelling = df.groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    with_norm = per_spelling.withColumn("normalised", (normalise or normalised_text)(F.col("spelling")))
    # One row per distinct spelling, so this window only ever sees a small table.
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalised"))
    return with_norm.select("spelling", "normalised", "rows", variants.alias("variants"))


def compact_upper(c) -> "F.Column":
    """All white space removed and upper case: 'l 2 ' and 'L2' are the same tier."""
    return F.upper(F.regexp_replace(c, r"(?U)\s+", ""))


def insurance_variants(usage: DataFrame) -> DataFrame:
    """Stored spellings of the insurance type and the value each stands for."""
    return spelling_variants(usage, "insurance")


def tier_variants(institution: DataFrame) -> DataFrame:
    """Stored spellings of the institution tier and the tier each stands for."""
    return spelling_variants(institution, "tier", compact_upper)


def role_variants(employee: DataFrame) -> DataFrame:
    """Stored spellings of the job role and the role each stands for."""
    return spelling_variants(employee, "job_role")


def usage_copies(usage: DataFrame) -> DataFrame:
    """How dirty the usage feed is, per institution and month of service.

    rows: all rows; copies: rows that repeat another row exactly; resends:
    extra rows of a use that arrived again later (same six columns, other
    arrival time); insurance_conflicts: five-column keys recorded with more
    than one insurance value.
    """
    month = F.trunc("service_date", "month").alias("month")
    whole = usage.groupBy("institution_id", month, "service_date", "oib", "employee_id", "service_id",
                          "insurance", "received_at").agg(F.count(F.lit(1)).alias("n"))
    per_use = whole.groupBy("institution_id", "month", "service_date", "oib", "employee_id", "service_id",
                            "insurance").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("arrivals"))
    per_key = per_use.groupBy("institution_id", "month", "service_date", "oib", "employee_id", "service_id").agg(
        F.sum("n").alias("n"), F.sum("arrivals").alias("arrivals"), F.count(F.lit(1)).alias("uses"),
        F.countDistinct("insurance").alias("insurances"))
    return per_key.groupBy("institution_id", "month").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.sum("arrivals")).cast("long").alias("copies"),
        (F.sum("arrivals") - F.sum("uses")).cast("long").alias("resends"),
        F.count_if(F.col("insurances") > 1).alias("insurance_conflicts"))



def registration_coverage(institution_client: DataFrame, usage: DataFrame) -> DataFrame:
    """Per institution: clients registered only, served only, and both registered and served."""
    pairs = registered_vs_served(institution_client, usage)
    return pairs.groupBy("institution_id").agg(
        F.count_if(F.col("status") == "registered_only").alias("registered_only"),
        F.count_if(F.col("status") == "served_only").alias("served_only"),
        F.count_if(F.col("status") == "both").alias("both"))


def weekday_profile(usage: DataFrame) -> DataFrame:
    """Uses and distinct clients per institution and ISO weekday (1 Monday to 7 Sunday), for staffing."""
    return (distinct_uses(usage).where(F.col("service_date").isNotNull())
            .groupBy("institution_id", (F.weekday("service_date") + 1).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("oib").alias("clients")))



def site_usage(usage: DataFrame, institution: DataFrame, site: DataFrame) -> DataFrame:
    """Uses, clients and institutions per existing site, through the sites each institution lists.

    Counts only: a use counts once at every site of its institution, so money
    summed over sites would be counted several times.
    """
    inst_site = (institution_sites(institution)
                 .join(site.select("location_id").distinct(), "location_id", "left_semi"))
    return (_uses_per_client(usage).join(inst_site, "institution_id", "inner")
            .groupBy("location_id").agg(F.sum("uses").alias("uses"),
                                        F.countDistinct("oib").alias("clients"),
                                        F.countDistinct("institution_id").alias("institutions")))


# DuckDB statements of what each report returns, over the tables as views.

_USES = ("uses AS (SELECT DISTINCT service_date, oib, employee_id, service_id, institution_id, insurance "
         "FROM service_usage)")
_PRICES = "prices AS (SELECT service_id, institution_id, max(price) AS price FROM service GROUP BY 1, 2)"
_INST_MINISTRY = ("im AS (SELECT institution_id, min(ministry_id) AS ministry_id FROM institution "
                  "WHERE ministry_id IN (SELECT ministry_id FROM ministry) GROUP BY 1)")
_SITE_PAIRS = ("pairs AS (SELECT DISTINCT institution_id, loc AS location_id FROM "
               "(SELECT institution_id, unnest(location_ids) AS loc FROM institution) "
               "WHERE loc IS NOT NULL AND institution_id IS NOT NULL)")

INSTITUTION_SCORECARD_SQL = f"""
WITH {_USES}, {_PRICES}, {_SITE_PAIRS},
ids AS (SELECT DISTINCT institution_id FROM institution WHERE institution_id IS NOT NULL),
u AS (SELECT u.institution_id, count(*) AS uses, count(DISTINCT u.oib) AS clients, sum(p.price) AS list_value
      FROM uses u LEFT JOIN prices p ON p.service_id = u.service_id AND p.institution_id = u.institution_id
      GROUP BY 1),
r AS (SELECT institution_id, count(DISTINCT oib) AS registered FROM institution_client GROUP BY 1),
s AS (SELECT institution_id, count(DISTINCT employee_id) AS staff FROM employee GROUP BY 1),
sv AS (SELECT institution_id, count(DISTINCT service_id) AS services FROM service GROUP BY 1),
st AS (SELECT institution_id, count(*) AS sites FROM pairs GROUP BY 1)
SELECT i.institution_id, coalesce(u.uses, 0), coalesce(u.clients, 0), coalesce(r.registered, 0),
       coalesce(s.staff, 0), coalesce(sv.services, 0), coalesce(st.sites, 0),
       CAST(u.list_value AS DECIMAL(22,2))
FROM ids i LEFT JOIN u ON u.institution_id = i.institution_id LEFT JOIN r ON r.institution_id = i.institution_id
LEFT JOIN s ON s.institution_id = i.institution_id LEFT JOIN sv ON sv.institution_id = i.institution_id
LEFT JOIN st ON st.institution_id = i.institution_id
"""

DEPARTMENT_LINEAGE_SQL = """
SELECT d.department_id,
  CASE WHEN d.sector_id IS NOT NULL AND d.agency_id IS NOT NULL THEN 'conflict'
       WHEN d.sector_id IS NOT NULL THEN 'sector' WHEN d.agency_id IS NOT NULL THEN 'agency'
       ELSE 'unassigned' END AS parent_kind,
  d.sector_id, d.agency_id,
  CASE WHEN d.sector_id IS NOT NULL AND d.agency_id IS NULL THEN s.directorate_id END AS directorate_id,
  CASE WHEN d.sector_id IS NOT NULL AND d.agency_id IS NULL THEN dm.ministry_id
       WHEN d.agency_id IS NOT NULL AND d.sector_id IS NULL THEN am.ministry_id END AS ministry_id
FROM department d
LEFT JOIN (SELECT sector_id, min(directorate_id) AS directorate_id FROM sector GROUP BY 1) s
  ON s.sector_id = d.sector_id
LEFT JOIN (SELECT directorate_id, min(ministry_id) AS ministry_id FROM directorate
           WHERE ministry_id IN (SELECT ministry_id FROM ministry) GROUP BY 1) dm
  ON dm.directorate_id = s.directorate_id
LEFT JOIN (SELECT agency_id, min(ministry_id) AS ministry_id FROM agency
           WHERE ministry_id IN (SELECT ministry_id FROM ministry) GROUP BY 1) am
  ON am.agency_id = d.agency_id
"""

EMPLOYEE_WORKPLACE_SQL = f"""
WITH e AS (SELECT employee_id, department_id, institution_id FROM (
             SELECT *, row_number() OVER (PARTITION BY employee_id
                 ORDER BY department_id ASC NULLS LAST, institution_id ASC NULLS LAST) AS rn
             FROM employee WHERE employee_id IS NOT NULL) WHERE rn = 1),
{_INST_MINISTRY},
inm AS (SELECT institution_id, min(name) AS name FROM institution GROUP BY 1),
dn AS (SELECT department_id, min(name) AS name FROM department GROUP BY 1),
dl AS (SELECT department_id, min(ministry_id) AS ministry_id FROM ({DEPARTMENT_LINEAGE_SQL}) GROUP BY 1),
k AS (SELECT *, CASE WHEN department_id IS NOT NULL AND institution_id IS NOT NULL THEN 'conflict'
                     WHEN institution_id IS NOT NULL THEN 'institution'
                     WHEN department_id IS NOT NULL THEN 'department' ELSE 'unassigned' END AS kind FROM e)
SELECT k.employee_id, k.kind AS workplace_kind,
  CASE k.kind WHEN 'institution' THEN k.institution_id WHEN 'department' THEN k.department_id END AS workplace_id,
  CASE k.kind WHEN 'institution' THEN inm.name WHEN 'department' THEN dn.name END AS workplace_name,
  CASE k.kind WHEN 'institution' THEN im.ministry_id WHEN 'department' THEN dl.ministry_id END AS ministry_id
FROM k LEFT JOIN inm ON inm.institution_id = k.institution_id LEFT JOIN im ON im.institution_id = k.institution_id
LEFT JOIN dn ON dn.department_id = k.department_id LEFT JOIN dl ON dl.department_id = k.department_id
"""

MINISTRY_OVERVIEW_SQL = f"""
WITH {_USES}, {_PRICES}, {_INST_MINISTRY},
inst AS (SELECT DISTINCT i.institution_id, im.ministry_id FROM institution i
         LEFT JOIN im ON im.institution_id = i.institution_id WHERE i.institution_id IS NOT NULL),
wp AS ({EMPLOYEE_WORKPLACE_SQL}),
u AS (SELECT im.ministry_id, count(*) AS uses, sum(p.price) AS list_value FROM uses u
      LEFT JOIN im ON im.institution_id = u.institution_id
      LEFT JOIN prices p ON p.service_id = u.service_id AND p.institution_id = u.institution_id GROUP BY 1),
keys AS (SELECT ministry_id FROM ministry UNION SELECT ministry_id FROM inst
         UNION SELECT ministry_id FROM wp UNION SELECT ministry_id FROM u),
ic AS (SELECT ministry_id, count(DISTINCT institution_id) AS n FROM inst GROUP BY 1),
sc AS (SELECT ministry_id, count(DISTINCT employee_id) AS n FROM wp GROUP BY 1)
SELECT k.ministry_id, coalesce(ic.n, 0), coalesce(sc.n, 0), coalesce(u.uses, 0),
       CAST(u.list_value AS DECIMAL(22,2))
FROM keys k LEFT JOIN ic ON ic.ministry_id IS NOT DISTINCT FROM k.ministry_id
LEFT JOIN sc ON sc.ministry_id IS NOT DISTINCT FROM k.ministry_id
LEFT JOIN u ON u.ministry_id IS NOT DISTINCT FROM k.ministry_id
"""

HEADCOUNT_ROLLUP_SQL = f"""
WITH wp AS ({EMPLOYEE_WORKPLACE_SQL})
SELECT ministry_id, workplace_kind, workplace_id,
       CAST(grouping(ministry_id) + grouping(workplace_kind) + grouping(workplace_id) AS INTEGER) AS level,
       count(DISTINCT employee_id) AS staff
FROM wp GROUP BY ROLLUP (ministry_id, workplace_kind, workplace_id)
"""

INSURANCE_CUBE_SQL = f"""
WITH {_USES}, {_PRICES},
tiers AS (SELECT institution_id, min(tier) AS tier FROM institution GROUP BY 1),
x AS (SELECT t.tier, u.insurance, CAST(year(u.service_date) AS INTEGER) AS year, p.price
      FROM uses u LEFT JOIN prices p ON p.service_id = u.service_id AND p.institution_id = u.institution_id
      LEFT JOIN tiers t ON t.institution_id = u.institution_id WHERE u.service_date IS NOT NULL)
SELECT tier, insurance, year, CAST(grouping(tier, insurance, year) AS INTEGER) AS grouping, count(*) AS uses,
       CAST(sum(price) AS DECIMAL(22,2)) AS list_value
FROM x GROUP BY CUBE (tier, insurance, year)
"""

COUNTY_COVERAGE_SQL = f"""
WITH {_SITE_PAIRS},
ic AS (SELECT DISTINCT p.institution_id, s.county FROM pairs p JOIN site s ON s.location_id = p.location_id),
reg AS (SELECT DISTINCT ic.county, c.oib FROM ic JOIN institution_client c ON c.institution_id = ic.institution_id
        WHERE c.oib IS NOT NULL)
SELECT ic.county, count(DISTINCT ic.institution_id) AS institutions,
       coalesce((SELECT count(*) FROM reg WHERE reg.county = ic.county), 0) AS clients
FROM ic GROUP BY ic.county
"""

COUNTY_USAGE_SQL = f"""
WITH {_USES}, {_SITE_PAIRS},
ic AS (SELECT DISTINCT p.institution_id, s.county FROM pairs p JOIN site s ON s.location_id = p.location_id)
SELECT ic.county, count(*) AS uses, count(DISTINCT u.oib) AS clients, count(DISTINCT u.institution_id)
FROM uses u JOIN ic ON ic.institution_id = u.institution_id GROUP BY ic.county
"""

STAFF_TENURE_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
               ORDER BY hire_date ASC NULLS LAST, department_id ASC NULLS LAST, institution_id ASC NULLS LAST) AS rn
           FROM employee WHERE employee_id IS NOT NULL) WHERE rn = 1),
k AS (SELECT employee_id,
        CASE WHEN institution_id IS NOT NULL AND department_id IS NULL THEN 'institution'
             WHEN department_id IS NOT NULL AND institution_id IS NULL THEN 'department'
             WHEN department_id IS NULL AND institution_id IS NULL THEN 'unassigned' ELSE 'conflict' END AS kind,
        institution_id, department_id,
        CAST(floor(year(hire_date) / 10) * 10 AS INTEGER) AS decade FROM e)
SELECT kind, CASE kind WHEN 'institution' THEN institution_id WHEN 'department' THEN department_id END AS wid,
       decade, count(DISTINCT employee_id) AS staff
FROM k GROUP BY 1, 2, 3
"""

ORG_DIRECTORY_SQL = """
SELECT 'ministry', ministry_id, name, minister, contact FROM ministry
UNION ALL SELECT 'directorate', directorate_id, name, director, contact FROM directorate
UNION ALL SELECT 'agency', agency_id, name, director, contact FROM agency
UNION ALL SELECT 'sector', sector_id, name, chief, contact FROM sector
UNION ALL SELECT 'department', department_id, name, manager, contact FROM department
UNION ALL SELECT 'institution', institution_id, name, NULL, contact FROM institution
"""

PERSON_DIRECTORY_SQL = """
SELECT 'client', lpad(CAST(oib AS VARCHAR), 11, '0'), first_name || ' ' || last_name, email
FROM (SELECT DISTINCT * FROM client)
UNION ALL
SELECT 'employee', CAST(employee_id AS VARCHAR), first_name || ' ' || last_name, email
FROM (SELECT DISTINCT * FROM employee)
"""

REGISTERED_VS_SERVED_SQL = """
WITH r AS (SELECT DISTINCT institution_id, oib FROM institution_client
           WHERE institution_id IS NOT NULL AND oib IS NOT NULL),
s AS (SELECT DISTINCT institution_id, oib FROM service_usage WHERE institution_id IS NOT NULL AND oib IS NOT NULL)
SELECT coalesce(r.institution_id, s.institution_id), coalesce(r.oib, s.oib),
       CASE WHEN r.oib IS NOT NULL AND s.oib IS NOT NULL THEN 'both'
            WHEN r.oib IS NOT NULL THEN 'registered_only' ELSE 'served_only' END
FROM r FULL OUTER JOIN s ON r.institution_id = s.institution_id AND r.oib = s.oib
"""

SERVICE_PRICE_SPREAD_SQL = """
WITH k AS (SELECT service_id, institution_id, max(price) AS price FROM service GROUP BY 1, 2
           HAVING max(price) IS NOT NULL)
SELECT k.service_id, count(*) AS institutions, min(k.price), max(k.price), avg(k.price),
       (SELECT count(DISTINCT s.name) FROM service s WHERE s.service_id = k.service_id) AS names
FROM k GROUP BY k.service_id
"""

SHARED_EMAILS_SQL = """
WITH c AS (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS address, oib, email FROM client)
SELECT address, count(DISTINCT oib) AS clients, count(DISTINCT email) AS spellings
FROM c WHERE address IS NOT NULL AND address <> '' GROUP BY address HAVING count(DISTINCT oib) >= 2
"""

INSURANCE_VARIANTS_SQL = """
WITH s AS (SELECT insurance AS spelling, count(*) AS rows FROM service_usage GROUP BY 1),
n AS (SELECT spelling, lower(regexp_replace(spelling, '^\\s+|\\s+$', '', 'g')) AS normalised, rows FROM s)
SELECT spelling, normalised, rows, count(*) OVER (PARTITION BY normalised) FROM n
"""

TIER_VARIANTS_SQL = """
WITH s AS (SELECT tier AS spelling, count(*) AS rows FROM institution GROUP BY 1),
n AS (SELECT spelling, upper(regexp_replace(spelling, '\\s+', '', 'g')) AS normalised, rows FROM s)
SELECT spelling, normalised, rows, count(*) OVER (PARTITION BY normalised) FROM n
"""

ROLE_VARIANTS_SQL = """
WITH s AS (SELECT job_role AS spelling, count(*) AS rows FROM employee GROUP BY 1),
n AS (SELECT spelling, lower(regexp_replace(spelling, '^\\s+|\\s+$', '', 'g')) AS normalised, rows FROM s)
SELECT spelling, normalised, rows, count(*) OVER (PARTITION BY normalised) FROM n
"""

USAGE_COPIES_SQL = """
WITH u AS (SELECT *, CAST(date_trunc('month', service_date) AS DATE) AS month FROM service_usage),
k AS (SELECT institution_id, month, service_date, oib, employee_id, service_id,
             count(*) AS n, count(DISTINCT (insurance, received_at)) AS arrivals,
             count(DISTINCT ROW(insurance)) AS uses, count(DISTINCT insurance) AS insurances
      FROM u GROUP BY ALL)
SELECT institution_id, month, sum(n), sum(n) - sum(arrivals), sum(arrivals) - sum(uses),
       count(*) FILTER (WHERE insurances > 1)
FROM k GROUP BY 1, 2
"""

REGISTRATION_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT institution_id, oib FROM institution_client
           WHERE institution_id IS NOT NULL AND oib IS NOT NULL),
s AS (SELECT DISTINCT institution_id, oib FROM service_usage WHERE institution_id IS NOT NULL AND oib IS NOT NULL)
SELECT coalesce(r.institution_id, s.institution_id) AS institution_id,
       count(*) FILTER (WHERE s.oib IS NULL), count(*) FILTER (WHERE r.oib IS NULL),
       count(*) FILTER (WHERE r.oib IS NOT NULL AND s.oib IS NOT NULL)
FROM r FULL OUTER JOIN s ON r.institution_id = s.institution_id AND r.oib = s.oib
GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {_USES}
SELECT institution_id, CAST(isodow(service_date) AS INTEGER), count(*), count(DISTINCT oib)
FROM uses WHERE service_date IS NOT NULL GROUP BY 1, 2
"""

SITE_USAGE_SQL = f"""
WITH {_USES}, {_SITE_PAIRS},
p AS (SELECT * FROM pairs WHERE location_id IN (SELECT location_id FROM site))
SELECT p.location_id, count(*), count(DISTINCT u.oib), count(DISTINCT u.institution_id)
FROM uses u JOIN p ON p.institution_id = u.institution_id GROUP BY 1
"""

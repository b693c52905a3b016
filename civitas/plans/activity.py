"""Activity over time: histories, cohorts, rankings, trends and samples of service usage.

Windows partition by client or institution only after the data has been
reduced to one row per use, visit or month, and rankings use
``row_number() <= k`` so Spark's group-limit pushes the top-k below the
shuffle. Distinct counts go through Spark's two-level distinct aggregation,
which spreads a hot institution over many tasks before the final merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.columns import (
    SERVICE_KEY,
    USAGE_KEY,
    USE_COLUMNS,
    all_set,
    dealt_out,
    distinct_uses,
    epoch_days_between,
    month_start,
    normalised_text,
    service_prices,
)
from civitas.functions.ordered import sequence_within

VALUE = "decimal(22,2)"
HISTORY_START = _dt.date(2018, 1, 1)  # first real service date; earlier dates are placeholders


def _top_k(counts: DataFrame, group: str, k: int, order) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_usage(usage: DataFrame, service: DataFrame) -> DataFrame:
    """Daily uses and list value per institution, each five-column usage key counted once.

    The batch counterpart of the daily stream without late drops: insurance and
    arrival time are ignored, and a key's price is its service's largest price.
    """
    keys = usage.where(F.col("service_date").isNotNull()).select(*USAGE_KEY).distinct()
    return (keys.join(service_prices(service), SERVICE_KEY, "left")
            .groupBy("institution_id", "service_date")
            .agg(F.count(F.lit(1)).alias("uses"), F.sum("price").cast(VALUE).alias("list_value")))


def top_services(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k most used services per institution; ties go to the lower service_id."""
    counts = distinct_uses(usage).groupBy("institution_id", "service_id").agg(F.count(F.lit(1)).alias("uses"))
    return _top_k(counts, "institution_id", k, [F.desc("uses"), F.asc("service_id")]).select(
        "institution_id", "rank", "service_id", "uses")


def top_employees(usage: DataFrame, k: int = 5) -> DataFrame:
    """The k employees with most uses per institution; ties go to the lower employee_id."""
    counts = (distinct_uses(usage).where(F.col("employee_id").isNotNull())
              .groupBy("institution_id", "employee_id").agg(F.count(F.lit(1)).alias("uses")))
    return _top_k(counts, "institution_id", k, [F.desc("uses"), F.asc("employee_id")]).select(
        "institution_id", "rank", "employee_id", "uses")


def busiest_days(usage: DataFrame, k: int = 3) -> DataFrame:
    """The k days with most uses per institution; ties go to the earlier date. weekday is ISO (1 = Monday)."""
    counts = (distinct_uses(usage).where(F.col("service_date").isNotNull())
              .groupBy("institution_id", "service_date").agg(F.count(F.lit(1)).alias("uses")))
    return _top_k(counts, "institution_id", k, [F.desc("uses"), F.asc("service_date")]).select(
        "institution_id", "rank", "service_date", "uses",
        (F.weekday("service_date") + 1).cast("int").alias("weekday"))


def client_flows(usage: DataFrame) -> DataFrame:
    """How often clients go from one institution to another (or the same) on their next visit day.

    Every institution of a visit day is linked to every one of the client's next
    visit day. Looking up the next day takes a client's distinct days only, at
    most one per calendar day; visits then meet by client and day, so a very
    frequent client's visits spread over many tasks.
    """
    visits = (usage.where(F.col("service_date") >= F.lit(HISTORY_START))
              .select("oib", "service_date", "institution_id").distinct())
    days = visits.select("oib", "service_date").distinct().withColumn(
        "next_date", F.lead("service_date").over(Window.partitionBy("oib").orderBy("service_date")))
    leaving = visits.join(days.where("next_date IS NOT NULL"), ["oib", "service_date"]).select(
        "oib", F.col("next_date").alias("service_date"), F.col("institution_id").alias("from_institution_id"))
    links = leaving.join(visits.withColumnRenamed("institution_id", "to_institution_id"), ["oib", "service_date"])
    per_client = (links.groupBy("from_institution_id", "to_institution_id", "oib").agg(F.count(F.lit(1)).alias("n")))
    return (per_client.groupBy("from_institution_id", "to_institution_id")
            .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("clients")))


def client_history(usage: DataFrame) -> DataFrame:
    """Each client's uses in order, with visit number and days since the previous use.

    The ordering is split by service month (see ``sequence_within``), so a
    client with a huge history is numbered by many tasks.
    """
    uses = usage.select(*USAGE_KEY).where(all_set(USAGE_KEY)).distinct()
    seq = sequence_within(uses, ["oib"], month_start("service_date"),
                          ["service_date", "employee_id", "service_id", "institution_id"], ["service_date"])
    return seq.select(
        "oib", "service_date", "employee_id", "service_id", "institution_id",
        F.col("position").cast("int").alias("visit_number"),
        F.datediff("service_date", "prev_service_date").alias("days_since_previous"))


def monthly_running_value(usage: DataFrame, service: DataFrame) -> DataFrame:
    """Monthly list value per institution and its running total over the months."""
    monthly = (distinct_uses(usage).where(F.col("service_date").isNotNull())
               .join(service_prices(service), SERVICE_KEY, "left")
               .groupBy("institution_id", month_start("service_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("uses"),
                    F.sum(F.coalesce("price", F.lit(0).cast("decimal(12,2)"))).cast(VALUE).alias("month_value")))
    w = Window.partitionBy("institution_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("institution_id", "month", "uses", "month_value",
                          F.sum("month_value").over(w).cast("decimal(32,2)").alias("running_value"))


def yearly_growth(usage: DataFrame) -> DataFrame:
    """Yearly uses per institution and growth over the previous calendar year (NULL after a gap)."""
    yearly = (distinct_uses(usage).where(F.col("service_date").isNotNull())
              .groupBy("institution_id", F.year("service_date").cast("int").alias("year"))
              .agg(F.count(F.lit(1)).alias("uses")))
    w = Window.partitionBy("institution_id").orderBy("year")
    prev_year, prev_uses = F.lag("year").over(w), F.lag("uses").over(w)
    growth = F.when(prev_year == F.col("year") - 1, F.col("uses") / prev_uses - 1)
    return yearly.select("institution_id", "year", "uses", growth.cast("double").alias("growth"))


def employee_workload(usage: DataFrame) -> DataFrame:
    """Uses, clients, institutions and days worked per employee and month.

    Rows are shuffled once, by employee and month. There the first use of each
    client, institution and day is marked, so that distinct values are counted
    without a copy of every row for each of them.
    """
    group = ["employee_id", "month"]
    rows = (usage.select(*USE_COLUMNS, month_start("service_date").alias("month"))
            .where(F.col("employee_id").isNotNull() & F.col("service_date").isNotNull()))
    uses = dealt_out(rows, usage.count(), *group).distinct()
    counted = {"clients": "oib", "institutions": "institution_id", "days_worked": "service_date"}
    for name, column in counted.items():
        is_first = F.row_number().over(Window.partitionBy(*group, column).orderBy(column)) == 1
        uses = uses.withColumn(f"_{name}", is_first & F.col(column).isNotNull())
    return uses.groupBy(*group).agg(F.count(F.lit(1)).alias("uses"), *[F.count_if(f"_{name}").alias(name) for name in counted])


def monthly_active_clients(usage: DataFrame) -> DataFrame:
    """Exact distinct clients and distinct usage keys per institution and month."""
    keys = usage.select(*USAGE_KEY).where(F.col("service_date").isNotNull()).distinct()
    return (keys.groupBy("institution_id", month_start("service_date").alias("month"))
            .agg(F.countDistinct("oib").alias("clients"), F.count(F.lit(1)).alias("rows")))


def approx_monthly_clients(usage: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct clients per institution and month, from mergeable theta sketches.

    A theta sketch is exact up to 2**lg_entries distinct clients and has a
    relative standard error of about 2**(-lg_entries/2) beyond (0.8% at 14),
    uses bounded memory per group, and ignores repeated values.
    """
    return (usage.where(F.col("service_date").isNotNull())
            .groupBy("institution_id", month_start("service_date").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("oib", lg_entries)).cast("long").alias("clients")))


def new_vs_returning_clients(usage: DataFrame) -> DataFrame:
    """Per institution and month: clients seen there for the first time versus returning clients."""
    visits = (usage.where(F.col("institution_id").isNotNull() & F.col("oib").isNotNull()
                          & (F.col("service_date") >= F.lit(HISTORY_START)))
              .select("institution_id", "oib", month_start("service_date").alias("month")).distinct())
    # An aggregate plus a join, not a window: a hot client is pre-aggregated, and
    # adaptive execution splits skewed join partitions.
    first = visits.groupBy("institution_id", "oib").agg(F.min("month").alias("first_month"))
    return (visits.join(first, ["institution_id", "oib"], "inner")
            .groupBy("institution_id", "month")
            .agg(F.count_if(F.col("month") == F.col("first_month")).alias("new_clients"),
                 F.count_if(F.col("month") > F.col("first_month")).alias("returning_clients")))


def cohort_retention(usage: DataFrame) -> DataFrame:
    """Clients by month of first use anywhere, and how many of them are active in each later month."""
    active = (usage.where(F.col("oib").isNotNull() & (F.col("service_date") >= F.lit(HISTORY_START)))
              .select("oib", month_start("service_date").alias("month")).distinct())
    cohorts = active.groupBy("oib").agg(F.min("month").alias("cohort"))
    with_cohort = active.join(cohorts, "oib", "inner")
    counts = (with_cohort.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_after", size.cast("long").alias("cohort_size"), "active")


def cross_institution_clients(usage: DataFrame) -> DataFrame:
    """Clients served at several institutions, with their number of uses and main institution."""
    per_pair = (distinct_uses(usage).where(F.col("oib").isNotNull())
                .groupBy("oib", "institution_id").agg(F.count(F.lit(1)).alias("uses")))
    main = F.min(F.struct((-F.col("uses")).alias("neg_uses"), F.col("institution_id")))
    return (per_pair.groupBy("oib")
            .agg(F.count(F.lit(1)).alias("institutions"), F.sum("uses").cast("long").alias("uses"),
                 main["institution_id"].alias("main_institution_id"))
            .where(F.col("institutions") >= 2))


def insurance_switches(usage: DataFrame) -> DataFrame:
    """Clients whose (normalised) insurance changes from one use to the next, with the first switch date."""
    rows = (usage.where(F.col("oib").isNotNull() & F.col("service_date").isNotNull()
                        & F.col("insurance").isNotNull())
            .select("oib", "service_date", "received_at", normalised_text("insurance").alias("ins")))
    seq = sequence_within(rows, ["oib"], month_start("service_date"), ["service_date", "received_at", "ins"],
                          ["ins"])
    flagged = seq.withColumn("switch", F.col("prev_ins").isNotNull() & (F.col("prev_ins") != F.col("ins")))
    return (flagged.groupBy("oib")
            .agg(F.count_if("switch").alias("switches"),
                 F.min(F.when(F.col("switch"), F.col("service_date"))).alias("first_switch_date"),
                 F.countDistinct("ins").alias("insurances"))
            .where(F.col("switches") > 0))


def late_arrivals(usage: DataFrame, late_after_days: float = 30.0) -> DataFrame:
    """Per institution and service month: rows, rows that arrived late, and the largest delay in days."""
    rows = usage.where(F.col("service_date") >= F.lit(HISTORY_START)).select(
        "institution_id", month_start("service_date").alias("month"),
        epoch_days_between("service_date", "received_at").alias("delay"))
    return (rows.groupBy("institution_id", "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
                 F.max("delay").cast("double").alias("max_delay_days")))


def visit_gap_percentiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days between a client's visits, per institution.

    Percentiles come from Spark's mergeable quantile summaries, whose rank error
    is at most 1/accuracy of the number of gaps.
    """
    visits = (usage.select("institution_id", "oib", "service_date")
              .where(F.col("institution_id").isNotNull() & F.col("oib").isNotNull()
                     & F.col("service_date").isNotNull()).distinct())
    # A client-institution pair has at most one visit per calendar day, so this
    # window's groups are bounded by the number of days, however hot the pair.
    w = Window.partitionBy("institution_id", "oib").orderBy("service_date")
    gaps = (visits.select("institution_id", F.datediff("service_date", F.lag("service_date").over(w)).alias("gap"))
            .where(F.col("gap").isNotNull()))
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return (gaps.groupBy("institution_id")
            .agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
            .select("institution_id", "gaps", F.col("q")[0].cast("int").alias("median_gap"),
                    F.col("q")[1].cast("int").alias("p90_gap")))


def usage_sample_audit(usage: DataFrame, per_stratum: int = 5, seed: int = 20180101) -> DataFrame:
    """A reproducible stratified sample of uses: ``per_stratum`` uses per institution and month.

    Each use gets a pseudo-random rank from a seeded hash of its own values, so
    the same data and seed always give the same sample, whatever the
    partitioning. The bottom-``per_stratum`` ranks of each stratum are kept
    (Spark applies the limit per partition before the shuffle), and each row
    carries its stratum's size so auditors can weight findings.
    """
    uses = distinct_uses(usage).where(F.col("service_date").isNotNull())
    strata = ["institution_id", "month"]
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in uses.columns])
    ranked = uses.withColumn("month", month_start("service_date")).withColumn("draw", draw)
    w = Window.partitionBy(*strata).orderBy("draw", *uses.columns)
    sample = ranked.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= per_stratum)
    sizes = ranked.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_uses"))
    return sample.join(sizes, strata, "inner").select(
        "institution_id", "month", "sample_rank", "service_date", "oib", "employee_id", "service_id",
        "insurance", "stratum_uses")


# DuckDB statements of what each exact query returns, over the tables as views.

_USES = ("uses AS (SELECT DISTINCT service_date, oib, employee_id, service_id, institution_id, insurance "
         "FROM service_usage)")
_PRICES = "prices AS (SELECT service_id, institution_id, max(price) AS price FROM service GROUP BY 1, 2)"

DAILY_USAGE_SQL = f"""
WITH {_PRICES},
k AS (SELECT DISTINCT oib, employee_id, service_id, institution_id, service_date FROM service_usage
      WHERE service_date IS NOT NULL)
SELECT k.institution_id, k.service_date, count(*) AS uses, CAST(sum(p.price) AS DECIMAL(22,2)) AS list_value
FROM k LEFT JOIN prices p ON p.service_id = k.service_id AND p.institution_id = k.institution_id
GROUP BY 1, 2
"""

TOP_SERVICES_SQL = f"""
WITH {_USES}, c AS (SELECT institution_id, service_id, count(*) AS uses FROM uses GROUP BY 1, 2)
SELECT institution_id, rank, service_id, uses FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY institution_id ORDER BY uses DESC, service_id ASC) AS INTEGER)
         AS rank FROM c) WHERE rank <= 3
"""

TOP_EMPLOYEES_SQL = f"""
WITH {_USES}, c AS (SELECT institution_id, employee_id, count(*) AS uses FROM uses
                    WHERE employee_id IS NOT NULL GROUP BY 1, 2)
SELECT institution_id, rank, employee_id, uses FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY institution_id ORDER BY uses DESC, employee_id ASC) AS INTEGER)
         AS rank FROM c) WHERE rank <= 5
"""

BUSIEST_DAYS_SQL = f"""
WITH {_USES}, c AS (SELECT institution_id, service_date, count(*) AS uses FROM uses
                    WHERE service_date IS NOT NULL GROUP BY 1, 2)
SELECT institution_id, rank, service_date, uses, CAST(isodow(service_date) AS INTEGER) FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY institution_id ORDER BY uses DESC, service_date ASC) AS INTEGER)
         AS rank FROM c) WHERE rank <= 3
"""

CLIENT_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT oib, service_date, employee_id, service_id, institution_id FROM service_usage
           WHERE oib IS NOT NULL AND service_date IS NOT NULL AND employee_id IS NOT NULL
             AND service_id IS NOT NULL AND institution_id IS NOT NULL)
SELECT oib, service_date, employee_id, service_id, institution_id,
  CAST(row_number() OVER w AS INTEGER),
  CAST(service_date - lag(service_date) OVER w AS INTEGER)
FROM u WINDOW w AS (PARTITION BY oib ORDER BY service_date, employee_id, service_id, institution_id)
"""

MONTHLY_RUNNING_VALUE_SQL = f"""
WITH {_USES}, {_PRICES},
m AS (SELECT u.institution_id, CAST(date_trunc('month', u.service_date) AS DATE) AS month, count(*) AS uses,
             CAST(sum(coalesce(p.price, 0)) AS DECIMAL(22,2)) AS month_value
      FROM uses u LEFT JOIN prices p ON p.service_id = u.service_id AND p.institution_id = u.institution_id
      WHERE u.service_date IS NOT NULL GROUP BY 1, 2)
SELECT institution_id, month, uses, month_value,
       CAST(sum(month_value) OVER (PARTITION BY institution_id ORDER BY month) AS DECIMAL(32,2))
FROM m
"""

YEARLY_GROWTH_SQL = f"""
WITH {_USES}, y AS (SELECT institution_id, CAST(year(service_date) AS INTEGER) AS year, count(*) AS uses
                    FROM uses WHERE service_date IS NOT NULL GROUP BY 1, 2)
SELECT a.institution_id, a.year, a.uses, CAST(a.uses AS DOUBLE) / b.uses - 1
FROM y a LEFT JOIN y b ON b.institution_id = a.institution_id AND b.year = a.year - 1
"""

EMPLOYEE_WORKLOAD_SQL = f"""
WITH {_USES}
SELECT employee_id, CAST(date_trunc('month', service_date) AS DATE), count(*), count(DISTINCT oib),
       count(DISTINCT institution_id), count(DISTINCT service_date)
FROM uses WHERE employee_id IS NOT NULL AND service_date IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CLIENTS_SQL = """
WITH k AS (SELECT DISTINCT oib, employee_id, service_id, institution_id, service_date FROM service_usage
           WHERE service_date IS NOT NULL)
SELECT institution_id, CAST(date_trunc('month', service_date) AS DATE), count(DISTINCT oib), count(*)
FROM k GROUP BY 1, 2
"""

NEW_VS_RETURNING_CLIENTS_SQL = """
WITH v AS (SELECT DISTINCT institution_id, oib, CAST(date_trunc('month', service_date) AS DATE) AS month
           FROM service_usage WHERE institution_id IS NOT NULL AND oib IS NOT NULL
             AND service_date >= DATE '2018-01-01'),
f AS (SELECT institution_id, oib, min(month) AS first_month FROM v GROUP BY 1, 2)
SELECT v.institution_id, v.month, count(DISTINCT CASE WHEN v.month = f.first_month THEN v.oib END),
       count(DISTINCT CASE WHEN v.month > f.first_month THEN v.oib END)
FROM v JOIN f ON f.institution_id = v.institution_id AND f.oib = v.oib GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT oib, CAST(date_trunc('month', service_date) AS DATE) AS month FROM service_usage
           WHERE oib IS NOT NULL AND service_date >= DATE '2018-01-01'),
c AS (SELECT oib, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_after, s.cohort_size,
       count(DISTINCT a.oib) AS active
FROM a JOIN c ON c.oib = a.oib JOIN s ON s.cohort = c.cohort GROUP BY 1, 2, 3
"""

CROSS_INSTITUTION_CLIENTS_SQL = f"""
WITH {_USES}, p AS (SELECT oib, institution_id, count(*) AS uses FROM uses WHERE oib IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY oib ORDER BY uses DESC, institution_id ASC) AS rn FROM p)
SELECT oib, count(*) AS institutions, sum(uses) AS uses, max(CASE WHEN rn = 1 THEN institution_id END)
FROM r GROUP BY oib HAVING count(*) >= 2
"""

INSURANCE_SWITCHES_SQL = """
WITH r AS (SELECT oib, service_date, received_at,
                  lower(regexp_replace(insurance, '^\\s+|\\s+$', '', 'g')) AS ins FROM service_usage
           WHERE oib IS NOT NULL AND service_date IS NOT NULL AND insurance IS NOT NULL),
l AS (SELECT *, lag(ins) OVER (PARTITION BY oib ORDER BY service_date, received_at, ins) AS prev FROM r),
f AS (SELECT *, prev IS NOT NULL AND prev <> ins AS sw FROM l)
SELECT oib, count(*) FILTER (WHERE sw), min(service_date) FILTER (WHERE sw), count(DISTINCT ins)
FROM f GROUP BY oib HAVING count(*) FILTER (WHERE sw) > 0
"""

LATE_ARRIVALS_SQL = """
WITH r AS (SELECT institution_id, CAST(date_trunc('month', service_date) AS DATE) AS month,
                  (epoch_us(received_at) - CAST(epoch(CAST(service_date AS TIMESTAMP)) AS BIGINT) * 1000000)
                  / 86400000000.0 AS delay
           FROM service_usage WHERE service_date >= DATE '2018-01-01')
SELECT institution_id, month, count(*), count(*) FILTER (WHERE delay > 30), max(delay) FROM r GROUP BY 1, 2
"""

CLIENT_FLOWS_SQL = """
WITH v AS (SELECT DISTINCT oib, service_date, institution_id FROM service_usage WHERE service_date >= DATE '2018-01-01'),
d AS (SELECT oib, service_date, lead(service_date) OVER (PARTITION BY oib ORDER BY service_date) AS next_date
      FROM (SELECT DISTINCT oib, service_date FROM v))
SELECT a.institution_id, b.institution_id, count(*), count(DISTINCT a.oib)
FROM v a JOIN d ON d.oib = a.oib AND d.service_date = a.service_date
JOIN v b ON b.oib = a.oib AND b.service_date = d.next_date GROUP BY 1, 2
"""

"""Column expressions and small derived frames shared by many jobs.

These are built-in Spark expressions only, so every job that uses them stays
inside whole-stage code generation and its filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas import catalog

# The columns that make one recorded use: the five key columns plus insurance.
# received_at is only the arrival time, so copies and resends are one use.
USE_COLUMNS = ["service_date", "oib", "employee_id", "service_id", "institution_id", "insurance"]
USAGE_KEY = list(catalog.TABLES["service_usage"].key)
RELATIONAL_USAGE_KEY = ["oib", "employee_id", "service_id", "institution_id"]
SERVICE_KEY = ["service_id", "institution_id"]
ROWS_PER_TASK = 500_000


def text_of(c: Column | str) -> Column:
    """A value as key text: NULL spelled 'NULL', dates as yyyy-MM-dd, ids in plain decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def key_text(cols) -> Column:
    """Key values joined with '/', as used in every report that names a row."""
    return F.concat_ws("/", *[text_of(c) for c in cols])


def oib_text(c: Column | str) -> Column:
    """The personal number as 11 digits, restoring leading zeros."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string("%011d", c))


def all_set(cols) -> Column:
    """True when none of ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def month_start(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def normalised_text(c: Column | str) -> Column:
    """Leading and trailing white space removed, then lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def distinct_uses(usage: DataFrame) -> DataFrame:
    """One row per recorded use: copies and resends that differ only in arrival time count once."""
    return usage.select(*USE_COLUMNS).distinct()


def dealt_out(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in tasks whose number grows with the ``total`` rows and whose size does not."""
    return rows.repartition(total // ROWS_PER_TASK + 1, *keys)


def service_prices(service: DataFrame) -> DataFrame:
    """One price per service key: the largest non-NULL price among its rows (NULL if none)."""
    return service.groupBy(*SERVICE_KEY).agg(F.max("price").alias("price"))


def institution_ministry(institution: DataFrame, ministry: DataFrame) -> DataFrame:
    """Each institution's ministry: the smallest ministry_id among its rows naming an existing ministry.

    Institutions without such a ministry are absent; a left join then yields
    the unassigned NULL group.
    """
    return (institution.select("institution_id", "ministry_id")
            .join(ministry.select("ministry_id"), "ministry_id", "left_semi")
            .groupBy("institution_id").agg(F.min("ministry_id").alias("ministry_id")))


def institution_sites(institution: DataFrame) -> DataFrame:
    """Distinct (institution_id, location_id) pairs from the institutions' lists of sites."""
    return (institution.select("institution_id", F.explode("location_ids").alias("location_id"))
            .where(F.col("location_id").isNotNull() & F.col("institution_id").isNotNull())
            .distinct())


def parent_kind(first: Column | str, second: Column | str, first_kind: str, second_kind: str) -> Column:
    """Which member of an exclusive arc is set: one kind, 'conflict' for both, 'unassigned' for none."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(second) if isinstance(second, str) else second
    return (F.when(a.isNotNull() & b.isNotNull(), F.lit("conflict"))
            .when(a.isNotNull(), F.lit(first_kind))
            .when(b.isNotNull(), F.lit(second_kind))
            .otherwise(F.lit("unassigned")))


def epoch_days_between(date_col: Column | str, ts_col: Column | str) -> Column:
    """Days, as a fraction, from midnight UTC of a date to an instant; independent of session time zone."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return (F.unix_micros(t) - F.unix_date(d).cast("long") * F.lit(86_400_000_000)) / F.lit(86_400_000_000.0)

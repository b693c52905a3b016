"""The data model: tables, their declared schemas, keys, foreign keys, arcs and
minimum-child rules.

Everything else in the library reads this catalog instead of repeating table
knowledge, so the integrity checks and the validated load also work when a
table gains a column. The catalog is plain frozen dataclasses: it holds no data
and triggers no Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()
STAMP = T.TimestampType()
PRICE = T.DecimalType(12, 2)
LONG_LIST = T.ArrayType(T.LongType())


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    level: int  # load order: parents always sit on a lower level than children

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    mandatory: bool
    is_list: bool = False  # the child column holds an array of parent ids

    @property
    def rule(self) -> str:
        return "foreign_key:" + "+".join(self.columns)


@dataclass(frozen=True)
class Arc:
    """Two foreign-key columns of one table of which at most one may be set."""

    name: str
    table: str
    first: str
    second: str


@dataclass(frozen=True)
class MinChildRule:
    """A parent must have at least one child. Reported as a warning only."""

    name: str
    parent: str
    parent_key: str
    child: str
    child_column: str


def _t(name, level, key, *cols):
    return Table(name, tuple(cols), tuple(key), level)


def _c(name, dtype=TEXT, required=True):
    return Column(name, dtype, required)


TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        _t("ministry", 0, ["ministry_id"],
           _c("ministry_id", LONG), _c("name"), _c("minister"), _c("contact")),
        _t("client", 0, ["oib"],
           _c("oib", LONG), _c("first_name"), _c("last_name"), _c("email")),
        _t("site", 0, ["location_id"],
           _c("location_id", LONG), _c("address"), _c("postal_code"), _c("municipality"), _c("county")),
        _t("directorate", 1, ["directorate_id"],
           _c("directorate_id", LONG), _c("ministry_id", LONG, False), _c("director"), _c("contact"),
           _c("name")),
        _t("agency", 1, ["agency_id"],
           _c("agency_id", LONG), _c("ministry_id", LONG, False), _c("director"), _c("contact"), _c("name")),
        _t("institution", 1, ["institution_id"],
           _c("institution_id", LONG), _c("tier"), _c("name"), _c("description", TEXT, False),
           _c("ministry_id", LONG), _c("contact"), _c("location_ids", LONG_LIST, False)),
        _t("sector", 2, ["sector_id"],
           _c("sector_id", LONG), _c("directorate_id", LONG), _c("chief"), _c("contact"), _c("name")),
        _t("service", 2, ["service_id", "institution_id"],
           _c("service_id", LONG), _c("description", TEXT, False), _c("institution_id", LONG), _c("name"),
           _c("price", PRICE)),
        _t("institution_client", 2, ["institution_id", "oib"],
           _c("institution_id", LONG), _c("oib", LONG)),
        _t("department", 3, ["department_id"],
           _c("department_id", LONG), _c("sector_id", LONG, False), _c("agency_id", LONG, False),
           _c("manager"), _c("contact"), _c("name")),
        _t("employee", 4, ["employee_id"],
           _c("employee_id", LONG), _c("first_name"), _c("last_name"), _c("email"), _c("phone", TEXT, False),
           _c("hire_date", DATE), _c("department_id", LONG, False), _c("institution_id", LONG, False),
           _c("job_role")),
        _t("service_usage", 5, ["oib", "employee_id", "service_id", "institution_id", "service_date"],
           _c("service_date", DATE), _c("oib", LONG), _c("employee_id", LONG), _c("service_id", LONG),
           _c("institution_id", LONG), _c("insurance"), _c("received_at", STAMP, False)),
    ]
}

# The many-to-many bridge between institutions and sites, derived from
# institution.location_ids by build_bridge; not one of the stored tables.
INSTITUTION_LOCATION = _t("institution_location", 2, ["institution_id", "location_id"],
                          _c("institution_id", LONG), _c("location_id", LONG))

TABLE_NAMES: list[str] = list(TABLES)


def _fk(child, cols, parent, mandatory, parent_cols=None, is_list=False):
    cols = tuple(cols) if isinstance(cols, (list, tuple)) else (cols,)
    pcols = tuple(parent_cols) if parent_cols else cols
    return ForeignKey(child, cols, parent, pcols, mandatory, is_list)


FOREIGN_KEYS: list[ForeignKey] = [
    _fk("directorate", "ministry_id", "ministry", False),
    _fk("agency", "ministry_id", "ministry", False),
    _fk("institution", "ministry_id", "ministry", True),
    _fk("institution", "location_ids", "site", False, ["location_id"], is_list=True),
    _fk("sector", "directorate_id", "directorate", True),
    _fk("service", "institution_id", "institution", True),
    _fk("institution_client", "institution_id", "institution", True),
    _fk("institution_client", "oib", "client", True),
    _fk("department", "sector_id", "sector", False),
    _fk("department", "agency_id", "agency", False),
    _fk("employee", "department_id", "department", False),
    _fk("employee", "institution_id", "institution", False),
    _fk("service_usage", "oib", "client", True),
    _fk("service_usage", "employee_id", "employee", True),
    _fk("service_usage", ["service_id", "institution_id"], "service", True),
]

ARCS: list[Arc] = [
    Arc("arc1", "department", "sector_id", "agency_id"),
    Arc("arc2", "employee", "department_id", "institution_id"),
]

MIN_CHILD_RULES: list[MinChildRule] = [
    MinChildRule("ministry_directorate", "ministry", "ministry_id", "directorate", "ministry_id"),
    MinChildRule("ministry_agency", "ministry", "ministry_id", "agency", "ministry_id"),
    MinChildRule("directorate_sector", "directorate", "directorate_id", "sector", "directorate_id"),
    MinChildRule("institution_site", "institution", "institution_id", "site", "location_ids"),
    MinChildRule("site_institution", "site", "location_id", "institution", "location_ids"),
]

# Design volumes: every table is declared with a minimum of 0 and a maximum of
# 9,999,999 rows.
VOLUME_BOUNDS = (0, 9_999_999)


def table(name: str) -> Table:
    if name == INSTITUTION_LOCATION.name:
        return INSTITUTION_LOCATION
    return TABLES[name]


def foreign_keys_of(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def arcs_of(name: str) -> list[Arc]:
    return [a for a in ARCS if a.table == name]

"""Runnable jobs: each reads the stored tables under a folder and returns its result.

Every job takes ``(spark, tables_dir)``, reads only the tables it needs with
their declared schemas (so Catalyst prunes columns and pushes filters into the
Parquet scan), and returns a DataFrame. Jobs whose result is a stored table
write it under the session's shared folder and return a read of what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civitas import storage
from civitas.operators import causes, changes, dependencies, handover, integrity, load, navigation
from civitas.plans import activity, forecast, profiling, publication, reports
from civitas.sources.tables import load_tables


def _db(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, list(names))


def _org(spark, tables_dir):
    return _db(spark, tables_dir, "ministry", "directorate", "agency", "sector", "department")


# Reports -------------------------------------------------------------------

def usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses, clients and list value per ministry, institution and insurance, stored as a report table."""
    db = _db(spark, tables_dir, "service_usage", "service", "institution", "ministry")
    report = reports.usage_summary(db["service_usage"], db["service"], db["institution"], db["ministry"])
    return storage.write_table(report, storage.fresh_dir(spark, "usage_summary"))


def institution_scorecard(spark, tables_dir):
    """One row per institution: uses, clients, registered clients, staff, services, sites, list value."""
    db = _db(spark, tables_dir, "institution", "service_usage", "service", "institution_client", "employee")
    return reports.institution_scorecard(db["institution"], db["service_usage"], db["service"],
                                         db["institution_client"], db["employee"])


def ministry_overview(spark, tables_dir):
    """Per ministry: institutions, staff by any path, uses and list value, plus an unassigned group."""
    db = _db(spark, tables_dir, "ministry", "institution", "employee", "department", "sector", "directorate",
             "agency", "service_usage", "service")
    return reports.ministry_overview(db["ministry"], db["institution"], db["employee"], db["department"],
                                     db["sector"], db["directorate"], db["agency"], db["service_usage"],
                                     db["service"])


def headcount_rollup(spark, tables_dir):
    """Staff by ministry, workplace kind and workplace with subtotals and a grand total."""
    db = {**_org(spark, tables_dir), **_db(spark, tables_dir, "employee", "institution")}
    return reports.headcount_rollup(db["employee"], db["institution"], db["department"], db["sector"],
                                    db["directorate"], db["agency"], db["ministry"])


def insurance_cube(spark, tables_dir):
    """Uses and list value for every combination of institution tier, insurance and year."""
    db = _db(spark, tables_dir, "service_usage", "service", "institution")
    return reports.insurance_cube(db["service_usage"], db["service"], db["institution"])


def county_coverage(spark, tables_dir):
    """Distinct institutions and registered clients per county; an institution counts in each of its counties."""
    db = _db(spark, tables_dir, "institution", "site", "institution_client")
    return reports.county_coverage(db["institution"], db["site"], db["institution_client"])


def county_usage(spark, tables_dir):
    """Uses, clients and institutions per county of the institution where each use happened."""
    db = _db(spark, tables_dir, "service_usage", "institution", "site")
    return reports.county_usage(db["service_usage"], db["institution"], db["site"])


def site_usage(spark, tables_dir):
    """Uses, clients and institutions per existing site, through the sites each institution lists."""
    db = _db(spark, tables_dir, "service_usage", "institution", "site")
    return reports.site_usage(db["service_usage"], db["institution"], db["site"])


def staff_tenure(spark, tables_dir):
    """Staff per workplace and hire-year decade, one row per employee (earliest hire date wins)."""
    return reports.staff_tenure(_db(spark, tables_dir, "employee")["employee"])


def org_directory(spark, tables_dir):
    """All organisation units and institutions as one directory: kind, id, name, head, contact."""
    db = {**_org(spark, tables_dir), **_db(spark, tables_dir, "institution")}
    return reports.org_directory(db["ministry"], db["directorate"], db["agency"], db["sector"],
                                 db["department"], db["institution"])


def person_directory(spark, tables_dir):
    """Clients and employees as one list; the personal number keeps its leading zeros."""
    db = _db(spark, tables_dir, "client", "employee")
    return reports.person_directory(db["client"], db["employee"])


def registered_vs_served(spark, tables_dir):
    """Each (institution, client) pair labelled registered_only, served_only or both."""
    db = _db(spark, tables_dir, "institution_client", "service_usage")
    return reports.registered_vs_served(db["institution_client"], db["service_usage"])


def service_price_spread(spark, tables_dir):
    """Per catalogue service code: how many institutions price it, and the spread of their prices."""
    return reports.service_price_spread(_db(spark, tables_dir, "service")["service"])


def shared_emails(spark, tables_dir):
    """E-mail addresses held by several clients, ignoring case and surrounding white space."""
    return reports.shared_emails(_db(spark, tables_dir, "client")["client"])


def registration_coverage(spark, tables_dir):
    """Per institution: clients registered only, served only, and both registered and served."""
    db = _db(spark, tables_dir, "institution_client", "service_usage")
    return reports.registration_coverage(db["institution_client"], db["service_usage"])


def weekday_profile(spark, tables_dir):
    """Uses and distinct clients per institution and ISO weekday (1 Monday to 7 Sunday), for staffing."""
    return reports.weekday_profile(_db(spark, tables_dir, "service_usage")["service_usage"])


def insurance_variants(spark, tables_dir):
    """Stored spellings of the insurance type and the value each stands for."""
    return reports.insurance_variants(_db(spark, tables_dir, "service_usage")["service_usage"])


def tier_variants(spark, tables_dir):
    """Stored spellings of the institution tier and the tier each stands for."""
    return reports.tier_variants(_db(spark, tables_dir, "institution")["institution"])


def role_variants(spark, tables_dir):
    """Stored spellings of the job role and the role each stands for."""
    return reports.role_variants(_db(spark, tables_dir, "employee")["employee"])


def usage_copies(spark, tables_dir):
    """How dirty the usage feed is, per institution and month of service."""
    return reports.usage_copies(_db(spark, tables_dir, "service_usage")["service_usage"])


# Activity ------------------------------------------------------------------

def _usage(spark, tables_dir):
    return _db(spark, tables_dir, "service_usage")["service_usage"]


def top_services(spark, tables_dir):
    """The k most used services per institution; ties go to the lower service_id."""
    return activity.top_services(_usage(spark, tables_dir))


def top_employees(spark, tables_dir):
    """The k employees with most uses per institution; ties go to the lower employee_id."""
    return activity.top_employees(_usage(spark, tables_dir))


def busiest_days(spark, tables_dir):
    """The k days with most uses per institution; ties go to the earlier date. weekday is ISO (1 = Monday)."""
    return activity.busiest_days(_usage(spark, tables_dir))


def client_history(spark, tables_dir):
    """Each client's uses in order, with visit number and days since the previous use."""
    return activity.client_history(_usage(spark, tables_dir))


def client_flows(spark, tables_dir):
    """How often clients move between institutions from one visit day to the next."""
    return activity.client_flows(_usage(spark, tables_dir))


LAST_FULL_YEAR = 2026


def usage_forecast(spark, tables_dir):
    """Each institution's monthly uses for the coming year, and for the last full year as a test."""
    monthly = storage.write_table(forecast.monthly_uses(_usage(spark, tables_dir)), storage.fresh_dir(spark, "monthly_uses"))
    return forecast.usage_forecast(monthly, LAST_FULL_YEAR)


def open_data_release(spark, tables_dir):
    """Usage figures for open data: groups of fewer than ten clients are pooled until they are large enough."""
    return publication.open_data_release(_usage(spark, tables_dir), storage.fresh_dir(spark, "open_data_release"))


def monthly_running_value(spark, tables_dir):
    """Monthly list value per institution and its running total over the months."""
    db = _db(spark, tables_dir, "service_usage", "service")
    return activity.monthly_running_value(db["service_usage"], db["service"])


def yearly_growth(spark, tables_dir):
    """Yearly uses per institution and growth over the previous calendar year (NULL after a gap)."""
    return activity.yearly_growth(_usage(spark, tables_dir))


def employee_workload(spark, tables_dir):
    """Uses, clients, institutions and days worked per employee and month."""
    return activity.employee_workload(_usage(spark, tables_dir))


def monthly_active_clients(spark, tables_dir):
    """Exact distinct clients and distinct usage keys per institution and month."""
    return activity.monthly_active_clients(_usage(spark, tables_dir))


def approx_monthly_clients(spark, tables_dir):
    """Approximate distinct clients per institution and month, from mergeable theta sketches."""
    return activity.approx_monthly_clients(_usage(spark, tables_dir))


def new_vs_returning_clients(spark, tables_dir):
    """Per institution and month: clients seen there for the first time versus returning clients."""
    return activity.new_vs_returning_clients(_usage(spark, tables_dir))


def cohort_retention(spark, tables_dir):
    """Clients by month of first use anywhere, and how many of them are active in each later month."""
    return activity.cohort_retention(_usage(spark, tables_dir))


def cross_institution_clients(spark, tables_dir):
    """Clients served at several institutions, with their number of uses and main institution."""
    return activity.cross_institution_clients(_usage(spark, tables_dir))


def insurance_switches(spark, tables_dir):
    """Clients whose (normalised) insurance changes from one use to the next, with the first switch date."""
    return activity.insurance_switches(_usage(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    """Per institution and service month: rows, rows that arrived late, and the largest delay in days."""
    return activity.late_arrivals(_usage(spark, tables_dir))


def visit_gap_percentiles(spark, tables_dir):
    """Approximate median and 90th percentile of days between a client's visits, per institution."""
    return activity.visit_gap_percentiles(_usage(spark, tables_dir))


def usage_sample_audit(spark, tables_dir):
    """A reproducible stratified sample of uses: ``per_stratum`` uses per institution and month."""
    return activity.usage_sample_audit(_usage(spark, tables_dir))


# Navigation ----------------------------------------------------------------

def join_parent(spark, tables_dir):
    """Inner join across a mandatory foreign key, adding prefixed parent columns."""
    db = _db(spark, tables_dir, "institution", "ministry")
    return navigation.join_parent(db["institution"], db["ministry"], "ministry_id",
                                  ["name", "minister", "contact"], "ministry_")


def join_optional_parent(spark, tables_dir):
    """Left join across an optional foreign key; children without a parent keep NULL parent columns."""
    db = _db(spark, tables_dir, "directorate", "ministry")
    return navigation.join_optional_parent(db["directorate"], db["ministry"], "ministry_id",
                                           ["name", "minister", "contact"], "ministry_")


def service_catalog(spark, tables_dir):
    """Each service row of an existing institution, with the institution's name and tier."""
    db = _db(spark, tables_dir, "service", "institution")
    return navigation.service_catalog(db["service"], db["institution"])


def build_bridge(spark, tables_dir):
    """The institution-site bridge, stored as the institution_location table."""
    bridge = navigation.build_bridge(_db(spark, tables_dir, "institution")["institution"])
    return storage.write_table(bridge, storage.fresh_dir(spark, "institution_location"))


def institution_locations(spark, tables_dir):
    """One row per institution and address of each existing site it lists."""
    db = _db(spark, tables_dir, "institution", "site")
    return navigation.institution_locations(db["institution"], db["site"])


def institution_clients(spark, tables_dir):
    """One row per registered (institution, client) pair and client row, with the client's details."""
    db = _db(spark, tables_dir, "institution_client", "institution", "client")
    return navigation.institution_clients(db["institution_client"], db["institution"], db["client"])


def department_lineage(spark, tables_dir):
    """Per department: its kind of parent and its directorate and ministry up either branch."""
    db = _org(spark, tables_dir)
    return navigation.department_lineage(db["department"], db["sector"], db["directorate"], db["agency"],
                                         db["ministry"])


def employee_workplace(spark, tables_dir):
    """Per employee id: workplace kind, workplace id and name, and the ministry by any path."""
    db = {**_org(spark, tables_dir), **_db(spark, tables_dir, "employee", "institution")}
    return navigation.employee_workplace(db["employee"], db["institution"], db["department"], db["sector"],
                                         db["directorate"], db["agency"], db["ministry"])


def org_closure(spark, tables_dir):
    """Every ancestor-descendant pair of organisation units, 1 to 3 edges apart."""
    db = _org(spark, tables_dir)
    return navigation.org_closure(db["ministry"], db["directorate"], db["agency"], db["sector"],
                                  db["department"])


def usage_detail(spark, tables_dir):
    """One wide row per use with client, employee, service, price, institution and ministry."""
    db = _db(spark, tables_dir, "service_usage", "client", "employee", "service", "institution", "ministry")
    return navigation.usage_detail(db["service_usage"], db["client"], db["employee"], db["service"],
                                   db["institution"], db["ministry"])


def unused_services(spark, tables_dir):
    """Service keys that no usage row refers to (the same code at another institution does not count)."""
    db = _db(spark, tables_dir, "service", "service_usage")
    return navigation.unused_services(db["service"], db["service_usage"])


def clients_never_served(spark, tables_dir):
    """Clients in no usage row, with how many institutions register them."""
    db = _db(spark, tables_dir, "client", "service_usage", "institution_client")
    return navigation.clients_never_served(db["client"], db["service_usage"], db["institution_client"])


def usage_mismatches(spark, tables_dir):
    """Uses whose employee does not work at the use's institution, or whose client is not registered there."""
    db = _db(spark, tables_dir, "service_usage", "employee", "institution_client")
    return navigation.usage_mismatches(db["service_usage"], db["employee"], db["institution_client"])


def usage_time_faults(spark, tables_dir):
    """Uses dated before the employee was hired, or recorded before the service took place."""
    db = _db(spark, tables_dir, "service_usage", "employee")
    return navigation.usage_time_faults(db["service_usage"], db["employee"])


# Integrity -----------------------------------------------------------------

def _all(spark, tables_dir):
    return load_tables(spark, tables_dir)


def null_violations(spark, tables_dir):
    """One row per input row and required column that is NULL (an empty string is a value)."""
    return integrity.null_violations(_all(spark, tables_dir))


def key_violations(spark, tables_dir):
    """One row per table and key value held by several rows; distinct_rows = 1 means exact copies."""
    return integrity.key_violations(_all(spark, tables_dir))


def mandatory_orphans(spark, tables_dir):
    """Child rows whose mandatory single-column parent does not exist (NULLs are left to null checks)."""
    return integrity.mandatory_orphans(_all(spark, tables_dir))


def optional_orphans(spark, tables_dir):
    """Child rows whose optional reference is set but names a missing parent (per element for lists)."""
    return integrity.optional_orphans(_all(spark, tables_dir))


def composite_orphans(spark, tables_dir):
    """Usage rows whose (service_id, institution_id) is not a service, even if each value exists alone."""
    db = _db(spark, tables_dir, "service_usage", "service")
    return integrity.composite_orphans(db["service_usage"], db["service"])


def arc_violations(spark, tables_dir):
    """Rows with both members of an exclusive arc set, whether or not the parents exist."""
    return integrity.arc_violations(_db(spark, tables_dir, "department", "employee"))


def childless_parents(spark, tables_dir):
    """Parents breaking a minimum-child rule. These are warnings: no row is ever rejected for them."""
    return integrity.childless_parents(
        _db(spark, tables_dir, "ministry", "directorate", "agency", "sector", "institution", "site"))


def usage_key_conflicts(spark, tables_dir):
    """Groups legal under the five-column usage key that the four-column key (no date) would reject."""
    return integrity.usage_key_conflicts(_usage(spark, tables_dir))


def dependency_violations(spark, tables_dir):
    """Values of ``lhs`` that appear with several distinct ``rhs`` values (a broken functional dependency)."""
    return integrity.dependency_violations(_db(spark, tables_dir, "site")["site"],
                                           ["postal_code"], ["county"], "location_id")


def column_dependencies(spark, tables_dir):
    """All minimal column dependencies of every table, and which of them break the third normal form."""
    return dependencies.column_dependencies(spark, _all(spark, tables_dir))


def integrity_report(spark, tables_dir):
    """Violation counts of every declared rule, stored as a table."""
    report = integrity.integrity_report(_all(spark, tables_dir))
    return storage.write_table(report, storage.fresh_dir(spark, "integrity_report"))


# Profiling -----------------------------------------------------------------

def cardinality_profile(spark, tables_dir):
    """Per declared one-to-many relationship: parents, childless parents and least/most/mean children."""
    return profiling.cardinality_profile(_all(spark, tables_dir))


def volume_report(spark, tables_dir):
    """Row count and distinct keys per table, checked against the design's volume bounds (advisory)."""
    return profiling.volume_report(_all(spark, tables_dir))


def daily_usage_batch(spark, tables_dir):
    """Daily uses and list value per institution, each five-column usage key counted once."""
    db = _db(spark, tables_dir, "service_usage", "service")
    return activity.daily_usage(db["service_usage"], db["service"])


# Changes and loads ---------------------------------------------------------

def ministry_handover(spark, tables_dir):
    """Split all tables into one self-contained set per ministry, stored; returns the rows of each set and table."""
    return handover.write_handover(_all(spark, tables_dir), storage.fresh_dir(spark, "ministry_handover"))


def latest_per_key(spark, tables_dir):
    """Usage reduced to the four-column key: latest service date, then latest arrival, then largest insurance."""
    return changes.latest_usage_per_relational_key(_usage(spark, tables_dir))


def usage_dedup(spark, tables_dir):
    """The usage feed reduced to one row per five-column key, stored as a table."""
    deduped = changes.usage_dedup(_usage(spark, tables_dir))
    return storage.write_table(deduped, storage.fresh_dir(spark, "usage_dedup"))


def _load(spark, tables_dir):
    return load.snapshot_load(spark, _all(spark, tables_dir), storage.fresh_dir(spark, "snapshot"))


def snapshot_load(spark, tables_dir):
    """Validated load of all tables into a new snapshot; returns input, accepted and rejected rows per table."""
    return _load(spark, tables_dir).counts


def load_rejects(spark, tables_dir):
    """The reject table of a validated load: every rejected key with all its reasons."""
    return _load(spark, tables_dir).rejects


def reject_causes(spark, tables_dir):
    """The faults that make a validated load reject rows beneath them, with how many each blocks."""
    return causes.reject_causes(_load(spark, tables_dir).rejected, storage.fresh_dir(spark, "reject_causes"))


def typed_scan(spark, tables_dir):
    """service_usage read with its declared columns, order and types."""
    from civitas.sources.tables import table_path
    from civitas.sources.tables import typed_scan as scan
    return scan(spark, "service_usage", table_path(tables_dir, "service_usage"))

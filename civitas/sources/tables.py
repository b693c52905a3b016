"""Reading tables under their declared schemas, and conforming raw extracts.

Nothing here infers a schema: every read names its columns and types from the
catalog, so a job behaves the same on Parquet, CSV or JSON and a drifted source
fails loudly instead of silently yielding NULL columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from civitas import catalog

# Source-system column headers (the design's Croatian column names, plus the
# arrival time that the feed adds) mapped to the library's names.
SOURCE_HEADERS: dict[str, dict[str, str]] = {
    "ministry": {"Ministarstvo_ID": "ministry_id", "Naziv": "name", "Ministar": "minister", "Kontakt": "contact"},
    "directorate": {"Uprava_ID": "directorate_id", "Ministarstvo_Ministarstvo_ID": "ministry_id",
                    "Ravnatelj": "director", "Kontakt": "contact", "Naziv": "name"},
    "agency": {"Zavod_agencija_ID": "agency_id", "Ministarstvo_Ministarstvo_ID": "ministry_id",
               "Ravnatelj": "director", "Kontakt": "contact", "Naziv": "name"},
    "sector": {"Sektor_ID": "sector_id", "Uprava_Uprava_ID": "directorate_id", "Načelnik": "chief",
               "Kontakt": "contact", "Naziv": "name"},
    "department": {"Služba_ID": "department_id", "Sektor_Sektor_ID": "sector_id",
                   "Zavodi_i_agencije_Zavod_agencija_ID": "agency_id", "Voditelj": "manager",
                   "Kontakt": "contact", "Naziv": "name"},
    "institution": {"Ustanova_ID": "institution_id", "Razina": "tier", "Naziv": "name", "Opis": "description",
                    "Ministarstvo_Ministarstvo_ID": "ministry_id", "Kontakt": "contact"},
    "site": {"Lokacija_ID": "location_id", "Adresa": "address", "Poštanski_broj": "postal_code",
             "Grad/općina": "municipality", "Županija": "county"},
    "client": {"OIB": "oib", "Ime": "first_name", "Prezime": "last_name", "Email": "email"},
    "employee": {"Zaposlenik_ID": "employee_id", "Ime": "first_name", "Prezime": "last_name", "Email": "email",
                 "Broj_telefona": "phone", "Datum_zaposlenja": "hire_date", "Služba_Služba_ID": "department_id",
                 "Ustanova_Ustanova_ID": "institution_id", "Uloga": "job_role"},
    "service": {"Usluga_ID": "service_id", "Opis": "description", "Ustanova_Ustanova_ID": "institution_id",
                "Naziv": "name", "Cijena": "price"},
    "service_usage": {"Datum_usluge": "service_date", "Korisnik_OIB": "oib",
                      "Zaposlenik_Zaposlenik_ID": "employee_id", "Usluga_Usluga_ID": "service_id",
                      "Usluga_Ustanova_Ustanova_ID": "institution_id", "Osiguranje": "insurance",
                      "Vrijeme_primitka": "received_at"},
    "institution_client": {"Ustanova_Ustanova_ID": "institution_id", "Korisnik_OIB": "oib"},
}

# Text formats: timestamps keep microseconds and an explicit offset so that a
# CSV or JSON copy reads back to the same instants in any session time zone.
TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# NULL is written as \N, so an empty string stays an empty string on the way back.
CSV_OPTIONS = {**TEXT_OPTIONS, "header": "true", "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "multiLine": "true", "escape": '"'}


class SchemaMismatch(ValueError):
    """A source lacks a declared column, or its headers cannot be mapped."""


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base, f"{name}.{fmt}")


def typed_scan(spark: SparkSession, name: str, path: str, fmt: str = "parquet", *, multi_line: bool = True) -> DataFrame:
    """Read one table with its declared columns, order and types.

    The schema comes from the catalog; the source is never sampled for types.
    A declared column missing from the source is an error; JSON must have it in
    at least one record, which takes another pass over the records. A source
    whose stored types are the declared ones is opened once. CSV columns
    are found by their headers, which must be alike in all files of the table.
    Text is read byte for byte: no trimming, and an empty string stays empty.
    Without ``multi_line`` large CSV files are read by many tasks, but no value
    may then hold a line break.
    """
    t = catalog.table(name)
    options = {"csv": {**CSV_OPTIONS, "multiLine": str(multi_line).lower()}, "json": TEXT_OPTIONS}.get(fmt, {})
    source = spark.read.options(**options).format(fmt).load(path)
    missing = [c for c in t.column_names if c not in source.columns]
    if missing and (source.columns or fmt != "json"):
        raise SchemaMismatch(f"{name}: source at {path} lacks declared columns {missing}")
    if all(c in source.columns and source.schema[c].dataType == t.schema[c].dataType for c in t.column_names):
        return source.select(*t.column_names)
    schema = t.schema
    if fmt == "csv":
        options["enforceSchema"] = "false"
        schema = StructType([t.schema[c] if c in t.column_names else StructField(c, StringType()) for c in source.columns])
    return spark.read.schema(schema).options(**options).format(fmt).load(path).select(*t.column_names)


def load_tables(spark: SparkSession, base: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Typed scans of several tables stored as ``<base>/<name>.<fmt>``."""
    names = catalog.TABLE_NAMES if names is None else names
    return {n: typed_scan(spark, n, table_path(base, n, fmt), fmt) for n in names}


def write_text_copy(df: DataFrame, path: str, fmt: str) -> None:
    """Write a table as CSV or JSON in the form ``typed_scan`` reads back exactly."""
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        w.options(**TEXT_OPTIONS, ignoreNullFields="false").json(path)
    else:
        w.format(fmt).save(path)


def conform_names(df: DataFrame, name: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename source headers to the library's names and put columns in declared order.

    ``aliases`` maps a source header to a library column name; it defaults to
    the source system's headers. A header that is already a library name maps
    to itself. Matching is exact. Raises ``SchemaMismatch`` when a declared
    column has no source header or when two headers map to the same name.
    """
    t = catalog.table(name)
    aliases = SOURCE_HEADERS.get(name, {}) if aliases is None else aliases
    targets: dict[str, list[str]] = {}
    for src in df.columns:
        dst = aliases.get(src, src)
        targets.setdefault(dst, []).append(src)
    doubled = {dst: srcs for dst, srcs in targets.items() if len(srcs) > 1 and dst in t.column_names}
    if doubled:
        raise SchemaMismatch(f"{name}: several source headers map to one column: {doubled}")
    missing = [c for c in t.column_names if c not in targets]
    if missing:
        raise SchemaMismatch(f"{name}: no source header for {missing}")
    return df.select(*[F.col(f"`{targets[c][0]}`").alias(c) for c in t.column_names])


def conform_types(df: DataFrame, name: str) -> DataFrame:
    """Cast raw text columns to the declared types and record failed casts.

    A failed cast yields NULL; ``cast_errors`` lists, in column order, the
    columns whose non-NULL text did not cast. Decimal text with more places
    than declared rounds half up, and lists are read as JSON. NULL input is NULL
    without error, and text columns pass through unchanged.
    """
    t = catalog.table(name)
    casts, errors = [], []
    for c in t.columns:
        if c.name not in df.columns:
            continue
        raw = F.col(c.name)
        if c.dtype == catalog.TEXT:
            casts.append(raw.alias(c.name))
            continue
        typed = F.from_json(raw, c.dtype) if isinstance(c.dtype, ArrayType) else raw.try_cast(c.dtype)
        casts.append(typed.alias(c.name))
        errors.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(c.name)))
    cast_errors = F.array_compact(F.array(*errors)) if errors else F.array().cast("array<string>")
    return df.select(*casts, cast_errors.alias("cast_errors"))


# Source date masks, in the source system's notation: date, timestamp with a
# fraction, and timestamp with a fraction and a zone offset.
SOURCE_MASKS = ("YYYY/MM/DD HH24:MI:SS", "YYYY/MM/DD HH24:MI:SS.FF", "YYYY/MM/DD HH24:MI:SS.FFTZH:TZM")
# The same three masks as Spark datetime patterns. Text without an offset is
# taken as UTC, which is made explicit by appending '+00:00' before parsing.
SPARK_MASKS = ("yyyy/MM/dd HH:mm:ssXXX", "yyyy/MM/dd HH:mm:ss.SSSSSSSSSXXX", "yyyy/MM/dd HH:mm:ss.SSSSSSSSSXXX")


def parse_source_timestamp(text) -> "F.Column":
    """Parse text under the three source masks into an instant (UTC), NULL on failure."""
    text = F.col(text) if isinstance(text, str) else text
    has_offset = text.rlike(r"\.\d+[+-]\d{2}:\d{2}$")
    with_zone = F.when(has_offset, text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.coalesce(*[F.try_to_timestamp(with_zone, F.lit(p)) for p in dict.fromkeys(SPARK_MASKS)])


def parse_source_dates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<col>_parsed`` and ``<col>_failed`` for each text column in ``cols``."""
    out = df
    for c in cols:
        parsed = parse_source_timestamp(c)
        out = out.withColumn(f"{c}_parsed", parsed).withColumn(
            f"{c}_failed", F.col(c).isNotNull() & F.col(f"{c}_parsed").isNull())
    return out

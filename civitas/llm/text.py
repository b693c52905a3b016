"""Column expressions and storage shared by the text operators.

A word is a run of characters other than the blank and the ASCII controls from
tab to carriage return; every operator splits texts this way. Results replace
input columns of the same name, so a table with extra columns never fails.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.storage import fresh_dir, write_table

GAPS = " \t\n\x0b\x0c\r"
SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def spaced(text: Column) -> Column:
    """The text with every word gap character read as a blank; empty for NULL."""
    value = F.coalesce(text, F.lit(""))
    for gap in GAPS[1:]:
        value = F.replace(value, F.lit(gap), F.lit(" "))
    return value


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(spaced(text), " "), "")


def stretches(text: str) -> list[str]:
    """The parts of a text between blanks that stand alone. No subword token joins such a blank to what is before it."""
    return SINGLE_BLANK.split(text)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new shared folder and read it back, so later steps don't compute it again."""
    return write_table(df, fresh_dir(df.sparkSession, name))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the documents whose checksummed id falls into the part kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def small_batches(df: DataFrame, rows: int = 1000) -> None:
    """Let Python workers get at most ``rows`` rows at a time, since a table's texts can be long."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))

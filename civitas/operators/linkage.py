"""Finding the registered person behind a form without an id, in spite of a typing error.

A form matches a record if one character at most separates their names and
e-mail. Comparing all pairs is out of the question, so both sides are cut: one
error leaves two of the three texts whole, and in the third either the first
half or the second. Form and record therefore share the two whole texts and one
half, which an ordinary join finds; the few pairs it brings are then compared.
Copies are compared once: the join sees each combination of texts one time,
however many forms or people have it.
"""

from __future__ import annotations

import functools
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TEXTS = ("first_name", "last_name", "email")


@F.arrow_udf(StringType())
def _composed(texts: pa.Array) -> pa.Array:
    """Letters and their separate accents as one character each (Unicode form NFC)."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def comparable(text: str) -> Column:
    """A text as people compare it: composed letters, lower case, no blanks around it."""
    return F.trim(F.lower(_composed(F.col(text))))


def person_records(client: DataFrame, employee: DataFrame) -> DataFrame:
    """Distinct ``kind``, ``id`` and comparable names and e-mail of everyone with an e-mail."""
    people = (client.select(F.lit("client").alias("kind"), F.col("oib").alias("id"), *TEXTS)
              .unionByName(employee.select(F.lit("employee").alias("kind"), F.col("employee_id").alias("id"), *TEXTS)))
    return people.where("email IS NOT NULL").select("kind", "id", *[comparable(t).alias(t) for t in TEXTS]).distinct()


def _halves(text: str, length: Column, whole: Column) -> Column:
    """The first and second half of a text that has ``length`` characters, as found in ``whole``, each with the other texts."""
    half = F.floor(length / 2).cast("int")
    rest = (length - half).cast("int")
    others = [F.col(t) for t in TEXTS if t != text]
    return F.array(F.xxhash64(F.lit(text), length, F.lit("first"), F.substring(whole, F.lit(1), half), *others),
                   F.xxhash64(F.lit(text), length, F.lit("second"), F.when(rest > 0, F.right(whole, rest)).otherwise(""), *others))


def _linked(forms: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of distinct ``form`` and ``record`` texts that one character at most separates."""
    texts = F.struct(*TEXTS)
    # A typing error may have made the form's text one character shorter or longer than the record's.
    asked = F.array_distinct(F.flatten(F.array(*[_halves(t, F.length(t) + more, F.col(t)) for t in TEXTS for more in (-1, 0, 1)])))
    held = F.flatten(F.array(*[_halves(t, F.length(t), F.col(t)) for t in TEXTS]))
    pairs = (forms.select(texts.alias("form"), F.explode(asked).alias("part"))
             .join(records.select(texts.alias("record"), F.explode(held).alias("part")), "part"))
    errors = functools.reduce(Column.__add__, [F.levenshtein(F.col("form")[t], F.col("record")[t]) for t in TEXTS])
    return pairs.where(errors <= 1).select("form", "record").distinct()


def link_people(forms: DataFrame, registry: DataFrame) -> DataFrame:
    """Each form with its number of ``candidates``, and the person (``person_kind``, ``person_id``) if there is only one.

    ``forms`` has ``form_kind``, ``form_id``, ``registry`` has ``kind``, ``id``, both
    the comparable texts ``TEXTS``; a NULL text counts as empty. A person with
    several matching records is one candidate.
    """
    forms, registry = forms.fillna("", list(TEXTS)), registry.fillna("", list(TEXTS))
    links = _linked(forms.select(*TEXTS).distinct(), registry.select(*TEXTS).distinct())
    person = F.struct("kind", "id")
    people = registry.select(F.struct(*TEXTS).alias("record"), person.alias("person"))
    found = (links.join(people, "record").select("form", "person").distinct().groupBy("form")
             .agg(F.count(F.lit(1)).alias("n"), F.min("person").alias("person")))
    one = F.col("n") == 1
    return (forms.withColumn("form", F.struct(*TEXTS)).join(found, "form", "left")
            .select("form_kind", "form_id", F.coalesce("n", F.lit(0)).cast("long").alias("candidates"),
                    F.when(one, F.col("person.kind")).alias("person_kind"), F.when(one, F.col("person.id")).alias("person_id")))

"""Forms against every record, one pair at a time. All people are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civitas.operators import linkage


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_links_equal_those_of_all_pairs(spark):
    rnd = random.Random(6)
    text = lambda most: "".join(rnd.choices("abž", k=rnd.randint(0, most)))
    people = [(rnd.choice(["client", "employee"]), i % 150, text(2), text(3), text(5)) for i in range(260)] + [("client", 900, "a", None, "b")]
    forms = [("form", i, text(2), text(3), text(5)) for i in range(120)] + [("form", 1, "a", "", "b"), ("form", 1, "a", "", "b")]
    got = linkage.link_people(spark.createDataFrame(forms, "form_kind string, form_id long, first_name string, last_name string, email string"),
                              spark.createDataFrame(people, "kind string, id long, first_name string, last_name string, email string"))
    want = []
    for kind, number, *texts in forms:
        found = {(k, i) for k, i, *own in people if sum(_distance(a, b or "") for a, b in zip(texts, own)) <= 1}
        want.append((kind, number, len(found), *(found.pop() if len(found) == 1 else (None, None))))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got.collect())


def test_spelling_of_letters_does_not_matter(spark):
    client = spark.createDataFrame([(1, " Z\u030cana", "Kova\u010d ", "Z@X.hr"), (1, "\u017dana", "KOVAC\u030c", "z@x.hr "), (2, "A", "B", None)],
                                   "oib long, first_name string, last_name string, email string")
    employee = client.where("oib = 1").limit(1).withColumnRenamed("oib", "employee_id").withColumn("job_role", F.lit("r"))
    assert sorted(map(tuple, linkage.person_records(client, employee).collect())) == [
        ("client", 1, "\u017eana", "kova\u010d", "z@x.hr"), ("employee", 1, "\u017eana", "kova\u010d", "z@x.hr")]

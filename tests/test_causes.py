"""Causes of rejects against a walk up from every single row."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import types as T

from civitas import catalog, storage
from civitas.operators.causes import reject_causes


def _random_rejects(seed):
    """Rejected rows with few distinct ids, so that keys repeat and references meet; some ids are NULL."""
    draw = random.Random(seed)
    rejected = {}
    for name, table in catalog.TABLES.items():
        ids = {*table.key, *[c for fk in catalog.foreign_keys_of(name) if not fk.is_list for c in fk.columns]}
        rejected[name] = [
            {**{c: draw.choice([None, 1, 2, 3, 4]) if c in ids and c != "service_date" else None for c in table.column_names},
             "reasons": draw.choice([["duplicate_key"], ["parent_rejected:client"], ["arc", "parent_rejected:sector"], ["parent_rejected:service"]])}
            for _ in range(draw.randint(0, 8))]
    return rejected


def _by_walking(rejected):
    def parents(name, row):
        for fk in catalog.foreign_keys_of(name):
            if not fk.is_list and all(row[c] is not None for c in fk.columns):
                wanted = dict(zip(fk.parent_columns, (row[c] for c in fk.columns)))
                yield from ((fk.parent, r) for r in rejected[fk.parent] if all(r[c] == v for c, v in wanted.items()))

    at_fault = lambda row: any(not r.startswith("parent_rejected:") for r in row["reasons"])

    def above(name, row):
        found = set()
        for parent, r in parents(name, row):
            if at_fault(r):
                found.add((parent, "/".join(str(r[c]) for c in catalog.TABLES[parent].key)))
            found |= above(parent, r)
        return found

    counts = collections.defaultdict(lambda: [0, 0])
    for name, rows in rejected.items():
        for row in rows:
            causes = above(name, row)
            for cause in causes:
                counts[cause][0] += 1
                counts[cause][1] += len(causes) == 1 and not at_fault(row)
    return {cause: tuple(n) for cause, n in counts.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_a_walk_from_every_row(spark, seed):
    rejected = _random_rejects(seed)
    frames = {name: spark.createDataFrame([tuple(r.values()) for r in rows], catalog.TABLES[name].schema.add("reasons", T.ArrayType(T.StringType())))
              for name, rows in rejected.items()}
    got = {(r.table_name, r.row_key): (r.blocked_rows, r.freed_rows)
           for r in reject_causes(frames, storage.fresh_dir(spark, "causes_test")).collect()}
    assert got == _by_walking(rejected) and got

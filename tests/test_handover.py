"""Handover sets against a fixpoint over single rows, and the promise that no reference breaks."""

from __future__ import annotations

import collections

import pytest

from civitas import catalog, storage
from civitas.operators import handover
from civitas.sources.tables import load_tables

UNITS = {"ministry": [], "directorate": ["ministry"], "agency": ["ministry"], "institution": ["ministry"], "sector": ["directorate"],
         "department": ["sector", "agency"], "employee": ["department", "institution"], "service": ["institution"],
         "institution_client": ["institution"], "service_usage": ["institution"]}
ID = {name: t.key[0] for name, t in catalog.TABLES.items()}
TOGETHER = ("institution", "site", "client", "employee")


def _references(name, row):
    for fk in catalog.foreign_keys_of(name):
        values = [row[c] for c in fk.columns]
        for value in (values[0] or []) if fk.is_list else [tuple(values) if len(values) > 1 else values[0]]:
            if value is not None:
                yield fk.parent, fk.parent_columns, value


def _by_fixpoint(db):
    """Row numbers of each ministry's set, by adding rows until nothing is missing."""
    where = collections.defaultdict(list)
    for name, rows in db.items():
        for i, row in enumerate(rows):
            where[name, (ID[name],), row[ID[name]]].append((name, i))
            if name == "service":
                where[name, ("service_id", "institution_id"), (row["service_id"], row["institution_id"])].append((name, i))
    sets = {}
    for ministry in db["ministry"]:
        ids = collections.defaultdict(set, ministry={ministry["ministry_id"]})
        found = {("ministry", i) for i, r in enumerate(db["ministry"]) if r == ministry}
        for name, owners in list(UNITS.items())[1:]:
            for i, row in enumerate(db[name]):
                if any(row[ID[owner]] is not None and row[ID[owner]] in ids[owner] for owner in owners):
                    found.add((name, i))
                    ids[name].add(row[ID[name]])
        waiting = list(found)
        while waiting:
            name, i = waiting.pop()
            row = db[name][i]
            near = [x for parent, columns, value in _references(name, row) for x in where[parent, tuple(columns), value]]
            near += where[name, (ID[name],), row[ID[name]]] if name in TOGETHER else []
            waiting += set(near) - found
            found |= set(near)
        sets[ministry["ministry_id"]] = found
    return sets


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sets_match_a_fixpoint_over_rows(spark, small_dir, odd_dir, which):
    tables = load_tables(spark, small_dir if which == "small" else odd_dir)
    path = storage.fresh_dir(spark, "handover_test")
    counts = handover.write_handover(tables, path)
    got = {(r.ministry_id, r.table_name): r.rows for r in counts.collect()}
    db = {name: df.collect() for name, df in tables.items()}
    sets = _by_fixpoint(db)
    want = {(m, name): sum(t == name for t, _ in found) for m, found in sets.items() for name in db}
    taken = set().union(*sets.values())
    want |= {(None, name): len(rows) - sum(t == name for t, _ in taken) for name, rows in db.items()}
    assert got == want

    ministry = max(sets, key=lambda m: len(sets[m]))
    back = {name: df.collect() for name, df in handover.read_handover(spark, path, ministry).items()}
    for name, rows in back.items():
        assert collections.Counter(map(str, rows)) == collections.Counter(str(db[name][i]) for t, i in sets[ministry] if t == name)

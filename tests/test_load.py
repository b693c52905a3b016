"""The validated snapshot load against a row-by-row simulation of the cascading rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from civitas import catalog, jobs
from civitas.sources.tables import load_tables


def _none(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def _text(v):
    v = _none(v)
    if v is None:
        return "NULL"
    if isinstance(v, (dt.date, pd.Timestamp)):
        return pd.Timestamp(v).strftime("%Y-%m-%d")
    return str(int(v)) if isinstance(v, float) else str(v)


def simulate(frames: dict[str, pd.DataFrame]):
    accepted_keys, all_keys = {}, {}
    counts, rejects = {}, {}
    order = sorted(catalog.TABLES.values(), key=lambda t: t.level)
    for t in order:
        rows = [{c: _none(v) for c, v in r.items()} for r in frames[t.name].to_dict("records")]
        key_count = defaultdict(int)
        for r in rows:
            k = tuple(r[c] for c in t.key)
            if all(x is not None for x in k):
                key_count[k] += 1
        ok_rows, bad = [], defaultdict(lambda: [0, set()])
        for r in rows:
            reasons = {f"null:{c}" for c in t.required if r[c] is None}
            k = tuple(r[c] for c in t.key)
            if all(x is not None for x in k) and key_count[k] > 1:
                reasons.add("duplicate_key")
            for fk in catalog.foreign_keys_of(t.name):
                if fk.is_list:
                    continue
                v = tuple(r[c] for c in fk.columns)
                if any(x is None for x in v):
                    continue
                if v not in all_keys[(fk.parent, fk.parent_columns)]:
                    reasons.add(f"orphan:{fk.parent}")
                elif v not in accepted_keys[(fk.parent, fk.parent_columns)]:
                    reasons.add(f"parent_rejected:{fk.parent}")
            for a in catalog.arcs_of(t.name):
                if r[a.first] is not None and r[a.second] is not None:
                    reasons.add("arc")
            if reasons:
                entry = bad["/".join(_text(r[c]) for c in t.key)]
                entry[0] += 1
                entry[1] |= reasons
            else:
                ok_rows.append(r)
        for fk in catalog.FOREIGN_KEYS:
            if fk.parent == t.name:
                cols = fk.parent_columns
                all_keys[(t.name, cols)] = {tuple(r[c] for c in cols) for r in rows}
                accepted_keys[(t.name, cols)] = {tuple(r[c] for c in cols) for r in ok_rows}
        n_bad = sum(v[0] for v in bad.values())
        counts[t.name] = (len(rows), len(ok_rows), n_bad)
        rejects.update({(t.name, k): (v[0], sorted(v[1])) for k, v in bad.items()})
    return counts, rejects


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_load_jobs_registered(spark, small_dir):
    assert jobs.snapshot_load(spark, small_dir).count() == len(catalog.TABLES)
    assert set(jobs.load_rejects(spark, small_dir).columns) == {"table_name", "row_key", "rows", "reasons"}

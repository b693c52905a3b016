"""Merging institutions: rows move, repeated keys are dropped, sites are joined."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from civitas import catalog, storage
from civitas.operators.merger import merge_institutions

DAY = dt.date(2024, 5, 1)


def _db(spark):
    rows = {
        "institution": [(1, "L1", "a", None, 1, "x", [5, 6]), (2, "L1", "b", None, 1, "x", [6, 7, None]), (3, "L1", "c", None, 1, "x", None)],
        "employee": [(1, "A", "B", "c", None, DAY, None, 2, "clerk"), (2, "A", "B", "c", None, DAY, 4, None, "clerk")],
        "service": [(10, None, 1, "s", Decimal(1)), (10, None, 2, "t", Decimal(2)), (11, None, 2, "t", Decimal(2)), (11, None, 2, "t", Decimal(2))],
        "service_usage": [(DAY, 1, 1, 10, 1, "a", None), (DAY, 1, 1, 10, 2, "b", None), (None, 1, 1, 10, 2, "b", None), (DAY, 1, 1, 10, 3, "b", None)],
        "institution_client": [(1, 1), (1, None), (2, 1), (2, None), (2, 2)],
    }
    return {name: spark.createDataFrame(r, catalog.TABLES[name].schema) for name, r in rows.items()}


def test_rows_move_unless_the_survivor_has_their_key(spark):
    db, path = _db(spark), storage.fresh_dir(spark, "merger_test")
    report = merge_institutions(db, spark.createDataFrame([(2, 1)], "institution_id long, into_id long"), path)
    assert {r.table_name: (r.institution_id, r.into_id, r.moved, r.dropped) for r in report.collect()} == {
        "institution": (2, 1, 1, 1), "employee": (2, 1, 1, 0), "service": (2, 1, 2, 1), "service_usage": (2, 1, 1, 1),
        "institution_client": (2, 1, 2, 1)}
    read = lambda name: spark.read.parquet(f"{path}/{name}").collect()
    assert {r.institution_id: r.location_ids for r in read("institution")} == {1: [5, 6, 7], 3: None}
    assert sorted((r.service_id, r.institution_id, r.name) for r in read("service")) == [(10, 1, "s"), (11, 1, "t"), (11, 1, "t")]
    assert sorted((r.institution_id, r.insurance, r.service_date is None) for r in read("service_usage")) == [
        (1, "a", False), (1, "b", True), (3, "b", False)]
    assert sorted(r.institution_id or 0 for r in read("employee")) == [0, 1]
    assert [(r.institution_id, r.oib) for r in read("dropped/institution_client")] == [(2, 1)]


def test_chained_orders_are_refused(spark):
    with pytest.raises(ValueError, match="several orders"):
        merge_institutions(_db(spark), spark.createDataFrame([(2, 1), (3, 2)], "institution_id long, into_id long"), "unused")


def test_no_orders_change_nothing(spark):
    db, path = _db(spark), storage.fresh_dir(spark, "merger_test")
    assert merge_institutions(db, spark.createDataFrame([], "institution_id long, into_id long"), path).count() == 0
    for name, df in db.items():
        assert sorted(map(str, spark.read.parquet(f"{path}/{name}").collect())) == sorted(map(str, df.collect()))

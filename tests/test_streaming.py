"""Stream results don't depend on where micro-batches end, equal arrival times included. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from civitas import catalog, storage
from civitas.streaming import usage as streaming


def day(n, month=5):
    return dt.date(2020, month, n)


def at(second):
    return dt.datetime(2020, 6, 1, 12, 0, second)


# service_date, client, employee, service, institution, insurance, received_at
ROWS = [
    (day(1), 1, 1, 1, 1, "a", at(0)),
    (day(1, 4), 2, 1, 1, 1, "a", at(0)),   # not late: nothing came strictly earlier
    (day(9), 3, 1, 1, 1, "a", at(1)),
    (day(1), 4, 1, 1, 1, "a", at(1)),      # in time, since the 9th came at the same time
    (day(1), 5, 1, 1, 1, "a", at(2)),      # late
    (day(9), 3, 1, 1, 1, "b", at(2)),      # a later use of a stored key
    (day(8), 6, 1, 1, 1, "a", at(3)),
    (day(8), 6, 1, 1, 1, "a", at(3)),      # the same row again
    (day(8), 7, 1, 1, 1, "a", at(3)),
    (day(8), 7, 1, 1, 1, "b", at(3)),      # neither of the two counts
]


@pytest.fixture(params=[len(ROWS), 1], ids=["one batch", "a batch for each row"])
def arriving(request, spark, tmp_path):
    schema = catalog.TABLES["service_usage"].schema
    for i in range(0, len(ROWS), request.param):
        spark.createDataFrame(ROWS[i:i + request.param], schema).coalesce(1).write.parquet(str(tmp_path / f"in/{i:02d}"))
    return streaming.usage_stream(spark, str(tmp_path / "in/*"), None if request.param > 1 else 1)


@pytest.fixture
def service(spark):
    return spark.createDataFrame([(1, None, 1, "s", None)], catalog.TABLES["service"].schema)


def test_daily_totals(spark, arriving, service, tmp_path):
    found = streaming.daily_usage_stream(spark, arriving, service, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert {r.service_date: r.uses for r in found.collect()} == {day(1): 2, day(1, 4): 1, day(9): 1, day(8): 2}


def test_ingest(spark, arriving, service, tmp_path):
    clients = spark.createDataFrame([(i,) for i in range(1, 8)], "oib long")
    staff = spark.createDataFrame([(1,)], "employee_id long")
    found = streaming.usage_stream_ingest(spark, arriving, clients, staff, service, str(tmp_path / "out"),
                                          str(tmp_path / "checkpoint"))
    assert sorted((r.oib, r.insurance) for r in found.collect()) == [(i, "a") for i in range(1, 7)]
    rejected = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert sorted((r.oib, r.insurance, *r.reasons) for r in rejected) == [
        (3, "b", "duplicate_key"), (7, "a", "ambiguous_key"), (7, "b", "ambiguous_key")]


def test_ingest_shuffles_arriving_rows_once(spark, service, tmp_path, monkeypatch, capsys):
    spark.createDataFrame(ROWS, catalog.TABLES["service_usage"].schema).write.parquet(str(tmp_path / "in/0"))
    write = storage.write_table
    monkeypatch.setattr(storage, "write_table", lambda df, path: "/judged/" in path and df.explain() or write(df, path))
    ids = spark.createDataFrame([(1, 1)], "oib long, employee_id long")
    streaming.usage_stream_ingest(spark, streaming.usage_stream(spark, str(tmp_path / "in/*")), ids, ids, service,
                                  str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    # One for the rows and one for earlier claims.
    assert 1 <= capsys.readouterr().out.count("Exchange hashpartitioning") <= 2


def test_unreadable_state_is_an_error(spark, tmp_path):
    assert streaming._state(spark, str(tmp_path / "none"), "a long").count() == 0
    (tmp_path / "state").mkdir()
    (tmp_path / "state" / "part.parquet").write_text("damaged")   # made up for the test
    with pytest.raises(Exception) as error:
        streaming._state(spark, str(tmp_path / "state"), "a long").count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"

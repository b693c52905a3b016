"""Hand-built rows for the model's edge cases. All names, numbers and addresses are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civitas import catalog
from civitas.functions.columns import key_text, oib_text
from civitas.plans import reports
from civitas.sources import tables

D = dt.date
T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, catalog.TABLES[name].schema)


def test_key_text_spells_nulls_and_dates(spark):
    df = spark.createDataFrame([(1, None, D(2020, 1, 2))], "a long, b long, c date")
    assert df.select(key_text(["a", "b", "c"])).first()[0] == "1/NULL/2020-01-02"


def test_oib_keeps_leading_zeros(spark):
    df = spark.createDataFrame([(123,), (None,)], "oib long")
    assert [r[0] for r in df.select(oib_text("oib")).collect()] == ["00000000123", None]


def test_conform_types_odd_text(spark):
    raw = spark.createDataFrame([("7", None, "1000001", "", "1.005"), ("x", "d", " 12", "n", "n/a"),
                                 (None, "", None, None, None)],
                                "service_id string, description string, institution_id string, name string, "
                                "price string")
    rows = tables.conform_types(raw, "service").collect()
    assert rows[0].price == Decimal("1.01") and list(rows[0].cast_errors) == [] and rows[0].name == ""
    assert rows[1].service_id is None and list(rows[1].cast_errors) == ["service_id", "price"]
    assert rows[2].service_id is None and list(rows[2].cast_errors) == []


def test_conform_names_maps_source_headers(spark):
    raw = spark.createDataFrame([(1, "a", "b", None)], "OIB long, Ime string, Prezime string, Email string")
    out = tables.conform_names(raw, "client")
    assert out.columns == ["oib", "first_name", "last_name", "email"]
    with pytest.raises(tables.SchemaMismatch):
        tables.conform_names(raw.select("*", F.lit(2).cast("long").alias("oib")), "client")


def test_typed_scan_refuses_a_missing_declared_column(spark, tmp_path):
    path = str(tmp_path / "client.parquet")
    spark.createDataFrame([(1, "a", "b")], "oib long, first_name string, last_name string").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.typed_scan(spark, "client", path)


def test_snapshot_round_trip(spark, small_dir):
    from civitas import storage
    from civitas.sources import snapshot
    db = tables.load_tables(spark, small_dir)
    path = storage.fresh_dir(spark, "snapshot_round_trip")
    snapshot.write_snapshot(spark, db, path)
    back = snapshot.read_snapshot(spark, path)
    for name, df in db.items():
        assert back[name].schema == df.schema
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0
    with pytest.raises(snapshot.IncompleteSnapshot):
        snapshot.read_snapshot(spark, storage.fresh_dir(spark, "never_written"))


def test_sequence_within_matches_a_plain_window(spark):
    from pyspark.sql import Window
    from civitas.functions.ordered import sequence_within
    # One hot client spread over many months, plus a small one; dates repeat inside a month.
    rows = [(1, D(2020, 1 + i % 12, 1 + i % 3), i) for i in range(300)] + [(2, D(2021, 5, 5), 1), (2, D(2021, 5, 5), 2)]
    df = spark.createDataFrame(rows, "oib long, d date, k long")
    got = sequence_within(df, ["oib"], F.trunc("d", "month"), ["d", "k"], ["d", "k"])
    w = Window.partitionBy("oib").orderBy("d", "k")
    want = df.select("oib", "d", "k", F.row_number().over(w).alias("position"),
                     F.lag("d").over(w).alias("prev_d"), F.lag("k").over(w).alias("prev_k"))
    cols = ["oib", "d", "k", "position", "prev_d", "prev_k"]
    assert got.select(*cols).exceptAll(want).count() == 0 and want.exceptAll(got.select(*cols)).count() == 0


def test_cluster_settings_apply_to_a_builder():
    from civitas import settings

    class Recorder:
        def __init__(self):
            self.conf = {}

        def config(self, k, v):
            self.conf[k] = v
            return self

    rec = settings.apply(Recorder(), {"spark.sql.shuffle.partitions": "8"})
    assert rec.conf["spark.sql.adaptive.enabled"] == "true"
    assert rec.conf["spark.sql.shuffle.partitions"] == "8"


def test_csv_columns_are_found_by_their_headers(spark, tmp_path):
    want = frame(spark, "site", [(5, "a", "01000", "m", "k")])
    path = str(tmp_path / "site.csv")
    tables.write_text_copy(want.select(F.lit("x").alias("extra"), *reversed(want.columns)), path, "csv")
    assert tables.typed_scan(spark, "site", path, "csv").collect() == want.collect()


def test_every_scan_checks_the_declared_columns(spark, tmp_path):
    site = frame(spark, "site", [(5, "a", "01000", None, "k")])
    for fmt in ("json", "parquet"):
        path = str(tmp_path / fmt)
        tables.write_text_copy(site, path, fmt)
        assert tables.typed_scan(spark, "site", path, fmt).collect() == site.collect()
        site.drop("location_id").write.mode("overwrite").format(fmt).save(path)
        with pytest.raises(tables.SchemaMismatch):
            tables.typed_scan(spark, "site", path, fmt)


def test_offsets_need_a_fraction(spark):
    df = spark.createDataFrame([("2024/01/01 10:00:00+02:00",), ("2024/01/01 10:00:00.5+02:00",)], "t string")
    assert [r[0] for r in df.select(tables.parse_source_timestamp("t").isNull()).collect()] == [True, False]


def test_mean_price_is_not_rounded(spark):
    service = frame(spark, "service", [(1, None, i, "s", p) for i, p in enumerate((Decimal(1), Decimal(1), Decimal(2)))])
    assert reports.service_price_spread(service).first().avg_price == 4 / 3


def test_lists_are_read_from_text(spark):
    df = spark.createDataFrame([("1", "[5, 6]"), ("2", "five")], "institution_id string, location_ids string")
    assert [tuple(r) for r in tables.conform_types(df, "institution").collect()] == [
        (1, [5, 6], []), (2, None, ["location_ids"])]

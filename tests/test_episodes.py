"""Episodes of care: any order of arrival and any micro-batches give the result of the whole table."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civitas import catalog, storage
from civitas.sources.tables import load_tables
from civitas.streaming import episodes
from civitas.streaming.usage import usage_stream

from conftest import duck, duck_rows, rows_match, spark_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_shuffled_arrival_matches_sql_over_the_whole_table(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    usage, out = load_tables(spark, tables_dir, ["service_usage"])["service_usage"], storage.fresh_dir(spark, "episodes_test")
    for part in range(2):
        # Parts follow no order, and every third record arrives in both.
        here = (F.pmod(F.xxhash64("oib", "service_date"), F.lit(2)) == part) | (F.col("employee_id") % 3 == 0)
        usage.where(here).repartition(2).write.parquet(f"{out}/landing/{part}")
        got = episodes.update_care_episodes(spark, usage_stream(spark, f"{out}/landing/*", files_per_batch=1),
                                            f"{out}/sink", f"{out}/checkpoint", merge_every=3)
    assert rows_match(spark_rows(got), duck_rows(duck(tables_dir), episodes.CARE_EPISODES_SQL))


def test_late_use_joins_two_episodes(spark):
    out = storage.fresh_dir(spark, "episodes_test")
    day = dt.date(2024, 1, 1)

    def arrive(name, uses):
        rows = [(day + dt.timedelta(days=n), 7, 1, 1, place, "basic", dt.datetime(2025, 1, 1)) for n, place in uses]
        spark.createDataFrame(rows, catalog.TABLES["service_usage"].schema).write.parquet(f"{out}/landing/{name}")
        result = episodes.update_care_episodes(spark, usage_stream(spark, f"{out}/landing/*"), f"{out}/sink", f"{out}/checkpoint")
        return sorted(((r.first_date - day).days, (r.last_date - day).days, r.uses, r.institutions) for r in result.collect())

    assert arrive("a", [(0, 1), (0, 1), (30, 1), (61, 2)]) == [(0, 30, 2, 1), (61, 61, 1, 1)]
    assert arrive("b", [(31, 3), (0, 1)]) == [(0, 61, 4, 3)]
    assert arrive("c", [(-31, 1)]) == [(-31, -31, 1, 1), (0, 61, 4, 3)]


def test_counted_uses_are_remembered_on_disk(spark):
    """A resend counts once, missing values included, without Spark's state store holding all uses in memory."""
    out = storage.fresh_dir(spark, "episodes_test")
    use = (dt.date(2024, 1, 1), 7, None, 1, 1, None)
    for hour in range(3):
        rows = [(*use, dt.datetime(2025, 1, 1, hour))]
        spark.createDataFrame(rows, catalog.TABLES["service_usage"].schema).write.parquet(f"{out}/landing/{hour}")
        result = episodes.update_care_episodes(spark, usage_stream(spark, f"{out}/landing/*"), f"{out}/sink", f"{out}/checkpoint")
    assert [tuple(row) for row in result.collect()] == [(7, use[0], use[0], 1, 1)]
    checkpoint = Path(out.removeprefix("file:")) / "checkpoint"
    assert (checkpoint / "offsets").exists() and not (checkpoint / "state").exists()

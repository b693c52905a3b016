"""Forecasts beat last year's months, learn from the past only, and cover what they promise."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civitas.plans import forecast
from civitas.sources.tables import table_path, typed_scan


@pytest.mark.parametrize("year", [2025, 2026])
def test_error_is_below_that_of_last_years_months(spark, small_dir, odd_dir, year):
    for folder in (small_dir, odd_dir):
        monthly = forecast.monthly_uses(typed_scan(spark, "service_usage", table_path(folder, "service_usage"))).cache()
        uses = {(r.institution_id, r.month): r.uses for r in monthly.collect()}
        rows = forecast.usage_forecast(monthly, year).collect()
        tested = [r for r in rows if r.month.year == year]
        known = {i for i, m in uses if m.year < year}
        assert {(r.institution_id, r.month) for r in tested} == {(i, dt.date(year, m, 1)) for i in known for m in range(1, 13)}
        assert len(rows) == 12 * (len(known) + len({i for i, m in uses if m.year <= year}))
        assert all(r.forecast >= 0 for r in rows) and all((r.actual is None) == (r.month.year > year) for r in rows)
        assert all(r.actual == uses.get((r.institution_id, r.month), 0) for r in tested)
        error = sum(abs(r.forecast - r.actual) for r in tested)
        assert error < 0.95 * sum(abs(uses.get((r.institution_id, r.month.replace(year=year - 1)), 0) - r.actual) for r in tested)


def test_later_uses_change_nothing(spark, small_dir):
    monthly = forecast.monthly_uses(typed_scan(spark, "service_usage", table_path(small_dir, "service_usage")))
    changed = monthly.where(F.year("month") < 2026).unionByName(
        spark.createDataFrame([(1, dt.date(2026, 5, 1), 10 ** 6)], monthly.schema))
    rows = lambda df: sorted(map(tuple, forecast.forecast_year(df, 2026).collect()))
    assert rows(monthly) == rows(changed)


def test_rare_histories(spark):
    d = dt.date
    monthly = spark.createDataFrame([(1, d(2018, 3, 1), 5), (2, d(2025, 7, 1), 12)], "institution_id long, month date, uses long")
    got = {(r.institution_id, r.month.month): r.forecast for r in forecast.forecast_year(monthly, 2026).collect()}
    assert len(got) == 24 and got[1, 3] == 0 and got[2, 7] == pytest.approx(12) and got[2, 1] == 0
    assert forecast.forecast_year(monthly, 2018).count() == 0

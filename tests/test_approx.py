"""Approximate and sampled queries against exact computations."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civitas import jobs
from civitas.plans import activity
from civitas.sources.tables import load_tables


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_approx_monthly_clients_within_bounds(spark, data_dir):
    approx = jobs.approx_monthly_clients(spark, data_dir)
    exact = jobs.monthly_active_clients(spark, data_dir).select("institution_id", "month",
                                                                F.col("clients").alias("exact"))
    both = approx.join(exact, ["institution_id", "month"], "full_outer").toPandas()
    assert both.clients.notna().all() and both.exact.notna().all()
    small = both[both.exact <= 100]
    assert (small.clients == small.exact).all()
    big = both[both.exact > 100]
    assert ((big.clients - big.exact).abs() <= 0.05 * big.exact).all()


def test_approx_counts_ignore_copies(spark, small_dir):
    usage = load_tables(spark, small_dir, ["service_usage"])["service_usage"]
    once = activity.approx_monthly_clients(usage)
    twice = activity.approx_monthly_clients(usage.unionByName(usage))
    assert once.exceptAll(twice).count() == 0


def test_visit_gap_percentiles_rank_error(spark, data_dir):
    usage = load_tables(spark, data_dir, ["service_usage"])["service_usage"].toPandas()
    visits = usage.dropna(subset=["institution_id", "oib", "service_date"])[
        ["institution_id", "oib", "service_date"]].drop_duplicates()
    visits["service_date"] = pd.to_datetime(visits["service_date"])
    visits = visits.sort_values(["institution_id", "oib", "service_date"])
    visits["gap"] = visits.groupby(["institution_id", "oib"]).service_date.diff().dt.days
    gaps = visits.dropna(subset=["gap"])
    got = {r.institution_id: r for r in jobs.visit_gap_percentiles(spark, data_dir).collect()}
    assert set(got) == set(gaps.institution_id)
    for inst, g in gaps.groupby("institution_id"):
        values = sorted(g.gap.astype(int))
        n = len(values)
        row = got[inst]
        assert row.gaps == n
        for q, v in ((0.5, row.median_gap), (0.9, row.p90_gap)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_usage_sample_audit_is_reproducible_and_stratified(spark, data_dir):
    first = jobs.usage_sample_audit(spark, data_dir)
    second = jobs.usage_sample_audit(spark, data_dir).repartition(3)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    per = first.groupBy("institution_id", "month").agg(F.count(F.lit(1)).alias("n"), F.max("stratum_uses").alias("s"))
    assert per.where(F.col("n") != F.least(F.col("s"), F.lit(5))).count() == 0
    usage = load_tables(spark, data_dir, ["service_usage"])["service_usage"]
    cols = ["service_date", "oib", "employee_id", "service_id", "institution_id", "insurance"]
    assert first.select(*cols).exceptAll(usage.select(*cols).distinct()).count() == 0

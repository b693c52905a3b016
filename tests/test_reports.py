from civitas import jobs
from civitas.plans.reports import USAGE_SUMMARY_SQL

from conftest import duck, duck_rows, spark_rows


def test_usage_summary_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = spark_rows(jobs.usage_summary(spark, d))
        want = duck_rows(duck(d), USAGE_SUMMARY_SQL)
        assert got == want

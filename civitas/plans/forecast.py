"""Monthly uses of each institution for a coming year.

An institution's own month of last year is a poor forecast: most institutions
have few uses a month, so chance moves them more than anything else. Three
steadier figures are multiplied instead: the institution's yearly level, from up
to four years with later ones weighing more; the growth of all institutions
together; and the share of the month in a year. That share is the one of all
institutions, which an institution with very many uses of its own outweighs.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions.columns import distinct_uses, month_start

YEARS_BACK = 4
SEASON_YEARS = 3
WEIGHT_PER_YEAR = 0.7
# The shared season counts like this many uses of the institution's own.
SHARED_SEASON = 100_000
FIRST_DATE = "2018-01-01"


def monthly_uses(usage: DataFrame) -> DataFrame:
    """Uses per institution and month; copies and resends count once, undated and placeholder dates not at all."""
    return (distinct_uses(usage).where(F.col("service_date") >= F.lit(FIRST_DATE).cast("date"))
            .groupBy("institution_id", month_start("service_date").alias("month")).agg(F.count(F.lit(1)).alias("uses")))


def _sum(values: list[Column]) -> Column:
    return functools.reduce(operator.add, values)


def _patterns(year: int) -> list[Column]:
    """Uses in each earlier year (``y1`` is the last one) and, over the latest years, in each calendar month (``m1`` to ``m12``)."""
    back = F.lit(year) - F.year("month")
    by_year = [F.sum(F.when(back == k, F.col("uses")).otherwise(0)).alias(f"y{k}") for k in range(1, YEARS_BACK + 1)]
    by_month = [F.sum(F.when((F.month("month") == m) & (back <= SEASON_YEARS), F.col("uses")).otherwise(0)).alias(f"m{m}")
                for m in range(1, 13)]
    return by_year + by_month


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """``institution_id``, ``month`` and ``forecast`` for the twelve months of ``year``, from earlier months only.

    Covers every institution with a use before that year. One that had none in
    the last four years is forecast at zero.
    """
    past = monthly.where(F.year("month") < year)
    own = past.groupBy("institution_id").agg(F.min(F.year("month")).alias("first_year"), *_patterns(year))
    every = past.agg(*_patterns(year)).select(*[F.col(c).alias(f"all_{c}") for c in
                                                 [*(f"y{k}" for k in range(1, YEARS_BACK + 1)), *(f"m{m}" for m in range(1, 13))]])
    # Earlier years are brought to the size that all institutions together had last year.
    counted = [F.when((F.col("first_year") <= year - k) & (F.col(f"all_y{k}") > 0), WEIGHT_PER_YEAR ** (k - 1)).otherwise(0.0)
               for k in range(1, YEARS_BACK + 1)]
    scaled = [F.when(w > 0, w * F.col(f"y{k}") * F.col("all_y1") / F.col(f"all_y{k}")).otherwise(0.0)
              for k, w in enumerate(counted, 1)]
    level = F.coalesce(F.try_divide(_sum(scaled), _sum(counted)), F.lit(0.0))
    growth = F.coalesce(F.try_divide(F.col("all_y1"), F.col("all_y2")), F.lit(1.0))
    months = range(1, 13)
    own_uses, all_uses = (_sum([F.col(f"{p}m{m}") for m in months]) for p in ("", "all_"))
    share = [(F.col(f"m{m}") + SHARED_SEASON * F.coalesce(F.try_divide(F.col(f"all_m{m}"), all_uses), F.lit(1 / 12)))
             / (own_uses + SHARED_SEASON) for m in months]
    rows = F.array(*[F.struct(F.make_date(F.lit(year), F.lit(m), F.lit(1)).alias("month"), (level * growth * s).alias("forecast"))
                     for m, s in zip(months, share)])
    return own.crossJoin(F.broadcast(every)).select("institution_id", F.inline(rows))


def usage_forecast(monthly: DataFrame, test_year: int) -> DataFrame:
    """Forecasts of ``test_year``, beside what happened, and of the year after it, whose ``actual`` is NULL."""
    happened = monthly.where(F.year("month") == test_year).withColumnRenamed("uses", "actual")
    tested = (forecast_year(monthly, test_year).join(happened, ["institution_id", "month"], "left")
              .withColumn("actual", F.coalesce("actual", F.lit(0).cast("long"))))
    coming = forecast_year(monthly, test_year + 1).withColumn("actual", F.lit(None).cast("long"))
    return tested.unionByName(coming).select("institution_id", "month", "actual", "forecast")

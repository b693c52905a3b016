"""Random usage rows (made up for the test, with NULLs, copies and ties) against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

DAY0 = dt.date(2020, 1, 1)
T0 = dt.datetime(2020, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3).map(lambda d: DAY0 + dt.timedelta(days=d))),
    st.integers(1, 2), st.one_of(st.none(), st.integers(1, 2)), st.integers(1, 2), st.just(9),
    st.one_of(st.none(), st.sampled_from(["a", "b", " A", ""])),
    st.integers(0, 3).map(lambda h: T0 + dt.timedelta(hours=h)),
)


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


arrival = st.tuples(
    st.one_of(st.none(), st.integers(0, 9).map(lambda d: DAY0 + dt.timedelta(days=d))),
    st.integers(0, 7).map(lambda m: T0 + dt.timedelta(minutes=37 * m)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(arrival, min_size=1, max_size=30), st.one_of(st.none(), st.integers(0, 9)))
def test_latest_earlier_date_matches_brute_force(spark, rows, floor_days):
    from civitas.streaming.usage import latest_earlier_date
    floor = None if floor_days is None else DAY0 + dt.timedelta(days=floor_days)
    df = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(rows)],
                               "i long, service_date date, received_at timestamp")
    got = {r.i: r.prev_max for r in latest_earlier_date(df, F.lit(floor).cast("date")).collect()}
    want = {}
    for i, (d, t) in enumerate(rows):
        earlier = [d2 for d2, t2 in rows if t2 < t and d2 is not None]
        candidates = earlier + ([floor] if floor is not None else [])
        want[i] = max(candidates) if candidates else None
    assert got == want


client_row = st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from(["Ana", "Ivo"])),
                       st.sampled_from(["Horvat", "Kovač"]), st.one_of(st.none(), st.sampled_from(["a@x.hr", "A@x.hr "])))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 120), st.integers(0, 3)), min_size=1, max_size=40,
                unique=True))
def test_sequence_within_matches_a_single_window(spark, rows):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from civitas.functions.ordered import sequence_within
    df = spark.createDataFrame([(g, DAY0 + dt.timedelta(days=d), k) for g, d, k in rows], "g long, d date, k long")
    got = sequence_within(df, ["g"], F.trunc("d", "month"), ["d", "k"], ["d", "k"]).select(
        "g", "d", "k", "position", "prev_d", "prev_k")
    w = Window.partitionBy("g").orderBy("d", "k")
    want = df.select("g", "d", "k", F.row_number().over(w).alias("position"),
                     F.lag("d").over(w).alias("prev_d"), F.lag("k").over(w).alias("prev_k"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

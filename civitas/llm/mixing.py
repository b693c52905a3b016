"""Mixing sources to target weights by weighted fair queueing.

Each source sends its shuffled documents in order, pass after pass. A
document's virtual finish time is the number of words its source has sent so
far, divided by the source's target. Taking documents in order of finish time
until the budget is spent gives every source its share at any point of the mix.

Finish times rise with a document's shuffle key inside each pass of a source,
so the decision comes down to one last key per source and pass. Texts are never
moved to decide; only keys and sizes are.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.text import stored, words

WEIGHTS = (5.0, 2.0, 1.0)
KEY, SIZE = "_mix_key", "_mix_size"
SMALL_TABLE_ROWS = 100_000


def add_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, seed: int = 17) -> DataFrame:
    """Add each document's shuffle key and its size in words (NULL text: 0). Rows with equal id and text share a key."""
    return docs.withColumns({KEY: F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)),
                             SIZE: F.size(words(F.col(text))).cast("long")})


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, budget_share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Add ``target`` and the common ``budget`` to sources (``source``, ``source_size``).

    Sources in code point order, NULL last, take the weights in turn. They share
    ``budget_share`` of all words by weight; no source gets more than ``repeats``
    times its size, and what it can't take goes to the others by weight. With
    sources ordered by how soon they are full, the level at which the rest share
    what is left has a closed form.
    """
    every = Window.partitionBy(F.lit(1))
    by_name = F.col("source").asc_nulls_last()
    turn = ((F.row_number().over(every.orderBy(by_name)) - 1) % len(weights)).cast("int")
    most = F.col("source_size") * float(repeats)
    order = every.orderBy("full_at", by_name)
    full = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("budget") - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("full_at", most / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(every) * budget_share)
            .withColumn("level", level)
            # The first source that isn't full at its own level sets the level of all after it.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every))
            .withColumn("target", F.coalesce(F.least(most, F.col("weight") * F.col("level")), most))
            .select("source", "source_size", "budget", "target"))


def plan_mix(sized: DataFrame, source: str = "source", *, weights: tuple[float, ...] = WEIGHTS,
             budget_share: float = 1.5, repeats: int = 2, range_rows: int = 500) -> DataFrame:
    """One row per source: size, target, and the last shuffle key it sends in each pass (``last_0``, ``last_1``, ...).

    ``sized`` comes from ``add_sizes``. A pass of which nothing is taken has a
    NULL key. About ``range_rows`` documents are put in order at a time, also
    within a source that holds most of the rows.
    """
    rows = stored(sized.select(F.col(source).alias("source"), F.col(KEY).alias("key"), F.col(SIZE).alias("size")), "sizes")
    parts = max(1, rows.count() // range_rows)
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights=weights,
                                    budget_share=budget_share, repeats=repeats), "targets")
    # Documents with one key are one entry: they are taken together. Entries are
    # summed inside short spans of the keys, and each span starts where those before it end.
    entries = (rows.groupBy("source", "key").agg(F.sum("size").alias("size"))
               .withColumn("span", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * parts)))
    spans = entries.groupBy(F.col("source").alias("of"), F.col("span").alias("at")).agg(F.sum("size").alias("n"))
    spans = spans.withColumn("ahead", F.sum("n").over(Window.partitionBy("of").orderBy("at")) - F.col("n")).drop("n")
    sent = (entries.withColumn("sent", F.sum("size").over(Window.partitionBy("source", "span").orderBy("key")))
            .join(spans, F.col("source").eqNullSafe(F.col("of")) & (F.col("span") == F.col("at"))).drop("of")
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .filter("target > 0"))
    finish = F.try_divide(F.col("pass") * F.col("source_size") + F.col("ahead") + F.col("sent"), F.col("target"))
    slots = min(parts, SMALL_TABLE_ROWS)
    queue = stored(sent.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("finish", finish)
                   .select("source", "key", "pass", "size", "finish", "budget", F.floor(F.col("finish") * slots).alias("range")),
                   "queue")
    # The queue, sorted by ranges of finish time, is cut where it reaches the
    # budget: whole ranges first, then documents in order inside the range that crosses it.
    ranges = (queue.groupBy("range").agg(F.sum("size").alias("n"), F.max("budget").alias("budget"))
              .withColumn("before", F.sum("n").over(Window.orderBy("range")) - F.col("n")))
    cut = ranges.filter("before < budget").agg(F.max("range").alias("range"), F.max("before").alias("before")).first()
    last = F.lit(-1 if cut["range"] is None else cut["range"])
    inside = (queue.filter(F.col("range") == last)
              .withColumn("total", F.sum("size").over(Window.orderBy("finish", "source", "pass", "key")) + F.lit(cut["before"]))
              .filter("total <= budget"))
    taken = queue.filter(F.col("range") < last).unionByName(inside.drop("total"))
    keys = taken.groupBy(F.col("source").alias("of")).agg(
        *[F.max(F.when(F.col("pass") == i, F.col("key"))).alias(f"last_{i}") for i in range(repeats)])
    return (targets.join(keys, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", *[f"last_{i}" for i in range(repeats)]))


def take_mix(sized: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how many times the mix takes each document, 0 included."""
    plan = stored(plan, "mix_plan")
    last = [c for c in plan.columns if c.startswith("last_")]
    copies = functools.reduce(operator.add, [F.coalesce((F.col(KEY) <= F.col(c)).cast("int"), F.lit(0)) for c in last])
    # One row per source: sent to all tasks while small, joined by the source otherwise.
    plan = plan.withColumnRenamed("source", "_of")
    plan = F.broadcast(plan) if plan.count() <= SMALL_TABLE_ROWS else plan
    return (sized.drop("source_size", "target", "copies", *last)
            .join(plan, F.col(source).eqNullSafe(F.col("_of")), "left").withColumn("copies", copies).drop("_of", *last))

"""Episodes of care, kept current while usage records arrive late and in any order.

An episode is a longest run of one client's uses without a gap of more than 30
days. It is held in parts, one for each institution visited. Parts of any two
record sets merge into the parts of both sets together, so the order of arrival
and the borders of micro-batches don't matter. Each micro-batch stores its new
uses, each of them a part; every few batches all parts so far are merged and
stored as one, which keeps both the writing and the reading short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.columns import USE_COLUMNS
from civitas.plans.activity import HISTORY_START
from civitas.streaming.usage import _run, _state, _write_batch

PART = "oib long, institution_id long, first_date date, last_date date, uses long"
USE = "service_date date, oib long, employee_id long, service_id long, institution_id long, insurance string"


def merge_parts(parts: DataFrame, gap_days: int = 30) -> DataFrame:
    """Join parts of episodes whose dates lie at most ``gap_days`` apart; one part stays for each institution.

    Every part starts with its episode. Only the distinct first dates of a
    client are put in order, at most one for each calendar day.
    """
    spans = parts.groupBy("oib", "first_date").agg(F.max("last_date").alias("until"))
    in_order = Window.partitionBy("oib").orderBy("first_date")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.datediff("first_date", reached) > gap_days), F.col("first_date"))
    episodes = (spans.withColumn("_starts", starts)
                .select("oib", "first_date", F.max("_starts").over(in_order).alias("_episode")))
    return (parts.join(episodes, ["oib", "first_date"])
            .groupBy("oib", "institution_id", F.col("_episode").alias("first_date"))
            .agg(F.max("last_date").alias("last_date"), F.sum("uses").alias("uses"))
            .select("oib", "institution_id", "first_date", "last_date", "uses"))


def _parts_until(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """Parts that together hold all uses of the micro-batches up to ``batch_id``, or of all."""
    def stored(name: str, schema: str) -> DataFrame:
        rows = _state(spark, f"{out_dir}/{name}", f"{schema}, batch_id long")
        return rows if batch_id is None else rows.where(F.col("batch_id") <= batch_id)

    merged = stored("merged", PART)
    last = merged.agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    date = F.col("service_date")
    uses = (stored("uses", USE).where(F.col("batch_id") > last)
            .select("oib", "institution_id", date.alias("first_date"), date.alias("last_date"), F.lit(1).cast("long").alias("uses")))
    return merged.where(F.col("batch_id") == last).drop("batch_id").unionByName(uses)


def care_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All episodes as of the last finished micro-batch: dates, uses and institutions of each."""
    return (merge_parts(_parts_until(spark, out_dir)).groupBy("oib", "first_date")
            .agg(F.max("last_date").alias("last_date"), F.sum("uses").alias("uses"), F.count("institution_id").alias("institutions"))
            .select("oib", "first_date", "last_date", "uses", "institutions"))


def update_care_episodes(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str, merge_every: int = 10) -> DataFrame:
    """Add all waiting usage records of a stream to the stored episodes and return them.

    Copies and resends of a use count once, however far apart they arrive: each
    micro-batch is compared with the stored uses between its first and last
    date. They lie on disk, so memory doesn't grow with the history. Uses without
    a client or a real date are left out. After a restart the query goes on from
    ``checkpoint``; a repeated micro-batch replaces what its first attempt wrote.
    """
    uses = (source.where(F.col("oib").isNotNull() & (F.col("service_date") >= F.lit(HISTORY_START)))
            .select(*USE_COLUMNS))

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        first, last = batch.agg(F.min("service_date"), F.max("service_date")).first()
        earlier = (_state(s, f"{out_dir}/uses", f"{USE}, batch_id long")
                   .where((F.col("batch_id") < batch_id)
                          & F.col("service_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))))
        new = (batch.withColumn("_new", F.lit(True))
               .unionByName(earlier.drop("batch_id").withColumn("_new", F.lit(False)))
               .groupBy(*USE_COLUMNS).agg(F.min("_new").alias("_new")).where("_new").drop("_new"))
        _write_batch(new, f"{out_dir}/uses", batch_id)
        if (batch_id + 1) % merge_every == 0:
            _write_batch(merge_parts(_parts_until(s, out_dir, batch_id)), f"{out_dir}/merged", batch_id)

    _run(uses, process, checkpoint)
    return care_episodes(spark, out_dir)


# DuckDB statement of the episodes of the whole table, over the tables as views.
CARE_EPISODES_SQL = """
WITH u AS (SELECT DISTINCT service_date AS d, oib, employee_id, service_id, institution_id, insurance FROM service_usage
           WHERE service_date >= DATE '2018-01-01' AND oib IS NOT NULL),
g AS (SELECT *, coalesce(d - lag(d) OVER (PARTITION BY oib ORDER BY d) > 30, true) AS starts FROM u),
e AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY oib ORDER BY d) AS n FROM g)
SELECT oib, min(d), max(d), count(*), count(DISTINCT institution_id) FROM e GROUP BY oib, n
"""

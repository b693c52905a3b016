"""Service usage as a stream: checked ingest and daily totals with a late-data rule.

Both jobs read arriving usage files with Structured Streaming under the
declared schema and process each micro-batch with ``foreachBatch``. Every
micro-batch writes its outputs into a partition named by its batch id with
dynamic partition overwrite, and reads earlier state only from *lower* batch
ids. A retried batch therefore replaces its own earlier attempt instead of
adding to it or rejecting its own rows, and with the query's checkpoint a
restart neither loses nor repeats rows.

Rows must arrive in ``received_at`` order across micro-batches (the feed
delivers them in arrival order); inside a micro-batch the order is
reconstructed from ``received_at``, so results do not depend on where the
batch boundaries fall.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitas import catalog, storage
from civitas.functions.columns import SERVICE_KEY, USAGE_KEY, USE_COLUMNS, all_set, service_prices

VALUE = "decimal(22,2)"
HOUR_MICROS = 3_600_000_000


def usage_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Usage files arriving in ``source_dir`` as a stream with the declared schema.

    A micro-batch takes all waiting files, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(catalog.TABLES["service_usage"].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int, by_month: bool = False) -> None:
    """Write one micro-batch's rows into its own batch-id partition, replacing an earlier attempt.

    With ``by_month`` the rows are also partitioned by service month first, so
    readers that need only some months prune whole folders.
    """
    out = df.withColumn("batch_id", F.lit(batch_id))
    parts = ["batch_id"]
    if by_month:
        out = out.withColumn("service_month", F.trunc("service_date", "month"))
        parts = ["service_month", "batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def _state(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Rows stored at ``path``; none before anything was written there. Any other failure to read stops the batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _earlier_keys(spark: SparkSession, path: str, batch_id: int, lo, hi, more: str = "") -> DataFrame:
    """Keys stored by earlier micro-batches with a service date in [lo, hi]; whole months are pruned.

    ``more`` declares further stored columns to read.
    """
    schema = (f"oib long, employee_id long, service_id long, institution_id long, service_date date, {more}"
              "service_month date, batch_id long")
    month_lo = F.trunc(F.lit(lo).cast("date"), "month")
    return (_state(spark, path, schema)
            .where((F.col("batch_id") < batch_id) & (F.col("service_month") >= month_lo)
                   & (F.col("service_month") <= F.lit(hi).cast("date"))
                   & F.col("service_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .drop("service_month", "batch_id"))


def _run(query_df: DataFrame, fn, checkpoint: str) -> None:
    q = (query_df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_earlier_date(rows: DataFrame, floor: Column) -> DataFrame:
    """Add ``prev_max``: the latest service_date among rows received strictly earlier.

    Rows are first reduced to one per arrival time. The maxima of whole earlier
    hours then come from a small per-hour table, and the rest from a window over
    the arrival times of one hour. ``floor`` is the latest date that earlier
    micro-batches received before the row.
    """
    times = (rows.groupBy(F.col("received_at").alias("_time")).agg(F.max("service_date").alias("_latest"))
             .withColumn("_hour", F.floor(F.unix_micros("_time") / F.lit(HOUR_MICROS))))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (times.groupBy("_hour").agg(F.max("_latest").alias("_latest"))
             .select("_hour", F.max("_latest").over(before).alias("_before_hour")))
    same_hour = Window.partitionBy("_hour").orderBy("_time").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (times.withColumn("_in_hour", F.max("_latest").over(same_hour)).join(hours, "_hour")
               .select("_time", F.greatest("_before_hour", "_in_hour").alias("_earlier")))
    return (rows.join(earlier, F.col("received_at") == F.col("_time"), "left")
            .withColumn("prev_max", F.greatest(floor, F.col("_earlier"))).drop("_time", "_earlier"))


def daily_usage_stream(spark: SparkSession, source: DataFrame, service: DataFrame, out_dir: str,
                       checkpoint: str, late_days: int = 2) -> DataFrame:
    """Daily uses and list value per institution from a usage stream, dropping late records.

    A record is late, and dropped, when its service_date is more than
    ``late_days`` before the latest service_date received strictly earlier.
    Each five-column usage key counts once; because a record older than the
    lateness bound is dropped anyway, keys are only compared with stored keys
    inside that bound, which keeps the per-batch state small. Per batch the
    job appends the new keys and the daily increments; the result is the sum
    of all increments, open days included.
    """
    prices = service_prices(service)
    keys_path, daily_path, state_path = f"{out_dir}/keys", f"{out_dir}/daily", f"{out_dir}/state"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # The last arrival time so far, and the latest service dates before and up to it.
        last = (_state(s, state_path, "received_at timestamp, before date, latest date, batch_id long")
                .where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first())
        time, earlier, latest = last[:3] if last else (None, None, None)
        at_last = F.col("received_at") <= F.lit(time).cast("timestamp")
        floor = F.when(at_last, F.lit(earlier).cast("date")).otherwise(F.lit(latest).cast("date"))
        marked = latest_earlier_date(batch.where(F.col("service_date").isNotNull()), floor)
        kept = marked.where(F.col("prev_max").isNull()
                            | (F.col("service_date") >= F.date_sub("prev_max", late_days)))
        keys = kept.select(*USAGE_KEY).distinct()
        if latest is not None:
            # A kept row is at most late_days older than what was received before it,
            # and no stored key is newer than ``latest``, so only that window can match.
            lo = earlier - _dt.timedelta(days=late_days) if earlier else "0001-01-01"
            stored = _earlier_keys(s, keys_path, batch_id, lo, latest)
            cond = [keys[c].eqNullSafe(stored[c]) for c in USAGE_KEY]
            keys = keys.join(stored, cond, "left_anti")
        _write_batch(keys, keys_path, batch_id, by_month=True)
        keys = _state(s, keys_path, StructType([*keys.schema]).add("batch_id", "long")).where(F.col("batch_id") == batch_id)
        daily = (keys.join(prices, SERVICE_KEY, "left").groupBy("institution_id", "service_date")
                 .agg(F.count(F.lit(1)).alias("uses"), F.sum("price").cast(VALUE).alias("list_value")))
        _write_batch(daily, daily_path, batch_id)
        seen = batch.select("received_at", "service_date")
        if last:
            seen = seen.unionByName(s.createDataFrame([(time, latest)], seen.schema))
        newest = seen.agg(F.max("received_at")).first()[0]
        is_newest = F.col("received_at") == F.lit(newest).cast("timestamp")
        state = seen.agg(F.max("received_at").alias("received_at"),
                         F.max(F.when(~is_newest, F.col("service_date"))).alias("before"),
                         F.max("service_date").alias("latest"))
        if time == newest:
            state = state.withColumn("before", F.greatest("before", F.lit(earlier).cast("date")))
        _write_batch(state, state_path, batch_id)

    _run(source, process, checkpoint)
    return daily_totals(spark, out_dir)


def daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily result of ``daily_usage_stream``: all stored increments summed per institution and day."""
    schema = f"institution_id long, service_date date, uses long, list_value {VALUE}, batch_id long"
    return (spark.read.schema(schema).parquet(f"{out_dir}/daily").groupBy("institution_id", "service_date")
            .agg(F.sum("uses").cast("long").alias("uses"), F.sum("list_value").cast(VALUE).alias("list_value")))


def usage_stream_ingest(spark: SparkSession, source: DataFrame, client: DataFrame, employee: DataFrame,
                        service: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Check arriving usage against stored rows and reference tables; store valid new uses.

    Identical rows count once. A row is valid when its six model columns are
    set and its client, employee and service key exist. Per five-column key,
    the earliest valid row is stored and every later row is rejected as a
    duplicate, whatever its insurance; if two different valid rows tie for
    earliest, both are rejected. If they arrive in different micro-batches, the
    one already stored is withdrawn. Rejected and withdrawn rows go to a
    quarantine table with reasons. Returns the stored table without withdrawn rows.
    """
    cols = catalog.TABLES["service_usage"].column_names
    stored_path, rejects_path, claims_path = f"{out_dir}/stored", f"{out_dir}/quarantine", f"{out_dir}/claims"
    withdrawn_path = f"{out_dir}/withdrawn"
    parents = {"client": (client, ["oib"]), "employee": (employee, ["employee_id"]), "service": (service, SERVICE_KEY)}

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # Rows are shuffled once, by key: copies, first arrivals and earlier claims all meet there.
        rows = batch.select(*cols).repartition(*USAGE_KEY).distinct()
        for name, (parent, key) in parents.items():
            # Stored, since unknown references are usually few enough to be sent to the rows.
            unknown = batch.select(*key).where(all_set(key)).distinct().join(parent.select(*key), key, "left_anti")
            unknown = storage.write_table(unknown, storage.fresh_dir(s, "unknown_references"))
            rows = rows.join(unknown.withColumn(f"_no_{name}", F.lit(True)), key, "left")
        invalid = F.array_compact(F.array(
            *[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in USE_COLUMNS],
            *[F.when(F.col(f"_no_{name}"), F.lit(f"orphan:{name}")) for name in parents]))
        is_valid, same_key = F.size("_invalid") == 0, Window.partitionBy(*USAGE_KEY)
        at_first = is_valid & (F.col("received_at") == F.col("_first"))
        rows = (rows.select(*cols, invalid.alias("_invalid"))
                .withColumn("_first", F.min(F.when(is_valid, F.col("received_at"))).over(same_key))
                .withColumn("_tied", F.count(F.when(at_first, F.lit(1))).over(same_key))
                .withColumn("_insurance", F.min(F.when(at_first, F.col("insurance"))).over(same_key)))
        # Only claims inside the batch's date range can match; claims are stored
        # by service month, so the rest of the history is pruned by folder.
        lo, hi = batch.agg(F.min("service_date"), F.max("service_date")).first()
        claimed = (_earlier_keys(s, claims_path, batch_id, lo, hi, "received_at timestamp, insurance string, sole boolean, ")
                   .select(*USAGE_KEY, F.struct("received_at", "insurance", "sole").alias("_claim")))
        ties_claim = is_valid & F.coalesce(F.col("received_at") == F.col("_claim.received_at"), F.lit(False))
        is_copy = ties_claim & (F.col("insurance") == F.col("_claim.insurance"))
        reasons = F.when(~is_valid, F.col("_invalid")).otherwise(F.array_compact(F.array(
            F.when(ties_claim, F.lit("ambiguous_key"))
            .when(F.col("_claim").isNotNull() | (F.col("received_at") > F.col("_first")), F.lit("duplicate_key"))
            .when((F.col("received_at") == F.col("_first")) & (F.col("_tied") > 1), F.lit("ambiguous_key")))))
        # Claims grow only by keys no earlier micro-batch has claimed, one row for each.
        claims = at_first & F.col("_claim").isNull() & (F.col("insurance") == F.col("_insurance"))
        judged = storage.write_table(
            rows.join(claimed, USAGE_KEY, "left").where(~F.coalesce(is_copy, F.lit(False)))
            .select(*cols, reasons.alias("reasons"), F.when(ties_claim, F.col("_claim")).alias("_claim"),
                    F.coalesce(claims, F.lit(False)).alias("_claims"), (F.col("_tied") == 1).alias("sole")),
            storage.fresh_dir(s, "judged"))
        withdrawn = (judged.where("_claim.sole").select(*USAGE_KEY, "_claim.received_at", "_claim.insurance").distinct()
                     .join(_earlier_keys(s, withdrawn_path, batch_id, lo, hi), USAGE_KEY, "left_anti").select(*cols))
        _write_batch(judged.where(F.size("reasons") == 0).select(*cols), stored_path, batch_id)
        _write_batch(judged.where(F.size("reasons") > 0).select(*cols, "reasons")
                     .unionByName(withdrawn.withColumn("reasons", F.array(F.lit("ambiguous_key")))), rejects_path, batch_id)
        _write_batch(withdrawn, withdrawn_path, batch_id, by_month=True)
        _write_batch(judged.where("_claims").select(*USAGE_KEY, "received_at", "insurance", "sole"), claims_path, batch_id, by_month=True)

    _run(source, process, checkpoint)
    schema = catalog.TABLES["service_usage"].schema
    withdrawn = _state(spark, withdrawn_path, schema)
    return spark.read.schema(schema).parquet(stored_path).join(withdrawn, USAGE_KEY, "left_anti").select(*cols)

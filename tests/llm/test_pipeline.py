"""Every stage of the corpus pipeline on tables with odd columns, and on none at all."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

# Names that operators add themselves, and one that needs quoting.
CLASHING = ["group", "component_id", "simhash", "target", "kept", "score", "lang_pred", "copies", "n_words", "size", "_row", "a.b"]


def test_extra_columns_pass_every_stage_unchanged(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").cache()
        assert kept.columns == docs.columns and 0 < kept.count() < 2 * docs.count(), name
        wrong = [~F.col(f"`{c}`").eqNullSafe(F.concat(F.lit(f"{c} "), F.col("doc_id"))) for c in CLASHING]
        assert kept.filter(F.array_contains(F.array(*wrong), True)).count() == 0, name


def test_stages_take_empty_tables(spark):
    empty = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0, name

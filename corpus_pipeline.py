"""A training corpus from raw documents: language, quality, near duplicates, mix, packed sequences.

Every stage takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import jobs, language, mixing, packing, quality, simhash
from civitas.llm.text import stored

# Each shard's token ids are held in memory while it is packed.
ROWS_PER_SHARD = 2000


READ = ("doc_id", "text", "lang", "source")


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and one holding all others, whose names may be ones that operators add."""
    other = [c for c in docs.columns if c not in READ]
    return docs.select(*[c for c in docs.columns if c in READ], *([F.struct(*[F.col(f"`{c}`") for c in other]).alias("_other")] if other else []))


def as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``set_aside(docs)``, or some of them, with the columns of ``docs`` again."""
    return found.select(*[F.col(c) if c in READ else F.col("_other")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose main language could be told; texts that are NULL or have no letters go.

    The language labels of the documents themselves teach the model. Without any
    label no language can be told, and all texts with letters stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(set_aside(docs), model)
    return as_before(found.filter(F.col("lang_pred") != language.UNKNOWN), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text measures lie within the limits of their language and source."""
    measured = stored(quality.measure(set_aside(docs)), "measured")
    return as_before(quality.judge(measured, quality.thresholds(measured)).filter("kept"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    marked = stored(simhash.add_fingerprint(set_aside(docs)), "marked")
    joined = marked.join(simhash.near_duplicates(marked), "simhash")
    first = joined.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Ids that repeat, or are missing, can leave several rows of a group.
    several = first.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("group")
    return as_before(first.join(several, "group", "left_anti").unionByName(
        first.join(several, "group", "left_semi").dropDuplicates(["group"])), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    sized = mixing.add_sizes(set_aside(docs))
    taken = mixing.take_mix(sized, mixing.plan_mix(sized)).filter("copies > 0")
    return as_before(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece with its place in the packed sequences."""
    pieces = packing.tokenize(docs.select("doc_id", "text"), jobs.byte_bpe_ranks())
    return packing.pack(pieces, max(1, docs.count() // ROWS_PER_SHARD))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs

"""Jobs over a folder of tables: each reads its table whole, applies one operator and returns its result."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import alignment, grading, hnsw, language, mixing, ngrams, packing, quality, retrieval, simhash, token_counts, urls
from civitas.llm.text import held_out, stored

ROWS_PER_SHARD = 5000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_ranks() -> str:
    """The byte-level BPE vocabulary as ranks."""
    return tokenizer_file("byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its token ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.tokenize(docs, byte_bpe_ranks()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, max(1, docs.count() // ROWS_PER_SHARD))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, and whether it stays within the limits of its language and source."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = stored(quality.measure(docs).drop("text"), "measured")
    return (quality.judge(measured, quality.thresholds(measured))
            .select("doc_id", *quality.COUNTS, "base_failed", "kept", "lang", "source"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    sized = stored(mixing.add_sizes(docs).drop("text"), "sized")
    return (mixing.take_mix(sized, mixing.plan_mix(sized))
            .select("doc_id", F.col(mixing.SIZE).alias("size"), "source_size", "target",
                    (F.col(mixing.SIZE) * F.col("copies")).alias("taken"), "source"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = stored(simhash.add_fingerprint(docs).drop("text"), "simhash")
    return (found.join(simhash.near_duplicates(found).hint("merge"), "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    model = language.fit_languages(docs.filter("not held_out"))
    return (language.identify_languages(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score", "languages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return hnsw.search_index(hnsw.build_index(rows), rows.filter("vec_id % 20 = 0"))


# Hosts and paths that are allowed or blocked with all hosts below them.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), "text")
    return ngrams.score_texts(docs, ngrams.count_ngrams(docs.filter("not held_out")))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, learned from the labelled ones: 0 toxic, 1 poor, 2 good."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = _table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))
    return grading.grade_texts(docs, grading.fit_grades(docs.join(labels, "doc_id"), 3)).drop("text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).drop("text")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers group and link in every document, and how usual those links are in all of them."""
    docs, pieces = _table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), pieces)
    size_b = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    return (alignment.add_agreement(aligned, size_b)
            .select("doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return retrieval.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))

"""Ranked search against scores computed one document at a time, ties and odd rows included."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np

from civitas.llm import jobs, retrieval

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    """Every item's best documents, from the score of each document."""
    counted = {i: collections.Counter(_terms(t)) for i, t in docs}
    held = [c for c in counted.values() if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for c in held)
    in_docs = collections.Counter(t for c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in in_docs.items()}
    rows = set()
    for item, text in items:
        scores = []
        for i, c in counted.items():
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if c[t])
            scores.append((-score, i))
        rows |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return rows


def test_ranks_match_scores_of_all_documents(spark, monkeypatch):
    rnd = random.Random(2)
    words = ["The", "the", "a", "Ž", "ž", "x1", "naïve", *(f"w{i}" for i in range(60))]
    text = lambda n: "".join(w + rnd.choice([" ", "\n", ", ", "_", "  "]) for w in rnd.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, text(rnd.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(70)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "the " * 9000)]
    items = [(i, text(8)) for i in range(12)] + [(50, None), (51, "?!"), (52, "unheard of"), (53, docs[7][1])]
    monkeypatch.setattr(retrieval, "SHARD_CELLS", 60 * 40)
    frame = spark.createDataFrame([(i, t, "s", 5) for i, t in docs], "doc_id long, text string, rank string, score int").repartition(3)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    for k, at_once in ((10, 1000), (50, 5)):
        got = retrieval.rank_documents(frame, queries, k=k, at_once=at_once).collect()
        assert {tuple(r) for r in got} == _ranked(docs, items, k) and len(got) == len(set(got))
    assert retrieval.rank_documents(frame.limit(0), queries).count() == 0
    assert retrieval.rank_documents(frame, queries.limit(0)).count() == 0


def test_blocks_without_a_chance_are_skipped():
    rnd = np.random.default_rng(4)
    # Two topics with their own terms and a common term; the query asks for the first topic.
    topic = np.repeat([0, 1], 300)
    doc, term = np.repeat(np.arange(600), 4), np.concatenate([[10, *rnd.choice(np.arange(5) + 5 * t, 3, replace=False)] for t in topic])
    weights = np.zeros((11, 1))
    weights[[0, 1, 2, 10], 0] = 900, 800, 700, 10
    shard = retrieval.Shard(np.arange(600), doc, term, rnd.integers(1, 900_000, 2400), retrieval.Queries(weights, [np.flatnonzero(weights[:, 0])]))
    scores, ids = shard.search(0, (np.zeros(0, np.int64), np.zeros(0, np.int64)), 5)
    every = (shard.impacts.astype(float) @ weights[:, 0]).astype(np.int64)
    assert scores.tolist() == sorted(every.tolist(), reverse=True)[:5] and every[ids].tolist() == scores.tolist()
    assert shard.scored < 400


def test_job_covers_the_benchmark(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    read = lambda name, *cols: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*cols).collect()]
    got = [tuple(r) for r in jobs.ranked_documents(spark, folder).collect()]
    items = read("benchmark", "item_id", "text")
    assert set(got) == _ranked(read("documents", "doc_id", "text"), items, 50)

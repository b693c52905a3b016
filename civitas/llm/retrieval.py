"""Ranked lexical search with an index of geometric blocks.

A fixed set of queries searches all documents. Documents are counted once for
the queries' terms; each worker then indexes its documents shard by shard. The
posting list of every term is split into blocks of documents that resemble each
other, and each block keeps a summary: for every term, the highest weight that
any of its documents gives it. A query's score of the summary is a bound that no
document of the block exceeds, so a block is skipped only if it can't hold one
of the best documents, and results are exact. The best documents found so far
carry over from shard to shard, which lets later shards skip more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.text import stored

# Terms are runs of ASCII letters and digits and of all other bytes of UTF-8 characters; only A to Z become lower case.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
BLOCK_ROWS = 32
SHARD_CELLS = 8_000_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass
class Queries:
    """Terms of all queries, numbered, and the weight that each query gives them."""

    weights: np.ndarray  # One row per term, one column per query.
    own: list[np.ndarray]  # The weighted terms of each query.

    def __post_init__(self):
        self.asking = [np.flatnonzero(row) for row in self.weights]
        # A block of a term's list is only asked for by queries with that term, so its summary needs no others.
        self.beside = [np.flatnonzero(self.weights[:, asking].any(axis=1)) for asking in self.asking]


class Shard:
    """The index of some documents: blocks of every term's posting list, and what each query could score in them."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, queries: Queries):
        self.ids, self.queries, self.scored = ids, queries, 0
        # Impacts are whole numbers below a million, which these floats hold exactly.
        self.impacts = np.zeros((len(ids), len(queries.weights)), np.float32)
        self.impacts[doc, term] = impact
        sketch = self.impacts @ np.random.default_rng(7).standard_normal((self.impacts.shape[1], 32), np.float32)
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        doc = doc[np.argsort(term, kind="stable")]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(queries.weights)))])
        self.members: list[np.ndarray] = []
        self.blocks: list[list[int]] = [[] for _ in queries.own]
        self.bounds: list[list[float]] = [[] for _ in queries.own]
        for t, asking in enumerate(queries.asking):
            listed = doc[cuts[t]:cuts[t + 1]]
            if not len(listed) or not len(asking):
                continue
            nearest = (sketch[listed] @ sketch[listed[::BLOCK_ROWS]].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            listed, nearest = listed[order], nearest[order]
            starts = np.flatnonzero(np.concatenate([[True], nearest[1:] != nearest[:-1]]))
            beside = queries.beside[t]
            summary = np.maximum.reduceat(self.impacts[np.ix_(listed, beside)], starts, axis=0)
            bounds = summary.astype(float) @ queries.weights[np.ix_(beside, asking)]
            numbers = range(len(self.members), len(self.members) + len(starts))
            self.members += np.split(listed, starts[1:])
            for column, q in enumerate(asking):
                self.blocks[q] += numbers
                self.bounds[q] += bounds[:, column].tolist()

    def search(self, q: int, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids of query ``q`` among ``best`` and this shard's documents."""
        if not self.blocks[q]:
            return best
        blocks, bounds = np.array(self.blocks[q]), np.array(self.bounds[q])
        order = np.argsort(-bounds)
        blocks, bounds, seen = blocks[order], bounds[order], np.zeros(len(self.ids), bool)
        own = self.queries.own[q]
        # The most promising blocks first, as many again each time, until no other can hold a better document.
        at, step = 0, 4
        while at < len(blocks) and (len(best[0]) < k or bounds[at] >= best[0][-1]):
            least = best[0][-1] if len(best[0]) == k else 1
            taken = [self.members[b] for b, bound in zip(blocks[at:at + step], bounds[at:at + step]) if bound >= least]
            at, step = at + step, 2 * step
            docs = np.unique(np.concatenate([*taken, np.zeros(0, np.int64)]))
            docs = docs[~seen[docs]]
            seen[docs] = True
            self.scored += len(docs)
            scores = (self.impacts[np.ix_(docs, own)].astype(float) @ self.queries.weights[own, q]).astype(np.int64)
            scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], self.ids[docs]])
            top = np.lexsort((ids, -scores))[:k]
            top = top[scores[top] > 0]
            best = scores[top], ids[top]
        return best


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_terms`` of the whole text, and how often (``times``) it holds each of the vocabulary's ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, rows = [], []
            for value in batch[1]:
                found = terms(value.as_py())
                sizes.append(len(found))
                times = Counter(map(known.get, found))
                times.pop(None, None)
                rows.append(times)
            yield pa.RecordBatch.from_arrays([
                batch[0], pa.array(sizes, pa.int64()), pa.array([list(r.keys()) for r in rows], pa.list_(pa.int32())),
                pa.array([list(r.values()) for r in rows], pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(
        count, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>")


def _search(docs: DataFrame, items: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    """The ``k`` best documents of each worker for each of some queries; ``query`` is a query's place in the list."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in items))))}
    counted = stored(count_terms(docs, vocabulary), "terms")
    n_docs, n_terms = counted.filter("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    in_docs = {r[0]: r[1] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs.get(i, 0) + 1))) for i in range(len(vocabulary))]
    weights = np.zeros((len(vocabulary), len(items)))
    for q, (_, own) in enumerate(items):
        for term in own:
            weights[vocabulary[term], q] = weight[vocabulary[term]]
    shared = docs.sparkSession.sparkContext.broadcast(Queries(weights, [np.flatnonzero(column) for column in weights.T]))
    rows_per_shard = max(1, SHARD_CELLS // max(1, len(vocabulary)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.own)
        for batch in batches:
            for start in range(0, len(batch), rows_per_shard):
                part = batch.slice(start, rows_per_shard)
                held = pa.compute.list_value_length(part["terms"]).to_numpy(zero_copy_only=False)
                doc, times = np.repeat(np.arange(len(part)), held), part["times"].flatten().to_numpy().astype(np.int64)
                size = 50 + 50 * part["n_terms"].to_numpy() * n_docs // max(1, n_terms)
                impact = 1_000_000_000 * times // (1000 * times + 20 * size[doc])
                ids = part["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                shard = Shard(ids, doc, part["terms"].flatten().to_numpy(), impact, queries)
                best = [shard.search(q, found, k) for q, found in enumerate(best)]
        for q, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_pydict({"query": np.full(len(ids), q), "doc_id": ids, "score": scores})

    return counted.filter("size(terms) > 0").mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, item_id: str = "item_id", *, k: int = 50, at_once: int = 1000) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank``, ``doc_id`` and ``score``, best first.

    ``docs`` has an integer ``doc_id`` and a ``text``, ``queries`` an id and a
    ``text``; other columns are ignored. Queries are read by the Spark driver
    and search ``at_once`` at a time. Rare terms, and short documents that repeat
    a term, score higher; each term of a query counts once. Equal scores are
    ranked by ``doc_id``. Documents with none of the terms, and queries without
    terms, don't appear; a repeated query row is searched again. A document
    without id has the largest possible one in the result.
    """
    items = [(r[0], set(terms(r[1]))) for r in queries.select(item_id, "text").collect()]
    items = [item for item in items if item[1]]
    spark, result = docs.sparkSession, None
    for start in range(0, max(1, len(items)), at_once):
        block = items[start:start + at_once]
        names = spark.createDataFrame([(q, own) for q, (own, _) in enumerate(block)],
                                      queries.select(F.lit(0).cast("long").alias("query"), item_id).schema)
        ranked = (_search(docs, block, k)
                  .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
                  .filter(F.col("rank") <= k).join(F.broadcast(names), "query").select(item_id, "rank", "doc_id", "score"))
        result = ranked if result is None else result.unionByName(ranked)
    return result

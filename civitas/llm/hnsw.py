"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Each shard holds a hierarchy of graphs: all its vectors on the lowest layer and
about one in sixteen of each layer on the next. A layer is a flat array of
neighbour numbers. Searches start at the top, walk towards the query and keep
the best candidates found. Every query visits every shard; results are merged.

Vectors get one more component that makes their lengths equal, so that the
largest inner product becomes the smallest distance and graphs connect well.
Searches and insertions run for many vectors at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.text import stored

DEGREE = 16
BATCH = 500


@dataclass
class Graph:
    """Vectors in order of their highest layer, and for each layer the neighbours of its vectors (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int, size: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest found among the first ``size`` vectors, and their similarities, nearest first."""
        start = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers[lowest + 1:]):
            start = self._walk(queries, start, layer, 1, min(size, len(layer)))[0]
        return self._walk(queries, start, self.layers[lowest], width, min(size, len(self.layers[lowest])))

    def _walk(self, queries, start, layer, width, size):
        rows = np.arange(len(queries))[:, None]
        found = np.full((len(queries), width), -1)
        near = np.full((len(queries), width), -np.inf, np.float32)
        found[:, :1], near[:, :1] = start, np.einsum("qd,qd->q", queries, self.vectors[start[:, 0]])[:, None]
        seen = np.zeros((len(queries), size), bool)
        seen[rows, start] = True
        walked = found < 0
        active = np.arange(len(queries))
        while len(active):
            # Each query walks on from its best two candidates that it hasn't left yet.
            waiting = np.where(walked[active], -np.inf, near[active])
            best = np.argsort(-waiting, axis=1)[:, :2]
            going = np.take_along_axis(waiting, best, 1) > -np.inf
            active, best, going = active[going[:, 0]], best[going[:, 0]], going[going[:, 0]]
            if not len(active):
                break
            at = active[:, None]
            walked[at, best] = True
            following = np.where(going[:, :, None], layer[np.where(going, found[at, best], 0)], -1).reshape(len(active), -1)
            fresh = (following >= 0) & (following < size)
            following = np.where(fresh, following, 0)
            fresh &= ~seen[at, following]
            seen[np.broadcast_to(at, following.shape)[fresh], following[fresh]] = True
            value = np.full(following.shape, -np.inf, np.float32)
            which, column = np.nonzero(fresh)
            value[which, column] = np.einsum("nd,nd->n", queries[active[which]], self.vectors[following[which, column]])
            # Two candidates may share a neighbour: the second of a pair is dropped.
            order = np.argsort(following, axis=1, kind="stable")
            ranked, kept = np.take_along_axis(following, order, 1), np.take_along_axis(value, order, 1)
            kept[:, 1:][(ranked[:, 1:] == ranked[:, :-1]) & (kept[:, :-1] > -np.inf)] = -np.inf
            all_near = np.concatenate([near[active], kept], axis=1)
            top = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            near[active] = np.take_along_axis(all_near, top, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], ranked], axis=1), top, 1)
            walked[active] = np.take_along_axis(
                np.concatenate([walked[active], np.zeros(ranked.shape, bool)], axis=1), top, 1) | (near[active] == -np.inf)
        return np.where(near > -np.inf, found, -1), near


def _spread(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Of each row's candidates, nearest first, those nearer to the row's vector than to any candidate chosen before."""
    held = vectors[np.maximum(candidates, 0)]
    closer = held @ held.transpose(0, 2, 1) > near[:, :, None]
    chosen = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        fits = (candidates[:, i] >= 0) & ~(closer[:, i] & chosen).any(axis=1)
        chosen[:, i] = fits & (chosen.sum(axis=1) < degree)
    # Free places go to the nearest candidates left over.
    order = np.argsort(np.where(chosen, 0, np.where(candidates >= 0, 1, 2)), axis=1, kind="stable")[:, :degree]
    result = np.full((len(candidates), degree), -1, np.int32)
    result[:, : order.shape[1]] = np.take_along_axis(candidates, order, 1)
    return result


def build_graph(vectors: np.ndarray, *, width: int = 48, seed: int = 5) -> tuple[np.ndarray, Graph]:
    """The order in which vectors enter the graph, and the graph; the first ones span the upper layers."""
    count = len(vectors)
    lengths = np.einsum("nd,nd->n", vectors, vectors)
    extended = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
    extended /= np.sqrt(max(float(lengths.max()), 1e-300))
    order = np.random.default_rng(seed).permutation(count)
    extended = extended[order]
    sizes = [count]
    while sizes[-1] > 4 * DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    graph = Graph(extended, [np.full((n, DEGREE * (2 if i == 0 else 1)), -1, np.int32) for i, n in enumerate(sizes)])
    for level in reversed(range(len(sizes))):
        layer, done = graph.layers[level], 0
        while done < len(layer):
            more = min(len(layer), done + min(BATCH, max(done, 2 * DEGREE)))
            new = np.arange(done, more)
            own = extended[new] @ extended[new].T
            np.fill_diagonal(own, -np.inf)
            ids, near = np.broadcast_to(new, own.shape), own
            if done:
                found, value = graph.search(extended[new], width, done, level)
                ids, near = np.concatenate([found, ids], axis=1), np.concatenate([value, near], axis=1)
            top = np.argsort(-near, axis=1, kind="stable")[:, :width]
            near = np.take_along_axis(near, top, 1)
            ids = np.where(near > -np.inf, np.take_along_axis(ids, top, 1), -1)
            layer[new] = _spread(extended, ids, near, layer.shape[1])
            _link_back(extended, layer, new)
            done = more
    return order, graph


def _link_back(vectors: np.ndarray, layer: np.ndarray, new: np.ndarray) -> None:
    """Offer new vectors to the neighbours they chose; each keeps a spread of its old and new neighbours."""
    source, target = np.repeat(new, layer.shape[1]), layer[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    changed = np.unique(target)
    source = np.concatenate([source, layer[changed].ravel()])
    target = np.concatenate([target, np.repeat(changed, layer.shape[1])])
    target, source = np.unique(np.stack([target, source])[:, source >= 0], axis=1)
    near = np.einsum("nd,nd->n", vectors[target], vectors[source])
    order = np.lexsort((-near, target))
    target, source, near = target[order], source[order], near[order]
    first = np.searchsorted(target, changed)
    row = np.searchsorted(changed, target)
    place = np.arange(len(target)) - first[row]
    held = place < 2 * layer.shape[1]
    ids = np.full((len(changed), 2 * layer.shape[1]), -1)
    value = np.full(ids.shape, -np.inf, np.float32)
    ids[row[held], place[held]], value[row[held], place[held]] = source[held], near[held]
    layer[changed] = _spread(vectors, ids, value, layer.shape[1])


def usable(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has only finite numbers, not all zero."""
    value = F.col("vector")
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.filter(value.isNotNull() & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                       & F.exists(value, lambda x: x != 0))


def build_index(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", *, shard_rows: int = 5000,
                nearest: int = 20) -> DataFrame:
    """One row per shard: its vectors, their ids and the graph's neighbour arrays.

    Every query visits every shard. Larger shards mean less to send, but building
    a graph takes longer for each of its vectors: about ten times at 20,000 rows.

    Equal vectors are one entry with their ``nearest`` + 1 smallest ids, since no
    search returns more of them. Vectors that are NULL, zero, or hold a NULL or
    non-finite component are left out, and so are those without the most common
    number of components.
    """
    found = usable(rows, vec_id, vector)
    common = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    ranked = found.filter(F.size("vector") == (common["size"] if common else 0)).withColumn("rank", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    entries = stored(ranked.filter(F.col("rank") <= nearest + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
                     "vectors")
    shards = -(-entries.count() // shard_rows)

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.take(pa.array(np.argsort([ids[0] for ids in shard["ids"].to_pylist()], kind="stable")))
        vectors = np.array(shard["vector"].to_pylist())
        order, graph = build_graph(vectors)
        return pa.table({"shard": shard["shard"][:1], "vectors": [vectors[order].tobytes()], "size": [len(order)],
                         "ids": pa.array([shard["ids"].take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "layers": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary()))})

    dealt = entries.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(shards, 1))))
    return stored(dealt.groupBy("shard").applyInArrow(
        build, "shard bigint, vectors binary, size bigint, ids array<array<bigint>>, layers array<binary>"), "index")


def _load(row: dict) -> tuple[np.ndarray, Graph]:
    vectors = np.frombuffer(row["vectors"]).reshape(row["size"], -1)
    # A query's added component is 0, so searches need only the original ones.
    sizes, count = [row["size"]], row["size"]
    while len(sizes) < len(row["layers"]):
        sizes.append(sizes[-1] // DEGREE)
    return vectors, Graph(vectors.astype(np.float32), [np.frombuffer(x, np.int32).reshape(n, -1)
                                                       for x, n in zip(row["layers"], sizes)])


def search_index(index: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", *,
                 nearest: int = 20, width: int = 160, block_rows: int = 10_000) -> DataFrame:
    """The ``nearest`` vectors found for each query, itself excluded: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id. Blocks of queries meet every shard; the best of
    all shards are merged. Each block gets its own copy of the index, so blocks
    are large, and a task searches for part of its block at a time. A query with an unusable vector returns nothing.
    """
    shards = index.select("shard", (F.length("vectors") / 8 / F.col("size")).cast("int").alias("components")).collect()
    asked = usable(queries, vec_id, vector).withColumnRenamed("id", "query_id")
    asked = asked.filter(F.size("vector") == (shards[0]["components"] if shards else 0))
    blocks = max(1, asked.count() // block_rows)
    sent = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
            .withColumn("shard", F.explode(F.lit([r["shard"] for r in shards] or [0]).cast("array<bigint>"))))
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        result = {"query_id": [], "vec_id": [], "score": []}
        if block.num_rows and shard.num_rows:
            row = shard.to_pylist()[0]
            vectors, graph = _load(row)
            for some in block.to_batches(BATCH):
                asked_vectors = np.array(some["vector"].to_pylist())
                scale = np.sqrt(np.einsum("nd,nd->n", asked_vectors, asked_vectors))[:, None]
                found, _ = graph.search((asked_vectors / scale).astype(np.float32), min(width, len(vectors)), len(vectors))
                for query, value, places in zip(some["query_id"].to_pylist(), asked_vectors, found):
                    places = places[places >= 0]
                    scores = np.einsum("nd,d->n", vectors[places], value)
                    near = sorted((-s, i) for s, p in zip(scores.tolist(), places) for i in row["ids"][p] if i != query)[:nearest]
                    result["query_id"] += [query] * len(near)
                    result["vec_id"] += [i for _, i in near]
                    result["score"] += [-s for s, _ in near]
        return pa.table(result, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    found = (sent.groupBy("shard", "block").cogroup(offered.groupBy("shard", "block"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))

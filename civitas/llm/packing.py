"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then packed so that as
few sequences as possible are needed. Pieces are dealt at random into shards of
bounded size, each packed on its own: best-fit first, then a local search that
empties the least filled sequences by moving pieces, or exchanging one or two
of them for one, into others with room. Every exchange moves tokens from a less
to a more filled sequence, which increases the sum of squared fills, so the
search ends.
"""

from __future__ import annotations

import base64
import functools
import itertools
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from civitas.llm.text import small_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = np.zeros(1, "<u4").tobytes()


class TokenCache(dict):
    """Byte-level BPE ids of the stretches between single blanks, kept for the first ``most`` that occur.

    A token never joins a single blank to what is before it, so a text can be
    encoded stretch by stretch. Longer runs of white space are split by what
    surrounds them; texts with such a run after a blank are encoded whole.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 200_000):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.most = most

    def encode(self, text: str) -> bytes:
        ids = (self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text
               else self.encoding.encode_ordinary(text))
        return array("I", ids).tobytes()

    def __missing__(self, stretch: str) -> bytes | None:
        ids = None if not stretch or stretch[0].isspace() else self.encode(f" {stretch}")
        if len(self) < self.most:
            self[stretch] = ids
        return ids

    def document(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit numbers."""
        first, *rest = text.split(" ")
        ids = [self.encode(first), *map(self.__getitem__, rest)]
        return self.encode(text) if None in ids else b"".join(ids)


@functools.lru_cache(maxsize=2)
def _encoder(ranks_file: bytes) -> TokenCache:
    """One cache per worker process, kept from task to task."""
    return TokenCache({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())})


def tokenize(docs: DataFrame, ranks_path: str, text: str = "text", *, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document, with ``piece``, ``start``, ``length`` and ``ids`` in place of the text.

    ``ranks_path`` is a byte-level BPE vocabulary in tiktoken's format, read by
    the Spark driver. A document is its token ids and one end token 0; a NULL or
    empty text is the end token alone. Only documents longer than ``capacity``
    are cut, so that all pieces but the first have that length. ``ids`` are
    little-endian unsigned 32-bit numbers. Other columns are repeated.
    """
    small_batches(docs)
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids: binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder, rows = _encoder(ranks.value), []
        for text_value in texts:
            ids = encoder.document(text_value.as_py() or "") + END_ID
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
            rows.append([{"piece": i, "start": a, "length": b - a, "ids": ids[4 * a: 4 * b]}
                         for i, (a, b) in enumerate(itertools.pairwise(cuts))])
        return pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                                  ("ids", pa.binary())])))

    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    return docs.select(*kept, F.explode(pieces(F.col(text))).alias("_piece")).select(*kept, "_piece.*")


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each piece into the bin with the least room that takes it. Bits of ``rooms`` mark rooms in use."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        left = room - lengths[i]
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def _empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> None:
    """Empty bins by exchanges with fuller ones, least filled first, until none can be emptied or the least number is reached."""
    held = np.zeros(len(lengths), np.int64)
    for b, items in enumerate(bins):
        held[items] = b
    room = capacity - np.bincount(held, lengths, len(bins)).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    used, waiting = len(bins), room > 0
    while used > least and waiting.any():
        source = int(np.where(waiting, room, -1).argmax())
        waiting[source] = False
        while bins[source]:
            best = _exchange(bins[source], source, held, lengths, room)
            if best is None:
                break
            given, target, taken = best
            bins[source] = [i for i in bins[source] if i not in given] + taken
            bins[target] = [i for i in bins[target] if i not in taken] + list(given)
            moved = int(lengths[list(given)].sum() - lengths[taken].sum())
            held[list(given)], held[taken] = target, source
            room[source] += moved
            room[target] -= moved
        if not bins[source]:
            used -= 1
            room[source] = 0


def _exchange(own: list[int], source: int, held: np.ndarray, lengths: np.ndarray, room: np.ndarray):
    """Pieces to give to another bin and the piece to take for them, moving as many tokens as possible, or None.

    One piece is moved, or exchanged for one; failing that, two are exchanged for
    one. Only exchanges that increase the sum of squared fills count.
    """
    space = room[held]
    others = np.flatnonzero((space > 0) & (held != source))
    space, sizes = space[others], lengths[others]
    for count in (1, 2):
        best, most = None, 0
        for given in itertools.combinations(own, count):
            total = int(lengths[list(given)].sum())
            fits = np.where((room >= total) & (room < room[source] + total), room, np.iinfo(np.int64).max)
            fits[source] = np.iinfo(np.int64).max
            target = int(fits.argmin())
            if total > most and fits[target] < np.iinfo(np.int64).max:
                best, most = (given, target, []), total
            moved = total - sizes
            moved = np.where((moved <= space) & (space < room[source] + moved), moved, 0)
            if len(moved) and moved.max() > most:
                at = int(moved.argmax())
                best, most = (given, int(held[others[at]]), [int(others[at])]), int(moved[at])
        if best:
            return best
    return None


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, and its place there; bins have no gaps."""
    bins = _best_fit(lengths.tolist(), capacity)
    _empty_bins(bins, lengths, capacity)
    chosen, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(bins):
        chosen[items] = b
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return chosen, offset


def pack(pieces: DataFrame, shards: int, *, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces are dealt at random into ``shards``; a few thousand pieces in each
    leave hardly any sequence less than full. Equal rows are dealt by the
    partition they come from, so copies don't meet in one shard.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*kept, F.pmod(F.xxhash64(F.spark_partition_id(), "doc_id", "piece"), F.lit(shards)).alias("_shard"))

    def one_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        chosen, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        sequence = rows["_shard"].to_numpy() * (1 << 32) + chosen
        return (rows.drop_columns("_shard").append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    schema = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_shard").applyInArrow(one_shard, schema)

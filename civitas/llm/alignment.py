"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into pieces; where both cut at the same byte, a group
of tokens ends. Most groups are one token against one, so the alignment walks
along a diagonal: with the two lists of token ends shifted against each other by
what earlier groups added, ever longer blocks are compared until one differs,
then ever shorter ones up to the first difference. There the group is resolved
token by token, and the walk goes on at the new shift.

Every pair of tokens that share a byte is a link. Links are counted over the
whole corpus, which shows how well each document's links agree with the usual
ones.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from civitas.llm.ngrams import chunks
from civitas.llm.text import stored, stretches


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Where groups have more than one token of a list: (place in a, place in b) for each further one.

    Both lists hold the ascending ends of tokens and have the same last one. The
    first result lists the further tokens of ``ends_a``, each with the token of
    ``ends_b`` under its first byte, the second one those of ``ends_b``.
    """
    more_a, more_b, i, j, size = [], [], 0, 0, len(ends_a)
    while i < size:
        step = 1
        while i < size and ends_a[i:i + step] == ends_b[j:j + step]:
            i += step
            j += step
            step *= 2
        if i >= size:
            break
        while step > 1:
            step //= 2
            if ends_a[i:i + step] == ends_b[j:j + step]:
                i, j = i + step, j + step
        while ends_a[i] != ends_b[j]:
            if ends_a[i] < ends_b[j]:
                i += 1
                more_a.append((i, j))
            else:
                j += 1
                more_b.append((i, j))
        i, j = i + 1, j + 1
    return more_a, more_b


class TokenPairs:
    """Both tokenizers, and the ids they give to stretches of text, kept for the first ``most`` short ones."""

    def __init__(self, bpe_json: str, piece_model: bytes, most: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.bpe = Tokenizer.from_str(bpe_json)
        self.bpe.encode_special_tokens = True
        self.piece = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.size_a, self.size_b = self.bpe.get_vocab_size(), self.piece.get_piece_size()
        # A byte-level token has one character for each byte.
        self.lengths_a = np.array([len(self.bpe.id_to_token(i)) for i in range(self.size_a)])
        names = [self.piece.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", n) else n.replace("\u2581", " ").encode()
                        for n in names]
        self.lengths_b = np.array([len(b) for b in self.bytes_b])
        # What is written for a token that others of its group follow, and for the last one.
        self.written = [f"{i}{mark}" for size, last in ((self.size_a, "|"), (self.size_b, ";")) for i in range(size)
                        for mark in (",", last)]
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.changed: set[str] = set()
        self.most = most

    def encode(self, texts: list[list[str]]) -> list[tuple[bytes, bytes] | None]:
        """Ids of each text, given as stretches, by both tokenizers; None where tokens don't spell the text."""
        new = list(set(itertools.chain.from_iterable(texts)) - self.ids_a.keys())
        by_bpe = [e.ids for e in self.bpe.encode_batch_fast([f" {s}" for s in new], add_special_tokens=False)]
        spelled = self.bpe.decode_batch(by_bpe, skip_special_tokens=False)
        for s, a, back, b in zip(new, by_bpe, spelled, self.piece.encode(new, num_threads=1)):
            self.ids_a[s], self.ids_b[s] = array("I", a).tobytes(), array("I", b).tobytes()
            if back != f" {s}" or b"".join(map(self.bytes_b.__getitem__, b)) != f" {s}".encode():
                self.changed.add(s)
        found = [(b"".join(map(self.ids_a.__getitem__, parts)), b"".join(map(self.ids_b.__getitem__, parts)))
                 if parts and self.changed.isdisjoint(parts) else None for parts in texts]
        room = max(0, self.most - len(self.ids_a) + len(new))
        for s in [*new[room:], *(s for s in new[:room] if len(s) > 50)]:
            del self.ids_a[s], self.ids_b[s]
            self.changed.discard(s)
        return found

    def describe(self, texts: list[str | None]) -> list[dict]:
        """Groups and links of some texts, which are aligned as one."""
        encoded = self.encode([stretches(t) if t else [] for t in texts])
        own = [ids for ids in encoded if ids]
        n_a, n_b = (np.array([len(ids[side]) // 4 for ids in own], np.int64) for side in (0, 1))
        a, b = (np.frombuffer(b"".join(ids[side] for ids in own), "<u4").astype(np.int64) for side in (0, 1))
        more = align(np.cumsum(self.lengths_a[a]).tolist(), np.cumsum(self.lengths_b[b]).tolist())
        more_a, more_b = (np.array(m, np.int64).reshape(-1, 2) for m in more)
        opens_a, opens_b = np.ones(len(a), bool), np.ones(len(b), bool)
        opens_a[more_a[:, 0]], opens_b[more_b[:, 1]] = False, False
        first_a, first_b = np.flatnonzero(opens_a), np.flatnonzero(opens_b)
        doc_of = np.repeat(np.arange(len(own)), n_a)

        # All tokens in order of writing: of each group those of a, then those of b.
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + first_b[np.cumsum(opens_a) - 1]] = 2 * a + np.append(opens_a[1:], True)[: len(a)]
        order[np.arange(len(b)) + np.append(first_a, len(a))[np.cumsum(opens_b)]] = (
            2 * (self.size_a + b) + np.append(opens_b[1:], True)[: len(b)])

        at_a = np.concatenate([first_a, more_a[:, 0], more_b[:, 0]])
        at_b = np.concatenate([first_b, more_a[:, 1], more_b[:, 1]])
        size = self.size_a * self.size_b
        links, times = np.unique(doc_of[at_a] * size + a[at_a] * self.size_b + b[at_b], return_counts=True)
        groups = np.bincount(doc_of[first_a], minlength=len(own))
        cuts, written = np.searchsorted(links, np.arange(len(own) + 1) * size), np.concatenate([[0], np.cumsum(n_a + n_b)])
        rows = iter([{
            "n_a": int(n_a[k]), "n_b": int(n_b[k]), "n_groups": int(groups[k]), "n_links": int(n_a[k] + n_b[k] - groups[k]),
            "groups_sha256": hashlib.sha256("".join(map(self.written.__getitem__, order[written[k]:written[k + 1]].tolist()))[:-1]
                                            .encode()).hexdigest(),
            "links": links[cuts[k]:cuts[k + 1]] % size, "times": times[cuts[k]:cuts[k + 1]]} for k in range(len(own))])
        none = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": [], "times": []}
        return [next(rows) if ids else none for ids in encoded]


@functools.lru_cache(maxsize=1)
def _pairs(bpe_json: str, piece_model: bytes) -> TokenPairs:
    """One per worker process, kept from task to task."""
    return TokenPairs(bpe_json, piece_model)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """Token groups and links of each whole text between a byte-level BPE (a) and a sentencepiece tokenizer (b).

    The text is encoded after a blank, which ``b`` adds itself; strings of
    special tokens are plain text. Adds ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``groups_sha256`` (of the groups' ids, written as
    ``a1,a2|b1;a3|b2``), and the distinct ``links`` (the id of a times the size
    of b's vocabulary, plus the id of b) with their ``times``. Texts that are
    NULL, empty or changed by a tokenizer have no tokens: zeros, an empty string
    and empty lists. The text is dropped, and columns of the same names.
    """
    with open(bpe_path, encoding="utf-8") as bpe, open(piece_path, "rb") as piece:
        shared = docs.sparkSession.sparkContext.broadcast((bpe.read(), piece.read()))
    fields = {**{c: "bigint" for c in COUNTS}, "groups_sha256": "string", "links": "array<bigint>", "times": "array<bigint>"}
    kept = docs.select(*[c for c in docs.columns if c != text and c not in fields], F.col(text).alias("_text"))
    schema = StructType(kept.drop("_text").schema.fields + StructType.fromDDL(", ".join(map(" ".join, fields.items()))).fields)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, types = _pairs(*shared.value), [pa.int64()] * len(COUNTS) + [pa.string()] + [pa.list_(pa.int64())] * 2
        for batch in batches:
            at = 0
            for texts in chunks(value.as_py() for value in batch["_text"]):
                rows = pa.array(pairs.describe(texts), pa.struct(list(zip(fields, types))))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(texts)).columns[:-1], *rows.flatten()], schema.names)
                at += len(texts)

    return kept.mapInArrow(described, schema)


def add_agreement(aligned: DataFrame, size_b: int, *, heavy_share: float = 1e-5) -> DataFrame:
    """How well each document's links agree with the whole corpus, in place of the lists of links.

    A pair of ids counts as often as links join it in all documents. Adds
    ``n_best``, the links whose count is the highest of their id of b, and
    ``count_sum``, the sum of all links' counts. ``size_b`` is the size of b's
    vocabulary. Pairs with at least ``heavy_share`` of all links, of which
    there can't be more than its inverse, are broadcast; all others are too rare
    to fill one task and meet their documents in a shuffle.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("_l")).select(
        "_row", F.col("_l.links").alias("link"), F.col("_l.times").alias("times"))
    counted = stored(links.groupBy("link").agg(F.sum("times").alias("n")), "links")
    b = (F.col("link") % size_b).alias("b")
    most = counted.groupBy(b).agg(F.max("n").alias("most"))
    judged = counted.select("link", "n", b).join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    heavy = F.col("n") >= max(1, heavy_share * total)

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                         F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    with_heavy = links.join(F.broadcast(judged.filter(heavy)), "link", "left")
    rare = with_heavy.filter("n IS NULL").select("_row", "link", "times").join(judged.filter(~heavy), "link")
    sums = (summed(with_heavy.filter("n IS NOT NULL")).unionByName(summed(rare)).groupBy(F.col("_row").alias("_of"))
            .agg(F.sum("n_best").alias("_best"), F.sum("count_sum").alias("_sum")))
    kept = [c for c in aligned.columns if c not in ("links", "times", "n_best", "count_sum")]
    return (rows.join(sums, F.col("_row") == F.col("_of"), "left")
            .select(*kept, F.coalesce("_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("_sum", F.lit(0)).cast("long").alias("count_sum")))

"""Near-duplicate texts by 64-bit fingerprints that differ in a few bits.

Fingerprints are cut into a ring of segments, one more than the bits that may
differ. If two fingerprints are near, then from some segment on, the
differences summed over 1, 2, 3... segments never exceed the same share of the
permitted bits. Such a chain starts with an equal segment, has at most one
difference in the first two and at most two in the first three. Half segments
of the second and third that must then be equal, together with the first, form
the keys under which near fingerprints meet. Pairs that meet are held against
the whole chain before their distance is taken.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.graph import connected_components
from civitas.llm.text import small_batches, stored

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote of the bits of all shingle hashes (XXH64, seed 42), as a signed 64-bit number.

    Shingles are ``shingle`` successive words in ASCII lower case, repeats
    included; a shorter text is one shingle, and a text without words gives 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(shingle))) if len(found) >= shingle else [found]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, runs)], np.uint64)
    parts = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(parts[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", *, shingle: int = 4) -> DataFrame:
    """Add ``simhash`` (LONG), the fingerprint of each whole text; NULL counts as a text without words."""
    small_batches(docs)

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.withColumn("simhash", fingerprints(F.col(text)))


@dataclass(frozen=True)
class Chain:
    """Keys of one starting segment: bits that must be equal, and the budgets of the segments summed so far."""

    equal: int
    budgets: tuple[tuple[int, int], ...]


def chains(distance: int) -> list[Chain]:
    """All keys for fingerprints that differ in up to ``distance`` bits (2 to 7)."""
    count = distance + 1
    cuts = [i * BITS // count for i in range(count + 1)]
    mask = lambda low, high: (1 << high) - (1 << low)
    segments = [mask(low, high) for low, high in itertools.pairwise(cuts)]
    halves = [(mask(low, (low + high) // 2), mask((low + high) // 2, high)) for low, high in itertools.pairwise(cuts)]
    result = []
    for start in range(count):
        ring = [(start + i) % count for i in range(count)]
        budgets = tuple((sum(segments[k] for k in ring[: n + 1]), (n + 1) * distance // count) for n in range(1, count))
        second, third = halves[ring[1]], halves[ring[2]]
        # One difference in the second segment leaves one of its halves equal and
        # permits one in the third; none in the second permits any two in the third.
        equal = [second[0] | second[1], *(a | b for a in second for b in third)]
        result += [Chain(segments[start] | rest, budgets) for rest in equal]
    return result


def _linked(found: list[int], chain: Chain, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a bucket that are near each other, directly or through others."""
    links, left = [], found
    while left:
        reached, left = [left[0]], left[1:]
        while reached and left:
            one = reached.pop()
            near = [x for x in left if all(((x ^ one) & mask).bit_count() <= most for mask, most in chain.budgets)
                    and (x ^ one).bit_count() <= distance]
            if near:
                links += [(one, x) for x in near]
                reached += near
                gone = set(near)
                left = [x for x in left if x not in gone]
    return links


def near_links(fingerprints: DataFrame, *, distance: int = 4, block_rows: int = 2000) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``simhash`` values that differ in up to ``distance`` bits.

    Enough links are returned to connect all near fingerprints, not every pair.
    A bucket with more than ``block_rows`` fingerprints is split into blocks, and
    each pair of blocks is compared on its own, so no task gets a bucket whole.
    """
    all_chains = chains(distance)
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    keys = fingerprints.select("simhash", F.explode(F.array(*[
        F.struct(F.lit(i).alias("chain"), F.col("simhash").bitwiseAND(F.lit(signed(c.equal))).alias("part"))
        for i, c in enumerate(all_chains)])).alias("k")).select("simhash", "k.*")
    shared = (keys.groupBy("chain", "part").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("chain", "part", F.ceil(F.col("n") / block_rows).alias("blocks")))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks"))
    # Both sides grow with the texts, so neither is sent through the driver.
    blocks = (keys.join(shared.hint("merge"), ["chain", "part"])
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .groupBy("chain", "part", F.least("own", "other"), F.greatest("own", "other"))
              .agg(F.collect_list("simhash").alias("found")))

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(chain: pa.Array, found: pa.Array) -> pa.Array:
        to_long = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
        rows = [[{"a": to_long(a), "b": to_long(b)} for a, b in
                 _linked([x % (1 << BITS) for x in f], all_chains[c], distance)]
                for c, f in zip(chain.to_pylist(), found.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return blocks.select(F.explode(links("chain", "found")).alias("link")).select("link.*").distinct()


def near_duplicates(fingerprinted: DataFrame, doc_id: str = "doc_id", *, distance: int = 4) -> DataFrame:
    """One row per distinct ``simhash``, with its group of near duplicates.

    ``group`` is the smallest fingerprint reachable through links, and
    ``component_id`` the smallest id among its documents; ids that are NULL don't
    count, and a group without any other has a NULL ``component_id``. Equal texts
    share a fingerprint, so copies cost one row however many there are.
    """
    distinct = stored(fingerprinted.groupBy("simhash").agg(F.min(doc_id).alias("first_id")), "fingerprints")
    components = connected_components(near_links(distinct, distance=distance))
    grouped = (distinct.join(components.hint("merge"), distinct.simhash == components.node, "left")
               .select("simhash", F.coalesce("component", "simhash").alias("group"), "first_id"))
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return grouped.join(first.hint("merge"), "group").select("simhash", "group", "component_id")

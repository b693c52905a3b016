"""Text probabilities from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are rounded down to powers of ``BASE``. A count
of level q is stored by setting the bits of the pairs (n-gram, 1) to (n-gram, q);
it is read back by asking for level after level until one is missing. The
filter takes a few bits per n-gram, without the n-grams themselves, and is sent
to every worker. A pair's probability is mixed with that of the word alone.
Pairs for which the filter has no room keep their counts in a table, and a join
brings them to the texts, so that scores don't depend on the filter's size.

The filter consists of parts, built where each part's n-grams meet; larger
corpora have more of them. Exact counts of the words that make up at least a
fixed share of all tokens are sent along; the others are too rare for any of
them to fill a task, and the join brings their counts too.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import small_batches, stored

BASE, PROBES, BITS_PER_ITEM = 1.4, 6, 9
LEVELS = np.unique(np.ceil(BASE ** np.arange(200)))
START = np.uint64(1)
CHUNK_BYTES = 1_000_000

# Each byte's random number in ASCII lower case; word gaps have none. Byte 255
# occurs in no UTF-8 text and stands for the end of one.
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_FACTOR = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def _powers(factor: int, length: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(length, factor, np.uint64))


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and ends of some texts, and the place where each text starts.

    A word's hash is the polynomial of its bytes' numbers, taken from running
    sums over the whole buffer.
    """
    buffer = b"".join(part for t in texts for part in ((t or "").encode("utf-8", "surrogatepass"), b" \xff "))
    numbers = _BYTES[np.frombuffer(b" " + buffer, np.uint8)]
    length = 1 << (len(numbers) - 1).bit_length()
    gap = numbers == 0
    start, stop = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    sums = np.cumsum(numbers * _powers(_FACTOR, length)[: len(numbers)])
    words = (sums[stop] - sums[start]) * _powers(pow(_FACTOR, -1, 1 << 64), length)[start]
    words ^= words >> np.uint64(32)
    ends = np.flatnonzero(np.frombuffer(buffer, np.uint8)[start] == 255)
    return words, np.concatenate([[0], ends[:-1] + 1])


def chunks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in lists of a bounded total length, or of one text."""
    found, size = [], 0
    for text in texts:
        found.append(text)
        size += len(text or "")
        if size > CHUNK_BYTES:
            yield found
            found, size = [], 0
    if found:
        yield found


def pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One hash for each word with the word before it."""
    return (before * np.uint64(0x9E3779B97F4A7C15)) ^ (after + (before >> np.uint64(29)))


def _before(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each word; documents start at the places ``first``."""
    result = np.concatenate([[START], words[:-1]])
    result[first] = START
    return result


def _bits(grams: np.ndarray, level: np.ndarray | int, probe: int, sizes: np.ndarray) -> np.ndarray:
    """The place of one probe for each n-gram and level, below ``sizes``."""
    turn = np.atleast_1d(np.asarray(level, np.uint64)) * np.uint64(PROBES) + np.uint64(probe)
    mixed = grams + turn * np.uint64(0xD1B54A32D192ED03)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(29))) % sizes


def _about(levels: np.ndarray) -> np.ndarray:
    """The count that stands for each level: the middle of those rounded down to it, 0 for level 0."""
    upper = np.append(LEVELS[1:] - 1, LEVELS[-1])
    return np.concatenate([[0], (LEVELS + upper) / 2])[levels]


@dataclass
class CountFilter:
    """Parts of the filter, one after the other, and what the whole corpus sums up to.

    Pairs seen fewer than ``least`` times, a number for each part, are not in the filter.
    """

    bits: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    least: np.ndarray
    n_tokens: int
    n_words: int
    heavy: np.ndarray
    heavy_counts: np.ndarray

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """About how often each n-gram was seen; 0 if it isn't stored."""
        levels, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        part = (grams % np.uint64(len(self.sizes))).astype(np.int64)
        sizes, first = self.sizes[part], self.first[part]
        for level in range(len(LEVELS)):
            for probe in range(PROBES):
                place = _bits(grams[left], level, probe, sizes[left])
                held = self.bits[first[left] + (place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1
                left = left[held > 0]
            if not len(left):
                break
            levels[left] = level + 1
        return _about(levels)

    def left_out(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Whether each pair, for which the filter gave these counts, may have its count in the table."""
        return counts < self.least[(grams % np.uint64(len(self.sizes))).astype(np.int64)]

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Counts of the most frequent words, 0 for others."""
        if not len(self.heavy):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.heavy, words), len(self.heavy) - 1)
        return np.where(self.heavy[place] == words, self.heavy_counts[place], 0)


def count_ngrams(texts: DataFrame, text: str = "text", *, heavy_share: float = 1e-6,
                 filter_bytes: int = 400 << 20) -> DataFrame:
    """One row per part of the model: its share of the filter, exact word counts, and sums.

    All texts are counted; a NULL text is an end alone. The filter holds all words
    and pairs. If a part would exceed its share of ``filter_bytes``, its rarest
    pairs go to ``rest`` instead, with the counts the filter would give. ``rest``
    also has the exact counts of words that are less than ``heavy_share`` of all
    tokens; no more others can exist than its inverse.
    """
    small_batches(texts)
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * texts.rdd.getNumPartitions())

    def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(grams, kind="stable")
        grams, counts = grams[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
        return grams[first], np.add.reduceat(counts, first) if len(first) else counts

    def partial(texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        words, first = tokens(texts)
        for kind, grams in enumerate((words, pairs(_before(words, first), words))):
            grams, counts = np.unique(grams, return_counts=True)
            part = (grams % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            # Every part gets a row of words, if an empty one, and so learns of all tokens.
            rows = [(p, order[cuts[p]:cuts[p + 1]]) for p in range(parts) if kind == 0 or cuts[p] < cuts[p + 1]]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, _ in rows], pa.int64()), "kind": pa.array([kind] * len(rows), pa.int32()),
                "tokens": pa.array([0 if kind else len(words)] * len(rows), pa.int64()),
                "grams": pa.array([grams[i].tobytes() for _, i in rows], pa.binary()),
                "counts": pa.array([counts[i].astype(np.uint32).tobytes() for _, i in rows], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunks(value.as_py() for batch in batches for value in batch[0]):
            yield from partial(texts)

    def build(rows: pa.Table) -> pa.Table:
        merged = []
        for kind in (0, 1):
            own = rows.filter(pa.array(rows["kind"].to_numpy() == kind))
            merged.append(summed(np.frombuffer(b"".join(own["grams"].to_pylist()), np.uint64),
                                 np.frombuffer(b"".join(own["counts"].to_pylist()), np.uint32).astype(np.int64)))
        (words, n), (both, m) = merged
        level = lambda c: np.searchsorted(LEVELS, c, side="right")
        of_words, of_pairs, lowest = level(n), level(m), 0
        room = lambda: int(of_words.sum() + of_pairs[of_pairs > lowest].sum()) * BITS_PER_ITEM // 8 + 8
        while (size := room()) > filter_bytes // parts and lowest < of_pairs.max(initial=0):
            lowest += 1
        kept = of_pairs > lowest
        grams, levels = np.concatenate([words, both[kept]]), np.concatenate([of_words, of_pairs[kept]])
        bits = np.zeros(8 * size, bool)
        for q in range(int(levels.max(initial=0))):
            for probe in range(PROBES):
                bits[_bits(grams[levels > q], q, probe, np.uint64(8 * size))] = True
        top = n >= heavy_share * sum(rows["tokens"].to_pylist())
        other = ~top
        rest = pa.StructArray.from_arrays([np.concatenate([words[other], both[~kept]]).view(np.int64),
                                           np.concatenate([n[other], _about(of_pairs[~kept])]).astype(float)], ["gram", "n"])
        return pa.table({
            "part": rows["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()],
            "least": [float(LEVELS[lowest]) if lowest else 0.0], "n_tokens": [int(n.sum())], "n_words": [len(words)],
            "heavy": [words[top].tobytes()], "heavy_counts": [n[top].tobytes()],
            "rest": pa.ListArray.from_arrays(pa.array([0, len(rest)], pa.int32()), rest)})

    partials = texts.select(text).mapInArrow(count, "part bigint, kind int, tokens bigint, grams binary, counts binary")
    return stored(partials.groupBy("part").applyInArrow(
        build, "part bigint, bits binary, least double, n_tokens bigint, n_words bigint, heavy binary, heavy_counts binary, "
               "rest array<struct<gram: bigint, n: double>>"), "ngrams")


def load_filter(model: DataFrame) -> CountFilter:
    """Gather the filter and the frequent words, whose sizes ``count_ngrams`` bounds."""
    rows = model.select("part", "bits", "least", "n_tokens", "n_words", "heavy", "heavy_counts").toArrow()
    parts = max(1, len(rows))
    sizes, first, least, at = np.ones(parts, np.uint64), np.zeros(parts, np.int64), np.zeros(parts), 1
    for part, bits, lowest in zip(rows["part"].to_pylist(), rows["bits"], rows["least"].to_pylist()):
        sizes[part], first[part], least[part] = 8 * len(bits.as_buffer()), at, lowest
        at += len(bits.as_buffer())
    heavy = np.frombuffer(b"".join(rows["heavy"].to_pylist()), np.uint64)
    order = np.argsort(heavy)
    total = lambda name: sum(rows[name].to_pylist())
    # Byte 0 is empty, for a model without any text.
    return CountFilter(np.frombuffer(b"".join([b"\0", *rows["bits"].to_pylist()]), np.uint8), first, sizes, least, total("n_tokens"),
                       total("n_words"), heavy[order], np.frombuffer(b"".join(rows["heavy_counts"].to_pylist()), np.int64)[order])


def score_texts(docs: DataFrame, model: DataFrame, text: str = "text", *, pair_weight: float = 0.3) -> DataFrame:
    """Score each whole text; the text itself is dropped, other columns stay.

    Adds ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (word counts plus one, exact) and ``score``
    (words and pairs, rounded), both log10 probabilities. ``pair_weight``, below
    1, is the share of the pair's probability in the mix. A NULL text is an end.
    """
    small_batches(docs)
    counted = load_filter(model)
    shared = docs.sparkSession.sparkContext.broadcast(counted)
    total = counted.n_tokens + counted.n_words + 1

    def score_chunk(model: CountFilter, texts: list[str | None]) -> list[dict]:
        """Many documents at once, so that each level of the filter is asked once for all."""
        words, first = tokens(texts)
        distinct, place = np.unique(words, return_inverse=True)
        exact, about = model.exact(distinct)[place], model.counts(distinct)[place]
        alone = (about + 1) / total
        # A document's first word follows a start, of which there are as many as ends.
        seen = np.concatenate([about[-1:], about[:-1]])
        both, where = np.unique(pairs(_before(words, first), words), return_inverse=True)
        found = model.counts(both)
        away = model.left_out(both, found)
        found[away] = 0
        together = np.minimum(found[where], seen)
        chance = np.where(seen > 0, pair_weight * together / np.maximum(seen, 1) + (1 - pair_weight) * alone, alone)
        # By this share of itself, a pair's chance grows with each time that the table has it. Only known words form known pairs.
        gain = pair_weight / ((1 - pair_weight) * alone * np.maximum(seen, 1))
        sums = (np.add.reduceat(x, first).tolist() for x in
                (np.ones(len(words), np.int64), (exact > 0).astype(np.int64), np.log10((exact + 1) / total), np.log10(chance)))
        # Each word, with no gain, is followed by its pair.
        asked = np.stack([(exact == 0) & (about > 0), away[where] & (seen > 0) & (about > 0)], 1).ravel()
        grams = np.stack([words, both[where]], 1).ravel().view(np.int64)[asked]
        gains = np.stack([np.full(len(words), -1.0), gain], 1).ravel()[asked]
        cuts = np.concatenate([[0], np.cumsum(asked)])[2 * first[1:]]
        return [{"n": n, "known": known, "base": base, "score": score, "grams": own, "gains": by}
                for n, known, base, score, own, by in zip(*sums, np.split(grams, cuts), np.split(gains, cuts))]

    @F.arrow_udf("struct<n: bigint, known: bigint, base: double, score: double, grams: array<bigint>, gains: array<double>>")
    def scores(texts: pa.Array) -> pa.Array:
        rows = [row for chunk in chunks(value.as_py() for value in texts) for row in score_chunk(shared.value, chunk)]
        return pa.array(rows, pa.struct([("n", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                                         ("grams", pa.list_(pa.int64())), ("gains", pa.list_(pa.float64()))]))

    kept = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    scored = stored(docs.select(*kept, scores(F.col(text)).alias("_s"), F.monotonically_increasing_id().alias("_row")), "scores")
    # Words outside the list of frequent ones, and pairs outside the filter, meet their counts here.
    asked = (scored.select("_row", F.explode(F.arrays_zip("_s.grams", "_s.gains")).alias("a"))
             .groupBy("_row", F.col("a.grams").alias("asked"), F.col("a.gains").alias("gain")).agg(F.count(F.lit(1)).alias("times")))
    word = F.col("gain") < 0
    more = (asked.join(model.select(F.inline("rest")), F.col("asked") == F.col("gram")).groupBy(F.col("_row").alias("_of"))
            .agg(F.sum(F.when(word, F.col("times"))).alias("_known"),
                 F.sum(F.when(word, F.col("times") * F.log10(F.col("n") + 1))).alias("_base"),
                 F.sum(F.when(~word, F.col("times") * F.log10(F.col("gain") * F.col("n") + 1))).alias("_score")))
    return (scored.join(more, F.col("_row") == F.col("_of"), "left")
            .select(*kept, F.col("_s.n").alias("n_tokens"), (F.col("_s.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                    F.lit(counted.n_tokens).cast("long").alias("train_tokens"),
                    (F.col("_s.base") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
                    (F.col("_s.score") + F.coalesce("_score", F.lit(0.0))).alias("score")))

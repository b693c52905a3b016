"""URL rules looked up in a cascade of Bloom filters.

The first filter holds the listed keys, the second those other keys of the
corpus that the first one takes for listed, the third the listed keys that the
second one takes for such errors, and so on until no error is left. Since every
key that can be asked for was tried, answers are exact, though the filters take
a few bits a key and no page is joined with the list. Only a list too long to be
sent to all workers is joined instead, with the same verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import stored

BITS_PER_KEY, PROBES = 10, 7


def places(key: str, level: int, bits: int) -> list[int]:
    """The bits that a key sets in the filter of one level."""
    mixed = xxhash.xxh3_128_intdigest(key.encode(), level)
    first, step = mixed >> 64, (mixed & ((1 << 64) - 1)) | 1
    return [(first + i * step) % bits for i in range(PROBES)]


@dataclass
class Cascade:
    """Filters as arrays of bytes, first level first."""

    filters: list[np.ndarray] = field(default_factory=list)

    def holds(self, key: str, level: int) -> bool:
        bits = self.filters[level]
        return all(bits[p >> 3] >> (p & 7) & 1 for p in places(key, level, 8 * len(bits)))

    def __contains__(self, key: str) -> bool:
        for level in range(len(self.filters)):
            if not self.holds(key, level):
                return level % 2 == 1
        return len(self.filters) % 2 == 1


def _set_bits(level: int, size: int):
    """A function that gives the bits of each key in a filter of ``size`` bytes."""

    @F.arrow_udf("array<bigint>")
    def set_bits(keys: pa.Array) -> pa.Array:
        return pa.array([places(k.as_py(), level, 8 * size) for k in keys], pa.list_(pa.int64()))

    return set_bits


def _held(shared: Broadcast, level: int):
    """A function that tells which keys one level of a broadcast cascade holds."""

    @F.arrow_udf("boolean")
    def held(keys: pa.Array) -> pa.Array:
        return pa.array([shared.value.holds(k.as_py(), level) for k in keys], pa.bool_())

    return held


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells exactly which keys of ``universe`` are ``listed`` (both: distinct ``key``).

    Filters are sent to all workers and take about 20 bits for each listed key.
    """
    spark, cascade = universe.sparkSession, Cascade()
    inside, outside = stored(universe.join(listed, "key", "left_semi"), "inside"), universe.join(listed, "key", "left_anti")
    while count := inside.count():
        level, size = len(cascade.filters), 8 * max(1, count * BITS_PER_KEY // 64)
        # The driver gets whole words of the filter, so it never holds more than a few times its size.
        found = (inside.select(F.explode(_set_bits(level, size)("key")).alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("place"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("value")).toArrow())
        filled = np.zeros(size // 8, "<i8")
        filled[found["place"].to_numpy()] = found["value"].to_numpy()
        cascade.filters.append(filled.view(np.uint8))
        taken_for_listed = _held(spark.sparkContext.broadcast(cascade), level)
        inside, outside = stored(outside.filter(taken_for_listed("key")), "errors"), inside
    return cascade


def split_url(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of each URL; both are empty without a '://' or a URL."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), "://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def rule_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit: the host or a domain above it, with the start of the path; longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    keys = [(h, h + path[:n]) for h in hosts for n in lengths if n <= len(path)]
    return [key for h, key in sorted(keys, key=lambda x: (-len(x[1]), -len(x[0])))]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", *, otherwise: str = "allow",
               most_bytes: int = 256 << 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    ``rules`` has a ``host`` and ``path`` to fit, and a ``verdict``. A rule fits
    its host and all hosts below it, where the path starts with the rule's. The
    longest that fits decides; repeated rules with several verdicts take the
    smallest. Without one, ``rule`` is NULL and the verdict ``otherwise``, since
    the URL is on no list. Rows stay as they are. Rules whose filters would
    exceed ``most_bytes`` are joined with the distinct starts of URLs instead.
    """
    rules = rules.filter("host is not null and path is not null and verdict is not null")
    rules = rules.groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("n")).agg(F.min("verdict").alias("verdict"))
    lengths = sorted(r["n"] for r in rules.select("n").distinct().collect())
    verdicts = sorted(r["verdict"] for r in rules.select("verdict").distinct().collect())

    @F.arrow_udf("array<string>")
    def keys(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([rule_keys(h.as_py(), p.as_py(), lengths) for h, p in zip(hosts, paths)], pa.list_(pa.string()))

    split = split_url(pages, url)
    # Paths count only as far as the longest rule reaches, which leaves few distinct keys.
    start = F.substring("path", 1, max(lengths, default=0))
    starts = split.select("host", start.alias("path")).distinct()
    if rules.count() * BITS_PER_KEY // 8 > most_bytes:
        fitting = (starts.select(F.col("host").alias("_host"), F.col("path").alias("_start"), F.posexplode(keys("host", "path")).alias("at", "key"))
                   .join(rules.select("key", F.col("verdict").alias("_verdict")), "key")
                   .groupBy("_host", "_start").agg(F.min(F.struct("at", "_verdict", "key")).alias("_first")))
        return (split.join(fitting, (F.col("host") == F.col("_host")) & (start == F.col("_start")), "left")
                .withColumns({"rule": F.col("_first.key"), "verdict": F.coalesce("_first._verdict", F.lit(otherwise))})
                .drop("_host", "_start", "_first"))
    universe = stored(starts.select(F.explode(keys("host", "path")).alias("key")).distinct(), "url_keys")
    cascades = {v: build_cascade(rules.filter(F.col("verdict") == v).select("key").distinct(), universe) for v in verdicts}
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = []
        for host, path in zip(hosts, paths):
            fitting = ({"rule": key, "verdict": verdict} for key in rule_keys(host.as_py(), path.as_py(), lengths)
                       for verdict, listed in shared.value.items() if key in listed)
            rows.append(next(fitting, {"rule": None, "verdict": otherwise}))
        return pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    return (split.withColumn("_judged", judged("host", "path"))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged"))

"""Quality grades by ordinal regression on graded ratings.

One weighted sum of hashed text features places a document on a scale, and
ordered thresholds cut the scale into grades. The chance of a grade above a
threshold follows a logistic curve (the cumulative-link model), so grades that
lie far apart count as worse mistakes than neighbours.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import small_batches


def features(text: str | None, bits: int) -> np.ndarray:
    """Hashed distinct words in ASCII lower case, and their last three characters."""
    found = set((text or "").encode("utf-8", "surrogatepass").lower().split())
    found |= {b" " + word[-3:] for word in found}
    return np.unique(np.fromiter(map(zlib.crc32, found), np.uint32, len(found)) >> np.uint32(32 - bits))


@dataclass
class GradeModel:
    """``weights`` of the features, and the ascending ``thresholds`` between the grades 0, 1, 2..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """The chance of a grade above each threshold."""
        bits = len(self.weights).bit_length() - 1
        return _logistic(self.weights[features(text, bits)].sum() - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit(found: list[np.ndarray], grades: np.ndarray, grades_count: int, bits: int, steps: int, least_texts: int,
         decay: float, hold: float = 1.0) -> GradeModel:
    """Full-batch Adam on the log-likelihood; thresholds are a first one and the logarithms of the gaps after it."""
    common = np.bincount(np.concatenate(found), minlength=1 << bits) >= least_texts
    found = [f[common[f]] for f in found]
    places, sizes = np.concatenate(found).astype(np.int64), np.array([len(f) for f in found])
    first = np.cumsum(sizes) - sizes
    weights = np.zeros((1 << bits) + grades_count - 1)
    # Thresholds start where texts without known features get the grades' overall shares.
    share = (np.bincount(grades, minlength=grades_count) + 1) / (len(grades) + grades_count)
    start = np.log(np.cumsum(share)[:-1] / (1 - np.cumsum(share)[:-1]))
    usual = np.concatenate([start[:1], np.log(np.diff(start))])
    weights[1 << bits:] = usual
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        cuts = weights[1 << bits:]
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        scale = np.add.reduceat(np.append(weights[places], 0.0), first) * (sizes > 0)
        above = np.column_stack([np.ones(len(rows)), _logistic(scale[:, None] - thresholds), np.zeros(len(rows))])
        chance = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-12)
        slope = above * (1 - above)
        upper, lower = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_cut = np.array([-upper[grades == k + 1].sum() + lower[grades == k].sum() for k in range(grades_count - 1)])
        # A threshold moves with all gaps before it.
        by_cut = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(cuts[1:])])
        by_weight = np.bincount(places, np.repeat(upper - lower, sizes), 1 << bits)
        slope = np.concatenate([by_weight, by_cut]) / len(rows)
        # Thresholds hold on to their start, or short texts would lack the weight of common words.
        slope -= np.concatenate([decay * weights[: 1 << bits], hold * (cuts - usual)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    cuts = weights[1 << bits:]
    return GradeModel(weights[: 1 << bits], np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))


def fit_grades(rated: DataFrame, grades_count: int, text: str = "text", grade: str = "grade", *, most_texts: int = 10_000,
               bits: int = 18, steps: int = 100, least_texts: int = 20, decay: float = 3e-4) -> GradeModel:
    """Fit on a hash sample of about ``most_texts`` rated texts, or on all if there are fewer.

    ``grade`` runs from 0 to ``grades_count`` - 1; rows with a NULL text or another
    grade teach nothing. Features of fewer than ``least_texts`` texts are ignored.
    Without any rated text every grade is equally likely.
    """
    small_batches(rated)
    rows = rated.select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade")).filter(
        F.col("text").isNotNull() & F.col("grade").between(0, grades_count - 1))
    share = min(1.0, most_texts / max(1, rows.count()))

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), bits).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    found = sample.select(hashed("text").alias("found"), "grade").toArrow()
    if not found.num_rows:
        return GradeModel(np.zeros(1 << bits), -np.log(grades_count / np.arange(1, grades_count) - 1))
    return _fit([x.values.to_numpy() for x in found["found"]], found["grade"].to_numpy(), grades_count, bits, steps, least_texts, decay)


def grade_texts(docs: DataFrame, model: GradeModel, text: str = "text", *, least_chance: float = 0.7) -> DataFrame:
    """Add ``expected_grade``, ``top_chance`` (of the highest grade) and ``kept`` (it is at least ``least_chance``).

    A NULL text is graded like an empty one. Rows and other columns stay.
    """
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected: double, top: double>")
    def graded(texts: pa.Array) -> pa.Array:
        chances = [shared.value.above(t.as_py()) for t in texts]
        return pa.array([{"expected": float(c.sum()), "top": float(c[-1])} for c in chances],
                        pa.struct([("expected", pa.float64()), ("top", pa.float64())]))

    return (docs.withColumn("_graded", graded(F.col(text)))
            .withColumns({"expected_grade": F.col("_graded.expected"), "top_chance": F.col("_graded.top"),
                          "kept": F.col("_graded.top") >= least_chance}).drop("_graded"))

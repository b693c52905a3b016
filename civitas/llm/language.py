"""Language identification by a mixture of languages in each document.

Every language has a distribution over hashed letter trigrams. A document is
seen as a mixture: expectation-maximisation finds the share of each language
that makes its trigrams most likely. Languages enter the document's language
set one by one, largest share first, as long as the gain in log-likelihood
exceeds a penalty, so chance overlaps don't count as a second language.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from civitas.llm.text import small_batches

UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str, bits: int) -> np.ndarray:
    """Trigrams of the lower-cased letters, hashed to ``bits`` bits; each run of other characters is one blank."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64)
    letter[-1] = False
    start = np.zeros_like(letter)
    start[0] = True
    start[1:] = letter[:-1]
    start |= letter
    points = np.where(letter[start], points[start], np.uint32(32))
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    return (mixed >> np.uint32(32 - bits)).astype(np.int64)


@dataclass
class LanguageModel:
    """``likelihood[bin, language]``: how likely each language makes each trigram."""

    languages: list[str]
    likelihood: np.ndarray

    @property
    def bits(self) -> int:
        return len(self.likelihood).bit_length() - 1


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", *, texts_per_language: int = 4000,
                  max_languages: int = 400, bits: int = 15) -> LanguageModel:
    """Count trigrams of labelled texts per language.

    A language with more than ``texts_per_language`` labelled rows is
    represented by a hash sample of about that many; repeated texts count once.
    Rows with a NULL text or label teach nothing. The model's size is 2 to the
    power ``bits`` times the number of languages, which ``max_languages`` bounds: more labels
    than that raise an error, since they can't be language names.
    """
    small_batches(labelled)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    bins = 1 << bits
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(max_languages + 1).collect()}
    if len(sizes) > max_languages:
        raise ValueError(f"more than {max_languages} language labels")
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((bins, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()

    def count(batches):
        seen = {k: np.zeros(bins, np.int64) for k in languages}
        for batch in batches:
            for value, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                seen[name] += np.bincount(trigrams(value, bits), minlength=bins)
        for name, counts in seen.items():
            used = np.flatnonzero(counts > 0)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bin": used, "n": counts[used]})

    counted = (sample.coalesce(16).mapInArrow(count, "lang string, bin bigint, n bigint")
               .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((bins, len(languages)))
    column = np.searchsorted(np.array(languages, object), np.array(counted["lang"].to_pylist(), object))
    counts[counted["bin"].to_numpy(), column.astype(int)] = counted["n"].to_numpy()
    counts += 0.5
    return LanguageModel(languages, counts / counts.sum(axis=0))


def _shares(likelihood: np.ndarray, counts: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach."""
    total, share = counts.sum(), np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        new = share * ((counts / (likelihood @ share)) @ likelihood) / total
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(counts @ np.log(likelihood @ share))


def mixture(text: str | None, model: LanguageModel, penalty: float, steps: int) -> list[tuple[str, float]]:
    """The languages of one text with their shares, largest first; none without letters or a model."""
    found = trigrams(text, model.bits) if text and model.languages else ()
    if not len(found):
        return []
    counts = np.bincount(found)
    used = np.flatnonzero(counts > 0)
    likelihood, counts = model.likelihood[used], counts[used].astype(float)
    single = counts @ np.log(likelihood)
    all_shares, most = _shares(likelihood, counts, steps)
    order = np.argsort(-all_shares, kind="stable")
    # The first language is the likeliest one alone; the others follow by share.
    order = np.concatenate([[single.argmax()], order[order != single.argmax()]])
    chosen, share, reached = order[:1], np.ones(1), float(single.max())
    cost = penalty * np.log(counts.sum() + 1)
    while len(chosen) < len(order) and most - reached > cost:
        more = order[: len(chosen) + 1]
        new, value = _shares(likelihood[:, more], counts, steps)
        if value - reached <= cost:
            break
        chosen, share, reached = more, new, value
    return sorted(((model.languages[i], float(s)) for i, s in zip(chosen, share)), key=lambda x: (-x[1], x[0]))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", *, penalty: float = 12.0,
                       steps: int = 25) -> DataFrame:
    """Add ``lang_pred`` (the largest language), ``score`` (its share) and ``languages`` (all, with shares).

    ``penalty`` times the log of the number of trigrams is what a further
    language must gain in log-likelihood. A text that is NULL or has no letter,
    and any text when nothing was learned, gets 'und', 0 and no languages. Rows
    and other columns stay; columns with the new names are replaced.
    """
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def languages(texts: pa.Array) -> pa.Array:
        rows = [[{"lang": k, "share": s} for k, s in mixture(t.as_py(), shared.value, penalty, steps)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    return (docs.withColumn("languages", languages(F.col(text)))
            .withColumn("lang_pred", F.coalesce(F.get("languages", F.lit(0))["lang"], F.lit(UNKNOWN)))
            .withColumn("score", F.coalesce(F.least(F.get("languages", F.lit(0))["share"], F.lit(1.0)), F.lit(0.0))))

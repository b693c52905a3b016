"""Quality rules whose thresholds adapt to each language and source.

Each text is measured with built-in functions: how long its words are, and how
much of it is symbols, repeated lines or repeated passages. Mergeable quantile
sketches of every measure per language and source give the median and the
spread of the usual values; a text is kept while each of its measures lies
within a number of those spreads. A language or source with other habits thus
gets its own limits, where fixed cut-offs would reject it whole. Copies of a
text count once, and the narrower side of the median gives the spread, so that
junk on one side doesn't widen the limits that should reject it.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.llm.text import GAPS, spaced, stored, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each measure with the least spread it is judged by, so that a group in which
# nearly all texts agree still tolerates small deviations.
RATIOS: dict[str, tuple[str, float]] = {
    "chars_per_word": ("try_divide(word_chars, n_words)", 0.75),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.01),
    "repeated_lines": ("try_divide(n_dup_lines, n_words)", 0.02),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.03),
}
LANG, SOURCE, TEXT_HASH = "_lang", "_source", "_text_hash"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to a value that is computed once, however often ``then`` refers to it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _repeated_words(word_list: Column, window: int) -> Column:
    """Words that lie in a window of ``window`` words found at least twice in the list."""

    def windows(hashes: Column, found: Column, length: int = 1) -> Column:
        # Joins the hashes of neighbouring runs of words: of 1 and 1, 2 and 2, then of 4 and 1 words.
        if length == window:
            return F.slice(found, F.lit(1), F.size(hashes) - (window - 1))
        more = length if 2 * length <= window else 1
        after = F.slice(found if more > 1 else hashes, F.lit(length + 1), F.size(hashes) - length)
        return _let(F.zip_with(found, after, lambda run, following: F.xxhash64(run, following)),
                    lambda longer: windows(hashes, longer, length + more))

    def twins(ranked: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        same = F.filter(ranked, lambda x, i: (x["h"] == F.get(ranked, i - 1)["h"]) | (x["h"] == F.get(ranked, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        # Each place covers ``window`` words, less those that the place before it covers.
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                           lambda acc, i: F.struct((acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n"),
                                                   i.alias("last")))["n"]

    def repeats(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(_let(ranked, twins)))

    return _let(F.transform(word_list, lambda word: F.xxhash64(word)),
                lambda hashes: F.when(F.size(hashes) <= window, F.lit(0)).otherwise(_let(windows(hashes, hashes), repeats)))


def measure(docs: DataFrame, text: str = "text", *, symbols: str = "#*$%&|<>", window: int = 5) -> DataFrame:
    """Add the counts in ``COUNTS`` for each whole text, all LONG; a NULL text has no words.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters in
    ``symbols``, ``n_dup_lines`` lines with a word that equal an earlier line,
    and ``n_repeat_words`` words in windows of ``window`` words that occur twice.
    ``TEXT_HASH`` is added too, by which ``thresholds`` knows copies of a text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    other = "[^" + "".join(f"\\{c}" for c in symbols) + "]+"
    lines = F.filter(F.split(value, "\n"), lambda line: F.ltrim(line, F.lit(GAPS)) != "")
    return (docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.replace(spaced(value), F.lit(" "))).cast("long"),
                "n_symbols": F.length(F.regexp_replace(value, other, "")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_words"), window).cast("long"),
                TEXT_HASH: F.xxhash64(F.col(text))})
            .drop("_words", "_lines"))


def base_failed(least_words: int = 10, most_repeated_percent: int = 20) -> Column:
    """True for measured texts that are too short or mostly repetition, whatever their source."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source", *, spreads: float = 6.0,
               least_rows: int = 100) -> DataFrame:
    """Lowest and highest accepted value of each measure, one row per language and source.

    Only texts that pass the fixed base rules shape the limits, each distinct text
    once. Sketches of a language and source with fewer than ``least_rows`` such texts are replaced by
    the merged sketches of the language, and those of a rare language by the
    merged sketches of all. NULL is a language or source like any other.
    """
    usual = measured.select(F.col(lang).alias(LANG), F.col(source).alias(SOURCE), TEXT_HASH, *COUNTS).filter(~base_failed()).distinct()
    # Stored, since the limits use the sketches at three levels.
    groups = stored(usual.groupBy(LANG, SOURCE).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.expr(ratio)).alias(k) for k, (ratio, _) in RATIOS.items()]), "sketches")

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias(f"{prefix}n"),
                                         *[F.kll_merge_agg_double(k).alias(f"{prefix}{k}") for k in RATIOS])

    by_lang = merged([LANG], "lang_").withColumnRenamed(LANG, "_of")
    chosen = groups.join(by_lang, F.col(LANG).eqNullSafe(F.col("_of"))).crossJoin(merged([], "all_"))
    limits = []
    for k, (_, least) in RATIOS.items():
        sketch = (F.when(F.col("n") >= least_rows, F.col(k)).when(F.col("lang_n") >= least_rows, F.col(f"lang_{k}"))
                  .otherwise(F.col(f"all_{k}")))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        half = F.least(middle - low, high - middle)
        reach = half + spreads * F.greatest(2 * half, F.lit(least))
        limits += [F.round(middle - reach, 4).alias(f"{k}_low"), F.round(middle + reach, 4).alias(f"{k}_high")]
    return chosen.select(LANG, SOURCE, *limits)


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts; a group without limits is judged by the base rules only."""
    within = functools.reduce(operator.and_, [F.coalesce(F.expr(ratio).between(F.col(f"{k}_low"), F.col(f"{k}_high")), F.lit(True))
                                              for k, (ratio, _) in RATIOS.items()])
    joined = measured.drop("base_failed", "kept").join(
        limits, F.col(lang).eqNullSafe(F.col(LANG)) & F.col(source).eqNullSafe(F.col(SOURCE)), "left")
    return (joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within)
            .drop(*limits.columns, TEXT_HASH))

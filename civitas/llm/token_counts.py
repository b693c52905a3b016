"""Token counts of whole texts, exactly as a byte-level BPE tokenizer gives them.

Most words of a text are single entries of the vocabulary. Which entries the
tokenizer keeps whole is proved once for the vocabulary file: each is encoded
alone, and those that give one token are listed. A text is split into the
pieces between which tokens never reach; listed pieces count as one token, and
only the others are merged. A piece is merged the same way in every text, so
its count is remembered.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civitas.llm.text import stretches

# How byte-level BPE vocabularies split texts before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Later letters (beyond Latin, Greek and Cyrillic) may have other classes in the tokenizer's version of Unicode.
LAST_SURE = "ԯ"


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary's entries that, encoded alone, give one token: themselves."""
    size = tokenizer.get_vocab_size()
    entries = tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    found = tokenizer.encode_batch_fast(entries, add_special_tokens=False)
    return frozenset(entry for i, entry in enumerate(entries) if found[i].ids == [i])


class TokenCounter(dict):
    """The number of tokens of each stretch of text after a blank, kept for the first ``most`` short ones."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str], most: int = 500_000):
        self.tokenizer, self.whole, self.most = tokenizer, whole, most
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def pieces(self, text: str) -> int:
        """Whole tokens are counted, the other pieces merged."""
        if text and max(text) > LAST_SURE:
            return self.merged(text)
        return sum(1 if piece in self.whole else self.merged(piece) for piece in SPLIT.findall(text))

    def __missing__(self, stretch: str) -> int:
        count = self.pieces(f" {stretch}")
        if len(self) < self.most and len(stretch) < 50:
            self[stretch] = count
        return count

    def count(self, text: str) -> int:
        if any(token in text for token in self.special):
            return self.merged(text)
        first, *rest = stretches(text)
        return self.pieces(first) + sum(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str, whole: frozenset[str]) -> TokenCounter:
    """One counter per worker process, kept from task to task."""
    return TokenCounter(Tokenizer.from_str(tokenizer_json), whole)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", *, limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each whole text.

    ``tokenizer_path`` is a byte-level BPE tokenizer in JSON, read by the Spark
    driver. Strings of its special tokens inside a text count as those tokens;
    none are added. NULL and empty texts have no tokens. Columns of the same
    names are replaced, all others stay.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(Tokenizer.from_str(tokenizer_json))))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(*shared.value)
        return pa.array([counter.count(value.as_py() or "") for value in texts], pa.int64())

    return (docs.withColumns({"n_bytes": F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long"),
                              "n_tokens": tokens(F.col(text))})
            .withColumn("over_limit", F.col("n_tokens") > limit))

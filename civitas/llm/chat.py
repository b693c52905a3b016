"""Chat transcripts as training examples, one for each assistant turn.

An example is the conversation up to and including one reply, and only that
reply is trainable. Turns are written ``<|role|>text<|end|>``. Bars and
backslashes inside roles and texts get a backslash before them, so no text can
imitate a mark, and the original can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
BATCH_CHARS = 8_000_000
_TURN = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>((?:[^|\\]|\\.)*)<\|end\|>", re.DOTALL)


def escape(text: str | None) -> str:
    """The text with a backslash before each backslash and bar; empty for None."""
    return (text or "").replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def expand_replies(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per assistant turn: ``example`` (from 0), ``examples`` (of the conversation), ``formatted``, ``loss_start``, ``loss_end``.

    The loss span, in characters, covers the reply's text. Turns after the last
    reply, and conversations without one, become a last example with an empty
    span, so the output holds every turn. Turns are ordered by number, then role
    and text; NULL numbers come first, and a NULL role or text counts as empty.
    Each conversation is gathered in one task; examples are written in batches.
    """
    gathered = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                 F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))
    schema = gathered.select("conv_id").schema
    for name, kind in (("example", "integer"), ("examples", "integer"), ("formatted", "string"), ("loss_start", "long"), ("loss_end", "long")):
        schema = schema.add(name, kind)

    def spans(conversation: list[dict]) -> tuple[str, list[tuple[int, int, int]]]:
        """The whole conversation, and where each example ends and its loss span lies."""
        parts, at, found = [], 0, []
        for one in conversation:
            head, body = f"<|{escape(one['role'])}|>", escape(one["text"])
            parts.append(head + body + END)
            start, at = at + len(head), at + len(parts[-1])
            if one["role"] == "assistant":
                found.append((at, start, start + len(body)))
        if not found or found[-1][0] < at:
            found.append((at, at, at))
        return "".join(parts), found

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, size = ["conv_id", "example", "examples", "formatted", "loss_start", "loss_end"], [], 0
        kinds = [None, pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        for batch in batches:
            kinds[0] = batch.schema.field("conv_id").type
            for i in range(batch.num_rows):
                whole, found = spans(batch["turns"][i].as_py())
                for number, (end, start, stop) in enumerate(found):
                    rows.append((batch["conv_id"][i].as_py(), number, len(found), whole[:end], start, stop))
                    size += end
                    if size > BATCH_CHARS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return gathered.mapInArrow(expand, schema)


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from its examples alone.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` the texts under the loss spans, in order.
    """

    @F.arrow_udf("struct<n: bigint, turns: string>")
    def whole(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            turns = read_turns(text.as_py()) if text.is_valid else []
            rows.append({"n": len(turns), "turns": "".join(f"{role}\n{text}\n" for role, text in turns)})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("turns", pa.string())]))

    reply = F.substring(F.col("formatted"), F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int"))
    last = F.when(F.col("example") == F.col("examples") - 1, F.col("formatted"))
    read = examples.select("conv_id", "example", F.length("formatted").cast("long").alias("chars"), whole(last).alias("whole"),
                           F.regexp_replace(reply, r"(?s)\\(.)", "$1").alias("reply"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda x: x["reply"]), "")
    return (read.groupBy("conv_id").agg(F.max_by("whole", "example").alias("whole"), joined.alias("loss"), F.sum("chars").alias("chars"))
            .select("conv_id", F.col("whole.n").alias("n_turns"), F.sha2("whole.turns", 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.col("chars").alias("formatted_chars")))

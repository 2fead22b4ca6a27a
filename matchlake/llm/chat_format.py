"""Conversations as training examples, one for each assistant reply.

Every assistant turn becomes its own example: all turns before it are context
and only the text of that reply is trainable.  Turns after the last reply (or
all turns, if nobody replied) form a last example with nothing to train on, so
that the output always holds the whole conversation.  An example repeats the
turns before it, so the output grows with the square of a conversation's length.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings of this
and other common templates inside a role or text get a backslash after their
first character (one more if some stand there already), which is undone on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"\||s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\]"
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_READ = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
EXAMPLES = "example long, formatted string, train_start long, train_end long"


def escape(text: str) -> str:
    """Text without any control string."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _ESCAPED.sub(r"\1\2", text)


def expand(turns: list[tuple[str | None, str | None]]) -> Iterator[tuple[str, int, int]]:
    """Formatted text and trainable span (in code points) of each example; the span is empty if nothing is trained."""
    prefix, pending = "", False
    for role, text in turns:
        prefix += TURN + escape(role or "") + TEXT
        start = len(prefix)
        prefix += escape(text or "")
        stop = len(prefix)
        prefix += END
        pending = role != "assistant"
        if not pending:
            yield prefix, start, stop
    if pending:
        yield prefix, len(prefix), len(prefix)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted example."""
    return [(unescape(role), unescape(text)) for role, text in _READ.findall(formatted)]


def format_conversations(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per training example: the conversation, its number, its text and its trainable span.

    Turns are ordered by turn number (NULL first), then role and text; repeated
    rows stay.  A NULL role or text is written as an empty one.  Rows with a
    NULL id form one conversation.  Other columns are ignored.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                turns = [(t["role"], t["text"]) for t in batch["turns"][i].as_py()]
                for number, (formatted, start, stop) in enumerate(expand(turns)):
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].slice(i, 1), pa.array([number]), pa.array([formatted]), pa.array([start]), pa.array([stop])],
                        ["id", "example", "formatted", "train_start", "train_end"],
                    )

    grouped = conversations.groupBy(F.col(id_column).alias("id")).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text")))
        ).alias("turns")
    )
    kind = grouped.schema["id"].dataType.simpleString()
    return grouped.mapInArrow(examples, f"id {kind}, {EXAMPLES}").withColumnRenamed("id", id_column)


def _digests(examples: pa.Array) -> pa.Array:
    out = []
    for rows in examples.to_pylist():
        turns = read_turns(rows[-1]["formatted"])
        trained = "".join(unescape(r["formatted"][r["train_start"] : r["train_end"]]) for r in rows)
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        out.append({
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
            "loss_chars": len(trained),
            "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
            "formatted_chars": sum(len(r["formatted"]) for r in rows),
            "n_examples": len(rows),
        })
    return pa.array(out, pa.struct([
        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_examples", pa.int64()),
    ]))


def digest_examples(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read formatted examples back: turns and trained text of every conversation, as counts and digests."""
    read = F.arrow_udf(
        _digests,
        "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long,n_examples:long>",
    )
    rows = F.sort_array(F.collect_list(F.struct("example", "formatted", "train_start", "train_end")))
    return examples.groupBy(id_column).agg(rows.alias("rows")).select(id_column, read("rows").alias("d")).select(id_column, "d.*")

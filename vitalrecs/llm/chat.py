"""Chat formatting: a state machine over roles driven by a declarative template.

A ``ChatTemplate`` says how a turn is marked, which role may follow which, and
which roles' texts a model is trained on. Formatting a conversation gives its
text as segments, each flagged as counting towards the loss or not, and tells
whether the order of turns is valid. Conversations with an invalid order are
formatted all the same, so a caller can inspect or drop them.

Control marks start with ``<|``. Inside roles and texts a backslash is put
between the two characters (one more if there are some already), so a text
can never forge a mark and ``parse`` restores it exactly.

Null roles and texts are empty. Turns are ordered by turn number (nulls last),
then role and text; repeated rows are turns of their own. Rows without a
conversation id form one conversation whose id is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPE = re.compile(r"<(\\*)\|")
_UNESCAPE = re.compile(r"<\\(\\*)\|")
DIGESTS = pa.schema([
    ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, allowed successions of roles, and the roles trained on."""

    open_turn: str = "<|turn|>"
    open_text: str = "<|text|>"
    close_turn: str = "<|end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


def segments(turns: list[tuple[str, str]], template: ChatTemplate) -> tuple[list[tuple[str, bool]], bool]:
    """The conversation as (text, counts towards the loss) pieces, and whether its order is valid."""
    state, valid, out = "", True, []
    for role, text in turns:
        valid = valid and role in template.follows.get(state, ())
        out.append((template.open_turn + escape(role) + template.open_text, False))
        out.append((escape(text), role in template.trained))
        out.append((template.close_turn, False))
        state = role
    return out, valid and state in template.final


def parse(formatted: str, template: ChatTemplate) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in formatted.split(template.open_turn)[1:]:
        role, _, rest = part.partition(template.open_text)
        turns.append((unescape(role), unescape(rest[: rest.rindex(template.close_turn)])))
    return turns


def format_conversations(
    rows: DataFrame, template: ChatTemplate | None = None, id_column: str = "conv_id"
) -> DataFrame:
    """One row per conversation: ``formatted``, its loss spans and ``valid``.

    ``loss_spans`` lists ``[start, end)`` character positions of the formatted
    text that count towards the loss, one span for each turn of a trained role.
    """
    template = template or ChatTemplate()
    empty = F.lit("")
    turn = F.struct(
        F.col("turn").isNull().alias("late"), F.col("turn").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    grouped = rows.groupBy(F.col(id_column).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, checks = [], [], []
            for turns in batch.column("turns"):
                parts, valid = segments([(t["role"], t["text"]) for t in turns.as_py()], template)
                at, marked = 0, []
                for part, trained in parts:
                    if trained:
                        marked.append([at, at + len(part)])
                    at += len(part)
                texts.append("".join(part for part, _ in parts))
                spans.append(marked)
                checks.append(valid)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(checks, pa.bool_())],
                names=["conv_id", "formatted", "loss_spans", "valid"],
            )

    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(
        form, f"conv_id {kind}, formatted string, loss_spans array<array<long>>, valid boolean"
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What can be read back from formatted conversations: turns and trained text, as digests."""
    template = template or ChatTemplate()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, spans in zip(batch.column("formatted"), batch.column("loss_spans"), strict=True):
                text = value.as_py()
                turns = parse(text, template)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                trained = "".join(unescape(text[start:end]) for start, end in spans.as_py())
                out.append({
                    "n_turns": len(turns), "turns_sha256": sha256(said.encode()).hexdigest(),
                    "loss_chars": len(trained), "loss_sha256": sha256(trained.encode()).hexdigest(),
                    "formatted_chars": len(text),
                })
            digests = pa.Table.from_pylist(out, schema=DIGESTS)
            digests = digests.add_column(0, "conv_id", batch.column("conv_id"))
            yield from digests.append_column("valid", batch.column("valid")).combine_chunks().to_batches()

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        read,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long, valid boolean",
    )

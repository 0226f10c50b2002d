"""Format conversations for fine-tuning, with per-turn spans and a loss mask.

The chat template is a black box: any function from turns to text. Each prefix of a conversation is rendered
in order, and the text appended to the previous rendering is the new turn. If the earlier text changes, the
template has rewritten the history, as happens with templates that strip the reasoning from earlier answers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from casemill.llm.columns import null_to_empty
from casemill.operators.joins import LookupTable
from casemill.operators.ordering import running_sums

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Rendering every prefix is quadratic, so a conversation is formatted in parts of about this many turns or characters.
TURNS_PER_PART = 256
CHARS_PER_PART = 1 << 20

EXAMPLE_FIELDS = """
    part long, example int, rewrites_history boolean, text string,
    turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean>>
"""

_PROBE_TEXT = "\N{OBJECT REPLACEMENT CHARACTER}0123456789\N{REPLACEMENT CHARACTER}"


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML. Roles and texts are escaped so they cannot be mistaken for turn markers."""
    return "".join(
        f"{TURN_START}{escape_role(role)}\n{escape(text)}{TURN_END}\n"
        for role, text in turns
    )


def escape(text: str) -> str:
    """Insert a backslash inside every ``<|``, including occurrences that are already escaped."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def escape_role(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A").replace("<", "%3C")


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of ``chatml`` back into the original turns."""
    blocks = (
        block.removesuffix(f"{TURN_END}\n").split("\n", 1)
        for block in formatted.split(TURN_START)[1:]
    )
    return [(unquote(role), unescape(text)) for role, text in blocks]


class TurnSpan(NamedTuple):
    """Offsets of a turn (including its markers) and of its text, in code points with exclusive ends."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    in_loss: bool


def render_incrementally(
    turns: Sequence[Turn],
    template: Template,
    loss_roles: Sequence[str] = ("assistant",),
) -> Iterator[tuple[str, list[TurnSpan]]]:
    """Yield training examples with exactly one span per turn, starting a new example at each history rewrite.

    The example preceding a rewrite is emitted unchanged, so each turn is trained on in its original form.
    A turn's text is located by rendering the turn again with a probe string in place of the text.
    """
    previous, spans = "", []
    for index, (role, _) in enumerate(turns):
        rendered = template(turns[: index + 1])
        start = len(previous)
        if not rendered.startswith(previous):
            yield previous, spans
            start = len(commonprefix([previous, rendered]))
            spans = []
        prefix, _, suffix = template([*turns[:index], (role, _PROBE_TEXT)]).rpartition(
            _PROBE_TEXT
        )
        text_start = max(
            start,
            len(
                prefix
                if rendered.startswith(prefix)
                else commonprefix([prefix, rendered])
            ),
        )
        text_end = len(rendered) - len(
            commonprefix([suffix[::-1], rendered[text_start:][::-1]])
        )
        spans.append(
            TurnSpan(
                role, start, len(rendered), text_start, text_end, role in loss_roles
            )
        )
        previous = rendered
    yield previous, spans


def format_conversations(
    turns: DataFrame,
    template: Template = chatml,
    loss_roles: Sequence[str] = ("assistant",),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per training example, with the conversation id, the ``EXAMPLE_FIELDS`` and ``is_split``.

    Turns are ordered by turn number (nulls last), then by role and text. A null role or text is treated as
    empty, duplicate rows are kept as separate turns, and rows with a null id form one conversation. Other
    columns are ignored. A conversation larger than one part is flagged ``is_split`` and formatted as
    consecutive parts in separate tasks; no turn is truncated or dropped. ``example`` is the number of
    history rewrites so far within the part.
    """
    turns_df = turns.select(
        F.col(id_column).alias("id"),
        F.struct(
            F.col(turn_column).isNull().alias("unnumbered"),
            F.col(turn_column).alias("number"),
            F.make_valid_utf8(null_to_empty(role_column)).alias("role"),
            F.make_valid_utf8(null_to_empty(text_column)).alias("text"),
        ).alias("turn"),
    )
    schema = StructType(
        [*turns.select(id_column).schema, *StructType.fromDDL(EXAMPLE_FIELDS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                examples = []
                for row in batch.slice(offset, 256).to_pylist():
                    rendered = list(
                        render_incrementally(
                            list(zip(row["roles"], row["texts"])), template, loss_roles
                        )
                    )
                    key = row["id"], row["part"]
                    examples += [
                        (*key, index, len(rendered) > 1, *example)
                        for index, example in enumerate(rendered)
                    ]
                yield pa.record_batch(list(zip(*examples)), schema=arrow_schema)

    def format_parts(df: DataFrame, is_split: bool) -> DataFrame:
        parts_df = df.groupBy("id", "part").agg(
            F.sort_array(F.collect_list("turn")).alias("turns")
        )
        parts_df = parts_df.select(
            "id",
            "part",
            F.col("turns.role").alias("roles"),
            F.col("turns.text").alias("texts"),
        )
        return parts_df.mapInArrow(render_batches, schema).withColumn(
            "is_split", F.lit(is_split)
        )

    weight = F.greatest(F.length("turn.text"), F.lit(CHARS_PER_PART // turns_per_part))
    totals_df = turns_df.groupBy("id").agg(F.sum(weight).alias("total"))
    oversized_lookup = LookupTable(
        totals_df.where(F.col("total") > CHARS_PER_PART), ["id"]
    )
    if oversized_lookup.entries.isEmpty():
        return format_parts(turns_df.withColumn("part", F.lit(0)), is_split=False)

    turns_df = oversized_lookup.attach(turns_df)
    unsplit_df = turns_df.where(F.isnull("total")).withColumn("part", F.lit(0))
    split_df = running_sums(
        turns_df.dropna(subset="total"), ["turn"], {"so_far": weight}, by=["id"]
    )
    split_df = split_df.withColumn(
        "part", F.floor((F.col("so_far") - weight) / CHARS_PER_PART)
    )
    return format_parts(unsplit_df, is_split=False).union(
        format_parts(split_df, is_split=True)
    )

"""Formatting conversations for training, with the exact place of every turn and of every text to learn.

The chat template is a black box: a function from turns to one string. Each conversation is rendered turn by
turn, and what a rendering adds to the one before it is the new turn's span. Rendering the turn once more with
another text shows where in the span its text stands.

Some templates change earlier turns when a new one is added, for example by dropping old reasoning. Such a turn
starts a new sample that holds the whole new rendering, so every learned text has the context that the template
gives it, and no text is learned twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Turn = tuple[str, str]  # role and text
LEARNED = ("assistant",)
PROBE = "\ue0f5"  # a private character, which stands for a turn's text
TURNS_DDL = "conv_id long, place long, sample int, role string, piece string, text_start int, text_end int, learned boolean"
DIGESTS_DDL = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    ``render`` turns (role, text) pairs into one string. ``restore`` gives a text back as it was before the
    template escaped it. ``memory`` is the number of earlier turns (1 or more) on which the writing of a turn
    depends; None means all of them, which takes time with the square of a conversation's length.
    """
    render: Callable[[list[Turn]], str]
    restore: Callable[[str], str] = str
    memory: int | None = None


CONTROL = re.compile(r"(\\*)(### |</turn>)")
ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")


def render_marked(turns: list[Turn]) -> str:
    r"""Turns between control strings: ``### role: text </turn>``, one after another.

    A control string inside a role or text gets a backslash in front, after those it has already.
    """
    return "".join(f"### {CONTROL.sub(r'\\\1\2', role)}: {CONTROL.sub(r'\\\1\2', text)} </turn>\n" for role, text in turns)


MARKED = Template(render_marked, restore=lambda written: ESCAPED.sub(r"\1", written), memory=1)


def place_turn(template: Template, before: list[Turn], turn: Turn) -> tuple[str, bool, int, int]:
    """What ``turn`` adds after ``before``; whether that rewrites earlier turns; start and end of its text in it."""
    earlier = template.render(before) if before else ""
    now = template.render([*before, turn])
    probed = template.render([*before, (turn[0], PROBE)])
    rewrites = not now.startswith(earlier)
    if rewrites and len(before) == template.memory:
        raise ValueError("this template rewrites earlier turns, so its memory must be None")
    start = probed.rfind(PROBE)
    after = len(probed) - start - 1
    if start < 0 or now[:start] != probed[:start] or len(now) < start + after or now[len(now) - after:] != probed[start + 1:]:
        raise ValueError(f"the template doesn't write the text of a turn by {turn[0]!r} in one piece")
    begin = 0 if rewrites else len(earlier)
    return now[begin:], rewrites, start - begin, len(now) - after - begin


def format_turns(conversations: DataFrame, template: Template = MARKED, learned: tuple[str, ...] = LEARNED) -> DataFrame:
    """One row for each turn of ``conversations`` (``conv_id`` long, ``turn``, ``role``, ``text``), in order.

    ``place`` counts a conversation's turns from 1, and ``piece`` is what the turn adds to the formatted text of
    its ``sample``. The turn's text stands in the piece from ``text_start`` to ``text_end`` (in characters, end
    exclusive) and is to be learned where ``learned`` is true, for the roles given.

    Turns are ordered by ``turn``, those without a number last; equal numbers by role and text. Null roles and
    texts count as empty. Rows with a null id are a conversation of their own. Extra columns are ignored. A
    conversation's rows pass through one task one by one, which remembers only the template's ``memory``.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    schema = to_arrow_schema(StructType.fromDDL(TURNS_DDL))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, place, sample = object(), [], 0, 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if conv_id != current:
                    current, before, place, sample = conv_id, [], 0, 0
                piece, rewrites, start, end = place_turn(template, before, (role, text))
                place, sample = place + 1, sample + rewrites
                before.append((role, text))
                if template.memory:
                    del before[:-template.memory]
                out.append((conv_id, place, sample, role, piece, start, end, role in learned))
            yield _batch(out, schema)

    return ordered.select("conv_id", "role", "text").mapInArrow(run, TURNS_DDL)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, schema)], schema=schema)


def training_samples(turns: DataFrame) -> DataFrame:
    """``conv_id, sample, text, learned``: the samples that :func:`format_turns` gives, each as one text.

    ``learned`` lists the ``start`` and ``end`` of the texts to learn, in characters of the whole sample.
    """
    sample = Window.partitionBy("conv_id", "sample").orderBy("place")
    begin = F.sum(F.length("piece")).over(sample) - F.length("piece")
    span = F.struct((begin + F.col("text_start")).alias("start"), (begin + F.col("text_end")).alias("end"))
    return turns.select("*", F.when(F.col("learned"), span).alias("span")).groupBy("conv_id", "sample").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda p: p["piece"]), "").alias("text"),
        F.array_sort(F.collect_list("span")).alias("learned"))


def turn_digests(turns: DataFrame, template: Template = MARKED) -> DataFrame:
    """What each formatted conversation says, read back from its pieces, to compare with its source.

    ``turns_sha256`` covers the role and the restored text of every turn, each followed by a line feed, and
    ``loss_sha256`` the restored texts to learn with nothing between, which have ``loss_chars`` characters.
    ``turns`` must come straight from :func:`format_turns`, in its order; no conversation is held as a whole.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGESTS_DDL))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, said, loss, counts = object(), sha256(), sha256(), [0, 0, 0]

        def digest() -> tuple:
            return current, counts[0], said.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            out = []
            for conv_id, role, piece, start, end, learned in zip(*[column.to_pylist() for column in batch.columns]):
                if conv_id != current:
                    if counts[0]:
                        out.append(digest())
                    current, said, loss, counts = conv_id, sha256(), sha256(), [0, 0, 0]
                text = template.restore(piece[start:end])
                said.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
                counts[2] += len(piece)
                if learned:
                    loss.update(text.encode())
                    counts[1] += len(text)
            yield _batch(out, schema)
        if counts[0]:
            yield _batch([digest()], schema)

    return turns.select("conv_id", "role", "piece", "text_start", "text_end", "learned").mapInArrow(run, DIGESTS_DDL)

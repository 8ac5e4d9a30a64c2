"""Render canonical turns as training text with a loss mask, and parse them back, using only built-in Spark functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import (
    as_column,
    with_pushdown_barrier,
    coalesce_to_empty_string,
)
from liftcast.llm.chat_layouts import LAYOUTS, Layouts, with_canonical_turns
from liftcast.llm.execution import make_temp_column_name

_ESCAPE_CHAR = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    control token (the three delimiters and the ``reserved`` strings). This prevents text from injecting a turn, and
    unescaping is lossless.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        forbidden_chars = {_ESCAPE_CHAR, *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2
            or token[0] == _ESCAPE_CHAR
            or forbidden_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and first characters used only there"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def segments(self, turns: Column | str) -> Column:
        """Render turns as an array of ``text`` and ``loss`` structs. ``loss`` is true for the trained role's text."""

        def build_segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.turn_start),
                self._escaped(turn["role"]),
                F.lit(self.role_end),
            )
            body = build_segment(
                self._escaped(turn["text"]), turn["role"].eqNullSafe(self.trained_role)
            )
            return F.array(
                build_segment(header, F.lit(False)),
                body,
                build_segment(F.lit(self.turn_end), F.lit(False)),
            )

        return F.flatten(F.transform(turns, render_turn))

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into its original turns."""
        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        role_text_pairs = F.transform(
            turns,
            lambda turn: F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
            ),
        )
        return F.transform(
            role_text_pairs,
            lambda pair: F.struct(
                _unescape(pair[0]).alias("role"), _unescape(pair[1]).alias("text")
            ),
        )

    def _escaped(self, text: Column) -> Column:
        text = F.replace(
            coalesce_to_empty_string(text), F.lit(_ESCAPE_CHAR), F.lit(2 * _ESCAPE_CHAR)
        )
        for token in self.controls:
            text = F.replace(
                text, F.lit(token), F.lit(token[0] + _ESCAPE_CHAR + token[1:])
            )
        return text


def format_chats(
    df: DataFrame,
    record: Column | str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Apply ``with_canonical_turns``, then add or replace ``segments`` and their concatenated text, ``formatted``.

    Both are null for records with a ``problem``. Empty turns are rendered normally, as are struct-typed turns of
    any length. Duplicate records each produce a row, and empty input produces empty output.
    """
    return _render_template(with_canonical_turns(df, record, layouts), template)


def format_turns(
    df: DataFrame,
    record: Column | str | None = None,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Like ``format_chats``, but return one row per turn with its ``position``, or one row if a record has no turns.

    ``record`` defaults to the row's ``role`` and ``text`` columns, with nulls treated as empty. Concatenating the
    formatted turns in order gives the full conversation. No shuffle or aggregation is needed, so conversation sizes
    can be arbitrarily skewed.
    """
    if record is None:
        record = F.struct(
            coalesce_to_empty_string("role").alias("role"),
            coalesce_to_empty_string("text").alias("text"),
        )
    canonical_df = with_canonical_turns(df, record, layouts)
    position_col = make_temp_column_name()
    turn_col = make_temp_column_name()
    exploded_df = canonical_df.select(
        "*", F.posexplode_outer("turns").alias(position_col, turn_col)
    )
    exploded_df = exploded_df.withColumns(
        {
            "position": F.col(position_col),
            "turns": F.when(F.isnotnull(turn_col), F.array(turn_col)),
        }
    )
    return _render_template(exploded_df.drop(position_col, turn_col), template)


def extract_loss_text(segments: Column | str) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated in order."""
    return _unescape(
        F.array_join(
            F.filter(as_column(segments), lambda segment: segment["loss"])["text"], ""
        )
    )


def _render_template(canonical_df: DataFrame, template: ChatTemplate) -> DataFrame:
    rendered_df = canonical_df.withColumn(
        "segments", with_pushdown_barrier(template.segments("turns"))
    )
    return rendered_df.withColumn("formatted", F.array_join("segments.text", ""))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"(?s){re.escape(_ESCAPE_CHAR)}(.)", "$1")

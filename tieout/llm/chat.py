"""Conversations as training text with loss flags, using built-in functions only.

The input has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
ignored. A null role or text is empty. Rows that tie in ``turn`` follow each other by role and text,
null turns come last, repeated rows are repeated turns, and null ids form one conversation.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tieout.operators.joins import lookup

TURNS_PER_PART = 256


def _default_role_transitions() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, which text is learnt, and which orders of roles are valid.

    A turn is ``opening``, role, ``after_role``, text, ``closing`` and ``separator``. ``moves`` maps
    each state and role to the next state; its first state is the initial one.

    Inside roles and texts a backslash is doubled, and the n-th control string (the three markers,
    then ``reserved``) becomes a backslash and the digit n. No text can thus pose as a turn.
    """

    opening: str = "<turn>"
    after_role: str = "<says>"
    closing: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    moves: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_role_transitions
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        controls = self.controls
        if len(controls) > 9 or not all(
            re.fullmatch(r"[^\d\\][^\\]*", mark) for mark in controls
        ):
            raise ValueError(
                "use up to nine control strings, without backslash or leading digit"
            )
        tails = tuple(mark[cut:] for mark in controls for cut in range(1, len(mark)))
        nested = any(one in other for one, other in permutations(controls, 2))
        if nested or any(mark.startswith(tails) for mark in controls):
            raise ValueError("control strings must not be able to overlap")
        if any(set(moves.values()) - set(self.moves) for moves in self.moves.values()):
            raise ValueError("every move must lead to a listed state")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.after_role, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for code, control in enumerate(self.controls, start=1):
            text = replace(text, lit(control), lit(f"\\{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        def restore(stretch: Column) -> Column:
            for code, control in enumerate(self.controls, start=1):
                stretch = replace(stretch, lit(f"\\{code}"), lit(control))
            return stretch

        return array_join(transform(split(text, r"\\\\"), restore), "\\")

    def segments(self, turn: Column) -> Column:
        """One turn as segments of ``text`` with a ``loss`` flag each."""
        learnt = turn["role"].isin(list(self.learnt_roles))
        never = lit(False)
        header = concat(
            lit(self.opening), self.escape(turn["role"]), lit(self.after_role)
        )
        parts = [
            (header, never),
            (self.escape(turn["text"]), learnt),
            (lit(self.closing), learnt if self.learn_closing else never),
            (lit(self.separator), never),
        ]
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """The turns (``role``, ``text``) that a formatted text was made from."""

        def turn(written: Column) -> Column:
            header = substring_index(written, self.after_role, 1)
            role = substring_index(header, self.opening, -1)
            text = substring_index(written, self.after_role, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        written = split(formatted, re.escape(self.closing + self.separator))
        return transform(F.filter(written, lambda text: text != ""), turn)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Each conversation's ``segments`` and ``text``, with the verdict of `check_turn_order`.

    A row is one ``part`` of ``part_turns`` turn numbers, so that no task has to hold all of a huge
    conversation; its parts in order make up the whole. Invalid conversations are formatted too.
    """
    parts = _group_turns_into_parts(turns, part_turns, "role", "text").select(
        "key", "part", flatten(transform("turns", template.segments)).alias("segments")
    )
    verdicts = check_turn_order(turns, template, part_turns).withColumn(
        "key", struct("conv_id")
    )
    text = array_join("segments.text", "").alias("text")
    judged = lookup(parts, verdicts, ["key"])
    return judged.select("conv_id", "part", "segments", text, "valid", "complete")


def check_turn_order(
    turns: DataFrame, template: ChatTemplate, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Per conversation: ``valid`` if all moves are allowed, ``complete`` in a final state.

    Each part is run from every state at once, and only those small tables are chained.
    """
    states = list(template.moves)
    failed = len(states)
    final = [states.index(name) for name in template.final_states]

    def move(state: Column, role: Column) -> Column:
        allowed = [
            when((state == states.index(origin)) & (role == name), states.index(target))
            for origin, moves in template.moves.items()
            for name, target in moves.items()
        ]
        return coalesce(*allowed, lit(failed))

    ends = transform(
        sequence(lit(0), lit(failed)),
        lambda state: aggregate("turns.role", state, move),
    )
    chained = aggregate(
        sort_array(collect_list(struct("part", "ends"))),
        lit(0),
        lambda state, part: part["ends"][state],
    )
    return (
        _group_turns_into_parts(turns, part_turns, "role")
        .withColumn("ends", ends)
        .groupBy("key.conv_id")
        .agg(chained.alias("state"))
        .select(
            "conv_id",
            (col("state") != failed).alias("valid"),
            col("state").isin(final).alias("complete"),
        )
    )


def _group_turns_into_parts(
    turns: DataFrame, part_turns: int, *fields: str
) -> DataFrame:
    """The sorted ``turns`` of each ``part``. ``key`` wraps the id, so that null joins too."""
    numbered = turns.selectExpr(
        "struct(conv_id) AS key",
        f"ifnull(turn, {2**63 - 1}) AS turn",
        *(f"ifnull({name}, '') AS {name}" for name in fields),
    )
    return numbered.groupBy("key", expr(f"turn DIV {part_turns}").alias("part")).agg(
        sort_array(collect_list(struct("turn", *fields))).alias("turns")
    )

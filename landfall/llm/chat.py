"""Formatting conversations for training, from a declarative template, with Spark SQL functions only.

A template names the control strings around a turn, the roles whose texts are
learned, and the allowed order of roles as a finite-state machine. The output
is a list of text segments, each with a flag that says whether the loss covers
it. Control strings inside roles and texts are escaped, so that the output can
be read back without loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"


@dataclass(frozen=True)
class Template:
    """A turn is written ``begin`` role ``middle`` text ``end``.

    A control string's first character must not occur again in any control
    string. ``order`` maps a state and a role to the next state; whatever it
    doesn't list leads to the state ``invalid`` for good.
    """

    begin: str
    middle: str
    end: str
    learned: tuple[str, ...]
    order: tuple[tuple[str, str, str], ...]

    def _inner(self) -> str:
        """Pattern of any control string after its first character."""
        return "|".join(re.escape(c[1:]) for c in (self.begin, self.middle, self.end))

    def _first(self) -> str:
        return "[" + "".join(re.escape(c) for c in sorted({c[0] for c in (self.begin, self.middle, self.end)})) + "]"

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of every control string, and of every one so escaped before."""
        return F.regexp_replace(text, rf"({self._first()})(?=\\*(?:{self._inner()}))", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._first()})\\(?=\\*(?:{self._inner()}))", "$1")


CHAT = Template(
    begin="<s>",
    middle="[INST]",
    end="</s>",
    learned=("assistant",),
    order=(
        ("start", "system", "instructed"),
        ("start", "user", "asked"),
        ("instructed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
    ),
)


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: conv_id, segments (text, learned), and whether its roles follow the template's order.

    Turns are taken in the order of ``turn``, then role, then text; a NULL turn
    comes first. A NULL role or text counts as empty, and rows with a NULL
    conv_id form one conversation. A conversation out of order is formatted
    like any other; ``invalid_turn`` is the first position, from 0, at which
    the order is broken.
    """
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
        ).alias("turns")
    )
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    marks = lambda *parts: segment(F.concat(*parts), F.lit(False))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                marks(F.lit(template.begin), template.escape(t["role"]), F.lit(template.middle)),
                segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
                marks(F.lit(template.end)),
            ),
        )
    )
    moves = F.create_map(*(F.lit(x) for state, role, to in template.order for x in (f"{state} {role}", to)))

    def step(so_far: Column, turn: Column) -> Column:
        to = F.coalesce(F.try_element_at(moves, F.concat_ws(" ", so_far["state"], turn["role"])), F.lit(INVALID))
        return F.struct(to.alias("state"), (so_far["valid"] + (to != INVALID).cast("int")).alias("valid"))

    walked = F.aggregate("turns", F.struct(F.lit("start").alias("state"), F.lit(0).alias("valid")), step)
    return whole.select("conv_id", segments.alias("segments"), walked.alias("_walked")).select(
        "conv_id",
        "segments",
        (F.col("_walked.state") != INVALID).alias("in_order"),
        F.when(F.col("_walked.state") == INVALID, F.col("_walked.valid")).alias("invalid_turn"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The roles and texts of a formatted conversation, as they were before formatting."""
    parts = F.split(formatted, re.escape(template.end))
    full = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last end

    def turn(part: Column) -> Column:
        fields = F.split(F.substr(part, F.lit(len(template.begin) + 1)), re.escape(template.middle))
        return F.struct(template.unescape(fields[0]).alias("role"), template.unescape(fields[1]).alias("text"))

    return F.transform(full, turn)


def learned_texts(segments: Column, template: Template = CHAT) -> Column:
    """The texts that the loss covers, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: template.unescape(s["text"]))

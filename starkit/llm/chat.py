"""Formats conversations for training, by a template and a turn-order machine.

The output of a conversation is a list of text segments, each with a flag that
says whether the training loss counts it.  Everything is built from Spark's own
expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN_ORDER = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles whose texts are trained on, and the turn
    order: for each state, the state that a role leads to.

    All marks that a text could imitate contain ``<|``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    turn_order: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: _TURN_ORDER)
    final_states: tuple[str, ...] = ("answered",)


# Stands for a line break inside a role.
_ROLE_BREAK = "<|nl|>"


def escaped(text: Column) -> Column:
    """``text`` with a backslash more between every "<" and "|" that follow
    each other, directly or after backslashes; no "<|" is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation ``segments`` (an array of text and ``trained``) and
    ``valid_order``: whether the turn-order machine accepts its roles.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored.  Turns are ordered by number, those without one first, and equal
    numbers by role and text; repeated rows are repeated turns.  Null roles and
    texts count as empty, and null conv_ids form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        role = F.replace(escaped(t["role"]), F.lit("\n"), F.lit(_ROLE_BREAK))
        opening = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
        parts = [(opening, F.lit(False)), (escaped(t["text"]), t["role"].isin(*template.trained_roles)),
                 (F.lit(template.turn_end), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), trained.alias("trained")) for text, trained in parts])

    steps = {f"{state}>{role}": then for state, roles in template.turn_order.items() for role, then in roles.items()}
    machine = F.create_map(*[F.lit(x) for x in chain.from_iterable(steps.items())])
    state = F.aggregate("turns", F.lit("start"), lambda state, t: F.coalesce(
        F.try_element_at(machine, F.concat(state, F.lit(">"), t["role"])), F.lit("refused")))
    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        state.isin(*template.final_states).alias("valid_order"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role and text) that a formatted conversation was made from."""
    # split() takes a pattern, and the marks are quoted as a whole.
    pieces = F.split(formatted, rf"\Q{template.turn_end}\E")
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(template.turn_start) + 1, 2**31 - 1)
        role = F.substring_index(body, template.role_end, 1)
        text = F.substring(body, F.length(role) + len(template.role_end) + 1, F.length(body))
        return F.struct(unescaped(F.replace(role, F.lit(_ROLE_BREAK), F.lit("\n"))).alias("role"),
                        unescaped(text).alias("text"))
    return F.transform(turns, turn)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format every conversation and summarise what can be read back from the
    output: the number of turns, digests of the turns and of the trained text,
    and the lengths of the trained text and of the whole output."""
    output = format_conversations(conversations, template).select(
        "conv_id", "valid_order", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")
        .alias("trained"))
    turns = output.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"),
                        F.sha2("trained", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")

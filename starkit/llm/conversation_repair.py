"""Repairs the structure of conversations at the lowest cost.

A sound conversation is a system turn or none, followed by pairs of a user and
an assistant turn.  Keeping, renaming, deleting and inserting turns are the arcs
of a lattice whose nodes are the number of turns read and the turn that is due.
An auction finds its cheapest path: nodes carry prices, a path grows along arcs
that its prices pay for exactly, and shrinks where the price of its last node
is too low.  Of equally cheap repairs the alphabetically first one is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.llm.tables import map_documents

RENAME_COST, DELETE_COST, INSERT_COST = 1, 2, 5
# Added for a turn that breaks off and yet stays.
TRUNCATED_COST = 5

# Per state, the state that a role's first letter leads to.
_STEPS = {"start": {"s": "instructed", "u": "asked"}, "instructed": {"u": "asked"},
          "asked": {"a": "answered"}, "answered": {"u": "asked"}}
_ENDS = ("start", "answered")
_BLANKS = " \t\n\v\f\r"
_Node = tuple[int, str]
_END: _Node = (-1, "end")


def _due(state: str) -> str:
    """The role that a renamed or inserted turn takes."""
    return "assistant" if state == "asked" else "user"


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role and text): "blank", "duplicate" of an
    earlier turn, "truncated" if it ends without a full stop, or ""."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(_BLANKS)
        faults.append("blank" if not text else "duplicate" if turn in seen
                      else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _arcs(node: _Node, letters: str, faults: str) -> Iterator[tuple[str, int, _Node]]:
    """Edit, cost and next node of every arc that leaves ``node``."""
    read, state = node
    due = _STEPS[state][_due(state)[0]]
    yield "I", INSERT_COST, (read, due)
    if read == len(letters):
        if state in _ENDS:
            yield "", 0, _END
        return
    yield "D", DELETE_COST, (read + 1, state)
    if faults[read] not in "bd":
        extra = TRUNCATED_COST if faults[read] == "t" else 0
        yield "R", RENAME_COST + extra, (read + 1, due)
        if letters[read] in _STEPS[state]:
            yield "K", extra, (read + 1, _STEPS[state][letters[read]])


@lru_cache(maxsize=100_000)
def cheapest_edits(letters: str, faults: str) -> tuple[int, str]:
    """Cost and edits (K keep, R rename, D delete, I insert) of the repair of a
    conversation, given one letter per turn of its roles and of its faults (b,
    d, t, or a blank)."""
    price = {(k, state): 0 for k in range(len(letters) + 1) for state in _STEPS} | {_END: 0}
    # Nodes whose price is their distance from the end.  Paths that start at
    # the last turns come first, so that every later one soon meets such a node.
    settled = {_END}
    for origin in sorted(price.keys() - settled, reverse=True):
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            worth, following = min((cost + price[then], then) for _, cost, then in _arcs(node, letters, faults))
            if price[node] == worth:
                path.append(following)
                continue
            price[node] = worth
            if len(path) > 1:
                path.pop()
        settled.update(path)
    node, edits = (0, "start"), ""
    while node != _END:
        # Only arcs of a cheapest path are paid for exactly.
        edit, node = min((edit, then) for edit, cost, then in _arcs(node, letters, faults)
                         if price[node] == cost + price[then])
        edits += edit
    return price[0, "start"], edits


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """``turns`` (role and text) after ``edits``."""
    left, state, result = iter(turns), "start", []
    for edit in edits:
        role, text = (_due(state), "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = _due(state) if edit == "R" else role
        result.append((role, text))
        state = _STEPS[state][role[0]]
    return result


def repaired_conversations(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per conversation the repaired ``turns`` (role and text), the ``cost`` and
    ``audit`` of their repair (one letter per edit), and what was found before:
    ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated``
    turns, and ``illegal`` neighbours of roles.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored.  Turns are ordered by number, those without one first, and equal
    numbers by role and text.  Null roles and texts count as empty; a turn
    without a role is never kept as it is.  Conversations of ``known`` (conv_id)
    of which no turn is left are reported as empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.select("conv_id", turn.alias("turn"))
    if known is not None:
        rows = rows.unionByName(known.select("conv_id").distinct(), allowMissingColumns=True)
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def rows_of(conv_id, turns):
        numbers = {t["turn"] for t in turns} - {None}
        said = [(t["role"], t["text"]) for t in turns]
        faults = turn_faults(said)
        letters = "".join(role[:1] or "?" for role, _ in said)
        cost, edits = cheapest_edits(letters, "".join(f[:1] or " " for f in faults))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        yield (conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits,
               [{"role": role, "text": text} for role, text in edited(said, edits)])
    return map_documents(gathered, ["conv_id", "turns"],
                         "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                         "cost long, audit string, turns array<struct<role:string,text:string>>", rows_of)


def repair_digests(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """What :func:`repaired_conversations` found and did, with a digest of the
    repaired turns in place of their texts."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return (repaired_conversations(conversations, known)
            .withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns"))

"""Repair of broken conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Every turn can be kept, given another role or
deleted, and empty turns can be inserted. The cheapest edits are found as a
shortest path, where the weight of a path is one large integer: its high digits
are the cost, and its low digits, of fixed width, are the letters of the edits
from left to right, zeros behind the last one. The smallest integer is thus the
cheapest repair, and of equally cheap ones the first in alphabetical order.

Only two characters per turn are gathered per conversation. The texts stay where they
are; long conversations are sorted and read slice by slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import named, stored
from pricegrid.operators.positions import positions_in_order

# Faults of a turn, and the mark of a turn without any.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
# Edits in alphabetical order; a letter's digit is its position from 1.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
_LETTERS = " " + DELETE + INSERT + KEEP + REROLE
_DIGIT_BITS = 3
# States of a path: nothing said yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
         (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Turns whose edits share one integer, and turns whose marks are gathered at a time.
_STRETCH, _GATHERED = 256, 4096


@dataclass(frozen=True)
class Costs:
    """What each edit costs, and what a truncated turn adds unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _said(state: int) -> int:
    """The state after the only turn that can be inserted or given a role in a state."""
    return ASSISTANT if state == USER else USER


def _before(insert: int, weights: list[int], top: int) -> list[int]:
    """The least weights if turns may also be inserted before what they stand for.

    More than two in a row lead back to a state already seen.
    """
    for _ in range(2):
        weights = [min(w, _edit(INSERT, insert, weights[_said(s)], top))
                   for s, w in enumerate(weights)]
    return weights


def _edit(letter: str, cost: int, weight: int, top: int) -> int:
    """The weight of a path with one more edit in front of it.

    The lowest ``top`` bits hold the letters, which move one digit to the right.
    """
    letters = weight & ((1 << top) - 1)
    return ((((weight >> top) + cost) << top)
            + (_LETTERS.index(letter) << (top - _DIGIT_BITS)) + (letters >> _DIGIT_BITS))


def _row(role: str, fault: str, weights: list[int], costs: Costs, top: int) -> list[int]:
    """The least weights from before a turn, given those from behind it."""
    extra = costs.truncated if fault == TRUNCATED else 0
    least = []
    for state in range(4):
        ways = [_edit(DELETE, costs.delete, weights[state], top)]
        if fault not in (BLANK, DUPLICATE):
            ways.append(_edit(REROLE, costs.rerole + extra, weights[_said(state)], top))
            if (state, role) in _NEXT:
                ways.append(_edit(KEEP, extra, weights[_NEXT[state, role]], top))
        least.append(min(ways))
    return least


def cheapest_edits(roles: str, faults: str, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound.

    ``roles`` has the first letter of each turn's role and ``faults`` its mark.
    Long conversations are worked off in stretches from the end, so that the
    integers stay short: a stretch starts from the costs of what follows it. Its
    letters decide ties alone, because the insertions behind its last turn belong to
    the next stretch, so that no stretch's letters are the beginning of another's.
    """
    top = _DIGIT_BITS * 3 * (_STRETCH + 1)
    # Two insertions complete any conversation; a longer detour never pays.
    end = _before(costs.insert, [0, _never(costs, len(roles)) << top,
                                 _never(costs, len(roles)) << top, 0], top)
    stretches = [end]
    for start in reversed(range(0, len(roles), _STRETCH)):
        weights = [w >> top << top for w in stretches[-1]]
        for i in reversed(range(start, min(start + _STRETCH, len(roles)))):
            weights = _before(costs.insert, _row(roles[i], faults[i], weights, costs, top), top)
        stretches.append(weights)
    state, edits = START, []
    for n, weights in enumerate(reversed(stretches)):
        letters = _spelled(weights[state], top)
        edits.append(letters)
        start = n * _STRETCH
        for _, state in replay(letters, roles[start:start + _STRETCH], state):
            pass
    return stretches[-1][START] >> top, "".join(edits)


def _never(costs: Costs, turns: int) -> int:
    """More than any repair costs."""
    return 1 + (turns + 2) * (costs.delete + costs.insert)


def _spelled(weight: int, top: int) -> str:
    """The letters in the low digits of a weight."""
    digits = (weight >> at & 7 for at in range(top - _DIGIT_BITS, -1, -_DIGIT_BITS))
    return "".join(_LETTERS[d] for d in digits).rstrip()


def replay(edits: str, roles: str, state: int = START) -> Iterator[tuple[int | None, int]]:
    """The turn that each edit treats (None for an insertion) and the state behind it."""
    at = 0
    for letter in edits:
        if letter == KEEP:
            state = _NEXT[state, roles[at]]
        elif letter != DELETE:
            state = _said(state)
        yield (None if letter == INSERT else at), state
        at += letter != INSERT


def wrong_neighbours(roles: str) -> int:
    """Pairs of neighbouring turns that no sound conversation has."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """conv, turn, role, text, place (from 1) and fault of each turn, as a stored table.

    ``conv`` is a struct around the conversation's id, so that turns without an
    id join like any other. Turns are ordered by turn (null first), then by role
    and text. A turn's first fault counts: blank, duplicate (an earlier turn has
    the same role and text) or truncated (its last character that is not blank
    ends no sentence). Null roles and texts count as one space.
    """
    rows = stored(positions_in_order(
        turns.select(F.struct(named(conv_col).alias("id")).alias("conv"),
                     named(turn_col).alias("turn"),
                     *(F.coalesce(named(c), F.lit(" ")).alias(name)
                       for c, name in ((role_col, "role"), (text_col, "text")))),
        ["conv"], ["turn", "role", "text"], "place"), "numbered-turns")
    firsts = (rows.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
              .select("conv", "place", F.lit(True).alias("first")))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (F.when(end == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return stored(rows.join(firsts, ["conv", "place"], "left")
                  .select("conv", "turn", "role", "text", "place", fault.alias("fault")),
                  "judged-turns")


def repairs(numbered: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation: roles and faults of its turns, illegal, cost and audit.

    ``numbered`` comes from :func:`numbered_turns`. A conversation's marks are
    gathered piece by piece; like its audit, they have one letter per turn.
    """

    @F.arrow_udf("struct<illegal long, cost long, audit string>")
    def repaired(roles: pa.Array, faults: pa.Array) -> pa.Array:
        found = [(wrong_neighbours(r), *cheapest_edits(r, f, costs))
                 for r, f in zip(roles.to_pylist(), faults.to_pylist(), strict=True)]
        return pa.array([dict(zip(("illegal", "cost", "audit"), row, strict=True)) for row in found],
                        pa.struct([("illegal", pa.int64()), ("cost", pa.int64()),
                                   ("audit", pa.string())]))

    def in_order(order: str, **parts: Column | str) -> list[Column]:
        rows = F.array_sort(F.collect_list(F.struct(order, *(
            F.col(p).alias(name) if isinstance(p, str) else p.alias(name)
            for name, p in parts.items()))))
        return [F.array_join(rows[name], "").alias(name) for name in parts]

    # A role that is no letter of a sound conversation is marked by a question mark.
    initial = F.regexp_replace(F.rpad(F.substring("role", 1, 1), 1, "?"), "[^sua]", "?")
    pieces = (numbered.groupBy("conv", F.floor((F.col("place") - 1) / _GATHERED).alias("piece"))
              .agg(*in_order("place", roles=initial, faults="fault")))
    whole = pieces.groupBy("conv").agg(*in_order("piece", roles="roles", faults="faults"))
    return whole.withColumn("found", repaired("roles", "faults")).select(
        "conv", "roles", "faults", "found.*")


def repaired_turns(numbered: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv, part (order from 0), edit, role, text.

    Kept turns have their own role, the others ``user`` or ``assistant``;
    inserted turns are empty.
    """

    @F.arrow_udf("array<struct<part long, place long, edit string, new_role string>>")
    def treated(edits: pa.Array, roles: pa.Array) -> pa.Array:
        rows = []
        for audit, initials in zip(edits.to_pylist(), roles.to_pylist(), strict=True):
            left = ((letter, at, state) for letter, (at, state) in
                    zip(audit, replay(audit, initials), strict=True) if letter != DELETE)
            rows.append([{"part": part, "place": None if at is None else at + 1, "edit": letter,
                          "new_role": None if letter == KEEP else ROLES[state]}
                         for part, (letter, at, state) in enumerate(left)])
        return pa.array(rows, pa.list_(pa.struct([
            ("part", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
            ("new_role", pa.string())])))

    parts = repaired.select("conv", F.inline(treated("audit", "roles")))
    return parts.join(numbered, ["conv", "place"], "left").select(
        "conv", "part", "edit",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come in order with their number."""
    first, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([first, pa.array([digest.hexdigest()])],
                                          names=["conv", "repaired_sha256"])
    for batch in batches:
        for i, (part, line) in enumerate(zip(batch.column(1).to_pylist(),
                                             batch.column(2).to_pylist(), strict=True)):
            if part == 0:
                if digest is not None:
                    yield row()
                first, digest = batch.column(0).slice(i, 1), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
    if digest is not None:
        yield row()


def text_hashes(repaired: DataFrame) -> DataFrame:
    """conv and the SHA-256 of the ``role:text`` lines of each repaired conversation.

    The lines stream through the hash in order, so no conversation is held in
    memory; a hash over one text has to be computed in one place.
    """
    conv_type = repaired.schema["conv"].dataType.simpleString()
    return (repaired.select("conv", "part", F.concat_ws(":", "role", "text").alias("line"))
            .repartition("conv").sortWithinPartitions("conv", "part")
            .mapInArrow(_hash_lines, f"conv {conv_type}, repaired_sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """What is wrong with each conversation and how it is repaired.

    ``turns`` has conv_id, turn, role and text, and ``conversations`` the ids to
    report on. Returns conv_id, gaps (turn numbers missing between the first
    and the last), blank, duplicate, truncated (turns by first fault), illegal
    (neighbours in no sound order), cost, audit (the edits' letters in order)
    and repaired_sha256. A conversation without turns has zeros, an empty audit and
    the hash of an empty text.
    """
    numbered = numbered_turns(turns)
    found = stored(repairs(numbered, costs), "chat-repairs")
    gaps = numbered.groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    hashes = text_hashes(repaired_turns(numbered, found))
    report = conversations.select(F.struct(F.col("conv_id").alias("id")).alias("conv")).distinct()
    for part in (gaps, found, hashes):
        report = report.join(part, "conv", "left")
    faults = (F.coalesce(F.length("faults") - F.length(F.replace("faults", F.lit(mark))), F.lit(0))
              .cast("long").alias(name)
              for mark, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated")))
    return report.select(
        F.col("conv.id").alias("conv_id"), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        *faults, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

"""Cheapest repairs against a search over all edits, and whole reports against plain Python."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from pricegrid.llm import chat_repair as R

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(roles, faults, most_inserted):
    """Cost, letters and resulting roles of every way to make a conversation sound."""
    found = []

    def extend(i, inserted, cost, edits, result):
        if i == len(roles) and SOUND.fullmatch(result):
            found.append((cost, edits, result))
        if inserted < most_inserted:
            for role in "ua":
                extend(i, inserted + 1, cost + 5, edits + "I", result + role)
        if i < len(roles):
            extend(i + 1, inserted, cost + 2, edits + "D", result)
            if faults[i] not in "bd":
                more = cost + 5 * (faults[i] == "t")
                extend(i + 1, inserted, more, edits + "K", result + roles[i])
                for role in "ua":
                    extend(i + 1, inserted, more + 1, edits + "R", result + role)
    extend(0, 0, 0, "", "")
    return found


def test_cheapest_edits_match_a_search_over_all_edits():
    for n in range(4):
        for roles, faults in itertools.product(itertools.product("sua?", repeat=n),
                                               itertools.product("bt-", repeat=n)):
            cost, edits, result = min(all_repairs(roles, faults, 2))
            assert R.cheapest_edits("".join(roles), "".join(faults)) == (cost, edits)
            said = [state for letter, (_, state) in zip(edits, R.replay(edits, "".join(roles)),
                                                        strict=True) if letter != "D"]
            assert "".join(" sua"[s] for s in said) == result


def test_insertions_pay_where_deletions_are_dear():
    costs = R.Costs(rerole=9, delete=9, insert=1)
    assert R.cheapest_edits("saau", "----", costs) == (3, "KIKIKKI")
    assert R.cheapest_edits("s", "-", costs) == (2, "KII")


def test_long_conversations_are_repaired_like_one_piece(monkeypatch):
    rng = random.Random(5)
    costs = R.Costs(rerole=2, delete=3, insert=2, truncated=1)
    chats = [("".join(rng.choices("suaa?", k=n)), "".join(rng.choices("bdt----", k=n)))
             for n in (1, 2, 3, 5, 8, 13, 40, 90) for _ in range(40)]
    whole = [R.cheapest_edits(*chat, costs) for chat in chats]
    for stretch in (1, 2, 7):
        monkeypatch.setattr(R, "_STRETCH", stretch)
        assert [R.cheapest_edits(*chat, costs) for chat in chats] == whole


def plain_report(turns):
    """The report on one conversation from its turns in order."""
    roles, faults, seen = "", "", set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults += ("b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t")
        roles += role[:1] if role[:1] in "sua" and role else "?"
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits = R.cheapest_edits(roles, faults)
    lines = [f"{turns[at][1] if letter == 'K' else R.ROLES[state]}:{'' if at is None else turns[at][2]}"
             for letter, (at, state) in zip(edits, R.replay(edits, roles), strict=True)
             if letter != "D"]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_on_whole_tables(spark, monkeypatch):
    """Made-up chats: nulls, repeated rows, ties, foreign roles, a long one, extra columns."""
    monkeypatch.setattr(R, "_GATHERED", 16)
    rng = random.Random(3)
    texts = ["Hello there.", "Yes!", "No?", "cut off", "", " \t", "two\nlines.", "end. \n", None]
    rows = [(conv, rng.choice([None, *range(9)]) if conv != 7 else n,
             rng.choice(["system", "user", "assistant", "tool", "", None]), rng.choice(texts), "x")
            for conv in [None, *range(40)] for n in range(300 if conv == 7 else conv or 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    ids = spark.createDataFrame([(r[0],) for r in rows] + [(99,)], "conv_id long")
    want = {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    for conv in {r[0] for r in rows}:
        own = [(t, role or ("" if role == "" else " "), text or ("" if text == "" else " "))
               for c, t, role, text, _ in rows if c == conv]
        want[conv] = plain_report(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, *r[1:])))
    found = R.repair_report(turns, ids).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == want
    assert len(found) == len(want)
    assert R.repair_report(turns.where(F.lit(False)), ids.where(F.lit(False))).count() == 0

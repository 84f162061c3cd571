"""Conversation repair, against a search of all repairs. All chat turns are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from soclake.llm.conversation_repair import ConversationRepair


def cheapest_repair(turns: list[tuple]) -> tuple:
    """(cost, audit, lines) of the cheapest and then first audit, over all edits; ``turns`` are (role, text)."""
    seen, states = set(), {"": (0, "", ())}  # by the roles' initials, of which only the last matter

    def keep(table, roles, option):
        short = roles if len(roles) < 2 else roles[-2:]
        short = short if short in ("", "s", "su") else short[-1]
        table[short] = min(table.get(short, option), option)

    def with_inserts(table):
        for _ in range(3):
            for roles, (cost, audit, lines) in list(table.items()):
                role = "assistant" if roles.endswith("u") else "user"
                keep(table, roles + role[0], (cost + 2, audit + "I", (*lines, f"{role}:")))
        return table

    for role, text in turns:
        unusable = not re.search(r"[^\x20\x09-\x0D]", text) or (role, text) in seen
        cut = not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
        seen.add((role, text))
        after = {}
        for roles, (cost, audit, lines) in with_inserts(states).items():
            keep(after, roles, (cost + 3, audit + "D", lines))
            if not unusable:
                for new, price, edit in ((role, 0, "K"), ("user", 2, "R"), ("assistant", 2, "R")):
                    if re.fullmatch("s|s?(ua)*u?a?", (roles if roles != "a" else "ua") + new[:1]) and new and (roles + new[0])[-2:] not in ("uu", "aa", "sa", "a"):
                        keep(after, roles + new[0], (cost + price + cut, audit + edit, (*lines, f"{new}:{text}")))
        states = after
    return min(x for roles, x in with_inserts(states).items() if roles == "" or roles.endswith("a"))


def made_up(r: random.Random, n: int) -> list[tuple]:
    texts = ["Is it so?", "Yes.", "No", " ", "So be it!  \n", "É. ", "a. b"]
    return [(r.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), r.choice(texts) if r.random() < 0.5 else f"Line {r.random()}.") for _ in range(n)]


@pytest.mark.parametrize("block_bits", [14, 1])
def test_equals_a_search_of_all_repairs(spark, block_bits):
    r = random.Random(block_bits)
    talks = {i: made_up(r, 1 + i % 9) for i in range(150)} | {900: made_up(r, 300)}
    rows = [(i, 2 * k, role, text, "x") for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    repair = ConversationRepair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3), block_bits=block_bits)
    left = {}
    for t in sorted(repair.turns().collect(), key=lambda t: (t.place, t.at)):
        left.setdefault(t.conv_id, []).append(f"{t.role}:{t.text}")
    found = {a.conv_id: a for a in repair.audits().collect()}
    assert found.keys() == talks.keys()
    for i, turns in talks.items():
        cost, audit, lines = cheapest_repair(turns)
        assert (found[i].cost, found[i].audit, tuple(left.get(i, []))) == (cost, audit, lines), turns
        assert found[i].repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
        assert found[i].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert found[i].gaps == len(turns) - 1


def test_nulls_copies_and_no_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "Hm?"), (1, 5, "user", "Hm?"), (1, 8, "assistant", "Well"), (None, 1, "user", "Hello."), (2, None, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {a.conv_id: a for a in ConversationRepair(turns).audits().collect()}
    assert [tuple(found[i])[1:8] for i in (1, 2, None)] == [(2, 1, 1, 1, 2, 7, "DKDK"), (0, 1, 0, 0, 0, 3, "D"), (0, 0, 0, 0, 0, 2, "KI")]
    assert ConversationRepair(turns.limit(0)).audits().count() == 0

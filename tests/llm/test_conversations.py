from __future__ import annotations

import random
import re
from heapq import heappop, heappush

import pytest

from rendertrack.llm import conversation_repair
from rendertrack.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
STARTS = re.compile("s?(ua)*u?")


def edits_by_trying_all(roles, faults):
    """The cheapest edits, by a search over all of them in order of cost."""
    seen, ways = set(), [(0, "", 0, "")]
    while True:
        cost, audit, at, out = heappop(ways)
        if (at, out[-1:]) in seen:
            continue
        seen.add((at, out[-1:]))
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit
        steps = [(2, "I", at, role) for role in "ua"]
        if at < len(roles):
            steps.append((3, "D", at + 1, ""))
            if faults[at] not in "bd":
                more = faults[at] == "t"
                steps += [(more, "K", at + 1, roles[at])] + [(2 + more, "R", at + 1, role) for role in "ua"]
        for more, letter, next_at, role in steps:
            if STARTS.fullmatch(out + role):
                heappush(ways, (cost + more, audit + letter, next_at, out + role))


@pytest.mark.parametrize("block", [4096, 3, 1])
def test_edits_are_the_cheapest_and_first_in_order(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    cheapest_edits.cache_clear()
    rng = random.Random(block)
    for _ in range(1000):
        n = rng.randint(0, 9)
        roles, faults = "".join(rng.choices("suauaua-", k=n)), "".join(rng.choices("----tbd", k=n))
        cost, audit, after = cheapest_edits(roles, faults)
        assert (cost, audit) == edits_by_trying_all(roles, faults)
        assert re.fullmatch("(s?(ua)+)?", after.replace("-", ""))
    cheapest_edits.cache_clear()


def repaired(spark, rows):
    reports, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    lines = {}
    for row in sorted(turns.collect(), key=lambda row: row.step):
        lines.setdefault(row.conv_id, []).append((row.role, row.text))
    return {row.conv_id: row for row in reports.collect()}, lines


def test_conversations_are_put_in_order(spark, monkeypatch):
    # Made-up chat turns with faults put in for the test.
    monkeypatch.setattr(conversation_repair, "BLOCK", 3)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "user", "Hi."),
        (2, 0, "assistant", "Good day."), (2, 1, "user", " \t"), (2, 2, "user", "This breaks off"),
        (3, None, None, "No role."), (3, None, "assistant", None),
        (None, 7, "user", "Who?"), (None, 8, "assistant", "Me!"), (None, 5, "User", "Which role?"),
    ]
    reports, lines = repaired(spark, [(*row, "x") for row in rows])
    found = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in reports.items()}
    assert found == {
        1: (2, 0, 1, 0, 2, 5, "KKDR"),
        2: (0, 1, 0, 1, 1, 8, "IKDD"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        None: (1, 0, 0, 0, 1, 3, "DKK"),
    }
    assert lines == {
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")],
        2: [("user", ""), ("assistant", "Good day.")],
        None: [("user", "Who?"), ("assistant", "Me!")],
    }


def test_long_conversations_and_empty_tables(spark):
    rows = [(i % 2, i, "user" if i % 4 < 2 else "assistant", f"Turn {i}.", None) for i in range(20_000)]
    reports, lines = repaired(spark, rows)
    assert {i: (r.cost, set(r.audit)) for i, r in reports.items()} == {0: (0, {"K"}), 1: (0, {"K"})}
    assert lines[1] == [(row[2], row[3]) for row in rows if row[0] == 1]
    assert repaired(spark, []) == ({}, {})

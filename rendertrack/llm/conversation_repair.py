"""Repair the structure of chat conversations with the cheapest edits.

A conversation is in order when nothing or an optional system turn is followed
by pairs of a user and an assistant turn. Turns can be kept, given another role
or deleted, and empty ones can be inserted. Blank turns and repeats have to go,
and a turn that breaks off costs a little wherever it stays.

Only two letters a turn are gathered for each conversation, its role and its
fault. From them the edits are found: costs to the end first, by dynamic
programming, which leaves the arcs that a cheapest path can take. These arcs are
then ranked by the edits that follow them, for one edit, two, four and so on,
and the least path is read off the pointers doubled on the way. Texts meet their
edits again by their place in the table, wherever their conversation lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import map_rows, written
from rendertrack.operators.ranking import with_global_rank

WHITE_SPACE = " \t\n\x0b\f\r"

#: Costs of edits, and what a turn that breaks off costs if it isn't deleted.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

#: A repaired conversation so far: nothing yet, or the role it ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: What an inserted turn, or one with a new role, leads to.
NEXT = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40

#: Turns of which outlines are put together in a first step, and turns whose
#: arcs are ranked at once.
BLOCK = 4096


def kept(role: str) -> list[int | None]:
    """What a kept turn leads to, by what came before it."""
    return {
        "s": [SYSTEM, None, None, None], "u": [USER, USER, None, USER], "a": [None, None, ASSISTANT, None]
    }.get(role, [None] * 4)


def row_arcs(role: str, fault: str) -> list[tuple[str, int, list[int | None]]]:
    """The edits that a turn allows: letter, cost, and what each state leads to."""
    arcs = [("D", DELETE, list(range(4)))]
    if fault not in "bd":
        more = TRUNCATED * (fault == "t")
        arcs += [("K", more, kept(role)), ("R", REROLE + more, NEXT.tolist())]
    return arcs


def with_inserts(costs: list[int]) -> list[int]:
    """Costs to the end if turns may be inserted first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


def costs_to_end(roles: str, faults: str) -> np.ndarray:
    """The least cost from each place and state to the end."""
    arcs = {pair: row_arcs(*pair) for pair in set(zip(roles, faults))}
    costs = np.empty((len(roles) + 1, 4), np.int64)
    after = with_inserts([0, NEVER, NEVER, 0])
    costs[-1] = after
    for place in range(len(roles) - 1, -1, -1):
        ways = arcs[roles[place], faults[place]]
        after = with_inserts([
            min(cost + after[to[state]] for _, cost, to in ways if to[state] is not None) for state in range(4)
        ])
        costs[place] = after
    return costs


def cheapest_arcs(roles: str, faults: str, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source, letter and target of the arcs on cheapest paths through some
    turns, ordered by source and letter. A node is four times a place plus a state."""
    state = np.arange(4)
    options = [(place, "I", INSERT, NEXT) for place in range(len(costs))]
    for place, pair in enumerate(zip(roles, faults)):
        options += [(place, letter, cost, np.array([-1 if t is None else t for t in to])) for letter, cost, to in row_arcs(*pair)]
    places, letters, weights, targets = zip(*options)
    place, letter, weight = (np.repeat(column, 4) for column in (places, np.frombuffer("".join(letters).encode(), np.uint8), weights))
    to, source = np.concatenate(targets), place * 4 + np.tile(state, len(options))
    target = (place + (letter != ord("I"))) * 4 + to
    flat = costs.ravel()
    cheapest = (to >= 0) & (flat[source] < NEVER) & (flat[source] == weight + flat[np.minimum(target, len(flat) - 1)])
    order = np.lexsort((letter[cheapest], source[cheapest]))
    return tuple(column[cheapest][order] for column in (source, letter.astype(np.int64), target))


def least_path(source: np.ndarray, letter: np.ndarray, target: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The arcs from node ``start`` to the first node from ``stop`` on or without
    further arcs, such that their letters are the least."""
    end = len(source)
    follows = np.append(np.searchsorted(source, target), end)
    follows[:-1][(target >= stop) | ~np.isin(target, source)] = end
    ranks, jumps = np.append(letter, 0), [follows]
    while (jumps[-1] != end).any():
        pairs = ranks * (ranks.max() + 1) + ranks[jumps[-1]]
        ranks = np.unique(pairs, return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    own = np.flatnonzero(source == start)
    path = own[[np.argmin(ranks[own])]] if len(own) else own
    for jump in jumps:
        path = np.concatenate([path, jump[path]])
    return path[path != end]


@lru_cache(maxsize=10_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str, str]:
    """The least cost, the edits' letters, and the role initials after each edit
    (``-`` for a deletion). Of edits that cost the same, the first in ASCII order.

    ``roles`` has an initial for each turn and ``faults`` a letter: ``b`` and ``d``
    for blank and duplicate ones, ``t`` for one that breaks off.
    """
    costs = costs_to_end(roles, faults)
    state, audit, after = NOTHING, [], []
    for at in range(0, len(roles) + 1, BLOCK):
        stop = min(at + BLOCK, len(roles))
        arcs = cheapest_arcs(roles[at:stop], faults[at:stop], costs[at : stop + 1])
        last = stop == len(roles)
        # The next block goes on at its first place, also with inserted turns.
        path = least_path(*arcs, state, 4 * (stop - at + last))
        letters, states = arcs[1][path].astype(np.uint8), arcs[2][path] % 4
        audit.append(letters.tobytes().decode())
        after.append(np.where(letters == ord("D"), ord("-"), np.frombuffer(b"-sua", np.uint8)[states]).astype(np.uint8).tobytes().decode())
        state = int(states[-1]) if len(path) else state
        if last:
            break
    return int(costs[0, NOTHING]), "".join(audit), "".join(after)


def fault_of(text: Column, is_first: Column) -> Column:
    """``b`` for a blank text, ``d`` for a repeated turn, ``t`` for a text that
    breaks off, else ``-``."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (
        F.when(trimmed == "", "b").when(~is_first, "d").when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "t").otherwise("-")
    )


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their place in the table sorted by conversation and turn.
    Turns with the same number are ordered by role and text."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return with_global_rank(turns, [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")])


def outlines(turns: DataFrame) -> DataFrame:
    """Each conversation's ``roles`` and ``faults``, a letter a turn, and its first
    ``rank``. They are put together in blocks first, so that no task sorts a whole
    long conversation."""
    first = turns.groupBy("conv_id", "role", F.md5("text")).agg(F.min("rank").alias("rank"))
    known = turns.join(first.select("rank", F.lit(True).alias("first")), "rank", "left")
    initial = F.left("role", F.lit(1))
    letters = known.select(
        "conv_id", "rank", F.when(initial.isin(*"sua"), initial).otherwise("-").alias("role"),
        fault_of(F.col("text"), F.coalesce("first", F.lit(False))).alias("fault"),
    )
    joined = lambda name: F.array_join(F.transform("parts", lambda part: part[name]), "").alias(f"{name}s")
    in_order = lambda *names: F.array_sort(F.collect_list(F.struct(*names))).alias("parts")
    blocks = letters.groupBy("conv_id", F.floor(F.col("rank") / BLOCK).alias("block")).agg(in_order("rank", "role", "fault"))
    blocks = blocks.select("conv_id", F.col("parts")[0]["rank"].alias("rank"), joined("role"), joined("fault"))
    whole = blocks.withColumnsRenamed({"roles": "role", "faults": "fault"}).groupBy("conv_id").agg(in_order("rank", "role", "fault"))
    return whole.select("conv_id", F.col("parts")[0]["rank"].alias("rank"), joined("role"), joined("fault"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was found in each conversation, and the repaired turns.

    The first table has a row per ``conv_id``: ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, ``illegal`` pairs of neighbours,
    ``gaps`` in the turn numbers, the ``cost`` and the ``audit``, the initials of
    keep, rerole, delete and insert in order. The second has ``conv_id``, ``step``
    (place in the audit), ``role`` and ``text``.

    A null role or text is an empty one. Turns without a number come first, and
    rows without a ``conv_id`` are one conversation.
    """
    turns = written(ordered_turns(conversations), "turns")

    def edited(conv_ids, ranks, roles, faults) -> Iterator[tuple]:
        for conv_id, rank, role, fault in zip(conv_ids, ranks, roles, faults):
            legal = sum(role.count(pair) for pair in ("su", "ua", "au"))
            yield conv_id, rank, *map(fault.count, "bdt"), len(role) - 1 - legal, *cheapest_edits(role, fault)

    found = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"
    edits = written(map_rows(outlines(turns), edited, f"conv_id long, rank long, {found}"), "conversation-edits")
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    numbers = numbers.select(F.col("conv_id").alias("of"), F.coalesce("gaps", F.lit(0)).alias("gaps"))
    reports = edits.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of", "rank", "roles")

    def steps(conv_ids, ranks, audits, roles) -> Iterator[tuple]:
        for conv_id, rank, audit, after in zip(conv_ids, ranks, audits, roles):
            for step, (letter, role) in enumerate(zip(audit, after)):
                if letter != "D":
                    new_role = {"u": "user", "a": "assistant"}[role] if letter in "IR" else None
                    yield conv_id, step, None if letter == "I" else rank, new_role
                rank += letter != "I"

    placed = map_rows(edits.select("conv_id", "rank", "audit", "roles"), steps, "conv_id long, step long, rank long, new_role string")
    repaired = placed.join(turns.select("rank", "role", "text"), "rank", "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return reports, repaired

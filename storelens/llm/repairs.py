"""Repairing the structure of logged conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in pairs, or no
turn at all.  Blank and repeated turns go, and others can be kept, given another role, deleted, or
have an empty turn put before them.  The letters of the edits in order (``K``, ``R``, ``D``, ``I``)
are the conversation's audit; of equally cheap repairs the one whose audit comes first is taken.

Every place in a conversation has one node for each role that may come next.  A pass from the end
gives each node its least cost, and so the edits that keep it.  The audits of all nodes are then
ranked as in sorting suffixes: by their first letter, then by two letters, four, and so on.  A node's
rank for twice the length follows from its own rank and that of the node it points to, which is as
many edits ahead; the pointers double as well.  The ranks tell which start is best, and the pointers
lead from there through its whole audit.  All conversations of a batch take part in the same steps.

Spark sends only one letter for each turn to Python; texts stay where they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1

# Letters of a turn as seen by the search: its role, in capitals if it is truncated; turns that have
# to go are all alike.
_GONE = "-"
_ROLES = {"system": "s", "user": "u", "assistant": "a"}
_OTHER = "x"

# Nodes by what comes next: a system turn, the first user turn, an assistant turn, a user turn or
# the end, and only the end.  A conversation may start at the first, second or last of them.
_NODES = 5
_STARTS = np.array([0, 1, 4])
_WANTED = ["s", "u", "a", "u", ""]
_AFTER = np.array([1, 2, 3, 2, 4])
_MADE = np.array([None, "user", "assistant", "user", None], dtype=object)
_CAN_BE_MADE = _MADE.astype(bool)
_FAR = 1 << 40
_LETTERS = np.frombuffer(b"\0DIKR", dtype=np.uint8)  # in the order of their codes
_DELETE, _INSERT, _KEEP, _REROLE = 1, 2, 3, 4
_CELLS = 1 << 18  # conversations times turns of the longest one, solved together


def _keep_and_rerole_costs() -> tuple[np.ndarray, np.ndarray]:
    """Cost of keeping a turn and of changing its role, by its letter's code and node."""
    keep, rerole = np.full((2, 128, _NODES), _FAR, dtype=np.int64)
    for letter in "suax":
        for form, more in ((letter, 0), (letter.upper(), TRUNCATED_COST)):
            for node, wanted in enumerate(_WANTED):
                if wanted == letter:
                    keep[ord(form), node] = KEEP_COST + more
                if _MADE[node]:
                    rerole[ord(form), node] = ROLE_COST + more
    return keep, rerole


_KEEP_COST, _REROLE_COST = _keep_and_rerole_costs()


def _with_inserts(cost: np.ndarray) -> None:
    """Lower the costs of places (last axis: nodes) by what empty turns put in there allow."""
    cost[..., 2] = np.minimum(cost[..., 2], INSERT_COST + cost[..., 3])
    cost[..., 3] = np.minimum(cost[..., 3], INSERT_COST + cost[..., 2])
    cost[..., 1] = np.minimum(cost[..., 1], INSERT_COST + cost[..., 2])


def _least_costs(turns: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Cost from every place and node to the end.  Conversations come longest first; ``ends`` has
    their last places, and ``turns`` the letter after every place."""
    cost = np.full((len(turns), _NODES), _FAR, dtype=np.int64)
    cost[ends, 3:] = 0
    final = cost[ends]
    _with_inserts(final)
    cost[ends] = final
    for back in range(1, lengths[0] + 1):
        place = ends[: np.searchsorted(-lengths, -back, side="right")] - back
        ahead, turn = cost[place + 1], turns[place]
        edited = np.minimum(_KEEP_COST[turn], _REROLE_COST[turn]) + ahead[:, _AFTER]
        here = np.minimum(ahead + DELETE_COST, edited)
        _with_inserts(here)
        cost[place] = here
    return cost


def _first_edits(turns: np.ndarray, ends: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First letter of every node's least audit, and the node after that edit; at the end 0 and itself.

    Edits of one node differ in their letters, so the least letter settles the edit.
    """
    ahead = np.concatenate((cost[1:], cost[-1:]))
    ahead[ends] = _FAR  # no turn follows
    node = np.arange(cost.size).reshape(cost.shape)
    inside = node - np.arange(_NODES) + _AFTER
    options = [
        (_REROLE, _REROLE_COST[turns] + ahead[:, _AFTER], inside + _NODES),
        (_KEEP, _KEEP_COST[turns] + ahead[:, _AFTER], inside + _NODES),
        (_INSERT, np.where(_CAN_BE_MADE, INSERT_COST, _FAR) + cost[:, _AFTER], inside),
        (_DELETE, DELETE_COST + ahead, node + _NODES),
    ]
    letter, target = np.zeros(cost.shape, dtype=np.uint8), node.copy()
    for code, total, to in options:  # from last letter to first
        best = (total == cost) & (cost < _FAR)
        letter[best], target[best] = code, to[best]
    return letter.ravel(), target.ravel()


def _least_paths(starts: np.ndarray, costs: np.ndarray, letter: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Nodes of the cheapest path with the least audit from one of each row's ``starts``, then end nodes."""
    rank, hops = letter.astype(np.int64), [target]
    while letter[hops[-1][starts[costs < _FAR]]].any():  # some audit is longer than what is ranked
        pairs = rank * (rank.max() + 1) + rank[hops[-1]]
        rank = np.unique(pairs, return_inverse=True)[1]
        hops.append(hops[-1][hops[-1]])
    least = costs == costs.min(axis=1, keepdims=True)
    choice = np.where(least, rank[starts], len(rank) + _FAR).argmin(axis=1)
    path = starts[np.arange(len(starts)), choice][:, None]
    for hop in hops:
        path = np.concatenate((path, hop[path]), axis=1)
    return path


def _solve(codes: list[bytes]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Cost and audit of conversations given longest first, and all turns of the repaired ones: how many
    each has, which old turn each is (from 1; 0 for a new one), and the role it gets, if any."""
    lengths = np.array([len(code) for code in codes])
    ends = np.cumsum(lengths + 1) - 1
    turns = np.frombuffer(b"\0".join([*codes, b""]), dtype=np.uint8)
    cost = _least_costs(turns, ends, lengths)
    letter, target = _first_edits(turns, ends, cost)
    first = ends - lengths
    starts = first[:, None] * _NODES + _STARTS
    costs = cost[first][:, _STARTS]
    path = _least_paths(starts, costs, letter, target)
    edits = letter[path]
    audits = [row.tobytes().rstrip(b"\0").decode() for row in _LETTERS[edits]]
    stays = (edits != 0) & (edits != _DELETE)
    places, nodes = np.divmod(path[stays], _NODES)
    edit = edits[stays]
    old = places - np.repeat(first, stays.sum(axis=1)) + 1
    return costs.min(axis=1), audits, stays.sum(axis=1), np.where(edit == _INSERT, 0, old), np.where(edit == _KEEP, None, _MADE[nodes])


def plan_repairs(codes: list[str]) -> pa.StructArray:
    """``cost, audit, turns`` for conversations given as one letter for each turn.

    ``turns`` are those of the repaired conversation: ``old`` is the number of the turn that stays,
    0 for a new one, and ``role`` its new role, null if it keeps its own.
    """
    order = sorted(range(len(codes)), key=lambda i: -len(codes[i]))
    parts, at = [], 0
    while at < len(order):
        size = max(1, _CELLS // (len(codes[order[at]]) + 1))
        parts.append(_solve([codes[i].encode() for i in order[at : at + size]]))
        at += size
    audit = [text for part in parts for text in part[1]]
    cost, sizes, old, role = (np.concatenate([np.zeros(0, np.int64), *(part[i] for part in parts)]) for i in (0, 2, 3, 4))
    turns = pa.StructArray.from_arrays([pa.array(old.astype(np.int32)), pa.array(role.astype(object), pa.string())], ["old", "role"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), turns)
    solved = pa.StructArray.from_arrays([pa.array(cost.astype(np.int64)), pa.array(audit, pa.string()), lists], ["cost", "audit", "turns"])
    back = np.empty(len(order), dtype=np.int64)
    back[order] = np.arange(len(order))
    return solved.take(pa.array(back))


def _plans(codes: pa.Array) -> pa.Array:
    return plan_repairs(codes.to_pylist())


def _letter(role: Column, fault: Column) -> Column:
    known = F.lit(_OTHER)
    for letter in _ROLES.values():
        known = F.when(F.substring(role, 1, 1) == letter, letter).otherwise(known)
    return F.when(fault.isin("blank", "duplicate"), _GONE).when(fault == "truncated", F.upper(known)).otherwise(known)


def checked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at, fault``: each turn's place in its conversation and its first fault.

    ``blank`` has only white space, ``duplicate`` repeats role and text of an earlier turn, and
    ``truncated`` doesn't end in a full stop, exclamation or question mark.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    by_turn = F.col("turn").asc_nulls_first()
    bare = F.rtrim(F.col("text"), F.lit(SPACES))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    fault = (
        F.when(bare == "", "blank").when(F.col("_repeated"), "duplicate")
        .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated")
    )
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text"))
    return rows.withColumn("_repeated", repeated).select("conv_id", "turn", "role", "text", at.alias("at"), fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id, turn, role, text``) with its faults and repair.

    ``gaps`` counts the numbers missing between the least and greatest ``turn``; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    other than system and user, user and assistant, assistant and user, told by first letters.
    ``cost`` and ``audit`` describe the repair, and ``repaired`` has its turns as ``role, text``.

    Turns go by number, those without one first, and equal numbers by role and text.  Null roles
    and texts count as empty, and a role with another first letter fits nowhere.  Repeated rows are
    duplicates, other columns don't matter, and an empty table gives no rows.  A conversation's
    turns come together in one row, as its repaired text does.
    """
    order = Window.partitionBy("conv_id").orderBy("at")
    initial = F.substring("role", 1, 1)
    rows = checked_turns(turns).select(
        "*", _letter(F.col("role"), F.col("fault")).alias("_letter"),
        F.lag(initial).over(order).alias("_before"), F.lag("turn").over(order).alias("_last"),
    )
    count = lambda condition: F.count_if(condition)
    grouped = rows.groupBy("conv_id").agg(
        # Turns are in order, so a number is new if it differs from the one before.
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(~F.col("turn").eqNullSafe(F.col("_last")) & F.col("turn").isNotNull()), F.lit(0))
        .alias("gaps"),
        *[count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        count(~F.concat("_before", initial).isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("at", "_letter", "role", "text"))).alias("_turns"),
    )
    plan = F.arrow_udf(_plans, "struct<cost: bigint, audit: string, turns: array<struct<old: int, role: string>>>")
    planned = grouped.withColumn("_plan", plan(F.array_join("_turns._letter", "")))
    old = lambda turn: F.get("_turns", turn["old"] - 1)
    repaired = F.transform("_plan.turns", lambda turn: F.struct(
        F.coalesce(turn["role"], old(turn)["role"]).alias("role"), F.coalesce(old(turn)["text"], F.lit("")).alias("text")
    ))
    return planned.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_plan.cost", "_plan.audit", repaired.alias("repaired")
    )

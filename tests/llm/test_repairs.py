"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

import itertools
import random
import re
from functools import lru_cache

import pytest

from storelens.llm.repairs import plan_repairs, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
BLANK = " \t\n\x0b\x0c\r"


def every_repair(code):
    """Least (cost, audit, roles) by trying all edits of a very short conversation."""
    best = None
    gaps = [""] + ["u", "a", "ua", "au"]
    options = []
    for turn in code:
        more = 1 if turn.isupper() else 0
        own = turn.lower()
        options.append([("D", 3, "")] if turn == "-" else [("D", 3, ""), ("K", more, own), ("R", 2 + more, "u"), ("R", 2 + more, "a")])
    for edits in itertools.product(*options):
        for new in itertools.product(gaps, repeat=len(code) + 1):
            roles = new[0] + "".join(e[2] + g for e, g in zip(edits, new[1:]))
            if SOUND.fullmatch(roles):
                audit = "I" * len(new[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, new[1:]))
                found = (sum(e[1] for e in edits) + 2 * sum(map(len, new)), audit, roles)
                best = min(best or found, found)
    return best


def search(code):
    """Least (cost, audit, turns) by a memoised search from the front; turns are (old number, new role)."""
    wanted, after, role = "suau", (1, 2, 3, 2), (None, "user", "assistant", "user")

    @lru_cache(maxsize=None)
    def least(i, node, added=0):
        found = [(0, "", ())] if i == len(code) and node in (3, 4) else []
        if node in (1, 2, 3) and added < 2:
            cost, audit, turns = least(i, after[node], added + 1)
            found.append((cost + 2, "I" + audit, ((0, role[node]), *turns)))
        if i < len(code):
            cost, audit, turns = least(i + 1, node)
            found.append((cost + 3, "D" + audit, turns))
            if code[i] != "-" and node < 4:
                more = code[i].isupper()
                cost, audit, turns = least(i + 1, after[node])
                if code[i].lower() == wanted[node]:
                    found.append((cost + more, "K" + audit, ((i + 1, None), *turns)))
                if node:
                    found.append((cost + more + 2, "R" + audit, ((i + 1, role[node]), *turns)))
        return min(found, key=lambda f: f[:2]) if found else (10**9, "", ())

    return min((least(0, start) for start in (0, 1, 4)), key=lambda f: f[:2])


def test_short_conversations_against_all_edits():
    codes = ["".join(c) for n in range(3) for c in itertools.product("suaxUA-", repeat=n)]
    for code, plan in zip(codes, plan_repairs(codes).to_pylist()):
        cost, audit, roles = every_repair(code)
        got = "".join((t["role"] or code[t["old"] - 1].lower())[0] for t in plan["turns"])
        assert (plan["cost"], plan["audit"], got) == (cost, audit, roles), code


def test_many_conversations_at_once():
    rng = random.Random(2)
    codes = ["".join(rng.choices("suaxSUAX-", weights=(1, 9, 9, 1, 1, 2, 2, 1, 3), k=rng.choice((0, 1, 5, 9, 30)))) for _ in range(3000)]
    codes += ["ua" * 60 + "x" + "au" * 60]
    for code, plan in zip(codes, plan_repairs(codes).to_pylist()):
        assert (plan["cost"], plan["audit"], tuple((t["old"], t["role"]) for t in plan["turns"])) == search(code), code


def test_a_very_long_conversation():
    (plan,) = plan_repairs(["ua" * 50_000 + "u"]).to_pylist()
    assert plan["cost"] == 2 and plan["audit"] == "K" * 100_001 + "I"
    assert plan_repairs([]).to_pylist() == []


SCHEMA = "conv_id long, turn long, role string, text string, at string, fault int, cost string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 5, None) for row in rows], SCHEMA)


def plain(rows):
    """One conversation's result, worked out turn by turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, code, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.rstrip(BLANK)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in tuple("sua") else "x"
        code += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            faults[fault] += 1
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, turns = search(code)
    repaired = [(role or rows[old - 1][1], rows[old - 1][2] if old else "") for old, role in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(), illegal, cost, audit, repaired)


def test_repairs_of_turns_with_odd_rows(spark):
    rng = random.Random(4)
    texts = ["Hello.", "Why?", "cut of", "Done!\n ", "", " \n", None, "é ☃.", "long " * 20_000 + "."]
    roles = ["system", "user", "user", "assistant", "assistant", "User", "tool", None, ""]
    logs = {i: [(rng.choice((None, 0, 1, 2, 3, 9)), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for i in range(250)}
    logs[900] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(500)]
    rows = [(i, *turn) for i, turns in logs.items() for turn in turns]
    got = {r["conv_id"]: (*tuple(r)[1:8], [tuple(t) for t in r["repaired"]]) for r in repair_conversations(table(spark, rows)).collect()}
    assert got == {i: plain(turns) for i, turns in logs.items()}
    assert repair_conversations(table(spark, [])).count() == 0


@pytest.mark.parametrize("turns,audit,repaired", [
    ([(0, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Yes.")], "KDK", ["user:Hi.", "assistant:Yes."]),
    ([(0, "system", "Be kind."), (1, "assistant", "Yes.")], "KIK", ["system:Be kind.", "user:", "assistant:Yes."]),
])
def test_typical_repairs(spark, turns, audit, repaired):
    (row,) = repair_conversations(table(spark, [(1, *turn) for turn in turns])).collect()
    assert row["audit"] == audit and [f"{t['role']}:{t['text']}" for t in row["repaired"]] == repaired

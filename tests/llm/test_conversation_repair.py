"""Conversation repair against a plain search over all edits, on made-up conversations."""

import hashlib
import re
from functools import lru_cache

import numpy as np

from shipwright.llm import conversation_repair
from shipwright.llm.jobs import conversations_repaired

ROWS = "conv_id long, turn int, role string, text string, gaps string"


def plain_report(turns):
    """What the report must say of (turn, role, text) rows in their order, by trying all edits."""
    seen, faults = set(), []
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None)
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, state, inserts=0):
        """Least cost, then least edits, then the repaired turns."""
        ways = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        role = "user" if "u" in follows[state] else "assistant"
        if inserts < 2:
            cost, edits, made = best(i, role[0], inserts + 1)
            ways.append((cost + 2, "I" + edits, (f"{role}:",) + made))
        if i < len(turns):
            _, old, text = turns[i]
            cost, edits, made = best(i + 1, state)
            ways.append((cost + 3, "D" + edits, made))
            if faults[i] not in ("blank", "duplicate"):
                price = faults[i] == "truncated"
                if old[:1] and old[0] in follows[state]:
                    cost, edits, made = best(i + 1, old[0])
                    ways.append((cost + price, "K" + edits, (f"{old}:{text}",) + made))
                cost, edits, made = best(i + 1, role[0])
                ways.append((cost + price + 2, "R" + edits, (f"{role}:{text}",) + made))
        return min(ways) if ways else (10 ** 9, "", ())

    cost, audit, made = best(0, "")
    known = {t for t, _, _ in turns if t is not None}
    roles = [r[:1] for _, r, _ in turns]
    return (max(known) - min(known) + 1 - len(known) if known else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest())


def compare(rows, found):
    convs = {}
    for conv, turn, role, text, *_ in rows:
        convs.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert len(found) == len(convs)
    for r in found:
        turns = sorted(convs[r[0]], key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert tuple(r)[1:] == plain_report(turns), turns


def made_up(rng, conv, n):
    """Turns with faults of all kinds: unknown and null roles, null, blank, repeated and broken-off texts, null and repeated turns."""
    pick = lambda *some: some[rng.integers(len(some))]
    return [(conv, None if rng.random() < .05 else int(i * pick(1, 1, 1, 2)), pick("user", "assistant", "user", "assistant", "system", "tool", "", None),
             pick("Yes.", "No!", f"Say {i}.", f"What {i}?", f"Well {i}", "", " \n", None, f"Done {i}. \t"), "clash") for i in range(n)]


def test_repairs_are_the_cheapest_and_least(spark):
    rng = np.random.default_rng(4)
    rows = [r for conv in range(150) for r in made_up(rng, conv, rng.integers(1, 9))]
    rows += made_up(rng, None, 40) + made_up(rng, -1, 120) + [(-2, 3, "user", "Same.", "x")] * 30 + [(-3, None, "user", "", "x")]
    for block_rows in (None, 4):
        edited = conversation_repair.repaired(spark.createDataFrame(rows, ROWS).repartition(5), block_rows=block_rows)
        compare(rows, conversation_repair.report(edited).collect())


def test_conversations_without_rows_are_reported(spark):
    ids = spark.createDataFrame([(1,), (None,)], "conv_id long")
    found = conversations_repaired(spark.createDataFrame([], ROWS), ids).collect()
    assert {tuple(r)[1:] for r in found} == {(0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())} and len(found) == 2


def test_sample_conversations(spark, sf_odd):
    rows = spark.read.parquet(f"{sf_odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    compare([tuple(r) for r in rows.collect()], conversation_repair.report(conversation_repair.repaired(rows)).collect())

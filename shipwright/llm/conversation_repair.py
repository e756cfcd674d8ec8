"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns by turns. Each
row of a damaged one is kept, given another role (user or assistant) or deleted, and empty turns
are inserted where one is missing. Blank and repeated rows are always deleted; keeping a text that
breaks off has a price. Of equally cheap repairs, the one whose edits come first in ASCII order is taken:
D(elete), I(nsert), K(eep), R(ole).

The cheapest way is found from the end: for each state that the repaired part can be in, what does the rest cost?
These costs are stored only at checkpoints, about a square root of the rows apart. Walking forward, the rows from one
checkpoint to the next are worked out again, and each step takes the first edit that is still cheapest. A
conversation of any length is split in the same way between tasks: blocks of rows give their cost from every
state to every other, which yields the costs and states at the blocks' ends, and then the blocks are walked side by side.

Edge cases: a null role or text counts as one space, so such a text is blank; a null turn comes first; rows of one
turn are ordered by role and text; a null conversation key is a conversation like any other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from shipwright.llm.tables import null_safe
from shipwright.session import stored

DELETE, INSERT, RELABEL, BROKEN_OFF = 3, 2, 2, 1
#: States of the repaired part: empty, or its last turn's role. From each, the roles that may follow, by initial.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: What completing the conversation costs from each state, and the turns inserted for it.
END, CLOSING = (0, 2 * INSERT, INSERT, 0), ("", "UA", "A", "")
#: The fewest rows of a block; long tables get blocks of about a square root of their rows.
BLOCK_ROWS = 4096

ROLE_OF = {"U": "user", "A": "assistant", "u": "user", "a": "assistant"}


@lru_cache(1 << 16)
def _step(row: str, after: tuple[float, ...]) -> tuple[tuple[float, ...], float, tuple[tuple[str, int] | None, ...]]:
    """One row backwards: costs from each state before it, less their minimum; that minimum; and each state's edits and next state.

    ``row`` is the initial of its role, in upper case if its text breaks off, or "-" if it must go.
    ``after`` has the costs behind the row. In edits, U and A insert a turn, u and a change the role, K keeps and D deletes.
    """
    options = []  # of each state: (edit, cost, next state) that consume the row, in ASCII order
    for state, follows in enumerate(FOLLOWS):
        ways = [("D", DELETE + after[state], state)]
        if row != "-":
            price = BROKEN_OFF if row.isupper() else 0
            if row.lower() in follows:
                ways.append(("K", price + after[follows[row.lower()]], follows[row.lower()]))
            role = "a" if "a" in follows else "u"
            ways.append((role, RELABEL + price + after[follows[role]], follows[role]))
        options.append(ways)
    cost = [min(c for _, c, _ in ways) for ways in options]
    fill = [("A", ASSISTANT) if "a" in follows else ("U", USER) for follows in FOLLOWS]
    for _ in FOLLOWS:
        cost = [min(c, INSERT + cost[to]) for c, (_, to) in zip(cost, fill)]
    moves = []
    for state in range(len(FOLLOWS)):
        edits = ""
        while cost[state] < inf:
            best = next((way for way in options[state] if way[1] == cost[state]), None)
            turn, to = fill[state]
            if best and (best[0] == "D" or INSERT + cost[to] > cost[state]):
                moves.append((edits + best[0], best[2]))
                break
            edits, state = edits + turn, to
        else:
            moves.append(None)
    least = min(cost)
    return tuple(c - least for c in cost), least, tuple(moves)


def costs_before(rows: str, after: tuple[float, ...]) -> tuple[float, ...]:
    """The costs from each state before ``rows``, given those behind them."""
    total = 0
    for row in reversed(rows):
        after, least, _ = _step(row, after)
        total += least
    return tuple(c + total for c in after)


def walk(rows: str, after: tuple[float, ...], state: int) -> tuple[list[str], int]:
    """The edits of each row and the last state, from ``state`` on and with the costs ``after`` the last row."""
    stride = max(isqrt(len(rows)), 1)
    checkpoints = []
    for at in range((len(rows) - 1) // stride * stride, -1, -stride):
        checkpoints.append((at, after))
        for row in reversed(rows[at:at + stride]):
            after = _step(row, after)[0]
    edits = []
    for at, after in reversed(checkpoints):
        moves = []
        for row in reversed(rows[at:at + stride]):
            after, _, move = _step(row, after)
            moves.append(move)
        for move in reversed(moves):
            edit, state = move[state]
            edits.append(edit)
    return edits, state


def _less_minimum(costs: list[float]) -> tuple[float, ...]:
    return tuple(c - min(costs) for c in costs)


@arrow_udf(ArrayType(DoubleType()))
def _crossing(rows: pa.Array) -> pa.Array:
    """For each block, the costs from every state (first) to every state (second)."""
    only = [tuple(0.0 if state == last else inf for state in range(4)) for last in range(4)]
    crossed = ([costs_before(r, last) for last in only] for r in rows.to_pylist())
    return pa.array([[c[last][first] for first in range(4) for last in range(4)] for c in crossed], pa.list_(pa.float64()))


@arrow_udf(ArrayType(ArrayType(DoubleType())))
def _costs_behind(crossings: pa.Array) -> pa.Array:
    """The costs behind each of a conversation's blocks."""
    out = []
    for blocks in crossings.to_pylist():
        costs = [tuple(map(float, END))]
        for c in reversed(blocks[1:]):
            costs.append(_less_minimum([min(c[4 * a + b] + costs[-1][b] for b in range(4)) for a in range(4)]))
        out.append(costs[::-1])
    return pa.array(out, pa.list_(pa.list_(pa.float64())))


@arrow_udf(ArrayType(IntegerType()))
def _left_in(rows: pa.Array, after: pa.Array) -> pa.Array:
    """The state behind each block for each state before it; -1 where no way leads on."""
    out = []
    for row, costs in zip(rows.to_pylist(), after.to_pylist()):
        before = costs_before(row, tuple(costs))
        out.append([walk(row, tuple(costs), state)[1] if before[state] < inf else -1 for state in range(4)])
    return pa.array(out, pa.list_(pa.int32()))


@arrow_udf(ArrayType(StringType()))
def _edits(rows: pa.Array, after: pa.Array, state: pa.Array, last: pa.Array) -> pa.Array:
    out = []
    for row, costs, start, ends in zip(*(x.to_pylist() for x in (rows, after, state, last))):
        edits, state_after = walk(row, tuple(costs), start)
        out.append(edits + [CLOSING[state_after] if ends else ""])
    return pa.array(out, pa.list_(pa.string()))


def repaired(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
             block_rows: int | None = None) -> DataFrame:
    """Every row in its conversation's order (``at``), with its ``fault`` and the ``edits`` made from the row before up to it.

    Equal rows are one with their number in ``copies``; all but the first are deleted. ``closing`` are the turns inserted after
    the last row. The columns are ``key``, turn, role, text, copies, at, fault (blank, duplicate, truncated or null), edits, closing.
    """
    said = rows.groupBy(F.col(key).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    order = ["conv", F.asc_nulls_first("turn"), "role", "text"]
    # A range of the order goes to each task, so a long conversation is spread over several.
    said = stored(said.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")

    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    marks = said.select("conv", "at", F.substring("role", 1, 1).alias("initial"), blank.alias("blank"),
                        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"),
                        F.sha2(F.concat("role", F.lit("\n"), F.sha2("text", 256)), 256).alias("said"))
    first = marks.groupBy("conv", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated")
    marks = marks.join(first, "at", "left").select("conv", "at", "initial", fault.alias("fault"))

    if block_rows is None:
        block_rows = max(BLOCK_ROWS, isqrt(said.count()))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    blocks = marks.groupBy("conv", F.shiftright("at", block_rows.bit_length() - 1).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", mark.alias("mark"), "fault"))).alias("rows"))
    blocks = stored(blocks.withColumn("marks", F.array_join("rows.mark", "")), "blocks")

    # Conversations in several blocks: costs behind each block, then the state before it.
    count = blocks.groupBy("conv").agg(F.count(F.lit(1)).alias("n"), F.max("block").alias("last"))
    long = stored(null_safe(blocks.select("conv", "block", "marks"), count.filter("n > 1").select("conv"), ["conv"], "left_semi"), "long")
    listed = long.select("conv", "block", _crossing("marks").alias("crossing")).groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("block", "crossing"))).alias("all"))
    behind = listed.select("conv", F.explode(F.arrays_zip(F.col("all.block").alias("block"), _costs_behind("all.crossing").alias("after"))).alias("x"))
    behind = stored(null_safe(long, behind.select("conv", "x.*"), ["conv", "block"], "inner"), "behind")
    left_in = behind.select("conv", "block", "after", _left_in("marks", "after").alias("to")).groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("block", "after", "to"))).alias("all"))
    states = F.aggregate("all", F.array(F.lit(START)), lambda seen, b: F.concat(seen, F.array(F.get(b["to"], F.element_at(seen, -1)))))
    entered = left_in.select("conv", F.explode(F.arrays_zip(
        F.col("all.block").alias("block"), F.col("all.after").alias("after"), F.slice(states, F.lit(1), F.size("all")).alias("state"))).alias("x"))
    blocks = null_safe(null_safe(blocks, entered.select("conv", "x.*"), ["conv", "block"]), count, ["conv"])
    end = F.array(*[F.lit(float(c)) for c in END])
    edited = blocks.select("rows", _edits("marks", F.coalesce("after", end), F.coalesce("state", F.lit(START)), F.col("block") == F.col("last")).alias("edits"))
    edited = edited.select(F.posexplode("rows").alias("i", "row"), "edits").select(
        "row.at", "row.fault", F.get("edits", F.col("i")).alias("edits"),
        F.when(F.col("i") == F.size("edits") - 2, F.element_at("edits", -1)).otherwise("").alias("closing"))
    return said.join(edited, "at").withColumnRenamed("conv", key)


def report(edited: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repaired``: its gaps, faults, cost and edits, and the digest of its repaired text.

    The digest is taken over the turns in order, so one task reads a conversation's rows one after another, holding none but its edits.
    """
    counted = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def row() -> dict:
            span = now["high"] - now["low"] + 1 - now["turns"] if now["turns"] else 0
            return {key: now["key"], "gaps": int(span), **{c: now[c] for c in counted[1:]}, "audit": "".join(now["audit"]), "repaired_sha256": now["sha"].hexdigest()}

        for batch in batches:
            schema = pa.schema([batch.schema.field(key)] + [(c, pa.int64()) for c in counted] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
            for r in batch.to_pylist():
                if now is None or r[key] != now["key"]:
                    if now is not None:
                        done.append(row())
                    now = {"key": r[key], "low": None, "high": None, "turns": 0, "before": None, "audit": [], "sha": sha256(), "lines": 0} | {c: 0 for c in counted}
                if r["turn"] is not None and r["turn"] != now["high"]:
                    now["low"] = r["turn"] if now["low"] is None else now["low"]
                    now["high"], now["turns"] = r["turn"], now["turns"] + 1
                pair = None if now["before"] is None else now["before"] + r["role"][:1]
                now["illegal"] += (pair is not None and pair not in ("su", "ua", "au")) + r["copies"] - 1  # copies follow their own role
                now["before"] = r["role"][:1]
                if r["fault"]:
                    now[r["fault"]] += 1
                now["blank" if r["fault"] == "blank" else "duplicate"] += r["copies"] - 1
                for edit in r["edits"] + r["closing"]:
                    if edit != "D":
                        made = edit in "UA"
                        line = f"{ROLE_OF.get(edit, r['role'])}:{'' if made else r['text']}"
                        now["sha"].update(("\n" * (now["lines"] > 0) + line).encode())
                        now["lines"] += 1
                        now["cost"] += INSERT if made else (edit != "K") * RELABEL + (r["fault"] == "truncated") * BROKEN_OFF
                    else:
                        now["cost"] += DELETE
                now["cost"] += DELETE * (r["copies"] - 1)
                now["audit"].append(r["edits"].translate(INITIALS) + "D" * (r["copies"] - 1) + r["closing"].translate(INITIALS))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([row()], schema)

    out = edited.select(key).schema
    for c in counted:
        out = out.add(c, "long")
    out = out.add("audit", "string").add("repaired_sha256", "string")
    rows = edited.select(key, "at", "turn", "role", "text", "copies", "fault", "edits", "closing").repartition(key).sortWithinPartitions(key, "at")
    return rows.mapInArrow(summed, out)


#: The edits as a reader sees them: what was inserted or relabelled shows in the repaired turns.
INITIALS = str.maketrans("UAua", "IIRR")

"""Repair of conversations: the cheapest edits that give turns in order, with system, user and assistant roles.

A repaired conversation is empty, or a system turn or none, followed by pairs of a user and an assistant
turn. Each row is kept, deleted or given the other role, and empty turns can be inserted. Going backward, a
vector holds the cheapest cost to the end for each state; only every square root of a run's rows is such a
vector stored. Going forward, the vectors of one block at a time are worked out again, and of the edits
that keep to the cheapest cost, the one whose initial comes first is taken.

Spark sorts the rows and cuts them into ranges, so a long conversation spreads over many tasks. At most two
conversations of a range go on in other ranges. For these, a first pass gives the driver one small table of
costs from state to state per range, from which it works out the costs at the cuts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from math import inf, isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhours.llm.batches import map_batches, share_code
from workhours.llm.expressions import NOT_SPACE, SPACE
from workhours.llm.stored import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

# A state is what the repaired turns so far end with: 0 nothing, 1 the system turn, 2 a user, 3 an assistant.
# Every state allows one made role, whether by a new role or a new turn.
STATES = range(4)
MADE_ROLE = ("u", "u", "a", "u")
AFTER_MADE = (2, 2, 3, 2)

Costs = tuple[float, ...]


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in STATES:
        costs = [min(costs[s], INSERT_COST + costs[AFTER_MADE[s]]) for s in STATES]
    return costs


END: Costs = tuple(_with_inserts([0, inf, inf, 0]))


@cache
def row_edits(code: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """The edits of a row in a state, as (initial, cost, next state), by initial.

    A code is the role's initial and then ``x`` if the row has to go, or ``t`` if its text is truncated.
    """
    edits = [(DELETE, DELETE_COST, state)]
    if not code.endswith("x"):
        extra = TRUNCATED_COST if code.endswith("t") else 0
        if code[0] == "s" and state == 0:
            edits.append((KEEP, extra, 1))
        elif code[0] == MADE_ROLE[state]:
            edits.append((KEEP, extra, AFTER_MADE[state]))
        edits.append((REROLE, REROLE_COST + extra, AFTER_MADE[state]))
    return tuple(edits)


@cache
def before(code: str, after: Costs) -> tuple[Costs, float]:
    """The costs to the end before a row, given those after it; the least is taken off and returned as well.

    Without it, few different vectors occur, and each is worked out once.
    """
    costs = _with_inserts([min(cost + after[to] for _, cost, to in row_edits(code, s)) for s in STATES])
    least = min(costs)
    return tuple(c - least for c in costs), least


def costs_through(codes: list[str]) -> list[float]:
    """The cheapest cost of a run of rows from each state to each state, row by row of the matrix."""
    through = []
    for end in STATES:
        costs, total = tuple(0 if s == end else inf for s in STATES), 0
        for code in reversed(codes):
            costs, least = before(code, costs)
            total += least
        through.append([total + c for c in costs])
    return [through[end][start] for start in STATES for end in STATES]


def cheapest_edits(codes: list[str], after: Costs, state: int) -> Iterator[tuple[str, str, int, int]]:
    """Per row, the initials of its edits, the roles they make, their cost and the state they lead to."""
    block = isqrt(len(codes)) + 1
    checkpoints = {len(codes): after}
    costs = after
    for i in reversed(range(len(codes))):
        costs, _ = before(codes[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    for start in range(0, len(codes), block):
        end = min(start + block, len(codes))
        known, costs = [], checkpoints[end]
        for i in reversed(range(start, end)):
            later = costs
            costs, least = before(codes[i], later)
            known.append((codes[i], costs, least, later))
        for code, here, least, later in reversed(known):
            initials = made = ""
            paid = 0
            while True:
                tight = [e for e in row_edits(code, state) if e[1] + later[e[2]] == here[state] + least]
                if not (tight and tight[0][0] == DELETE) and INSERT_COST + here[AFTER_MADE[state]] == here[state]:
                    initials, made, paid = initials + INSERT, made + MADE_ROLE[state], paid + INSERT_COST
                    state = AFTER_MADE[state]
                    continue
                initial, cost, to = tight[0]
                made += MADE_ROLE[state] if initial == REROLE else "-"
                initials, paid, state = initials + initial, paid + cost, to
                break
            yield initials, made, paid, state


def _runs(rows: pd.DataFrame) -> list[tuple[int, pd.DataFrame]]:
    """The rows of one range by conversation, in order."""
    return [(int(conv), run) for conv, run in rows.sort_values("row").groupby("conv_id", sort=False)]


def cut_costs(rows: pd.DataFrame) -> pd.DataFrame:
    """For the first and last conversation of a range, which may go on in others: its costs and last role."""
    runs = _runs(rows)
    ends = {conv: run for conv, run in (runs[0], runs[-1])}
    found = [(int(rows["part"].iloc[0]), conv, run["code"].iloc[-1][0], costs_through(list(run["code"]))) for conv, run in ends.items()]
    return pd.DataFrame(found, columns=["part", "conv_id", "last", "costs"])


def costs_at_cuts(ends: Iterable) -> dict[tuple[int, int], tuple[Costs, str | None, bool]]:
    """For each part of a conversation that lies in several ranges: the costs after it, the role before it, and if it is the last."""
    parts = defaultdict(list)
    for end in ends:
        parts[end["conv_id"]].append(end)
    cuts = {}
    for conv, runs in parts.items():
        runs.sort(key=lambda r: r["part"])
        after = END
        for k in reversed(range(len(runs) if len(runs) > 1 else 0)):
            cuts[runs[k]["part"], conv] = (after, runs[k - 1]["last"] if k else None, k == len(runs) - 1)
            through = runs[k]["costs"]
            costs = [min(through[4 * s + t] + after[t] for t in STATES) for s in STATES]
            after = tuple(c - min(costs) for c in costs)
    return cuts


EDITS = "part long, conv_id long, row long, entry int, edits string, made string, cost long, illegal boolean, leaves int"


def edit_range(rows: pd.DataFrame, cuts: dict) -> pd.DataFrame:
    """The edits of a range's rows; a conversation that began in an earlier range gets them for every state it may enter in."""
    part, found = int(rows["part"].iloc[0]), []
    for conv, run in _runs(rows):
        after, previous, last = cuts.get((part, conv), (END, None, True))
        codes, ids = list(run["code"]), list(run["row"])
        pairs = [(previous or "") + codes[0][0], *(a[0] + b[0] for a, b in zip(codes, codes[1:]))]
        illegal = [len(p) == 2 and p not in ("su", "ua", "au") for p in pairs]
        for entry in STATES if previous is not None else (0,):
            for k, (edits, made, cost, state) in enumerate(cheapest_edits(codes, after, entry)):
                leaves = state if k == len(codes) - 1 and (part, conv) in cuts else None
                while last and k == len(codes) - 1 and END[state]:
                    edits, made, cost, state = edits + INSERT, made + MADE_ROLE[state], cost + INSERT_COST, AFTER_MADE[state]
                found.append((part, conv, ids[k], entry, edits, made, cost, illegal[k], leaves))
    frame = pd.DataFrame(found, columns=[c.split()[0] for c in EDITS.split(", ")])
    return frame.astype({"leaves": "Int32"})


def entries(exits: Iterable) -> list[tuple[int, int, int]]:
    """(part, conv_id, state it is entered in) for each part of a conversation that lies in several ranges."""
    leaves = defaultdict(dict)
    for e in exits:
        leaves[e["conv_id"], e["part"]][e["entry"]] = e["leaves"]
    found, state, current = [], 0, None
    for conv, part in sorted(leaves):
        state = state if conv == current else 0
        found.append((part, conv, state))
        current, state = conv, leaves[conv, part][state]
    return found


def _in_order(conversations: DataFrame) -> DataFrame:
    """The rows by conversation and turn with an ascending ``row``, and the range (``part``) each lies in."""
    or_space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), or_space("role"), or_space("text"))
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 50))
    ordered = ranges.sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(ordered.select("*", F.spark_partition_id().cast("long").alias("part"), F.monotonically_increasing_id().alias("row")), "conversations")


def _first_fault(repeated: Column) -> Column:
    """A row's first fault: blank, duplicate, truncated or none (null)."""
    return (
        F.when(~F.col("text").rlike(NOT_SPACE), "blank")
        .when(repeated, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated")
    )


def repair(conversations: DataFrame) -> DataFrame:
    """Every row of ``conversations`` (conv_id, turn, role, text) with its first fault and its cheapest edits.

    Returns conv_id, turn, role, text, ``row`` (ascending by conversation and turn), ``fault`` (blank,
    duplicate, truncated or null), ``edits`` (initials, in order), ``made`` (``u`` or ``a`` for each edit that
    makes a role, else ``-``), ``cost`` and ``illegal`` (this role can't follow the one before it).

    A null role or text counts as one space. Null turns come first, and rows of one turn come by role and
    then text, so rows that repeat a turn have a fixed order. Rows without a conversation are left out. An
    empty table gives no rows, and other columns are ignored.
    """
    share_code(conversations.sparkSession)
    ordered = _in_order(conversations.where(F.col("conv_id").isNotNull()))
    message = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    firsts = ordered.groupBy("conv_id", message.alias("message")).agg(F.min("row").alias("row")).select("row", F.lit(False).alias("repeated"))
    faults = ordered.join(firsts, "row", "left").select("part", "conv_id", "row", F.substring("role", 1, 1).alias("initial"), _first_fault(F.col("repeated").isNull()).alias("fault"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("")
    codes = stored(faults.select("part", "conv_id", "row", "fault", F.concat(known, mark).alias("code")), "conversation_codes")

    ranges = codes.select("part", "conv_id", "row", "code").groupBy("part")
    cuts = costs_at_cuts(ranges.applyInPandas(cut_costs, "part long, conv_id long, last string, costs array<double>").collect())
    edits = stored(ranges.applyInPandas(lambda rows: edit_range(rows, cuts), EDITS), "conversation_edits")
    exits = edits.where(F.col("leaves").isNotNull()).select("conv_id", "part", "entry", "leaves").collect() if cuts else []
    entered = conversations.sparkSession.createDataFrame(entries(exits), "part long, conv_id long, entered int")
    chosen = edits.join(F.broadcast(entered), ["part", "conv_id"], "left").where(F.col("entry") == F.coalesce("entered", F.lit(0)))
    edited = chosen.select("row", "edits", "made", "cost", "illegal").join(codes.select("row", "fault"), "row")
    return ordered.drop("part").join(edited, "row")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """One row per edit of :func:`repair`, in order of ``row`` and ``step``: conv_id, edit, role and text.

    Without the rows whose ``edit`` is D, these are the repaired conversations.
    """
    step = lambda i: F.struct(i.alias("step"), F.substring("edits", i, F.lit(1)).alias("edit"), F.substring("made", i, F.lit(1)).alias("made"))
    steps = repaired.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("edits")), step)).alias("s"))
    role = F.when(F.col("s.made") == "u", "user").when(F.col("s.made") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("s.edit") == INSERT, "").otherwise(F.col("text"))
    return steps.select("conv_id", "row", "s.step", "s.edit", role.alias("role"), text.alias("text"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per conversation, its edits and the hash of its repaired turns, from sorted rows that pass by once."""
    conv, audit, digest, empty = None, [], hashlib.sha256(), True
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.conv_id != conv:
                if conv is not None:
                    done.append((conv, "".join(audit), digest.hexdigest()))
                conv, audit, digest, empty = row.conv_id, [], hashlib.sha256(), True
            audit.append(row.edit)
            if row.edit != DELETE:
                digest.update(f"{'' if empty else chr(10)}{row.role}:{row.text}".encode())
                empty = False
        yield pd.DataFrame(done, columns=["conv_id", "audit", "repaired_sha256"])
    if conv is not None:
        yield pd.DataFrame([(conv, "".join(audit), digest.hexdigest())], columns=["conv_id", "audit", "repaired_sha256"])


def report(conversations: DataFrame) -> DataFrame:
    """Per conversation: missing turns, faults, roles out of order, the cost and initials of its edits, and a hash.

    ``gaps`` counts the turn numbers missing between the smallest and the largest. ``repaired_sha256`` is
    that of the repaired turns as ``role:text`` lines; a hash runs over its text in order, so each
    conversation passes through one task, sorted, and is never held whole. Odd rows count as in :func:`repair`.
    """
    repaired = stored(repair(conversations), "conversations_repaired")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = repaired.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *faults, F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    turns = repaired_turns(repaired).repartition("conv_id").sortWithinPartitions("conv_id", "row", "step")
    return counts.join(map_batches(turns, _digests, "conv_id long, audit string, repaired_sha256 string"), "conv_id")

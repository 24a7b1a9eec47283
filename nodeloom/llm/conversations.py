"""Repairs conversations so that roles read: at most one system turn first, then user and
assistant in turn, ending with the assistant.

The cheapest edits are found by Hirschberg's divide and conquer. What may follow depends only
on four states: nothing yet, after the system turn, after a user, after an assistant. A vector of
least costs by state is carried forward from the start and another one backward from the end;
where they meet, the state on the cheapest way is fixed, and both halves are solved the same way.
Only two vectors are held at a time, besides one number a turn.

A conversation of any length is spread over tasks: turns are sorted into sections, a section sums
up as a table of costs from state to state, and the same search fixes the states between sections.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodeloom.llm.tables import written

NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
LEFT_TRUNCATED = 5
NO_FAULT, MUST_GO, TRUNCATED = range(3)
INITIALS = ["s", "u", "a", ""]
# Turns still to insert after the last one, by state.
CLOSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


def _alternate(state: int) -> int:
    """The state after a turn of the role that is due."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn whose role stays, or None if it can't stand here."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    due = _alternate(state)
    return due if initial == ("a" if due == ASSISTANT else "u") else None


def _turn_steps(initial: str, fault: int) -> tuple:
    """``steps[before][after]``: least cost and its edits to get past one turn, or None. Edits
    before the turn are inserts; the last one is what happens to the turn itself."""
    table = [[None] * 4 for _ in STATES]
    late = LEFT_TRUNCATED if fault == TRUNCATED else 0
    for before in STATES:
        state = before
        for inserts in range(3):
            ways = [(DELETE, state, 0)]
            if fault != MUST_GO:
                ways += [(REROLE, _alternate(state), late), (KEEP, _kept(state, initial), late)]
            for edit, after, extra in ways:
                if after is not None:
                    way = (inserts * COSTS[INSERT] + COSTS[edit] + extra, INSERT * inserts + edit)
                    table[before][after] = min(table[before][after] or way, way)
            state = _alternate(state)
    return tuple(map(tuple, table))


# By kind of turn: three faults for each initial.
TURN_STEPS = [_turn_steps(initial, fault) for initial in INITIALS for fault in range(3)]


def _only(state: int) -> tuple:
    return tuple((0, 0) if s == state else None for s in STATES)


@lru_cache(maxsize=1 << 16)
def _forward(vector: tuple, steps: tuple) -> tuple[int, tuple]:
    """What is added to all costs, and for each state its cost and the rank of its edits in the
    order of characters. Edits up to one turn are never the beginning of other such edits, so
    ranks can be told from those before and the last step."""
    best = []
    for after in STATES:
        ways = [(held[0] + steps[before][after][0], held[1], steps[before][after][1])
                for before, held in enumerate(vector) if held and steps[before][after]]
        best.append(min(ways) if ways else None)
    order = sorted({way[1:] for way in best if way})
    least = min(way[0] for way in best if way)
    return least, tuple(way and (way[0] - least, order.index(way[1:])) for way in best)


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple, steps: tuple) -> tuple:
    """Least cost from each state to the end, less the smallest of them."""
    out = []
    for before in STATES:
        ways = [steps[before][after][0] + cost for after, cost in enumerate(costs)
                if cost is not None and steps[before][after]]
        out.append(min(ways) if ways else None)
    least = min(cost for cost in out if cost is not None)
    return tuple(None if cost is None else cost - least for cost in out)


def _carried(vector: tuple, steps: list[tuple]) -> tuple[int, tuple]:
    total = 0
    for step in steps:
        more, vector = _forward(vector, step)
        total += more
    return total, vector


def _crossings(steps: list[tuple], start: int, end: int) -> list[int]:
    """The states between the steps on the cheapest way from ``start`` to ``end``; of equally
    cheap ways, the one whose edits come first in the order of characters."""
    if len(steps) < 2:
        return []
    middle = len(steps) // 2
    ahead = _carried(_only(start), steps[:middle])[1]
    behind = tuple(0 if s == end else None for s in STATES)
    for step in reversed(steps[middle:]):
        behind = _backward(behind, step)
    state = min((ahead[s][0] + behind[s], ahead[s][1], s) for s in STATES if ahead[s] and behind[s] is not None)[2]
    return _crossings(steps[:middle], start, state) + [state] + _crossings(steps[middle:], state, end)


def _section_steps(turns: list[int]) -> list[int]:
    """All turns of a section as one step: cost and rank by states before and after, or -1."""
    flat = []
    for before in STATES:
        total, vector = _carried(_only(before), [TURN_STEPS[turn] for turn in turns])
        for held in vector:
            flat += [total + held[0], held[1]] if held else [-1, -1]
    return flat


def _section_edits(turns: list[int], start: int, end: int) -> str:
    steps = [TURN_STEPS[turn] for turn in turns]
    states = [start, *_crossings(steps, start, end), end]
    return "".join(step[a][b][1] for step, a, b in zip(steps, states, states[1:]))


def _join_sections(sections: list[list[int]]) -> tuple[int, list[int]]:
    """Least cost of a conversation, and the states around its sections."""
    steps = [tuple(tuple(None if flat[at] < 0 else (flat[at], flat[at + 1]) for at in range(8 * s, 8 * s + 8, 2))
                   for s in STATES) for flat in sections]
    total, vector = _carried(_only(NOTHING), steps)
    cost, _, end = min((held[0] + COSTS[INSERT] * CLOSING[s], held[1], s) for s, held in enumerate(vector) if held)
    return total + cost, [NOTHING, *_crossings(steps, NOTHING, end), end]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns by conversation and turn number with a ``position`` in that order, written to
    the shared folder. Equal turn numbers are ordered by role and text, and nulls come first. A
    null role or text counts as one blank."""
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    return written(rows.withColumn("position", F.monotonically_increasing_id()), "ordered-turns")


def judged_turns(ordered: DataFrame) -> DataFrame:
    """``conv_id, turn, position, initial, fault`` of each turn; the first fault that fits counts.

    ``blank``: only white space. ``duplicate``: role and text were seen before in the conversation.
    ``truncated``: the last character that isn't white space doesn't end a sentence.
    """
    turns = ordered.select(
        "conv_id", "turn", "position", F.substring("role", 1, 1).alias("initial"),
        F.xxhash64("role", "text").alias("said"), F.hash("text", "role").alias("said_too"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.col("text").rlike(r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z").alias("open"))
    # Joined by position, so that a text that is often repeated does not gather in one task.
    new = turns.groupBy("conv_id", "said", "said_too").agg(F.min("position").alias("position")).select(
        "position", F.lit(True).alias("new"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate")
             .when(F.col("open"), "truncated"))
    return turns.join(new, "position", "left").select("conv_id", "turn", "position", "initial", fault.alias("fault"))


def cheapest_edits(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``conv_id, position, edits`` of each section, and ``conv_id, cost`` of each conversation.

    ``edits`` has a letter for each edit in order: K a turn stays, R it gets the role that is due,
    D it goes, I an empty one of the role that is due comes in. Inserts after the last turn are left out.
    """
    kind = 3 * (F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2)
                .otherwise(3)) + F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(
                    F.col("fault") == "truncated", TRUNCATED).otherwise(NO_FAULT)
    sections = judged.groupBy("conv_id", F.shiftright("position", 33).alias("section")).agg(
        F.min("position").alias("position"), F.sort_array(F.collect_list(F.struct("position", kind.alias("kind")))).alias("turns"))
    sections = sections.select("conv_id", "position", F.col("turns.kind").alias("turns"))

    @F.pandas_udf("array<long>")
    def steps(turns: pd.Series) -> pd.Series:
        return turns.map(lambda held: _section_steps(held.tolist()))

    @F.pandas_udf("struct<cost long, states array<int>>")
    def states(held: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_join_sections([flat.tolist() for flat in one]) for one in held], columns=["cost", "states"])

    @F.pandas_udf("string")
    def edits(turns: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([_section_edits(t.tolist(), a, b) for t, a, b in zip(turns, start, end)], dtype=object)

    sections = written(sections.withColumn("steps", steps("turns")), "turn-sections")
    whole = sections.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "steps"))).alias("parts"))
    whole = whole.select("conv_id", F.col("parts.position").alias("positions"), states("parts.steps").alias("found"))
    whole = written(whole.select("conv_id", "positions", "found.*"), "conversation-states")
    around = whole.select(F.inline(F.arrays_zip(
        F.col("positions").alias("position"), F.col("states").alias("start"),
        F.slice("states", 2, F.size("positions")).alias("end")))).where("position is not null")
    return (sections.join(around, "position").select("conv_id", "position", edits("turns", "start", "end").alias("edits")),
            whole.select("conv_id", "cost"))


def _in_order(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """Each conversation's turns in order within one partition, each section after its edits. Only
    the sort holds more than a batch, and it spills."""
    rows = ordered.select("conv_id", "position", F.lit(None).cast("string").alias("edits"), "role", "text")
    nothing = F.lit(None).cast("string")
    rows = rows.union(edits.select("conv_id", "position", "edits", nothing, nothing))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position", F.col("edits").isNull())


def _replayed(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """``conv_id, edit, role, text`` of each edit in order, and after a conversation's last one a
    row with its id alone."""
    last, state, edits = (), NOTHING, iter("")

    def inserted() -> tuple:
        nonlocal state
        state = _alternate(state)
        return last[0], INSERT, "assistant" if state == ASSISTANT else "user", ""

    for frame in frames:
        ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
        for conv_id, new_edits, role, text in zip(ids, frame["edits"], frame["role"], frame["text"]):
            if last != (conv_id,):
                if last:
                    yield from [inserted() for _ in range(CLOSING[state])]
                    yield last[0], None, None, None
                last, state = (conv_id,), NOTHING
            if isinstance(new_edits, str):
                edits = iter(new_edits)
                continue
            edit = next(edits)
            while edit == INSERT:
                yield inserted()
                edit = next(edits)
            if edit == REROLE:
                state = _alternate(state)
                role = "assistant" if state == ASSISTANT else "user"
            elif edit == KEEP:
                state = _kept(state, role[:1])
            yield conv_id, edit, role, text
    if last:
        yield from [inserted() for _ in range(CLOSING[state])]
        yield last[0], None, None, None


def _frames(rows: Iterator[tuple], names: list[str], characters: int = 1 << 24) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(x) for x in row if isinstance(x, str))
        if size > characters:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. Rows without
    a ``conv_id`` form a conversation of their own. Deleted turns are left out.
    """
    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            place = 0
            for conv_id, edit, role, text in _replayed(frames):
                if edit is None:
                    place = 0
                elif edit != DELETE:
                    yield conv_id, place, role, text, edit
                    place += 1
        yield from _frames(rows(), ["conv_id", "place", "role", "text", "edit"])

    ordered = ordered_turns(turns)
    edits, _ = cheapest_edits(judged_turns(ordered))
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return _in_order(ordered, edits).mapInPandas(repair, f"conv_id {kind}, place long, role string, text string, edit string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: what was wrong, and what its repair takes.

    ``gaps``: turn numbers missing between the smallest and the largest. ``blank``, ``duplicate``,
    ``truncated``: turns by their first fault. ``illegal``: neighbours whose roles can't follow one
    another. ``cost`` and ``audit``: the cheapest edits, a letter each. ``repaired_sha256``: digest of
    the repaired turns as ``role:text`` lines. A digest is taken in order, so one task reads a
    conversation's text as a stream. ``conversations`` may name more ids; those without turns
    have zeros, no edits and the digest of nothing.
    """
    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            digest, audit, between = hashlib.sha256(), [], b""
            for conv_id, edit, role, text in _replayed(frames):
                if edit is None:
                    yield conv_id, "".join(audit), digest.hexdigest()
                    digest, audit, between = hashlib.sha256(), [], b""
                    continue
                audit.append(edit)
                if edit != DELETE:
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
        yield from _frames(rows(), ["conv_id", "audit", "repaired_sha256"])

    ordered = ordered_turns(turns)
    judged = written(judged_turns(ordered), "judged-turns")
    edits, costs = cheapest_edits(judged)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    repaired = _in_order(ordered, edits).mapInPandas(report, f"conv_id {kind}, audit string, repaired_sha256 string")

    # A turn's successor has the next position, or is the first one of the next partition.
    edges = judged.groupBy("conv_id", F.shiftright("position", 33).alias("section")).agg(
        F.min_by("initial", "position").alias("first"), F.max_by("initial", "position").alias("last"))
    edges = edges.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("section", "first", "last"))).alias("s"))
    across = edges.select("conv_id", F.zip_with(F.expr("slice(s, 1, size(s) - 1)"), F.expr("slice(s, 2, size(s))"),
                                                lambda a, b: F.concat(a["last"], b["first"])).alias("pairs"))
    after = judged.select((F.col("position") - 1).alias("position"), F.col("conv_id").alias("next_id"),
                          F.col("initial").alias("next"))
    within = judged.join(after, "position").where(F.col("conv_id").eqNullSafe(F.col("next_id"))).select(
        "conv_id", F.concat("initial", "next").alias("pair"))
    illegal = within.union(across.select("conv_id", F.explode("pairs"))).where(~F.col("pair").isin("su", "ua", "au")).groupBy(
        "conv_id").agg(F.count("*").alias("illegal"))
    faults = judged.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])

    out = judged.select("conv_id") if conversations is None else conversations.select("conv_id").union(judged.select("conv_id"))
    out = out.distinct()
    for part in (faults, illegal, costs, repaired):
        part = part.withColumnRenamed("conv_id", "same_id")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("same_id")), "left").drop("same_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", *numbers, "audit", "repaired_sha256")

"""Conversation repair against a brute-force search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

from pyspark.sql import functions as F

from nodeloom.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, edits string, position long"
SPACE = "\x20\t\n\x0b\x0c\r"


def made_up_turns() -> list[tuple]:
    draw = random.Random(7)
    rows = []
    for conv in range(60):
        roles = draw.choice([["user", "assistant"], ["system", "user", "assistant"], ["user", "tool", "", "assistant", "system"]])
        for turn in range(draw.choice([1, 2, 5, 9, 14])):
            text = draw.choice(["Yes.", "No!", "cut off", " ", "", "a? \n", "é", f"Turn {turn}."])
            rows.append((conv, draw.choice([turn, turn, turn + 3, None]), draw.choice(roles), text, "x", 1))
    rows += [(100, 1, None, "No role.", None, None), (100, 2, "user", None, None, None), (None, 1, "user", "No id.", None, None)]
    return rows + rows[:7]


def brute_force(rows: list[tuple]) -> tuple:
    """Counts, cost, edits and digest of one conversation; each state keeps its best edits as text."""
    turns = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for _, t, r, x, *_ in rows)
    numbers = {t for _, t, *_ in rows if t is not None}
    seen, faults, best = set(), [], {"": (0, "", ())}
    can_follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(best):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                for role in ("user", "assistant"):
                    if role[0] in can_follow[last]:
                        way = (cost + 5, audit + "I", out + (role + ":",))
                        best[role[0]] = min(best.get(role[0], way), way)
        return best

    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        ways = []
        for last, (cost, audit, out) in inserted(best).items():
            ways.append((last, (cost + 2, audit + "D", out)))
            late = 5 * (fault == "truncated")
            if fault in ("", "truncated"):
                if role[:1] and role[0] in can_follow[last]:
                    ways.append((role[0], (cost + late, audit + "K", out + (f"{role}:{text}",))))
                ways += [(new[0], (cost + late + 1, audit + "R", out + (f"{new}:{text}",)))
                         for new in ("user", "assistant") if new[0] in can_follow[last]]
        best = {last: min(w for state, w in ways if state == last) for last, _ in ways}
    best = inserted(best)
    cost, audit, out = min(best[last] for last in ("", "a") if last in best)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in out))
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def expected(rows: list[tuple]) -> dict:
    by_id = lambda r: (r[0] is None, r[0] or 0)
    return {next(iter(found))[0]: brute_force(found) for found in
            (list(g) for _, g in groupby(sorted(rows, key=by_id), key=by_id))}


def test_reports_match_brute_force(spark):
    rows = made_up_turns()
    frame = spark.createDataFrame(rows, COLUMNS).repartition(4)
    ids = spark.createDataFrame([(3,), (200,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in conversations.repair_reports(frame, ids).collect()}
    assert found.pop(200) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == expected(rows)
    assert conversations.repair_reports(frame.limit(0)).count() == 0


def test_a_conversation_over_many_tasks(spark):
    """One conversation holds nearly all turns, so it is cut into sections."""
    draw = random.Random(8)
    rows = [(1, turn, draw.choice(["user", "assistant", "system"]), draw.choice([f"{turn}.", "open", "", "Same."]), None, None)
            for turn in range(900)] + [(2, 1, "user", "Hi.", None, None)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frame = spark.createDataFrame(rows, COLUMNS).repartition(5)
        edits, _ = conversations.cheapest_edits(conversations.judged_turns(conversations.ordered_turns(frame)))
        assert edits.where("conv_id = 1").count() > 2
        found = {r[0]: tuple(r[1:]) for r in conversations.repair_reports(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == expected(rows)


def test_repaired_turns_have_the_reported_digest(spark):
    frame = spark.createDataFrame(made_up_turns(), COLUMNS)
    lines = {}
    for row in conversations.repaired_turns(frame).orderBy("conv_id", "place").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
        assert row.place == len(lines[row.conv_id]) - 1
    for row in conversations.repair_reports(frame).where(F.col("conv_id").isNotNull()).collect():
        assert hashlib.sha256("\n".join(lines.get(row.conv_id, [])).encode()).hexdigest() == row.repaired_sha256

"""Repair of conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

from kestrel.llm import turn_repair

GOOD = re.compile(r"(s?(ua)+)?")


def _plain_repair(turns):
    """Cheapest, then ASCII-least edits by a best-first search; ``turns`` are ``(role, text, fault)``."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, at, kept = heapq.heappop(heap)
        roles = "".join(r[:1] or " " for r, _ in kept)
        if at == len(turns) and GOOD.fullmatch(roles):
            return cost, audit, kept
        if not GOOD.fullmatch(roles) and not any(GOOD.fullmatch(roles + more) for more in ("a", "ua")):
            continue
        for role in ("user", "assistant"):
            if cost < 3 * len(turns) + 4:
                heapq.heappush(heap, (cost + 2, audit + "I", at, kept + ((role, ""),)))
        if at < len(turns):
            own, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, kept))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, kept + ((own, text),)))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, kept + ((role, text),)))


def _plain(rows):
    """Expected report and digest of one conversation, given as ``(turn, role, text)``."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, kept = _plain_repair(turns)
    faults = [f for _, _, f in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def _conversations(spark):
    # Turns made up for the test, damaged in every way.
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "system", "tool", "", None, "User"], ["Yes.", "No!", "cut off", "", None, " \n", "Why? ", "Ok.\n ", "é?"]
    chats = {i: [(rng.choice([None, *range(9)]), rng.choices(roles, [6, 6, 2, 1, 1, 1, 1])[0], rng.choice(texts + [f"Text {k}."] * 6))
                 for k in range(rng.randint(1, 6))] for i in range(120)}
    chats[None] = [(0, "user", "Hello."), (0, "user", "Hello."), (3, "assistant", "Bye.")]
    rows = [(i, *turn, "x") for i, own in chats.items() for turn in own]
    return chats, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


def _got(report, repaired):
    digests = {r["conv_id"]: r["sha256"] for r in turn_repair.digest_conversations(repaired).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {r["conv_id"]: (*tuple(r)[1:], digests.get(r["conv_id"], nothing)) for r in report.collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    chats, turns = _conversations(spark)
    got = _got(*turn_repair.repair_conversations(spark, turns))
    assert got == {i: _plain(own) for i, own in chats.items()}
    assert turn_repair.repair_conversations(spark, turns.limit(0))[0].collect() == []


def test_a_long_conversation_is_repaired_in_segments(spark):
    rng = random.Random(9)
    good = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(2000)]
    damaged = [(t, rng.choice(["user", "assistant", role]), text[:rng.choice([99, 99, 99, 4])]) for t, role, text in good for _ in range(rng.choice([1, 1, 1, 2]))]
    turns = spark.createDataFrame([(1, *row) for row in damaged], "conv_id long, turn long, role string, text string")
    whole = _got(*turn_repair.repair_conversations(spark, turns))
    report, repaired = turn_repair.repair_conversations(spark, turns)
    assert repaired.select("segment").distinct().count() > 1
    roles = "".join(r["role"][0] for r in repaired.orderBy("segment", "number").collect())
    assert GOOD.fullmatch(roles)
    # One pass over all turns at once gives the same edits.
    rows = sorted(damaged)
    seen, symbols = set(), []
    for _, role, text in rows:
        fault = turn_repair.TO_DELETE if (role, text) in seen else turn_repair.SOUND if text.endswith(".") else turn_repair.TRUNCATED
        seen.add((role, text))
        symbols.append(3 * "sua".index(role[0]) + fault)
    runs = turn_repair.merge_runs(symbols, [1] * len(symbols))
    audit, _ = turn_repair.unroll(runs, turn_repair.NOTHING_SAID, turn_repair.AT_END, True)
    assert whole[1][6] == audit == report.collect()[0]["audit"]


def test_runs_of_any_length_cost_what_single_turns_cost():
    for symbol in range(12):
        costs = turn_repair.AT_END
        for length in range(1, 40):
            costs = turn_repair.before_run(symbol, 1, costs)
            assert turn_repair.before_run(symbol, length, turn_repair.AT_END) == costs

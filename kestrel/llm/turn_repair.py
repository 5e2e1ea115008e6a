"""Cheapest repair of conversations with damaged turns.

A good conversation is empty or an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, given another role, deleted or inserted,
each at a cost, and the cheapest edits are found by dynamic programming over four
states: nothing said, briefed, asked, answered.

A turn matters only through its symbol: the initial of its role and its kind of
fault.  Equal consecutive symbols are one run, whose min-plus transition matrix is
raised to the run's length through cached binary powers.  Since matrices combine in
any grouping, one very long conversation is handled in segments by many tasks: first
the matrix of every segment, then the cost of what follows each segment, then the
edits inside it.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from kestrel.config import new_work_dir, ship_package

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 1, 2, 3, 2
NOTHING_SAID, BRIEFED, ASKED, ANSWERED = range(4)
STATES = range(4)
#: State after a turn that is inserted or given the one role that fits.
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
#: A symbol is 3 * (place of the role's initial here, or 3) + its fault.
INITIALS = "sua"
SOUND, TRUNCATED, TO_DELETE = range(3)
BLANKS = " \t\n\x0b\x0c\r"
FAR = 1 << 60


def _times(left, right):
    """Min-plus product of two matrices."""
    return tuple(tuple(min(left[i][k] + right[k][j] for k in STATES) for j in STATES) for i in STATES)


def _apply(matrix, costs):
    return tuple(min(matrix[i][k] + costs[k] for k in STATES) for i in STATES)


def _matrix(edges: dict[tuple[int, int], int]):
    return tuple(tuple(edges.get((i, j), FAR) for j in STATES) for i in STATES)


#: Costs of reaching a state by insertions alone, three at most.
_ONE_INSERT = _matrix({(q, q): 0 for q in STATES} | {(q, NEXT[q]): INSERT for q in STATES})
_INSERTS = _times(_ONE_INSERT, _times(_ONE_INSERT, _ONE_INSERT))
#: What is still to pay at the end of a conversation, by state.
AT_END = _apply(_INSERTS, (0, FAR, FAR, 0))


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """``(letter, cost, next state)`` of what can be done with a turn in a state, in ASCII order of the letters."""
    role, fault = divmod(symbol, 3)
    found = [("D", DELETE, state)]
    if fault != TO_DELETE:
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        after = BRIEFED if (role, state) == (0, NOTHING_SAID) else NEXT[state] if role == NEXT[state] - 1 else None
        if after is not None:
            found.append(("K", extra, after))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@lru_cache(maxsize=None)
def _power(symbol: int, exponent: int):
    """Transition over ``2 ** exponent`` turns with the same symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _times(half, half)
    edges: dict[tuple[int, int], int] = {}
    for state in STATES:
        for _, cost, after in _edits(symbol, state):
            edges[state, after] = min(cost, edges.get((state, after), FAR))
    return _times(_INSERTS, _matrix(edges))


def before_run(symbol: int, length: int, costs):
    """Cheapest costs before a run, given those after it."""
    exponent = 0
    while length:
        if length & 1:
            costs = _apply(_power(symbol, exponent), costs)
        length, exponent = length >> 1, exponent + 1
    return costs


def merge_runs(symbols, lengths) -> tuple[tuple[int, int], ...]:
    """Runs ``(symbol, length)`` without equal neighbours."""
    return tuple((s, sum(n for _, n in own)) for s, own in groupby(zip(symbols, lengths), lambda x: x[0]))


@lru_cache(maxsize=1024)
def transition(runs: tuple[tuple[int, int], ...]):
    """Matrix of a sequence of runs, column by column."""
    columns = []
    for end in STATES:
        costs = tuple(0 if q == end else FAR for q in STATES)
        for symbol, length in reversed(runs):
            costs = before_run(symbol, length, costs)
        columns.append(tuple(min(c, FAR) for c in costs))
    return tuple(zip(*columns))


@lru_cache(maxsize=1024)
def unroll(runs: tuple[tuple[int, int], ...], state: int, after, last: bool) -> tuple[str, int]:
    """Letters of the cheapest edits from ``state``, the ASCII-least of equals, and the state they lead to.

    ``after`` holds the costs after these runs; ``last`` says that the conversation ends there.
    """
    letters = []
    ends = [after]
    for symbol, length in reversed(runs):
        ends.append(before_run(symbol, length, ends[-1]))
    for (symbol, length), behind in zip(runs, reversed(ends[:-1])):
        costs = [behind]                                # costs[k]: with k turns of the run left
        for _ in range(length):
            costs.append(_apply(_power(symbol, 0), costs[-1]))
        for left in range(length, 0, -1):
            while True:
                options = [(e, c + costs[left - 1][q], q) for e, c, q in _edits(symbol, state)]
                options.append(("I", INSERT + costs[left][NEXT[state]], NEXT[state]))
                edit, _, state = min(o for o in options if o[1] == costs[left][state])
                letters.append(edit)
                if edit != "I":
                    break
    while last and state not in (NOTHING_SAID, ANSWERED):
        letters.append("I")
        state = NEXT[state]
    return "".join(letters), state


def _order_turns(spark: SparkSession, turns: DataFrame, path: str) -> DataFrame:
    """Distinct turns with their number of copies ``n``, written in order; ``place`` follows it over all files."""
    filled = turns.select(F.to_json(F.struct("conv_id")).alias("conv"), "conv_id", "turn",
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv", "turn", "role", "text"]
    (filled.groupBy("conv", "conv_id", "turn", "role", "text").agg(F.count("*").alias("n"))
     .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path).withColumn("segment", F.shiftrightunsigned("place", 33))


def _mark_faults(ordered: DataFrame) -> DataFrame:
    """Adds ``first``, ``blank``, ``truncated`` and the ``symbol`` of the first copy of each turn."""
    firsts = ordered.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    said = F.rtrim("text", F.lit(BLANKS))
    initials = F.array(*[F.lit(x) for x in INITIALS])
    marked = (ordered.join(firsts, "place", "left").withColumn("first", F.coalesce("is_first", F.lit(False)))
              .withColumn("blank", said == "").withColumn("truncated", ~F.right(said, F.lit(1)).isin(".", "!", "?")))
    fault = F.when(F.col("blank") | ~F.col("first"), TO_DELETE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    role = (F.array_position(initials, F.substring("role", 1, 1)) + 3) % 4      # 3 for any other initial
    return marked.withColumn("symbol", 3 * role + fault)


def _map_rows(table: DataFrame, work, result: str) -> DataFrame:
    """Applies ``work``, from one row (a dict) to any number of tuples, to every row of a table."""
    schema = to_arrow_schema(StructType.fromDDL(result))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [row for own in batch.slice(at, 256).to_pylist() for row in work(own)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), schema)], schema=schema)

    return table.mapInArrow(run, result)


def _runs(turns: list[dict]) -> tuple[tuple[int, int], ...]:
    """Runs of a segment; all copies of a turn but the first have to go."""
    symbols, lengths = [], []
    for t in turns:
        symbols += [t["symbol"], t["symbol"] // 3 * 3 + TO_DELETE]
        lengths += [1, t["n"] - 1]
    return merge_runs(*zip(*[(s, n) for s, n in zip(symbols, lengths) if n]))


def _sum_up(segment: dict):
    """A segment's matrix, its illegal neighbours, and the roles at its ends."""
    roles = [(t["symbol"] // 3, t["n"]) for t in segment["turns"]]
    illegal = sum(n - 1 for _, n in roles) + sum(_is_illegal(a, b) for (a, _), (b, _) in zip(roles, roles[1:]))
    yield (segment["conv"], segment["segment"], [c for row in transition(_runs(segment["turns"])) for c in row],
           illegal, roles[0][0], roles[-1][0])


def _is_illegal(role: int, following: int) -> bool:
    return (role, following) not in ((0, 1), (1, 2), (2, 1))


def _look_back(conversation: dict):
    """For each segment the costs of what follows it, from the last one to the first; the whole cost with the first."""
    own, after = conversation["segments"], AT_END
    for i in reversed(range(len(own))):
        flat = own[i]["matrix"]
        before = _apply([flat[4 * q:4 * q + 4] for q in STATES], after)
        illegal = own[i]["illegal"] + (i > 0 and _is_illegal(own[i - 1]["last_role"], own[i]["first_role"]))
        yield (conversation["conv"], own[i]["segment"], list(after), i == len(own) - 1, 0 if i else before[NOTHING_SAID], illegal)
        after = before


def _unroll_all(segment: dict):
    """A segment's edits from every state that it might be entered in."""
    runs, after = _runs(segment["turns"]), tuple(segment["after"])
    found = [unroll(runs, q, after, segment["last"]) for q in STATES]
    yield segment["conv"], segment["segment"], segment["turns"], [f[0] for f in found], [f[1] for f in found]


def _enter(conversation: dict):
    """The state in which each segment is really entered."""
    state = NOTHING_SAID
    for own in conversation["segments"]:
        yield conversation["conv"], own["segment"], state
        state = own["ends"][state]


def _apply_edits(segment: dict):
    """The turns that a segment's edits leave, by place; a null place is an insertion, a null role the turn's own."""
    state, turns, copy = segment["state"], iter(segment["turns"]), 0
    turn = next(turns)
    for number, letter in enumerate(segment["audits"][state]):
        role = ("user", "assistant")[NEXT[state] - ASKED]
        if letter == "I":
            yield segment["conv"], segment["segment"], number, None, role
            state = NEXT[state]
            continue
        if copy == turn["n"]:
            turn, copy = next(turns), 0
        copy += 1
        if letter != "D":
            yield segment["conv"], segment["segment"], number, turn["place"], role if letter == "R" else None
            state = BRIEFED if letter == "K" and turn["symbol"] < 3 else NEXT[state]


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns a report with one row per conversation, and the repaired turns.

    The report has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.  ``gaps`` counts the missing
    turn numbers between the smallest and the largest.  Each turn's first fault counts: blank, a copy of an earlier
    turn in role and text, or not ended by ``.``, ``!`` or ``?``.  ``illegal`` counts neighbours whose roles may not
    follow each other.  ``audit`` holds the initials of the cheapest edits in order (Keep, Rerole, Delete, Insert), the
    ASCII-least of equals.  Blank turns and copies have to be deleted; a truncated turn that stays costs 1 more.

    The repaired turns are ``conv_id, segment, number, role, text``, ordered by segment and number.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns stand by ``turn`` (null first), then
    role and text.  Null roles and texts count as empty, and rows with a null ``conv_id`` form one conversation.
    """
    ship_package(spark)
    work = new_work_dir(spark, "turn-repair")

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    ordered = _order_turns(spark, turns, f"{work}/ordered")
    marked = saved(_mark_faults(ordered).select("conv", "conv_id", "turn", "place", "segment", "n", "first", "blank", "truncated", "symbol"), "marked")
    turn = F.struct("place", F.col("symbol").cast("int").alias("symbol"), "n")
    one_turn = "struct<place:bigint,symbol:int,n:bigint>"
    segments = saved(marked.groupBy("conv", "segment").agg(F.array_sort(F.collect_list(turn)).alias("turns")), "segments")

    def by_conversation(table: DataFrame, *columns: str) -> DataFrame:
        return table.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("segment", *columns))).alias("segments"))

    matrices = _map_rows(segments, _sum_up, "conv string, segment long, matrix array<long>, illegal long, first_role int, last_role int")
    costs = saved(_map_rows(by_conversation(matrices, "matrix", "illegal", "first_role", "last_role"), _look_back,
                            "conv string, segment long, after array<long>, last boolean, cost long, illegal long"), "costs")
    unrolled = saved(_map_rows(segments.join(costs, ["conv", "segment"]), _unroll_all,
                               f"conv string, segment long, turns array<{one_turn}>, audits array<string>, ends array<int>"), "unrolled")
    entered = _map_rows(by_conversation(unrolled, "ends"), _enter, "conv string, segment long, state int")
    chosen = saved(unrolled.join(entered, ["conv", "segment"]), "chosen")

    edited = _map_rows(chosen, _apply_edits, "conv string, segment long, number long, place long, new_role string")
    names = marked.groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("n") - F.col("first").cast("int")).otherwise(0)).alias("duplicate"),
        F.sum((F.col("first") & ~F.col("blank") & F.col("truncated")).cast("long")).alias("truncated"))
    audits = by_conversation(chosen.withColumn("audit", F.col("audits")[F.col("state")]), "audit").select(
        "conv", F.array_join(F.transform("segments", lambda s: s["audit"]), "").alias("audit"))
    paid = costs.groupBy("conv").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    report = names.join(paid, "conv").join(audits, "conv").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    texts = ordered.select("place", "conv_id", "role", "text")
    kept = edited.join(texts.drop("conv_id"), "place", "left").join(names.select("conv", "conv_id"), "conv")
    return report, kept.select("conv_id", "segment", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's turns as ``role:text`` lines, read one by one in order."""
    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = row["conv_id"], hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{row['role']}:{row['text']}".encode())
            yield _digests(done)
        if state is not None:
            yield _digests([(current, state.hexdigest())])

    id_type = turns.schema["conv_id"].dataType

    def _digests(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], to_arrow_type(id_type)), pa.array([r[1] for r in rows], pa.string())],
                                          ["conv_id", "sha256"])

    ordered = turns.select("conv_id", "segment", "number", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "segment", "number")
    return ordered.mapInArrow(digest, f"conv_id {id_type.simpleString()}, sha256 string")

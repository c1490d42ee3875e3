"""Find faults in the turns of conversations and repair them with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.llm.storage import stored

#: A conversation in order is empty, or an optional system turn and then pairs of a user and
#: an assistant turn. These are its states: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of each role, by the state before it.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of deleting, inserting, keeping and renaming a turn; a truncated turn that stays adds to them.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
FAULTS = ("", "blank", "duplicate", "truncated")
#: A turn as one letter: four for each fault, by the initial of the role (``o``: any other).
INITIALS = "suao"
LETTERS = "abcdefghijklmnop"
SPACES = " \t\n\v\f\r"
#: Turns that are repaired together, as a power of two.
PIECE_BITS = 14
#: Stands for a missing turn number, which comes first.
NO_TURN = -(2**63)

#: What a turn, or a run of turns, may do: by state before, the states after with the cost
#: and a label. Of two equally cheap ways from one state, the smaller label has the smaller audit.
Moves = dict[int, dict[int, tuple]]


def inserts(state: int) -> dict[int, str]:
    """States that new turns lead to from ``state``, with the audit of these turns."""
    found = {state: ""}
    while (after := NEXT["a" if state == USER else "u"][state]) not in found:
        found[after] = found[state] + "I"
        state = after
    return found


#: The cheapest way to complete a conversation from each state.
ENDS = {state: min((edits for after, edits in inserts(state).items() if after in (START, ASSISTANT)), key=len) for state in range(4)}
END_COSTS = {state: COSTS["I"] * len(edits) for state, edits in ENDS.items()}


@cache
def moves_of(letter: str) -> Moves:
    """The moves of one turn together with inserts right before it, labelled by their audit."""
    fault, role = FAULTS[LETTERS.index(letter) // 4], INITIALS[LETTERS.index(letter) % 4]
    more = TRUNCATED_COST if fault == "truncated" else 0
    found: Moves = {}
    for state in range(4):
        options = []
        for before, edits in inserts(state).items():
            cost = COSTS["I"] * len(edits)
            options.append((cost + COSTS["D"], edits + "D", before))
            if fault in ("", "truncated"):
                options += [(cost + more + COSTS["R"], edits + "R", NEXT[r][before]) for r in "ua" if before in NEXT[r]]
                if before in NEXT.get(role, {}):
                    options.append((cost + more, edits + "K", NEXT[role][before]))
        found[state] = {after: (cost, edits) for cost, edits, after in sorted(options, reverse=True)}
    return found


def forward(steps: Sequence[Moves], start: int) -> dict[int, tuple[int, int]]:
    """Least cost from ``start`` to each state after all steps, and the rank of its audit."""
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in reached.items():
            for after, (more, label) in step[state].items():
                option = (cost + more, rank, label)
                if after not in best or option < best[after]:
                    best[after] = option
        order = sorted(x[1:] for x in best.values())
        reached = {state: (x[0], order.index(x[1:])) for state, x in best.items()}
    return reached


def backward(steps: Sequence[Moves], goal: dict[int, int]) -> dict[int, int]:
    """Least cost from each state before all steps to the ``goal``, given as costs by state."""
    for step in reversed(steps):
        ways = {s: [cost + goal[after] for after, (cost, _) in step[s].items() if after in goal] for s in step}
        goal = {state: min(costs) for state, costs in ways.items() if costs}
    return goal


def crossings(steps: Sequence[Moves], start: int, goal: dict[int, int]) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to ``goal``, the one with
    the smallest audit among equals.

    Costs from both ends meet in the middle, where the best state is chosen; each half is
    then solved by itself. So memory grows with the steps, not with steps times states."""
    half = len(steps) // 2 or 1
    there, back = forward(steps[:half], start), backward(steps[half:], goal)
    middle = min((s for s in there if s in back), key=lambda s: (there[s][0] + back[s], there[s][1]))
    if len(steps) == 1:
        return [middle]
    return crossings(steps[:half], start, {middle: 0}) + crossings(steps[half:], middle, goal)


def moves_between(parts: list[str]) -> list[list[int]]:
    """What a run of turns does as a whole: state before, state after, cost, rank of the audit."""
    steps = [moves_of(x) for x in "".join(parts)]
    return [[state, after, *move] for state in range(4) for after, move in forward(steps, state).items()]


def states_between(runs: list[list[list[int]]]) -> list[int]:
    """The state before each run of turns of a whole conversation."""
    steps: list[Moves] = [{state: {} for state in range(4)} for _ in runs]
    for step, run in zip(steps, runs):
        for state, after, cost, rank in run:
            step[state][after] = (cost, rank)
    return [START, *crossings(steps, START, END_COSTS)[:-1]]


def repaired_run(parts: list[str], before: str | None, state: int, end: int | None) -> dict[str, object]:
    """Faults and repair of a run of turns between two states, after a turn ``before``.

    Each part holds the letters of equal turns. Without ``end`` the run is the last of its
    conversation, which is then completed. ``turns`` names the part that each repaired turn
    comes from (null for a new one) and its new role (null for the old one)."""
    letters = "".join(parts)
    steps = [moves_of(x) for x in letters]
    states = [state, *crossings(steps, state, END_COSTS if end is None else {end: 0})]
    moves = [step[a][b] for step, a, b in zip(steps, states, states[1:])]
    if end is None:
        moves.append((END_COSTS[states[-1]], ENDS[states[-1]]))
    part_of = [i for i, part in enumerate(parts) for _ in part]
    turns, row, audit = [], 0, "".join(edits for _, edits in moves)
    for edit in audit:
        if edit in "IR":
            state = NEXT["a" if state == USER else "u"][state]
            turns.append({"part": part_of[row] if edit == "R" else None, "role": ROLES[state]})
        elif edit == "K":
            state = states[row + 1]
            turns.append({"part": part_of[row], "role": None})
        row += edit != "I"
    roles = [INITIALS[LETTERS.index(x) % 4] for x in (before or "") + letters]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    faults = [FAULTS[LETTERS.index(x) // 4] for x in letters]
    counts = {name: faults.count(name) for name in FAULTS[1:]}
    return {"audit": audit, "cost": sum(cost for cost, _ in moves), "illegal": illegal, **counts, "turns": turns}


TOTALS = ("blank", "duplicate", "truncated", "illegal", "cost")
TURN = T.StructType().add("part", "integer").add("role", "string")
REPAIR = T.StructType([T.StructField("audit", T.StringType()), *(T.StructField(name, T.LongType()) for name in TOTALS), T.StructField("turns", T.ArrayType(TURN))])
REPAIR_ARROW = pa.struct(
    [("audit", pa.string()), *((name, pa.int64()) for name in TOTALS), ("turns", pa.list_(pa.struct([("part", pa.int32()), ("role", pa.string())])))]
)


@F.arrow_udf(T.ArrayType(T.ArrayType(T.LongType())))
def run_moves(parts: pa.Array) -> pa.Array:
    return pa.array(map(moves_between, parts.to_pylist()), pa.list_(pa.list_(pa.int64())))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def run_states(runs: pa.Array) -> pa.Array:
    return pa.array(map(states_between, runs.to_pylist()), pa.list_(pa.int32()))


@F.arrow_udf(REPAIR)
def run_repair(parts: pa.Array, before: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    return pa.array(map(repaired_run, *(x.to_pylist() for x in (parts, before, start, end))), REPAIR_ARROW)


KEYS = ["conv", "at", "role", "digest"]


def turn_keys(turns: DataFrame) -> DataFrame:
    """Each turn with what tells it apart: ``conv``, ``at``, ``role`` and ``digest`` of the text."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )


def lettered(turns: DataFrame) -> DataFrame:
    """Each different turn with the ``letters`` of its copies. Only keys are shuffled."""
    end = F.rtrim("text", F.lit(SPACES))
    fault = F.when(end == "", 1).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    keyed = turns.withColumn("fault", fault).groupBy(*KEYS, "fault").agg(F.count(F.lit(1)).cast("int").alias("n"))
    keyed = stored(keyed, "turn_keys")
    first = keyed.groupBy("conv", "role", "digest").agg(F.min("at").alias("first"))
    keyed = keyed.join(first, ["conv", "role", "digest"])
    initial = F.array_position(F.array(*map(F.lit, INITIALS[:3])), F.left("role", F.lit(1)))
    initial = F.when(initial == 0, 4).otherwise(initial).cast("int")

    def letter(number: Column) -> Column:
        return F.substring(F.lit(LETTERS), 4 * number + initial, F.lit(1))

    again = F.when(F.col("fault") == 1, 1).otherwise(2)
    own = F.when(F.col("at") > F.col("first"), again).otherwise(F.col("fault"))
    return keyed.select(*KEYS, F.concat(letter(own), F.repeat(letter(again), F.col("n") - 1)).alias("letters"))


def repaired_runs(turns: DataFrame) -> DataFrame:
    """Runs of turns of each conversation (``conv``, ``run``), each with its different turns
    ``rows`` and its ``repair``.

    Turns are numbered in their order over all tasks and cut into runs, so that a long
    conversation is shared out. Each run is summed up in the costs between its states, these
    meet per conversation, and then each run is repaired by itself."""
    ordered = lettered(turns).repartitionByRange(*KEYS).sortWithinPartitions(*KEYS)
    ordered = ordered.withColumn("run", F.shiftright(F.monotonically_increasing_id(), PIECE_BITS))
    rows = F.array_sort(F.collect_list(F.struct("at", "role", "digest", "letters")))
    runs = stored(ordered.groupBy("conv", "run").agg(rows.alias("rows")), "turn_runs")

    last = F.right(F.element_at("rows.letters", -1), F.lit(1)).alias("last")
    moves = runs.select("conv", "run", last, run_moves("rows.letters").alias("moves"))
    whole = moves.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("run", "last", "moves"))).alias("runs"))
    whole = whole.select("conv", "runs.run", "runs.last", run_states("runs.moves").alias("states"))
    each = whole.select("conv", F.posexplode("run").alias("i", "run"), "last", "states")
    before = F.when(F.col("i") > 0, F.get("last", F.col("i") - 1)).alias("before")
    each = each.select("conv", "run", before, F.get("states", F.col("i")).alias("start"), F.get("states", F.col("i") + 1).alias("end"))
    joined = runs.join(each, ["conv", "run"])
    return stored(joined.select("conv", "run", "rows", run_repair("rows.letters", "before", "start", "end").alias("repair")), "repaired_runs")


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation and the repaired turns of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``).

    The report has ``conv_id``, ``gaps`` (missing turn numbers), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours, the least ``cost`` of a
    repair and its ``audit``: the initials of delete, insert, keep and rename. Turns are taken
    by number, missing ones first, those with one number by role and digest. The repaired
    turns have ``conv_id``, ``run`` and ``place`` (their order), ``role`` and ``text``. A null
    ``conv_id`` is one more conversation, null roles and texts count as empty, repeated rows
    as duplicates, and an empty table gives no rows."""
    keyed = turn_keys(turns)
    conv_id = F.when(F.col("conv") != "", F.col("conv")).cast(turns.schema["conv_id"].dataType).alias("conv_id")
    runs = repaired_runs(keyed)

    turn = F.when(F.col("at") != NO_TURN, F.col("at"))
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps")
    parts = F.array_sort(F.collect_list(F.struct("run", "repair.audit")))
    totals = runs.groupBy("conv").agg(*(F.sum(f"repair.{name}").alias(name) for name in TOTALS), F.array_join(parts["audit"], "").alias("audit"))
    report = totals.join(keyed.groupBy("conv").agg(gaps), "conv").select(conv_id, "gaps", *TOTALS, "audit")

    placed = runs.select("conv", "run", "rows", F.posexplode("repair.turns").alias("place", "turn"))
    row = F.get("rows", F.col("turn.part"))
    new_role = F.coalesce("turn.role", row["role"]).alias("new_role")
    placed = placed.select("conv", "run", "place", row["at"].alias("at"), row["role"].alias("role"), row["digest"].alias("digest"), new_role)
    texts = keyed.groupBy(KEYS).agg(F.first("text").alias("text"))
    kept = placed.where("at is not null").join(texts, KEYS)
    added = placed.where("at is null").withColumn("text", F.lit(""))
    both = kept.select("conv", "run", "place", "new_role", "text").union(added.select("conv", "run", "place", "new_role", "text"))
    return report, both.select(conv_id, "run", "place", F.col("new_role").alias("role"), "text")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the ``role:text`` lines of each repaired conversation.

    The turns stream through in their order, so that no conversation is held as a whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([running.hexdigest()])], names=["conv_id", "sha256"])

    texts = repaired.withColumn("conv_id", F.col("conv_id").cast("string"))
    found = texts.repartition("conv_id").sortWithinPartitions("conv_id", "run", "place").mapInArrow(digest, "conv_id string, sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(repaired.schema["conv_id"].dataType))

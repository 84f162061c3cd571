"""Repairing the order of turns in conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in alternation, ending with the
assistant. Reading one takes four states, so the cost of everything up to a turn is a vector of four numbers, and
so is the cost of everything after it. Where the two meet, the cheapest crossing splits a conversation into halves
that are repaired alike (Hirschberg's method), without a table of all turns and states.

Long conversations are cut into blocks of turns, which Spark deals over the cluster. A block sums up as the costs
between any two states; crossings between blocks are found from these sums, and each block is then repaired alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soclake.llm.staging import staged

WHITESPACE = " \t\n\x0b\f\r"
BLOCK_BITS = 14

#: States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
INITIALS = "sua"
INSERT, REROLE, DELETE = 2, 2, 3
#: A turn's flags: to be deleted, or to be charged if it stays.
UNUSABLE, TRUNCATED = 1, 2
#: What it costs to end in each state: an open user turn needs an answer.
ENDING = (0, 2 * INSERT, INSERT, 0)
#: Initials that may stand side by side.
NEIGHBOURS = {(0, 1), (1, 2), (2, 1)}
NEVER = 1 << 60

Costs = tuple[int, ...]


@cache
def _step(code: int) -> tuple[tuple[tuple[int, str], ...], ...]:
    """By state before and after a turn: (cost, edits) of the cheapest way, D, I, K and R standing for the edits.

    Inserted turns come before the turn itself, so edits always end with what happens to it. None is the beginning
    of another, which makes the first difference decide which of two audits comes first.
    """
    initial, flag = divmod(code, 3)
    table = []
    for before in range(4):
        ways = [(NEVER, "")] * 4
        state = before
        for inserted in range(3):
            options = [(DELETE, "D", state)]
            if flag != UNUSABLE:
                charge = int(flag == TRUNCATED)
                options.append((REROLE + charge, "R", FOLLOWING[state]))
                if initial < 3 and (FOLLOWING[state] == initial + 1 or (state, initial) == (START, 0)):
                    options.append((charge, "K", initial + 1))
            for cost, edit, after in options:
                ways[after] = min(ways[after], (inserted * INSERT + cost, "I" * inserted + edit))
            state = FOLLOWING[state]
        table.append(tuple(ways))
    return tuple(table)


def _joined(costs: Costs, ranks: Costs, ways: Sequence[Sequence[tuple]]) -> tuple[int, Costs, Costs]:
    """(least cost, costs above it, ranks) after adding a turn or block, whose ways are (cost, audit or its rank)."""
    best = [min((costs[s] + ways[s][t][0], ranks[s], ways[s][t][1]) for s in range(4)) for t in range(4)]
    least = min(best)[0]
    order = sorted(range(4), key=lambda t: best[t][1:] if best[t][0] < NEVER else (4, best[t][2]))
    return least, tuple(min(b[0] - least, NEVER) if b[0] < NEVER else NEVER for b in best), tuple(order.index(t) for t in range(4))


@cache
def _forward(costs: Costs, ranks: Costs, code: int) -> tuple[int, Costs, Costs]:
    return _joined(costs, ranks, _step(code))


@cache
def _backward(costs: Costs, code: int) -> Costs:
    """Costs to the end from before a turn, above the least of them."""
    to_go = [min(way[0] + c for way, c in zip(ways, costs)) for ways in _step(code)]
    return tuple(min(c - min(to_go), NEVER) for c in to_go)


def _only(state: int) -> Costs:
    return tuple(0 if s == state else NEVER for s in range(4))


def _crossing(before: Costs, ranks: Costs, after: Costs) -> int:
    """The state in which the cheapest way crosses; of equal ones, that with the first audit."""
    return min(range(4), key=lambda s: (before[s] + after[s], ranks[s]))


def _through(codes: Sequence[int], entry: int) -> tuple[int, Costs, Costs]:
    total, costs, ranks = 0, _only(entry), (0, 1, 2, 3)
    for code in codes:
        least, costs, ranks = _forward(costs, ranks, code)
        total += least
    return total, costs, ranks


def cheapest_edits(codes: Sequence[int], entry: int, after: Costs = ENDING) -> Iterator[tuple[int, int]]:
    """The states before and after each turn, if ``after`` is what follows costs from each state."""
    if len(codes) == 1:
        ways = _step(codes[0])[entry]
        yield entry, min(range(4), key=lambda t: (ways[t][0] + after[t], ways[t][1]))
    elif codes:
        middle = len(codes) // 2
        to_go = after
        for code in reversed(codes[middle:]):
            to_go = _backward(to_go, code)
        _, costs, ranks = _through(codes[:middle], entry)
        state = _crossing(costs, ranks, to_go)
        yield from cheapest_edits(codes[:middle], entry, _only(state))
        yield from cheapest_edits(codes[middle:], state, after)


def _lines(entry: int, edits: str) -> str:
    """What the edits leave: u and a for inserted turns, K for the turn itself, U and A for it in another role."""
    left, state = "", entry
    for edit in edits:
        state = FOLLOWING[state] if edit in "IR" else state
        left += {"K": "K", "D": "", "I": INITIALS[state - 1], "R": INITIALS[state - 1].upper()}[edit]
    return left


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = []
        for codes in batch.column("codes").to_pylist():
            ways = [_through(codes, s) for s in range(4)]
            sums.append([x for total, costs, ranks in ways for x in (*(min(total + c, NEVER) for c in costs), *ranks)])
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("block"), pa.array(sums, pa.list_(pa.int64()))], names=["conv", "block", "sums"])


def _block_states(blocks: pa.Table) -> pa.Table:
    """The states in which the cheapest repair of one long conversation enters and leaves each of its blocks."""
    blocks = blocks.sort_by("block")
    ways = [[list(zip(x[s * 8:s * 8 + 4], x[s * 8 + 4:s * 8 + 8])) for s in range(4)] for x in blocks["sums"].to_pylist()]
    to_go = [ENDING]
    for block in reversed(ways):
        costs = [min(way[0] + c for way, c in zip(block[s], to_go[-1])) for s in range(4)]
        to_go.append(tuple(min(c - min(costs), NEVER) for c in costs))
    states, costs, ranks = [START], _only(START), (0, 1, 2, 3)
    for block, after in zip(ways, to_go[-2::-1]):
        _, costs, ranks = _joined(costs, ranks, block)
        states.append(_crossing(costs, ranks, after))
    return pa.table({"block": blocks["block"], "entry": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32()),
                     "last": pa.array([False] * (len(ways) - 1) + [True])})


def _repaired_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], [], [], [], [], []]
        for codes, entry, leave, last in zip(*(batch.column(c).to_pylist() for c in ("codes", "entry", "leave", "last"))):
            path = list(cheapest_edits(codes, entry, ENDING if leave is None else _only(leave)))
            ways = [_step(code)[s][t] for code, (s, t) in zip(codes, path)]
            edits, lines = [w[1] for w in ways], [_lines(s, w[1]) for w, (s, _) in zip(ways, path)]
            cost, state = sum(w[0] for w in ways), path[-1][1]
            if last:
                added = "I" * (ENDING[state] // INSERT)
                cost, lines[-1] = cost + ENDING[state], lines[-1] + _lines(state, added)
                edits.append(added)
            initials = [code // 3 for code in codes]
            illegal = sum(pair not in NEIGHBOURS for pair in zip(initials, initials[1:]))
            for column, value in zip(columns, ("".join(edits), cost, lines, illegal, initials[0], initials[-1])):
                column.append(value)
        types = pa.string(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int32(), pa.int32()
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv", "block", "first")), *(pa.array(c, t) for c, t in zip(columns, types))],
                                         names=["conv", "block", "first", "audit", "cost", "lines", "illegal", "opens", "closes"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per conversation of turns that arrive in order; holds no more than a batch of them."""
    names, current, digest = ["conv", "repaired_sha256"], None, None
    for batch in batches:
        conv, done = batch.column("conv"), []
        for key, line in zip(conv.to_pylist(), batch.column("line").to_pylist()):
            if digest is None or key != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, sha256(line)
            else:
                digest.update(b"\n" + line)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], conv.type), pa.array([h for _, h in done], pa.string())], names=names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], conv.type), pa.array([digest.hexdigest()])], names=names)


def _same() -> Column:
    """Joins what belongs to one conversation; null is one too."""
    return F.col("conv").eqNullSafe(F.col("of"))


class ConversationRepair:
    """The cheapest repair of every conversation in ``df``, whose rows are turns.

    Keeping a turn is free. Giving it the role user or assistant costs 2, as does an inserted empty turn of either,
    and deleting a turn costs 3. Blank turns and repeated ones (same role and text) must go; turns that don't end
    with ``.``, ``!`` or ``?`` cost 1 more if they stay. Of equally cheap repairs, the one whose edits come first in
    the alphabet is taken: D(elete), I(nsert), K(eep), R(erole).

    Turns are taken by ``turn``, null first; of equal numbers by role and a hash of the text, so repeated rows stand
    together. A null role or text counts as one space, hence as blank. Roles count by their first letter. An empty
    table gives empty results; other columns don't matter.
    """

    def __init__(self, df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block_bits: int = BLOCK_BITS):
        self.conversation = conversation
        blank = F.lit(" ")
        rows = df.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text"))
        order = ["conv", "turn", "role", "hash", "salt"]  # equal turns may fill more than one partition
        rows = rows.withColumns({"hash": F.xxhash64("text"), "salt": F.rand(1)}).repartitionByRange(*order).sortWithinPartitions(*order)
        self.rows = staged(rows.drop("hash", "salt").withColumn("place", F.monotonically_increasing_id()), "turns")

        ended = F.rtrim("text", F.lit(WHITESPACE))
        told = self.rows.select("conv", "turn", "place", "role", F.sha2("text", 256).alias("said"), (ended == "").alias("blank"), (~F.substring(ended, -1, 1).isin(".", "!", "?")).alias("open"))
        repeated = told.groupBy("conv", "role", "said").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
        repeated = repeated.select(F.col("conv").alias("of"), F.col("role").alias("by"), F.col("said").alias("words"), "first")
        seen = told.join(repeated, _same() & (F.col("role") == F.col("by")) & (F.col("said") == F.col("words")), "left")
        fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("open"), "truncated")
        first = F.substring("role", 1, 1)
        initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
        flag = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
        seen = seen.select("conv", "turn", "place", initial.alias("initial"), fault.alias("fault"))
        self.faults = staged(seen.withColumn("code", F.col("initial") * 3 + flag), "turn_faults")

        blocks = self.faults.groupBy("conv", F.shiftright("place", block_bits).alias("block")).agg(
            F.min("place").alias("first"), F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]).alias("codes"))
        blocks = staged(blocks, "turn_blocks")
        key = f"conv {df.schema[conversation].dataType.simpleString()}"
        long = blocks.groupBy("conv").agg(F.count("*").alias("blocks")).where("blocks > 1").select(F.col("conv").alias("of"))
        sums = blocks.join(long, _same(), "left_semi").select("conv", "block", "codes").mapInArrow(_block_sums, f"{key}, block long, sums array<long>")
        crossed = sums.groupBy("conv").applyInArrow(lambda k, t: _block_states(t).append_column("of", pa.array([k[0].as_py()] * len(t), t.schema.field("conv").type)),
                                                    f"block long, entry int, leave int, last boolean, of {key[5:]}")
        crossed = staged(crossed, "block_states").withColumnRenamed("block", "number")
        whole = blocks.join(crossed, _same() & (F.col("block") == F.col("number")), "left").select(
            "conv", "block", "first", "codes", F.coalesce("entry", F.lit(START)).alias("entry"), "leave", F.coalesce("last", F.lit(True)).alias("last"))
        self.blocks = staged(whole.mapInArrow(_repaired_blocks, f"{key}, block long, first long, audit string, cost long, lines array<string>, illegal long, opens int, closes int"), "repaired_blocks")

    def turns(self) -> DataFrame:
        """The repaired turns: the conversation, place, at, role and text; place and then at give their order."""
        edits = self.blocks.select("first", F.posexplode("lines").alias("i", "lines")).where("lines <> ''").select((F.col("first") + F.col("i")).alias("place"), F.posexplode(F.split("lines", "")).alias("at", "line"))
        own = F.col("line") == F.upper("line")
        role = F.when(F.col("line") == "K", F.col("role")).when(F.lower("line") == "u", "user").otherwise("assistant")
        return self.rows.join(edits, "place").select(F.col("conv").alias(self.conversation), "place", "at", role.alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))

    def audits(self) -> DataFrame:
        """One row per conversation: gaps, blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.

        ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other. ``audit`` has a
        letter for each edit. The hash is of the repaired ``role:text`` lines; one task reads a conversation's lines
        for it, a batch at a time.
        """
        faults = [F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")]
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
        found = self.faults.groupBy("conv").agg(gaps, *faults)

        before = F.array(F.lag("closes").over(Window.partitionBy("conv").orderBy("block")), "opens")  # of a conversation's few blocks
        torn = F.when(F.isnull(before[0]) | before.isin(*[F.array(*map(F.lit, pair)) for pair in NEIGHBOURS]), 0).otherwise(1)
        audits = self.blocks.withColumn("torn", torn).groupBy(F.col("conv").alias("of")).agg(
            F.sum(F.col("illegal") + F.col("torn")).alias("illegal"), F.sum("cost").alias("cost"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda x: x["audit"]), "").alias("audit"))
        found = found.join(audits, _same()).drop("of")

        lines = self.turns().select(F.col(self.conversation).alias("conv"), "place", "at", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
        key = self.rows.schema["conv"].dataType.simpleString()
        sums = lines.repartition("conv").sortWithinPartitions("conv", "place", "at").select("conv", "line").mapInArrow(_checksums, f"conv {key}, repaired_sha256 string")
        found = found.join(sums.withColumnRenamed("conv", "of"), _same(), "left")
        return found.select(F.col("conv").alias(self.conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                            F.coalesce("repaired_sha256", F.lit(sha256(b"").hexdigest())).alias("repaired_sha256"))

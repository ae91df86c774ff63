"""Cheapest repair of conversations whose turns are damaged or out of order.

A good conversation is an optional system turn and then pairs of user and assistant turns.
Turns may be kept, given another role, deleted or inserted, each at a cost.  A turn matters
to the repair only by its role and its fault, so it is one of twelve symbols, and what a
repair still costs at some point depends only on which turn came last: four numbers.

Less their minimum, few such cost vectors exist.  Tables hold, for every vector and every
block of ``BLOCK`` symbols, the vector in front of the block (the Four-Russians method).
A conversation is looked up block by block from its end, and each block is then expanded
backward from the costs behind it to trace the edits, so among equally cheap repairs always
the first in ASCII order is taken.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLOCK = 3
PIECE = 1 << 12  # turns whose symbols are gathered together, before whole conversations are

# What came last in the repaired conversation: nothing, or a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ADDED = (USER, USER, ASSISTANT, USER)  # the only turn that can be inserted next
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
ROLES = "sua"  # first letters of the roles; others come last
SOUND, TRUNCATED, REMOVED = range(3)  # faults as far as a repair cares
SYMBOLS = 12
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

Costs = tuple[int, ...]


def kept_state(role: int, last: int) -> int | None:
    """What came last after keeping a turn, or None if it may not follow."""
    if role == 0:
        return SYSTEM if last == NOTHING else None
    return role + 1 if role < 3 and ADDED[last] == role + 1 else None


def edits(symbol: int, behind: Costs, last: int) -> Iterator[tuple[int, str, int]]:
    """The edits of one turn, in ASCII order: cost to the end, letter, and what came last then."""
    role, fault = divmod(symbol, 3)
    yield DELETE_COST + behind[last], DELETE, last
    if fault == REMOVED:
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    state = kept_state(role, last)
    if state is not None:
        yield extra + behind[state], KEEP, state
    yield extra + REROLE_COST + behind[ADDED[last]], REROLE, ADDED[last]


def costs_before(symbol: int, behind: Costs) -> Costs:
    """Cost from before a turn to the end, for each turn that may have come last."""
    plain = [min(cost for cost, _, _ in edits(symbol, behind, last)) for last in range(4)]
    # No cheapest repair inserts more than two turns in a row.
    once = [min(plain[last], INSERT_COST + plain[ADDED[last]]) for last in range(4)]
    return tuple(min(plain[last], INSERT_COST + once[ADDED[last]]) for last in range(4))


@functools.cache
def tables() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All cost vectors less their minimum, and for ``[block, vector]`` the number of the vector
    in front of the block and the cost that was taken off.

    A block's number is its symbols as digits to the base ``SYMBOLS``.
    """
    vectors, steps = [AT_END], []
    for vector in vectors:  # grows meanwhile
        row = []
        for symbol in range(SYMBOLS):
            before = costs_before(symbol, vector)
            low = min(before)
            before = tuple(c - low for c in before)
            if before not in vectors:
                vectors.append(before)
            row.append((vectors.index(before), low))
        steps.append(row)
    one = np.array(steps).transpose(1, 0, 2)
    step, cost = one[..., 0], one[..., 1]
    block_step, block_cost = step, cost
    for _ in range(BLOCK - 1):  # put one more symbol in front
        block_cost = (block_cost + cost[:, block_step]).reshape(-1, len(vectors))
        block_step = step[:, block_step].reshape(-1, len(vectors))
    return vectors, block_step, block_cost


@functools.lru_cache(1 << 16)
def expand(block: bytes, vector: int, last: int) -> tuple[str, int]:
    """The edits of a block and what comes last after it, given the costs behind the block."""
    costs = [tables()[0][vector]]
    for symbol in reversed(block):
        costs.append(costs_before(symbol, costs[-1]))
    costs.reverse()
    letters = []
    for place, symbol in enumerate(block):
        while True:
            best = costs[place][last]
            options = [*edits(symbol, costs[place + 1], last), (INSERT_COST + costs[place][ADDED[last]], INSERT, ADDED[last])]
            letter, last = min((letter, state) for cost, letter, state in options if cost == best)
            letters.append(letter)
            if letter != INSERT:
                break
    return "".join(letters), last


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the edits that reach it."""
    _, step, cost = tables()
    head = len(symbols) % BLOCK
    cuts = range(head, len(symbols), BLOCK)
    digits = np.frombuffer(symbols, np.uint8, offset=head).reshape(-1, BLOCK).astype(np.int64)
    numbers = digits @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))
    behind, total, vector = [], 0, 0
    for number in reversed(numbers.tolist()):
        behind.append(vector)
        total += int(cost[number, vector])
        vector = int(step[number, vector])
    letters, last = expand(symbols[:head], vector, NOTHING)
    start = tables()[0][vector]
    for symbol in reversed(symbols[:head]):
        start = costs_before(symbol, start)
    parts = [letters]
    for cut, vector in zip(cuts, reversed(behind)):
        letters, last = expand(symbols[cut:cut + BLOCK], vector, last)
        parts.append(letters)
    parts.append(INSERT * (AT_END[last] // INSERT_COST))
    return total + start[NOTHING], "".join(parts)


def ordered(turns: DataFrame) -> DataFrame:
    """``turns`` with a ``place`` that grows along each conversation and the ``fault`` of each turn.

    Turns go by number, nulls first, then by role, start of the text and digest.  Rows are
    dealt out by that order and not by conversation, so a long one spreads over many tasks.
    """
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).withColumns({
        "digest": F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), "ending": ending,
        "start": F.substring("text", 1, 32), "copy": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "start", "digest", "copy"]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()).drop("start", "copy"), "ordered-turns")
    firsts = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    return placed.join(firsts, "place", "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def plans(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``ordered`` turns.

    ``blank``, ``duplicate`` and ``truncated`` count the faults, ``illegal`` neighbours whose
    roles may not follow each other, and ``gaps`` missing turn numbers.  ``audit`` has a
    letter for every edit.  One character a turn is all that is gathered of a conversation.
    """
    role = functools.reduce(lambda rest, k: F.when(F.col("role").startswith(ROLES[k]), k).otherwise(rest),
                            range(len(ROLES)), F.lit(len(ROLES)))
    fault = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(REMOVED)
    faults = ["blank", "duplicate", "truncated"]

    def joined(column: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(column)), lambda s: s["symbols"]), "")

    pieces = (turns.withColumn("item", F.struct("place", F.char(ord("A") + 3 * role + fault).alias("symbols")))
              .groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece"))
              .agg(joined("item").alias("symbols"), *[F.count_if(F.col("fault") == f).alias(f) for f in faults]))
    whole = (pieces.withColumn("item", F.struct("piece", "symbols")).groupBy("conv_id")
             .agg(joined("item").alias("symbols"), *[F.sum(f).alias(f) for f in faults]))
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["symbols"].to_pylist():
                symbols = bytes(ord(c) - ord("A") for c in text)
                roles = "".join((ROLES + "?")[s // 3] for s in symbols)
                legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
                found.append((max(len(roles) - 1, 0) - legal, *cheapest_edits(symbols)))
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("conv_id", *faults)] + [pa.array(column, kind) for column, kind in zip(
                    zip(*found) if found else ((), (), ()), (pa.int64(), pa.int64(), pa.string()))],
                ["conv_id", *faults, "illegal", "cost", "audit"])

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    repaired = whole.mapInArrow(run, f"conv_id {conv_id}, {', '.join(f + ' long' for f in faults)}, illegal long, cost long, audit string")
    return repaired.join(gaps.withColumnRenamed("conv_id", "same"), F.col("conv_id").eqNullSafe(F.col("same"))).select(
        "conv_id", "gaps", *faults, "illegal", "cost", "audit")


def repaired(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the edits of ``plans`` leave: ``conv_id, role, text``, each conversation
    together and in order.

    A task streams through its conversations and holds one batch and one list of edits.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "place", "role", "text").unionByName(
        repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, letters, at, last = None, "", 0, NOTHING
        for batch in batches:
            out = []
            for owner, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place < 0:
                    conv_id, letters, at, last = owner, text, 0, NOTHING
                else:
                    letter, at = letters[at], at + 1
                    if letter == REROLE:
                        last = ADDED[last]
                        out.append((conv_id, ROLE_NAMES[last], text))
                    elif letter == KEEP:
                        last = ROLES.index(role[0]) + 1
                        out.append((conv_id, role, text))
                while at < len(letters) and letters[at] == INSERT:
                    last, at = ADDED[last], at + 1
                    out.append((conv_id, ROLE_NAMES[last], ""))
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, t) for column, t in zip(columns, (batch["conv_id"].type, pa.string(), pa.string()))],
                ["conv_id", "role", "text"])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        run, f"conv_id {kind}, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns that lie together and in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch["conv_id"].type
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if digest and conv_id == current:
                    digest.update(b"\n" + line)
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(line)
            yield row(done, kind)
        if digest:
            yield row([(current, digest.hexdigest())], kind)

    def row(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                          ["same", "repaired_sha256"])

    return turns.mapInArrow(run, f"same {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for every conversation.

    ``turns`` has ``conv_id, turn, role, text``.  A null role or text counts as one space, so
    such turns are deleted or get another role.  Turns without text and later turns that
    repeat a role and text are deleted; keeping one that doesn't end in ``.``, ``!`` or ``?``
    costs extra.  Turns without a ``conv_id`` form one conversation.  Ids in
    ``conversations(conv_id)`` that have no turns left get zeros, no edits and the digest of
    nothing.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(ordered(turns), "judged-turns")
    repairs = stored(plans(rows), "repair-plans")
    same = F.col("conv_id").eqNullSafe(F.col("same"))
    report = repairs.join(digests(repaired(rows, repairs)), same, "left").drop("same")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("same")).distinct()
        report = ids.join(report, same, "left").select(F.col("same").alias("conv_id"), *report.columns[1:])
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return report.na.fill({c: nothing.get(c, 0) for c in report.columns[1:]})

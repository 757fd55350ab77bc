"""Repair of the turn structure of chat conversations at the least cost.

A sound conversation has an optional system message and then user and assistant
in turn, or nothing at all. Every row is kept, given another role or deleted, and
empty messages may be inserted. Rows without text and rows that repeat an earlier
one must go; keeping a text that breaks off costs extra.

The cheapest edits come from a dynamic program over the conversation, one byte a
row. Its backward pass stores costs only at every square root of the length; the
forward pass works them out again from there, block by block, and takes the edit
whose letter comes first among those that keep the total at its least. Texts never
pass through it: edits go back to the sorted rows by their place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import cut_lineage

SPACE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

#: Initials of roles, and what may be wrong with a row. A row's code is 4 * role + fault.
INITIALS = ["s", "u", "a", "?"]
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

#: Where a sound conversation may stand, and where the next message leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The user or assistant message that is due.
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}

Costs = tuple[float, float, float, float]


def _with_inserts(costs: list[float]) -> Costs:
    for _ in NEXT:
        costs = [min(c, INSERT + costs[NEXT[at][DUE[at]]]) for at, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, inf, inf, 0])


def _choices(code: int, at: int, after: Costs) -> list[tuple[str, str, int, float]]:
    """(letter, role initial, next state, cost to the end) of what can be done with a row itself."""
    role, fault = INITIALS[code // 4], code % 4
    found = [("D", "", at, DELETE + after[at])]
    if fault in (FINE, TRUNCATED):
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        if role in NEXT[at]:
            found.append(("K", role, NEXT[at][role], extra + after[NEXT[at][role]]))
        found.append(("R", DUE[at], NEXT[at][DUE[at]], RETYPE + extra + after[NEXT[at][DUE[at]]]))
    return found


@cache
def _before(code: int, after: Costs) -> tuple[float, Costs]:
    """Costs to the end from before a row, as their minimum and what each state adds to it."""
    costs = _with_inserts([min(c[3] for c in _choices(code, at, after)) for at in NEXT])
    return min(costs), tuple(c - min(costs) for c in costs)


@cache
def _edit(code: int, at: int, after: Costs, last: bool) -> tuple[str, str, int]:
    """Letters for a row with the inserts around it, the initials they leave, and the next state."""
    least, rest = _before(code, after)
    left, letters, made = least + rest[at], "", ""
    while True:
        options = [*_choices(code, at, after), ("I", DUE[at], NEXT[at][DUE[at]], INSERT + least + rest[NEXT[at][DUE[at]]])]
        letter, role, at, cost = min(o for o in options if o[3] == left)
        letters, made = letters + letter, made + (role or "-")
        if letter != "I":
            break
        left -= INSERT
    while last and END[at]:
        letters, made, at = letters + "I", made + DUE[at], NEXT[at][DUE[at]]
    return letters, made, at


def cheapest_edits(codes: bytes) -> Iterator[tuple[str, str]]:
    """For each row the letters of its edit and of the inserts around it, and the initials of the roles they leave (- for none)."""
    step = isqrt(len(codes)) + 1
    stored, costs = {}, END
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % step == 0 or i + 1 == len(codes):
            stored[i // step] = costs
        costs = _before(codes[i], costs)[1]
    at = START
    for block in range(0, len(codes), step):
        rows = codes[block : block + step]
        after = [stored.pop(block // step)]
        for code in reversed(rows[1:]):
            after.append(_before(code, after[-1])[1])
        for i, code in enumerate(rows):
            letters, made, at = _edit(code, at, after.pop(), block + i + 1 == len(codes))
            yield letters, made


def _coded_rows(chats: DataFrame) -> DataFrame:
    """Every row with its code and its place, which rises by one within a conversation's part of a task."""
    once = chats.withColumn("at", F.coalesce("turn", F.lit(-(2**63)))).groupBy("conv", "at", "turn", "role", "text").agg(F.count("*").alias("copies"))
    once = once.withColumn("digest", F.md5("text"))
    first = once.groupBy("conv", "role", "digest").agg(F.min("at").alias("first"))
    rows = once.join(first, ["conv", "role", "digest"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    shown = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(shown == "", BLANK).when((F.col("copy") > 1) | (F.col("at") > F.col("first")), DUPLICATE)
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(FINE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    order = ["conv", "at", "role", "text", "copy"]
    ordered = rows.withColumn("code", (4 * role + fault).cast("int")).repartitionByRange(*order).sortWithinPartitions(*order)
    return cut_lineage(ordered.select("conv", "turn", "role", "text", "code", F.monotonically_increasing_id().alias("place")))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the rows of a conversation that follow each other in a batch."""
    for batch in batches:
        if len(batch):
            conv, place = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            codes = bytes(batch.column(2).to_pylist())
            cuts = [0, *(i for i in range(1, len(conv)) if conv[i] != conv[i - 1]), len(conv)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv[cuts[:-1]]), pa.array(place[cuts[:-1]]), pa.array([codes[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["conv", "place", "codes"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv, place, letters, made) for every row of conversations that come as runs in order."""
    waiting: list[tuple[int, int, bytes]] = []
    out: tuple[list, ...] = ([], [], [], [])

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.string(), pa.string()))], ["conv", "place", "letters", "made"])
        for column in out:
            column.clear()
        return batch

    def finish() -> Iterator[pa.RecordBatch]:
        edits = cheapest_edits(b"".join(codes for _, _, codes in waiting))
        for conv, place, codes in waiting:
            for i in range(len(codes)):
                for column, value in zip(out, (conv, place + i, *next(edits))):
                    column.append(value)
                if len(out[0]) >= 10_000:
                    yield flush()
        waiting.clear()

    for batch in batches:
        for run in zip(*(c.to_pylist() for c in batch.columns)):
            if waiting and waiting[0][0] != run[0]:
                yield from finish()
            waiting.append(run)
    yield from finish()
    yield flush()


class RepairedConversations:
    """The repair of a table of chat rows; `report` has a row per conversation, `rows` the repaired messages.

    Rows are taken in order of turn, null first, then role and text. Null role
    or text is empty. Of equal rows the first stays, so repeated rows are
    duplicates. Rows without a conversation id are left out, and an empty table
    gives empty results. Extra columns are ignored.
    """

    def __init__(self, chats: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        full = lambda c: F.coalesce(F.col(c), F.lit(""))
        chats = chats.select(F.col(key).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"), full(role).alias("role"), full(text).alias("text"))
        self._coded = _coded_rows(chats.filter("conv is not null"))
        runs = self._coded.select("conv", "place", "code").mapInArrow(_runs, "conv long, place long, codes binary")
        edits = runs.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(_edited, "conv long, place long, letters string, made string")
        self._edits = cut_lineage(edits)

    @property
    def rows(self) -> DataFrame:
        """conv, place, step, edit, role and text of every message that is left; place and step give the order."""
        letters = F.arrays_zip(F.split("letters", "").alias("edit"), F.split("made", "").alias("initial"))
        rows = self._coded.join(self._edits.select("place", "letters", "made"), "place").select("*", F.posexplode(letters).alias("step", "e")).filter("e.edit <> 'D'")
        role = F.when(F.col("e.edit") == "K", F.col("role")).when(F.col("e.initial") == "u", ROLES["u"]).otherwise(ROLES["a"])
        return rows.select("conv", "place", "step", F.col("e.edit").alias("edit"), role.alias("role"), F.when(F.col("e.edit") == "I", "").otherwise(F.col("text")).alias("text"))

    @property
    def report(self) -> DataFrame:
        """conv, gaps (missing turn numbers), faults and illegal neighbours found, cost and audit (the edits' letters in order)."""
        turns = self._coded.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
        found = self._coded.select("conv", "place", "code").join(self._edits.select("place", "letters"), "place")
        found = found.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "code", "letters")
        schema = "conv long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
        return turns.join(found.mapInArrow(_summed, schema), "conv")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and audit of each conversation from its rows' codes and letters in order."""
    allowed, price = {"su", "ua", "au"}, {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}
    names = ["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [pa.int64()] * 6 + [pa.string()]
    now, before, done = None, "", []

    def batch() -> pa.RecordBatch:
        rows = [[*counts, "".join(audit)] for *counts, audit in done]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    for rows in batches:
        for conv, code, letters in zip(*(c.to_pylist() for c in rows.columns)):
            if now is None or now[0] != conv:
                if len(done) >= 10_000:
                    yield batch()
                    done = []
                now, before = [conv, 0, 0, 0, 0, 0, []], ""
                done.append(now)
            initial, fault = INITIALS[code // 4], code % 4
            if fault != FINE:
                now[fault] += 1
            now[4] += bool(before) and before + initial not in allowed
            now[5] += sum(map(price.__getitem__, letters)) + (BROKEN_OFF if fault == TRUNCATED and "D" not in letters else 0)
            now[6].append(letters)
            before = initial
    yield batch()


def checksums(rows: DataFrame) -> DataFrame:
    """conv and sha256 of its messages as role:text, joined by line feeds; texts stream through one after another."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, conv, total = [], None, None
        for batch in batches:
            for key, line in zip(*(c.to_pylist() for c in batch.columns)):
                if total is None or key != conv:
                    if total is not None:
                        out.append((conv, total.hexdigest()))
                    conv, total = key, hashlib.sha256(line.encode())
                else:
                    total.update(b"\n" + line.encode())
        if total is not None:
            out.append((conv, total.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.string())], ["conv", "sha256"])

    lines = rows.select("conv", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv").sortWithinPartitions("conv", "place", "step").select("conv", "line").mapInArrow(digest, "conv long, sha256 string")

"""Repair of the turn structure of conversations by Four-Russians block tables.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn. Broken ones are repaired by the cheapest edits:
keep a turn (K, free), give it the role user or assistant (R, 2), delete it (D,
3), or insert an empty turn (I, 2). Blank and repeated turns have to go; a
truncated one that stays costs 1 more.

What the rest of a conversation costs depends only on how far the pattern has
got, so it is a vector of four numbers. Less its least entry, only few such
vectors exist. For every one of them and every block of ``BLOCK`` turns a table
says which vector stands before the block and what the block adds. A
conversation is read from its end, a block at a lookup; then its blocks are
opened again from the front, where of equally cheap edits the one whose letter
comes first is taken.

Turns are put in order by one global sort of small rows, so a conversation of any
length is spread over tasks. Only one letter a turn comes together in one place,
as many as the repair's own list of edits has. Texts are dealt once by
conversation and edited as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import kept_table

BLOCK = 4
RUN_BITS = 12  # turns are gathered 4096 at a time
BLANKS = " \t\n\x0b\f\r"
FAULTS = ("none", "blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "DIKR"  # ties go to the first

# How far the pattern has got: at the start, after system, after user, after
# assistant. For each role's initial, and for "any other", the place it leads to.
_PLACES = range(4)
_ENDS = (0, 3)
_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "x": (None,) * 4}
_GIVEN = (2, 2, 3, 2)  # where a turn leads whose role can be chosen
_ROLE_OF = {2: "user", 3: "assistant"}
_NEVER = 1 << 20

# What a turn means for the repair: a turn that has to go, or initial and truncation.
SYMBOLS = ["-", *[(initial, cut) for initial in "suax" for cut in (0, 1)]]


def symbol(letter: int) -> int:
    """Number in ``SYMBOLS`` of a turn's letter (see ``turn_letter``)."""
    initial, fault = divmod(letter - 65, len(FAULTS))
    return 0 if fault in (1, 2) else 1 + 2 * initial + (fault == 3)


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in _PLACES:
        costs = [min(c, 2 + costs[_GIVEN[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from before a turn, given those from after it."""
    costs = [3 + after[q] for q in _PLACES]
    if turn:
        initial, cut = SYMBOLS[turn]
        for q in _PLACES:
            kept = _KEPT[initial][q]
            costs[q] = min(costs[q], 2 + cut + after[_GIVEN[q]], _NEVER if kept is None else cut + after[kept])
    return _with_insertions(costs)


class BlockTables:
    """Every cost vector that can occur, less its least entry, and what stands
    before one turn (``step``) and before a block (``block``): the number of the
    vector there, and what has been taken off it."""

    def __init__(self):
        end = _with_insertions([0 if q in _ENDS else _NEVER for q in _PLACES])
        self.vectors, steps = [end], []
        for vector in self.vectors:  # grows while new ones turn up
            row = []
            for turn in range(len(SYMBOLS)):
                costs = _before(turn, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in self.vectors:
                    self.vectors.append(costs)
                row.append((self.vectors.index(costs), least))
            steps.append(row)
        self.step = steps
        to, added = np.array(steps).transpose(2, 0, 1)
        # a block's number has its first turn as the highest digit
        block_to, block_added = to, added
        for _ in range(BLOCK - 1):
            # one more turn in front of the blocks that are known
            more = added[block_to] + block_added[:, :, None]
            block_to = to[block_to].transpose(0, 2, 1).reshape(len(to), -1)
            block_added = more.transpose(0, 2, 1).reshape(len(to), -1)
        self.block = list(zip(block_to.tolist(), block_added.tolist()))


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


@lru_cache(maxsize=1 << 16)
def _open_block(turns: tuple[int, ...], after: int, place: int) -> tuple[str, int]:
    """Cheapest edits of a few turns that are met at ``place``, given the number
    of the vector after them; and the place they lead to."""
    t, behind = tables(), [after]
    for turn in reversed(turns):
        behind.append(t.step[behind[-1]][turn][0])
    edits = []
    for i, turn in enumerate(turns):
        here, there = behind[len(turns) - i], behind[len(turns) - i - 1]
        taken_off = t.step[there][turn][1]
        costs, rest = t.vectors[here], t.vectors[there]
        initial, cut = SYMBOLS[turn] if turn else ("x", _NEVER)
        while True:
            left, given, kept = costs[place] + taken_off, _GIVEN[place], _KEPT[initial][place]
            if left == 3 + rest[place]:
                edits.append(DELETE)
            elif left == 2 + costs[given] + taken_off:
                edits.append(INSERT)
                place = given
                continue
            elif kept is not None and left == cut + rest[kept]:
                edits.append(KEEP)
                place = kept
            else:
                edits.append(REROLE)
                place = given
            break
    return "".join(edits), place


def cheapest_edits(turns: list[int]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation's symbols."""
    t, odd = tables(), len(turns) % BLOCK
    vector, cost, after = 0, 0, []
    for at in range(len(turns) - BLOCK, odd - 1, -BLOCK):
        after.append(vector)
        number = 0
        for turn in turns[at:at + BLOCK]:
            number = number * len(SYMBOLS) + turn
        to, added = t.block[vector]
        vector, cost = to[number], cost + added[number]
    after.append(vector)
    for turn in reversed(turns[:odd]):
        vector, added = t.step[vector][turn]
        cost += added
    edits, place = _open_block(tuple(turns[:odd]), after.pop(), 0)
    found = [edits]
    for at in range(odd, len(turns), BLOCK):
        edits, place = _open_block(tuple(turns[at:at + BLOCK]), after.pop(), place)
        found.append(edits)
    while place not in _ENDS:
        found.append(INSERT)
        place = _GIVEN[place]
    return cost + t.vectors[vector][0], "".join(found)


def clean_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text (one space for NULL) and ``said``, a digest of
    role and text that tells turns apart and orders those of equal number."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), said.alias("said"))


_ORDER = (F.asc_nulls_first, "conv_id"), (F.asc_nulls_first, "turn"), (F.asc, "said")


def _ordered() -> list[Column]:
    return [way(name) for way, name in _ORDER]


def turn_letter(initial: Column, fault: Column) -> Column:
    """One letter from A on: initial (s, u, a, other) and fault."""
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(65 + role * len(FAULTS) + fault)


def placed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, place (rising in a conversation's order) and letter."""
    end = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(end == "", 1).when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    small = turns.select("conv_id", "turn", "said", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    placed = kept_table(small.orderBy(*_ordered()).withColumn("place", F.monotonically_increasing_id()), "turns")
    again = placed.groupBy(F.col("conv_id").alias("conv"), F.col("said").alias("same")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = placed.join(again, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("said") == F.col("same")), "left")
    repeated = (F.col("fault") != 1) & (F.col("place") > F.col("first"))
    fault = F.when(repeated, 2).otherwise(F.col("fault"))
    return found.select("conv_id", "turn", "place", turn_letter(F.col("initial"), fault).alias("letter"))


def _in_order(place: str, letters: str) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, letters))), lambda x: x[letters]), "")


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _judged(letters: pa.Array) -> pa.Array:
    rows = []
    for conversation in letters:
        codes = conversation.as_py().encode()
        initials = "".join("suax"[(c - 65) // len(FAULTS)] for c in codes)
        faults = [(c - 65) % len(FAULTS) for c in codes]
        illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(codes) - 1))
        cost, edits = cheapest_edits([symbol(c) for c in codes])
        rows.append((*[faults.count(k) for k in (1, 2, 3)], illegal, cost, edits))
    *numbers, edits = zip(*rows) if rows else [()] * 6
    return pa.StructArray.from_arrays([*[pa.array(n, pa.int64()) for n in numbers], pa.array(edits, pa.string())],
                                      names=[*_COUNTS, "audit"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation of ``clean_turns``: gaps in the turn numbers, turns with
    each fault, illegal neighbours, and the cost and letters of the repair."""
    placed = kept_table(placed_turns(turns), "turn-letters")
    runs = placed.groupBy("conv_id", F.shiftright("place", RUN_BITS).alias("run")).agg(
        _in_order("place", "letter").alias("letters"))
    whole = runs.groupBy("conv_id").agg(_in_order("run", "letters").alias("letters"))
    judged = F.arrow_udf(_judged, "struct<" + "".join(f"{c}: bigint, " for c in _COUNTS) + "audit: string>")
    report = whole.select("conv_id", judged("letters").alias("found")).select("conv_id", "found.*")
    gaps = placed.groupBy(F.col("conv_id").alias("conv")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return report.join(gaps, F.col("conv_id").eqNullSafe(F.col("conv"))).select("conv_id", "gaps", *_COUNTS, "audit")


class _Editor:
    """Edits the turns of one conversation as they come."""

    def __init__(self, audit: str):
        self.edits, self.place, self.position = iter(audit), 0, 0

    def _row(self, role: str, text: str, edit: str) -> tuple[int, str, str, str]:
        self.position += 1
        return self.position, role, text, edit

    def take(self, role: str | None = None, text: str | None = None) -> Iterator[tuple[int, str, str, str]]:
        """What a turn becomes, with what is inserted before it; without a turn,
        what is inserted at the end."""
        for edit in self.edits:
            if edit == DELETE:
                return
            kept = _KEPT.get(role[:1], _KEPT["x"])[self.place] if edit == KEEP else None
            self.place = _GIVEN[self.place] if kept is None else kept
            if edit == INSERT:
                yield self._row(_ROLE_OF[self.place], "", edit)
                continue
            yield self._row(role if edit == KEEP else _ROLE_OF[self.place], text, edit)
            return


_EDITED = [("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads each conversation's edits and then its turns."""
    editor, conversation, schema = _Editor(""), None, None
    for batch in batches:
        schema, rows = pa.schema([batch.schema.field("conv_id"), *_EDITED]), []
        for row in batch.to_pylist():
            if row["audit"] is not None:
                rows += [(conversation, *r) for r in editor.take()]
                editor, conversation = _Editor(row["audit"]), row["conv_id"]
            else:
                rows += [(conversation, *r) for r in editor.take(row["role"], row["text"])]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    if schema is not None:
        last = [dict(zip(schema.names, (conversation, *r))) for r in editor.take()]
        yield pa.RecordBatch.from_pylist(last, schema)


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 1), role, text and
    the edit that a turn comes from. A conversation's turns stand together and
    in order within one partition, for whatever reads them as a stream."""
    heads = report.select("conv_id", "audit")
    both = turns.unionByName(heads, allowMissingColumns=True)
    first = F.col("audit").isNull()
    dealt = both.repartition("conv_id").sortWithinPartitions(F.asc_nulls_first("conv_id"), first, *_ordered()[1:])
    kind = turns.schema["conv_id"].dataType.simpleString()
    return dealt.select("conv_id", "role", "text", "audit").mapInArrow(
        _edit, f"conv_id {kind}, position long, role string, text string, edit string")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report on all conversations and their repaired turns.

    Turns are taken by number, NULLs first, then by a digest of role and text;
    NULL as role or text counts as one space. Repeated rows are repeated turns,
    so all but the first are deleted. A NULL conv_id is a conversation of its
    own. A conversation of which nothing is left has no repaired turns. Other
    columns are ignored.
    """
    turns = clean_turns(conversations)
    report = kept_table(repair_report(turns), "repair-report")
    return report, repaired_turns(turns, report)

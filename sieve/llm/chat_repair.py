"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn. Turns can be kept, given another role, deleted
or inserted, each at a price, and the cheapest edits are found by dynamic
programming over the turns.

Spark deals the turns out by conversation and sorts them from the last to the
first. A first pass carries the costs of what follows across Arrow batches and
leaves one byte with every turn: the best edit from each of the four states that
a conversation can be in before it. Spark then sorts the turns the other way,
spilling to disk what doesn't fit into memory, and a second pass follows these
bytes from the start. So neither pass holds more of a conversation than a batch,
however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.common import slices

#: States before a turn: nothing yet, after a system turn, after a user's and
#: after an assistant's. Each has the role that a turn needs next, apart from a
#: system turn, which may only come first.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Edits in the order in which they win ties, and their costs.
EDITS = "DIKR"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
SOUND, TRUNCATED, UNUSABLE = range(3)

SEEN = r"[^\x20\x09-\x0D]"
FAULTS = ("blank", "duplicate", "truncated")

Costs = tuple[int, int, int, int]


def _after(state: int, initial: str, edit: str) -> int | None:
    """The state after an edit, or null where it isn't allowed."""
    if edit == "D":
        return state
    if edit != "K":
        return NEXT[state]
    new = INITIALS.get(initial)
    return new if new == NEXT[state] or (new, state) == (SYSTEM, START) else None


#: What it costs to end in each state: a conversation ends after an assistant's
#: turn or before any other; the missing turns are inserted.
END: Costs = (0, 2 * COSTS["I"], COSTS["I"], 0)


@lru_cache(maxsize=100_000)
def best_edits(later: Costs, initial: str, kind: int) -> tuple[Costs, int, int]:
    """From the costs after a turn to those before it: these costs less their
    least, that least cost, and the best edit for each state, two bits each."""
    own: list[dict[str, int]] = []
    for state in range(4):
        found = {"D": COSTS["D"] + later[state]}
        for edit in "KR" if kind != UNUSABLE else "":
            new = _after(state, initial, edit)
            if new is not None:
                found[edit] = COSTS[edit] + TRUNCATED_COST * (kind == TRUNCATED) + later[new]
        own.append(found)
    costs = [min(found.values()) for found in own]
    for state in (USER, ASSISTANT, USER, START, SYSTEM):  # inserted turns alternate
        own[state]["I"] = COSTS["I"] + costs[NEXT[state]]
        costs[state] = min(costs[state], own[state]["I"])
    edits, least = 0, min(costs)
    for state, found in enumerate(own):
        edits |= EDITS.index(next(e for e in EDITS if found.get(e) == costs[state])) << 2 * state
    return tuple(c - least for c in costs), least, edits


def _in_order(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Apply ``run`` to the Arrow batches of ``rows``, in pieces of few rows."""
    return rows.mapInArrow(lambda batches: run(slices(batches, 2000)), schema)


def _with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``edits`` to turns that come from the last to the first."""
    conversation, costs = object(), END
    for batch in batches:
        edits = []
        for own, initial, kind in zip(*(batch.column(c).to_pylist() for c in ("conversation", "initial", "kind")),
                                      strict=True):
            if own != conversation:
                conversation, costs = own, END
            costs, _, best = best_edits(costs, initial, kind)
            edits.append(best)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, pa.int32())], [*batch.schema.names, "edits"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the edits from the first turn to the last and write down the result."""
    names = ["conversation", "row", "place", "edit", "new_role", "initial", "fault"]
    conversation, state, place, kinds = object(), START, 0, None
    out: list[tuple] = []

    def put(row: object, edit: str, role: str | None, initial: str | None, fault: str | None) -> None:
        nonlocal place
        out.append((conversation, row, place, edit, role, initial, fault))
        place += 1

    def insert() -> None:
        nonlocal state
        state = NEXT[state]
        put(None, "I", ROLES[state], None, None)

    def written() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [()] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)
        out.clear()
        return batch

    for batch in batches:
        types = {f.name: f.type for f in batch.schema}
        kinds = [types["conversation"], types["row"], pa.int64(), *[pa.string()] * 4]
        for own, row, initial, fault, edits in zip(
                *(batch.column(c).to_pylist() for c in ("conversation", "row", "initial", "fault", "edits")), strict=True):
            if own != conversation:
                while END[state]:
                    insert()
                conversation, state, place = own, START, 0
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                insert()
            state = _after(state, initial, edit)
            put(row, edit, ROLES[state] if edit == "R" else None, initial, fault)
        yield written()
    while END[state]:
        insert()
    if out:
        yield written()


def turn_fault(text: Column, repeated: Column) -> Column:
    """A turn's first fault: nothing to read, said before, or without an end."""
    last = F.regexp_extract(text, rf"({SEEN})[\x20\x09-\x0D]*\z", 1)
    return (F.when(~text.rlike(SEEN), "blank").when(repeated, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated"))


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound.

    Returns a row per turn, deleted and inserted ones too, in order within the
    partitions: ``conv_col``, ``turn_col``, ``role_col`` and ``text_col`` (after the
    repair), ``place`` (from 0 in each conversation), ``edit`` (K keep, R change the
    role to user or assistant, D delete, I insert an empty turn), ``initial`` (of
    the role before) and ``fault`` (``blank``, ``duplicate``, ``truncated`` or null).

    Keeping costs 0, a new role 1, a deletion 2, an inserted turn 5, and leaving a
    truncated turn in 5 more. Blank turns and those whose role and text were there
    before are always deleted. Of the cheapest ways the one whose edits come first
    by their letters is taken. Turns without a number come first; those with equal
    numbers go by role and text. A null role or text is a space. Rows without a
    conversation id are one conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    source = turns.select(
        F.col(conv_col).alias("conversation"), F.struct(
            F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("row"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("said"))
    copy = F.row_number().over(Window.partitionBy("conversation", "said").orderBy("row.turn"))
    fault = turn_fault(F.col("row.text"), F.col("copy") > 1)
    kind = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(UNUSABLE)
    judged = (source.withColumn("copy", copy).withColumn("fault", fault).select(
        "conversation", "row", "copy", F.substr("row.role", F.lit(1), F.lit(1)).alias("initial"), "fault",
        kind.alias("kind")).repartition("conversation"))
    order = ["conversation", "row.turn", "row.role", "row.text", "copy"]
    fields = {f.name: f.dataType.simpleString() for f in judged.schema}

    def schema(**columns: str) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in columns.items())

    marked = _in_order(judged.sortWithinPartitions(*order, ascending=False), _with_edits, schema(**fields, edits="int"))
    walked = _in_order(marked.sortWithinPartitions(*order), _walk, schema(
        conversation=fields["conversation"], row=fields["row"], place="long", edit="string", new_role="string",
        initial="string", fault="string"))
    return walked.select(
        F.col("conversation").alias(conv_col), F.col("row.turn").alias(turn_col),
        F.coalesce("new_role", "row.role").alias(role_col), F.coalesce("row.text", F.lit("")).alias(text_col), "place",
        "edit", "initial", "fault")


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " repaired_sha256 string")
EMPTY = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


class Account:
    """What ``report`` says about one conversation, turn by turn."""

    def __init__(self) -> None:
        self.first = self.last = self.initial = None
        self.distinct = self.illegal = self.cost = self.kept = 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.audit: list[str] = []
        self.text = hashlib.sha256()

    def add(self, turn: int | None, role: str, text: str, edit: str, initial: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != "D":
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.text.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1
        if edit == "I":
            return
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def report(repaired: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """What was wrong with each conversation and what its repair cost.

    ``repaired`` comes straight from ``repair``, as its order counts. Returns
    ``conv_col``, ``gaps`` (numbers missing between the first and the last turn),
    ``blank``, ``duplicate``, ``truncated`` (turns with that fault), ``illegal``
    (neighbours whose roles can't follow each other), ``cost``, ``audit`` (the
    letters of all edits) and ``repaired_sha256`` (of the repaired lines
    ``role:text``, joined by line feeds).
    """
    rows = repaired.select(conv_col, turn_col, role_col, text_col, "edit", "initial", "fault")
    kinds = [pa.int64()] * 6 + [pa.string()] * 2
    names = [conv_col, *(part.split()[0] for part in REPORT.split(", ") for part in part.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, account, kind = None, None, None

        def written(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done, strict=True), [kind, *kinds], strict=True)], names)

        for batch in batches:
            kind, done = batch.schema.types[0], []
            turns = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for own, group in groupby(turns, key=lambda t: t[0]):
                if account is None or own != conversation:
                    if account is not None:
                        done.append((conversation, *account.row()))
                    conversation, account = own, Account()
                for turn in group:
                    account.add(*turn[1:])
            if done:
                yield written(done)
        if account is not None:
            yield written([(conversation, *account.row())])

    return _in_order(rows, run, f"`{conv_col}` {rows.schema[0].dataType.simpleString()}, {REPORT}")


def report_all(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``report`` on the repair of ``turns``, with a row for each distinct id in
    ``conversations``: one without turns is empty and needs no repair."""
    found = report(repair(turns, conv_col), conv_col).withColumnRenamed(conv_col, "_own")
    ids = conversations.select(conv_col).distinct()
    columns = found.columns[1:]
    return ids.join(found, F.col(conv_col).eqNullSafe(F.col("_own")), "left").select(
        conv_col, *(F.coalesce(F.col(c), F.lit(value)).alias(c) for c, value in zip(columns, EMPTY, strict=True)))

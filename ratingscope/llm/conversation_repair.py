"""Repair of the turn structure of conversations at the least cost.

A sound conversation is empty, or a system turn at most and then pairs of a user and an
assistant turn.  Each turn is kept, given another role or deleted, and empty turns can be
inserted anywhere; blank and repeated turns must go.  The cheapest repair is the lightest
derivation of a weighted deduction system, found with Knuth's agenda:

* an item says that the first turns are repaired and which role the last one left has;
* a deduction joins such an item to an edit of the next turn, or inserts a turn;
* items are popped by cost, then by audit (the letters of their edits), so the first
  derivation of an item that is popped is its lightest.

A conversation of any length is spread over tasks.  It is cut into segments, and the agenda
finds the lightest repair of each segment for every role before and after it.  These
repairs are the edits of a second, short agenda over the segments of the conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.text import SPACES
from ratingscope.session import materialize

#: The role of the last turn so far; nothing stands before the first.
NOTHING, SYSTEM, USER, ASSISTANT, DONE = range(5)
STATES = (NOTHING, SYSTEM, USER, ASSISTANT)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: Turns a segment holds at most.
SEGMENT = 2048

#: An edit: the role before it, the role after it, its cost and its letters.
Edit = tuple[int, int, int, str]


def next_given(state: int) -> int:
    """The role that a turn gets which is not kept: the only one that can follow."""
    return ASSISTANT if state == USER else USER


def edits_of(role: str, must_go: bool, truncated: bool) -> list[Edit]:
    """All edits of a turn."""
    edits: list[Edit] = [(state, state, DELETE_COST, DELETE) for state in STATES]
    if not must_go:
        extra = TRUNCATED_COST if truncated else 0
        for state in STATES:
            kept = FOLLOWS.get((state, role[:1]))
            if kept is not None:
                edits.append((state, kept, extra, KEEP))
            edits.append((state, next_given(state), extra + REROLE_COST, REROLE))
    return edits


def lightest(edits: list[list[Edit]], start: int, inserts: bool) -> dict[tuple[int, int], tuple[int, str, tuple | None]]:
    """The lightest derivation of every item, until one that is ``DONE`` is popped.

    An item is the number of edited places and the last role; its value is the cost, the
    audit and the item it was derived from.
    """
    agenda: list = [(0, "", 0, start, ())]
    final: dict = {}
    while agenda:
        cost, audit, place, state, source = heappop(agenda)
        item = (place, state)
        if item in final:
            continue
        final[item] = (cost, audit, source)
        if state == DONE:
            break
        if inserts:
            heappush(agenda, (cost + INSERT_COST, audit + INSERT, place, next_given(state), item))
        if place < len(edits):
            for before, after, more, letters in edits[place]:
                if before == state:
                    heappush(agenda, (cost + more, audit + letters, place + 1, after, item))
    return final


def repaired(turns: list[tuple[str, str]], audit: str, state: int) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that an audit leaves, after a turn of role ``state``."""
    left = iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        if letter == KEEP:
            state = FOLLOWS[state, role[:1]]
        else:
            state = next_given(state)
            role = ROLES[state]
        yield role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _arrow(schema: str, spark) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


@dataclass
class Repairs:
    """``reports`` has a row for each conversation, ``turns`` the repaired turns in order."""

    reports: DataFrame
    turns: DataFrame


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repairs:
    """The cheapest repair of every conversation.

    Turns are ordered by number, those without one first and equal numbers in the order of
    the input.  Null roles and texts count as one space; turns without a conversation id
    form one conversation.  Further columns are not read.

    ``reports``: id, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault: no text, role
    and text of an earlier turn, no closing mark), ``illegal`` (neighbours whose roles do
    not follow each other), ``cost`` and ``audit``.  The audit has a letter for each edit
    in order: K keep, R change the role, D delete, I insert; of equally cheap repairs it
    is the first by code point.

    ``turns``: id, ``position`` (from 0), role and text.
    """
    spark = turns.sparkSession
    body = F.coalesce(F.col(text), F.lit(" "))
    spoken = F.btrim(body, F.lit(SPACES))
    rows = materialize(
        turns.select(
            F.col(conv_id).alias("conv"),
            F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).cast("long").alias("turn"), F.monotonically_increasing_id().alias("row")).alias("place"),
            F.coalesce(F.col(role), F.lit(" ")).alias("role"),
            body.alias("text"),
            F.when(spoken != "", F.md5(body)).alias("digest"),
            (~F.right(spoken, F.lit(1)).isin(".", "!", "?")).alias("open"),
        )
    )
    # Only turns that occur again are joined back.
    repeats = (
        rows.filter("digest is not null").groupBy("conv", "role", "digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
        .select(F.col("conv").alias("of"), F.col("role").alias("by"), F.col("digest").alias("said"), "first")
    )
    same = F.col("conv").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("said"))
    fault = (
        F.when(F.col("digest").isNull(), "blank").when(F.col("place") != F.col("first"), "duplicate").when(F.col("open"), "truncated")
    )
    # The place is part of the range, so a long conversation has several.
    ordered = (
        rows.join(repeats, same, "left").select("conv", "place", "role", "text", fault.alias("fault"))
        .repartitionByRange("conv", "place").sortWithinPartitions("conv", "place")
        .select("conv", "place.turn", "role", "text", "fault")
    )
    id_type = rows.schema["conv"].dataType.simpleString()
    segment_schema = (
        f"conv {id_type}, part int, number int, first_turn long, last_turn long, n_turns long, first_role string, last_role string, "
        "blank long, duplicate long, truncated long, illegal long, "
        "repairs array<struct<before:int,after:int,cost:long,audit:string>>, turns array<struct<role:string,text:string>>"
    )
    segment_arrow = _arrow(segment_schema, spark)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def cut() -> Iterator[tuple]:
            number = 0
            for conv, group in groupby(_rows(batches), key=lambda row: row[0]):
                held: list[tuple] = []
                # The first conversation of a task may have begun in the one before.
                starts = STATES if number == 0 else (NOTHING,)
                for row in group:
                    if len(held) == SEGMENT:
                        yield segment(conv, number, held, starts)
                        number, held, starts = number + 1, [], STATES
                    held.append(row)
                yield segment(conv, number, held, starts)
                number += 1

        def segment(conv: object, number: int, held: list[tuple], starts: tuple[int, ...]) -> tuple:
            numbers = [row[1] for row in held if row[1] is not None]
            initials = [row[2][:1] for row in held]
            faults = [row[4] for row in held]
            edits = [edits_of(row[2], row[4] in ("blank", "duplicate"), row[4] == "truncated") for row in held]
            repairs = [
                {"before": start, "after": state, "cost": value[0], "audit": value[1]}
                for start in starts
                for (place, state), value in lightest(edits, start, True).items()
                if place == len(held)
            ]
            return (
                conv, part, number, *((numbers[0], numbers[-1]) if numbers else (None, None)), len(set(numbers)), initials[0], initials[-1],
                *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
                sum(not _legal(a, b) for a, b in zip(initials, initials[1:])),
                repairs, [{"role": row[2], "text": row[3]} for row in held],
            )

        yield from _batches(cut(), segment_arrow, 256)

    cut = materialize(ordered.mapInArrow(segments, segment_schema))

    report_schema = (
        f"conv {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "steps array<struct<part:int,number:int,before:int,position:long,letters:string>>"
    )
    report_arrow = _arrow(report_schema, spark)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv, group in groupby(_rows(batches), key=lambda row: row[0]):
                parts = list(group)
                edits = [[(r["before"], r["after"], r["cost"], r["audit"]) for r in part[12]] for part in parts]
                edits.append([(NOTHING, DONE, 0, ""), (ASSISTANT, DONE, 0, "")])
                final = lightest(edits, NOTHING, False)
                cost, audit, item = final[len(edits), DONE]
                states = []
                while item:
                    states.append(item[1])
                    item = final[item][2]
                states.reverse()
                steps, position = [], 0
                for part, choices, before, after in zip(parts, edits, states, states[1:]):
                    letters = next(e[3] for e in choices if e[:2] == (before, after))
                    steps.append({"part": part[1], "number": part[2], "before": before, "position": position, "letters": letters})
                    position += len(letters) - letters.count(DELETE)
                numbered = [part for part in parts if part[3] is not None]
                distinct = sum(part[5] for part in numbered) - sum(a[4] == b[3] for a, b in zip(numbered, numbered[1:]))
                yield (
                    conv,
                    numbered[-1][4] - numbered[0][3] + 1 - distinct if numbered else 0,
                    *(sum(part[i] for part in parts) for i in (8, 9, 10)),
                    sum(part[11] for part in parts) + sum(not _legal(a[7], b[6]) for a, b in zip(parts, parts[1:])),
                    cost, audit, steps,
                )

        yield from _batches(reports(), report_arrow, 256)

    # A row here stands for a whole segment.
    chosen = materialize(
        cut.drop("turns").repartition("conv").sortWithinPartitions("conv", "part", "number").mapInArrow(choose, report_schema)
    )

    turn_schema = f"conv {id_type}, position long, role string, text string"
    turn_arrow = _arrow(turn_schema, spark)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def left() -> Iterator[tuple]:
            for conv, said, before, position, letters in _rows(batches):
                for at, (by, content) in enumerate(repaired([(t["role"], t["text"]) for t in said], letters, before), position):
                    yield conv, at, by, content

        yield from _batches(left(), turn_arrow, 1024)

    steps = chosen.select(F.inline("steps"))
    left = cut.join(steps, ["part", "number"]).select("conv", "turns", "before", "position", "letters").mapInArrow(apply, turn_schema)
    return Repairs(
        chosen.drop("steps").withColumnRenamed("conv", conv_id),
        left.select(F.col("conv").alias(conv_id), "position", F.col("role").alias(role), F.col("text").alias(text)),
    )


def conversation_digests(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's turns as lines of ``role:text``, as ``sha256``.

    ``turns`` are those of ``Repairs``.  A digest needs the turns in order, so a task reads
    those of a conversation one after the other and holds none of them.
    """
    from hashlib import sha256

    schema = f"conv {turns.schema[conv_id].dataType.simpleString()}, sha256 string"
    arrow = _arrow(schema, turns.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, group in groupby(_rows(batches), key=lambda row: row[0]):
                total = sha256()
                for number, (_, role, text) in enumerate(group):
                    total.update(f"{chr(10) if number else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                yield conv, total.hexdigest()

        yield from _batches(digests(), arrow, 1024)

    ordered = turns.repartition(conv_id).sortWithinPartitions(conv_id, "position")
    return ordered.select(conv_id, "role", "text").mapInArrow(digest, schema).withColumnRenamed("conv", conv_id)

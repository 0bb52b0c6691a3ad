"""Repair of broken conversations by the cheapest edits.

A sound conversation may open with a system turn, then user and assistant take turns, user
first. Rows may be lost, blank, repeated, cut short or under the wrong role. The repair
keeps, re-labels or deletes every row and inserts empty turns, at the least total price.

It is a search for the lightest derivation. An item says how many rows are dealt with and
which role came last; a deduction edits the next row, or inserts a turn, and adds its price
and its initial to the item's value (cost, audit). Extending a value never makes it smaller,
and the smaller of two values stays the smaller one when both are extended alike: two
audits of one item at the same cost are never the start of each other, for they have as
many rows and so as many insertions. So items come off the agenda in the order of their
values, each for good the first time, and the search ends when the goal does.

Rows are streamed: a long conversation is read in blocks. What the best derivations of all
items at the end of a block have in common is settled and written out.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import small_batches

BLOCK_ROWS = 1000
SPACES = " \t\n\x0b\x0c\r"
PRICES = {"K": 0, "R": 1, "D": 2, "I": 5}  # keep, re-label, delete, insert
CUT_SHORT = 5  # for leaving in a text that breaks off

# The role that came last, by its initial, and the initials that may follow it.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND = ("", "a")  # a conversation may end here
ROLES = {"u": "user", "a": "assistant"}  # what a row can be re-labelled to or inserted as
GOAL = "goal"


class Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit: the row as it was, and as it is now (no role if it is deleted)."""

    edit: str
    cost: int
    turn: int | None
    old_role: str | None
    fault: str | None
    role: str | None
    text: str | None


Value = tuple[int, str]


def deductions(row: Row | None, last: str) -> Iterator[tuple[int, str, int, str]]:
    """Price, initial, rows used and role reached of every edit that may come next."""
    for role in FOLLOWING[last]:
        if role in ROLES:
            yield PRICES["I"], "I", 0, role
        if row and row.fault not in ("blank", "duplicate"):
            extra = CUT_SHORT if row.fault == "truncated" else 0
            if row.role[:1] == role:
                yield PRICES["K"] + extra, "K", 1, role
            elif role in ROLES:
                yield PRICES["R"] + extra, "R", 1, role
    if row:
        yield PRICES["D"], "D", 1, last


def lightest(starts: dict[str, Value], rows: list[Row], to_goal: bool) -> dict[str, Value]:
    """Lightest derivations over these rows: of the goal, or of every role that may come last."""
    agenda = [(*value, 0, last) for last, value in starts.items()]
    heapify(agenda)
    final: set[tuple[int, str]] = set()
    ends: dict[str, Value] = {}
    while agenda and len(ends) < len(FOLLOWING):
        cost, audit, used, last = heappop(agenda)
        if last == GOAL:
            return {GOAL: (cost, audit)}
        if (used, last) in final:
            continue
        final.add((used, last))
        if used == len(rows):
            if not to_goal:
                ends[last] = cost, audit
            elif last in SOUND:
                heappush(agenda, (cost, audit, used, GOAL))
        for price, initial, more, role in deductions(rows[used] if used < len(rows) else None, last):
            heappush(agenda, (cost + price, audit + initial, used + more, role))
    # From a finished pair on, all can follow that follows the opening, but for a system
    # turn, which can be deleted instead: an opening that costs more leads nowhere.
    if "a" in ends:
        dear = {"": ends["a"][0] + PRICES["D"], "s": ends["a"][0]}
        ends = {last: value for last, value in ends.items() if value[0] <= dear.get(last, value[0])}
    return ends


def apply_edits(rows: list[Row], audit: str, last: str) -> tuple[list[Edit], str]:
    """Carry out edits that begin after the role ``last``; also the role that then came last."""
    out = []
    left = iter(rows)
    for initial in audit:
        row = None if initial == "I" else next(left)
        cost = PRICES[initial] + (CUT_SHORT if initial in "KR" and row.fault == "truncated" else 0)
        role, text = None, None
        if initial == "K":
            role, text, last = row.role, row.text, row.role[:1]
        elif initial != "D":
            last = FOLLOWING[last][-1]
            role, text = ROLES[last], row.text if row else ""
        was = (row.turn, row.role, row.fault) if row else (None, None, None)
        out.append(Edit(initial, cost, *was, role, text))
    return out, last


def repair_rows(rows: Iterable[Row], block: int = BLOCK_ROWS) -> Iterator[Edit]:
    """Cheapest edits of one conversation; of equally cheap ones the first by their initials."""
    rows = iter(rows)
    ends: dict[str, Value] = {"": (0, "")}
    pending: list[Row] = []  # rows whose edits are not settled
    last = ""
    following = list(islice(rows, block))
    while True:
        now, following = following, list(islice(rows, block))
        ends = lightest(ends, now, to_goal=not following)
        pending += now
        settled = os.path.commonprefix([audit for _, audit in ends.values()])
        edits, last = apply_edits(pending, settled, last)
        yield from edits
        if not following:
            return
        del pending[:len(settled) - settled.count("I")]
        ends = {role: (cost, audit[len(settled):]) for role, (cost, audit) in ends.items()}


def find_faults(rows: DataFrame) -> DataFrame:
    """Add ``fault``: blank, duplicate (role and text came before), truncated, or null."""
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", F.md5("text"))
                               .orderBy(F.col("turn").asc_nulls_first()))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    return rows.withColumn("_seen", seen).withColumn(
        "fault", F.when(end == "", "blank").when(F.col("_seen") > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")).drop("_seen")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """All edits of all conversations, in order; rows with a ``role`` make up the repaired ones.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows
    stand in the order of their turn, null first, then of role and text. A null role or
    text is empty, and an empty text is blank. Returns ``conv_id``, ``edit`` (K, R, D or I for keep, re-label,
    delete, insert), its ``cost``, the ``turn``, ``old_role`` and ``fault`` of the row (null if
    inserted), and the new ``role`` and ``text`` (null if deleted).

    A conversation's edits stay together in one partition. It is streamed, so it may have
    any number of rows.
    """
    small_batches(conversations.sparkSession)
    rows = find_faults(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]).repartition("conv_id"))
    ordered = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    names = ["conv_id", *Edit._fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((row["conv_id"], Row(row["turn"], row["role"], row["text"], row["fault"]))
                 for batch in batches for row in batch.to_pylist())
        edits = ((conv_id, *edit) for conv_id, rows in groupby(found, key=lambda pair: pair[0])
                 for edit in repair_rows(row for _, row in rows))
        while block := list(islice(edits, BLOCK_ROWS)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, edit)) for edit in block], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("turn", pa.int64()),
                        ("old_role", pa.string()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return ordered.mapInArrow(run, "conv_id long, edit string, cost long, turn long, old_role string, fault string, "
                                   "role string, text string")


def summarise(edits: Iterable[dict]) -> dict:
    """Faults, cost and result of one conversation's edits."""
    out = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest = [], hashlib.sha256()
    first = turn = role = None
    turns = written = 0
    for edit in edits:
        audit.append(edit["edit"])
        out["cost"] += edit["cost"]
        if edit["fault"]:
            out[edit["fault"]] += 1
        if edit["edit"] != "I":
            out["illegal"] += role is not None and role[:1] + edit["old_role"][:1] not in ("su", "ua", "au")
            role = edit["old_role"]
            if edit["turn"] is not None and edit["turn"] != turn:
                turn = edit["turn"]
                first = turn if first is None else first
                turns += 1
        if edit["role"] is not None:
            digest.update(("\n" * bool(written) + f"{edit['role']}:{edit['text']}").encode())
            written += 1
    out["gaps"] = turn - first + 1 - turns if turns else 0
    return {**out, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``' result, which must be in its order.

    ``gaps`` (turn numbers missing between the first and the last), rows that were
    ``blank``, ``duplicate`` or ``truncated``, ``illegal`` (neighbours whose roles cannot follow
    each other), total ``cost``, ``audit`` (the edits' initials) and ``repaired_sha256`` of the
    repaired turns, written as role, colon and text and joined by new lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = ({"conv_id": conv_id, **summarise(edits)} for conv_id, edits in groupby(rows, lambda row: row["conv_id"]))
        while block := list(islice(reports, BLOCK_ROWS)):
            yield pa.RecordBatch.from_pylist(block, schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in counts],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return edits.mapInArrow(run, f"conv_id long, {', '.join(f'{name} long' for name in counts)}, "
                                 "audit string, repaired_sha256 string")

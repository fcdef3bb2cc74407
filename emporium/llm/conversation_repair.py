"""Find faults in the structure of conversations and repair them at the least cost.

A conversation should be empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  Turns that break this are mended by a
generalised LR parser: every turn is read in all ways that its edits allow (keep,
rerole, delete, or insert a turn before it), each way shifts and reduces on a
stack, stacks share their lower parts, and stacks with equal tops merge into the
one with the smaller cost and then the smaller string of edits.

Turns are shuffled once by conversation and read in order, so a task holds the
live stacks and the edits of one conversation, never its turns.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_LEGAL = {"su", "ua", "au"}

# The LR automaton of: conversation = nothing | system? pairs; pairs = pairs? user assistant.
# A user's turn after the start, the system turn or finished pairs is shifted; the
# assistant's turn completes a pair, which is reduced to (or joins) the pairs before it.
_START, _SYSTEM, _PAIRS, _USER = range(4)
_SHIFTS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_PAIRS, "u"): _USER}
_ACCEPTING = (_START, _PAIRS)


def _push(stack: tuple, initial: str) -> tuple | None:
    """The stack (top, stack below) after a turn, or None where the grammar forbids it."""
    top, below = stack
    if top == _USER and initial == "a":
        return (_PAIRS, below[1] if below[0] == _PAIRS else below)
    to = _SHIFTS.get((top, initial))
    return None if to is None else (to, stack)


class Repair:
    """Least-cost repair of one conversation, fed turn by turn."""

    def __init__(self):
        # By top of stack: cost, edits since the common prefix, their lines (None if deleted), stack.
        self.live = {_START: (0, "", (), (_START, None))}
        self.edits: list[str] = []
        self.hash, self.first = hashlib.sha256(), True
        self._insert()

    @staticmethod
    def _merge(live: dict, way: tuple) -> bool:
        top = way[3][0]
        if top in live and live[top][:2] <= way[:2]:
            return False
        live[top] = way
        return True

    def _insert(self) -> None:
        """Add all ways that insert turns at this place."""
        changed = True
        while changed:
            changed = False
            for cost, edits, lines, stack in list(self.live.values()):
                for role in ("user", "assistant"):
                    after = _push(stack, role[0])
                    if after:
                        changed |= self._merge(self.live, (cost + INSERT, edits + "I", (*lines, f"{role}:"), after))

    def turn(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        extra, live = TRUNCATED if truncated else 0, {}
        for cost, edits, lines, stack in self.live.values():
            self._merge(live, (cost + DELETE, edits + "D", (*lines, None), stack))
            if must_go:
                continue
            for price, edit, name in ((0, "K", role), (REROLE, "R", "user"), (REROLE, "R", "assistant")):
                after = _push(stack, name[:1])
                if after:
                    self._merge(live, (cost + price + extra, edits + edit, (*lines, f"{name}:{text}"), after))
        self.live = live
        self._insert()
        self._settle()

    def _settle(self) -> None:
        """Edits that all live ways share are decided: hash their lines and drop them."""
        shared = len(os.path.commonprefix([way[1] for way in self.live.values()]))
        if shared:
            _, edits, lines, _ = next(iter(self.live.values()))
            self._write(edits[:shared], lines[:shared])
            self.live = {top: (cost, edits[shared:], lines[shared:], stack) for top, (cost, edits, lines, stack) in self.live.items()}

    def _write(self, edits: str, lines: tuple) -> None:
        self.edits.append(edits)
        for line in lines:
            if line is not None:
                self.hash.update(line.encode() if self.first else b"\n" + line.encode())
                self.first = False

    def end(self) -> tuple[int, str, str]:
        """Cost, edits and the SHA-256 of the repaired conversation."""
        cost, edits, lines, _ = min(self.live[top] for top in _ACCEPTING if top in self.live)
        self._write(edits, lines)
        return cost, "".join(self.edits), self.hash.hexdigest()


def _summary(turns: Iterator[tuple]) -> tuple:
    """Fault counts, cost, edits and hash of one conversation's ordered turns."""
    repair, faults, illegal = Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}, 0
    first = last = before = None
    distinct = 0
    for _, turn, role, text, fault in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if fault:
            faults[fault] += 1
        if before is not None and before + role[:1] not in _LEGAL:
            illegal += 1
        before = role[:1]
        repair.turn(role, text, fault in ("blank", "duplicate"), fault == "truncated")
    gaps = last - first + 1 - distinct if distinct else 0
    return (gaps, *faults.values(), illegal, *repair.end())


def _repair(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held: list[tuple] = []

        def batch() -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * len(_COUNTS), pa.string(), pa.string()]
            columns = [pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", *_COUNTS, "audit", "repaired_sha256"])

        for conv_id, turns in groupby(rows, itemgetter(0)):
            held.append((conv_id, *_summary(turns)))
            if len(held) == 10_000:
                yield batch()
                held.clear()
        if held:
            yield batch()

    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Count each conversation's faults and find its cheapest repair.

    ``turns``: conv_id (long), turn (integer), role, text; other columns are not
    read.  Turns are taken by ``turn``, NULLs first, ties by role and text; a NULL
    role or text is one space.  The first fault of a turn counts: ``blank`` (nothing
    but white space), ``duplicate`` (role and text came before), ``truncated`` (does
    not end in a full stop, exclamation or question mark).  ``gaps`` are missing
    turn numbers, ``illegal`` neighbouring roles out of order.

    The repaired conversation is empty, or an optional system turn and pairs of user
    and assistant.  Keeping a turn is free, a new role costs 3, an inserted empty turn
    3, deletion 4; blank and duplicate turns must go, and a truncated turn that stays
    costs 3 more.  ``audit`` has one letter per edit (K, R, I, D), the ASCII-least of
    the cheapest; ``repaired_sha256`` is taken over the lines ``role:text``.
    A conversation without rows does not appear; repeated rows are duplicates.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\f\r", " " * 5)), -1, 1)
    rows = rows.repartition("conv_id").withColumn("nth", F.row_number().over(same))
    fault = F.when(last == "", "blank").when(F.col("nth") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    rows = rows.select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("conv_id", "turn", "role", "text", "fault")
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return rows.mapInArrow(_repair(pa.int64()), f"conv_id long, {counts}, audit string, repaired_sha256 string")


def with_missing(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ids of ``conversations`` that lost all their turns, as empty conversations."""
    every = conversations.select(F.col("conv_id").cast("long")).distinct()
    empty = dict.fromkeys(_COUNTS, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(repaired, "conv_id", "left").fillna(empty)

"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A conversation may open with one system message; then user and assistant alternate, and the assistant has the last
word. Rows can be kept, given the other role or deleted, and empty messages put in. One pass keeps the
best audit, the list of edits so far, for each role that the repaired conversation may have reached.
Audits share their beginnings: each is a node that points to its predecessors at distances 1, 2, 4 and so on, with a
rolling hash of all its edits, so that two equally cheap ones are compared in few steps however long they are.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
# By the initial of the last role, '' before the first: the role to go on with, and whether a system message may stand here.
TURNS = {"": "u", "s": "u", "a": "u", "u": "a"}
SPACE = r"\x20\x09-\x0D"
PENDING = 1024
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003

EDITS = "conv_id long, edit string, turn long, role string, new_role string, text string, fault string"


class Message(NamedTuple):
    """A row of a conversation and its fault."""

    turn: int | None
    role: str | None
    text: str | None
    fault: str | None


class Audit:
    """The last edit of an audit; ``before`` holds the audits 1, 2, 4 and so on edits shorter."""

    __slots__ = ("edit", "length", "hash", "before")

    def __init__(self, edit: str = "", last: Audit | None = None):
        self.edit = edit
        self.before = [last] if last else []
        while self.before and len(further := self.before[-1].before) >= len(self.before):
            self.before.append(further[len(self.before) - 1])
        self.length = last.length + 1 if last else 0
        self.hash = (last.hash * _BASE + ord(edit)) % _MODULUS if last else 0

    def __str__(self) -> str:
        edits, audit = [], self
        while audit.before:
            edits.append(audit.edit)
            audit = audit.before[0]
        return "".join(reversed(edits))

    def first(self, length: int) -> Audit:
        """The audit of the first ``length`` edits."""
        audit = self
        while excess := audit.length - length:
            audit = audit.before[excess.bit_length() - 1]
        return audit

    def equals(self, other: Audit) -> bool:
        return self is other or (self.hash == other.hash and str(self) == str(other))

    def precedes(self, other: Audit) -> bool:
        """Whether this audit sorts before the other one."""
        length = min(self.length, other.length)
        one, two = self.first(length), other.first(length)
        if one.equals(two):
            return self.length < other.length
        for step in reversed(range(len(one.before))):
            if step < len(one.before) and not one.before[step].equals(two.before[step]):
                one, two = one.before[step], two.before[step]
        return one.edit < two.edit


class Best(dict):
    """Initial of the last role -> (cost, audit) of the cheapest way there, the first in order of equally cheap ones."""

    def offer(self, role: str, cost: int, audit: Audit, edit: str) -> None:
        if role not in self or cost <= self[role][0]:
            audit = Audit(edit, audit)
            if role not in self or cost < self[role][0] or audit.precedes(self[role][1]):
                self[role] = (cost, audit)

    def with_inserts(self) -> Best:
        for role in ("", "s", "a", "u"):
            if role in self:
                cost, audit = self[role]
                self.offer(TURNS[role], cost + COSTS[INSERT], audit, INSERT)
        return self

    def after(self, message: Message) -> Best:
        best = Best()
        extra = TRUNCATED_COST if message.fault == TRUNCATED else 0
        initial = (message.role or "")[:1]
        for role, (cost, audit) in self.items():
            best.offer(role, cost + COSTS[DELETE], audit, DELETE)
            if message.fault in (BLANK, DUPLICATE):
                continue
            best.offer(TURNS[role], cost + extra + COSTS[REROLE], audit, REROLE)
            if initial and (initial == TURNS[role] or (initial == "s" and role == "")):
                best.offer(initial, cost + extra + COSTS[KEEP], audit, KEEP)
        return best.with_inserts()


def _replay(edits: str, messages: Iterator[Message], role: str) -> Iterator[tuple[str, Message, str | None]]:
    """Each edit with its message and the role that the message ends with."""
    for edit in edits:
        message = Message(None, None, "", None) if edit == INSERT else next(messages)
        new_role = {KEEP: message.role, DELETE: None}.get(edit, ROLES[TURNS[role]])
        role = new_role[:1] if new_role else role
        yield edit, message, new_role


def repair(messages: Iterable[Message]) -> Iterator[tuple[str, Message, str | None]]:
    """The cheapest edits in order, each with its message and new role; the first in ASCII order of equally cheap ones.

    Edits are given out as soon as all audits agree on them, so a long conversation is never held as a whole.
    """
    best, pending, role, limit = Best({"": (0, Audit())}).with_inserts(), [], "", PENDING
    for message in messages:
        best = best.after(message)
        pending.append(message)
        if len(pending) < limit:
            continue
        audits = {reached: str(audit) for reached, (_, audit) in best.items()}
        agreed = os.path.commonprefix(list(audits.values()))
        for edit, old, new_role in _replay(agreed, iter(pending), role):
            role = new_role[:1] if new_role else role
            yield edit, old, new_role
        del pending[:len(agreed) - agreed.count(INSERT)]
        shared = {"": Audit()}
        for reached, edits in audits.items():
            rest = edits[len(agreed):]
            known = max(n for n in range(len(rest) + 1) if rest[:n] in shared)
            for n in range(known, len(rest)):
                shared[rest[:n + 1]] = Audit(rest[n], shared[rest[:n]])
            best[reached] = (best[reached][0], shared[rest])
        limit = max(PENDING, 2 * len(pending))
    ends = [best[reached] for reached in ("", "a") if reached in best]
    cost = min(cost for cost, _ in ends)
    yield from _replay(min(str(audit) for c, audit in ends if c == cost), iter(pending), role)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((conv_id, edit, old.turn, old.role, new_role, old.text, old.fault)
            for conv_id, own in groupby(_rows(batches), key=itemgetter(0))
            for edit, old, new_role in repair(Message(*row[1:]) for row in own))
    types = [pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]
    names = ["conv_id", "edit", "turn", "role", "new_role", "text", "fault"]
    while chunk := list(islice(rows, PENDING)):
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*chunk), types, strict=True)], names)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits (``conv_id``, ``edit``, ``turn``, ``role``, ``new_role``, ``text``, ``fault``) that repair each conversation,
    in order within it.

    ``edit`` is K (keep), R (give the other role), D (delete) or I (insert an empty message); the repaired conversation is
    ``new_role`` and ``text`` of all rows but deleted ones. ``fault`` is the first that applies: ``blank`` (no word, or
    null), ``duplicate`` (role and text were there before) or ``truncated`` (does not end with a full stop, exclamation or question
    mark). Blank rows and duplicates always go. Rows are taken by turn, null first, then by role and text. Rows without a
    conversation id are one conversation. A conversation passes through one task, row by row.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.coalesce(F.col("text").rlike(f"[^{SPACE}]"), F.lit(False)), BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED))
    rows = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy"))
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault")).mapInArrow(_repairs, EDITS)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, edits in groupby(_rows(batches), key=itemgetter(0)):
        faults, audit, digest, line_break = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [], sha256(), b""
        first = last = before = None
        turns = illegal = cost = 0
        for _, edit, turn, role, new_role, text, fault in edits:
            audit.append(edit)
            cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
            if fault:
                faults[fault] += 1
            if edit != INSERT:
                initial = (role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            if edit != DELETE:
                digest.update(line_break + f"{new_role}:{text}".encode())
                line_break = b"\n"
        gaps = last - first + 1 - turns if turns else 0
        yield pa.record_batch({
            "conv_id": pa.array([conv_id], pa.int64()), "gaps": [gaps], **{name: [n] for name, n in faults.items()}, "illegal": [illegal], "cost": [cost],
            "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, one row for each of ``conv_ids`` (``conv_id``).

    ``gaps`` counts missing turns, ``illegal`` neighbouring rows whose roles may not follow each other, ``audit`` lists the edits
    and ``repaired_sha256`` is a digest of the repaired conversation as lines of ``role:text``. A conversation without rows
    needs no edits.
    """
    counts = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    found = repair_conversations(conversations).mapInArrow(
        _summaries, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    ids = conv_ids.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

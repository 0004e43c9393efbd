"""Repair of the turn structure of conversations.

A conversation should read: at most one system turn, then user and assistant in turn,
ending with the assistant; or be empty.  The cheapest edits to get there are found by
aligning its turns with the alternating string of every feasible length.  All these
strings end alike, so one Wagner-Fischer matrix, indexed by the turns and by the
characters still to come, holds the costs for every length.  The cost of a plain repair
bounds the matrix to Ukkonen's band around its diagonal.  Of all alignments of the least
cost, over all lengths, the backtraced audit that sorts first wins.

Turns meet twice: first as a few bytes each, to find the audit, then with their texts,
which stream behind the audit in order.  No task holds the texts of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
ENDS = (".", "!", "?")
DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1  # costs; the last is that of keeping a truncated turn
_MUST_GO, _CUT = 4, 8  # flags of a turn beside the code of its role
_ROLES = {"s": 1, "u": 2, "a": 3}
_FOUND = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _plain_cost(turns: bytes) -> int:
    """The cost of one simple repair: delete what must go, let the others alternate from the user on."""
    cost, user = 0, True
    for t in turns:
        if t & _MUST_GO:
            cost += DELETE
        else:
            cost += (0 if t & 3 == _ROLES["u" if user else "a"] else REROLE) + (CUT if t & _CUT else 0)
            user = not user
    return cost if user else cost + INSERT


@lru_cache(maxsize=100_000)
def cheapest_repair(turns: bytes) -> tuple[int, str]:
    """The least cost and the audit (one of D, I, K, R for each edit) for turns given by role and flags."""
    n, most = len(turns), _plain_cost(turns)
    low, high = most // DELETE, most // INSERT + 1  # the band: characters to come, less turns to come
    width, far = low + high + 1, 1 << 30
    cost = np.full((n + 1, width), far, np.int64)
    to_come = np.arange(width) - low

    def insertions(row: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Lower the costs by inserting turns, from fewer characters to come to more."""
        row = np.where(left >= 0, row, far)
        return np.minimum.accumulate(row - INSERT * left) + INSERT * left

    last = np.where(to_come == 0, 0, far)
    cost[n] = np.where(to_come >= 0, insertions(last, to_come), far)
    for i in range(n - 1, -1, -1):
        left = to_come + n - i
        row = np.append(cost[i + 1, 1:], far) + DELETE
        if not turns[i] & _MUST_GO:
            wanted = np.where(left % 2 == 0, _ROLES["u"], _ROLES["a"])
            keep = np.where(wanted == turns[i] & 3, 0, REROLE) + (CUT if turns[i] & _CUT else 0)
            row = np.minimum(row, np.where(left > 0, cost[i + 1] + keep, far))
        cost[i] = np.where(left >= 0, insertions(row, left), far)

    def at(i: int, left: int) -> int:
        k = left - (n - i) + low
        return int(cost[i, k]) if 0 <= k < width and left >= 0 else far

    # starts: no system turn, or the turn ``i`` kept as the system turn and all before it deleted
    starts = [(at(0, left), -1, left) for left in range(max(0, n - low) // 2 * 2, n + high + 1, 2)]
    for i, t in enumerate(turns):
        if t & 3 == _ROLES["s"] and not t & _MUST_GO:
            ahead = i * DELETE + (CUT if t & _CUT else 0)
            starts += [(ahead + at(i + 1, left), i, left)
                       for left in range(2, n - i + high, 2) if ahead + at(i + 1, left) <= most]
    least = min(c for c, _, _ in starts)
    return least, min(_backtrace(turns, at, i, left) for c, i, left in starts if c == least)


def _backtrace(turns: bytes, at, system: int, left: int) -> str:
    """The audit that sorts first among the cheapest from one start."""
    audit, i = ["D" * system + "K"] if system >= 0 else [], system + 1
    while i < len(turns) or left:
        now = at(i, left)
        if i < len(turns) and now == DELETE + at(i + 1, left):
            edit = "D"
        elif left and now == INSERT + at(i, left - 1):
            edit = "I"
        else:
            edit = "K" if turns[i] & 3 == (_ROLES["a"] if left % 2 else _ROLES["u"]) else "R"
        audit.append(edit)
        i, left = i + (edit != "I"), left - (edit != "D")
    return "".join(audit)


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one space, in a defined order, and the digest that tells repeats."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))


def _in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """The rows of a conversation in one partition, one after the other."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


class _Conversation:
    """What has been seen of a conversation whose turns come in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.seen, self.faults = conv_id, bytearray(), set(), [0, 0, 0]
        self.illegal, self.before, self.first, self.last, self.distinct = 0, None, None, None, 0

    def add(self, turn: int | None, initial: str, digest: bytes, blank: bool, cut: bool) -> None:
        fault = 0 if blank else 1 if digest in self.seen else 2 if cut else None
        self.seen.add(digest)
        if fault is not None:
            self.faults[fault] += 1
        self.codes.append(_ROLES.get(initial, 0) | (0 if fault is None else _CUT if fault == 2 else _MUST_GO))
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults, self.illegal, *cheapest_repair(bytes(self.codes))


def _values(column: pd.Series) -> list:
    """The values of a column of integers, None for nulls."""
    return [None if v is None or v != v else int(v) for v in column.tolist()]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns count in order of ``turn``, nulls first, then of role and content.  Columns: gaps
    (numbers missing between the first and last turn), blank, duplicate and truncated (turns
    by their first fault), illegal (neighbours whose roles may not follow each other), cost
    and audit.  Null roles and texts count as one space; turns without an id are a conversation.
    """
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    small = _in_order(_prepared(turns).select(
        "conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"), (last == "").alias("blank"),
        (~last.isin(*ENDS)).alias("cut")), "turn", "role", "digest")

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for f in frames:
            found = []
            for conv_id, turn, *rest in zip(_values(f["conv_id"]), _values(f["turn"]), f["initial"], f["digest"],
                                            f["blank"], f["cut"]):
                if now is None or now.conv_id != conv_id:
                    found += [now.row()] if now else []
                    now = _Conversation(conv_id)
                now.add(turn, *rest)
            yield pd.DataFrame(found, columns=names, dtype=object)
        if now:
            yield pd.DataFrame([now.row()], columns=names, dtype=object)

    names = [c.split()[0] for c in _FOUND.split(", ")]
    return small.drop("role").mapInPandas(audit, _FOUND)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), role, text and the edit (K, R or I) that left them.

    ``audits`` is what ``audit_conversations`` found for the same turns.  Inserted turns are
    empty.  The turns of a conversation lie in one partition, in order.
    """
    rows = _prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                                for c in ("turn", "role", "text", "digest")])
    # The audit comes first, then the turns in the order in which it was made.
    both = _in_order(rows.unionByName(plans), F.col("audit").isNull(), "turn", "role", "digest")

    def repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, edits, at, place, total = None, "", 0, 0, 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, place
            while at < len(edits) and edits[at] == "I":
                yield conv_id, place, wanted(), "", "I"
                at, place = at + 1, place + 1

        def wanted() -> str:
            return "assistant" if (total - place) % 2 else "user"

        for f in frames:
            out = []
            for key, plan, role, text in zip(_values(f["conv_id"]), f["audit"], f["role"], f["text"]):
                if isinstance(plan, str):
                    out += inserted()  # behind the last turn of the conversation before
                    conv_id, edits, at, place, total = key, plan, 0, 0, len(plan) - plan.count("D")
                    continue
                out += inserted()
                if edits[at] != "D":
                    out.append((conv_id, place, role if edits[at] == "K" else wanted(), text, edits[at]))
                    place += 1
                at += 1
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"], dtype=object)
        yield pd.DataFrame(list(inserted()), columns=["conv_id", "place", "role", "text", "edit"], dtype=object)

    return both.select("conv_id", "audit", "role", "text").mapInPandas(
        repaired, "conv_id long, place long, role string, text string, edit string")

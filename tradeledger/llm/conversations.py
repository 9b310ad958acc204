"""Repairing conversations: which turns to keep, relabel, delete or add so that user and assistant alternate.

A well-formed conversation has an optional system turn and then pairs of user and assistant, or no turn at
all. For every length such a conversation can have, its turns are aligned with that many (Wagner-Fischer).
The cheapest alignment so far bounds which lengths and which diagonals are still worth computing (Ukkonen's
bands). Among equally cheap ones, the audits are compared: one letter for every edit, in order.

Long conversations are aligned in blocks of turns. What comes after a block depends only on whose turn it is
then, so the cheapest way to each such state is enough to go on, and a conversation of any length is read as
a stream, in bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.joins import counted
from tradeledger.sources import stage

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_REROLE_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 2, 3, 2, 1
_BLOCK = 8
_NEVER = 1 << 30

# States of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


def _next_role(state: int) -> str:
    return "assistant" if state == _USER else "user"


def _targets(state: int, length: int) -> list[str]:
    """The role initials that may follow in ``state``, this many."""
    pairs = ("au" if state == _USER else "ua") * (length // 2 + 1)
    return [pairs[:length]] + (["s" + pairs[:length - 1]] if state == _EMPTY and length else [])


def _shift(there: int, back: int) -> int:
    """The least cost of moving from one diagonal to another."""
    return _INSERT_COST * (back - there) if back > there else _DELETE_COST * (there - back)


def _aligned(turns: str, target: str, last: bool, most: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that turn ``turns`` into ``target``, if they cost at most
    ``most``. Upper-case letters are truncated turns, ``x`` one that has to go. Turns are only added after the
    ``last`` of a conversation, otherwise before one."""
    rows, columns = len(turns), len(target)
    diagonals = [d for d in range(-rows, columns + 1) if _shift(0, d) + _shift(d, columns - rows) <= most]
    if not diagonals:
        return None
    low, high = diagonals[0], diagonals[-1]
    rest = [[_NEVER] * (columns + 2) for _ in range(rows + 2)]  # cost of what follows turn i and target j

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        if i < rows:
            yield DELETE, i + 1, j, _DELETE_COST + rest[i + 1][j]
        if j < columns and target[j] != "s" and (i < rows or last):
            yield INSERT, i, j + 1, _INSERT_COST + rest[i][j + 1]
        if i < rows and j < columns and turns[i] != "x":
            kept = rest[i + 1][j + 1] + _TRUNCATED_COST * turns[i].isupper()
            if turns[i].lower() == target[j]:
                yield KEEP, i + 1, j + 1, kept
            elif target[j] != "s":
                yield REROLE, i + 1, j + 1, kept + _REROLE_COST

    rest[rows][columns] = 0
    for i in range(rows, -1, -1):
        for j in range(min(columns, i + high), max(0, i + low) - 1, -1):
            if i < rows or j < columns:
                rest[i][j] = min((cost for *_, cost in edits(i, j)), default=_NEVER)
    if rest[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < rows or j < columns:
        # The edits come in the order of their letters, so the first cheapest one gives the least audit.
        edit, i, j, _ = next(e for e in edits(i, j) if e[3] == rest[i][j])
        audit.append(edit)
    return rest[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def alignments(turns: str, state: int = _EMPTY, last: bool = True) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest edits from ``state`` to each state that can follow ``turns``; after the
    ``last`` turn only to those in which a conversation may end."""
    best: dict[int, tuple[int, str]] = {}
    expected = len(turns) - turns.count("x")
    longest = len(turns) + _DELETE_COST * len(turns) // _INSERT_COST + 2
    for length in sorted(range(longest + 1), key=lambda n: abs(n - expected)):
        for target in _targets(state, length):
            end = _AFTER[target[-1]] if target else state
            if last and end not in (_EMPTY, _ASSISTANT):
                continue
            most = best[end][0] if end in best else _NEVER - 1
            found = _aligned(turns, target, last, most) if _shift(0, length - len(turns)) <= most else None
            if found:
                best[end] = min(found, best.get(end, found))
    return best


class _Conversation:
    """One conversation, read turn by turn. Repaired turns go to ``emit`` as soon as they are certain."""

    def __init__(self, emit: Callable[[list[tuple[str, str]]], None]) -> None:
        self.emit = emit
        self.first = self.turn = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: tuple[str, str] | None = None
        self.block: list[tuple[str, str]] = []
        self.symbols: list[str] = []
        self.audit: list[str] = []
        # By state: the cost so far, and the rank of its audit among those of the other states.
        self.paths = {_EMPTY: (0, 0)}
        # Blocks that are not certain yet: their turns, and by state the state before and the audit.
        self.open: list[tuple[list[tuple[str, str]], dict[int, tuple[int, str]]]] = []

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if len(self.block) == _BLOCK:
            self._close(last=False)
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.distinct += 1
        words = text.rstrip(BLANKS)
        symbol = role[:1] if role[:1] in _AFTER else "o"
        if not words:
            self.blank += 1
            symbol = "x"
        elif seen or (turn == self.turn and self.before == (role, text)):
            self.duplicate += 1
            symbol = "x"
        elif words[-1] not in ".!?":
            self.truncated += 1
            symbol = symbol.upper()
        if self.before is not None:
            self.illegal += self.before[0][:1] + role[:1] not in ("su", "ua", "au")
        self.turn, self.before = turn, (role, text)
        self.block.append(self.before)
        self.symbols.append(symbol)

    def _close(self, last: bool) -> None:
        ways: dict[int, tuple[int, int, str, int]] = {}
        for state, (cost, rank) in self.paths.items():
            for end, (more, audit) in alignments("".join(self.symbols), state, last).items():
                way = (cost + more, rank, audit, state)
                ways[end] = min(way, ways.get(end, way))
        if last:
            end = min(ways, key=ways.__getitem__)
            ways = {end: ways[end]}
        # Audits of equally many turns never begin with one another, so their ranks settle ties later on.
        ranks = {end: n for n, end in enumerate(sorted(ways, key=lambda end: ways[end][1:3]))}
        self.paths = {end: (way[0], ranks[end]) for end, way in ways.items()}
        self.open.append((self.block, {end: (way[3], way[2]) for end, way in ways.items()}))
        self.block, self.symbols = [], []
        self._settle()

    def _settle(self) -> None:
        """Emits the blocks that all remaining ways have in common."""
        ends = set(self.paths)
        for n in range(len(self.open) - 1, -1, -1):
            if len(ends) == 1:
                break
            ends = {self.open[n][1][end][0] for end in ends}
        else:
            return
        (end,), certain = ends, []
        for turns, ways in reversed(self.open[:n + 1]):
            state, audit = ways[end]
            certain.append((turns, state, audit))
            end = state
        del self.open[:n + 1]
        for turns, state, audit in reversed(certain):
            self.audit.append(audit)
            self.emit(_edited(turns, state, audit))

    def close(self) -> tuple[int, int, int, int, int, int, str]:
        """Gaps, blank, duplicate, truncated, illegal, cost and audit."""
        self._close(last=True)
        (cost, _), = self.paths.values()
        # Turns come in order, those without a number first.
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(self.audit)


def _edited(turns: list[tuple[str, str]], state: int, audit: str) -> list[tuple[str, str]]:
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = _next_role(state)
        out.append((role, text))
        state = _AFTER[role[0]]
    return out


def _in_order(turns: DataFrame, id: str) -> DataFrame:
    """The turns of each conversation together and in order, with ``seen``: whether an earlier turn (by
    number) has the same role and text."""
    rows = turns.select(F.col(id).alias("id"), "turn", "role", "text",
                        F.greatest(*[F.col(c).isNotNull() for c in ("turn", "role", "text")]).alias("real"))
    rows = rows.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit("")),
                             "hash": F.xxhash64("role", "text"), "hash2": F.xxhash64(F.lit(1), "text", "role")})
    # Only texts that one conversation has at several numbers matter here, which are few.
    repeated = stage(rows.where("real").groupBy("id", "hash", "hash2")
                     .agg(F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last"))
                     .where("first != last").select("id", "hash", "hash2", "first"), "repeated-turns")
    r, s = rows.alias("r"), counted(repeated).alias("s")
    same = (F.col("r.id").eqNullSafe(F.col("s.id")) & (F.col("r.hash") == F.col("s.hash"))
            & (F.col("r.hash2") == F.col("s.hash2")))
    later = F.col("s.first").isNotNull() & ~F.col("s.first.turn").eqNullSafe(F.col("r.turn"))
    return (r.join(s, same, "left").select("r.id", "r.turn", "r.role", "r.text", "r.real", later.alias("seen"))
            .repartition("id").sortWithinPartitions("id", "turn", "role", "text"))


class _Digest:
    """SHA-256 of repaired turns."""

    def __init__(self, id: object) -> None:
        self.id, self.hash, self.between = id, hashlib.sha256(), ""

    def __call__(self, turns: list[tuple[str, str]]) -> None:
        for role, text in turns:
            self.hash.update(f"{self.between}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.between = "\n"


class _Rows(list):
    """Repaired turns as rows."""

    def __init__(self, id: object) -> None:
        super().__init__()
        self.id, self.place = id, 0

    def __call__(self, turns: list[tuple[str, str]]) -> None:
        for role, text in turns:
            self.append((self.id, self.place, role, text))
            self.place += 1


def _read(batches: Iterator[pd.DataFrame], output: type) -> Iterator[tuple[_Conversation, bool]]:
    """Conversations that have moved on in a batch, and whether they are complete. Their ``emit`` is an
    ``output`` of their id."""
    now = None
    for batch in batches:
        for key in ("id", "turn"):
            batch[key] = batch[key].astype(object).where(batch[key].notna(), None)
        for id, turn, role, text, real, seen in batch[["id", "turn", "role", "text", "real", "seen"]].itertuples(
                index=False, name=None):
            if now is None or id != now.emit.id:
                if now is not None:
                    yield now, True
                now = _Conversation(output(id))
            if real:
                now.add(None if turn is None else int(turn), role, text, seen)
        if now is not None:
            yield now, False
    if now is not None:
        yield now, True


def audits(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """One row for each conversation: id, gaps (missing turn numbers), how many turns are blank, duplicate or
    truncated (the first that holds counts), how many neighbours are illegal, the cost of the repair, its audit
    and the SHA-256 of the repaired turns (``role:text``, one a line).

    ``turns`` has the columns turn, role and text beside the id; others are ignored. Turns are taken in the order
    of their number, those without one first; equal numbers by role and text. A repeated row is a duplicate.
    Null roles and texts count as empty. A row in which all three are null stands for a conversation without turns,
    whose audit is empty. Roles count by their initial. Blank and duplicate turns are always deleted.
    """
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation, complete in _read(batches, _Digest):
            if complete:
                found = conversation.close()
                rows.append((conversation.emit.id, *found, conversation.emit.hash.hexdigest()))
            elif rows:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    kind = turns.schema[id].dataType.simpleString()
    return _in_order(turns, id).mapInPandas(audited, f"id {kind}, gaps long, blank long, duplicate long, "
                                            "truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repaired(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: id, turn (numbered from 0 without gaps), role and text.
    Input as for ``audits``; conversations that lose all turns have no row."""
    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conversation, complete in _read(batches, _Rows):
            if complete:
                conversation.close()
            yield pd.DataFrame(conversation.emit, columns=["id", "turn", "role", "text"])
            conversation.emit.clear()

    kind = turns.schema[id].dataType.simpleString()
    return _in_order(turns, id).mapInPandas(edited, f"id {kind}, turn long, role string, text string")

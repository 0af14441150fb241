"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of user
and assistant turns.  Turns may be kept, given another role, deleted or inserted, each
at a cost; the cheapest edits are found by dynamic programming over four states.

Four-Russians block tables: the costs that remain from each state, less that of the
last state, form one of a few dozen vectors.  For every block of four turns and every
vector behind it, a table holds the vector before it and the added cost, so a
conversation is read four turns at a time, from its end.  Then blocks are expanded
from front to back, each with its own vectors computed backward, and at every turn the first
edit in the alphabet that keeps the cost least is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; keeping is free, CUT_OFF is added for a kept turn without an end

_SPACES = " \t\n\x0b\f\r"
_INITIALS = "sua"
_BLANK, _REPEATED, _UNFINISHED = 1, 2, 3

# States: nothing written yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # state after the user or assistant turn that each state asks for
_KEPT = {(_START, 1): _SYSTEM, (_START, 2): _USER, (_SYSTEM, 2): _USER, (_USER, 3): _ASSISTANT, (_ASSISTANT, 2): _USER}
_FOLLOWS = np.zeros((4, 4), dtype=bool)
_FOLLOWS[[1, 2, 3], [2, 3, 2]] = True

# Symbols of turns: role number, plus 4 if it is cut off; 8 if it must go; 9 stands for no turn.
_GONE, _NONE, _SYMBOLS, _BLOCK = 8, 9, 10, 4
_SYMBOL = np.array([[0, 1, 2, 3], [_GONE] * 4, [_GONE] * 4, [4, 5, 6, 7]], dtype=np.int64).ravel()
_PLACES = _SYMBOLS ** np.arange(_BLOCK)


def _settled(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state if turns may also be inserted first."""
    user, assistant = min(costs[_USER], INSERT + costs[_ASSISTANT]), min(costs[_ASSISTANT], INSERT + costs[_USER])
    return min(costs[_START], INSERT + user), min(costs[_SYSTEM], INSERT + user), user, assistant


_END = _settled([0, 10**6, 10**6, 0])


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    if symbol == _NONE:
        return after
    costs = [DELETE + c for c in after]
    if symbol != _GONE:
        extra = CUT_OFF if symbol >= 4 else 0
        for state in range(4):
            costs[state] = min(costs[state], REROLE + extra + after[_NEXT[state]])
            if (state, symbol % 4) in _KEPT:
                costs[state] = min(costs[state], extra + after[_KEPT[state, symbol % 4]])
    return _settled(costs)


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All normalised vectors, the end of a conversation first, and for each block and vector behind it the vector before it and the added cost."""
    vectors, number, steps = [_END], {_END: 0}, []
    for vector in vectors:  # grows while new vectors turn up
        row = []
        for symbol in range(_SYMBOLS):
            costs = _before(symbol, vector)
            normal = tuple(c - costs[-1] for c in costs)
            if normal not in number:
                number[normal] = len(vectors)
                vectors.append(normal)
            row.append((number[normal], costs[-1]))
        steps.append(row)
    one = np.array(steps)
    to, added = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), dtype=np.int64)
    for _ in range(_BLOCK):  # puts one more turn before the blocks so far, as their lowest digit
        more = added[:, :, None] + one[to, :, 1]
        to, added = one[to, :, 0].reshape(len(vectors), -1), more.reshape(len(vectors), -1)
    return vectors, to, added


@lru_cache(maxsize=1 << 17)
def _expand(block: int, behind: int, state: int) -> tuple[str, int]:
    """Edits of a block that starts in ``state``, and the state it ends in."""
    symbols = [block // place % _SYMBOLS for place in _PLACES.tolist()]
    costs = [block_tables()[0][behind]]
    for symbol in reversed(symbols):
        costs.append(_before(symbol, costs[-1]))
    edits = []
    for symbol, here, after in zip(symbols, reversed(costs[1:]), reversed(costs[:-1])):
        while symbol != _NONE:
            extra = CUT_OFF if 4 <= symbol < 8 else 0
            if here[state] == DELETE + after[state]:
                edits.append("D")
            elif here[state] == INSERT + here[_NEXT[state]]:
                edits.append("I")
                state = _NEXT[state]
                continue
            elif (state, symbol % 4) in _KEPT and here[state] == extra + after[_KEPT[state, symbol % 4]]:
                edits.append("K")
                state = _KEPT[state, symbol % 4]
            else:
                edits.append("R")
                state = _NEXT[state]
            break
    return "".join(edits), state


def cheapest_edits(turns: np.ndarray) -> tuple[int, str]:
    """Cost and edits for turns given as role number plus 4 times the fault."""
    _, to, added = block_tables()
    symbols = np.full(-(-len(turns) // _BLOCK) * _BLOCK, _NONE, dtype=np.int64)
    symbols[: len(turns)] = _SYMBOL[turns]
    blocks = (symbols.reshape(-1, _BLOCK) @ _PLACES).tolist()
    behind, cost = [0], 0
    for block in reversed(blocks):
        cost += int(added[behind[-1], block])
        behind.append(int(to[behind[-1], block]))
    cost += block_tables()[0][behind.pop()][_START]
    edits, state = [], _START
    for block in blocks:
        piece, state = _expand(block, behind.pop(), state)
        edits.append(piece)
    edits.append("I" * (_END[state] // INSERT))
    return cost, "".join(edits)


class _Conversation:
    """One byte per turn, and what is needed to count missing turn numbers."""

    def __init__(self) -> None:
        self.turns, self.low, self.high, self.distinct = bytearray(), None, None, 0

    def add(self, codes: np.ndarray, numbers: list[int | None]) -> None:
        self.turns += codes.astype(np.uint8).tobytes()
        for number, _ in groupby(n for n in numbers if n is not None):
            self.distinct += number != self.high
            self.low, self.high = number if self.low is None else self.low, number

    def report(self) -> tuple:
        codes = np.frombuffer(self.turns, dtype=np.uint8)
        roles, faults = codes % 4, np.bincount(codes // 4, minlength=4).tolist()
        illegal = int((~_FOLLOWS[roles[:-1], roles[1:]]).sum())
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return gaps, faults[_BLANK], faults[_REPEATED], faults[_UNFINISHED], illegal, *cheapest_edits(codes)


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _runs(ids: pa.Array) -> Iterator[tuple[object, int, int]]:
    """Value, start and end of each run of equal ids."""
    begin = 0
    for value, same in groupby(ids.to_pylist()):
        end = begin + sum(1 for _ in same)
        yield value, begin, end
        begin = end


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, current, kind = None, None, None

    def table(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array([r[0] for r in rows], kind)] + [pa.array([r[i + 1] for r in rows], pa.string() if c == "audit" else pa.int64()) for i, c in enumerate(_REPORT)]
        return pa.RecordBatch.from_arrays(arrays, names=["conv_id", *_REPORT])

    for batch in batches:
        kind, done = batch.column("conv_id").type, []
        codes, numbers = batch.column("code").to_numpy(zero_copy_only=False), batch.column("turn").to_pylist()
        for conv_id, begin, end in _runs(batch.column("conv_id")):
            if held is None or conv_id != current:
                if held is not None:
                    done.append((current, *held.report()))
                held, current = _Conversation(), conv_id
            held.add(codes[begin:end], numbers[begin:end])
        if done:
            yield table(done)
    if held is not None:
        yield table([(current, *held.report())])


def _turns(chats: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    words = [F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]
    return chats.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), *words)


def plan_repairs(chats: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of each conversation and the cheapest edits that make it sound.

    Turns are taken by number, those without one first, and of equal numbers by role and
    text.  Roles count by their initials s, u and a; others must change or go.  Null roles and texts
    count as one space.  The first fault of a turn that holds is counted: ``blank``
    (only white space), ``duplicate`` (role and text stand earlier in the conversation) or
    ``truncated`` (the last sign is not a full stop, exclamation or question mark).
    Blank and duplicate turns must go.

    Returns one row per conversation: ``conv_id``, ``gaps`` (turn numbers missing between
    the least and the greatest), the three counts, ``illegal`` (neighbours out of order), ``cost``
    and ``audit``, one letter per edit: D deletes, I inserts an empty turn, K keeps and R
    changes the role; of equally cheap edits, the first in the alphabet.  Rows with a
    null ``conv_id`` form one conversation.  An empty table gives no rows.

    A task reads its conversations as a stream and holds one byte per turn of the
    current one, as its ``audit`` does, so a conversation may be of any length.
    """
    turns = _turns(chats, conv_col, turn_col, role_col, text_col)
    said = F.rtrim("text", F.lit(_SPACES))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(said == "", _BLANK).when(repeat, _REPEATED).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), _UNFINISHED).otherwise(0)
    role = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit(_INITIALS), F.substring("role", 1, 1)))
    coded = turns.repartition("conv_id").withColumn("code", role + 4 * fault)
    ordered = coded.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", "code")
    kind = StructField("conv_id", turns.schema["conv_id"].dataType)
    return ordered.mapInArrow(_plan, StructType([kind, *[StructField(c, StringType() if c == "audit" else LongType()) for c in _REPORT]]))


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, at, state, place, current, names = "", 0, _START, 0, None, ("", "system", "user", "assistant")
    for batch in batches:
        out: dict[str, list] = {"conv_id": [], "place": [], "role": [], "text": []}

        def write(role: str, text: str) -> None:
            nonlocal place
            for column, value in zip(out.values(), (current, place, role, text)):
                column.append(value)
            place += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at : at + 1] == "I":
                at, state = at + 1, _NEXT[state]
                write(names[state], "")

        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                edits, at, state, place, current = audit, 0, _START, 0, conv_id
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = _KEPT[state, _INITIALS.index(role[0]) + 1]
                    write(role, text)
                elif edit == "R":
                    state = _NEXT[state]
                    write(names[state], text)
            insert()
        columns = [pa.array(out["conv_id"], batch.column("conv_id").type), pa.array(out["place"], pa.int64()), pa.array(out["role"], pa.string()), pa.array(out["text"], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=list(out))


def apply_repairs(chats: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns of all conversations, given what ``plan_repairs`` found for the same rows.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``.  Turns of one
    conversation lie in one partition and follow one another.  Conversations of which
    nothing is left have no rows.
    """
    turns = _turns(chats, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select("conv_id", "audit")
    rows = turns.withColumn("is_turn", F.lit(True)).unionByName(heads.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType
    fields = [StructField("conv_id", kind), StructField("place", LongType()), StructField("role", StringType()), StructField("text", StringType())]
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_rewrite, StructType(fields))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, current, kind = None, None, None
    for batch in batches:
        kind, done = batch.column("conv_id").type, []
        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if total is not None:
                    done.append((current, total.hexdigest()))
                total, current = hashlib.sha256(f"{role}:{text}".encode()), conv_id
            else:
                total.update(f"\n{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([total.hexdigest()], pa.string())], names=["conv_id", "sha256"])


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written as ``role:text`` lines.

    ``turns`` is what ``apply_repairs`` returned, not sorted or dealt anew since: the
    digest is taken as the turns pass, whatever their number.  Returns ``conv_id`` and ``sha256``.
    """
    return turns.mapInArrow(_digest, StructType([StructField("conv_id", turns.schema["conv_id"].dataType), StructField("sha256", StringType())]))

"""Cheapest repair of conversations whose turns were dropped, repeated, cut or given to the wrong speaker.

A sound conversation is an optional system turn followed by one or more exchanges of a user
turn and an assistant turn, or has no turns at all. Each turn is told by the first letter of its role and
by its first fault: ``blank`` (only white space), ``duplicate`` (role and text seen earlier in the conversation) or
``truncated`` (the text does not end in ``.``, ``!`` or ``?``). The edits, with their letters and costs:

* K, keep a turn: 0;
* R, give it to the user or the assistant instead: 1;
* D, delete it: 2; blank and duplicate turns must go;
* I, insert an empty user or assistant turn: 5;
* a truncated turn that stays costs 5 more.

Where a conversation stands is one of four states, so a turn is a four by four table of least costs, and
turns in a row combine as matrices do with (min, +) for (+, x). Equal neighbours form a run, and a run of
any length takes a few products of cached powers 1, 2, 4, 8, ... of its table. The costs at the ends of the runs then
guide a walk through the turns, which writes the audit: the letters of the cheapest edits, or of
the first in alphabetical order where several are cheapest.

Only a few bytes of a turn take part in the search, and texts stream past once, in order, when the repaired turns
are written, so a very long conversation takes memory for its audit alone.

Defined results: a null role or text counts as empty; a null turn number comes first; turns of one number
are ordered by role and then by a digest of their text; rows without conv_id form one conversation; extra
columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NONE = 1 << 40  # the cost of what cannot be done

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_INITIALS = "sua"
_BLANK, _DUPLICATE, _CUT = 1, 2, 3
_PIECE = 4096

_STATS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (min, +) product of a table with a table, or with one or more rows of costs."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(-2), NONE)


def _options(state: int, initial: int, fault: int) -> list[tuple[str, int, int]]:
    """(letter, next state, cost) of what can be done with a turn."""
    found = [("D", state, DELETE)]
    if fault in (_BLANK, _DUPLICATE):
        return found
    stays = TRUNCATED if fault == _CUT else 0
    kept = {0: _SYSTEM if state == _START else None, 1: _USER, 2: _ASSISTANT}.get(initial)
    if kept is not None and (kept == _SYSTEM or kept == _NEXT[state]):
        found.append(("K", kept, stays))
    return [*found, ("R", _NEXT[state], REROLE + stays)]


def _inserts() -> np.ndarray:
    table = np.full((4, 4), NONE)
    for state in range(4):
        at, cost = state, 0
        while table[state, at] > cost:
            table[state, at] = cost
            at, cost = _NEXT[at], cost + INSERT
    return table


_BEFORE = _inserts()
# Costs from each state once no turn is left: insert what an exchange still lacks.
_END = np.minimum(_BEFORE[:, _ASSISTANT], [0, NONE, NONE, NONE])


@functools.cache
def _power(initial: int, fault: int, k: int) -> np.ndarray:
    """Least costs from state to state over 2**k equal turns."""
    if k:
        half = _power(initial, fault, k - 1)
        return _product(half, half)
    step = np.full((4, 4), NONE)
    for state in range(4):
        for _, then, cost in _options(state, initial, fault):
            step[state, then] = min(step[state, then], cost)
    return _product(_BEFORE, step)


def _advance(kind: tuple[int, int], n: int, costs: np.ndarray) -> np.ndarray:
    """Costs before ``n`` equal turns, from those behind them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = _product(_power(*kind, k), costs[:, None])[:, 0]
    return costs


def _behind_each(kind: tuple[int, int], n: int, costs: np.ndarray) -> np.ndarray:
    """Row i: the costs before the last ``i`` of ``n`` equal turns, doubling the known rows at each step."""
    rows, k = costs[None], 0
    while len(rows) <= n:
        rows = np.concatenate([rows, _product(_power(*kind, k), rows[:, :, None])[:, :, 0]])
        k += 1
    return rows[: n + 1]


def cheapest_edits(runs: list[tuple[int, int, int]]) -> tuple[int, str]:
    """Cost and letters for runs of (initial, fault, length).

    Initials: 0 system, 1 user, 2 assistant, 3 any other. Faults: 0 none, 1 blank, 2 duplicate, 3 truncated.
    """
    ends = [_END]
    for initial, fault, n in reversed(runs):
        ends.append(_advance((initial, fault), n, ends[-1]))
    state, letters = _START, []
    cost = int(ends[-1][_START])
    for (*kind, n), behind in zip(runs, reversed(ends[:-1])):
        while n:
            piece = min(n, _PIECE)
            rows = _behind_each(tuple(kind), piece, _advance(tuple(kind), n - piece, behind)).tolist()
            for i in range(piece, 0, -1):
                while True:
                    left = rows[i][state]
                    choices = [(c, s) for c, s, price in _options(state, *kind) if price + rows[i - 1][s] == left]
                    if INSERT + rows[i][_NEXT[state]] == left:
                        choices.append(("I", _NEXT[state]))
                    letter, state = min(choices)
                    letters.append(letter)
                    if letter != "I":
                        break
            n -= piece
    while _END[state]:
        letters.append("I")
        state = _NEXT[state]
    return cost, "".join(letters)


_usual = functools.lru_cache(1 << 14)(lambda runs: cheapest_edits(list(runs)))


def _keyed(turns: DataFrame) -> DataFrame:
    """The columns of a turn, and a digest that orders turns of one number and role."""
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role, text).withColumn("digest", F.md5("text"))


def marked_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, initial, fault, and the turn numbers that are missing before each turn (``gap``)."""
    bare = F.rtrim("text", F.lit(SPACE))
    keyed = _keyed(turns).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        (F.length(bare) == 0).alias("empty"),
        F.right(bare, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    row = Window.partitionBy("conv_id").orderBy("turn", "role", "digest")
    fault = F.when(F.col("empty"), _BLANK).when(F.row_number().over(same) > 1, _DUPLICATE).when(~F.col("ended"), _CUT).otherwise(0)
    first = F.left("role", F.lit(1))
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    missing = F.greatest(F.try_subtract("turn", F.lag("turn").over(row)) - 1, F.lit(0))
    return keyed.repartition("conv_id").select(
        "conv_id",
        "turn",
        "role",
        "digest",
        initial.alias("initial"),
        fault.alias("fault"),
        F.coalesce(missing, F.lit(0)).cast("long").alias("gap"),
    )


def _summary(runs: list[tuple[int, int, int]], gaps: int) -> tuple:
    counts = [0, 0, 0, 0]
    illegal, before = 0, None
    for initial, fault, n in runs:
        counts[fault] += n
        # Within a run the same role speaks twice; between runs only su, ua and au may follow.
        illegal += n - 1 + (before is not None and (before, initial) not in {(0, 1), (1, 2), (2, 1)})
        before = initial
    cost, audit = _usual(tuple(runs)) if len(runs) <= 64 else cheapest_edits(runs)
    return gaps, *counts[1:], illegal, cost, audit


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost of the cheapest repair and the letters of its edits.

    ``gaps`` counts the numbers missing between its turns, ``illegal`` the neighbours whose roles may not follow one another.
    """
    schema = f"conv_id long, {_STATS}"
    names = [c.split()[0] for c in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, runs, gaps, done = None, [], 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id")
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            number = ids.fill_null(0).to_numpy()
            initial, fault, gap = (batch.column(c).to_numpy() for c in ("initial", "fault", "gap"))
            change = np.zeros(batch.num_rows, bool)
            change[0] = True
            for column in (known, number, initial, fault):
                change[1:] |= column[1:] != column[:-1]
            start = np.flatnonzero(change)
            length, missing = np.diff(start, append=batch.num_rows), np.add.reduceat(gap, start)
            for c, k, i, f, n, g in zip(*(x.tolist() for x in (number[start], known[start], initial[start], fault[start], length, missing))):
                if (c, k) != conv:
                    if conv is not None:
                        done.append((conv[0] if conv[1] else None, *_summary(runs, gaps)))
                    conv, runs, gaps = (c, k), [], 0
                gaps += g
                if runs and runs[-1][:2] == (i, f):
                    n += runs.pop()[2]
                runs.append((i, f, n))
            if len(done) >= _PIECE:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if conv is not None:
            done.append((conv[0] if conv[1] else None, *_summary(runs, gaps)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, zip(*done))], names)

    ordered = marked_turns(turns).sortWithinPartitions("conv_id", "turn", "role", "digest")
    return ordered.select("conv_id", "initial", "fault", "gap").mapInArrow(search, schema)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns as ``found`` (from ``audits``) repairs them: conv_id, place (from 0), edit, role, text.

    The rows of a conversation are neighbours and in order.
    """
    schema = "conv_id long, place long, edit string, role string, text string"
    names = [c.split()[0] for c in schema.split(", ")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, last = None, "", 0, 0, ""
        for batch in batches:
            rows = []

            def add(edit: str, role: str | None, text: str) -> None:
                nonlocal place, last
                role = role or ("assistant" if last == "u" else "user")
                rows.append((conv, place, edit, role, text))
                place, last = place + 1, role[0]

            for c, edits, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
                if edits is not None:  # a conversation begins
                    for _ in audit[at:]:
                        add("I", None, "")
                    conv, audit, at, place, last = c, edits, 0, 0, ""
                    continue
                while audit[at] == "I":
                    add("I", None, "")
                    at += 1
                if audit[at] != "D":
                    add(audit[at], role if audit[at] == "K" else None, text)
                at += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
        rest = [(conv, place + i, "I", "assistant" if (last == "u") ^ (i % 2) else "user", "") for i in range(len(audit) - at)]
        if rest:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rest)], names)

    head = found.select("conv_id", "audit")
    both = _keyed(turns).unionByName(head, allowMissingColumns=True)
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "digest"]
    return both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text").mapInArrow(repair, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, for rows as ``repaired_turns`` gives them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha, done = None, None, []
        for batch in batches:
            for c, place, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "place", "role", "text"))):
                if not place:
                    if sha:
                        done.append((conv, sha.hexdigest()))
                    conv, sha = c, hashlib.sha256()
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], ["conv_id", "sha256"])
                done = []
        if sha:
            yield pa.record_batch([[conv], [sha.hexdigest()]], ["conv_id", "sha256"])

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")

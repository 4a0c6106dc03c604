"""Mend the structure of conversations: turns should be an optional system turn, then pairs of a user's
and an assistant's turn.

A turn can be kept, given another role, or deleted, and an empty turn can be inserted. The cheapest
edits of a conversation are found by a depth-first search with an explicit stack. Bounds on the cost of
what is left, computed from the end, cut off each branch that can't beat the best edits found so
far. A table of the best way to every (turn, state) drops ways that come there at a higher cost or with a later
audit. The search ends when nothing is left that could be better.

A conversation of usual length is mended in one task. A longer one is cut into parts. Each part is
searched from every state that it can begin in to every state that it can end in, and the parts' results are
chained, so no task holds a conversation's texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.positions import ordered_positions

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3  # what edits cost, and a truncated turn that stays
# Where a conversation stands: at its start, after the system's turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_MADE = (USER, USER, ASSISTANT, USER)  # what an inserted or changed turn leads to
_ROLE = ("user", "user", "assistant", "user")
_TURNS = "array<struct<role: string, text: string>>"
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}

Edits = tuple[float, str]  # their cost, and their initials in order


def _moves(turns: str, faults: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(initial, cost, next turn, next state) of each edit, in the order of initials."""
    if at < len(turns):
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, _MADE[state]
    if at < len(turns) and faults[at] not in "bd":
        extra = CUT_OFF if faults[at] == "t" else 0
        kept = _KEPT.get(turns[at], {}).get(state)
        if kept is not None:
            yield "K", extra, at + 1, kept
        yield "R", REROLE + extra, at + 1, _MADE[state]


def _bounds(turns: str, faults: str, ends: Sequence[int]) -> list[list[float]]:
    """The least cost from every turn and state on."""
    bounds = [[inf] * 4 for _ in range(len(turns) + 1)]
    for at in range(len(turns), -1, -1):
        own = bounds[at]
        for state in range(4):
            own[state] = min([0 if at == len(turns) and state in ends else inf, *(
                cost + bounds[at + 1][then] for _, cost, place, then in _moves(turns, faults, at, state) if place > at)])
        for _ in range(3):  # insertions stay at the same turn
            for state in range(4):
                own[state] = min(own[state], INSERT + own[_MADE[state]])
    return bounds


def cheapest_edits(turns: str, faults: str, start: int = START, ends: Sequence[int] = ENDS) -> Edits:
    """The cheapest edits that lead from state ``start`` to one of ``ends``; of several, those whose initials
    come first. ``turns`` holds the initials of the roles, ``faults`` one of ``b``, ``d``, ``t`` or a space each."""
    bounds = _bounds(turns, faults, ends)
    best: Edits = (bounds[0][start], "~")
    if best[0] == inf:
        return best
    reached: dict[tuple[int, int], Edits] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if (cost + bounds[at][state], audit) > best or reached.get((at, state), best) < (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(turns) and state in ends:
            best = min(best, (cost, audit))
        stack += [(place, then, cost + price, audit + initial) for initial, price, place, then
                  in reversed([*_moves(turns, faults, at, state)])]
    return best


def apply_edits(turns: Sequence[tuple[str, str]], audit: str, state: int = START) -> list[tuple[str, str]]:
    """(role, text) of the mended turns."""
    left, mended = iter(turns), []
    for edit in audit:
        role, text = (_ROLE[state], "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "R":
            role = _ROLE[state]
        state = _KEPT[role[0]][state] if edit == "K" else _MADE[state]
        mended.append((role, text))
    return mended


def _illegal(initials: str) -> int:
    """Neighbouring turns whose roles don't follow each other."""
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))


def _fault(blank: bool, repeated: bool, end: str) -> str:
    return "b" if blank else "d" if repeated else " " if end in ".!?" else "t"


def _counts(turns: str, faults: str) -> dict[str, int]:
    return {name: faults.count(letter) for letter, name in _FAULTS.items()} | {"illegal": _illegal(turns)}


def _mend_whole(rows: Sequence[dict]) -> dict:
    said: set[tuple[str, str]] = set()
    faults = ""
    for row in rows:
        own = row["role"], row["text"]
        faults += _fault(not row["end"], own in said, row["end"])
        said.add(own)
    turns = "".join(row["role"][:1] or " " for row in rows)
    cost, audit = cheapest_edits(turns, faults)
    mended = apply_edits([(row["role"], row["text"]) for row in rows], audit)
    return {"conv_id": rows[0]["conv_id"], "part": 0, "parts": 1, **_counts(turns, faults), "cost": int(cost), "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in mended]}


def _schema(kind: str) -> str:
    return (f"conv_id {kind}, part int, parts int, {', '.join(f'{name} long' for name in _COUNTS)}, audit string, "
            f"turns {_TURNS}")


def _arrow(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.RecordBatch.from_pylist(rows, pa.schema(
        [("conv_id", kind), ("part", pa.int32()), ("parts", pa.int32()), *((name, pa.int64()) for name in _COUNTS),
         ("audit", pa.string()), ("turns", pa.list_(turn))]))


def _each_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mend whole conversations from rows in order."""
    kind = pa.null()

    def rows() -> Iterator[dict]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            yield from batch.to_pylist()

    done: list[dict] = []
    for _, own in groupby(rows(), key=lambda row: row["conv_id"]):
        done.append(_mend_whole(list(own)))
        if len(done) == 1_000:
            yield _arrow(done, kind)
            done = []
    if done:
        yield _arrow(done, kind)


# -- conversations in parts ---------------------------------------------------------------

@dataclass
class _Ways:
    """The best edits so far to each state at the end of a part, with the states and edits of each part."""

    best: dict[int, Edits] = field(default_factory=lambda: {START: (0, "")})
    steps: list[dict[int, tuple[int, int, str]]] = field(default_factory=list)

    def extend(self, part: dict) -> None:
        best: dict[int, Edits] = {}
        steps = {}
        for start, end, cost, audit in zip(part["starts"], part["ends"], part["costs"], part["audits"]):
            if start in self.best:
                way = self.best[start][0] + cost, self.best[start][1] + audit
                if end not in best or way < best[end]:
                    best[end], steps[end] = way, (start, cost, audit)
        self.best = best
        self.steps.append(steps)

    def chosen(self) -> list[tuple[int, int, str]]:
        """(first state, cost, edits) of each part on the best way to a good end."""
        state, out = min((end for end in ENDS if end in self.best), key=lambda end: self.best[end]), []
        for steps in reversed(self.steps):
            out.append(steps[state])
            state = steps[state][0]
        return out[::-1]


def _solve_part(table: pa.Table) -> pa.Table:
    """The cheapest edits of a part between any two states, and its faults."""
    rows = table.sort_by("line")
    turns = "".join(role[:1] or " " for role in rows["initial"].to_pylist())
    faults = "".join(_fault(not end, repeated, end) for end, repeated in
                     zip(rows["end"].to_pylist(), rows["repeated"].to_pylist()))
    ways = [(start, end, *cheapest_edits(turns, faults, start, (end,))) for start in range(4) for end in range(4)]
    starts, ends, costs, audits = zip(*(way for way in ways if way[2] < inf))
    return pa.table({"talk": rows["talk"][:1], "part": rows["part"][:1], "turns": [turns], "faults": [faults],
                     "starts": [starts], "ends": [ends], "costs": [[int(cost) for cost in costs]], "audits": [audits]})


def _chain_parts(table: pa.Table) -> pa.Table:
    """Choose each part's edits so that the whole conversation costs least."""
    rows, ways = table.sort_by("part").to_pylist(), _Ways()
    for row in rows:
        ways.extend(row)
    chosen, out, last = ways.chosen(), [], ""
    for row, (state, cost, audit) in zip(rows, chosen):
        counts = _counts(row["turns"], row["faults"])
        counts["illegal"] += _illegal(last + row["turns"][:1])
        last = row["turns"][-1]
        out.append({"state": state, **counts, "cost": cost, "audit": audit, "parts": len(rows)})
    made = pa.Table.from_pylist(out)
    return pa.table({"talk": table.sort_by("part")["talk"], "part": pa.array([row["part"] for row in rows], pa.int64()),
                     **{name: made[name] for name in ("state", "parts", *_COUNTS, "audit")}})


def _mend_part(rows: pa.Table, chosen: pa.Table) -> pa.Table:
    rows, own = rows.sort_by("line"), chosen.to_pylist()[0]
    mended = apply_edits([*zip(rows["role"].to_pylist(), rows["text"].to_pylist())], own["audit"], own["state"])
    kind = rows.schema.field("talk").type.field(0).type
    return pa.Table.from_batches([_arrow([{**own, "conv_id": own["talk"]["conv_id"],
                                           "turns": [{"role": role, "text": text} for role, text in mended]}], kind)])


def _mend_long(rows: DataFrame, kind: str, part_turns: int) -> DataFrame:
    order = [F.col(name).asc_nulls_first() for name in ("turn", "role", "text")]
    # Structs are equal if their fields are both null, so a missing id is an id too.
    lines = (ordered_positions(rows, order, ["conv_id"], "line")
             .withColumns({"talk": F.struct("conv_id"), "part": F.floor((F.col("line") - 1) / part_turns),
                           "said": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))})
             .checkpoint())
    again = (lines.groupBy("talk", "said").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("times"))
             .filter("times > 1").drop("times").checkpoint())
    marked = lines.join(again, ["talk", "said"], "left").select(
        "talk", "part", "line", F.left("role", F.lit(1)).alias("initial"), "end",
        F.coalesce(F.col("line") > F.col("first"), F.lit(False)).alias("repeated"))
    talk = f"talk struct<conv_id: {kind}>, part long"
    solved = marked.groupBy("talk", "part").applyInArrow(
        _solve_part, f"{talk}, turns string, faults string, starts array<long>, ends array<long>, costs array<long>, "
                     "audits array<string>")
    chosen = solved.groupBy("talk").applyInArrow(
        _chain_parts, f"{talk}, state long, parts long, {', '.join(f'{name} long' for name in _COUNTS)}, audit string")
    return lines.select("talk", "part", "line", "role", "text").groupBy("talk", "part").cogroup(
        chosen.groupBy("talk", "part")).applyInArrow(_mend_part, _schema(kind))


def repair(rows: DataFrame, long_turns: int = 10_000, part_turns: int = 1_000) -> DataFrame:
    """Mend conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns follow their numbers, missing ones first, then role and text. Returns a row for each
    conversation, or for each part of one with more than ``long_turns`` turns: ``conv_id``, ``part`` (from 0),
    ``parts`` (their number), how many turns are ``blank``, ``duplicate`` or ``truncated`` (the first of these that
    holds), the ``illegal`` neighbours among the roles, the ``cost`` and the ``audit`` (initials of the edits
    Delete, Insert, Keep and Rerole), and the mended ``turns``. Missing roles and texts count as a
    single space. Rows without an id are one conversation. An empty table gives no rows.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    rows = rows.select("conv_id", "turn", *(F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")))
    rows = rows.withColumn("end", F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)))
    long = (rows.groupBy(F.struct("conv_id").alias("talk")).agg(F.count(F.lit(1)).alias("turns"))
            .filter(F.col("turns") > long_turns).select("talk").checkpoint())
    some = not long.isEmpty()
    is_long = F.struct(rows["conv_id"]) == long["talk"]
    usual = rows.join(long, is_long, "left_anti") if some else rows
    keys = [F.col(name).asc_nulls_first() for name in ("conv_id", "turn", "role", "text")]
    whole = usual.repartition("conv_id").sortWithinPartitions(*keys).mapInArrow(_each_conversation, _schema(kind))
    return whole.unionByName(_mend_long(rows.join(long, is_long, "left_semi"), kind, part_turns)) if some else whole


def _digests(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash conversations whose parts come in order, without holding a whole one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([talk], own), pa.array([state.hexdigest()])], ["talk", "digest"])

        state = talk = own = None
        for batch in batches:
            own = batch.schema.field("talk").type
            for row in batch.to_pylist():
                if state is None or row["talk"] != talk:
                    if state is not None:
                        yield closed()
                    state, talk, joint = sha256(), row["talk"], b""
                for line in row["lines"]:
                    state.update(joint + line.encode())
                    joint = b"\n"
        if state is not None:
            yield closed()

    return run


def summarize(rows: DataFrame, mended: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows``, from what ``repair`` made of them.

    Adds up the parts and returns ``conv_id``, ``gaps`` (missing turn numbers between the first and the last), the counts,
    ``cost``, ``audit`` and ``repaired_sha256``, the SHA-256 of the mended turns as lines of ``role:text``.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    gaps = rows.groupBy(F.struct("conv_id").alias("talk")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    own = mended.select(F.struct("conv_id").alias("talk"), "part", "parts", *_COUNTS, "audit", lines.alias("lines"))
    whole = own.filter("parts = 1").select("talk", *_COUNTS, "audit", F.sha2(F.array_join("lines", "\n"), 256).alias("digest"))
    cut = own.filter("parts > 1")
    hashed = (cut.select("talk", "part", "lines").repartition("talk").sortWithinPartitions("talk", "part")
              .mapInArrow(_digests(kind), f"talk struct<conv_id: {kind}>, digest string"))
    pieces = F.sort_array(F.collect_list(F.struct("part", "audit")))
    joined = (cut.groupBy("talk").agg(*(F.sum(name).alias(name) for name in _COUNTS),
                                      F.array_join(F.transform(pieces, lambda piece: piece["audit"]), "").alias("audit"))
              .join(hashed, "talk"))
    return gaps.join(whole.unionByName(joined), "talk").select(
        "talk.conv_id", "gaps", *_COUNTS, "audit", F.col("digest").alias("repaired_sha256"))

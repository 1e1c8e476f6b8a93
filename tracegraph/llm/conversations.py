"""Repair of conversations whose turns are out of order: the cheapest edits that give a legal sequence of roles.

A legal conversation is empty, or pairs of a user's and an assistant's turn
after an optional system turn. Edits keep, rerole or delete a turn, or insert
an empty one. They are found by a generalised LR parser that tries every edit
at once on a graph-structured stack and keeps, of stacks with the same top, the
one with the least (cost, audit).

A stretch of turns maps each top that the parser may start with to the tops it
may end with. Such maps join in any order, so a long conversation is parsed in
stretches on many machines and only the maps meet in one place.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracegraph.operators.components import cut

# Conversation -> nothing | Pairs;  Pairs -> u a | s u a | Pairs u a.
# State 0 is the start, 3 follows Pairs. Reducing removes as many states as the rule has symbols.
SHIFT = {(0, "u"): 1, (0, "s"): 2, (2, "u"): 5, (3, "u"): 7, (1, "a"): 4, (5, "a"): 6, (7, "a"): 8}
REDUCE = {4: 2, 6: 3, 8: 3}
STACKS = {0: (0,), 1: (0, 1), 2: (0, 2), 3: (0, 3), 5: (0, 2, 5), 7: (0, 3, 7)}
ACCEPTING = (0, 3)
AWAIT_ASSISTANT = (1, 5, 7)

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# How the parser sees a turn: its role's initial if that is one of these, upper case if its text
# breaks off, or GONE if it has to be deleted.
INITIALS = "sua"
GONE, OTHER, OTHER_TRUNCATED = "x", "-", "+"

# Turns parsed in one go.
STRETCH = 1024


def _shifted(top: int, role: str) -> int | None:
    """The top after ``role`` is put on the stack below ``top`` and every finished rule is reduced."""
    state = SHIFT.get((top, role))
    if state is None:
        return None
    stack = (*STACKS[top], state)
    return 3 if state in REDUCE and stack[: -REDUCE[state]] == (0,) else state


def _merge(tops: dict, top: int | None, cost: int, audit: str) -> bool:
    """Add a stack, unless one with the same top is as good. Tells whether it was added."""
    if top is None or top in tops and tops[top] <= (cost, audit):
        return False
    tops[top] = (cost, audit)
    return True


def _with_inserts(tops: dict) -> dict:
    open_tops = list(tops)
    while open_tops:
        top = open_tops.pop()
        cost, audit = tops[top]
        for role in "ua":
            after = _shifted(top, role)
            if _merge(tops, after, cost + INSERT, audit + "I"):
                open_tops.append(after)
    return tops


class Path(NamedTuple):
    """The cheapest way through a stretch from one top to another."""

    entry: int
    exit: int
    cost: int
    audit: str


@lru_cache(maxsize=2048)
def cheapest_paths(turns: str) -> list[Path]:
    """The best edits of ``turns`` (a character each) for every pair of tops before and after them."""
    paths = []
    for entry in STACKS:
        tops = _with_inserts({entry: (0, "")})
        for turn in turns:
            after: dict[int, tuple[int, str]] = {}
            extra = TRUNCATED if turn.isupper() or turn == OTHER_TRUNCATED else 0
            for top, (cost, audit) in tops.items():
                _merge(after, top, cost + DELETE, audit + "D")
                if turn != GONE:
                    _merge(after, _shifted(top, turn.lower()), cost + extra, audit + "K")
                    for role in "ua":
                        _merge(after, _shifted(top, role), cost + extra + REROLE, audit + "R")
            tops = _with_inserts(after)
        paths += [Path(entry, end, cost, audit) for end, (cost, audit) in tops.items()]
    return paths


def join_paths(stretches: list[list[Path]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest edits of a whole conversation, and for each stretch its entry top and edits."""
    tops = {0: (0, "", [])}
    for paths in stretches:
        after: dict[int, tuple] = {}
        for entry, end, length, edits in paths:
            if entry in tops:
                cost, audit, parts = tops[entry]
                way = (cost + length, audit + edits)
                if end not in after or way < after[end][:2]:
                    after[end] = (*way, [*parts, (entry, edits)])
        tops = after
    cost, _, parts = min(tops[top] for top in ACCEPTING if top in tops)
    return cost, parts


_TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("digest", pa.binary()), ("seen_as", pa.string())])
_PATH = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
_STRETCH = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(_TURN)), ("paths", pa.list_(_PATH)), ("illegal", pa.int64()),
                      ("first", pa.string()), ("last", pa.string())])
_STRETCH_DDL = ("conv_id bigint, turns array<struct<turn:bigint,role:string,digest:binary,seen_as:string>>, "
                "paths array<struct<entry:int,exit:int,cost:bigint,audit:string>>, illegal bigint, first string, last string")


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _stretch(turns: list[dict]) -> dict:
    initials = [t["role"][:1] for t in turns]
    # Copies of a turn stand next to each other, and no role may follow itself.
    illegal = sum(t["copies"] - 1 for t in turns) + sum(map(_illegal, initials, initials[1:]))
    paths = cheapest_paths("".join(t["seen_as"] for t in turns))
    return {"conv_id": turns[0]["conv_id"], "turns": turns, "paths": [p._asdict() for p in paths], "illegal": illegal,
            "first": initials[0], "last": initials[-1]}


def _stretch_batches(batches):
    """Stretches of the turns of one conversation, from turns in order."""
    turns = []
    for batch in batches:
        stretches = []
        for turn in batch.to_pylist():
            if turns and (turn["conv_id"] != turns[0]["conv_id"] or len(turns) == STRETCH):
                stretches.append(_stretch(turns))
                turns = []
            turns.append(turn)
        yield pa.RecordBatch.from_pylist(stretches, _STRETCH)
    if turns:
        yield pa.RecordBatch.from_pylist([_stretch(turns)], _STRETCH)


_CHOICE = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
                     ("parts", pa.list_(pa.struct([("stretch", pa.int64()), ("entry", pa.int32()), ("edits", pa.string())])))])
_CHOICE_DDL = "conv_id bigint, cost bigint, audit string, illegal bigint, parts array<struct<stretch:bigint,entry:int,edits:string>>"


def _choice_batches(batches):
    for batch in batches:
        choices = []
        for row in batch.to_pylist():
            stretches = row["stretches"]
            cost, parts = join_paths([[Path(**p) for p in s["paths"]] for s in stretches])
            choices.append({
                "conv_id": row["conv_id"], "cost": cost, "audit": "".join(edits for _, edits in parts),
                "illegal": sum(s["illegal"] for s in stretches) + sum(_illegal(a["last"], b["first"]) for a, b in zip(stretches, stretches[1:])),
                "parts": [{"stretch": s["stretch"], "entry": entry, "edits": edits} for s, (entry, edits) in zip(stretches, parts)]})
        yield pa.RecordBatch.from_pylist(choices, _CHOICE)


_EDITED = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("at", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()),
                     ("turn", pa.int64()), ("role", pa.string()), ("digest", pa.binary())])
_EDITED_DDL = "conv_id bigint, stretch bigint, at bigint, edit string, new_role string, turn bigint, role string, digest binary"


def _edited(row: dict) -> list[dict]:
    """The turns that a stretch has after its edits."""
    turns = (turn for turn in row["turns"] for _ in turn["seen_as"])
    await_assistant = row["entry"] in AWAIT_ASSISTANT
    left = []
    for at, edit in enumerate(row["edits"]):
        turn = {} if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else "assistant" if await_assistant else "user"
        await_assistant = role[:1] == "u"
        left.append({**turn, "conv_id": row["conv_id"], "stretch": row["stretch"], "at": at, "edit": edit, "new_role": role})
    return left


def _edited_batches(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pylist([turn for row in batch.to_pylist() for turn in _edited(row)], _EDITED)


class Repair(NamedTuple):
    """``summary`` has one row per conversation, ``turns`` one per turn of the repaired conversations."""

    summary: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repair:
    """Repair the conversations in ``turns`` (conv_id, turn, role, text) at the least cost.

    Turns stand in the order of ``turn``, null first; those that share one, by
    role and a digest of their text, so equal ones are neighbours. A turn is
    blank if its text is white space only, else a duplicate if role and text
    occurred before, else truncated if its text does not end in ``.``, ``!`` or
    ``?``. Blank and duplicate turns have to go. Costs: keep 0, rerole to user
    or assistant 1, delete 2, insert an empty turn 5, and 5 more for each
    truncated turn that stays. ``audit`` is the initials of the edits; of equally
    cheap ones the least in ASCII order wins.

    ``summary``: conv_id, gaps (turn numbers missing between the first and the
    last; null where that exceeds a bigint), blank, duplicate, truncated,
    illegal (neighbours whose roles may not follow each other), cost, audit.
    ``turns``: conv_id, stretch and at (their order), edit, turn, role, text.

    A null role or text counts as one space. Rows without a conv_id are one
    conversation. An empty table gives no rows. Other columns are not read.
    """
    key = ["conv_id", "turn", "role", "digest"]
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    counted = cut(rows.select(*key, last.alias("last")).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.first("last").alias("last")))
    # Joined on the whole key, so that a text repeated in many turns does not meet in one task.
    # Nulls within a struct are equal.
    place = F.struct(*key).alias("place")
    first = (counted.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("seen"))
             .withColumn("turn", F.col("seen.turn")).select(place, F.lit(True).alias("new")))
    facts = counted.select("*", place).join(first, "place", "left").withColumn("new", F.col("new").isNotNull())
    blank, broken = F.col("last") == "", ~F.col("last").isin(".", "!", "?")
    initial = F.substring("role", 1, 1)
    seen_as = F.when(initial.isin(*INITIALS), F.when(broken, F.upper(initial)).otherwise(initial)).otherwise(
        F.when(broken, OTHER_TRUNCATED).otherwise(OTHER))
    copies = F.col("copies").cast("int")
    facts = cut(facts.select(*key, "copies", blank.alias("blank"), (~blank & F.col("new")).alias("original"), broken.alias("broken"),
                             F.when(~blank & F.col("new"), F.concat(seen_as, F.repeat(F.lit(GONE), copies - 1)))
                             .otherwise(F.repeat(F.lit(GONE), copies)).alias("seen_as")))

    ordered = facts.select(*key, "copies", "seen_as").repartitionByRange(*key).sortWithinPartitions(*key)
    # Partitions follow each other in the order of the conversations, and so do these numbers.
    stretches = cut(ordered.mapInArrow(_stretch_batches, _STRETCH_DDL).withColumn("stretch", F.monotonically_increasing_id()))
    choices = cut(stretches.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("stretch", "paths", "illegal", "first", "last"))).alias("stretches"))
        .mapInArrow(_choice_batches, _CHOICE_DDL))

    span = F.max("turn").cast("decimal(38,0)") - F.min("turn").cast("decimal(38,0)") + 1 - F.count_distinct("turn")
    counts = facts.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).try_cast("bigint").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - F.col("original").cast("int"))).alias("duplicate"),
        F.count_if(F.col("original") & F.col("broken")).alias("truncated"))
    summary = (counts.join(choices.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
               .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    parts = choices.select(F.inline("parts"))
    edited = stretches.select("conv_id", "stretch", "turns").join(parts, "stretch").mapInArrow(_edited_batches, _EDITED_DDL)
    texts = rows.select(place, "text").dropDuplicates(["place"])
    left = edited.select("*", place).join(texts, "place", "left").select(
        "conv_id", "stretch", "at", "edit", "turn", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(summary, left)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


def _digest_batches(batches):
    """Digest of the lines of each conversation, from lines in order; one line is held at a time."""
    conv_id = digest = None
    for batch in batches:
        done = []
        for row_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if digest is None or row_id != conv_id:
                if digest is not None:
                    done.append({"conv_id": conv_id, "sha256": digest.hexdigest()})
                conv_id, digest = row_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_pylist(done, _DIGEST)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": digest.hexdigest()}], _DIGEST)


def repair_report(turns: DataFrame) -> DataFrame:
    """The summary of ``repair`` with repaired_sha256, the digest of the repaired turns as lines of role:text."""
    repaired = repair(turns)
    lines = repaired.turns.select("conv_id", "stretch", "at", F.concat_ws(":", "role", "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "at").select("conv_id", "line")
               .mapInArrow(_digest_batches, "conv_id bigint, sha256 string").withColumnRenamed("conv_id", "id"))
    return (repaired.summary.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select(*repaired.summary.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))

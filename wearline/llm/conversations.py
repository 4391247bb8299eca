"""Find faults in conversations and repair them with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a user and an
assistant message. Seen from its end, the state of the search for the cheapest repair is a short vector:
the cost of finishing from each point of that pattern. Less their minimum, only a few such vectors exist,
so what a block of messages does to each of them is worked out once, for every possible block. A
conversation is then solved by one look-up per block, from its end to its start, and blocks are opened
again only to read off the edits, from the start on.

Long conversations are cut into parts by turn number. Each part is first reduced to what it does to every
vector and state, which links the parts without their messages.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.shared import broadcast_if_small
from wearline.session import materialize

PART_TURNS = 4096
BLANKS = "\t\n\x0b\x0c\r "
BLOCK = 4
#: Kinds of messages: two for each of system, user, assistant and other roles (whole, truncated), one that
#: must go, and none at all, which fills up the last block.
KINDS, GONE, NOTHING = 10, 8, 9
DELETE, INSERT, CHANGE, CUT = 3, 2, 2, 1
#: Points of the pattern: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The point that an inserted or changed message leads to.
FILLED = (USER, USER, ASSISTANT, USER)
KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
END = (0, 4, 2, 0)


def _ways(after: tuple[int, ...], kind: int, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a message of ``kind``: (letter, cost to the end, next state)."""
    ways = [("D", DELETE + after[state], state)]
    if kind < GONE:
        role, cut = divmod(kind, 2)
        if state in KEPT[role]:
            ways.append(("K", CUT * cut + after[KEPT[role][state]], KEPT[role][state]))
        ways.append(("R", CHANGE + CUT * cut + after[FILLED[state]], FILLED[state]))
    return ways


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Cost of finishing from each state before a message of ``kind``, given the costs after it."""
    if kind == NOTHING:
        return after
    costs = [min(cost for _, cost, _ in _ways(after, kind, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[FILLED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Blocks(NamedTuple):
    """All normalised cost vectors, and what each kind of message and each block does to them."""

    vectors: list[tuple[int, ...]]
    step: np.ndarray
    leads: np.ndarray
    adds: np.ndarray


@functools.cache
def block_tables() -> Blocks:
    vectors, step, adds = [END], [], []
    for vector in vectors:  # grows while it is read
        costs = [_before(vector, kind) for kind in range(KINDS)]
        plain = [tuple(c - min(some) for c in some) for some in costs]
        vectors.extend(v for v in dict.fromkeys(plain) if v not in vectors)
        step.append([vectors.index(v) for v in plain])
        adds.append([min(some) for some in costs])
    step, one = np.array(step), np.array(adds)
    leads, adds = step, one
    for _ in range(BLOCK - 1):
        adds = (adds[:, None, :] + one[leads].transpose(0, 2, 1)).reshape(len(vectors), -1)
        leads = step[leads].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Blocks(vectors, step, leads, adds)


@functools.cache
def _open_block(after: int, state: int, block: int) -> tuple[tuple[str, ...], int]:
    """The edits at each message of a block, and the state after it.

    Of equally cheap edits the alphabetically least are taken.
    """
    tables = block_tables()
    kinds = [block // KINDS**k % KINDS for k in range(BLOCK - 1, -1, -1)]
    behind = [after]
    for kind in reversed(kinds[1:]):
        behind.append(int(tables.step[behind[-1], kind]))
    edits = []
    for kind, vector in zip(kinds, reversed(behind), strict=True):
        if kind == NOTHING:
            continue
        costs, letters = tables.vectors[vector], ""
        target = _before(costs, kind)
        while not letters or letters[-1] == "I":
            ways = [*_ways(costs, kind, state), ("I", INSERT + target[FILLED[state]], FILLED[state])]
            letter, state = min((letter, to) for letter, cost, to in ways if cost == target[state])
            letters += letter
        edits.append(letters)
    return tuple(edits), state


def _blocks(kinds: str) -> list[int]:
    filled = kinds + str(NOTHING) * (-len(kinds) % BLOCK)
    return [int(filled[k: k + BLOCK]) for k in range(0, len(filled), BLOCK)]


def cheapest_edits(kinds: str, state: int = START, after: int = 0, last: bool = True) -> tuple[list[str], int, int]:
    """Edits before and at each message, those at the end, their cost and the state reached.

    ``kinds`` has one digit per message. ``after`` is the number of the cost vector behind the last one.
    """
    tables, blocks = block_tables(), _blocks(kinds)
    behind, cost = [after], 0
    for block in reversed(blocks):
        cost += int(tables.adds[behind[-1], block])
        behind.append(int(tables.leads[behind[-1], block]))
    cost += tables.vectors[behind.pop()][state]
    edits = []
    for block in blocks:
        some, state = _open_block(behind.pop(), state, block)
        edits.extend(some)
    if last:
        edits.append("I" * (END[state] // INSERT))
    return edits, cost - (0 if last else tables.vectors[after][state]), state


def _summary(kinds: str) -> bytes:
    """For each cost vector behind a part: the vector before it and, from each state, the state after it."""
    tables, blocks = block_tables(), _blocks(kinds)
    out = np.zeros((len(tables.vectors), 5), np.uint8)
    behind = [np.arange(len(out))]
    for block in reversed(blocks):
        behind.append(tables.leads[behind[-1], block])
    out[:, 0] = behind.pop()
    for row, vectors in enumerate(zip(*reversed(behind), strict=True)):
        for state in range(4):
            out[row, 1 + state] = functools.reduce(lambda s, x: _open_block(int(x[0]), s, x[1])[1], zip(vectors, blocks, strict=True), state)
    return out.tobytes()


def _linked(summaries: list[bytes]) -> list[tuple[int, int]]:
    """The state before and the cost vector behind each part of one conversation."""
    tables = [np.frombuffer(s, np.uint8).reshape(-1, 5) for s in summaries]
    behind = [0]
    for table in reversed(tables[1:]):
        behind.append(int(table[behind[-1], 0]))
    state, out = START, []
    for table, vector in zip(tables, reversed(behind), strict=True):
        out.append((state, vector))
        state = int(table[vector, 1 + state])
    return out


def _repaired(kinds: str, edits: list[str], state: int) -> list[int]:
    """A number for each message of a repaired part.

    4 x the place of an old one, plus 1 or 2 if it becomes a user's or an assistant's; -1 or -2 for a
    new message of theirs.
    """
    out = []
    for at, letters in enumerate(edits):
        for letter in letters:
            if letter == "D":
                continue
            if letter == "K":
                out.append(4 * at)
                state = KEPT[int(kinds[at]) // 2][state]
                continue
            state = FILLED[state]
            who = 1 if state == USER else 2
            out.append(-who if letter == "I" else 4 * at + who)
    return out


def _kind(role: Column, text: Column, repeated: Column) -> tuple[Column, Column]:
    """The first fault of a message (null if it has none) and its kind."""
    body = F.rtrim(text, F.lit(BLANKS))
    fault = (F.when(body == "", "blank").when(repeated, "duplicate")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.substring(role, 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 2).when(initial == "a", 4).otherwise(6)
    return fault, F.when(fault.isin("blank", "duplicate"), GONE).otherwise(place + F.when(fault == "truncated", 1).otherwise(0))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Repaired conversations, one row per ``conversation`` and part.

    A part holds the messages of ``PART_TURNS`` turn numbers, so most conversations have one. Messages are
    ordered by turn (nulls first), then role and text. Null roles and texts count as one space. Roles are
    told by their initial; those of other roles than system, user and assistant are never kept. Repeated
    rows are duplicates; a null conversation is one like others; no rows give no rows.

    Columns: ``conversation``, ``part`` (ascending), ``turns`` (distinct turn numbers), ``first_turn``, ``last_turn``,
    ``blank``, ``duplicate``, ``truncated`` (messages by their first fault), ``illegal`` (neighbours in an order that no
    sound conversation has, counted at the latter), ``edits`` (K keep, D delete, I insert an empty message, R change the
    role, in order), ``cost`` and ``messages`` (role, text), the repaired part.

    The costs are 3 for a deletion, 2 for an insertion or a change of role and 1 for a truncated message
    that stays. Blank and duplicate messages are always deleted. Of equally cheap repairs the one whose
    edits come first alphabetically is taken.
    """
    part = F.coalesce(F.floor(F.col(turn) / PART_TURNS), F.lit(-(2**62)))
    rows = turns.select(F.struct(F.col(conversation).alias("id")).alias("conv"), part.alias("part"), F.col(turn).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    long = rows.groupBy("conv").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi").select("conv")
    long = materialize(long, "long-conversations")
    spread = (rows.join(broadcast_if_small(long), "conv", "left_semi").groupBy("conv", "role", "text")
              .agg(F.min("part").alias("first"), F.max("part").alias("hi")).where("first < hi").drop("hi"))
    rows = rows.join(broadcast_if_small(materialize(spread, "repeated-messages")), ["conv", "role", "text"], "left")

    ordered = Window.partitionBy("conv", "part").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv", "part", "role", "text").orderBy("turn")
    repeated = (F.row_number().over(same) > 1) | F.coalesce(F.col("first") < F.col("part"), F.lit(False))
    rows = rows.withColumn("repeated", repeated)
    fault, kind = _kind(F.col("role"), F.col("text"), F.col("repeated"))
    rows = rows.select("conv", "part", "turn", "role", "text", fault.alias("fault"), kind.alias("kind"), F.row_number().over(ordered).alias("at"),
                       F.concat(F.lag(F.substring("role", 1, 1)).over(ordered), F.substring("role", 1, 1)).alias("pair"))
    pair_is_wrong = lambda pair: (~pair.isin("su", "ua", "au")).cast("long")
    parts = rows.groupBy("conv", "part").agg(
        F.size(F.collect_set("turn")).cast("long").alias("turns"), F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.coalesce(F.sum(pair_is_wrong(F.col("pair"))), F.lit(0)).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("at", "kind", "role", "text"))).alias("old"))
    parts = parts.withColumn("kinds", F.array_join(F.transform("old", lambda m: m["kind"].cast("string")), ""))
    return _solve(parts, long, pair_is_wrong).select(F.col("conv.id").alias(conversation), "part", "turns", "first_turn", "last_turn", "blank",
                                                     "duplicate", "truncated", "illegal", "edits", "cost", "messages")


def report_conversations(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repaired`` (from :func:`repair_conversations`).

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` and ``cost`` are summed; ``audit`` joins the edits, and ``repaired_sha256`` is the digest of all lines
    ``role:text``. Parts are read one after the other, so only a conversation's edits are held at once.
    """
    sums = ["blank", "duplicate", "truncated", "illegal", "cost", "turns"]
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    rows = repaired.select(F.col(conversation).alias("id"), "part", "first_turn", "last_turn", *sums, "edits",
                           F.when(F.size("messages") > 0, lines).alias("lines"))
    key = repaired.schema[conversation].dataType.simpleString()
    counts = [c for c in sums if c != "turns"]
    schema = f"id {key}, gaps long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names = ["gaps", *counts, "audit", "repaired_sha256"]
        out = pa.schema([first.schema.field("id"), *((n, pa.int64()) for n in names[:-2]), *((n, pa.string()) for n in names[-2:])])
        parts = (row for batch in itertools.chain([first], batches) for row in batch.to_pylist())
        done = []
        for name, some in itertools.groupby(parts, lambda row: row["id"]):
            total, edits, digest, begun, turns = dict.fromkeys(sums, 0), [], hashlib.sha256(), False, []
            for row in some:
                for c in sums:
                    total[c] += row[c]
                turns += [t for t in (row["first_turn"], row["last_turn"]) if t is not None]
                edits.append(row["edits"])
                if row["lines"] is not None:
                    digest.update(("\n" if begun else "").encode() + row["lines"].encode("utf-8", "replace"))
                    begun = True
            gaps = max(turns) - min(turns) + 1 - total.pop("turns") if turns else 0
            done.append({"id": name, "gaps": gaps, **total, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()})
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist(done, out)
                done = []
        yield pa.RecordBatch.from_pylist(done, out)

    return (rows.repartition("id").sortWithinPartitions("id", "part").mapInArrow(read, schema).withColumnRenamed("id", conversation))


def _solve(parts: DataFrame, long: DataFrame, pair_is_wrong) -> DataFrame:
    """``parts`` with their edits, cost and repaired messages; ``long`` lists conversations of several parts."""

    @F.pandas_udf("binary")
    def summary(kinds: pd.Series) -> pd.Series:
        return kinds.map(_summary)

    @F.pandas_udf("array<struct<state int, behind int>>")
    def link(summaries: pd.Series) -> pd.Series:
        return summaries.map(lambda some: [{"state": s, "behind": v} for s, v in _linked(list(some))])

    @F.pandas_udf("edits string, cost long, made array<int>")
    def edit(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for kinds, state, behind, last in zip(*batch, strict=True):
                edits, cost, _ = cheapest_edits(kinds, state, behind, last)
                found.append(("".join(edits), cost, _repaired(kinds, edits, state)))
            yield pd.DataFrame(found, columns=["edits", "cost", "made"])

    first, last = F.substring(F.element_at("old", 1)["role"], 1, 1), F.substring(F.element_at("old", -1)["role"], 1, 1)
    ends = parts.join(broadcast_if_small(long), "conv", "left_semi").select(
        "conv", "part", summary("kinds").alias("summary"), first.alias("begins"), last.alias("ends"))
    whole = ends.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "summary", "begins", "ends"))).alias("p"))
    links = whole.select("conv", "p", link("p.summary").alias("link")).select("conv", "p", F.posexplode("link").alias("k", "link")).select(
        "conv", F.col("p")[F.col("k")]["part"].alias("part"), "link.state", "link.behind", (F.col("k") == F.size("p") - 1).alias("last"),
        F.when(F.col("k") > 0, pair_is_wrong(F.concat(F.get("p", F.col("k") - 1)["ends"], F.col("p")[F.col("k")]["begins"]))).otherwise(0).alias("seam"))
    links = materialize(links, "conversation-links")

    message = lambda r, t: F.struct(r.alias("role"), t.alias("text"))
    who = lambda number: F.when(number == 1, "user").otherwise("assistant")
    made = lambda c: F.when(c < 0, message(who(-c), F.lit(""))).otherwise(
        message(F.when(c % 4 == 0, F.get("old", F.floor(c / 4).cast("int"))["role"]).otherwise(who(c % 4)), F.get("old", F.floor(c / 4).cast("int"))["text"]))
    found = edit("kinds", F.coalesce("state", F.lit(START)), F.coalesce("behind", F.lit(0)), F.coalesce("last", F.lit(True)))
    return (parts.join(broadcast_if_small(links), ["conv", "part"], "left").withColumn("found", found)
            .withColumn("illegal", F.col("illegal") + F.coalesce("seam", F.lit(0)))
            .select("*", "found.edits", "found.cost", F.transform("found.made", made).alias("messages")))

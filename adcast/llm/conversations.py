"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, the last one an assistant's. Turns that are blank, repeated,
cut off or out of order are deleted, given another role or completed by an empty
turn. Which edits are cheapest is a shortest path: before each turn, the edits
still to come cost so much from each of the four states a conversation can be in.

These cost vectors are worked out from the last turn to the first. A long
conversation is cut into chunks that Spark works on in parallel; all but the
last start from a speculative vector. Fix-up passes then rerun each chunk from
the vector that its right neighbour really has, until the vectors differ from the
speculative ones only by a constant: from there on, no decision changes. As
vectors are kept relative to their smallest entry, few different ones exist, and
the table below holds them all. The stitched costs then lead from the first turn
to the last through the cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from adcast.session import materialize

#: Turns per chunk, as a power of two.
CHUNK_BITS = 12

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
ROLES = "sua"  # initials of the roles with a place in a conversation
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the conversation ends with so far
#: The only role that an edited or new turn can have after each state.
TURN_AFTER = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
WHITE_SPACE = " \t\n\v\f\r"
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Edits, and the last state, that complete a conversation after its last turn.
COMPLETE = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Kinds of turns: initial (place in ROLES, or 3) + 4 * fault.
SOUND, TRUNCATED, REMOVED = range(3)


class Step(NamedTuple):
    """The cheapest way past a turn."""

    total: int  # with all that follows
    edits: str  # initials
    state: int  # that it leads to
    cost: int   # of the edits alone


def _steps(after: tuple[int, ...], kind: int) -> list[Step]:
    """By state, the cheapest step past a turn of ``kind`` if ``after`` are the costs behind it; of equal ones the ASCII-least."""
    fault, initial = divmod(kind, 4)
    steps = []
    for state in range(4):
        options = []
        for inserted in range(4):
            new, own = TURN_AFTER[state], initial + 1
            edits = [("D", state, DELETE)]
            if fault != REMOVED:
                stays = CUT_OFF * (fault == TRUNCATED)
                edits.append(("R", new, REROLE + stays))
                if own == new or (own, state) == (SYSTEM, EMPTY):
                    edits.append(("K", own, KEEP + stays))
            for edit, to, cost in edits:
                cost += INSERT * inserted
                options.append(Step(cost + after[to], "I" * inserted + edit, to, cost))
            state = new
        steps.append(min(options))
    return steps


def _table() -> tuple[list[list[list[Step]]], list[bytes]]:
    """Steps by cost vector and kind, and by kind the vector that each vector leads to. Vector 0 is that of the end."""
    vectors, steps, leads = [tuple(INSERT * len(COMPLETE[s]) for s in range(4))], [], []
    for vector in vectors:  # grows on the way
        steps.append([_steps(vector, kind) for kind in range(12)])
        leads.append([])
        for options in steps[-1]:
            low = min(o.total for o in options)
            before = tuple(o.total - low for o in options)
            if before not in vectors:
                vectors.append(before)
            leads[-1].append(vectors.index(before))
    return steps, [bytes(row) for row in zip(*leads)]


STEPS, LEADS = _table()


def backward(kinds: bytes, behind: int = 0, speculative: bytes = b"") -> bytes:
    """The number of the cost vector behind each turn, if that behind the last is ``behind``.

    With ``speculative`` vectors of an earlier run, only what differs from them is worked out.
    """
    costs = bytearray(speculative or len(kinds))
    for i in range(len(kinds) - 1, -1, -1):
        if speculative and costs[i] == behind:
            break
        costs[i] = behind
        behind = LEADS[kinds[i]][behind]
    return bytes(costs)


def trace(kinds: bytes, costs: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits."""
    state, total, audit = EMPTY, 0, []
    for kind, behind in zip(kinds, costs):
        _, edits, state, cost = STEPS[behind][kind][state]
        audit.append(edits)
        total += cost
    return total + INSERT * len(COMPLETE[state]), "".join(audit) + COMPLETE[state]


def stitch(chunks: list[tuple[bytes, bytes]]) -> tuple[int, str]:
    """Cost and audit of a conversation from its chunks' kinds and speculative costs, in order."""
    behind, fixed = 0, []
    for kinds, speculative in reversed(chunks):
        fixed.append(backward(kinds, behind, speculative))
        behind = LEADS[kinds[0]][fixed[-1][0]]
    return trace(b"".join(kinds for kinds, _ in chunks), b"".join(reversed(fixed)))


@F.pandas_udf(BinaryType())
def _speculate(kinds: pd.Series) -> pd.Series:
    return kinds.map(lambda k: backward(bytes(k)))


@F.pandas_udf(StructType().add("illegal", "long").add("cost", "long").add("audit", "string"))
def _stitch(kinds: pd.Series, costs: pd.Series) -> pd.DataFrame:
    rows = []
    for own, speculative in zip(kinds, costs):
        initials = np.frombuffer(b"".join(own), np.uint8) % 4
        pairs = initials[:-1] * 4 + initials[1:]
        legal = [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")]
        rows.append((np.count_nonzero(~np.isin(pairs, legal)), *stitch(list(zip(own, speculative)))))
    return pd.DataFrame(rows, columns=["illegal", "cost", "audit"])


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, list[Column]]:
    """The needed columns as (id, turn, role, text), and their order."""
    named = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                         *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    return named, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def audit_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """One row per conversation: (id, gaps, blank, duplicate, truncated, illegal, cost, audit).

    Turns stand in the order of ``turn_col``, nulls first, equal ones by role and
    text. ``gaps`` counts missing turn numbers. A turn's first fault counts:
    ``blank``; ``duplicate``, with role and text of an earlier turn; ``truncated``,
    without a full stop, exclamation or question mark at its end. ``illegal``
    counts neighbours whose roles can't follow each other. ``audit`` has the
    initials of the cheapest edits in order (Delete, Insert, Keep, Rerole), and
    ``cost`` their sum. Null roles and texts count as empty, null ids as one
    conversation; other columns are ignored, and without turns there are no rows.
    """
    rows, order = _in_order(turns, id_col, turn_col, role_col, text_col)
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    initial = F.position(F.substring("role", 1, 1), F.lit(ROLES)) - 1
    # The row number lets equal turns of one conversation go to different tasks.
    marked = (rows.withColumn("row", F.monotonically_increasing_id()).orderBy(F.col("id").asc_nulls_first(), *order, "row")
              .select("id", "turn", "role", F.md5("text").alias("digest"), (last == "").alias("blank"),
                      (~last.isin(".", "!", "?")).alias("open"), F.monotonically_increasing_id().alias("place"),
                      F.when((F.col("role") == "") | (initial < 0), 3).otherwise(initial).alias("initial")))
    marked = materialize(marked, turns.sparkSession, "marked-turns")
    first = (marked.where("not blank").groupBy("id", "role", "digest").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = (F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated"))
    number = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNull(), SOUND).otherwise(REMOVED)
    judged = (marked.join(first, "place", "left").withColumn("fault", fault)
              .select("id", "turn", "fault", "place", (F.col("initial") + 4 * number).alias("kind")))

    one_byte = F.transform(F.array_sort(F.collect_list(F.struct("place", "kind"))), lambda t: F.lpad(F.hex(t["kind"]), 2, "0"))
    counts = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    # Turns lie in order over the numbered places, so equal leading bits make a chunk of neighbours.
    chunks = (judged.groupBy("id", F.shiftright("place", chunk_bits).alias("chunk"))
              .agg(F.unhex(F.array_join(one_byte, "")).alias("kinds"), F.collect_set("turn").alias("turns"), *counts)
              .withColumn("costs", _speculate("kinds")))
    chunks = chunks.select("id", F.struct("chunk", "kinds", "costs").alias("part"), F.array_min("turns").alias("low"),
                           F.array_max("turns").alias("high"), F.size("turns").alias("n"), *[F.col(f) for f in ("blank", "duplicate", "truncated")])
    # A conversation's kinds and costs take two bytes a turn, like the audit that it gets.
    parts = chunks.groupBy("id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.array_sort(F.collect_list(F.struct("low", "high", "n"))).alias("spans"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    spans = F.filter("spans", lambda s: s["n"] > 0)
    # A turn number that continues in the next chunk is counted once.
    distinct = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("high")), lambda seen, s: F.struct(
        (seen["n"] + s["n"] - F.when(seen["high"] == s["low"], 1).otherwise(0)).alias("n"), s["high"].cast("long").alias("high")))["n"]
    gaps = F.coalesce(F.array_max(spans["high"]) - F.array_min(spans["low"]) + 1 - distinct, F.lit(0)).cast("long")
    found = parts.withColumn("gaps", gaps).withColumn("found", _stitch(F.col("parts.kinds"), F.col("parts.costs")))
    found = found.select(F.col("id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit")
    return materialize(found, turns.sparkSession, "conversation-audits")


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """(id, edit, role, text) of every turn that stays or is new; each conversation starts with (id, "", None, None)."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(batch["id"], batch["audit"], batch["role"], batch["text"])

    stream = rows()
    for key, audit, _, _ in stream:
        yield key, "", None, None
        state = EMPTY
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(stream)[2:]
            if edit == "D":
                continue
            state = ROLES.index(role[0]) + 1 if edit == "K" else TURN_AFTER[state]
            yield key, edit, role if edit == "K" else NAMES[state], text


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    place, rows = 0, []
    for key, edit, role, text in _repair(batches):
        place = place + 1 if edit else -1
        if edit:
            rows.append((key, place, edit, role, text))
        if len(rows) >= 1000:
            yield pd.DataFrame(rows, columns=["id", "place", "edit", "role", "text"])
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["id", "place", "edit", "role", "text"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, digests = [], []
    for key, turns in groupby(_repair(batches), key=lambda row: row[0]):
        next(turns)
        digest, between = hashlib.sha256(), b""
        for _, _, role, text in turns:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        ids.append(key)
        digests.append(digest.hexdigest())
        if len(ids) >= 10_000:
            yield pd.DataFrame({"id": ids, "repaired_sha256": digests})
            ids, digests = [], []
    if ids:
        yield pd.DataFrame({"id": ids, "repaired_sha256": digests})


def _with_audits(turns: DataFrame, audits: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each conversation's audit followed by its turns in order, as text but for the order."""
    rows, order = _in_order(turns, *columns)
    audit = audits.select(F.col(columns[0]).alias("id"), F.lit(0).alias("kind"), "audit",
                          *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text")])
    both = audit.unionByName(rows.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    return (both.withColumn("id", F.col("id").cast("string")).repartition("id")
            .sortWithinPartitions("id", "kind", *order).select("id", "audit", "role", "text"))


def repaired_turns(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The turns that ``audits`` leave or add: (id, place from 0, edit, role, text). Deleted conversations have no rows."""
    rows = _with_audits(turns, audits, (id_col, turn_col, role_col, text_col)).mapInPandas(
        _turns, "id string, place long, edit string, role string, text string")
    return rows.select(F.col("id").cast(turns.schema[id_col].dataType).alias(id_col), "place", "edit", "role", "text")


def repaired_digests(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text") -> DataFrame:
    """(id, repaired_sha256): SHA-256 of each repaired conversation as ``role:text`` lines.

    A digest can only be taken in order, so the turns of a conversation stream
    through one task; no more than a batch of them is held.
    """
    rows = _with_audits(turns, audits, (id_col, turn_col, role_col, text_col)).mapInPandas(_digests, "id string, repaired_sha256 string")
    return rows.select(F.col("id").cast(turns.schema[id_col].dataType).alias(id_col), "repaired_sha256")

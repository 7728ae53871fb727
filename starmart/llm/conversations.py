"""Repair of damaged conversations with the fewest and cheapest edits.

A repaired conversation may open with a system message, then users and
assistants take turns and an assistant has the last word. Messages that are
blank or repeated must go; the rest is kept, given another role or deleted, and
empty messages are put in where a turn is missing.

Method: iterative-deepening A*. The edits of a conversation are searched depth
first, in ASCII order of their letters, under a bound on their cost that rises
until a list of edits is accepted. States that failed are remembered with the
cost that was left to them. So the first accepted list is the cheapest, and
of equally cheap ones the first in ASCII order.

Conversations pass through the tasks message by message. A task holds a few
bytes for each message of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.common import cut_lineage, whole_text

SPACE = " \t\n\v\f\r"

# What each edit costs: delete, insert, keep, give another role. Truncated messages that stay add one.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}

# Where a repaired conversation can stand, and where the initial of the next message's role leads.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (NOTHING, ASSISTANT)

# Longer conversations are searched in stretches of so many messages.
STRETCH = 100


class Message(NamedTuple):
    """What the search needs to know of a message."""

    initial: str
    faulty: bool
    truncated: bool


def wanted(state: int) -> int:
    """The state after a message by whoever's turn it is."""
    return ASSISTANT if state == USER else USER


def least_costs(messages: list[Message], ends: Collection[int]) -> list[list[int]]:
    """What is left to pay at least, by the next message's place and the state there.

    Faulty messages must be deleted. Of those that stay, neighbours that can't
    follow one another need an edit at one of them or between them, so a run of
    such pairs needs one edit for every two. To end before anyone's turn, all but
    an opening system message (and messages without a role) must be deleted.
    """
    if not {USER, ASSISTANT} & set(ends):
        gone = [0, *accumulate(COSTS["D"] * (m.faulty or m.initial != "") for m in reversed(messages))]
        opening = COSTS["D"] * (SYSTEM in ends)
        return [[max(cost - opening * (state == NOTHING), 0) for state in range(4)] for cost in reversed(gone)]
    after = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    fits = [state in ends for state in range(4)]  # whether what comes next can follow a state
    sure = edits = run = 0
    costs = [[2 * (not fit) for fit in fits]]
    for message in reversed(messages):
        if message.faulty:
            sure += COSTS["D"]
        else:
            sure += message.truncated
            if message.initial and not (message.initial in after and fits[after[message.initial]]):
                run += 1
            else:
                edits, run = edits + (run + 1) // 2, 0
            fits = [not message.initial or (state, message.initial) in NEXT for state in range(4)]
        costs.append([sure + 2 * (edits + (run + 1 + (not fit)) // 2) for fit in fits])
    return costs[::-1]


def search(messages: list[Message], start: int, ends: Collection[int]) -> tuple[int, str]:
    """The cost and letters of the cheapest edits that lead from one state to one of others, by iterative-deepening A*."""
    least = least_costs(messages, ends)
    bound = least[0][start]
    while True:
        failed: dict[tuple[int, int], int] = {}
        over: list[int] = []
        edits: list[str] = []
        stack = [(0, start, 0, 0, "")]
        while stack:
            place, state, cost, depth, edit = stack.pop()
            if cost + least[place][state] > bound:
                over.append(cost + least[place][state])
                continue
            if failed.get((place, state), -1) >= bound - cost:
                continue
            failed[place, state] = bound - cost  # true once its edits are tried, and if they succeed the search ends
            edits[depth:] = edit
            if place == len(messages):
                if state in ends:
                    return cost, "".join(edits)
                moves = [("I", place, wanted(state), 0)]
            else:
                message = messages[place]
                moves = [("D", place + 1, state, 0), ("I", place, wanted(state), 0)]
                if not message.faulty:
                    kept = NEXT.get((state, message.initial)) if message.initial else state
                    moves += [("K", place + 1, kept, message.truncated)] * (kept is not None)
                    moves += [("R", place + 1, wanted(state), message.truncated)]
            stack += [(to, after, cost + COSTS[letter] + more, depth + len(edit), letter) for letter, to, after, more in reversed(moves)]
        bound = min(over)


def can_reach(messages: list[Message], start: int, end: int) -> bool:
    if end == SYSTEM and start == NOTHING:
        return any(m.initial == "s" and not m.faulty for m in messages)
    return end in (start, USER, ASSISTANT)


def cheapest_edits(messages: list[Message], stretch: int = STRETCH) -> tuple[int, str]:
    """The cost and letters of a conversation's cheapest edits; of equally cheap ones the first in ASCII order.

    Each stretch is searched from every state that the ones before it can end
    in to every state, so time grows with the number of messages.
    """
    best = {NOTHING: (0, "")}
    for at in range(0, len(messages), stretch):
        part, last = messages[at : at + stretch], at + stretch >= len(messages)
        found: dict[int, tuple[int, str]] = {}
        for start, (cost, edits) in best.items():
            for ends in [COMPLETE] if last else [(end,) for end in range(4) if can_reach(part, start, end)]:
                more, letters = search(part, start, ends)
                way = cost + more, edits + letters
                found[ends[0]] = min(found.get(ends[0], way), way)
        best = found
    return best[NOTHING]


def in_order(frame: DataFrame, *order: str) -> DataFrame:
    """All rows of a conversation in one partition, one conversation after another."""
    return frame.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and rows, read as they are asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def as_batches(rows: Iterable[tuple], schema: StructType, most_chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size."""
    arrow, held, chars = to_arrow_schema(schema), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*held), arrow)], schema=arrow)

    for row in rows:
        held.append(row)
        chars += 100 + sum(len(value) for value in row if isinstance(value, str))
        if chars > most_chars:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def messages_of(rows: DataFrame) -> DataFrame:
    role: Column = F.coalesce("role", F.lit(" "))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), whole_text().alias("text"))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not used. Messages are taken by turn, missing turns first; those of one turn by
    role and text. A missing text is empty, a missing role is none of the legal
    ones, and rows without an id are one conversation. Returns per conversation:

    * ``gaps``: turns missing between the first and the last
    * ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` (no
      full stop, exclamation or question mark at the end): messages by their first fault
    * ``illegal``: neighbours whose roles can't follow one another
    * ``cost`` and ``audit``: of the repair, with a letter for each edit (delete,
      insert, keep, role changed)
    """
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(f"{counts}, audit string").fields])
    kinds: dict[tuple, Message] = {}  # messages that the search can't tell apart share one object

    def plan(conv_id: object, conversation: Iterator[tuple]) -> tuple:
        messages: list[Message] = []
        seen: set[bytes] = set()
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        turns, first, last, illegal = 0, None, None, 0
        for _, turn, role, text in conversation:
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            known = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            said = text.rstrip(SPACE)
            fault = "blank" if not said else "duplicate" if known in seen else "truncated" if said[-1] not in ".!?" else None
            seen.add(known)
            if fault:
                faults[fault] += 1
            key = role[:1], fault in ("blank", "duplicate"), fault == "truncated"
            illegal += bool(messages) and messages[-1].initial + key[0] not in ("su", "ua", "au")
            messages.append(kinds.setdefault(key, Message(*key)))
        gaps = last - first + 1 - turns if turns else 0
        return conv_id, gaps, *faults.values(), illegal, *cheapest_edits(messages)

    work = lambda batches: as_batches((plan(*conversation) for conversation in rows_of(batches)), schema)
    return in_order(messages_of(rows), "turn", "role", "text").mapInArrow(work, schema)


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    ``plans`` is what `plan_repairs` returned for the same rows. All messages of a
    conversation are in one partition, in their order.
    """
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL("place long, role string, text string, edit string").fields])
    roles = {USER: "user", ASSISTANT: "assistant"}

    def repair(conv_id: object, conversation: Iterator[tuple]) -> Iterator[tuple]:
        audit, state, place = next(conversation)[-1], NOTHING, 0
        for edit in audit:
            role, text = next(conversation)[-2:] if edit != "I" else ("", "")
            if edit == "D":
                continue
            if edit == "K":
                state = NEXT[state, role[0]] if role else state
            else:
                state = wanted(state)
                role = roles[state]
            yield conv_id, place, role, text, edit
            place += 1

    work = lambda batches: as_batches((row for conversation in rows_of(batches) for row in repair(*conversation)), schema)
    audits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return in_order(audits.union(messages_of(rows).select("conv_id", F.lit(1), "turn", "role", "text")), "part", "turn", "role", "text").mapInArrow(work, schema)


def text_digests(messages: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation as lines of ``role:text``, for messages in the order that `apply_repairs` leaves them in."""
    schema = StructType([messages.schema["conv_id"]]).add("sha256", "string")

    def digest(conv_id: object, conversation: Iterator[tuple]) -> tuple:
        total = hashlib.sha256()
        for number, (_, role, text) in enumerate(conversation):
            line = f"{role}:{text}"
            total.update((f"\n{line}" if number else line).encode())
        return conv_id, total.hexdigest()

    work = lambda batches: as_batches((digest(*conversation) for conversation in rows_of(batches)), schema)
    return messages.select("conv_id", "role", "text").mapInArrow(work, schema)


def repair_summaries(rows: DataFrame) -> DataFrame:
    """What `plan_repairs` returns, with ``repaired_sha256``: the digest of the repaired conversation."""
    plans = cut_lineage(plan_repairs(rows))
    digests = text_digests(apply_repairs(rows, plans)).select(F.col("conv_id").alias("id"), F.col("sha256").alias("repaired_sha256"))
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))

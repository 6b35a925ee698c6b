"""Repair of conversations by the cheapest edits that restore their order of speakers.

A repaired conversation alternates between user and assistant, begins with the user, after one
system turn at most, and ends with the assistant. The possible edits of a conversation form a
lattice: a node is the number of turns read and the last speaker written. Two searches, one
from each end, meet in the middle. Among all cheapest ways through, the one whose letters
come first in the alphabet is taken.

The search needs one letter for each turn, which says who speaks and what is wrong. Texts stay
out of it: they are joined to the turns that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staryard.llm.numbering import group_key, number_rows
from staryard.llm.scratch import staged

# One letter for each turn: its speaker (system, user, assistant, other) and its fault.
SPEAKERS = "sua"
CLEAN, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "0123", "4567"
CODES = CLEAN + TRUNCATED + BLANK + DUPLICATE
LEGAL = ("su", "ua", "au")

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
# Turns whose letters are put together at once, and the longest conversation whose repair a task remembers.
BLOCK = 4096
KNOWN_TURNS = 64

# What was written last: nothing, or a speaker. Who may follow each, and what may come before.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_AFTER = {(_START, 0): _SYSTEM, (_START, 1): _USER, (_SYSTEM, 1): _USER, (_ASSISTANT, 1): _USER, (_USER, 2): _ASSISTANT}
_WHITE_SPACE = " \t\n\v\f\r"
_TURN = "group string, position long, place long, edit string, new_role string"


class Repair(NamedTuple):
    """``conversations`` has one row for each conversation, ``turns`` the repaired turns."""
    conversations: DataFrame
    turns: DataFrame


def _steps(code: int, last: int) -> list[tuple[str, int, int]]:
    """The edits that read a turn after ``last``: letter, cost and what is then written last."""
    found, fault, speaker = [(DELETE, DELETE_COST, last)], code // 4, code % 4
    if fault < 2:
        if (last, speaker) in _AFTER:
            found.append((KEEP, TRUNCATED_COST * fault, _AFTER[last, speaker]))
        found.append((REROLE, REROLE_COST + TRUNCATED_COST * fault, _NEXT[last]))
    return found


# Edges of the lattice by code and state: onwards, and back from the state they lead to.
_ONWARDS = [[_steps(code, last) for last in range(4)] for code in range(16)]
_BACK = [[[(letter, cost, last) for last in range(4) for letter, cost, then in _ONWARDS[code][last] if then == state]
          for state in range(4)] for code in range(16)]
_INSERT_BACK = [[last for last in range(4) if _NEXT[last] == state] for state in range(4)]


def cheapest_edits(codes: str) -> tuple[str, int]:
    """The letters and the cost of the cheapest edits; of equally cheap ones, the first in the alphabet.

    Time and memory grow in line with the number of turns.
    """
    turns = [CODES.index(code) for code in codes]
    last_turn = len(turns)
    count = 4 * (last_turn + 1)

    def onwards(node: int) -> Iterator[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        yield INSERT, INSERT_COST, 4 * at + _NEXT[state]
        if at < last_turn:
            for letter, cost, then in _ONWARDS[turns[at]][state]:
                yield letter, cost, 4 * at + 4 + then

    def back(node: int) -> Iterator[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        for last in _INSERT_BACK[state]:
            yield INSERT, INSERT_COST, 4 * at + last
        if at:
            for letter, cost, last in _BACK[turns[at - 1]][state]:
                yield letter, cost, 4 * at - 4 + last

    far = 1 << 40
    ends = (count - 4 + _START, count - 4 + _ASSISTANT)
    # Each side: its heap of cost * count + node, the costs found, and its edges.
    sides = [([0], [0] + [far] * (count - 1), onwards), (sorted(ends), [far] * count, back)]
    for node in ends:
        sides[1][1][node] = 0
    best = sides[0][1][ends[0]] + sides[1][1][0]
    tops = [0, 0]
    while sum(tops) <= best:
        heap, costs, edges = side = sides[tops[0] > tops[1]]
        other = sides[side is sides[0]][1]
        cost, node = divmod(heappop(heap), count)
        if cost == costs[node]:
            for _, more, then in edges(node):
                if cost + more < costs[then]:
                    costs[then] = cost + more
                    heappush(heap, (cost + more) * count + then)
                    best = min(best, cost + more + other[then])
            best = min(best, cost + other[node])
        tops[side is sides[1]] = heap[0] // count if heap else far

    # Costs below a side's top are final. Every cheapest way leaves the forward side's final nodes for the reverse side's.
    (_, reached, _), (_, left, _) = sides

    def crosses(node: int) -> bool:
        return (node in ends and reached[node] == best) or any(
            left[then] < tops[1] and reached[node] + cost + left[then] == best for _, cost, then in onwards(node))
    cheapest = {node for node in range(count) if reached[node] < tops[0] and crosses(node)}
    waiting = list(cheapest)
    while waiting:
        node = waiting.pop()
        for _, cost, before in back(node):
            if before not in cheapest and reached[before] + cost == reached[node]:
                cheapest.add(before)
                waiting.append(before)
    letters, node, spent = [], 0, 0
    while not (node in ends and spent == best):
        letter, cost, node = min(
            (letter, cost, then) for letter, cost, then in onwards(node)
            if (left[then] < tops[1] and spent + cost + left[then] == best)
            or (then in cheapest and spent + cost == reached[then]))
        letters.append(letter)
        spent += cost
    return "".join(letters), best


_known_edits = lru_cache(maxsize=50_000)(cheapest_edits)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(_known_edits if len(codes) <= KNOWN_TURNS else cheapest_edits)(codes) for codes in batch.column("codes").to_pylist()]
        yield pa.record_batch([batch.column("group"), batch.column("codes"), pa.array([audit for audit, _ in found], pa.string()),
                               pa.array([cost for _, cost in found], pa.int64())], names=["group", "codes", "audit", "cost"])


def _written_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each audit leaves or adds, with their new speakers."""
    for batch in batches:
        for group, codes, audit in zip(*(batch.column(name).to_pylist() for name in ("group", "codes", "audit"))):
            edits = np.frombuffer(audit.encode(), dtype=np.uint8)
            read = np.cumsum(edits != ord(INSERT)) - 1
            written = edits != ord(DELETE)
            edits, read = edits[written], read[written]
            if not len(edits):
                continue
            position = np.arange(len(edits))
            after_system = edits[0] == ord(KEEP) and codes[read[0]] in "sS"
            user = (position - after_system) % 2 == 0
            yield pa.record_batch([
                pa.array([group] * len(edits), pa.string()), pa.array(position, pa.int64()),
                pa.array(read, pa.int64(), mask=edits == ord(INSERT)), pa.array(list(edits.tobytes().decode()), pa.string()),
                pa.array(np.where(user, "user", "assistant").astype(object), pa.string(), mask=edits == ord(KEEP))],
                names=["group", "position", "place", "edit", "new_role"])


def _joined_letters(rows: DataFrame, keys: list[str], place: str, letters: str) -> DataFrame:
    inside = F.array_sort(F.collect_list(F.struct(F.col(place).alias("place"), F.col(letters).alias("letters"))))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(inside, lambda x: x["letters"]), "").alias("codes"))


def _letter(first: Column) -> Column:
    """The code letter of a turn; ``first`` is the place where its speaker and text come up first."""
    speaker = F.coalesce(F.nullif(F.instr(F.lit(SPEAKERS), F.substring("role", 1, 1)), F.lit(0)), F.lit(4))
    speaker = F.when(F.col("role") == "", 4).otherwise(speaker)
    fault = (F.when(F.col("ending").isNull(), 2).when(first < F.col("place"), 3)
             .when(F.col("ending").isin(".", "!", "?"), 0).otherwise(1))
    return F.substring(F.lit(CODES), fault * 4 + speaker, F.lit(1))


def repair_conversations(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> Repair:
    """Find faulty turns, and the cheapest edits that make each conversation a proper one.

    A turn is blank (white space only), a duplicate (speaker and text came up before), truncated
    (doesn't end in ``.``, ``!`` or ``?``), or sound. Keeping a turn (K) costs 0 and giving it to the
    user or the assistant (R) 1; each costs 5 more if it is truncated. Deleting (D) costs 2 and is
    the only way for blank and duplicate turns. Inserting an empty turn (I) costs 5.

    ``conversations`` has ``conversation_column``, the counts ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` (neighbours that may not follow each other), ``cost``, and ``audit``, the edits' letters in
    order. ``turns`` has ``conversation_column``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    Turns are ordered by number, NULL first; those of one number by speaker and a hash of their text. A NULL speaker counts
    as an unknown one, a NULL text as blank. Turns with a NULL conversation form one together.
    Other columns are ignored. An empty table gives empty results. Only the letters of a
    conversation, one for each turn, ever come together in one task.
    """
    kind = turns.schema[conversation_column].dataType
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = turns.select(group_key(F.col(conversation_column)).alias("group"), F.col(turn_column).alias("turn"),
                        F.coalesce(F.col(role_column), F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("hash"))
    ending = F.nullif(F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)), F.lit(""))
    placed = staged(number_rows(rows.select("group", "turn", "role", "hash", ending.alias("ending")), "group", ["turn", "role", "hash"])
                    .drop("size"), "turns")
    first = placed.groupBy("group", "role", "hash").agg(F.min("place").alias("first"))
    coded = placed.join(first, ["group", "role", "hash"]).select(
        "group", F.floor(F.col("place") / BLOCK).alias("block"), "place", _letter(F.col("first")).alias("letter"))
    blocks = _joined_letters(coded, ["group", "block"], "place", "letter")
    codes = _joined_letters(blocks, ["group"], "block", "codes")
    found = staged(codes.mapInArrow(_repair, "group string, codes string, audit string, cost long"), "repairs")

    def original(name: str) -> Column:
        return F.when(F.col(name) != "-", F.substring(name, 2, 2**31 - 1)).cast(kind).alias(conversation_column)

    def count(letters: str) -> Column:
        return F.length(F.regexp_replace("codes", f"[^{letters}]", "")).cast("long")
    speakers = F.translate("codes", CODES, CLEAN * 4)
    legal = sum((F.regexp_count(speakers, F.lit(f"{pair[0]}(?={pair[1]})")) for pair in LEGAL), F.lit(0))
    conversations = found.select(
        original("group"), count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        (F.length("codes") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")

    # A turn that stays is the first of its speaker and text, so its text is that of any such row.
    written = found.mapInArrow(_written_turns, _TURN).join(placed.select("group", "place", "role", "hash"), ["group", "place"], "left")
    texts = rows.groupBy("group", "role", "hash").agg(F.first("text").alias("text"))
    repaired = written.join(texts, ["group", "role", "hash"], "left").select(
        original("group"), "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(conversations, repaired)


def text_digests(lines: DataFrame, group: str, order: str, line: str) -> DataFrame:
    """SHA-256 (``digest``, hex) of each group's lines, in order, with line breaks between them.

    Lines pass through one after the other, so a long group needs no more memory than a short one.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("line").to_pylist()):
                if key != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(text.encode())
            yield pa.record_batch([pa.array([k for k, _ in done], pa.string()), pa.array([d for _, d in done], pa.string())], names=["key", "digest"])
        if current is not None:
            yield pa.record_batch([pa.array([current]), pa.array([state.hexdigest()])], names=["key", "digest"])
    kind = lines.schema[group].dataType
    rows = lines.select(group_key(F.col(group)).alias("key"), F.col(order).alias("order"), F.col(line).alias("line"))
    return (rows.repartition("key").sortWithinPartitions("key", "order").mapInArrow(digest, "key string, digest string")
            .select(F.when(F.col("key") != "-", F.substring("key", 2, 2**31 - 1)).cast(kind).alias(group), "digest"))

"""Conversation repair against a plain search over all edits. All conversations here are made up."""

from __future__ import annotations

import hashlib
import random

from staryard.llm import conversation_repair as repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
TURN = "conv_id long, turn long, role string, text string, audit string"


def plain_search(codes):
    """Try every edit of one turn after the other, and keep the best letters for each last speaker."""
    best = {"": (0, "")}

    def insert():
        for _ in range(3):
            for last, (cost, letters) in list(best.items()):
                new = (cost + 5, letters + "I")
                best[NEXT[last]] = min(best.get(NEXT[last], new), new)
    for code in codes:
        insert()
        fault, speaker = divmod(repair.CODES.index(code), 4)
        then = {}
        for last, (cost, letters) in best.items():
            ways = [(cost + 2, letters + "D", last)]
            if fault < 2:
                ways.append((cost + 1 + 5 * fault, letters + "R", NEXT[last]))
                own = "sua-"[speaker]
                if own == NEXT[last] or (own == "s" and last == ""):
                    ways.append((cost + 5 * fault, letters + "K", own))
            for *new, last in ways:
                then[last] = min(then.get(last, tuple(new)), tuple(new))
        best = then
    insert()
    cost, letters = min(best[last] for last in ("", "a") if last in best)
    return letters, cost


def test_cheapest_edits_match_plain_search():
    chooser = random.Random(3)
    for k in range(4000):
        codes = "".join(chooser.choices(repair.CODES if k % 2 else "suaoUA", k=chooser.randrange(14)))
        assert repair.cheapest_edits(codes) == plain_search(codes), codes
    letters, cost = repair.cheapest_edits("ua" * 50_000 + "u")
    assert (len(letters), cost) == (100_001, 2)


def test_repaired_conversations(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK", 2)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
            (2, 5, "user", "Hi!"), (2, 5, "user", "Hi!"), (2, 6, "user", "Same? "), (2, None, "user", None),
            (3, 1, "assistant", "cut of"), (3, 2, None, " \t"), (None, 1, "tool", "One."), (None, 2, "", "Two."),
            (4, 0, "user", "Why?"), (4, 1, "assistant", "So.")]
    frame = spark.createDataFrame([(*row, "kept out") for row in rows], TURN)
    found = repair.repair_conversations(frame)
    summary = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in found.conversations.collect()}
    assert summary == {1: (0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 0, 3, 5, "DKDR"), 3: (1, 0, 1, 1, 4, "DD"),
                       None: (0, 0, 0, 1, 2, "RR"), 4: (0, 0, 0, 0, 0, "KK")}
    turns = {}
    for r in sorted(found.turns.collect(), key=lambda r: r.position):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello. \n"]
    assert turns[2] == ["user:Hi!", "assistant:Same? "] and 3 not in turns
    assert sorted(line[-4:] for line in turns[None]) == ["One.", "Two."]
    lines = found.turns.selectExpr("conv_id", "position", "concat(role, ':', text) line")
    digests = {r.conv_id: r.digest for r in repair.text_digests(lines, "conv_id", "position", "line").collect()}
    assert digests == {conv: hashlib.sha256("\n".join(lines).encode()).hexdigest() for conv, lines in turns.items()}


def test_one_long_conversation_over_many_partitions(spark):
    rows = [(7, k, ("user", "assistant")[k % 2], f"Turn {k}.", "") for k in range(3000)]
    found = repair.repair_conversations(spark.createDataFrame(rows, TURN).repartition(5))
    assert found.conversations.select("illegal", "cost", "audit").collect() == [(0, 0, "K" * 3000)]
    assert [r.text for r in found.turns.orderBy("position").collect()] == [row[3] for row in rows]


def test_no_conversations(spark):
    found = repair.repair_conversations(spark.createDataFrame([], TURN))
    assert found.conversations.count() == found.turns.count() == 0

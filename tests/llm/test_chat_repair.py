"""Conversation repair on turns made up for the tests, against a search of all edits."""

import functools
import hashlib
import random

from candlewick.llm import chat_repair

TURNS = "conv_id long, turn int, role string, text string, place string, fault int"  # the last two clash with own names
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def search(turns):
    """The cheapest repair of ``(role, text, fault)`` turns, found by trying every edit."""
    @functools.cache
    def best(at, last, inserted):
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(cost, letter, rest, out=()):
            found.append((cost + rest[0], letter + rest[1], out + rest[2]))

        for new in set("ua") & set(NEXT[last]) if inserted < 2 else ():
            add(5, "I", best(at, new, inserted + 1), ((NAMES[new], ""),))
        if at < len(turns):
            role, text, fault = turns[at]
            add(2, "D", best(at + 1, last, 0))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                if role[:1] and role[0] in NEXT[last]:
                    add(extra, "K", best(at + 1, role[0], 0), ((role, text),))
                for new in set("ua") & set(NEXT[last]):
                    add(extra + 1, "R", best(at + 1, new, 0), ((NAMES[new], text),))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 0)


def expected(rows):
    seen, judged = set(), []
    for turn, role, text in sorted(((t, *(" " if x is None else x for x in rest)) for t, *rest in rows),
                                   key=lambda r: (r[0] is not None, r[0] or 0, r[1:])):
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, kept = search(tuple(judged))
    numbers = [t for t, _, _ in rows if t is not None]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: sum(j[2] == f for j in judged) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()}


def made_up_conversations():
    draw = random.Random(5)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Well, \n", "so", "", " \t", None, "Ünd?", "Why?  ", "ok "]
    talks = {conv: [(draw.choice([None, *range(12)]) if draw.random() < .1 else 2 * at, draw.choice(roles), draw.choice(texts))
                    for at in range(draw.randrange(1, 14))] for conv in range(150)}
    talks[200] = [(at, ("user", "assistant")[at % 2], f"Word {at}. " * 50) for at in range(301)]
    talks[None] = [(0, "assistant", "Hello."), (0, "assistant", "Hello."), (0, "user", "x" * 100_000)]
    return talks


def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch):
    monkeypatch.setattr(chat_repair, "PIECE", 8)  # so that conversations consist of several pieces
    talks = made_up_conversations()
    rows = [(conv, *row, "x", 7) for conv, turns in talks.items() for row in turns]
    ids = spark.createDataFrame([(conv,) for conv in [*talks, 999, 999]], "conv_id long")
    report = {r.conv_id: r.asDict() for r in chat_repair.repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert len(report) == len(talks) + 1
    for conv, turns in (talks | {999: []}).items():
        assert report[conv] == {"conv_id": conv} | expected(turns)


def test_no_turns_give_no_repairs(spark):
    assert chat_repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_block_tables_hold_the_costs_of_single_steps():
    vectors, step, cost = chat_repair.tables()
    draw = random.Random(1)
    for _ in range(200):
        block, vector = [draw.randrange(chat_repair.SYMBOLS) for _ in range(chat_repair.BLOCK)], draw.randrange(len(vectors))
        number, costs = 0, vectors[vector]
        for symbol in block:
            number = number * chat_repair.SYMBOLS + symbol
        for symbol in reversed(block):
            costs = chat_repair.costs_before(symbol, costs)
        assert tuple(c + cost[number, vector] for c in vectors[step[number, vector]]) == costs

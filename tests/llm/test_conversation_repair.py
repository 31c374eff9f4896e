"""Conversation repair against a plain search over all edits."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from dealcraft.llm.conversation_repair import Repair

BLANK = " \t\n\v\f\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may follow
COLUMNS = "conv_id long, turn long, role string, text string"


def _cheapest(turns):
    """Cost, letters and repaired turns, each state with the cheapest and then first letters."""
    def with_insertions(paths):
        for _ in range(2):
            for state, (cost, letters, out) in list(paths.items()):
                for role in NEXT[state].replace("s", ""):
                    offer = (cost + 5, letters + "I", out + [({"u": "user", "a": "assistant"}[role], "")])
                    paths[role] = min(paths.get(role, offer), offer, key=lambda p: p[:2])
        return paths

    paths = with_insertions({"": (0, "", [])})
    for role, text, fault in turns:
        new = {}

        def offer(state, path):
            new[state] = min(new.get(state, path), path, key=lambda p: p[:2])

        for state, (cost, letters, out) in paths.items():
            offer(state, (cost + 2, letters + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            for to in NEXT[state]:
                if role[:1] == to:
                    offer(to, (cost + extra, letters + "K", out + [(role, text)]))
                elif to != "s":
                    offer(to, (cost + extra + 1, letters + "R", out + [({"u": "user", "a": "assistant"}[to], text)]))
        paths = with_insertions(new)
    return min((p for state, p in paths.items() if state in ("", "a")), key=lambda p: p[:2])


def _expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text, turn))
    out = {}
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: t[:4])
        seen, marked, counts = set(), [], dict(blank=0, duplicate=0, truncated=0)
        for _, _, role, text, _ in turns:
            shown = text.strip(BLANK)
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
            seen.add((role, text))
            marked.append((role, text, fault))
            if fault:
                counts[fault] += 1
        numbers = {t[4] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, audit, repaired = _cheapest(marked)
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        out[conv] = (gaps, *counts.values(), illegal, cost, audit, sha256(lines.encode()).hexdigest())
    return out


def _rows(conversations, longest, seed):
    """Turns made up for the test, with every fault."""
    chance = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(chance.randrange(1, longest)):
            role = chance.choice(["user", "assistant"]) if chance.random() < 0.3 else ("user", "assistant")[turn % 2]
            role = chance.choice(["system", "tool", "", None]) if chance.random() < 0.1 else role
            text = chance.choice(["Yes.", "", " \n", "cut off", None]) if chance.random() < 0.35 else f"Turn {turn}!\n"
            if chance.random() > 0.1:
                number = None if chance.random() < 0.03 else turn
                rows += [(conv, number, role, text)] * (1 + (chance.random() < 0.1))
    return rows


@pytest.fixture
def short_batches(spark):
    """Batches of a few turns, so that conversations fall into many chunks."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, before)


def _report(spark, rows, **more):
    found = Repair(spark.createDataFrame(rows, COLUMNS).repartition(3)).report(**more).collect()
    return {r[0]: tuple(r[1:]) for r in found}


def test_short_conversations_equal_a_plain_search(spark):
    rows = _rows(400, 9, seed=1) + [(None, 1, "user", "Who?"), (None, 2, "assistant", "You.")]
    assert _report(spark, rows) == _expected(rows)


def test_conversations_in_many_chunks(spark, short_batches):
    rows = _rows(6, 150, seed=2)
    assert _report(spark, rows) == _expected(rows)


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes.")]  # made up for the test
    repaired = Repair(spark.createDataFrame(rows, COLUMNS))
    assert [tuple(t) for t in repaired.conversations().first().turns] == [("user", "Still there?"), ("assistant", "Yes.")]
    assert [e.edit for e in repaired.edits().orderBy("spot", "place").collect()] == ["D", "K", "K"]


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    empty = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert _report(spark, []) == {}
    found = Repair(nothing).report(spark.createDataFrame([(7, "a"), (7, "b"), (None, "c")], "conv_id int, audit string")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {7: empty, None: empty}

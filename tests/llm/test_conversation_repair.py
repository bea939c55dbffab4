"""Conversation repair against a search through all edits.  All turns are made up for these tests, faults included."""

import heapq
import random
import re
from collections import defaultdict

import pytest

from cadenza.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"
LEGAL = re.compile(r"(s?(ua)+)?")


def plain_faults(rows):
    """Rows in order with their first fault."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    rows, seen, found = [(t, r or " ", x or " ") for t, r, x in rows], set(), []
    for turn, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((turn, role, text, fault))
    return found


def plain_repair(rows):
    """Cheapest cost and its first audit, by trying all edits in order of cost and audit."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, turns = heapq.heappop(queue)
        if i == len(rows) and LEGAL.fullmatch(roles):
            return cost, audit, turns
        if (i, roles) in done or len(roles) > 2 * len(rows) + 2 or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add((i, roles))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", i, roles + role[0], (*turns, (role, ""))))
        if i < len(rows):
            _, role, text, fault = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles, turns))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                heapq.heappush(queue, (cost, audit + "K", i + 1, roles + role[0], (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2, audit + "R", i + 1, roles + new[0], (*turns, (new, text))))


@pytest.fixture(scope="module")
def conversations():
    draw, found = random.Random(5), {None: [(None, None, None), (1, "user", "Hi.")], 0: [(3, "user", "a.")] * 3}
    for conv in range(1, 250):
        n = draw.randint(1, 6)
        turns = [draw.choice([None, *range(8)]) if conv % 4 == 0 else t + (t > 2) for t in range(n)]
        role = lambda t: draw.choice(["system", "user", "assistant", "tool", None]) if conv % 3 == 0 else ("user", "assistant")[t % 2]
        found[conv] = [(t, role(i), draw.choice(["a.", "b!", "c?\n ", "d", "", " \t", None, "e. f", "ü。"])) for i, t in enumerate(turns)]
    return found


def test_repairs_equal_those_of_a_full_search(spark, conversations):
    rows = [(conv, *row, "x", 0) for conv, turns in conversations.items() for row in turns]
    plans, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7))
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts[r.conv_id].append((r.role, r.text))
    plans = {r.conv_id: r for r in plans.collect()}
    assert set(plans) == set(conversations)
    for conv, turns in conversations.items():
        marked, found = plain_faults(turns), plans[conv]
        cost, audit, repaired_turns = plain_repair(marked)
        assert (found.cost, found.audit) == (cost, audit), marked
        assert texts[conv] == list(repaired_turns)
        faults = [m[3] for m in marked]
        assert (found.blank, found.duplicate, found.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        numbers = {m[0] for m in marked} - {None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))


def test_a_long_conversation(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t}.", None, None) for t in range(3000) if t != 1001]
    plans, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = plans.first()
    assert (found.gaps, found.illegal, found.cost, found.audit) == (1, 1, 2, "K" * 1001 + "I" + "K" * 1998)
    assert repaired.count() == 3000


def test_empty_tables(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert plans.count() == repaired.count() == 0

"""Compares the repair of conversations with a search of all edits; all messages are made up."""

import hashlib
import random
import re

import pytest

from tallyframe.llm import repair

ROWS = "conv_id long, turn long, role string, text string, edit string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(messages, faults):
    """Price, letters and lines of the best edits, from a full table of what can follow."""
    after = {state: (3 * len(tail), tail, tuple(f"{NAMES[c]}:" for c in made)) for state, tail, made in [("", "", ""), ("s", "II", "ua"), ("u", "I", "a"), ("a", "", "")]}
    for (role, text), fault in zip(reversed(messages), reversed(faults)):
        now = {}
        for state in FOLLOWS:
            price, letters, lines = after[state]
            ways = [(price + 4, "D" + letters, lines)]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                kept = role[:1]
                if kept and (kept == FOLLOWS[state] or kept == "s" and not state):
                    price, letters, lines = after[kept]
                    ways.append((price + extra, "K" + letters, (f"{role}:{text}", *lines)))
                price, letters, lines = after[FOLLOWS[state]]
                ways.append((price + extra + 3, "R" + letters, (f"{NAMES[FOLLOWS[state]]}:{text}", *lines)))
            now[state] = min(ways)
        for _ in range(3):
            for state, made in FOLLOWS.items():
                price, letters, lines = now[made]
                now[state] = min(now[state], (price + 3, "I" + letters, (f"{NAMES[made]}:", *lines)))
        after = now
    return after[""]


def expected(messages):
    """The report of one conversation's ``turn, role, text``."""
    messages = sorted(((t, r or "", x or "") for t, r, x in messages), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, faults = set(), []
    for _, role, text in messages:
        filled = re.sub("[\x20\x09-\x0d]", "", text)
        faults.append("blank" if not filled else "duplicate" if (role, text) in seen else None if filled[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = [t for t, _, _ in messages if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    price, letters, lines = cheapest([m[1:] for m in messages], faults)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, price, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made():
    """Conversations of 1 to 60 messages in any disorder, and one without an id."""
    pick = random.Random(9)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "cut off", " ", None, "é?\n"]
    rows = []
    for conv in range(150):
        for _ in range(pick.choice([1, 2, 3, 5, 8, 60])):
            text = pick.choice(texts) if pick.random() < 0.4 else f"{pick.random()}."
            rows.append((conv, pick.choice([None, *range(20)]), pick.choice(roles), text, "clash"))
    return [*rows, (None, 1, "user", "lost", "clash")]


@pytest.mark.parametrize("stretch", [3, 1024])
def test_edits_are_the_cheapest_and_first_of_the_alphabet(spark, monkeypatch, stretch):
    # Short stretches make every conversation a long one, solved over several levels.
    monkeypatch.setattr(repair, "STRETCH", stretch)
    rows = made()
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*range(150), 999, None]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.report(repair.repair(table), ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {conv: expected([r[1:4] for r in rows if r[0] == conv]) for conv in range(150)}


def test_edits_name_the_message_and_its_new_role(spark):
    rows = [(1, 1, "assistant", "Hello.", ""), (1, 2, "assistant", "Hello.", ""), (1, 3, "tool", "Done", "")]
    found = repair.repair(spark.createDataFrame(rows, ROWS)).orderBy("at", "nth").collect()
    assert [(r.edit, r.turn, r.role, r.fault, r.new_role) for r in found] == [
        ("I", None, None, None, "user"), ("K", 1, "assistant", None, "assistant"), ("D", 2, "assistant", "duplicate", None), ("D", 3, "tool", "truncated", None),
    ]
    assert repair.repair(spark.createDataFrame([], ROWS)).count() == 0

"""Conversation repair against a search of all edit scripts; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from linkpulse.llm import audit_trail, conversation_repair

SPACE = " \t\n\x0b\f\r"


def every_script(initials, faults):
    """Least (cost, script) over all scripts, growing whole scripts letter by letter."""
    found, limit = [], [4 * len(initials)]

    def grow(roles, at, cost, script, inserted):
        if cost > limit[0]:
            return
        if at == len(initials) and (not roles or roles[-1] == "a"):
            found.append((cost, script))
            limit[0] = min(limit[0], cost)
        needed = "a" if roles.endswith("u") else "u"
        if inserted < 2:
            grow(roles + needed, at, cost + 3, script + "I", inserted + 1)
        if at < len(initials):
            grow(roles, at + 1, cost + 4, script + "D", 0)
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                grow(roles + needed, at + 1, cost + 3 + more, script + "R", 0)
                if initials[at] == needed or initials[at] == "s" and not roles:
                    grow(roles + initials[at], at + 1, cost + more, script + "K", 0)

    grow("", 0, 0, "", 0)
    return min(found)


@pytest.mark.parametrize("modulus", [audit_trail.MODULUS, 3])
def test_edits_equal_full_search(modulus):
    """Also with so small a modulus that different scripts often have equal hashes."""
    rng = random.Random(11)
    for _ in range(300):
        size = rng.randint(0, 7)
        initials = rng.choices("ssuuuaaax", k=size)
        faults = rng.choices(["", "", "", "blank", "duplicate", "truncated"], k=size)
        whole = audit_trail.cheapest_scripts(initials, faults, modulus=modulus)
        best = min(whole[end] for end in (audit_trail.EMPTY, audit_trail.PAIR) if end in whole)
        assert best == every_script(initials, faults), (initials, faults)
        cut = rng.randint(0, size)
        ways = [{start: audit_trail.cheapest_scripts(initials[part], faults[part], start) for start in range(4)}
                for part in (slice(cut), slice(cut, None))]
        cost, parts = audit_trail.join_scripts(ways)
        assert (cost, "".join(script for _, script in parts)) == best


def plain_audit(turns):
    """One conversation's expected row, from rows (turn, role, text)."""
    turns = sorted(((turn, *[" " if value is None else value for value in said]) for turn, *said in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    ways = audit_trail.cheapest_scripts(initials, faults)
    cost, audit = min(ways[end] for end in (audit_trail.EMPTY, audit_trail.PAIR) if end in ways)
    left, at = [], 0
    for edit in audit:
        needed = "assistant" if left and left[-1][0] == "u" else "user"
        if edit in "KR":
            left.append(f"{turns[at][1] if edit == 'K' else needed}:{turns[at][2]}")
        elif edit == "I":
            left.append(f"{needed}:")
        at += edit != "I"
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(kind) for kind in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


def test_audits_equal_plain_version(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", 3)
    rng = random.Random(2)
    texts = ["Hello.", "Why?", "Cut off in the", "Cut off in the ", "", " \t", None, "Done!\n", "é."]
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, 0, 1, 2, 3, 5, 8, 8]),
             rng.choice(["user", "assistant", "assistant", "system", None, "tool", ""]), rng.choice(texts)) for _ in range(400)]
    rows += [(99, i, rng.choice(["user", "assistant", "tool"]), f"Turn {i}{rng.choice(['.', '.', ''])}") for i in range(200)]
    turns = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, place int")
    expected = defaultdict(list)
    for conversation, *turn in rows:
        expected[conversation].append(turn)
    found = {row[0]: tuple(row)[1:] for row in conversation_repair.repair_conversations(spark, turns).collect()}
    assert found == {conversation: plain_audit(turns) for conversation, turns in expected.items()}
    assert conversation_repair.repair_conversations(spark, turns.limit(0)).count() == 0

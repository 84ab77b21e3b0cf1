"""Repaired dialogues against a search through all edits, on turns made up for the tests."""

import hashlib
import random

import pytest

from tidemark.llm import common, conversation_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


@pytest.fixture(scope="module")
def session(spark):
    return common.prepare(spark)


def cheapest(turns):
    """Cost, letters and lines of the best repair of (role, text, fault), by trying all edits row by row."""
    best = {"": (0, "", ())}

    def offer(table, last, path):
        if last not in table or path < table[last]:
            table[last] = path

    def inserted(table):
        for _ in range(2):
            for last, (cost, edits, lines) in list(table.items()):
                role = "a" if last == "u" else "u"
                offer(table, role, (cost + 5, edits + "I", lines + ({"u": "user:", "a": "assistant:"}[role],)))
        return table

    for role, text, fault in turns:
        after = {}
        for last, (cost, edits, lines) in inserted(dict(best)).items():
            offer(after, last, (cost + 2, edits + "D", lines))
            for initial in NEXT[last] if fault not in ("blank", "duplicate") else "":
                price = cost + 5 * (fault == "truncated")
                if role and role[0] == initial:
                    offer(after, initial, (price, edits + "K", lines + (f"{role}:{text}",)))
                elif initial != "s":
                    offer(after, initial, (price + 1, edits + "R", lines + (f"{ {'u': 'user', 'a': 'assistant'}[initial] }:{text}",)))
        best = after
    return min(path for last, path in inserted(best).items() if last in ("", "a"))


def test_repairs_equal_a_search_through_all_edits(session):
    random.seed(8)
    rows = []
    for conversation in range(300):
        for turn in random.sample(range(12), random.randrange(1, 9)):
            role = random.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = random.choice(["Yes.", "No!", "Why?\n", "cut off", "", None, " \t\n", f"Turn {turn}.", f"Long {turn}. " * 50])
            rows += [(conversation, None if random.random() < 0.05 else turn, role, text, "extra")] * random.choice([1, 1, 1, 2])
    rows += [(900, t, "user" if t % 2 else "assistant", f"Turn {t}.", "extra") for t in range(3000)]
    frame = session.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string").repartition(4)
    expected_ids = session.createDataFrame([(r[0],) for r in rows] + [(901,)], "conv_id long")
    found = {r.conv_id: r for r in conversation_repair.repair_report(frame, expected_ids).collect()}
    assert found.keys() == {r[0] for r in rows} | {901}
    assert tuple(found[901])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())

    for conversation in {r[0] for r in rows}:
        first = lambda x: (x is not None, x or "")
        turns = sorted((r[1:4] for r in rows if r[0] == conversation), key=lambda r: (r[0] is not None, r[0] or 0, first(r[1]), first(r[2])))
        seen, faults = set(), []
        for _, role, text in turns:
            bare = (text or "").strip(" \t\n\r\f\v")
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, edits, lines = cheapest([(role, text, fault) for (_, role, text), fault in zip(turns, faults)])
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        letters = [(role or " ")[0] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        row = found[conversation]
        assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_settled_steps_leave_memory():
    repair, held = conversation_repair.Repair(), 0
    for turn in range(5000):
        repair.take((turn,), "ua"[turn % 2], None if turn % 7 else "truncated")
        repair.settled()
        held = max(held, max(step.depth for _, step in repair.survivors.values()) - repair.root.depth)
    assert held < 50


def test_empty_table(session):
    nothing = session.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(nothing, nothing).collect() == []

"""All conversations here are made up for the tests."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from contrail.llm import conversation_repair
from contrail.llm.conversation_repair import Audit, Message, repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault int, copy string"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        last = (text or "").rstrip(" \t\n\r\v\f")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired lines) by trying edits in order of cost, then of their letters."""
    fault = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        state = (at, roles[-1:] if len(roles) > 1 or roles != "s" else "S")
        if state in done:
            continue
        done.add(state)

        def go(extra, edit, step, role=None, text=""):
            after = roles + (role or "")[:1]
            if re.fullmatch("(s?(ua)*u?)?", after):
                heappush(queue, (cost + extra, audit + edit, at + step, after, lines + ((f"{role}:{text}",) if role else ())))
        for role in ("user", "assistant"):
            go(5, "I", 0, role)
        if at < len(rows):
            _, role, text = rows[at]
            go(2, "D", 1)
            if fault[at] in (None, "truncated"):
                extra = 5 if fault[at] else 0
                for other in ("user", "assistant"):
                    go(1 + extra, "R", 1, other, text)
                if role:
                    go(extra, "K", 1, role, text)


def conversation(pick, n):
    return [(pick.choice([None, *range(n)]), pick.choice(["user", "assistant", "user", "assistant", "system", None, " "]),
             pick.choice([f"Text {pick.randrange(99)}.", "Same.", "cut off", " ", None, f"Well {pick.randrange(99)}? \n"])) for _ in range(n)]


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    pick = random.Random(3)
    made = {i: conversation(pick, i % 9) for i in range(300)}
    rows = spark.createDataFrame([(i, *row, 7, "x") for i, own in made.items() for row in own], SCHEMA)
    report = {r.conv_id: r for r in repair_report(rows, spark.range(300).toDF("conv_id")).collect()}
    assert len(report) == 300
    for i, own in made.items():
        own, got = in_order(own), report[i]
        cost, audit, lines = cheapest(own)
        found, turns = faults(own), [r[0] for r in own if r[0] is not None]
        assert (got.cost, got.audit) == (cost, audit), own
        assert got.repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
        assert [got.blank, got.duplicate, got.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        initials = [(r[1] or "")[:1] for r in own]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversations_are_repaired_piece_by_piece(monkeypatch):
    pick = random.Random(4)
    rows = [Message(i, pick.choice(["user", "assistant", "system"]), "Yes.", pick.choice([None, None, "truncated", "blank"])) for i in range(3000)]
    whole = list(repair(rows))
    monkeypatch.setattr(conversation_repair, "PENDING", 7)
    assert list(repair(rows)) == whole
    assert [message for edit, message, _ in whole if edit != "I"] == rows


def test_audits_with_equal_hashes_are_told_apart():
    root = Audit()
    one, two = Audit("K", Audit("D", root)), Audit("D", Audit("K", root))
    two.hash = one.hash
    assert not one.equals(two) and one.precedes(two) and not two.precedes(one)


def test_no_rows_and_no_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).count() == 0
    assert repair_report(empty, empty).count() == 0
    nameless = spark.createDataFrame([(None, 0, "user", "Hello?", 1, None), (None, 1, "assistant", "Hello.", 1, None)], SCHEMA)
    assert repair_report(nameless, nameless).first()[:8] == (None, 0, 0, 0, 0, 0, 0, "KK")

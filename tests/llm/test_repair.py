"""Conversation repair against trying out all edits, on made-up conversations."""

import hashlib
import random

import pytest

from paddock.llm import repair
from paddock.llm.repair import Row

RNG = random.Random(4)


def made_up(length):
    return [Row(i, RNG.choice(["user", "assistant", "system", " "]), "x",
                RNG.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for i in range(length)]


def cheapest(rows):
    """Every way to edit the rows with up to two insertions, spelt out."""
    found = []

    def go(at, roles, cost, audit):
        if at == len(rows):
            body = roles[1:] if roles[:1] == "s" else roles
            if body == "ua" * (len(body) // 2) and (body or not roles):
                found.append((cost, audit))
        if audit.count("I") < 2:
            go(at, roles + "u", cost + 5, audit + "I")
            go(at, roles + "a", cost + 5, audit + "I")
        if at < len(rows):
            row = rows[at]
            go(at + 1, roles, cost + 2, audit + "D")
            if row.fault not in ("blank", "duplicate"):
                extra = 5 * (row.fault == "truncated")
                go(at + 1, roles + row.role[0], cost + extra, audit + "K")
                for role in "ua":
                    go(at + 1, roles + role, cost + 1 + extra, audit + "R")

    go(0, "", 0, "")
    return min(found)


def test_cheapest_edits_equal_trying_all():
    for length in [0, 1, 2, 3, 4] * 12:
        rows = made_up(length)
        for block in (1, 2, 1000):
            edits = list(repair.repair_rows(rows, block))
            assert (sum(e.cost for e in edits), "".join(e.edit for e in edits)) == cheapest(rows), rows


def test_blocks_do_not_change_a_long_repair():
    rows = made_up(5000)
    assert list(repair.repair_rows(rows, 7)) == list(repair.repair_rows(rows, 10_000))


COLUMNS = "conv_id long, turn long, role string, text string, fault string, edit string"


def report(spark, rows):
    table = spark.createDataFrame([(*row, "mine", "mine") for row in rows], COLUMNS)
    return {r["conv_id"]: r.asDict() for r in repair.repair_report(repair.repair_conversations(table)).collect()}


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    found = report(spark, [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"),
        (1, 5, "user", "Why?"), (1, 6, "user", "Because."),
        (2, None, None, None), (2, 3, "user", "\t\n"),
        (3, 9, "assistant", "It breaks off \r\n"), (3, 8, "system", "Be kind. "), (3, 7, "system", "S."),
        (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ])
    assert found[1] == {"conv_id": 1, "gaps": 3, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 3,
                        "audit": "KKDKR", "repaired_sha256": digest("user:Hi there.", "assistant:Hello!", "user:Why?",
                                                                    "assistant:Because.")}
    assert (found[2]["blank"], found[2]["audit"], found[2]["gaps"]) == (2, "DD", 0)
    assert found[2]["repaired_sha256"] == digest()
    assert (found[3]["truncated"], found[3]["illegal"], found[3]["audit"]) == (1, 2, "RRD")
    assert found[None]["cost"] == 0


def test_an_empty_table(spark):
    assert report(spark, []) == {}


@pytest.mark.parametrize("role", ["usher", "", "\U0001f600"])
def test_unknown_roles(spark, role):
    found = report(spark, [(1, 0, role, "One."), (1, 1, "assistant", "Two.")])[1]
    assert (found["audit"], found["cost"]) == (("KK", 0) if role == "usher" else ("RK", 1))

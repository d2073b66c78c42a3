"""Repair of conversations: faults, edits and repaired turns of small and of long ones."""

from hashlib import sha256

import pytest

from martflow.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, run string"
#: Chat turns made up for the tests: faults, gaps, NULLs and unknown roles.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
    (2, 3, "user", "What?"), (2, 5, "user", "What?"), (2, 6, "assistant", "It is cut"),
    (3, 0, "assistant", "I start."), (3, 1, "tool", "data."), (3, 2, "user", "\x0b \n"),
    (4, None, None, None), (5, 2, "", "No role."), (None, 0, "user", "No conversation?"),
    (None, 1, "assistant", "Indeed."),
]


def repaired(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    judged = conversations.judged_turns(df)
    repairs = conversations.run_repairs(judged)
    report = {r.conv_id: r for r in conversations.conversation_report(judged, repairs).collect()}
    turns = conversations.repaired_turns(df, repairs)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(turns).collect()}
    found = {}
    for r in turns.orderBy("place").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text, r.edit))
    assert {k: sha256("\n".join(f"{r}:{t}" for r, t, _ in v).encode()).hexdigest()
            for k, v in found.items()} == digests
    return report, found


def test_faults_and_repairs(spark):
    report, found = repaired(spark, ROWS)
    assert {k: tuple(r)[1:] for k, r in report.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 2, 10, "RRD"), 4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK")}
    assert found[3] == [("user", "I start.", "R"), ("assistant", "data.", "R")]
    assert found[2] == [("user", "What?", "K"), ("assistant", "It is cut", "K")]
    assert 4 not in found and 5 not in found


@pytest.mark.parametrize("bits", [10, 2])
def test_long_conversation_in_one_run_or_many(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "_RUN_BITS", bits)
    rows = [(7, i, "user" if i % 2 == (i > 300) else "assistant", f"Turn {i}.") for i in range(600)]
    report, found = repaired(spark, rows)
    assert (report[7].cost, report[7].audit) == (6, "K" * 301 + "I" + "K" * 299 + "I")
    assert [r for r, _, _ in found[7]] == ["user", "assistant"] * 301


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})

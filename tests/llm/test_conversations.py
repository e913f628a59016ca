"""Conversation repair against a search of all edits. All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from landfall.llm import conversations
from landfall.llm.conversations import Audit, Conversation, repair_conversations, repair_reports, smaller

MESSAGES = "conv_id long, turn long, role string, text string, fault string, kind string, hash string"


def faults_of(messages):
    seen, found = set(), []
    for role, text in messages:
        bare = text.strip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen
                     else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(messages):
    """(cost, audit) of the best repair, found by trying every sequence of edits."""
    options, faults = [], faults_of(messages)

    def go(i, cost, audit, roles, inserted):
        if i == len(messages):
            for n in range(3):
                for more in itertools.product("ua", repeat=n):
                    if re.fullmatch("(s?(ua)+)?", roles + "".join(more)):
                        options.append((cost + 3 * n, audit + "I" * n))
            return
        if inserted < 2:
            for role in "ua":
                go(i, cost + 3, audit + "I", roles + role, inserted + 1)
        go(i + 1, cost + 4, audit + "D", roles, 0)
        if faults[i] in (None, "truncated"):
            cost += 3 if faults[i] else 0
            go(i + 1, cost, audit + "K", roles + messages[i][0][0], 0)
            for role in "ua":
                go(i + 1, cost + 3, audit + "R", roles + role, 0)

    go(0, 0, "", "", 0)
    return min(options)


def made_up_messages(rng, most):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
             rng.choice(["", "a.", "b", "c!", "d.", "e?", " f. ", "g."])) for _ in range(rng.randint(0, most))]


def test_reports_equal_a_search_of_all_edits(spark):
    rng = random.Random(3)
    chats = {i: made_up_messages(rng, 4) for i in range(150)}
    rows = [(i, t, *m, "x", "y", "z") for i, chat in chats.items() for t, m in enumerate(chat)]
    reports = {r["conv_id"]: r for r in repair_reports(repair_conversations(spark.createDataFrame(rows, MESSAGES))).collect()}
    assert set(reports) == {i for i, chat in chats.items() if chat}
    for i, report in reports.items():
        faults = faults_of(chats[i])
        assert (report["cost"], report["audit"]) == cheapest(chats[i]), chats[i]
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]


@pytest.mark.parametrize("settle_after", [1, 3, 10])
def test_forgetting_settled_messages_changes_nothing(monkeypatch, settle_after):
    rng = random.Random(settle_after)
    for _ in range(300):
        chat = made_up_messages(rng, 40)
        results = []
        for after in (settle_after, 10 ** 9):
            monkeypatch.setattr(conversations, "SETTLE_AFTER", after)
            conversation, edited = Conversation(), []
            for (role, text), fault in zip(chat, faults_of(chat)):
                edited += conversation.add(0, role, text, fault)
            results.append(edited + list(conversation.finish()))
        assert results[0] == results[1]


def test_long_conversations_leave_memory(monkeypatch):
    conversation, edited = Conversation(), 0
    for i in range(20000):
        edited += len(list(conversation.add(i, ("user", "assistant")[i % 2], f"{i}.", None)))
        assert len(conversation.waiting) < 1000
    assert edited + len(list(conversation.finish())) == 20000


def test_audits_compare_as_strings_even_when_hashes_collide(monkeypatch):
    rng = random.Random(5)
    for base in (911382323, 0):             # a base of 0 makes hashes of unlike strings equal
        monkeypatch.setattr(conversations, "BASE", base)
        for _ in range(500):
            shared = Audit().plus("".join(rng.choice("KD") for _ in range(rng.randint(0, 9))))
            a, b = ("".join(rng.choice("DIKR") for _ in range(rng.randint(0, 6))) for _ in range(2))
            assert smaller(shared.plus(a), shared.plus(b)) == (a < b)


def test_counts_order_and_texts_of_one_conversation(spark):
    rows = [(1, 5, "assistant", "Fine."), (1, None, "system", "Be kind."), (1, 2, "user", "How are"), (1, 2, "user", "How are"),
            (1, 9, None, None), (2, None, "user", "Hi!")]
    found = {r["conv_id"]: r for r in repair_reports(repair_conversations(
        spark.createDataFrame([(*r, "x", "y", "z") for r in rows], MESSAGES))).collect()}
    assert tuple(found[1])[1:8] == (5, 1, 1, 1, 2, 11, "KKDKD")
    assert found[1]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:How are\nassistant:Fine.").hexdigest()
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 0, 3, "KI")


def test_empty_table_gives_no_rows(spark):
    assert repair_reports(repair_conversations(spark.createDataFrame([], MESSAGES))).count() == 0

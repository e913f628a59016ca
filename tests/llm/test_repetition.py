"""Periodic runs of words against a direct search of every period. All texts are made up for the tests."""

import hashlib
import random

import pytest

from landfall.llm.repetition import collapse_repetition, repetition_digests

DOCS = "doc_id long, text string, runs string, collapsed string, start long"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)


def runs_of(words, exponent=4, length=6):
    """(start, length, period) of each run, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            if end > start and size >= max(length, exponent * period):
                found.setdefault((start, size), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def made_up_texts():
    rng = random.Random(11)
    for _ in range(400):
        words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 2)):
            block = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))] * rng.randint(2, 7)
            at = rng.randint(0, len(words))
            words[at:at] = block[:len(block) - rng.randint(0, 3)]
        yield rng.choice([" ", "\n", " \t "]).join(words)


def test_runs_and_collapsed_texts_equal_a_direct_search(spark):
    texts = list(made_up_texts())
    rows = {r["doc_id"]: r for r in collapse_repetition(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = runs_of(text.split())
        assert [tuple(r) for r in rows[i]["runs"]] == expected, text
        assert rows[i]["collapsed"] == collapsed(text.split(), expected), text


def test_odd_texts(spark):
    texts = [None, "", " \n ", "word " * 20000, "ä\U0001f600 " * 7, "same same", "same same", "a a " * 6]
    rows = {r["doc_id"]: r for r in collapse_repetition(docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i]["collapsed"] for i in range(8)] == ["", "", "", "word", "ä\U0001f600", "same same", "same same", "a a"]
    assert [tuple(r) for r in rows[3]["runs"]] == [(0, 20000, 1)]


def test_digests_report_the_most_repetitive_run(spark):
    text = "x a b a b a b a b y c c c c c c c"
    row = repetition_digests(docs(spark, [text, "plain"])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (2, 10, 7, 1, 7000)
    assert row[0]["runs_sha256"] == hashlib.sha256(b"1,8,2\n10,7,1\n").hexdigest()
    assert row[0]["collapsed_sha256"] == hashlib.sha256(b"x a b y c").hexdigest()
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
    assert row[1]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("operator", [collapse_repetition, repetition_digests])
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(docs(spark, ["a"]).limit(0)).count() == 0

"""Benchmark items in texts, against tiling by plain comparison. All words are made up."""

import random
import re

import pytest

from landfall.llm import contamination

ITEMS = "item_id long, text string, words string"
DOCS = "doc_id long, text string, key string, seed string"


def plain_tiles(doc, item, least=5):
    """Greedy string tiling by comparing words place by place."""
    size, free_doc, free_item, covered = min(least, len(item)), [True] * len(doc), [True] * len(item), 0
    while item:
        longest, found = size - 1, None
        for j in range(len(item)):
            for i in range(len(doc)):
                k = 0
                while i + k < len(doc) and j + k < len(item) and doc[i + k] == item[j + k] and free_doc[i + k] and free_item[j + k]:
                    k += 1
                if k > longest:
                    longest, found = k, (i, j)
        if not found:
            break
        for k in range(longest):
            free_doc[found[0] + k] = free_item[found[1] + k] = False
        covered += longest
    return covered


def found_in(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(i, t, "z") for i, t in enumerate(items)], ITEMS)
    return {(r.doc_id, r.item_id): r.covered_words for r in contamination.contaminated_documents(docs, bench).collect()}


def test_equals_plain_tiling(spark):
    rng = random.Random(3)
    items = [" ".join(rng.choices("abcdefghijkl", k=rng.choice([1, 3, 4, 5, 9, 24]))) for _ in range(12)] + [None, "", "..."]
    texts = [None, "", "é", "a"]
    for _ in range(30):
        parts = [p for item in rng.sample(items[:12], 2) for p in re.findall(r"(?:\w ?){1,8}", item)]
        rng.shuffle(parts)
        texts.append("? ".join(parts + rng.choices("xyz", k=3)).upper())
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            doc, words = ((t or "").lower().replace("?", " ").replace(".", " ").split() for t in (text, item))
            covered = plain_tiles(doc, words)
            if words and covered >= len(words) / 2:
                expected[d, i] = covered
    assert found_in(spark, texts, items) == expected and len(expected) > 30


def test_short_items_count_as_whole_phrases_only(spark):
    assert found_in(spark, ["so, Blue Moon rises!", "blue moon", "a moon rises"], ["blue moon rises"]) == {(0, 0): 3}


def test_copies_and_repetitive_texts(spark):
    long = "na " * 20000
    assert found_in(spark, [long, long, "na na na na"], ["na " * 40, "na " * 40]) == {(d, i): 40 for d in (0, 1) for i in (0, 1)}


@pytest.mark.parametrize("texts,items", [([], ["one two three four five"]), (["one two three four five"], [])])
def test_empty_tables(spark, texts, items):
    assert found_in(spark, texts, items) == {}

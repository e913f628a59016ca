"""Parts of words as features of toxicity. All words are made up."""

import re

import numpy as np
import pyarrow as pa

from landfall.llm import toxicity


def test_parts_equal_plain_windows():
    texts = ["Ab cdefgh, x9", None, "", "éclair中文字 abcd", "abcd", "abcdefg"]
    at, bucket, offsets = toxicity.word_parts(pa.array(texts))
    expected = []
    for text, start in zip(texts, offsets):
        for word in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode()):
            for i in range(word.start(), word.end()):
                for size in toxicity.SIZES:
                    part = (text.encode()[i:min(i + size, word.end())].lower(), size, i == word.start())
                    if text.encode()[i] & 0xC0 != 0x80 and (part[2] or len(part[0]) == size):
                        expected.append((int(start) + i, part))
    expected.sort(key=lambda e: (e[1][1], e[0]))
    assert at.tolist() == [place for place, _ in expected]
    pairs = {(part, b) for (_, part), b in zip(expected, bucket.tolist())}      # a bucket for each part, wherever it stands
    assert len(pairs) == len({part for part, _ in pairs}) == len({b for _, b in pairs}) < len(at)


def test_word_late_in_text_without_blanks_is_found(spark):
    rng = np.random.default_rng(5)
    def text(toxic):
        signs = [chr(c) for c in rng.integers(0x4E00, 0x4E80, 60)]
        return "".join(signs[:40] + ["龍龜龍"] * toxic + signs[40:])
    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(450)]
    train = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    later = spark.createDataFrame(rows[300:], train.schema)
    model = toxicity.train_toxicity_model(train, train.select("doc_id", "toxic"))
    assert later.where((toxicity.toxicity(later["text"], model) >= 0.7) != (later["toxic"] == 1)).count() <= 3

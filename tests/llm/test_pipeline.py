"""The whole pipeline on small tables. Texts, labels and the key are made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from landfall.llm import bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def write(spark, root, documents, labels, benchmark):
    tables = {"documents": (documents, DOCUMENTS), "labels": (labels, "doc_id long, quality int, toxic int"),
              "benchmark": (benchmark, "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture()
def root(workdir):
    return str(workdir)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, root):
    rng = np.random.default_rng(2)
    def words(n):
        return ["".join(rng.choice("th er on an re he in ed nd".split(), 3)) for _ in range(n)]
    texts = {i: " ".join(words(20) + ["grumblix"] * (i % 4 == 0) + words(20)) for i in range(240)}
    item = " ".join(f"item{i}" for i in range(20))
    clean = {i for i in texts if i % 4}
    texts |= {300: texts[1], 301: texts[2].upper(), 302: f"{' '.join(words(9))} {item}", 303: "password = hunter2hunter2 " + " ".join(words(30)),
              304: None, 305: "", 306: "one"}
    write(spark, root, [(i, t, "en", None, None) for i, t in texts.items()],
          [(i, None, int(i % 4 == 0)) for i in range(240)], [(1, item), (2, None)])
    encoded = corpus_pipeline.run(spark, root)
    kept = {r.doc_id: r.text for r in bpe.decode_documents(encoded).collect()}
    assert kept.keys() == clean | {303, 304, 306}       # of the two texts without words, one stays
    assert "hunter2" not in kept[303] and all(kept[i] == texts[i] for i in clean)


def test_empty_tables(spark, root):
    write(spark, root, [], [], [])
    assert corpus_pipeline.run(spark, root).count() == 0

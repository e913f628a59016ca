"""Vectors and archives on small rows, against the plain definition of each result."""

import numpy as np

from landfall.llm import near_vectors, warc


def test_no_vectors_give_no_rows(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_archives_give_pages_back(spark, workdir):
    same = "WARC/1.1\r\n\r\n" + "p" * 1200
    pages = [(1, "http://a", same), (2, None, same), (3, "http://c\r\nWARC-Type: x", "short"), (4, "http://d", "short"),
             (5, "http://e", None), (None, "http://f", "no id")]
    warc.register(spark)
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.write.format("warc").mode("append").option("path", workdir).save()
    got = {r.page_id: r for r in warc.archived_pages(spark, workdir).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {
        1: (len(same), "revisit", 2), 2: (len(same), "response", None), 3: (5, "response", None),
        4: (5, "response", None), 5: (0, "response", None), None: (5, "response", None)}
    one = spark.read.format("warc").option("path", workdir).load().where("target_uri = 'http://d'")
    assert [bytes(r.payload) for r in one.collect()] == [b"short"]


def test_archives_of_no_pages(spark, workdir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    assert warc.pages_archived(spark, workdir).count() == 0

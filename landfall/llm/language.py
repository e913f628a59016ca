"""Language identification with blended-spectrum string kernels.

The kernel of two texts counts the byte n-grams (two to four bytes, letters A-Z lower-cased)
present in both, divided by the root of the number present in each. Nystroem landmarks stand
for the training texts, and kernel ridge regression fits one output per language. A score is
a sum of kernels with the landmarks, times their coefficients; since each kernel is a product
of presence vectors, landmarks and coefficients are multiplied once, and a batch of texts is
scored by one matrix product.

N-grams are hashed to a fixed number of buckets. Whole texts count, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import flat_bytes, fold, table, text_slices

SIZES = (2, 3, 4)
BUCKETS = 1 << 14
SLICE_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def presence(texts: pa.Array) -> np.ndarray:
    """[texts, BUCKETS] whether an n-gram of each bucket occurs in each text."""
    flat, offsets = flat_bytes(texts)
    found = np.zeros((len(texts), BUCKETS), bool)
    for start in range(0, len(flat), SLICE_BYTES):
        part = LOWER[flat[start:start + SLICE_BYTES + max(SIZES) - 1]].astype(np.uint32)
        row = np.searchsorted(offsets, np.arange(start, start + len(part)), "right") - 1
        code = part.copy()
        for size in range(2, max(SIZES) + 1):
            code = code[:-1] << 8 | part[size - 1:]
            # Both ends in one text.
            inside = row[:len(code)] == row[size - 1:size - 1 + len(code)]
            bucket = (code * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(18)
            found.reshape(-1)[(row[:len(code)] * BUCKETS + bucket)[inside]] = True
    return found


@dataclass
class LanguageModel:
    """``weights`` [BUCKETS, languages]: landmarks times their ridge coefficients."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = presence(texts).astype(np.float32)
        return found @ self.weights / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def fit(present: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-3,
        seed: int = 7) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nystroem landmarks drawn from the rows."""
    languages = sorted(set(labels))
    rows = present.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))
    marks = rows[np.random.default_rng(seed).permutation(len(rows))[:landmarks]]
    to_marks, among = (rows @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    wanted = np.array([[label == one for one in languages] for label in labels], np.float64)
    system = to_marks.T @ to_marks + ridge * len(rows) * (among + 1e-6 * np.eye(len(marks)))
    return LanguageModel(languages, (marks.T @ np.linalg.solve(system, to_marks.T @ wanted)).astype(np.float32))


def train_language_model(labelled: DataFrame, sample_rows: int = 6000) -> LanguageModel:
    """Learns from (text, lang) rows, at most ``sample_rows`` in all, shared out among languages.

    Rows without a language or text are left out, and a text counts once per language.
    Without any labelled row the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, sample_rows / len(sizes) / n))])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], SLICE_BYTES):
                bits = np.packbits(presence(texts), axis=1)
                yield pa.record_batch([pa.array([b.tobytes() for b in bits], pa.binary())], names=["bits"])

    rows = []
    for lang in sizes:
        bits = (picked.where(F.col("lang") == lang).mapInArrow(features, "bits binary").distinct()
                .limit(sample_rows // len(sizes) + 1).toArrow()["bits"].to_pylist())
        rows += [(lang, b) for b in bits]
    packed = np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1)
    return fit(np.unpackbits(packed, axis=1).astype(bool), [lang for lang, _ in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (doc_id, text) with ``lang_pred`` and ``score`` from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0; so is every text if the
    model knows no language.
    """
    languages = np.array(model.languages + ["und"], object)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for part in text_slices(texts, SLICE_BYTES):
            values = np.c_[model.scores(part), np.zeros(len(part)) - (1 if model.languages else 0)]
            best.append(values.argmax(1))
            score.append(np.clip(values.max(1), 0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(languages[np.concatenate(best)] if best else [], pa.string()),
             pa.array(np.concatenate(score) if score else [], pa.float64())], names=["lang_pred", "score"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = docs.select("doc_id", known.alias("known"), predict(F.coalesce("text", F.lit(""))).alias("guess"))
    return guess.select("doc_id", F.when(F.col("known"), F.col("guess.lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("known"), F.col("guess.score")).otherwise(0.0).alias("score"))


def documents_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document under ``root``; a fifth of the documents is held out of training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(fold(F.col("doc_id"), 5) != 0))
    return predict_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")

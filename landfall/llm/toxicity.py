"""Toxic text from positive and unlabelled examples, with a non-negative risk estimator.

Confirmed toxic texts are the positives; all other text is unlabelled and may hold toxic
texts too. With a known share ``prior`` of toxic texts, the risk of calling clean text toxic
is that of the unlabelled texts less the share the positives account for. That difference
cannot be below zero: where a fit drives it there, the step is taken back (non-negative
positive-unlabelled learning).

Features are runs of four and six bytes from every letter of each word on (letters A-Z
lower-cased), those at a word's start being features of their own. So inflected and joined
words are known by their parts, and so are words in scripts that put no blanks between them.
A linear model on the features that set the positives apart gives the score. Whole texts count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import flat_bytes, fold, staged, table, text_slices

SIZES = (4, 6)
BUCKETS = 1 << 20
SLICE_BYTES = 1 << 20
# Part of a word: digits, letters A-Z in lower case, and every byte of other letters.
WORD = np.zeros(256, np.uint8)
for low, high, shift in ((48, 58, 0), (65, 91, 32), (97, 123, 0), (128, 256, 0)):
    WORD[low:high] = np.arange(low, high) + shift


def word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each part of a word starts in the bytes of all texts, its bucket, and where texts start.

    Parts repeat. Words shorter than a part count as one; inside a word, parts are whole.
    """
    flat, offsets = flat_bytes(texts)
    size = len(flat)
    part = np.zeros(size + max(SIZES), np.uint8)
    part[:size] = WORD[flat]
    borders = offsets[1:-1]
    alive = part[:size] != 0
    fresh = alive.copy()
    fresh[1:] &= ~alive[:-1]
    fresh[borders[borders < size]] = alive[borders[borders < size]]
    letter = alive & (flat & 0xC0 != 0x80)      # not in the middle of a character
    code = np.where(fresh, 0, 1).astype(np.uint64)
    places, buckets = [], []
    for i in range(max(SIZES)):
        if i:
            alive &= part[i:size + i] != 0
            alive[borders[borders >= i] - i] = False
        code = code << np.uint64(8) | part[i:size + i] * alive
        if i + 1 in SIZES:
            at = np.flatnonzero(letter & (fresh | alive))
            places.append(at)
            buckets.append(((code[at] + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64))
    return np.concatenate(places), np.concatenate(buckets), offsets


@dataclass
class ToxicityModel:
    """``place`` of each bucket among the model's features (-1: none), their weights, and a bias."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: pa.Array) -> np.ndarray:
        """Features of all texts, repeats included: text number times the number of weights, plus place."""
        at, bucket, offsets = word_parts(texts)
        place = self.place[bucket]
        held = np.flatnonzero(place >= 0)
        return (np.searchsorted(offsets, at[held], "right") - 1) * len(self.weights) + place[held]

    def scores(self, texts: pa.Array) -> np.ndarray:
        once = np.unique(self.features(texts))
        total = np.bincount(once // len(self.weights), self.weights[once % len(self.weights)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def choose_features(among_pos: np.ndarray, among_all: np.ndarray, n_pos: int, n_all: int, features: int = 2048) -> ToxicityModel:
    """An untrained model on the buckets that set positives apart, from the texts of each group that hold a bucket."""
    # Log-likelihood gain of a feature's own share of positives; by chance, the best of all
    # features in use reaches about the log of their number.
    both, usual = among_pos + among_all, n_pos / max(n_pos + n_all, 1)
    gain = (among_pos * np.log(np.maximum(among_pos, 1) / np.maximum(both * usual, 1e-9))
            + among_all * np.log(np.maximum(among_all, 1) / np.maximum(both * (1 - usual), 1e-9)))
    gain[among_pos <= both * usual] = 0
    chosen = np.argsort(-gain, kind="stable")[:features]
    chosen = chosen[gain[chosen] > np.log(np.count_nonzero(both) + 1) + 1]
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    return ToxicityModel(place, np.zeros(max(len(chosen), 1)), -2.0)


def fit(model: ToxicityModel, row: np.ndarray, at: np.ndarray, toxic: np.ndarray, prior: float,
        steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fits ``model`` to texts given as distinct pairs of a text ``row`` and a feature's place ``at``.

    ``toxic[i]`` marks text i as a positive; the others are unlabelled. ``prior`` is the share
    of toxic texts among the unlabelled.
    """
    n_pos, n_all = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    weights, bias = model.weights, model.bias
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[at], len(toxic)) + bias, -50, 50)))
        # Logistic loss: -log p for a positive, -log(1 - p) for a negative.
        clean_risk = -(np.log1p(-p[~toxic] + 1e-12).sum() / n_all - prior * np.log1p(-p[toxic] + 1e-12).sum() / n_pos)
        pull = np.where(toxic, -prior * p / n_pos, p / n_all)
        if clean_risk >= 0:
            pull = np.where(toxic, pull - prior * (1 - p) / n_pos, pull)
        else:
            pull = -pull
        slope = np.r_[np.bincount(at, pull[row], len(weights)) + decay * weights, pull.sum()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(model.place, weights, float(bias))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, positives: int = 6000,
                         unlabelled: int = 12000) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text), of which ``labels`` (doc_id, toxic) marks some as toxic.

    The sample is bounded by ``positives`` confirmed and ``unlabelled`` other documents. The
    class prior is the share of toxic documents among the labelled ones. Null labels are no
    labels. Without any toxic example, every text scores near zero.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    confirmed = (known.where("toxic = 1").select("doc_id").distinct()
                 .orderBy(F.xxhash64("doc_id"), "doc_id").limit(positives).withColumn("confirmed", F.lit(True)))
    share = min(1.0, unlabelled / max(docs.count(), 1))
    sample = (docs.select("doc_id", "text").join(F.broadcast(confirmed), "doc_id", "left")
              .select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
                      (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)).alias("drawn"))
              .where("confirmed OR drawn"))

    sample = staged(sample, "toxicity-sample")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, BUCKETS), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                held = np.unique(word_parts(batch["text"].slice(i, 1))[1])
                counts[0, held] += batch["confirmed"][i].as_py()
                counts[1, held] += batch["drawn"][i].as_py()
        hit = np.flatnonzero(counts.any(0))
        yield pa.record_batch([pa.array(hit), pa.array(counts[0, hit]), pa.array(counts[1, hit])], names=["bucket", "confirmed", "drawn"])

    counts = np.zeros((2, BUCKETS))
    tallied = (sample.mapInArrow(tally, "bucket long, confirmed long, drawn long").groupBy("bucket")
               .agg(F.sum("confirmed").alias("confirmed"), F.sum("drawn").alias("drawn")).toArrow())
    counts[:, tallied["bucket"].to_numpy()] = tallied["confirmed"].to_numpy(), tallied["drawn"].to_numpy()
    sizes = sample.agg(F.count_if("confirmed"), F.count_if("drawn")).first()
    model = choose_features(*counts, *sizes)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(model.features(batch["text"].slice(i, 1))).astype("<i2").tobytes() for i in range(batch.num_rows)]
            yield pa.record_batch([batch["confirmed"], batch["drawn"], pa.array(held, pa.binary())], names=["confirmed", "drawn", "places"])

    rows = sample.mapInArrow(features, "confirmed boolean, drawn boolean, places binary").toArrow().to_pylist()
    # The unlabelled sample is drawn from all text, so a confirmed example can be in both.
    chosen = [r["places"] for r in rows if r["confirmed"]]
    toxic = np.arange(len(chosen) + sum(r["drawn"] for r in rows)) < len(chosen)
    lists = [np.frombuffer(b, "<i2") for b in chosen + [r["places"] for r in rows if r["drawn"]]]
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return fit(model, row, np.concatenate([np.zeros(0, np.int16), *lists]), toxic, prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; null and empty texts get the score of a text without words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(t) for t in text_slices(texts, SLICE_BYTES))]))

    return score(F.coalesce(text, F.lit("")))


def _model_of(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    learning = fold(F.col("doc_id"), 3) != 1
    return train_toxicity_model(docs.where(learning), table(spark, root, "labels").where(learning))


def documents_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document under ``root``; labels of a third of the ids are held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                         toxicity(F.col("text"), _model_of(spark, docs, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, learning from the labels under ``root``."""
    return docs.where(toxicity(F.col("text"), _model_of(spark, docs, root)) < threshold)

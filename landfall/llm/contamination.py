"""Benchmark items that reappear in documents, found by greedy string tiling.

Words are compared in lower case, without punctuation. A rolling hash over five words gives
seeds, and seeds that a text shares with a benchmark item are joined in Spark. From them the
longest common passages are marked as tiles, longest first and never overlapping, until none
of five words is left. The share of an item's words under tiles is its coverage, so an item
counts as found even when its passages come in another order. An item of fewer than five
words is one seed, so it is found where it stands as a whole.

Seeds stand for their words: five consecutive words are the same where their hashes are, so a
common passage is a run of common seeds, and texts need not travel to the items. A bitmap of
fixed size, sent to every task, keeps seeds that no item has out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import staged, table, text_slices
from landfall.operators.lookup import broadcast_if_small

LEAST = 5
FILTER_BITS = 24
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
# Everything in ASCII but letters and digits separates words.
SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
CODES = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the number of each word's text."""
    spaced = [(t or "").lower().encode().translate(SPACED) + b" " for t in texts.to_pylist()]
    flat = np.frombuffer(b"".join(spaced), np.uint8)
    inside = np.concatenate([[False], flat != 32]).astype(np.int8)
    start, end = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    # A word's sum is a difference of running sums, moved back to the power zero.
    powers = np.cumprod(np.full(len(flat), BASE, np.uint64))
    back = np.cumprod(np.full(len(flat), pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[flat] * powers)])
    words = (sums[end] - sums[start]) * back[start] if len(start) else np.zeros(0, np.uint64)
    return words ^ words >> np.uint64(29), np.searchsorted(np.cumsum([len(s) for s in spaced]), start, "right")


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` words, told apart from those of other sizes."""
    total = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for i in range(size if len(total) else 0):
        total = total * np.uint64(BASE) + words[i:len(words) - size + 1 + i]
    return total * np.uint64(BASE)


def seeds(texts: DataFrame, sizes: list[int], known: bytes | None = None) -> DataFrame:
    """(key, words, seed, places) of ``texts`` (key, text): where each seed of ``sizes`` words starts.

    With ``known``, a bitmap of seeds, only those in it are returned. Without, a text has seeds of
    the largest size only or, if it has fewer words, itself as a whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None if known is None else np.unpackbits(np.frombuffer(known, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"], SLICE_BYTES):
                words, row = word_hashes(part)
                count = np.bincount(row, minlength=len(part))
                first = np.cumsum(count) - count
                found = []
                for size in sizes:
                    seed = rolling_hashes(words, size)
                    of = row[:len(seed)]
                    held = of == row[size - 1:]
                    held &= kept[seed >> np.uint64(64 - FILTER_BITS)] if kept is not None else (count[of] == size) | (size == max(sizes))
                    place = np.flatnonzero(held)
                    found.append((of[place], seed[place], place - first[of[place]]))
                of, seed, place = map(np.concatenate, zip(*found))
                order = np.lexsort((place, seed, of))
                of, seed, place = of[order], seed[order], place[order]
                new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (seed[1:] != seed[:-1])][:len(of)])
                places = pa.ListArray.from_arrays(pa.array(np.r_[new, len(of)], pa.int32()), pa.array(place, pa.int32()))
                yield pa.record_batch([batch["key"].slice(at, len(part)).take(pa.array(of[new])), pa.array(count[of[new]], pa.int32()),
                                       pa.array(seed[new].view(np.int64)), places], names=["key", "words", "seed", "places"])
                at += len(part)

    return texts.mapInArrow(run, "key long, words int, seed long, places array<int>")


def seed_filter(items: DataFrame) -> bytes:
    """Bitmap of the first ``FILTER_BITS`` bits of every seed in ``items``."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS) + 1
    parts = items.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    held = {r.part: bytes(r.bits) for r in parts.collect()}
    return b"".join(held.get(i + 1, bytes(1 << 12)) for i in range(1 << FILTER_BITS - 15))


def tile(shared: list[tuple[list[int], list[int]]], words: int, coverage: float) -> tuple[int, int]:
    """(covered words, tiles) of an item of ``words`` words, longest tiles first.

    ``shared`` has the places of each common seed in the text and in the item. Returns zeros
    where the seeds cannot cover a share of ``coverage``.
    """
    size = min(words, LEAST)
    item = np.full(words - size + 1, -2)
    for seed, (_, places) in enumerate(shared):
        item[places] = seed
    at = np.flatnonzero(item >= 0)
    if len(np.unique(at[:, None] + np.arange(size))) < coverage * words:
        return 0, 0
    place = np.concatenate([p for p, _ in shared])
    order = np.argsort(place)
    # Only places near a common seed matter: longer gaps are shortened to the size of a seed.
    place = np.cumsum(np.r_[0, np.minimum(np.diff(place[order]), size)])
    text = np.full(place[-1] + 1, -1)
    text[place] = np.repeat(np.arange(len(shared)), [len(p) for p, _ in shared])[order]
    covered = tiles = 0
    while True:
        longest, found, run = 0, [], np.zeros(len(text) + 1, np.int64)
        for j in range(len(item) - 1, -1, -1):
            run[:-1] = np.where(text == item[j], run[1:] + 1, 0)
            top = run.max()
            if top > longest:
                longest, found = top, []
            if top and top == longest:
                found.append((j, np.flatnonzero(run == top)))
        if not found:
            return covered, tiles
        for j, starts in reversed(found):
            for i in starts[text[starts] >= 0]:
                if (text[i:i + longest] == item[j:j + longest]).all():
                    text[max(i - size + 1, 0):i + longest + size - 1] = -1
                    item[max(j - size + 1, 0):j + longest + size - 1] = -2
                    covered, tiles = covered + int(longest) + size - 1, tiles + 1
                    break


def _text_key(text: Column | str) -> Column:
    return F.xxhash64(text)


def matching_texts(texts: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """(key, item_key, covered, words, tiles): texts that cover at least ``coverage`` of an item.

    Both keys are 64-bit hashes of a text, so copies are compared once. Null and empty texts and
    items match nothing, and neither does an empty table.
    """
    items = staged(seeds(benchmark.select(_text_key("text").alias("key"), "text").distinct(), [*range(1, LEAST + 1)])
                   .select(F.col("key").alias("item_key"), "words", "seed", F.col("places").alias("item_places")), "benchmark-seeds")
    sizes = sorted(r.size for r in items.select(F.least("words", F.lit(LEAST)).alias("size")).distinct().collect())

    @F.arrow_udf("struct<covered: int, tiles: int>")
    def tiled(shared: pa.Array, words: pa.Array) -> pa.Array:
        rows = [tile([(s["places"], s["item_places"]) for s in pair], n, coverage) for pair, n in zip(shared.to_pylist(), words.to_pylist())]
        return pa.array([{"covered": c, "tiles": t} for c, t in rows], pa.struct([("covered", pa.int32()), ("tiles", pa.int32())]))

    in_texts = (seeds(texts.select(_text_key("text").alias("key"), "text"), sizes or [LEAST], seed_filter(items))
                .groupBy("key", "seed").agg(F.first("places").alias("places")))
    pairs = (in_texts.join(broadcast_if_small(items), "seed").groupBy("key", "item_key")
             .agg(F.first("words").alias("words"), F.collect_list(F.struct("places", "item_places")).alias("shared")))
    found = pairs.select("key", "item_key", "words", tiled("shared", "words").alias("tiled")).select("key", "item_key", "words", "tiled.*")
    return staged(found.where((F.col("tiles") > 0) & (F.col("covered") >= coverage * F.col("words"))), "benchmark-matches")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """One row per document and benchmark item it holds, with the item's ``coverage``.

    Repeated documents and repeated items are each reported; ids may be null.
    """
    found = matching_texts(docs, benchmark, coverage)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _text_key("text").alias("item_key"))
    held = broadcast_if_small(found.join(items, "item_key"))
    return docs.select("doc_id", _text_key("text").alias("key")).join(held, "key").select(
        "doc_id", "item_id", "tiles", F.col("covered").alias("covered_words"), F.col("words").alias("item_words"),
        (F.col("covered") / F.col("words")).alias("coverage"))


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents under ``root`` that hold at least half of a benchmark item."""
    return contaminated_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that hold at least half of a benchmark item under ``root``."""
    found = matching_texts(docs, table(spark, root, "benchmark")).select(F.col("key").alias("match_key")).distinct()
    return docs.join(broadcast_if_small(found), _text_key(docs["text"]) == found["match_key"], "left_anti")

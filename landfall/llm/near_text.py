"""Near-duplicate texts by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. The binary Golay code has a
codeword within 3 bits of any 23-bit word, and two words that differ in one bit always share
one of the codewords within 4 bits of each. So a segment gives up to six keys that survive
one flipped bit. Fingerprints that differ in at most 3 bits either agree in one segment and
differ by at most a bit in another, or differ by one bit in each: every such pair shares a
key of an exact segment with a decoded one, or a key of three decoded segments. Keys hold 30
bits or more, so few unlike fingerprints meet; those that do are compared bit by bit.

Only distinct fingerprints are compared, so copies cost nothing. Large buckets are split into
blocks, and a block reports links that keep its groups together, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import group_roots, pair_blocks, spanning_links, staged, table

SEED = 42
# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code.
GOLAY = 0b101011100011
SEGMENTS = ((41, 23), (18, 23), (0, 18))    # (lowest bit, width)
MAX_BITS = 3
SHINGLES_AT_ONCE = 1 << 15
SMALL_RUN = 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the ``words``-word shingles of ``text``, letters A-Z lower-cased.

    A bit is set when more than half of the shingle hashes have it. Texts with fewer words are
    one shingle; null, empty and blank texts have none, and fingerprint 0.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else iter([tokens])
    total, ones = 0, np.zeros(64, np.int64)
    while True:
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s, _ in zip(shingles, range(SHINGLES_AT_ONCE))]
        if not hashes:
            break
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` with each text replaced by its ``fingerprint``, a signed long."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.record_batch([*(batch[c] for c in others), pa.array(prints)], names=[*others, "fingerprint"])

    return docs.select(*others, "text").mapInArrow(
        run, ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others) + ", fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: 11 bits, zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


def golay_errors() -> np.ndarray:
    """[2048, 6]: for each remainder, the error patterns of up to 4 bits that give it.

    The first is the nearest codeword's; places without a pattern hold -1.
    """
    single = _remainder(np.int64(1) << np.arange(23))
    patterns = [(0, 0)]
    level = [(0, 0, 0)]
    for _ in range(4):
        level = [(p | 1 << b, r ^ int(single[b]), b + 1) for p, r, first in level for b in range(first, 23)]
        patterns += [(p, r) for p, r, _ in level]
    out = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, int)
    for pattern, remainder in patterns:      # in order of weight
        weight = pattern.bit_count()
        if weight < 4 or out[remainder, 0].item().bit_count() == 3:
            out[remainder, filled[remainder]] = pattern
            filled[remainder] += 1
    return out


def near_codewords(segment: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """[n, 6] indices of codewords near each segment: its own, and lower ones within 4 bits; else -1.

    Of two codewords that one-bit neighbours decode to, the lower is in both their lists.
    """
    found = errors[_remainder(segment)]
    index = np.where(found >= 0, (segment[:, None] ^ found) >> 11, -1)
    index[:, 1:][index[:, 1:] > index[:, :1]] = -1
    return index


def bucket_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of all buckets in which each fingerprint can meet those within 3 bits of it."""
    parts = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    decoded = [near_codewords(p, errors) for p in parts]
    rows, keys = [], []

    def add(kind: int, index: np.ndarray, key: np.ndarray) -> None:
        rows.append(index)
        keys.append(key | np.int64(kind) << 40)

    for kind, (exact, near) in enumerate((e, n) for e in range(3) for n in range(3) if e != n):
        row, place = np.nonzero(decoded[near] >= 0)
        add(kind, row, parts[exact][row] << 12 | decoded[near][row, place])
    a, b, c = decoded
    row, i, j, k = np.nonzero((a >= 0)[:, :, None, None] & (b >= 0)[:, None, :, None] & (c >= 0)[:, None, None, :])
    add(6, row, a[row, i] << 24 | b[row, j] << 12 | c[row, k])
    return np.concatenate(rows), np.concatenate(keys)


def _bucket_links(run: np.ndarray, side: np.ndarray, prints: np.ndarray):
    """Links inside each run of one bucket. Short runs are compared all at once."""
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    sizes = np.diff(np.r_[starts, len(run)])
    bits = prints.view(np.uint64)
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
        at = np.arange(start, start + size)
        first = side[at] == side[start]
        a, b = (at, at) if first.all() else (at[first], at[~first])
        yield spanning_links(np.bitwise_count(bits[a, None] ^ bits[b]) <= MAX_BITS, prints[a], prints[b])
    left = np.repeat(np.where(sizes > SMALL_RUN, 0, starts + sizes), sizes) - np.arange(len(run))
    for step in range(1, SMALL_RUN):
        at = np.flatnonzero(left > step)
        at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= MAX_BITS]
        yield prints[at], prints[at + step]


def near_links(prints: DataFrame, block_rows: int = 2048) -> DataFrame:
    """(src, dst): links that join the same groups as all pairs of ``fingerprint`` within 3 bits.

    ``prints`` holds each fingerprint once.
    """
    errors = golay_errors()
    columns = ["bucket", "lo", "hi", "side", "fingerprint"]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for start in range(0, len(values), 4096):
                part = values[start:start + 4096]
                row, key = bucket_keys(part.view(np.uint64), errors)
                yield pa.record_batch([pa.array(key), pa.array(part[row])], names=["bucket", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(columns), 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, [batch[c].to_numpy(zero_copy_only=False) for c in columns]],
                                      axis=1).astype(np.int64)
            if not held.shape[1]:
                continue
            new = np.r_[True, (held[:3, 1:] != held[:3, :-1]).any(0)]
            # The last run may go on in the next batch.
            done = held.shape[1] if batch is None else int(np.flatnonzero(new)[-1])
            run, rows, held = np.cumsum(new)[:done], held[:, :done], held[:, done:]
            for src, dst in _bucket_links(run, rows[3], rows[4]) if done else ():
                if len(src):
                    yield pa.record_batch([pa.array(src), pa.array(dst)], names=["src", "dst"])

    buckets = prints.select("fingerprint").mapInArrow(keys, "bucket long, fingerprint long")
    return (pair_blocks(buckets, "bucket", "fingerprint", block_rows).select(*columns)
            .repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi")
            .mapInArrow(compare, "src long, dst long").distinct())


def _grouped(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` (doc_id, text and others) with fingerprint and component_id in place of the text."""
    prints = staged(fingerprints(docs, words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    roots = group_roots(near_links(distinct)).withColumnRenamed("id", "fingerprint")
    rooted = distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Texts are linked when their fingerprints differ in at most 3 of 64 bits; ``component_id``
    is the smallest doc_id that links reach, the row's own included. A row without a doc_id is
    grouped like any other, but never names a group; it is null if no row of its group has one.
    """
    return _grouped(docs.select("doc_id", "text"), words).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``, by 3-word shingles."""
    return near_duplicate_groups(table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    Of repeated rows of that document one stays. Where different texts share a doc_id, each is
    judged by its own group. Rows without a doc_id stay.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    groups = staged(_grouped(keyed, words).where("doc_id IS NOT NULL").select("doc_id", "text_key", "component_id"),
                    "text-groups")
    first = groups.where("doc_id = component_id")
    twice = first.groupBy("doc_id").count().where("count > 1")
    repeated = staged(first.join(twice.hint("merge"), "doc_id", "left_semi").select("doc_id", "text_key").distinct(), "repeated-documents")

    def among(keys: DataFrame, how: str) -> DataFrame:
        same = (docs["doc_id"] == keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_key"])
        return docs.join(keys, same, how)

    copies = groups.where("doc_id != component_id").select("doc_id", "text_key")
    kept = among(copies.union(repeated), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(among(repeated, "left_semi").dropDuplicates(["doc_id"]))

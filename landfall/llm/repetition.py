"""Periodic runs of words: stretches that repeat one block of words over and over.

A run is a longest stretch with one period. It holds a *maximal pair*: the stretch without its
last period equals the stretch without its first one, and neither copy can grow by a word on
either side. So runs are found by listing maximal pairs whose distance is small beside their
length; nothing has to be extended afterwards.

Maximal pairs come from the tree of LCP intervals of the sorted suffixes, built bottom-up.
Each interval keeps the places of its suffixes in lists, one per word to their left. When two
intervals merge, places from lists of unlike left words are maximal pairs, and only the
nearest ones in the text can be close enough. The smaller interval is merged into the larger.

Most words repeat nothing nearby. Hashes of word sequences find the zones that do, with all
of every run among them, and only suffixes that start in a zone are sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import flat_bytes, text_slices

SLICE_BYTES = 1 << 22
SPACE = 32


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code, text number, first byte, end byte) of every word; equal words of ``texts`` have equal codes.

    Words are separated by blanks, tabs and line breaks. Bytes count from the first text's start.
    """
    flat, offsets = flat_bytes(texts)
    space = (flat == SPACE) | ((flat >= 9) & (flat <= 13))
    edge = np.zeros(len(flat) + 1, bool)
    edge[offsets] = True
    before, after = np.r_[True, space[:-1]] | edge[:-1], np.r_[space[1:], True] | edge[1:]
    first, end = np.flatnonzero(~space & before[:len(flat)]), np.flatnonzero(~space & after[:len(flat)]) + 1
    bounds = np.r_[0, np.cumsum(end - first)].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(flat[~space])])
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.searchsorted(offsets, first, "right") - 1, first, end


def repeating_zones(codes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end places of the zones in which every place repeats something nearby.

    A place belongs to a zone when, for some number of words ``shortest`` * 2**i, that many words
    from it on occur again no further away than their number. ``codes`` must hold a code of its
    own at each text's end, so that no repetition crosses texts.
    """
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    base = np.uint64(0xD1342543DE82EF95)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), base)])
    inverses = np.cumprod(np.r_[np.uint64(1), np.full(len(codes), inverse)])
    sums = np.r_[np.uint64(0), np.cumsum(mixed * powers[:-1])]
    low = np.uint64(max(len(codes).bit_length(), 1))
    near = np.zeros(len(codes) + 1, bool)
    places, words = np.arange(len(codes)), shortest
    while len(places := places[places + words <= len(codes)]):
        key = (sums[places + words] - sums[places]) * inverses[places]
        order = np.sort((key >> low << low) | places.astype(np.uint64))
        same = (order[1:] ^ order[:-1]) >> low == 0
        at = (order & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
        close = same & (np.diff(at) <= words)
        near[at[1:][close]] = near[at[:-1][close]] = True
        places = np.sort(at[np.r_[False, same] | np.r_[same, False]])
        words *= 2
    turns = np.flatnonzero(np.diff(np.r_[False, near]))
    return turns[::2], turns[1::2]


def sorted_suffixes(codes: np.ndarray, zone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places with ``zone`` >= 0, ordered by zone and then by the words that follow.

    Also returns how many words each has in common with the next, 0 between zones. Each zone's
    text must end with a code of its own.
    """
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max(initial=0) + 1 < len(codes):
        step = 1 << (len(ranks) - 1)
        following = np.r_[ranks[-1][step:], np.zeros(min(step, len(codes)), np.int64)]
        ranks.append(np.unique(ranks[-1] * len(codes) + following, return_inverse=True)[1].astype(np.int64))
    places = np.flatnonzero(zone >= 0)
    places = places[np.lexsort((ranks[-1][places], zone[places]))]
    a, b = places[:-1].copy(), places[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(a, len(codes) - 1)] == ranks[level][np.minimum(b, len(codes) - 1)]
        for moved in (a, b, common):
            moved[same] += 1 << level
    common[zone[places[:-1]] != zone[places[1:]]] = 0
    return places, np.r_[common, 0][:len(places)]


def maximal_pairs(places: list[int], common: list[int], left: list[int], copies: int,
                  shortest: int) -> list[tuple[int, int, int]]:
    """(start, distance, common words) of close maximal pairs among sorted suffixes.

    ``left[i]`` is the word before ``places[i]``. Pairs have ``shortest`` words in common, and
    ``copies`` times their distance. A pair at a multiple of a period comes besides the pair at the period.
    """
    pairs: list[tuple[int, int, int]] = []

    def merge(one, other, depth):
        if one[0] < other[0]:
            one, other = other, one
        reach, lists = depth // copies, one[1]
        for word, found in other[1].items():
            for class_word, held in lists.items():
                if class_word != word:
                    for x in found:
                        i = bisect_left(held, x)
                        if i < len(held) and held[i] - x <= reach:
                            pairs.append((x, held[i] - x, depth))
                        if i and x - held[i - 1] <= reach:
                            pairs.append((held[i - 1], x - held[i - 1], depth))
        for word, found in other[1].items():
            held = lists.get(word)
            if held is None:
                lists[word] = found
            elif len(found) < 8:
                for x in found:
                    insort(held, x)
            else:
                held += found
                held.sort()
        return one[0] + other[0], lists

    open_intervals: list[tuple[int, tuple]] = []
    for place, word, depth in zip(places, left, common):
        node = (1, {word: [place]})
        while open_intervals and open_intervals[-1][0] > depth:
            inner, first = open_intervals.pop()
            node = merge(first, node, inner)
        if depth >= shortest:
            if open_intervals and open_intervals[-1][0] == depth:
                node = merge(open_intervals.pop()[1], node, depth)
            open_intervals.append((depth, node))
    return pairs


def periodic_runs(codes: np.ndarray, exponent: int = 4, length: int = 6) -> np.ndarray:
    """[n, 3] start, length and period of each run, by start and period.

    A run repeats its period at least ``exponent`` times (3 or more) and has ``length`` words or
    more. ``codes`` must hold a code of its own at each text's end.
    """
    copies = exponent - 1
    shortest = min(max(length - d, copies * d) for d in range(1, length + 1))
    first, end = repeating_zones(codes, shortest)
    if not len(first):
        return np.zeros((0, 3), np.int64)
    # A run goes on behind its zone by at most three periods, each shorter than the zone.
    until = np.minimum(end + 3 * (end - first) + shortest + 1, len(codes))
    sizes = until - first + 1
    bounds = np.r_[0, np.cumsum(sizes)]
    zone = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(bounds[-1]) - bounds[zone] + first[zone]
    last = np.zeros(len(place), bool)
    last[bounds[1:] - 1] = True
    copied = np.where(last, codes.max() + 1 + zone, codes[np.minimum(place, len(codes) - 1)])
    at, common = sorted_suffixes(copied, np.where(place < end[zone], zone, -1))
    left = np.r_[-1, codes][place[at]]
    pairs = np.array(maximal_pairs(place[at].tolist(), common.tolist(), left.tolist(), copies, shortest),
                     np.int64).reshape(-1, 3)
    runs = np.c_[pairs[:, 0], pairs[:, 1] + pairs[:, 2], pairs[:, 1]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[runs[:, 1] >= length]
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array, exponent: int, length: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repeats, joined by one blank."""
    codes, text, first, end = word_codes(texts)
    starts = np.searchsorted(text, np.arange(len(texts) + 1))
    # Each text gets one more place, whose code no word has.
    separated = np.empty(len(codes) + len(texts), np.int64)
    separated[np.arange(len(codes)) + text] = codes
    separated[starts[1:] + np.arange(len(texts))] = codes.max(initial=0) + 1 + np.arange(len(texts))
    runs = periodic_runs(separated, exponent, length)
    owner = np.searchsorted(starts[1:] + np.arange(len(texts)), runs[:, 0])
    start = runs[:, 0] - owner
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, start + runs[:, 2], 1)
    np.add.at(repeated, start + runs[:, 1], -1)
    kept = np.cumsum(repeated[:-1]) == 0
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                   names=["start", "length", "period"]))
    # Every kept word is copied with the byte behind it, which becomes a blank.
    flat = np.r_[flat_bytes(texts)[0], np.uint8(SPACE)]
    first, end, text = first[kept], end[kept], text[kept]
    sizes = end - first + 1
    ends = np.cumsum(sizes)
    joined = flat[np.arange(sizes.sum()) + np.repeat(first - ends + sizes, sizes)]
    joined[ends - 1] = SPACE
    bounds = np.r_[0, ends][np.searchsorted(text, np.arange(len(texts) + 1))]
    data = joined.tobytes()
    return listed, pa.array([data[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string())


def collapse_repetition(docs: DataFrame, exponent: int = 4, length: int = 6) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs`` (doc_id, text).

    ``runs`` lists the stretches of at least ``length`` words that repeat a block of words
    ``exponent`` times or more, each by start (word number), length and period, in order of start
    and period. ``collapsed`` is the text without the repeats: of each run only the first block
    stays, unless another run repeats that too. Its words are joined by one blank.

    Null, empty and blank texts have no runs and collapse to ''. Repeated rows each get a result;
    an empty table gives none. Further columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"], SLICE_BYTES, 1 << 14):
                listed, collapsed = _collapse(texts, exponent, length)
                yield pa.record_batch([batch["doc_id"].slice(done, len(texts)), listed, collapsed],
                                      names=["doc_id", "runs", "collapsed"])
                done += len(texts)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def repetition_digests(docs: DataFrame, exponent: int = 4, length: int = 6) -> DataFrame:
    """One row per row of ``docs``: its number of runs, its most repetitive run, and hashes.

    The most repetitive run has the greatest length by period; of several it is the first, then
    the one of the smallest period. Its columns are null where there is no run. ``runs_sha256``
    hashes a line ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text.
    """
    found = collapse_repetition(docs, exponent, length)
    # Quotients of whole numbers this small are equal as doubles only where they are equal.
    ranked = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("top", ranked)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
                    F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
                    F.expr("1000 * top.length DIV -top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))

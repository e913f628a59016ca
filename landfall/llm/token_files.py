"""Token ids of a corpus as one long array in binary blocks, with Elias-Fano document boundaries.

Documents are encoded in doc_id order. A block holds the ids of consecutive documents as
little-endian integers (two bytes each if the vocabulary allows it), and where each document
ends as an Elias-Fano sequence: low bits packed, high bits as a bit map in which the i-th set
bit gives the i-th boundary. Samples of set-bit places let a reader find one boundary without
reading the map from its start. Blocks are rows of a Parquet table, so any store that Spark
can write to will do.
"""

from __future__ import annotations

import codecs
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.bpe import byte_of_char
from landfall.llm.common import table, text_slices, tokenizer_text
from landfall.session import scratch_path

BLOCK_IDS = 1 << 20
SLICE_BYTES = 1 << 21
KEPT_WORDS = 1 << 19
SAMPLE = 64
# The byte-level pre-tokenizer's split pattern, its commonest case first.
WORDS = r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCKS = ("part int, block int, first long, n_ids long, width int, doc_ids array<long>, ids binary, "
          "low_bits int, low binary, high binary, samples binary")


class EliasFano:
    """A rising sequence of ``count`` integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        places = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, bool)
        high[places] = True
        low = (values[:, None] >> np.arange(low_bits) & 1).astype(bool)
        return cls(count, low_bits, np.packbits(low, bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, count: int) -> np.ndarray:
        start, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[start // 8:(end + 7) // 8], bitorder="little")
        bits = bits[start % 8:start % 8 + end - start].reshape(count, self.low_bits)
        return bits @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value: counts set bits from the nearest sample on."""
        place = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, place // 8
        bits = self.high[byte] >> place % 8 << place % 8
        while bits.bit_count() <= left:
            left -= bits.bit_count()
            byte += 1
            bits = self.high[byte]
        for _ in range(left):
            bits &= bits - 1
        place = byte * 8 + (bits & -bits).bit_length() - 1
        return (place - i) << self.low_bits | int(self._low(i, 1)[0])

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (places - np.arange(self.count)) << self.low_bits | self._low(0, self.count)


class WordIds(dict):
    """The ids of each word as bytes, found with the tokenizers library when a word is first asked for.

    Once KEPT_WORDS are held they become the older half, which only words met again leave for the
    newer one; the rest is dropped when that is full too. So rare words never add up in memory.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        chars = byte_of_char()
        self.chars = "".join(sorted(chars, key=chars.__getitem__))
        self.older: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        if word in self.special:
            return self.special[word].to_bytes(4, "little")
        tokens = self.model.tokenize(codecs.charmap_decode(word.encode(), "strict", self.chars)[0])
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once while it is kept."""

    def __init__(self, tokenizer: str):
        self.known = WordIds(Tokenizer.from_str(tokenizer))
        self.special = list(self.known.special)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(WORDS)

    def _words(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return self.words.findall(text)
        return [word for piece in self.split.split(text)
                for word in ([piece] if piece in self.special else self.words.findall(piece))]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self._words(text))), "<u4")


def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python process for ``tokenizer``, with the words that earlier tasks met.

    Code shipped to tasks is rebuilt for each of them, so the encoder is kept in a module of its own.
    """
    kept = sys.modules.setdefault("landfall_word_encoder", ModuleType("landfall_word_encoder"))
    if getattr(kept, "tokenizer", None) != tokenizer:
        kept.tokenizer, kept.encoder = tokenizer, WordEncoder(tokenizer)
    return kept.encoder


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0) -> None:
    """Writes the ids of ``docs`` (doc_id, text) to ``path`` in doc_id order, ``end_id`` after each document.

    Null and empty texts have only the end id. Rows without a doc_id come first; rows with the
    same doc_id keep all their ids, in any order among themselves.
    """
    tokenizer = tokenizer_text(tokenizer_file)
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4

    def block(number: int, first: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([len(p) for p in parts])
        bounds = EliasFano.of(ends)
        values = [TaskContext.get().partitionId(), number, first, int(ends[-1]), width, doc_ids,
                  np.concatenate(parts).astype(f"<u{width}").tobytes(), bounds.low_bits, bounds.low, bounds.high,
                  bounds.samples]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(),
                 pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)],
                               names=[c.split()[0] for c in BLOCKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        number = first = size = 0
        doc_ids, parts = [], []
        for batch in batches:
            encoder, at = encoder or word_encoder(tokenizer), 0
            for texts in text_slices(batch["text"], SLICE_BYTES):
                doc_ids += batch["doc_id"].slice(at, len(texts)).to_pylist()
                for text in texts.to_pylist():
                    parts.append(np.append(encoder.encode(text or ""), np.uint32(end_id)))
                    size += len(parts[-1])
                at += len(texts)
                if size >= BLOCK_IDS:
                    yield block(number, first, doc_ids, parts)
                    number, first, size, doc_ids, parts = number + 1, first + size, 0, [], []
        if parts:
            yield block(number, first, doc_ids, parts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS)
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document, ``start`` being its first id's place in the whole array."""
    return _read(spark, path, "ids array<int>", lambda ids: ids.astype(np.int32))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): a check sum of each document's ids as stored."""
    return _read(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, path: str, column: str, result) -> DataFrame:
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One number per partition written, so this list is bounded by the partition count.
    sizes = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    firsts = dict(zip([p for p, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist()))
    name, kind = column.split(" ", 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):         # one block at a time in memory
                row = batch.slice(i, 1).to_pylist()[0]
                bounds = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"])
                ends = bounds.values()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                starts = np.r_[0, ends[:-1]]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + firsts[row["part"]]),
                    pa.array(ends - starts),
                    pa.array([result(ids[a:b]) for a, b in zip(starts, ends)],
                             pa.int64() if kind == "long" else pa.list_(pa.int32()))],
                    names=["doc_id", "start", "n_tokens", name])

    return blocks.mapInArrow(run, f"doc_id long, start long, n_tokens long, {column}")


def documents_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the ids of all documents under ``root`` to the shared work folder, and reads them back."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file)
    return token_file_digests(spark, path)

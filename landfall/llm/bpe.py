"""Byte-level BPE that finds a word's tokens from left to right, without replaying the merges.

A sequence of tokens is one that merging can give exactly when each token may follow the one
before it. Whether it may is found by tracing how both were merged: no merge may have joined
the end of the one with the start of the other while both were there. Answers are kept, so
that each pair of tokens is traced once.

After each byte of a word, the last token is the longest that ends there and may follow the
last token where it starts. Words and texts repeat, so each task keeps the words it has encoded.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import table, text_slices, tokenizer_text

# The byte-level pre-tokenizer's split pattern.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEPT_WORDS = 300_000
SLICE_BYTES = 1 << 22


def byte_of_char() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """Built from a vocabulary (token to id) and its merges in order."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        chars = byte_of_char()
        self.label = {i: bytes(chars[c] for c in token) for token, i in vocabulary.items()
                      if all(c in chars for c in token)}
        self.token = {label: i for i, label in self.label.items()}
        self.longest = max(map(len, self.token), default=1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.steps = len(merges)
        for step, (left, right) in enumerate(merges):
            self._add_gadget(step, vocabulary[left], vocabulary[right], vocabulary[left + right])

    def _add_gadget(self, step: int, left: int, right: int, merged: int) -> None:
        self.cut.setdefault((left, right), step)
        if merged not in self.born:
            self.born[merged], self.parts[merged] = step, (left, right)

    def open(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``: no arc on its way was cut while it was there."""
        known = self.arcs.get((state, token))
        if known is None:
            known = self.arcs[state, token] = self._trace(state, token)
        return known

    def _trace(self, state: int, token: int) -> bool:
        state_until = self.steps
        while True:
            part, part_until = token, self.steps
            while True:
                step = self.cut.get((state, part))
                if step is not None and step < state_until and step <= part_until:
                    return False
                if part not in self.parts:
                    break
                part_until, part = self.born[part], self.parts[part][0]
            if state not in self.parts:
                return True
            state_until, state = self.born[state], self.parts[state][1]

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one pre-split word."""
        if word in self.token:
            return [self.token[word]]
        last: list[int] = []
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.token.get(word[start:end])
                if token is not None and (start == 0 or self.open(last[start - 1], token)):
                    last.append(token)
                    break
        ids, end = [], len(word)
        while end:
            ids.append(last[end - 1])
            end -= len(self.label[ids[-1]])
        return ids[::-1]


class Codec:
    """Encodes and decodes whole texts with a tokenizer file's merges and special tokens."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.automaton = MergeAutomaton(spec["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.label = self.automaton.label | {i: t.encode() for t, i in self.special.items()}
        self.words = regex.compile(WORDS)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split.split(text) if any(s in text for s in self.special) else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for word in self.words.findall(piece):
                known = self.known.get(word)
                if known is None:
                    if len(self.known) >= KEPT_WORDS:
                        self.known.clear()
                        self.automaton.arcs.clear()
                    known = self.known[word] = self.automaton.encode(word.encode())
                ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.label.__getitem__, ids)).decode(errors="replace")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids) of every row of ``docs`` (doc_id, text); a null text has no ids."""
    return _coded(docs, tokenizer_file, "n_tokens long, ids array<int>", lambda codec, ids: (len(ids), ids))


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, text) of every row of ``encoded`` (doc_id, ids); null ids give a null text."""
    tokenizer = tokenizer_text(tokenizer_file)
    built: list[Codec] = []

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        if not built:
            built.append(Codec(tokenizer))
        return pa.array([None if row is None else built[0].decode(row) for row in ids.to_pylist()], pa.string())

    return encoded.select("doc_id", decode("ids").alias("text"))


def encoding_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what an encoding round trip gave, in short."""
    def digest(codec: Codec, ids: list[int]) -> tuple[int, str, str]:
        return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(codec.decode(ids).encode()).hexdigest())

    return _coded(docs, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _coded(docs: DataFrame, tokenizer_file: str | None, columns: str, result) -> DataFrame:
    tokenizer = tokenizer_text(tokenizer_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = {"array<int>": pa.list_(pa.int32()), "string": pa.string(), "long": pa.int64()}
    types = [kinds[c.split()[1]] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec, at = codec or Codec(tokenizer), 0
            for texts in text_slices(batch["text"], SLICE_BYTES):
                rows = []
                for text in texts:
                    ids = codec.encode(text.as_py() or "")
                    rows.append(result(codec, ids))
                yield pa.record_batch([batch["doc_id"].slice(at, len(rows)),
                                       *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))],
                                      names=["doc_id", *names])
                at += len(rows)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {columns}")


def documents_encoded(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document under ``root``."""
    return encoding_digests(table(spark, root, "documents"), tokenizer_file)

"""Repair of damaged conversations by the cheapest edits.

A conversation should be an optional system message and then user and assistant in turn, an
assistant last. The repair keeps, reroles or deletes each message and inserts empty ones. Its
audit is the string of the edits' initials; of equally cheap repairs, that with the smallest
audit in ASCII order counts.

Messages are read once, in order. For each way in which the conversation so far can end, the
best audit is kept. These audits share their beginnings: each is a node that points to the
audit one edit shorter, to those 2, 4, 8 and more edits shorter, and holds a rolling hash. Two
equally cheap audits are compared by a binary search for their longest common beginning;
beginnings with equal hashes are then checked letter by letter, unless they are the same node.

Once all audits in question agree on some messages, those leave memory with their texts. So a
long conversation passes through one task, as its final hash needs, without being held there. Only
messages since the last one from a user or assistant in turn may have to wait.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
EMPTY, SYSTEM, USER, ASSISTANT = range(4)       # how a conversation can end
ROLES = {USER: "user", ASSISTANT: "assistant"}
# From any end, what follows another can be followed at this extra cost or less: a message
# inserted, one deleted that was kept there.
CATCH_UP = INSERT + DELETE + TRUNCATED
SETTLE_AFTER, OUTPUT_ROWS = 512, 4096
PRIME, BASE = (1 << 61) - 1, 911382323


class Audit:
    """A string of edits that shares its beginning with others; never changed."""

    __slots__ = ("letter", "length", "hash", "shorter")

    def __init__(self, before: Audit | None = None, letter: str = "") -> None:
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % PRIME if before else 0
        self.shorter = []                       # audits 1, 2, 4, ... edits shorter
        while before:
            self.shorter.append(before)
            step = len(self.shorter) - 1
            before = before.shorter[step] if step < len(before.shorter) else None

    def plus(self, letters: str) -> Audit:
        audit = self
        for letter in letters:
            audit = Audit(audit, letter)
        return audit

    def cut(self, length: int) -> Audit:
        """Its first ``length`` edits."""
        audit = self
        while audit.length > length:
            audit = audit.shorter[(audit.length - length).bit_length() - 1]
        return audit

    def since(self, start: Audit) -> str:
        """The edits after ``start``, a beginning of it."""
        letters, audit = [], self
        while audit is not start:
            letters.append(audit.letter)
            audit = audit.shorter[0]
        return "".join(reversed(letters))


def _part(a: Audit, b: Audit, alike) -> tuple[Audit, Audit]:
    """Beginnings of ``a`` and ``b``, equally long, one edit longer than the longest ones that are ``alike``."""
    for step in range(len(a.shorter) - 1, -1, -1):
        if step < len(a.shorter) and not alike(a.shorter[step], b.shorter[step]):
            a, b = a.shorter[step], b.shorter[step]
    return a, b


def _difference(a: Audit, b: Audit) -> tuple[str, str] | None:
    """The first letters in which two equally long audits differ, compared one by one."""
    found = None
    while a is not b:
        if a.letter != b.letter:
            found = a.letter, b.letter
        a, b = a.shorter[0], b.shorter[0]
    return found


def smaller(a: Audit, b: Audit) -> bool:
    """True where the string of ``a`` comes before that of ``b``."""
    length = min(a.length, b.length)
    x, y = a.cut(length), b.cut(length)
    if x.hash == y.hash:
        letters = _difference(x, y)
    else:
        first, second = _part(x, y, lambda p, q: p.hash == q.hash)
        letters = _difference(first.shorter[0], second.shorter[0]) or (first.letter, second.letter)
    return letters[0] < letters[1] if letters else a.length < b.length


def _best(options: list[tuple]) -> dict:
    """Best (cost, audit) for each end among ``options`` (end, cost, audit, further edits).

    Left out are ends so dear that another one, edited further as theirs would be, stays cheaper.
    """
    cheapest: dict = {}
    for end, cost, *_ in options:
        cheapest[end] = min(cost, cheapest.get(end, cost))
    dearest = min(cheapest.values()) + CATCH_UP
    best: dict = {}
    for end, cost, audit, letters in options:
        if cost == cheapest[end] <= dearest:
            audit = audit.plus(letters)
            if end not in best or smaller(audit, best[end][1]):
                best[end] = cost, audit
    return best


def after_message(best: dict, role: str, fault: str | None) -> dict:
    """Best (cost, audit) for each end, once a message of ``role`` with ``fault`` has been edited."""
    options = []
    for end, (cost, audit) in best.items():
        options.append((end, cost + DELETE, audit, "D"))
        if fault in ("blank", "duplicate"):
            continue
        if fault == "truncated":
            cost += TRUNCATED
        if end == EMPTY and role[:1] == "s":
            options.append((SYSTEM, cost, audit, "K"))
        for inserted in ("", "I"):
            end = ASSISTANT if end == USER else USER
            same = role[:1] == ROLES[end][0]
            options.append((end, cost + INSERT * len(inserted) + (0 if same else RENAME), audit,
                            inserted + ("K" if same else "R")))
    return _best(options)


def completed(best: dict) -> Audit:
    """The cheapest audit of a whole conversation."""
    missing = {EMPTY: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
    return _best([(ASSISTANT, cost + INSERT * len(missing[end]), audit, missing[end])
                  for end, (cost, audit) in best.items()])[ASSISTANT][1]


class Conversation:
    """Takes the messages of one conversation in order and gives them back edited."""

    def __init__(self) -> None:
        self.start = Audit()
        self.best = {EMPTY: (0, self.start)}
        self.waiting: list[tuple] = []
        self.settle_at = SETTLE_AFTER
        self.end = EMPTY

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        self.best = after_message(self.best, role, fault)
        self.waiting.append((turn, role, text, fault))
        if len(self.waiting) >= self.settle_at:
            yield from self._settle()

    def finish(self) -> Iterator[tuple]:
        yield from self._apply(completed(self.best).since(self.start))

    def _settle(self) -> Iterator[tuple]:
        """Applies the edits that all audits in question begin with, and forgets them."""
        audits = [audit for _, audit in self.best.values()]
        common = audits[0]
        for audit in audits[1:]:
            length = min(common.length, audit.length)
            common, audit = common.cut(length), audit.cut(length)
            if common is not audit:
                common = _part(common, audit, lambda p, q: p is q)[0].shorter[0]
        while common.letter == "I":             # goes with the message after it
            common = common.shorter[0]
        yield from self._apply(common.since(self.start))
        self.start = Audit()
        known = {"": self.start}
        for end, (cost, audit) in self.best.items():
            letters = audit.since(common)
            for i in range(len(letters)):
                if letters[:i + 1] not in known:
                    known[letters[:i + 1]] = Audit(known[letters[:i]], letters[i])
            self.best[end] = cost, known[letters]
        self.settle_at = max(SETTLE_AFTER, 2 * len(self.waiting))

    def _apply(self, letters: str) -> Iterator[tuple]:
        used = 0
        for letter in letters:
            if letter == "I":
                turn, role, text, fault = None, None, "", None
            else:
                turn, role, text, fault = self.waiting[used]
                used += 1
            new_role = None
            if letter != "D":
                system = letter == "K" and role[:1] == "s"
                self.end = SYSTEM if system else ASSISTANT if self.end == USER else USER
                new_role = role if letter == "K" else ROLES[self.end]
            yield turn, role, text, fault, letter, new_role
        del self.waiting[:used]


def repair_conversations(messages: DataFrame, place: str | None = None) -> DataFrame:
    """Every message of ``messages`` (conv_id, turn, role, text) with its edit, and the inserted ones.

    Columns: conv_id, turn, role and text as they were (null and '' for inserted messages),
    fault, edit (K keep, R rerole, D delete, I insert), repaired_role (null for deleted ones).
    Rows of one conversation come together and in order. Roles count by their first letter.

    The first fault counts: ``blank`` (no text but white space), ``duplicate`` (role and text
    occurred before) or ``truncated`` (does not end in . ! or ?). Keeping costs 0, reroling and
    inserting 3, deleting 4; a truncated message that stays costs 3 more. Blank ones and
    duplicates must go.

    Messages are ordered by turn, null turns first; those of one turn by the column ``place``
    (which must be the same whenever the rows are read) or else by role and text hash. A null role or text
    reads as one blank. Repeated rows are duplicates; further columns are left out; an empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(" "))
    bare = F.rtrim(text, F.lit(SPACES))
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), (F.col(place) if place else F.lit(0)).alias("place"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("hash"), text.alias("text"),
        F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    # A mark goes before the first message of its role and text; without one, a message is a repeat.
    marks = (rows.groupBy("conv_id", "role", "hash").agg(F.min(F.struct("turn", "place")).alias("first"))
             .select("conv_id", "first.turn", "first.place", "role", "hash", F.lit(None).cast("string").alias("text"),
                     F.lit("mark").alias("fault"), F.lit(0).alias("kind")))
    ordered = (rows.withColumn("kind", F.lit(1)).unionByName(marks).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "place", "role", "hash", "kind"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output: list[tuple] = []

        def full(final: bool = False) -> Iterator[pa.RecordBatch]:
            if output and (final or len(output) >= OUTPUT_ROWS):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*output), types)], names=names)
                output.clear()

        current, conversation, marked = None, None, False
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))
            for conv_id, turn, role, text, fault in zip(*columns):
                if conversation is None or conv_id != current:
                    if conversation:
                        output += ((current, *m) for m in conversation.finish())
                    current, conversation = conv_id, Conversation()
                if fault == "mark":
                    marked = True
                    continue
                fault = fault if fault == "blank" or marked else "duplicate"
                marked = False
                output += ((current, *m) for m in conversation.add(turn, role, text, fault))
                yield from full()
        if conversation:
            output += ((current, *m) for m in conversation.finish())
        yield from full(final=True)

    key = messages.schema["conv_id"].dataType
    names = ["conv_id", "turn", "role", "text", "fault", "edit", "repaired_role"]
    types = [pa.string() if key.simpleString() == "string" else pa.int64(), pa.int64(), *[pa.string()] * 5]
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(
        run, f"conv_id {'string' if key.simpleString() == 'string' else 'long'}, turn long, role string, text string, "
             "fault string, edit string, repaired_role string")


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired``, the direct result of ``repair_conversations``.

    Counts of turns missing between the first and the last (``gaps``), of each fault, and of
    neighbouring messages whose roles don't follow each other (``illegal``), all before the repair; the
    repair's cost and audit; and a hash of the repaired messages, ``role:text`` in lines.
    """
    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    costs = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = report = None
        reports: list[tuple] = []

        def close() -> None:
            if report:
                reports.append((current, *(report[c] for c in counted), audit.decode(), digest.hexdigest()))

        def batch_of_reports() -> pa.RecordBatch:
            types = [key, *[pa.int64()] * len(counted), pa.string(), pa.string()]
            columns = list(zip(*reports)) or [()] * len(types)
            reports.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                   names=["conv_id", *counted, "audit", "repaired_sha256"])

        for batch in batches:
            key = batch["conv_id"].type
            for conv_id, turn, role, text, fault, edit, new_role in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv_id != current:
                    close()
                    current, last_turn, last_role = conv_id, None, None
                    report, audit, digest, break_before = dict.fromkeys(counted, 0), bytearray(), hashlib.sha256(), ""
                if turn is not None and turn != last_turn:
                    report["gaps"] += 0 if last_turn is None else turn - last_turn - 1
                    last_turn = turn
                if edit != "I":
                    report["illegal"] += last_role is not None and last_role + role[:1] not in ("su", "ua", "au")
                    last_role = role[:1]
                if fault:
                    report[fault] += 1
                report["cost"] += costs[edit]
                if edit != "D":
                    report["cost"] += TRUNCATED if fault == "truncated" else 0
                    digest.update(f"{break_before}{new_role}:{text}".encode())
                    break_before = "\n"
                audit += edit.encode()
            yield batch_of_reports()
        if report:
            close()
            yield batch_of_reports()

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, "
                               + ", ".join(f"{c} long" for c in counted) + ", audit string, repaired_sha256 string")

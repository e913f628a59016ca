"""Secrets in text, told apart from published examples by who else holds the same value.

Spans of three fixed kinds (assignments, access keys, long hex strings) are always reported.
Any further run of credential characters is a candidate. The hash of every value, whatever its
kind, is counted over the whole corpus by distinct repositories and distinct owners. A value
that several owners hold is a copied example; one that a single owner holds, in however many
repositories, is owned. Each span carries its counts; candidates are reported, as spans of kind
``owned``, only when they look random and their value is owned.

Only DataFrame expressions run here. Positions come from splitting a text at a pattern's
matches and adding up the lengths of the pieces, so each row is handled on its own.
Null and empty texts have no spans. Rows without a repository or an owner count as one
unnamed repository or owner. Repeated rows each keep their own spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import staged, table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# A run of credential characters that holds a digit; looked at from its first character only.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "owned")
SPANS = "array<struct<start:int,kind:int,end:int,value:string,owners:bigint,repositories:bigint>>"

# Prefix sums are built in blocks of this many pieces, which keeps a text with very many
# matches near linear.
PIECES = 256


def _prefix_sums(sizes: Column, first: Column) -> Column:
    """Sums of all earlier elements, starting from ``first``; one element more than ``sizes``."""
    return F.aggregate(sizes, F.array(first), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, value>>: leftmost non-overlapping matches, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.length(g) + F.length(v))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / PIECES).cast("int")),
                         lambda i: F.slice(steps, i * PIECES + 1, PIECES))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, n: a + n))
    ends = F.flatten(F.zip_with(F.slice(_prefix_sums(totals, F.lit(0)), 1, F.size(blocks)), blocks,
                                lambda first, b: F.slice(_prefix_sums(b, first), 2, F.size(b))))
    found = F.zip_with(ends, values, lambda e, v: F.struct((e - F.length(v)).alias("start"), e.alias("end"),
                                                           v.alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _labelled(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
        m["value"].alias("value")))


def base_spans(text: Column) -> Column:
    """Spans of the three fixed kinds, sorted by start and then kind."""
    assign = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    return F.array_sort(F.concat(_labelled(assign, "assign"), _labelled(matches(text, ACCESS), "access"),
                                 _labelled(matches(text, HEX), "hex")))


def _looks_random(value: Column) -> Column:
    """Letters mixed with digits, and at least ten different characters."""
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 10))


def _credential(span: Column) -> Column:
    """The value that a span holds: what is assigned, or else the whole span."""
    return F.when(span["kind"] == KINDS.index("assign"), F.regexp_extract(span["value"], ASSIGN, 2)).otherwise(span["value"])


def candidate_spans(text: Column, base: Column) -> Column:
    """Random-looking runs of credential characters that no span of ``base`` touches."""
    return F.filter(matches(text, CANDIDATE), lambda m: _looks_random(m["value"]) & ~F.exists(
        base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))


def ownership(values: DataFrame) -> DataFrame:
    """Distinct ``repositories`` and ``owners`` per ``value_hash``.

    Each step groups by more than the hash first, so a value that a third of all rows hold is
    reduced before its rows meet.
    """
    held = values.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("held"))
    owned = held.groupBy("value_hash", "owner").agg(F.sum("held").alias("repositories"))
    return owned.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"),
                                           F.count(F.lit(1)).alias("owners"))


def find_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source",
                 max_owners: int = 1) -> DataFrame:
    """``docs`` with column ``secret_spans``: array<struct<start, kind, end, value, owners, repositories>>.

    ``kind`` is a place in KINDS; ``owners`` and ``repositories`` count who holds the value
    anywhere in ``docs``. A candidate outside the fixed kinds is kept when at most ``max_owners``
    owners hold its value; an owner may repeat it in any number of repositories. Only rows that
    match a pattern are staged and joined; all others are settled where they are read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    matching = body.rlike(CANDIDATE) | body.rlike(HEX) | body.rlike(ACCESS) | body.rlike(ASSIGN)
    plain = docs.where(~matching).withColumn("secret_spans", F.array().cast(SPANS))
    holding = staged(docs.where(matching).withColumn("secret_base", base_spans(body))
                     .withColumn("secret_row", F.monotonically_increasing_id()), "secret-candidates")
    found = F.concat("secret_base", _labelled(candidate_spans(F.col(text), F.col("secret_base")), "owned"))
    values = holding.select(
        "secret_row", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
        F.explode(found).alias("span")).withColumn("value_hash", F.sha2(_credential(F.col("span")), 256))
    judged = (values.drop("owner", "repository").join(ownership(values), "value_hash")
              .where((F.col("span.kind") != KINDS.index("owned")) | (F.col("owners") <= max_owners))
              .groupBy("secret_row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "span.value", "owners", "repositories"))).alias("secret_spans")))
    resolved = (holding.drop("secret_base").join(judged, "secret_row", "left")
                .withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(SPANS))))
    return plain.unionByName(resolved.drop("secret_row"))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each fixed kind, a digest of them, all spans as text, and who holds their values.

    ``holders`` has ``owned`` or ``copied``, the owners and the repositories of each span's value,
    in the order of ``spans``; ``n_owned`` and ``n_copied`` count the spans of either sort.
    """
    found = find_secrets(docs.select("doc_id", "text", "source"))
    spans = F.col("secret_spans")

    def count(name: str, test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(spans, test)).cast("long").alias(f"n_{name}")

    def of_kind(kind: str) -> Column:
        return count(kind, lambda s: s["kind"] == KINDS.index(kind))

    base = F.filter(spans, lambda s: s["kind"] != KINDS.index("owned"))
    holders = F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.when(s["owners"] <= 1, "owned").otherwise("copied"), s["owners"].cast("string"),
        s["repositories"].cast("string"))), ",")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"),
                        _written(spans).alias("spans"), count("owned", lambda s: s["owners"] <= 1),
                        count("copied", lambda s: s["owners"] > 1), holders.alias("holders"))


def documents_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document under ``root``, with owned credentials told from copied examples."""
    return secret_report(table(spark, root, "documents"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with the values of all secrets in ``text`` replaced by ``mask``; null texts stay null."""
    # Further columns may be named like those that the search adds.
    others = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    found = find_secrets(docs.select(*[F.col(f"`{c}`").alias(others.get(c, c)) for c in docs.columns]))
    owned = F.array_distinct(F.transform(F.filter("secret_spans", lambda s: s["kind"] == KINDS.index("owned")),
                                         lambda s: s["value"]))
    text = F.aggregate(owned, F.col("text"), lambda t, value: F.replace(t, value, F.lit(mask)))
    text = F.regexp_replace(text, ASSIGN_VALUE, "$1" + mask)
    text = F.regexp_replace(F.regexp_replace(text, ACCESS, mask), HEX, mask)
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, text).otherwise(F.col("text"))).select(
        *[F.col(others.get(c, c)).alias(c) for c in docs.columns])

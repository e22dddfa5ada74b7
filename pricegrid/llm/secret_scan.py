"""Secrets in texts, told apart by who else holds them.

Patterns find assignments (``token = "..."``), access keys, long hexadecimal
strings and other long random-looking strings. Every value found is then
counted over the whole corpus by the different texts that hold it and their
owners; copies of one text count once, whoever has them. A value that stands in
texts of several owners, or in many texts of one, is a copied example; any other
looks like a live credential. Random-looking strings are reported only when they
look live.

Only built-in expressions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import named, stored
from pricegrid.llm.exact_dedup import normalised

_ASSIGN = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
           r"([A-Za-z0-9+/_.=-]+)")
# Kind, pattern, the group that is the value, and the value's least length.
# The kinds are listed in the order in which spans with equal starts appear.
PATTERNS = (
    ("assign", _ASSIGN, 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("random", r"[A-Za-z0-9+/_-]{28,}", 0, 28),
)
BASE_KINDS = ("assign", "access", "hex")
# Matches of a text whose spans are put together at a time.
BLOCK = 256
# A value in different texts of more owners than this is taken for a copied example,
MOST_OWNERS = 1
# and so is one in more different texts than this, even if all have the same owner.
MOST_TEXTS = 20


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """The texts between the matches, the matches and their values; null without any match.

    A first search for a long enough match spares most texts the extraction.
    """
    search = pattern.removesuffix("+)") + f"{{{least}}})" if pattern.endswith("+)") else pattern
    return F.when(text.rlike(search), F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values")))


def _spans(number: int, kind: str, least: int) -> str:
    """SQL that turns the matches in column ``kind`` into spans in code points.

    Starts are running sums, taken block by block: an array grows by being
    copied, so one that grew by all matches of a long text would take quadratic time.
    """
    fits = f"length(m.values[i]) >= {least}"
    if kind == "random":
        fits += " and m.hits[i] rlike '[0-9]' and m.hits[i] rlike '[a-z]' and m.hits[i] rlike '[A-Z]'"
    empty = "cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)"
    blocks = f"sequence(0, (size(m.hits) - 1) div {BLOCK})"
    block = f"sequence(b * {BLOCK}, least((b + 1) * {BLOCK}, size(m.hits)) - 1)"
    length = "length(m.gaps[i]) + length(m.hits[i])"
    starts = (f"aggregate(transform({blocks}, b -> aggregate({block}, 0, (a, i) -> a + {length})), "
              "array(0), (a, n) -> array_append(a, element_at(a, -1) + n))")
    spans = (f"aggregate({block}, named_struct('at', starts[b], 'found', {empty}), (a, i) -> named_struct("
             f"'at', a.at + {length}, 'found', if({fits}, array_append(a.found, named_struct("
             f"'start', a.at + length(m.gaps[i]), 'kind', {number}, 'end', a.at + {length}, "
             "'value', m.values[i])), a.found)), a -> a.found)")
    return (f"coalesce(transform(array({kind}), m -> transform(array({starts}), starts -> "
            f"flatten(transform({blocks}, b -> {spans})))[0])[0], {empty})")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    owner_col: str = "source") -> DataFrame:
    """doc_id, owner, text_hash and all candidate spans of each document, in order of their start.

    Texts that differ in white space only have the same hash; it is null without spans.
    A span has start, kind (position in ``PATTERNS``), end (exclusive) and
    value. A random-looking string that overlaps a span of another kind is no
    candidate of its own. Null texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(named(id_col).alias("doc_id"), named(owner_col).alias("owner"),
                       named(text_col).alias("text"))
    matches = rows.select("doc_id", "owner", "text", *(
        _matches(text, pattern, group, least).alias(kind)
        for kind, pattern, group, least in PATTERNS))
    spans = matches.select("doc_id", "owner", F.when(
        F.coalesce(*(F.col(kind)["hits"] for kind, *_ in PATTERNS)).isNotNull(),
        F.xxhash64(normalised(F.col("text")))).alias("text_hash"), *(
        F.expr(_spans(i, kind, least)).alias(kind)
        for i, (kind, _, _, least) in enumerate(PATTERNS)))
    return spans.select("doc_id", "owner", "text_hash", F.expr(
        "transform(array(concat(assign, access, hex)), base -> array_sort(concat(base, filter("
        "random, r -> not exists(base, b -> b.start < r.end and r.start < b.end)))))[0]").alias("spans"))


def holders(candidates: DataFrame) -> DataFrame:
    """Different owners, texts and documents for each hash of a value.

    A text that several owners have counts for the first of them only. Counted
    in steps, so that a value in a large share of all documents is never
    gathered in one place.
    """
    return (candidates.select("doc_id", "owner", "text_hash", F.inline("spans"))
            .groupBy(F.xxhash64("value").alias("value_hash"), "text_hash", "owner", "doc_id")
            .agg(F.lit(1))
            .groupBy("value_hash", "text_hash").agg(F.min("owner").alias("owner"),
                                                    F.count("*").alias("documents"))
            .groupBy("value_hash", "owner").agg(F.count("*").alias("texts"),
                                                F.sum("documents").alias("documents"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("texts").alias("texts"),
                                       F.sum("documents").alias("documents")))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         owner_col: str = "source", most_owners: int = MOST_OWNERS,
         most_texts: int = MOST_TEXTS) -> DataFrame:
    """The secrets of each document: doc_id and an array of spans, one row per document.

    A span has start, kind, end, value, owners, texts, documents (as counted by
    ``holders``) and live. A null owner counts as an owner of its own.
    """
    found = stored(find_candidates(docs, id_col, text_col, owner_col)
                   .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    held = stored(holders(found), "secret-holders")
    spans = found.select("row", F.inline("spans")).withColumn("value_hash", F.xxhash64("value"))
    judged = (spans.join(held, "value_hash")
              .withColumn("live", (F.col("owners") <= most_owners)
                          & (F.col("texts") <= most_texts))
              .where(F.col("live") | (F.col("kind") < len(BASE_KINDS)))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "start", "kind", "end", "value", "owners", "texts", "documents", "live"))).alias("secrets")))
    return (found.select("row", "doc_id").join(judged, "row", "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(
                judged.schema["secrets"].dataType)).alias("secrets")))


def span_text(secrets: str, base_only: bool = False) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = ", ".join(f"'{kind}'" for kind, *_ in PATTERNS)
    chosen = f"filter({secrets}, s -> s.kind < {len(BASE_KINDS)})" if base_only else secrets
    return F.expr(f"array_join(transform({chosen}, s -> concat_ws(':', array({kinds})[s.kind], "
                  "s.start, s.end)), ',')")


def digest(scanned: DataFrame) -> DataFrame:
    """Counts by kind, a hash of the base spans, all spans as text and the live values' count."""
    counts = (F.expr(f"cast(size(filter(secrets, s -> s.kind = {i})) as long)").alias(f"n_{kind}")
              for i, kind in enumerate(BASE_KINDS))
    return scanned.select("doc_id", *counts,
                          F.sha2(span_text("secrets", base_only=True), 256).alias("base_sha256"),
                          span_text("secrets").alias("spans"),
                          F.expr("cast(size(filter(secrets, s -> s.live)) as long)").alias("n_live"))

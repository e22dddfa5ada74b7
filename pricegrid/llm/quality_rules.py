"""Quality rules as a bitmask ledger with versioned policies.

Every rule is evaluated once per document. The ledger keeps the measurements
and one integer in which bit r is set if rule r failed. A policy is the set of
rules that reject, so a new policy, or the question what a rule alone rejects,
needs only the ledger and no text.

Only built-in expressions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import BLANKS, WORD, named

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
_WINDOW = 5

# Bit, name and the condition under which the rule fails.
RULES = (
    (0, "few_words", "n_words < 10"),
    (1, "repeated_words", "100 * n_repeat_words > 20 * n_words"),
    (2, "word_length", "word_chars < 3 * n_words or word_chars > 12 * n_words"),
    (3, "symbols", "10 * n_symbols > n_words"),
    (4, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
)
BASE_RULES = ("few_words", "repeated_words")
# Policies by version: the rules that reject a document.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "word_length", "symbols", "repeated_lines"),
}


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << bit for bit, name, _ in RULES if name in names)


def _repeated_window_words(words: str) -> str:
    """SQL for the number of words in windows that the text holds twice or more.

    Each window is a hash. Sorted with their positions, equal windows are
    neighbours; the positions of repeated ones then count the words they cover.
    A text without a repeated window skips the sort.
    """
    at = ", ".join(f"h[i + {k}]" for k in range(_WINDOW))
    windows = (f"transform(sequence(0, size(h) - {_WINDOW}), i -> xxhash64({at}))")
    repeated = ("array_sort(transform(filter(sequence(0, size(s) - 1), i -> "
                "(i > 0 and s[i].w = s[i - 1].w) or (i < size(s) - 1 and s[i].w = s[i + 1].w)), "
                "i -> s[i].i))")
    covered = (f"aggregate({repeated}, named_struct('n', 0, 'end', 0), (a, p) -> named_struct("
               f"'n', a.n + p + {_WINDOW} - greatest(p, a.end), 'end', p + {_WINDOW}), a -> a.n)")
    count = (f"transform(array(sort_array(transform(w, (w, i) -> struct(w, i)))), s -> {covered})[0]")
    return (f"transform(array(transform({words}, x -> xxhash64(x))), h -> if(size(h) < {_WINDOW}, 0, "
            f"transform(array({windows}), w -> if(size(array_distinct(w)) = size(w), 0, {count}))[0]"
            "))[0]")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements that the rules use, one row per document.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (of these, equal to an earlier one) and n_repeat_words
    (words in five-word windows that occur twice or more). A null text has none
    of anything.
    """
    text = F.coalesce(named(text_col), F.lit(""))
    rows = docs.select(named(id_col).alias("doc_id"), text.alias("text"))
    words = f"regexp_extract_all(text, r'({WORD})', 1)"
    lines = rf"filter(split(text, '\n', -1), x -> x rlike r'[^{BLANKS}]')"
    return (rows.select(
        "doc_id",
        F.expr(f"transform(array({words}), w -> struct(size(w) as n_words, "
               f"{_repeated_window_words('w')} as n_repeat_words))[0]").alias("w"),
        F.expr(f"transform(array({lines}), x -> struct(size(x) as n_lines, "
               "size(x) - size(array_distinct(x)) as n_dup_lines))[0]").alias("l"),
        F.length(F.translate("text", _SPACES, "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).alias("n_symbols"))
        .select("doc_id", *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
            "w.n_words", "word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines",
            "w.n_repeat_words"))))


def failures() -> Column:
    """The integer whose bits are the failed rules, from the measurements."""
    return F.expr(" | ".join(f"if({failed}, {1 << bit}, 0)" for bit, _, failed in RULES))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and ``failed_rules`` for each document; an empty table gives none."""
    return measure(docs, id_col, text_col).withColumn("failed_rules", failures())


def apply_policy(entries: DataFrame, version: int) -> DataFrame:
    """Add ``kept``: whether no rule of the policy failed."""
    return entries.withColumn(
        "kept", F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[version]))) == 0)


def ablation(entries: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents it rejects, and those that it alone rejects.

    One pass over the ledger's bits; no rule is evaluated again.
    """
    active = mask(POLICIES[version])
    rules = [(1 << bit, name) for bit, name, _ in RULES if active >> bit & 1]
    hits = F.col("failed_rules").bitwiseAND(F.lit(active))
    by_bits = entries.groupBy(hits.alias("hits")).agg(F.count("*").alias("documents"))
    return (by_bits.select("hits", "documents", F.inline(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit")) for bit, name in rules))))
        .groupBy("rule").agg(
            F.coalesce(F.sum(F.when(F.col("hits").bitwiseAND(F.col("bit")) != 0,
                                    F.col("documents"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("hits") == F.col("bit"), F.col("documents"))),
                       F.lit(0)).alias("rejected_alone")))

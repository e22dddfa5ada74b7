"""The corpus operators applied to a folder of tables.

Every job takes the Spark session and the folder and returns one row per
document, page, piece or call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm import (
    exact_dedup,
    language_id,
    lexical_search,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    tool_calls,
    toxicity,
    url_filter,
)
from pricegrid.sources.tables import read_table

# Tokens up to which a document fits its model.
TOKEN_LIMIT = 512
# Score from which a document counts as toxic.
TOXIC_SCORE = 0.7
URL_RULES = (
    (url_filter.ALLOW, "com/"),
    (url_filter.BLOCK, "example.com/en/"),
    (url_filter.ALLOW, "www.example.com/en/"),
    (url_filter.BLOCK, "net/es/"),
    (url_filter.BLOCK, "net/fr/"),
)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    counts = mixing.mix_counts(read_table(spark, tables, "documents"))
    return counts.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    entries = quality_rules.apply_policy(
        quality_rules.ledger(read_table(spark, tables, "documents")), version=2)
    base = quality_rules.mask(quality_rules.BASE_RULES)
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words",
                          (F.col("failed_rules").bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
                          "kept", "failed_rules")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.with_checksum(packing.pack(read_table(spark, tables, "documents")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables, "documents")
    held_out = held_out_part(4, 2)
    dictionaries = language_id.learn(docs.where(~held_out))
    return (language_id.identify(docs, dictionaries)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))


def held_out_part(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from labelled documents outside the held-out part."""
    known = labels.where(~held_out_part(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(docs.select("doc_id", "text"), known)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document; a third of them is held out from learning."""
    docs = read_table(spark, tables, "documents")
    model = toxicity_model(docs, read_table(spark, tables, "labels"))
    return toxicity.scores(docs, model).select(
        "doc_id", held_out_part(3, 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block verdict of each page's URL."""
    pages = read_table(spark, tables, "pages")
    return url_filter.judge(pages, URL_RULES, url_filter.fit(labelled_urls(pages)))


def labelled_urls(pages: DataFrame) -> DataFrame:
    """URLs with the verdict of their rule as label, or that of the host's words without a rule."""
    url = F.col("url")
    return pages.select("url", F.coalesce(url_filter.label_by_rules(url, URL_RULES),
                                          url_filter.label_by_words(url)).alias("label"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of each document, told apart by how many sources hold them."""
    return secret_scan.digest(secret_scan.scan(read_table(spark, tables, "documents")))


def linked_tool_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Every tool call of the chats, linked to its result, ordered, validated and serialised."""
    return tool_calls.link_calls(read_table(spark, tables, "tool_messages"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    return lexical_search.search(read_table(spark, tables, "documents"),
                                 read_table(spark, tables, "benchmark"), best=50)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the token limit."""
    counts = token_counts.token_counts(read_table(spark, tables, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""From raw documents to packed training sequences.

The stages run one after the other: toxic documents go, then repeated texts,
then near-duplicates; what is left is mixed to the sources' target weights
and packed into token sequences. Each stage reads the Parquet table that the
one before it wrote, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricegrid.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from pricegrid.llm.common import stored
from pricegrid.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model learned from ``labels``."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, jobs.TOXIC_SCORE)


def drop_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most four bits."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens, with their token ids."""
    return packing.pack(docs, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_repeated),
    ("near dedup", drop_near_repeated),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

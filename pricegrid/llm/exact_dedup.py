"""Exact deduplication with a two-pass Bloom filter.

The first pass sets the bits of every text's hash in a filter and notes the
bits of hashes that were there before. The second pass tests every text
against the noted bits: a text that fails has no equal and passes straight
through, and only the others are shuffled and compared.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space. A null text counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import BLANKS, free_name, named, stored

# Bits per expected text, and the bounds of a filter. At its upper bound it
# takes 64 MB; with still more texts it lets more single texts through to the
# comparison, which changes the work but not the result.
BITS_PER_TEXT = 12
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29
_BLOCK = 1 << 13  # bytes of the filter that travel as one row, at most


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{BLANKS}]+", " ")


def filter_bits(texts: int) -> int:
    """Size of the filter: a power of two within fixed bounds."""
    wanted = max(LEAST_BITS, min(MOST_BITS, texts * BITS_PER_TEXT))
    return 1 << (wanted - 1).bit_length()


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each 64-bit hash."""
    h = hashes.view(np.uint64)
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)])


def _holds(filter_: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which hashes have all their bits set."""
    byte = filter_[places >> np.uint64(3)]
    return ((byte >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _put(filter_: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(filter_, (places >> np.uint64(3)).ravel(),
                     np.uint8(1) << (places & np.uint64(7)).astype(np.uint8).ravel())


def _packed(block: np.ndarray) -> bytes:
    """A block as the two-byte positions of its set bits where these are shorter.

    One task sets few bits of a large filter, so what it sends grows with its
    texts and not with the filter.
    """
    used = np.flatnonzero(block)
    if len(used) < _BLOCK // 2:
        byte, bit = np.nonzero(np.unpackbits(block[used, None], axis=1, bitorder="little"))
        if 2 * len(byte) < _BLOCK:
            return (used[byte] * 8 + bit).astype("<u2").tobytes()
    return block.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    if len(packed) == _BLOCK:
        return np.frombuffer(packed, np.uint8).copy()
    bits = np.zeros(8 * _BLOCK, np.uint8)
    bits[np.frombuffer(packed, "<u2")] = 1
    return np.packbits(bits, bitorder="little")


def _filters_of_partition(bits: int):
    def run(batches):
        seen, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            hashes, times = np.unique(batch.column(0).to_numpy(zero_copy_only=False),
                                      return_counts=True)
            places = _places(hashes, bits)
            _put(again, places[:, (times > 1) | _holds(seen, places)])
            _put(seen, places)
        for at in range(0, len(seen), _BLOCK):
            if seen[at:at + _BLOCK].any():
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([at // _BLOCK], pa.int32()),
                    "seen": [_packed(seen[at:at + _BLOCK])],
                    "again": [_packed(again[at:at + _BLOCK])]})
    return run


def _merge_blocks(batches):
    """Join the partitions' filters: a bit set in two of them was seen again."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            seen, again = (_unpacked(row[k]) for k in ("seen", "again"))
            if row["block"] in merged:
                s, a = merged[row["block"]]
                a |= again | (s & seen)
                s |= seen
            else:
                merged[row["block"]] = seen, again
    for block, (_, again) in merged.items():
        if again.any():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "again": [again.tobytes()]})


def maybe_repeated(hashes: DataFrame, texts: int):
    """First pass over a frame with one bigint hash column.

    Returns a function for the second pass that maps a hash column to a
    boolean: false means that no other row has this hash. Only the finished
    filter reaches the Spark driver; its size is bounded by ``MOST_BITS``.
    """
    bits = filter_bits(texts)
    blocks = (hashes.mapInArrow(_filters_of_partition(bits), "block int, seen binary, again binary")
              .repartition("block").mapInArrow(_merge_blocks, "block int, again binary"))
    again = np.zeros(bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        again[row["block"] * _BLOCK:(row["block"] + 1) * _BLOCK] = np.frombuffer(
            row["again"], np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(again.tobytes())

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        known = np.frombuffer(shared.value, np.uint8)
        return pa.array(_holds(known, _places(column.to_numpy(zero_copy_only=False), bits)))

    return test


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """For each document, which document of its group of equal texts stays.

    Returns doc_id, keep_id (smallest id of the group), group_size, kept and
    text_sha256 for every row. Rows that repeat an id with the same text are
    one document: all of them are kept. A null id stays only in a group
    without any other. Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    digests = stored(docs.select(named(id_col).alias("doc_id"),
                                 F.sha2(normalised(named(text_col)), 256).alias("text_sha256")),
                     "text-digests")
    hashed = F.xxhash64("text_sha256")
    test = maybe_repeated(digests.select(hashed.alias("hash")), digests.count())
    tested = digests.withColumn("repeated", test(hashed))
    repeats = stored(tested.where("repeated").drop("repeated"), "repeated-digests")
    groups = stored(repeats.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                                       F.count("*").alias("group_size")),
                    "equal-texts")
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    single = (tested.where("not repeated")
              .select("doc_id", F.col("doc_id").alias("keep_id"),
                      F.lit(1).cast("long").alias("group_size"), "text_sha256"))
    return (repeats.join(groups, "text_sha256").select(columns).unionByName(single)
            .select("doc_id", "keep_id", "group_size",
                    F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeated texts: of equal texts the smallest id stays.

    Exactly one row of each group stays, also when rows repeat an id. All
    columns are returned unchanged. Texts that have no equal are not shuffled;
    of the others every task first keeps its own smallest id.
    """
    key, repeated, row = (free_name(docs, n) for n in ("text_key", "repeated", "row"))
    text = normalised(named(text_col))
    test = maybe_repeated(docs.select(F.xxhash64(text).alias("hash")), docs.count())
    tested = docs.withColumn(repeated, test(F.xxhash64(text)))
    kept = (tested.where(named(repeated))
            .select(F.sha2(text, 256).alias(key), F.struct(*map(named, docs.columns)).alias(row))
            .groupBy(key)
            .agg(F.min_by(row, F.struct(named(row)[id_col].isNull(), named(row)[id_col]))
                 .alias(row))
            .select(f"{row}.*"))
    return tested.where(~named(repeated)).drop(repeated).unionByName(kept)

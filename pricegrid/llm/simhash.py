"""Near-duplicates by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the
hashes of the text's word shingles. Two texts are linked when their
fingerprints differ in at most ``distance`` bits. The links are found without
comparing all pairs: the fingerprint is cut into so few segments that in one
of them two linked fingerprints differ by at most one bit. Every segment is
indexed as it is and with each of its bits left out in turn, and an equality
join on these signatures finds the pairs, whose distance is then verified.

One segment has about 21 bits for a distance of four. Billions of fingerprints
would share each such key with thousands of others, so for them two or three
segments of a finer cut make one key of up to 32 bits. The links are the same.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import free_name, named, stored
from pricegrid.llm.components import connected_components

SEED = 42
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
# Fingerprints that may share a signature on average before keys get longer.
SHARING = 128
_SLICE = 1 << 16  # hashes counted at once, which bounds the memory for long texts


def text_fingerprint(text: bytes, words_per_shingle: int) -> int:
    """Fingerprint of one UTF-8 text; 0 for a text without words."""
    words = _WORDS.findall(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - words_per_shingle + 1)
    ends = ends[words_per_shingle - 1:] if len(words) > words_per_shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED)
                       for s, e in zip(starts[:last].tolist(), ends.tolist(), strict=True)],
                      np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at:at + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """SimHash of a text column as a bigint; null counts as an empty text."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t, words_per_shingle)
                 for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(F.coalesce(text, F.lit("")))


def keys(distance: int, together: int) -> list[int]:
    """Bit masks of the keys, one of which differs by at most one bit between linked fingerprints.

    Each mask joins ``together`` segments of the coarsest cut that allows this.
    With one segment, half of the differing bits may meet in each other one.
    With more, each differing bit can spoil one segment, and one spoilt
    segment may be in the key.
    """
    count = distance // 2 + 1 if together == 1 else distance + together - 1
    cuts = [64 * k // count for k in range(count + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, together)]


def segments_together(prints: int, distance: int) -> int:
    """How many segments make one key, so that few of this many fingerprints share it."""
    for together in (1, 2):
        if prints >> min(mask.bit_count() for mask in keys(distance, together)) < SHARING:
            return together
    return 3


def _signatures(prints: DataFrame, masks: list[int], bit: int) -> DataFrame:
    """Signatures of one side of the join.

    ``left_out`` is the number of the mask times 65 plus the left-out bit, or
    plus 64 for a whole key. Of two keys that differ in one bit only, one has
    that bit set and the other has not, so each side lists only the signatures
    whose left-out bit has its own value.
    """
    found = []
    for number, mask in enumerate(masks):
        part = f"(print & {mask - (mask >> 63 << 64)}L)"
        bits = ", ".join(str(k) for k in range(64) if mask >> k & 1)
        found.append(f"array(struct({65 * number + 64} as left_out, {part} as rest))")
        found.append(f"transform(filter(array({bits}), i -> getbit(print, i) = {bit}), "
                     f"i -> struct(i + {65 * number} as left_out, {part} & ~shiftleft(1L, i) as rest))")
    return prints.selectExpr("print", "node", f"inline(concat({', '.join(found)}))")


def links(prints: DataFrame, distance: int, together: int = 1) -> DataFrame:
    """Pairs of fingerprints that differ in 1 to ``distance`` bits.

    ``prints`` has one row for each different fingerprint: ``print`` and
    ``node``. The distance is part of the join condition, so that only real
    links leave the join. ``together`` segments make one key; it changes the
    work, not the pairs.
    """
    masks = keys(distance, together)
    a, b = (_signatures(prints, masks, bit).alias(side) for bit, side in ((0, "a"), (1, "b")))
    # Spark takes the signatures, dozens for each fingerprint, to be as small as the
    # fingerprints. Without the hint it would gather and broadcast them.
    return (a.join(b.hint("merge"), F.expr("a.left_out = b.left_out and a.rest = b.rest and "
                             "(a.left_out % 65 < 64 or a.print < b.print) and "
                             f"bit_count(a.print ^ b.print) <= {distance}"))
            .selectExpr("a.node as a", "b.node as b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of near-equal texts for each document.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that the document reaches over links, itself included.
    Texts with equal fingerprints are linked first, so that copies cost no
    pairs. Null and blank texts have fingerprint 0 and are linked like any
    other. Other columns are ignored; an empty table gives an empty result.
    """
    prints = stored(docs.select(named(id_col).alias("doc_id"),
                                fingerprint(named(text_col), words_per_shingle).alias("print")),
                    "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    together = segments_together(nodes.count(), distance)
    found = connected_components(links(nodes, distance, together))
    groups = stored(nodes.join(found, "node", "left")
                    .select("print", F.coalesce("component", "node").alias("component_id")),
                    "fingerprint-groups")
    return (prints.join(groups, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one of each group of near-equal texts: the smallest id.

    All columns are returned unchanged. Rows without an id stay.
    """
    drop = free_name(docs, "dropped_id")
    groups = near_duplicates(docs, id_col, text_col, words_per_shingle, distance)
    dropped = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(drop)),
                     "near-duplicates")
    return docs.join(dropped, named(id_col) == named(drop), "left_anti")

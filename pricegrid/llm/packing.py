"""Packing of documents into token sequences of a fixed length.

A document's tokens are followed by an end token. Documents longer than a
sequence are first cut into full windows. What remains is packed best-fit
decreasing: the longest piece first, each into the open sequence with the
least room that still takes it, which a segment tree over the remaining
capacities finds in a few steps.

Every task packs the documents of its own partition as it reads them, so no
text and no token is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricegrid.llm.common import named

END_TOKEN = 0
# Pieces that a task packs together, and the bytes they may take.
PACK_PIECES, PACK_BYTES = 1 << 15, 1 << 26
_CACHED_WORDS = 300_000
# Blanks in a row from which they are encoded apart, and what the vocabulary takes for one.
LONG_RUN = 50_000
_BLANK = r"[^\S\x1c-\x1f]"
# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
         r"""|\s+(?!\S)|\s+""")


class WordTokenizer:
    """Byte-level BPE that remembers the tokens of words.

    Tokens never reach over the end of a word, so a text's tokens are those of
    its words with the spaces before them. Words not seen before are encoded
    together in one call. A text with other white space than spaces and line
    feeds is encoded as a whole, and so is one that holds an added token of the
    vocabulary, such as ``<|endoftext|>``, which is a single token wherever it
    stands. Added tokens are listed in the JSON file beside the ranks, if any.
    Very long runs of blanks, for which the split pattern needs too much memory,
    are cut out where the pattern would cut and encoded apart.
    """

    _words = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
    _odd_space = re.compile(r"[^\S \n]")
    # Starts at the first blank of a run only, so that the search takes linear time.
    _long_run = re.compile(rf"{_BLANK}(?<!{_BLANK}{_BLANK}){_BLANK}{{{LONG_RUN - 1},}}")

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._added: dict[str, int] = {}
        described = os.path.splitext(ranks_file)[0] + ".json"
        if os.path.exists(described):
            with open(described, encoding="utf-8") as f:
                self._added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        self._encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens=self._added)
        self._blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks,
                                         special_tokens={})
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._bytes[rank] = len(token)
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode words in one call and cut the tokens at the words' ends."""
        tokens = self._encode("".join(words))
        ends = np.cumsum([len(w.encode()) for w in words])
        cuts = np.searchsorted(np.cumsum(self._bytes[np.frombuffer(tokens, np.uint32)]), ends) + 1
        start = 0
        for word, cut in zip(words, (4 * cuts).tolist(), strict=True):
            self._known[word] = tokens[start:cut]
            start = cut

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if len(text) < LONG_RUN:
            return self._encode_text(text)
        tokens, start = [], 0
        for run in self._long_run.finditer(text):
            # The last blank before other characters goes with them.
            end = run.end() - (run.end() < len(text))
            tokens += [self._encode_text(text[start:run.start()]),
                       array("I", self._blanks.encode_ordinary(text[run.start():end])).tobytes()]
            start = end
        return b"".join([*tokens, self._encode_text(text[start:])])

    def _encode_text(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        if self._odd_space.search(text):
            return self._encode(text)
        words = self._words.findall(text)
        if not words:
            return b""
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        # The first word may have no space before it; it is encoded alone.
        head = self._known.get(words[0])
        if head is None:
            head = self._known[words[0]] = self._encode(words[0])
        if fresh := [w for w in dict.fromkeys(words) if w not in self._known]:
            self._learn(fresh)
        return b"".join(map(self._known.__getitem__, words))


class RoomTree:
    """Segment tree over remaining capacities that finds the tightest open sequence."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        at = room + self._leaves
        while at:
            self._count[at] += 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        at = length + self._leaves
        while not self._count[at]:
            while at & 1:  # a right child: nothing to the right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._count[2 * at] else 2 * at + 1
        room = at - self._leaves
        while at:
            self._count[at] -= 1
            at >>= 1
        return room, self._open[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Sequence number and offset for each piece."""
    tree, used = RoomTree(capacity), 0
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found, used = (capacity, used), used + 1
        room, sequence = found
        places[i] = sequence, capacity - room
        if room > lengths[i]:
            tree.add(room - lengths[i], sequence)
    return places


def _pack_partition(ranks_file: str, capacity: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(ranks_file)
        end = array("I", [END_TOKEN]).tobytes()
        sequence = TaskContext.get().partitionId() << 36
        rest: list[tuple] = []
        held = 0

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                schema=schema)

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            places = best_fit_decreasing([r[2] for r in rest], capacity)
            rows = [(*r, sequence + s, o) for r, (s, o) in zip(rest, places, strict=True)]
            sequence += 1 + max(s for s, _ in places)
            return batch(rows)

        for docs in batches:
            for at in range(0, docs.num_rows, 256):
                full = []
                for doc_id, text in zip(docs.column(0)[at:at + 256].to_pylist(),
                                        docs.column(1)[at:at + 256].to_pylist(), strict=True):
                    tokens = tokenizer.encode(text or "") + end
                    count = len(tokens) // 4
                    for start in range(0, count - capacity + 1, capacity):
                        full.append((doc_id, start, capacity,
                                     tokens[4 * start:4 * (start + capacity)], count, sequence, 0))
                        sequence += 1
                    if left := count % capacity:
                        rest.append((doc_id, count - left, left, tokens[-4 * left:], count))
                        held += 4 * left
                if full:
                    yield batch(full)
                if len(rest) >= PACK_PIECES or held >= PACK_BYTES:
                    yield packed()
                    rest.clear()
                    held = 0
        if rest:
            yield packed()
    return run


def pack(docs: DataFrame, length: int = 1024, id_col: str = "doc_id", text_col: str = "text",
         ranks_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row for each piece of a document: doc_id, start (its
    document's tokens before it), length, tokens (little-endian unsigned
    32-bit ids), doc_tokens (with the end token), sequence_id and offset in
    that sequence. Pieces of a sequence lie side by side from 0. A null or
    empty text is one end token; repeated rows are packed as often as they
    occur. ``ranks_file`` is the vocabulary, readable on every executor; by
    default the byte-level BPE in the folder TOKENIZER_DIR. The JSON file of the
    same name beside it lists the added tokens.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("start", pa.int64()),
                        ("length", pa.int64()), ("tokens", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])
    return rows.mapInArrow(
        _pack_partition(ranks_file, length, schema),
        f"doc_id {id_type.simpleString()}, start long, length long, tokens binary, "
        "doc_tokens long, sequence_id long, offset long")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their token ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

"""Token counts by byte-pair merges over ragged arrays, without making the tokens.

A text is split into pre-tokens as the vocabulary's tokenizer splits it. The
pre-tokens that a task has not met before lie one after another in one numpy
array of symbols, a byte each at first. In every round each pre-token applies
its pair of lowest rank, wherever that pair stands in it, all pre-tokens at the
same time. What is left when no pair has a rank are the tokens, and only their
number is kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from pricegrid.llm.common import named
from pricegrid.llm.packing import SPLIT

# Pre-tokens whose counts a task remembers, and texts it splits at a time.
_REMEMBERED, _TEXTS = 500_000, 256
_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


class PairMerger:
    """The merges of a byte-level BPE vocabulary, applied to many pre-tokens at once."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            described = json.load(f)
        ids = described["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in described["model"]["merges"]]
        self.added = [t["content"] for t in described["added_tokens"]]
        self._symbols = np.array([ids[c] for c in byte_characters()], np.int64)
        self._base = 1 + max(ids.values())
        keys = np.array([ids[a] * self._base + ids[b] for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._made = np.array([ids[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._base + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NO_RANK)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token; none of them may be empty."""
        left = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._symbols[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), left)
        # The rank of the pair that each symbol forms with the next one of its word.
        ranks = np.full(len(symbols), _NO_RANK)
        same = np.flatnonzero(word[1:] == word[:-1])
        ranks[same] = self._rank(symbols[same], symbols[same + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts),
                               np.diff(starts, append=len(word)))
            hits = np.flatnonzero((ranks == lowest) & (lowest != _NO_RANK))
            # Of overlapping pairs, as in a run of one symbol, every other one merges.
            gap = np.diff(hits, prepend=-2) != 1
            run = np.arange(len(hits)) - np.maximum.accumulate(np.where(gap, np.arange(len(hits)), 0))
            merged = hits[run % 2 == 0]
            left -= np.bincount(word[merged], minlength=len(left))
            symbols[merged] = self._made[ranks[merged]]
            changed = np.zeros(len(symbols), bool)
            changed[merged] = changed[np.maximum(merged - 1, 0)] = True
            # Pre-tokens without a pair to merge are done and leave the arrays.
            stays = lowest != _NO_RANK
            stays[merged + 1] = False
            symbols, word, ranks, changed = (x[stays] for x in (symbols, word, ranks, changed))
            at = np.flatnonzero(changed)
            ranks[at] = _NO_RANK
            at = at[at + 1 < len(word)]
            at = at[word[at] == word[at + 1]]
            ranks[at] = self._rank(symbols[at], symbols[at + 1])
        return left


class TokenCounter:
    """Counts the tokens of texts and remembers those of pre-tokens."""

    def __init__(self, tokenizer_file: str):
        self._merger = PairMerger(tokenizer_file)
        self._split = regex.compile(SPLIT)
        self._added = regex.compile("|".join(map(regex.escape, self._merger.added)) or r"(?!)")
        self._known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; an added token of the vocabulary counts as one."""
        parts = [self._added.split(t) for t in texts]
        words = [[w for part in p for w in self._split.findall(part)] for p in parts]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        if fresh := list({w for ws in words for w in ws}.difference(self._known)):
            found = self._merger.counts([w.encode() for w in fresh]).tolist()
            self._known.update(zip(fresh, found, strict=True))
        return [sum(map(self._known.__getitem__, ws)) + len(p) - 1
                for ws, p in zip(words, parts, strict=True)]


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each document, one row per row.

    The tokens are those of the whole text without begin or end tokens. A null
    text counts as empty: no bytes, no tokens. ``tokenizer_file`` describes a
    byte-level BPE tokenizer and is readable on every executor; by default it is
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR. Nothing is shuffled.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                                    "byte_bpe_50k.json")
    rows = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("n_bytes", pa.int64()),
                        ("n_tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(schema.field(0).type),
                     pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(counter.counts(texts), pa.int64())], schema=schema)

    return rows.mapInArrow(count, f"doc_id {id_type.simpleString()}, n_bytes long, n_tokens long")

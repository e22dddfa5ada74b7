"""Lexical search against a plain ranking, token counts against the tokenizer's library."""

import collections
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from pricegrid.llm import lexical_search, token_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, length long, terms string, `a.b` string, rank string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, best):
    """item_id, rank, doc_id and score, from scores of all documents."""
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    documents = sum(bool(c) for _, c in counts)
    words = sum(c.total() for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * documents // max(1, words)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in dict.fromkeys(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i is not None, i))
        yield from ((item, rank, i, -score)
                    for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1))


@pytest.fixture(scope="module")
def made_up_docs(spark):
    """Made-up texts: nulls, blanks, copies, ties, odd characters and a very long text."""
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Straße", "ÉCLAIR", "中文", "A_b"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " \n", "...", "w1 " * 50_000, *texts[:40], *["w1 w2, W3"] * 80]
    return spark.createDataFrame([(i, t, 1, "x", "y", None) for i, t in enumerate(texts)], COLUMNS)


@pytest.mark.parametrize("best", [1, 5, 50])
def test_search_finds_the_best_documents(spark, made_up_docs, monkeypatch, best):
    monkeypatch.setattr(lexical_search, "_BLOCK_DOCS", 50)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 25)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    docs = [(r["doc_id"], r["text"]) for r in made_up_docs.select("doc_id", "text").collect()]
    queries = [(i, t) for i, t in docs if i % 9 == 0] + [(1000, None), (1001, "unheard w1 w1"), (1002, "w3 w2 w1")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    try:
        found = lexical_search.search(made_up_docs, asked, best).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == sorted(plain_ranking(docs, queries, best))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_search_over_whole_tables(spark, data_root, name):
    docs, items = (spark.read.parquet(os.path.join(data_root, name, f"{t}.parquet"))
                   for t in ("documents", "benchmark"))
    want = plain_ranking([tuple(r) for r in docs.select("doc_id", "text").collect()],
                         [tuple(r) for r in items.select("item_id", "text").collect()], 50)
    found = map(tuple, lexical_search.search(docs, items).collect())
    assert sorted(found, key=str) == sorted(want, key=str)


def test_search_in_empty_tables(spark, made_up_docs):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(made_up_docs.limit(0), items).count() == 0
    assert lexical_search.search(made_up_docs, items.limit(0)).count() == 0


def test_pair_bounds_are_tighter_and_hold(spark):
    """Two terms that are each strong alone, but never in the same document."""
    import numpy as np
    import pyarrow as pa

    rows = pa.table({"doc_id": list(range(6)), "length": [4] * 6,
                     "terms": pa.array([[0], [0], [1], [1], [0, 2], [1, 2]], pa.list_(pa.int32())),
                     "counts": pa.array([[3], [2], [3], [2], [1, 1], [1, 1]], pa.list_(pa.int32()))})
    asked = lexical_search.Questions([[0, 1, 2]], np.array([100, 100, 50]), [(0, 1)], 6, 24)
    block = lexical_search.Block(rows, asked, 1)
    alone = [int(block.highest[t]) for t in range(3)]
    assert block.bounds([0, 1])[-1] == max(alone[:2]) < sum(alone[:2])
    totals = np.zeros(6, np.int64)
    for term in range(3):
        docs, impacts = block.postings(term)
        totals[docs] += impacts
    assert block.bounds([0, 1, 2])[-1] >= totals.max()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_match_the_library(spark, data_root, tokenizer_file):
    """Made-up texts of odd pieces, long runs and added tokens, beside two whole tables."""
    rng = random.Random(4)
    pieces = ["a", "aa", "b", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "中", "1", "23", "'s", "!", "...",
              "<|endoftext|>", "　", "\U0001F600", "\x00", "x" * 9, "the", " of"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "a" * 100_000, " " * 1_500_000 + "x", "\t" * 1_500_000, *texts[:5]]
    texts += [c * k for c in "a =-" for k in range(1, 70)]
    made_up = spark.createDataFrame([(i, t, 1, "x", "y", None) for i, t in enumerate(texts)], COLUMNS)
    library = Tokenizer.from_file(tokenizer_file)
    for docs in (made_up, *(spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
                            for name in ("odd", "sf0.01"))):
        rows = [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]
        encoded = library.encode_batch([t for _, t in rows], add_special_tokens=False)
        want = [(i, len(t.encode()), len(e.ids)) for (i, t), e in zip(rows, encoded, strict=True)]
        found = token_counts.token_counts(docs, tokenizer_file=tokenizer_file).collect()
        assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert token_counts.token_counts(made_up.limit(0)).count() == 0

"""Ranked lexical search: the best documents for each query, with exact scores.

Documents are read once into a forward index of the queries' terms. Every task
then turns blocks of it into posting lists and answers all queries on them by
MaxScore: the terms that even together can't lift a document to the k-th best
score found so far are only looked up for documents that other terms brought
up. Terms that queries often hold together also have a pair entry for each
block, made once before the queries run: the highest impact that both reach in
one document. It is lower than the sum of their own maxima, so bounds that
combine pairs let more documents be skipped. A bound never skips a document that
could still enter the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricegrid.llm.common import named, stored

# Queries answered in one pass over the index; more are answered in further passes.
QUERIES_AT_ONCE = 2_000
# How many of a query's most frequent terms are considered for pairs.
PAIRED_TERMS = 16
# A block of the index ends with the batch that reaches one of these numbers.
_BLOCK_DOCS, _BLOCK_POSTINGS = 1 << 15, 1 << 22
# In UTF-8: ASCII letters in lower case, digits and all other characters beyond
# ASCII stay; everything else becomes a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


def forward_index(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str,
                  text_col: str) -> DataFrame:
    """doc_id, length (in terms) and number and count of each known term, per document."""
    rows = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    arrow_id = to_arrow_type(id_type)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, known, times = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                found = Counter(filter(vocabulary.__contains__, words))
                lengths.append(len(words))
                known.append([vocabulary[w] for w in found])
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow_id), pa.array(lengths, pa.int64()),
                 pa.array(known, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                names=["doc_id", "length", "terms", "counts"])

    return rows.mapInArrow(index, f"doc_id {id_type.simpleString()}, length long, "
                                  "terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Questions:
    """All that a task needs to answer the queries: term numbers, weights and corpus figures."""

    queries: list[list[int]]
    weights: np.ndarray
    pairs: list[tuple[int, int]]
    documents: int
    words: int


def choose_pairs(queries: list[list[int]], frequency: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of frequent terms, preferring those that many queries hold together.

    Each query pairs off its most frequent terms, whose posting lists are the longest.
    """
    common = [sorted(sorted(q, key=lambda t: (-frequency[t], t))[:PAIRED_TERMS]) for q in queries]
    together = Counter(pair for q in common for pair in combinations(q, 2))
    chosen = set()
    for q in common:
        free = set(q)
        for a, b in sorted(combinations(q, 2), key=lambda p: (-together[p], p)):
            if a in free and b in free:
                chosen.add((a, b))
                free -= {a, b}
    return sorted(chosen)


class Block:
    """Posting lists of some documents, with the best impact of each term and each pair.

    Documents are numbered in the order of their ids, so that a lower number wins a tie.
    """

    def __init__(self, rows: pa.Table, questions: Questions, best: int):
        rows = rows.take(pc.sort_indices(rows["doc_id"], null_placement="at_start"))
        self.ids, self.size = rows["doc_id"], rows.num_rows
        known = rows["terms"].combine_chunks()
        held = pc.list_value_length(known).to_numpy(zero_copy_only=False)
        term = known.flatten().to_numpy()
        times = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(self.size), held)
        norm = 50 + 50 * rows["length"].to_numpy() * questions.documents // max(1, questions.words)
        impact = (questions.weights[term]
                  * (1_000_000_000 * times // (1000 * times + 20 * norm[doc])))
        order = np.lexsort((doc, term))
        order = order[impact[order] > 0]
        term, self._docs, self._impacts = term[order], doc[order], impact[order]
        self._ends = np.searchsorted(term, np.arange(len(questions.weights) + 1))
        self.highest = np.zeros(len(questions.weights), np.int64)
        np.maximum.at(self.highest, term, self._impacts)
        # For each pair what it can't exceed together, and what ``best`` documents reach.
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        self._pair_up(questions.pairs, best)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._ends[term], self._ends[term + 1])
        return self._docs[span], self._impacts[span]

    def _pair_up(self, pairs: list[tuple[int, int]], best: int) -> None:
        impacts, first = np.zeros(self.size, np.int64), None
        for a, b in pairs:
            if not self.highest[a] or not self.highest[b]:
                continue
            if a != first:
                impacts[:] = 0
                docs, values = self.postings(a)
                impacts[docs], first = values, a
            docs, values = self.postings(b)
            both = impacts[docs]
            joint = (both + values)[both > 0]
            bound = max(self.highest[a], self.highest[b], joint.max(initial=0))
            reached = np.partition(joint, -best)[-best] if len(joint) >= best else 0
            self.pairs[a, b] = int(bound), int(reached)

    def bounds(self, query: list[int]) -> list[int]:
        """What the first n terms of a query can add to a score at most, for each n from 0.

        Each term is joined with the earlier one that saves most, if a pair has an entry.
        """
        bounds, free = [0], []
        for term in query:
            highest = int(self.highest[term])
            saved = [(int(self.highest[t]) + highest - self.pairs[min(t, term), max(t, term)][0], t)
                     for t in free if (min(t, term), max(t, term)) in self.pairs]
            saving, partner = max(saved, default=(0, None))
            if saving > 0:
                free.remove(partner)
            else:
                free.append(term)
            bounds.append(bounds[-1] + highest - saving)
        return bounds

    def answer(self, query: list[int], best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``best`` ones that score at least ``least``."""
        query = sorted((t for t in query if self.highest[t]), key=lambda t: (self.highest[t], t))
        least = max([least, *(self.pairs[p][1] for p in combinations(sorted(query), 2)
                              if p in self.pairs)])
        bounds = self.bounds(query)
        # Documents that hold none but the first terms can't reach the least score.
        optional = max(n for n, bound in enumerate(bounds) if bound < least)
        scores = np.zeros(self.size, np.int64)
        for term in query[optional:]:
            docs, impacts = self.postings(term)
            scores[docs] += impacts
        found = np.flatnonzero(scores)
        for n in range(optional, 0, -1):
            if len(found) >= best:
                least = max(least, np.partition(scores[found], -best)[-best])
            found = found[scores[found] + bounds[n] >= least]
            docs, impacts = self.postings(query[n - 1])
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[at] == found, impacts[at], 0)
        found = found[scores[found] >= least]
        found = found[np.lexsort((found, -scores[found]))][:best]
        return found, scores[found]


def _search_partition(questions: Questions, best: int, schema: pa.Schema):
    def in_order(hit: tuple) -> tuple:
        return -hit[0], hit[1] is not None, hit[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: list[list[tuple]] = [[] for _ in questions.queries]

        def search(held: list[pa.RecordBatch]) -> None:
            block = Block(pa.Table.from_batches(held), questions, best)
            for number, query in enumerate(questions.queries):
                top = hits[number]
                found, scores = block.answer(query, best, top[-1][0] if len(top) == best else 1)
                if len(found):
                    new = zip(scores.tolist(), block.ids.take(pa.array(found)).to_pylist(),
                              strict=True)
                    hits[number] = sorted([*top, *new], key=in_order)[:best]

        held: list[pa.RecordBatch] = []
        docs = postings = 0
        for batch in batches:
            held.append(batch)
            docs += batch.num_rows
            postings += len(batch.column(2).flatten())
            if docs >= _BLOCK_DOCS or postings >= _BLOCK_POSTINGS:
                search(held)
                held, docs, postings = [], 0, 0
        if docs:
            search(held)
        rows = [(number, doc_id, score) for number, top in enumerate(hits) for score, doc_id in top]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                schema=schema)
    return run


def _answers(docs: DataFrame, texts: list[str | None], best: int, id_col: str,
             text_col: str) -> DataFrame:
    """query (its position in ``texts``), doc_id, score and rank of the best documents."""
    vocabulary: dict[bytes, int] = {}
    queries = [[vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(text))]
               for text in texts]
    index = stored(forward_index(docs, vocabulary, id_col, text_col), "search-index")
    documents, words = index.agg(F.count_if(F.col("length") > 0),
                                 F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the queries at most.
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").agg(
            F.count("*")).toLocalIterator():
        frequency[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                        for n in frequency.tolist()], np.int64)
    questions = Questions(queries, weights, choose_pairs(queries, frequency), documents, words)
    id_type = index.schema["doc_id"].dataType
    schema = pa.schema([("query", pa.int32()), ("doc_id", to_arrow_type(id_type)),
                        ("score", pa.int64())])
    found = index.mapInArrow(_search_partition(questions, best, schema),
                             f"query int, doc_id {id_type.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, queries: DataFrame, best: int = 50, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for each query: item_id, rank, doc_id and score.

    A document's score sums, over the query's different terms, the term's
    weight (the rarer, the higher) times a share that grows with its count in
    the document and falls with the document's length. Only scores above 0
    count; equal scores rank by ascending doc_id. Null texts have no terms:
    as documents they are never found, as queries they find nothing. Repeated
    rows count as often as they occur. The queries pass through the session in
    blocks, the documents never do.
    """
    asked = queries.select(named(query_id_col).alias("item_id"),
                           named(query_text_col).alias("text"))
    item_type = asked.schema["item_id"].dataType
    results, block = [], []

    def answer() -> None:
        numbers = docs.sparkSession.createDataFrame(
            [(n, item) for n, (item, _) in enumerate(block)],
            f"query int, item_id {item_type.simpleString()}")
        results.append(_answers(docs, [text for _, text in block], best, id_col, text_col)
                       .join(numbers, "query").select("item_id", "rank", "doc_id", "score"))

    for row in asked.toLocalIterator():
        block.append(tuple(row))
        if len(block) == QUERIES_AT_ONCE:
            answer()
            block = []
    if block or not results:
        answer()
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found

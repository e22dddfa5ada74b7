"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target in words. A document is taken a whole number of
times: as often as the target covers the whole source, and once more if the
sample for the rest contains it. All documents of a source start with the same
probability of being in that sample; those that the landing decides may end with
another. The sample is balanced: the flight phase
moves the probabilities of three documents at a time along the direction that
changes neither their expected number nor their expected words, until one of
them is decided. So the totals of a source are kept until a few documents are
left, and the landing phase decides these together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import WORD, free_name, named, stored

# Documents whose probabilities one task moves together.
GROUP_ROWS = 4096
# Documents of each group that stay out of its flight, besides the undecided ones.
LANDING_ROWS = 12
_SURE = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...],
                   most_repeats: float) -> dict[str | None, float]:
    """Share the total of all sizes out to the sources by weight.

    The sources in code point order, null last, have the given weights in
    turn. No target exceeds ``most_repeats`` times its source's size; what is
    above goes to the other sources by weight, until no target is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, rest = {}, set(sizes), float(sum(sizes.values()))
    while left:
        scale = rest / sum(weight[s] for s in left)
        full = {s for s in left if scale * weight[s] > most_repeats * sizes[s]}
        for s in full or left:
            targets[s] = float(most_repeats * sizes[s]) if full else scale * weight[s]
        rest -= sum(targets[s] for s in full)
        left -= full or set(left)
    return targets


def flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide all but at most two of the documents, in their order.

    Keeps the sum of the chances and the sum of chance times size, and each
    step leaves every chance as it was on average.
    """
    chance, size = chance.tolist(), size.tolist()
    draws = iter(random.random(len(chance)).tolist())
    undecided: list[int] = []
    for new in range(len(chance)):
        undecided.append(new)
        undecided = [i for i in undecided if _SURE < chance[i] < 1 - _SURE]
        while len(undecided) > 1:
            a, b = undecided[:2]
            if size[a] == size[b]:
                way = {a: 1.0, b: -1.0}
            elif len(undecided) == 2:
                break
            else:
                c = undecided[2]
                way = {a: size[b] - size[c], b: size[c] - size[a], c: size[a] - size[b]}
            way = {i: w for i, w in way.items() if w}
            up = min((1 - chance[i]) / w if w > 0 else chance[i] / -w for i, w in way.items())
            down = min(chance[i] / w if w > 0 else (1 - chance[i]) / -w for i, w in way.items())
            step = up if next(draws) * (up + down) < down else -down
            for i, w in way.items():
                chance[i] += step * w
            undecided = [i for i in undecided if _SURE < chance[i] < 1 - _SURE]
    return np.clip(chance, 0.0, 1.0)


def landing(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last documents together.

    Of all choices it takes the one whose words come nearest to their expected
    number, and among equals the one with the nearest number of documents.
    """
    left = np.flatnonzero((chance > _SURE) & (chance < 1 - _SURE))
    choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    words = np.abs(choices @ size[left] - chance[left] @ size[left])
    count = np.abs(choices.sum(axis=1) - chance[left].sum())
    decided = chance.copy()
    decided[left] = choices[np.lexsort((count, words.round(6)))[0]]
    return decided.round()


def _decide(seed: int, last: bool):
    """Run the flight over one group of documents, and at the end the landing.

    A few documents of all lengths stay out of every flight: with them the
    landing can meet the words that two undecided documents alone would miss.
    """
    def run(rows: pa.Table) -> pa.Table:
        size, turn = (rows[c].to_numpy() for c in ("size", "turn"))
        order = np.lexsort((turn, -size))
        random = np.random.default_rng([seed, int(turn[order[0]]) & 0xFFFFFFFF, len(order)])
        chance = rows["chance"].to_numpy().copy()
        # More of the long ones: they must make up for the longest if it is left out.
        kept = ((len(order) - 1) * np.linspace(0, 1, LANDING_ROWS) ** 3).round().astype(int)
        flown = np.delete(order, kept)
        chance[flown] = flight(chance[flown], size[flown], random)
        if last:
            chance[order] = landing(chance[order], size[order])
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chance))
    return run


def mix_counts(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (words wanted
    of its source) and copies. Null texts have size 0 and a null source is a
    source. The same documents and seed give the same mix. The totals of the
    sources (one row each) are the only data that reach the Spark driver.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(named(id_col).alias("doc_id"), named(source_col).alias("source"),
                               word_count(named(text_col)).alias("size")), "document-sizes")
    totals = {r["source"]: r for r in sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    targets = source_targets({s: r["size"] for s, r in totals.items()}, weights, most_repeats)
    share = {s: targets[s] / r["size"] if r["size"] else 0.0 for s, r in totals.items()}
    plan = spark.createDataFrame(
        [(s, r["size"], targets[s], math.floor(share[s]), share[s] - math.floor(share[s]),
          r["rows"]) for s, r in totals.items()],
        "source_key string, source_size long, target double, whole long, chance double, rows long")
    # Sources are numbered by their hash; null has a number of its own.
    rows = (sizes.join(plan, sizes["source"].eqNullSafe(plan["source_key"]))
            .drop("source_key").withColumn("turn", F.xxhash64("doc_id", F.lit(seed))))
    most = max((r["rows"] for r in totals.values()), default=0)
    schema = rows.schema

    def moved(rows: DataFrame, last: bool) -> DataFrame:
        groups = F.ceil(F.col("rows") / GROUP_ROWS)
        return rows.groupBy("source", F.pmod(F.xxhash64("turn", "doc_id", "size", "rows"), groups)
                            .alias("part")).applyInArrow(_decide(seed, last), schema)

    decided = []
    left = LANDING_ROWS + 2  # documents that a flight leaves undecided in a group, at most
    while most > GROUP_ROWS:
        # Sources that fit one group wait for the last round.
        large = F.col("rows") > GROUP_ROWS
        flown = stored(moved(rows.where(large), last=False), "mix-flight")
        undecided = (F.col("chance") > _SURE) & (F.col("chance") < 1 - _SURE)
        decided.append(flown.where(~undecided))
        rows = rows.where(~large).unionByName(flown.where(undecided).withColumn(
            "rows", F.ceil(F.col("rows") / GROUP_ROWS) * left))
        most = left * math.ceil(most / GROUP_ROWS)
    rows = moved(rows, last=True)
    for done in decided:
        rows = rows.unionByName(done)
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("whole") + F.round("chance")).cast("long").alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 7) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, columns unchanged.

    Rows that repeat an id count as one document here, so repeat ids no more
    than the texts they stand for.
    """
    key, copies, copy = (free_name(docs, n) for n in ("mix_id", "copies", "copy"))
    counts = mix_counts(docs, weights, most_repeats, id_col, text_col, source_col, seed)
    taken = stored(counts.where("copies > 0").groupBy(F.col("doc_id").alias(key))
                   .agg(F.max("copies").alias(copies)), "mix-copies")
    return (docs.join(taken, named(id_col).eqNullSafe(named(key)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), named(copies))))
            .select(*map(named, docs.columns)))

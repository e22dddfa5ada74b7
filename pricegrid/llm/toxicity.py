"""Toxicity scores from gradient-boosted trees over dense features.

The features of a text are densities: words of an insult lexicon, words that
labelled documents show to be typical of toxic ones in any language, insults
near a second-person pronoun, disguised insults (``st*pid``, ``1diot``),
capitals, exclamation marks and words with symbols inside. The trees' output is
calibrated by isotonic regression, so that a score is the share of toxic
documents among those with the same output.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import named, stored

# Common insults in four languages, from general knowledge and not from any labelled
# text; callers may pass a lexicon of their own.
INSULTS = frozenset("""
    arsehole ass asshole bastard bitch brainless clown coward cretin cunt dickhead dumb dumbass
    fool fuck fucker fucking idiot idiotic idiots imbecile jackass jerk liar loser losers moron
    morons motherfucker pathetic pig prick rat retard scum shit shithead slut stupid trash twat
    useless vermin wanker whore worthless
    arschloch blödmann depp dreckskerl dumm dummkopf hurensohn idioten miststück schlampe schwein
    trottel versager vollidiot wichser
    abruti bouffon bête con conne connard connasse crétin débile enculé imbécile merde ordure
    pute salaud salope
    cabrón estúpida estúpido gilipollas hijoputa idiota imbécil inútil mierda pendejo puta tonto
""".split())
YOU = frozenset("you your yours yourself u ur du dich dein deine ihr tu tú te usted vous toi".split())
NEAR = 5
# Characters that stand for a letter in a disguised word.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
FEATURES = ("insult_density", "insults", "near_you_density", "disguised_density", "capitals",
            "exclamations", "symbol_words", "words", "typical_density", "typical_words")
# Labelled documents that words, trees and calibration are learned from, at most.
TRAINING_ROWS = 20_000
# A word is typical of toxic documents if at least so many hold it, and they are
# at least this share of all that do. At most so many such words are kept.
LEAST_TOXIC, LEAST_SHARE, MOST_WORDS = 3, 0.8, 20_000
_WORDS = re.compile(r"[^\W_]+")
_MIXED = re.compile(r"[^\W\d_]+[0-9@$!*#]+[^\W\d_]+|[0-9@$!]+[^\W\d_]{2,}")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")


def _disguised(word: str, lexicon: frozenset[str]) -> bool:
    plain = word.translate(LOOKALIKES)
    if "*" in plain or "#" in plain:
        shape = re.compile("[^\\W_]".join(map(re.escape, re.split(r"[*#]", plain))))
        return any(shape.fullmatch(w) for w in lexicon)
    return plain in lexicon


def text_features(text: str, lexicon: frozenset[str] = INSULTS,
                  typical: frozenset[str] = frozenset()) -> list[float]:
    """The numbers named in ``FEATURES`` for one whole text."""
    lowered = text.lower()
    words = _WORDS.findall(lowered)
    insults = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not YOU.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in insults)
    mixed = _MIXED.findall(lowered)
    disguised = sum(_disguised(w, lexicon) for w in mixed)
    learned = [w for w in words if w in typical]
    count, length = max(1, len(words)), max(1, len(text))
    return [len(insults) / count, float(len(insults)), near / count, disguised / count,
            len(_CAPITALS.findall(text)) / length, text.count("!") / length, len(mixed) / count,
            float(np.log1p(len(words))), len(learned) / count, float(len(set(learned)))]


def features(text: Column, lexicon: frozenset[str] = INSULTS,
             typical: frozenset[str] = frozenset()) -> Column:
    """Feature vector of a text column; null counts as an empty text."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t, lexicon, typical) for t in texts.to_pylist()],
                        pa.list_(pa.float64()))

    return array_to_vector(measure(F.coalesce(text, F.lit(""))))


def typical_words(texts: DataFrame, most: int = MOST_WORDS) -> frozenset[str]:
    """Words that set toxic documents apart, from rows with ``text`` and ``label``.

    Every task that scores texts holds them all, so at most ``most`` are kept,
    those in most toxic documents first.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0))
    counts = (texts.select("label", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("documents")))
    found = (counts.where((F.col("toxic") >= LEAST_TOXIC)
                          & (F.col("toxic") >= LEAST_SHARE * F.col("documents")))
             .orderBy(F.desc("toxic"), "word").limit(most))
    return frozenset(r["word"] for r in found.collect())


@dataclass
class ToxicityModel:
    """Fitted trees and calibration; without them every document scores 0."""

    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    lexicon: frozenset[str] = INSULTS
    typical: frozenset[str] = frozenset()

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) to a frame without columns of the model's own names."""
        if self.trees is None or self.calibration is None:
            return docs.withColumn("score", F.lit(0.0))
        rows = docs.withColumn("features", features(named(text_col), self.lexicon, self.typical))
        rows = self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        return self.calibration.transform(rows).withColumn(
            "score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")))


def fit(docs: DataFrame, labels: DataFrame, lexicon: frozenset[str] = INSULTS,
        most_words: int = MOST_WORDS) -> ToxicityModel:
    """Fit on documents (``doc_id``, ``text``) with labels (``doc_id``, ``label`` 0 or 1).

    At most about ``TRAINING_ROWS`` labels are used, chosen by the hash of
    their id: two thirds for the trees, the rest for the calibration. Here
    the typical words of each third come from the other two, so that no
    document is measured by words that it taught itself; at most ``most_words``
    are kept. That many labels are
    broadcast, so only the sampled texts are looked at and none is shuffled.
    With no labelled document for the trees or the calibration the model
    scores every document 0.
    """
    known = labels.where("label is not null and doc_id is not null")
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(3_000_000))
    last = int(3_000_000 * min(1.0, TRAINING_ROWS / max(1, known.count())))
    chosen = known.where(turn < last).select("doc_id", F.col("label").cast("double").alias("label"))
    texts = stored(docs.where(turn < last).join(F.broadcast(chosen), "doc_id")
                   .select((turn % 3).alias("third"), "label", "text"), "toxicity-texts")
    thirds = [texts.where(F.col("third") == k).select(
        "third", "label", features(F.col("text"), lexicon,
                                   typical_words(texts.where(F.col("third") != k), most_words)).alias("features"))
        for k in range(3)]
    sample = stored(reduce(DataFrame.unionByName, thirds), "toxicity-sample").coalesce(2)
    for_trees, held = sample.where("third > 0"), sample.where("third = 0")
    if for_trees.isEmpty() or held.isEmpty():
        return ToxicityModel(lexicon=lexicon)
    trees = GBTClassifier(maxDepth=3, maxIter=12, maxBins=64, seed=5).fit(for_trees)
    output = trees.transform(held).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label",
                                     predictionCol="calibrated").fit(output.select("raw", "label"))
    return ToxicityModel(trees, calibration, lexicon, typical_words(texts, most_words))


def scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """doc_id and score for each document, null and empty texts included."""
    rows = docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text"))
    return model.score(rows).select("doc_id", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7,
               text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, all columns unchanged."""
    whole = docs.select(F.struct(*map(named, docs.columns)).alias("document"),
                        named(text_col).alias("text"))
    return model.score(whole).where(F.col("score") < threshold).select("document.*")

"""Allow and block verdicts for URLs: lists first, then a lexical model.

A rule is a host with the start of a path, such as ``example.com/en/``, and
fits the host and its subdomains; the longest rule decides. URLs without a
rule are judged by gradient-boosted trees on lexical features and on how often
labelled URLs of the same host suffix are blocked. The trees learn from
labelled URLs; the verdicts of the rules are such labels.

Only built-in expressions and Spark ML run here.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import named, stored

ALLOW, BLOCK = "allow", "block"
# Labelled URLs that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
# URLs of average label that every suffix starts with, so that a rare one says little.
PRIOR_PAGES = 10
# Words in host names that mark a URL as unwanted when no labels are given.
UNWANTED = ("casino", "bets", "poker", "pills", "pharma", "adult", "porn", "spam", "ads", "track",
            "warez")
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def suffix(host: Column) -> Column:
    """The last part of a host, such as ``com``; empty for an empty host."""
    return F.regexp_extract(host, r"([^.]*)$", 1)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of rule and verdict of the longest (verdict, rule) that fits, or null."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own_host, slash, start = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    chars = F.split(text, "")
    share = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c))
                        / F.size(chars))
    return -F.aggregate(share, F.lit(0.0), lambda total, p: total + p * F.log2(p))


def features(url: Column, suffix_pages: Column, suffix_share: Column) -> Column:
    """Lexical features: lengths, depth, digits, entropy, parameters, host parts and suffix.

    ``suffix_pages`` and ``suffix_share`` tell how many labelled URLs have the
    same suffix and which share of them is blocked.
    """
    own_host, own_path = host(url), path(url)
    count = lambda text, of: F.coalesce(F.regexp_count(text, F.lit(of)), F.lit(0))
    name = F.regexp_extract(own_host, r"([^.]*)\.[^.]*\.[^.]*$", 1)
    columns = [
        F.length(url), F.length(own_host), count(own_path, "/"),
        count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)), _entropy(own_host),
        count(url, "[?&][^=&#]+="), count(own_host, r"\."), count(own_host, "-"),
        count(own_host, "[0-9]"), F.length(name), F.length(suffix(own_host)),
        F.log1p(suffix_pages), suffix_share,
    ]
    return array_to_vector(F.array(*(F.coalesce(c.cast("double"), F.lit(0.0)) for c in columns)))


def label_by_words(url: Column, words: Sequence[str] = UNWANTED) -> Column:
    """1 where a part of the host is one of the words, else 0: labels for a first model."""
    return host(url).rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)").cast("double")


def label_by_rules(url: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """1 where the rule of the URL blocks it, 0 where it allows it, null without a rule."""
    return (matching_rule(host(url), path(url), rules)["verdict"] == BLOCK).cast("double")


@dataclass(frozen=True)
class UrlModel:
    """Trees with the statistics that they need of each suffix.

    ``suffixes`` has the columns suffix, pages and share; a suffix that is not
    in it counts as one without pages and with ``usual_share``.
    """

    trees: GBTClassificationModel
    suffixes: DataFrame
    usual_share: float

    def features_of(self, urls: DataFrame) -> DataFrame:
        """The rows of a frame with a ``url`` column, with their ``features``."""
        return _with_features(urls, self.suffixes, self.usual_share)


def _with_features(urls: DataFrame, suffixes: DataFrame, usual_share: float) -> DataFrame:
    return (urls.withColumn("suffix", F.coalesce(suffix(host(F.col("url"))), F.lit("")))
            .join(suffixes, "suffix", "left")
            .withColumn("features", features(F.col("url"), F.coalesce("pages", F.lit(0)),
                                             F.coalesce("share", F.lit(usual_share))))
            .drop("suffix", "pages", "share"))


def fit(labelled: DataFrame) -> UrlModel | None:
    """Fit on rows with ``url`` and ``label`` (1: block).

    The suffixes are counted over all labelled URLs; the trees learn from at
    most about ``TRAINING_ROWS`` of them, chosen by their hash. Without any
    labelled URL there is no model: the result is None.
    """
    known = labelled.where("label is not null and url is not null").select("url", "label")
    counts = stored(known.groupBy(suffix(host(F.col("url"))).alias("suffix"))
                    .agg(F.count("*").alias("pages"), F.sum("label").alias("blocked")),
                    "url-suffixes")
    pages, blocked = counts.agg(F.sum("pages"), F.sum("blocked")).first()
    if not pages:
        return None
    usual = blocked / pages
    suffixes = counts.select("suffix", "pages", ((F.col("blocked") + PRIOR_PAGES * usual)
                                                 / (F.col("pages") + PRIOR_PAGES)).alias("share"))
    chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * TRAINING_ROWS / pages)
    sample = stored(_with_features(known.where(chosen), suffixes, usual)
                    .select("label", "features"), "url-sample").coalesce(2)
    if sample.isEmpty():
        return None
    return UrlModel(GBTClassifier(maxDepth=4, maxIter=8, seed=5).fit(sample), suffixes, usual)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]],
          model: UrlModel | None, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule and verdict for each page.

    A null URL, or one without ``://``, has an empty host and path and no
    rule; like every URL without a rule it gets the model's verdict, and
    ``allow`` where there is no model.
    """
    rows = pages.select(named(id_col).alias("page_id"), named(url_col).alias("url"))
    rows = (model.trees.transform(model.features_of(rows)) if model
            else rows.withColumn("prediction", F.lit(0.0)))
    rows = rows.select("page_id", host(F.col("url")).alias("host"),
                       path(F.col("url")).alias("path"), "prediction")
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", judged).alias("verdict"))

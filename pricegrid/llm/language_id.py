"""Language identification by compression.

For each language a dictionary of its words is kept as raw content for the
zstandard compressor. A text is compressed once with every dictionary, and
the language whose dictionary makes it smallest is the answer. Where the best
two sizes lie close together, the answer is marked as not accepted.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.common import named

UNDETERMINED = "und"
# Bytes of text that a language's dictionary is made from, and of the dictionary.
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 64_000
LEVEL = 6
# A text is compressed in parts: its own earlier words must not replace the dictionary.
PART_BYTES = 1_000
# The least share by which the second size must exceed the best one.
LEAST_MARGIN = 0.01
_LETTERS = regex.compile(r"\p{L}+")


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, in order."""
    return _LETTERS.findall(text.lower())


def _as_bytes(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def build_dictionary(texts: list[str]) -> bytes:
    """The words found in most texts; the most frequent come last, where they cost least."""
    found: dict[str, int] = {}
    for text in texts:
        for word in set(words_of(text)):
            found[word] = found.get(word, 0) + 1
    return _as_bytes(sorted(found, key=lambda w: (found[w], w)))[-DICTIONARY_BYTES:]


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionaries by language from labelled documents, the most frequent language first.

    Each is learned from a sample of different whole documents of about
    ``SAMPLE_BYTES``, chosen by the hash of their text. Rows without a
    language or a text are left out.
    """
    labelled = docs.select(named(lang_col).alias("lang"), named(text_col).alias("text"),
                           F.pmod(F.xxhash64(named(text_col)), F.lit(1 << 40)).alias("turn")
                           ).where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"),
                                         F.count("*").alias("rows")).collect()
    if not sizes:
        return {}
    last_turn = F.create_map(*(F.lit(x) for r in sizes for x in (
        r["lang"], int(min(1.0, SAMPLE_BYTES / max(1, r["bytes"])) * (1 << 40)))))
    sample: dict[str, list[str]] = {r["lang"]: [] for r in sizes}
    for row in (labelled.where(F.col("turn") <= last_turn[F.col("lang")])
                .groupBy("lang", "turn").agg(F.min("text").alias("text"))
                .orderBy("lang", "turn").toLocalIterator()):
        sample[row["lang"]].append(row["text"])
    order = sorted(sizes, key=lambda r: (-r["rows"], r["lang"]))
    return {r["lang"]: build_dictionary(sample[r["lang"]]) for r in order}


def _compressors(dictionaries: dict[str, bytes]) -> dict:
    import zstandard

    made = {}
    for lang, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False,
            write_dict_id=False)
    return made


def classify(text: str | None, compressors: dict) -> tuple[str, float, bool]:
    """Language, score from 0 to 1 and whether the margin is wide enough.

    The score is the best size's advantage over the second, as a share that
    reaches 1 at a fifth. Equal sizes go to the more frequent language.
    """
    words = words_of(text or "")
    if not words or not compressors:
        return UNDETERMINED, 0.0, False
    content = _as_bytes(words)
    parts = [content[at:at + PART_BYTES] for at in range(0, len(content), PART_BYTES)]
    sizes = {lang: sum(len(c.compress(p)) for p in parts) for lang, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    second = min((n for lang, n in sizes.items() if lang != best), default=2 * sizes[best])
    margin = (second - sizes[best]) / second
    return best, min(1.0, 5 * margin), margin >= LEAST_MARGIN


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and accepted for each document.

    A null text, or one without a letter, gives ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang_pred string, score double, accepted boolean>")
    def language(texts: pa.Array) -> pa.Array:
        compressors = _compressors(dictionaries)
        found = [classify(t, compressors) for t in texts.to_pylist()]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
             pa.array(columns[2], pa.bool_())], ["lang_pred", "score", "accepted"])

    return (docs.select(named(id_col).alias("doc_id"), language(named(text_col)).alias("found"))
            .select("doc_id", "found.*"))

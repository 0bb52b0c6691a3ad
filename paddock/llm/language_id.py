"""Language identification by compression.

Every language gets a dictionary of raw text. A text is compressed with each of them, and
the language whose dictionary leaves the fewest bytes wins: the more of the text's words
and endings a dictionary knows, the less is left to write. Texts are compressed in
blocks, since a long one would soon be described by its own beginning.

The margin between the best and the second-best language is the score. Where it is
narrow, nothing is known about the language, and the filter rejects the document.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
# Sample that a dictionary is made of: one excerpt from each of so many hash buckets of
# the language's texts, chosen by hash, so it does not depend on the order of rows.
EXCERPTS = 256
EXCERPT_CHARS = 400
LEVEL = 6
BLOCK_BYTES = 1000
MIN_MARGIN = 0.005

_LETTER = re.compile(r"[^\W\d_]")


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Language to dictionary, from rows with ``text`` and ``lang``.

    At most ``EXCERPTS`` excerpts of ``EXCERPT_CHARS`` characters per language reach the
    driver. Equal texts are sampled once. Rows without a text or a language teach nothing.
    The most frequent language comes first.
    """
    start = F.greatest(F.lit(1), F.floor((F.length("text") - EXCERPT_CHARS) / 2) + 1).cast("int")
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", F.xxhash64("text").alias("hash"),
                      F.lower(F.substring("text", start, F.lit(EXCERPT_CHARS))).alias("excerpt"))
              .groupBy("lang", F.pmod("hash", F.lit(EXCERPTS)).alias("bucket"))
              .agg(F.min(F.struct("hash", "excerpt")).alias("first"), F.count("*").alias("texts")))
    excerpts: dict[str, list[tuple[int, str]]] = defaultdict(list)
    texts: Counter[str] = Counter()
    for row in sample.collect():
        excerpts[row["lang"]].append((row["bucket"], row["first"]["excerpt"]))
        texts[row["lang"]] += row["texts"]
    return {lang: "\n".join(text for _, text in sorted(excerpts[lang])).encode()
            for lang in sorted(texts, key=lambda lang: (-texts[lang], lang))}


class Identifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(content), write_content_size=False,
                write_checksum=False, write_dict_id=False)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and margin; unknown for a null text, one without letters, or no dictionary.

        A few letters may leave no difference; then the most frequent language is named.
        """
        if not text or not self.compressors or not _LETTER.search(text):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted(((sum(len(compressor.compress(block)) for block in blocks), lang)
                        for lang, compressor in self.compressors.items()), key=itemgetter(0))
        second = sizes[1][0] if len(sizes) > 1 else max(len(data), sizes[0][0])
        return sizes[0][1], 1 - sizes[0][0] / second


def language(text: Column | str, dictionaries: dict[str, bytes]) -> Column:
    """Struct of the predicted ``lang`` and the ``score`` (0 to 1) of a text column."""
    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            yield pd.DataFrame([identifier.identify(text) for text in batch], columns=["lang", "score"])

    return identify(text)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with all their columns.

    Dictionaries are learnt from the rows that have a ``lang``. Documents without letters
    and those with a margin under ``MIN_MARGIN`` go. If no row has a language there is
    nothing to tell them by, and all stay.
    """
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs
    found = language("text", dictionaries)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= MIN_MARGIN))


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Predict every document's language, having learnt from three quarters of them.

    The fold is ``crc32(doc_id) mod 4``: rows with remainder 2 are held out, as are rows
    without an id. Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language("text", dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def run_language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every whole text of ``documents``."""
    return predict_held_out(spark.read.parquet(f"{tables}/documents.parquet"))

"""Quality rules with a guaranteed rate of false rejection.

Each rule is a share that grows with junk: symbols, repeated words, exclamation marks. A
document is rejected when a share exceeds the cutoff of its stratum (its language).

Cutoffs come from labelled documents. Among those labelled good, the number that a cutoff
would reject is binomial in its true false-rejection rate. A cutoff is certified if the
exact tail probability of seeing so few rejections at the allowed rate is small enough,
after dividing the allowed error by the number of cutoffs tried in all strata (Bonferroni). The
strictest certified cutoff of each rule is used; the allowed rate is shared out between
the rules, so together they stay within ``MAX_FALSE_REJECTION``, with probability
``1 - ERROR`` in all strata at once. Without enough labels nothing is certified, and only the base
rules reject.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import stored

MIN_WORDS = 50
MAX_FALSE_REJECTION = 0.02
ERROR = 0.05
CUTOFFS = [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02]
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations"]


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; a null text has no words."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = 0  # words before this one are counted already
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, text.count("!"))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(text) for text in texts], columns=COUNTS)


def _rules(counts: str) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{whole}")), F.lit(0.0))

    return {"symbols": share("n_symbols", "word_chars"), "repeats": share("n_repeat_words", "n_words"),
            "exclamations": share("n_exclamations", "word_chars")}


def base_failed(counts: str) -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    n_words = F.col(f"{counts}.n_words")
    return (n_words < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n_words)


def binomial_tail(rejected: int, n: int, rate: float) -> float:
    """P(X <= rejected) for n draws at this rate; 1 if that many were to be expected."""
    if rejected >= n * rate:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
                    + rejected * math.log(rate) + (n - rejected) * math.log1p(-rate))
    total = 0.0
    for i in range(rejected, -1, -1):  # terms shrink below the mean
        total += term
        if term < total * 1e-12:
            break
        term *= i * (1 - rate) / ((n - i + 1) * rate)
    return total


@F.pandas_udf(T.DoubleType())
def _tail(rejected: pd.Series, n: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series([binomial_tail(*row) for row in zip(rejected, n, rate)])


def certified_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """(stratum, one cutoff per rule), from all labelled documents that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). A document with contradicting
    labels counts as good, so the guarantee errs on the side of keeping.
    """
    good = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).where("quality = 1")
    rules = _rules("counts")
    scored = (docs.select("doc_id", F.col(stratum).alias("stratum"), text_counts("text").alias("counts"))
              .where(~base_failed("counts")).select("doc_id", "stratum", *[c.alias(r) for r, c in rules.items()])
              .join(good, "doc_id"))
    rejected = [F.count_if(F.col(rule) > cutoff).alias(f"{rule}_{i}")
                for rule in rules for i, cutoff in enumerate(CUTOFFS)]
    counted = stored(scored.where("stratum IS NOT NULL").groupBy("stratum").agg(F.count("*").alias("n"), *rejected),
                     "label-counts")
    tried = counted.select("stratum", "n", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{rule}_{i}").alias("rejected"))
        for rule in rules for i, cutoff in enumerate(CUTOFFS)])).alias("test")).select("stratum", "n", "test.*")
    error = ERROR / (len(rules) * len(CUTOFFS) * max(1, counted.count()))
    allowed = F.lit(MAX_FALSE_REJECTION / len(rules))
    certified = tried.where(_tail("rejected", "n", allowed) <= error)
    return certified.groupBy("stratum").agg(
        *[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(rule) for rule in rules])


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``_counts``, ``_base_failed`` and ``_kept`` to the documents.

    ``docs`` has ``doc_id``, ``text`` and the stratum column; all its columns stay. Texts
    that are null or empty fail the base rules. Strata without labels, and null strata,
    have no cutoffs.
    """
    cutoffs = certified_cutoffs(docs, labels, stratum)
    cutoffs = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*_rules("_counts").keys()).alias("_cutoffs"))
    judged = docs.withColumn("_counts", text_counts("text")) \
        .join(cutoffs, F.col(stratum) == F.col("_stratum"), "left")
    passed = F.lit(True)
    for rule, value in _rules("_counts").items():
        passed &= F.coalesce(value <= F.col(f"_cutoffs.{rule}"), F.lit(True))
    return (judged.withColumn("_base_failed", base_failed("_counts"))
            .withColumn("_kept", ~F.col("_base_failed") & passed).drop("_stratum", "_cutoffs"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, labels).where("_kept").select(*[docs[name] for name in docs.columns])


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every whole text of ``documents``, with cutoffs from ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judged.select("doc_id", *[f"_counts.{name}" for name in COUNTS[:-1]],
                         F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))

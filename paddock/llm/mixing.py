"""Mixing sources to target weights in equal blocks of words.

A mix has a budget of words, shared among the sources by weight. No source gives more
than ``max_repeats`` times its own words; what it cannot give goes to the others, again
by weight.

The budget is cut into blocks of equal length, and the Sainte-Lague method hands them
out: one block after the other goes to the source with the highest quotient of its target
and an odd number, 1 for its first block, 3 for its second and so on. That order of
blocks is cut into shards, so every shard gets a whole number of blocks of each source
and holds the same mixture. Only the blocks near a cut have to be ranked, since all
others are known to lie before or behind it: a few rows per source and shard, however
many blocks there are.

Which blocks a source gives is drawn with a seed. Its documents are put in a shuffled
order and laid end to end; the blocks are cut from that line, and from its start again
once it is used up. A document is cut only where a shard ends.

All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import stored

SHARDS = 40
BLOCK_WORDS = 16  # short, so that small sources come near their target too
MAX_REPEATS = 2
SEED = 29
GROUP_ROWS = 4096  # rows of a source that one window puts in order

SPACE = r"\x20\x09-\x0D"


def count_words(text: Column | str) -> Column:
    """Words of a text, split at ASCII white space only; 0 for a null text."""
    trimmed = F.rtrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\x0b\x0c\r"))
    marks = F.regexp_replace(trimmed, f"[{SPACE}]*+[^{SPACE}]++", ".")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: Column, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words each source should give, to ``source``, ``size`` and ``weight``.

    Sources get the budget by weight, but at most ``max_repeats`` times their size. Once
    sources are ordered by the share at which they run out, the final share per weight is
    the largest that any source would get if all before it had run out.
    """
    limit = F.col("size") * max_repeats
    by_need = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = budget - F.coalesce(F.sum(limit).over(before), F.lit(0))
    everyone = Window.partitionBy()
    shared = sources.withColumn("_share", left / F.sum("weight").over(rest))
    return (shared.withColumn("_share", F.max("_share").over(everyone))
            .withColumn("target", F.least(limit.cast("double"), F.col("_share") * F.col("weight")))
            .drop("_share"))


def apportion(sources: DataFrame, blocks: Column, shards: int = SHARDS) -> DataFrame:
    """Sainte-Lague quotas: ``source`` and ``ends``, its number of blocks up to each shard's end.

    ``sources`` has ``source`` and ``target``; ``blocks`` is the number of blocks to hand out.
    """
    everyone = Window.partitionBy()
    cuts = sources.select("source", "target", F.sum("target").over(everyone).alias("_all"),
                          F.count("*").over(everyone).alias("_sources"), blocks.cast("long").alias("_blocks")) \
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(shards)))) \
        .withColumn("_seats", F.floor(F.col("_blocks") * F.col("cut") / shards))
    share = F.try_divide(F.col("target"), F.col("_all"))

    def near(seats: Column) -> Column:
        return F.greatest(F.coalesce(F.floor(share * seats + 0.5), F.lit(0)), F.lit(0)).cast("long")

    # Rounding can move a cut by half a block per source; one more covers inexact division.
    sure = F.greatest(near(F.col("_seats") - F.col("_sources") / 2) - 1, F.lit(0).cast("long"))
    bounds = cuts.withColumn("_sure", sure) \
        .withColumn("_most", near(F.col("_seats") + F.col("_sources") / 2) + 1)
    open_seats = F.col("_seats") - F.sum("_sure").over(Window.partitionBy("cut"))
    candidates = bounds.withColumn("_open", open_seats) \
        .withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
    quotient = F.col("target") / (2 * F.col("_seat") + 1)
    turn = F.row_number().over(Window.partitionBy("cut").orderBy(
        quotient.desc(), F.col("source").asc_nulls_last(), "_seat"))
    won = (turn <= F.col("_open")) & (F.col("target") > 0)
    quotas = candidates.withColumn("_won", won).groupBy("source", "cut") \
        .agg((F.first("_sure") + F.count_if("_won")).alias("_end"))
    return quotas.groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("cut", "_end")))["_end"].alias("ends"))


def lay_end_to_end(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``start``: the words before each row in its source's shuffled order.

    ``rows`` has ``source`` and ``size``. Each source is dealt into groups by a hash of the
    row, so no task has to order a whole source.
    """
    groups = max(1, rows.count() // GROUP_ROWS)
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *rows.columns)) \
        .withColumn("_group", F.pmod(F.shiftright("_draw", 20), F.lit(groups)))
    sums = drawn.groupBy("source", "_group").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("_source"), F.col("_group").alias("_of"),
                       F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("source", "_group").orderBy("_draw", *rows.columns) \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_of"))
    return placed.join(sums, same).withColumn("start", F.col("_before") + F.col("_inside")) \
        .drop("_draw", "_group", "_source", "_of", "_before", "_inside")


def mix(rows: DataFrame, weights: DataFrame, budget_share: float, shards: int = SHARDS,
        block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Which words of every row go to which shard of the mix.

    ``rows`` has ``source`` and ``size`` (words); pass only columns worth moving, such as
    an id. ``weights`` has ``source`` and ``weight`` (over 0), one row per source; a row
    of a source that it lacks is left out. The mix takes ``budget_share`` times all words.

    Adds ``source_size``, ``target`` (the words that its source should give), ``runs`` (an
    array of ``shard``, ``first`` word of the row and number of ``words``, in mixing order) and
    ``taken``, their sum. A null source is a source of its own. Rows without words have no
    runs. Equal rows may swap places; nothing else depends on the order of the input.
    """
    theirs = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).join(theirs, same).drop("_source")
    budget = F.sum("size").over(Window.partitionBy()) * budget_share
    targets = stored(source_targets(sources.withColumn("_budget", budget), F.col("_budget"), max_repeats), "targets")
    blocks = F.round(F.col("_budget") / block_words).cast("long")
    total = targets.agg(F.max(blocks)).first()[0] or 0  # one number
    quotas = apportion(targets, F.lit(total), shards).withColumnRenamed("source", "_of")
    plan = targets.join(quotas, F.col("source").eqNullSafe(F.col("_of"))).select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target",
        # The last block of a source that is used up is short.
        F.transform("ends", lambda end: F.least(end * block_words, F.col("size") * max_repeats)).alias("_ends"))
    placed = lay_end_to_end(rows, seed).join(plan, same)

    def runs_of(lap: Column) -> Column:
        """Runs of the row when its source's line is read for the given time."""
        first = F.col("start") + lap * F.col("source_size")
        last = first + F.col("size")

        def run(end: Column, shard: Column) -> Column:
            begin = F.greatest(first, F.when(shard > 0, F.get("_ends", shard - 1)).otherwise(F.lit(0)))
            return F.struct(shard.alias("shard"), (begin - first).alias("first"),
                            (F.least(last, end) - begin).alias("words"))

        return F.filter(F.transform("_ends", run), lambda found: found["words"] > 0)

    laps = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    runs = F.flatten(F.transform(laps, runs_of))
    taken = F.aggregate("runs", F.lit(0).cast("long"), lambda total, found: total + found["words"])
    return placed.withColumn("runs", runs).withColumn("taken", taken).drop("start", "_source", "_ends")


def run_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all of ``documents`` to half as many words again as it has.

    Sources in name order, null last, weigh 5, 2, 1, 5, 2, 1 and so on. Returns for each
    document its words, its source's words and target, and the words that the mix takes
    from it, repeats counted, with the runs that they form.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = stored(docs.select("doc_id", "source", count_words("text").alias("size")), "word-counts")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = rows.select("source").distinct().select(
        "source", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (place - 1) % 3 + 1).alias("weight"))
    return mix(rows, weights, budget_share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "runs")

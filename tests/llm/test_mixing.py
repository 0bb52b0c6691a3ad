"""Source mixing: block quotas against handing out blocks one by one, and what a mix promises."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paddock.llm import mixing

WORDS = [None, "", " \t\n", "one", "a\x0bb\x0cc\r", "  x y", "word " * 30_000, "the same text here"]


def test_words_split_at_ascii_space_only(spark):
    rows = spark.createDataFrame([(text,) for text in WORDS], "text string")
    assert [r[0] for r in rows.select(mixing.count_words("text")).collect()] == [0, 0, 0, 1, 3, 2, 30_000, 4]


@pytest.mark.parametrize("targets,blocks,shards", [
    ({"a": 500.0, "b": 200.0, None: 100.0}, 57, 4),
    ({"a": 7.0, "b": 7.0, "c": 7.0, "d": 1.0}, 10, 3),
    ({"a": 1e9, **{f"s{i}": 1.0 for i in range(40)}}, 200, 7),
    ({"a": 3.0, "b": 0.0}, 5, 2),
    ({"a": 0.0}, 0, 3),
])
def test_quotas_equal_handing_out_blocks_one_by_one(spark, targets, blocks, shards):
    sources = spark.createDataFrame(list(targets.items()), "source string, target double")
    found = {r["source"]: r["ends"] for r in mixing.apportion(sources, F.lit(blocks), shards).collect()}
    order = sorted(targets, key=lambda name: (name is None, name))  # ties go to the first name
    seats, expected = dict.fromkeys(targets, 0), {name: [] for name in targets}
    for shard in range(1, shards + 1):
        while sum(seats.values()) < blocks * shard // shards:
            best = max(order, key=lambda name: Fraction(targets[name]) / (2 * seats[name] + 1))
            seats[best] += 1
        for name in targets:
            expected[name].append(seats[name])
    assert found == expected


def test_quotas_of_more_blocks_than_an_int_counts(spark):
    sources = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, target double")
    blocks = 400_000_000  # an int, but not once it is multiplied by the shards
    found = {r["source"]: r["ends"] for r in mixing.apportion(sources, F.lit(blocks), 8).collect()}
    assert found == {"a": [blocks * 3 * cut // 32 for cut in range(1, 9)],
                     "b": [blocks * cut // 32 for cut in range(1, 9)]}


def test_targets_share_what_small_sources_cannot_give(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 1000, 1.0), ("d", 0, 1.0)],
                                    "source string, size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources, F.lit(600)).collect()}
    assert found == {"a": 20.0, "b": 200.0, None: 380.0, "d": 0.0}


def mix(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string, shard int")
    weights = spark.createDataFrame([("a", 5), ("b", 2), (None, 1), ("unused", 9)], "source string, weight int")
    return docs, mixing.mix(docs.drop("target"), weights, 1.5, **options)


def test_mix_keeps_its_promises(spark):
    rows = [(i, ["a", "b", "b", None][i % 4], i % 90, "x", 1) for i in range(6000)] + [(-1, None, 40_000, "x", 1)]
    docs, mixed = mix(spark, rows, shards=5)
    found = mixed.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert all(r["taken"] == sum(run["words"] for run in r["runs"]) <= 2 * r["size"] for r in found)
    assert all(0 <= run["first"] and run["first"] + run["words"] <= r["size"] for r in found for run in r["runs"])
    for source in ("a", "b", None):
        theirs = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in theirs) - theirs[0]["target"]) <= mixing.BLOCK_WORDS
        by_shard = [sum(run["words"] for r in theirs for run in r["runs"] if run["shard"] == shard) for shard in range(5)]
        assert max(by_shard) - min(by_shard) <= 2 * mixing.BLOCK_WORDS
    again = mixing.mix(docs.drop("target").repartition(7), spark.createDataFrame(
        [("a", 5), ("b", 2), (None, 1)], "source string, weight int"), 1.5, shards=5).collect()
    assert {r["doc_id"]: r["runs"] for r in again} == {r["doc_id"]: r["runs"] for r in found}


@pytest.mark.parametrize("rows", [[], [(1, "a", 0, "x", 1)], [(1, None, 3, "x", 1)] * 3])
def test_mix_of_little_or_nothing(spark, rows):
    found = mix(spark, rows)[1].collect()
    assert len(found) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in found)

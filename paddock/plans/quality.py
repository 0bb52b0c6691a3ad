"""Data-quality reports over the raw feeds and the bronze tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.rescue import RESCUED


def rescued_values(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per feed, field and original text: how many rows rescued that value.

    Reads the ``_rescued_data`` JSON of every row; text is kept exactly
    (markers, empty text and spaces included). Fields that always fit give no
    rows.
    """
    parts = []
    for feed, df in bronze.items():
        parts.append(df.where(F.col(RESCUED).isNotNull())
                     .select(F.lit(feed).alias("feed"),
                             F.explode(F.from_json(RESCUED, "map<string,string>"))
                             .alias("field", "raw_text")))
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("feed", "field", "raw_text").agg(F.count("*").alias("rows"))

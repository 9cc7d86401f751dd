"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhours.llm.stored import stored


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def components(links: DataFrame) -> DataFrame:
    """Per node that has a link to another node: ``node`` and ``root``, the smallest node it can reach.

    ``links`` has two columns of longs; direction, repeats and links of a node to itself don't matter.
    Each round hangs every node's neighbours under the smallest of them, first its larger neighbours and
    then its smaller ones, until the links form one star per component. Rounds grow with the logarithm of
    a component's diameter. Nodes are never gathered: a round takes only minima and joins.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    links = stored(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.select(F.explode(F.array(F.struct(F.col("high").alias("u"), F.col("low").alias("v")), F.struct(F.col("low").alias("u"), F.col("high").alias("v")))).alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()

        least = larger.groupBy("high").agg(F.min("low").alias("m"))
        pairs = larger.join(least, "high")
        own = F.struct(F.col("high"), F.col("m").alias("low"))
        other = F.struct(F.col("low").alias("high"), F.col("m").alias("low"))
        smaller = pairs.select(F.explode(F.array(own, other)).alias("e")).select("e.*").where("high != low").distinct()

        links = stored(smaller, "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )

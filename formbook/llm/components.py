"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round points nodes at the smallest neighbour, first from larger neighbours, then from
    smaller ones, so long chains shrink to stars in a logarithmic number of rounds. Minima are
    aggregated before they are joined back; no task holds all neighbours of a node. Each round is
    checkpointed in the shared folder. Links of a node to itself and null ends are ignored; an
    empty table gives an empty result.
    """
    work_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while before != (now := _state(stars)):
        before = now
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = stars.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*").where("a != b").distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(stars.select("b", "b").distinct())


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

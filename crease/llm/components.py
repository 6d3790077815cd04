"""Connected components of a graph, by alternating large-star and small-star steps.

Joins sort and merge: links grow with the input, and a broadcast would gather them on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select(F.inline(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.where("low > high").join(least.hint("merge"), "high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours, the smallest of them included, to that smallest."""
    least = F.min("low").over(Window.partitionBy("high")).alias("least")
    return links.select("high", "low", least).select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (columns a and b, long): the component is named
    by its smallest node. Repeated links, loops and null ends are harmless.

    Each round is written to the shared folder; the number of rounds grows with the logarithm of
    the number of nodes. The last one leaves every node linked to a single node, its component's
    smallest, which is linked to itself.
    """
    current = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    while True:
        current = stored(_small_star(_large_star(current)).distinct(), "components")
        if not current.groupBy("high").count().agg(F.max("count") > 1).first()[0]:
            return current.select(F.col("high").alias("id"), F.col("low").alias("component"))

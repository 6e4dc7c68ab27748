"""Connected components of a graph given as links, by alternating large and small stars.

In a large star every node ties its larger neighbours to the smallest node around it, in a
small star itself and its smaller ones. Paths shorten quickly either way, and no step makes
more links than there were, however many neighbours a node has (Kiveris et al., 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shillscope.sources.tables import checkpoint_root


def large_star(links: DataFrame) -> DataFrame:
    around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    larger = around.filter("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in the links, whose two columns hold the ends.

    Links from a node to itself and repeated links change nothing; links with a null end are left out.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNotNull().alias("_a"), F.col(b).isNotNull().alias("_b"))
    links = ends.filter("_a AND _b AND high <> low").select("high", "low").distinct().checkpoint()
    seen = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen, links = now, small_star(large_star(links)).checkpoint()
    tied = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return tied.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())

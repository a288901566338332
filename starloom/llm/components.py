"""Connected components of a graph whose links are a table.

Alternating stars: every node links its larger neighbours to its smallest
one, then its smaller neighbours to the smallest. Links only move towards the
smallest node of their component, and the number of passes grows with the
logarithm of the graph's size, not with the length of its chains. Each pass
is checkpointed in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, of every node
    other than the roots themselves.

    ``links`` has two columns of one type; direction, repeats, nulls and links
    of a node to itself do not matter.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()

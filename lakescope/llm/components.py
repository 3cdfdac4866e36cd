"""Connected components of a link table, found with Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.session import work_dir


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps do not depend on lost executors."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Group ids joined by links, directly or through others.

    ``links`` has columns ``a`` and ``b``; either order, repeats and links of
    an id to itself are fine, rows with a null are ignored. Returns one row
    per linked id: ``id`` and ``component``, the smallest id it can reach.

    Alternates two rewrites until nothing changes: every id sends its larger
    neighbours to the smallest one, then its smaller neighbours likewise. Each
    takes one grouped minimum and one join, so no id's neighbours are ever
    gathered in one place, and the number of links never grows.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    links, before = saved(links), None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if mark == before or mark[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = mark
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "low AS b").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").selectExpr("IF(b = low, a, b) AS a", "low AS b")
        links = saved(small.distinct())

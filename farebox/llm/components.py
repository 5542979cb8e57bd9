"""Connected components of a link table, as DataFrame joins.

Each round hangs every node under the smallest node it knows (first the
larger neighbours of a node, then the smaller ones), which shortens chains by
a constant factor; rounds end when the links no longer change. Links never
leave the cluster: only their number and a checksum reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import shared_dir


def _under_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One star step on (a, b) links with a > b."""
    if larger:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select("a", "b")
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; the component is
    its smallest node. Self links and repeated links are harmless; nodes
    without a link to another node are not listed."""
    shared_dir(links.sparkSession)
    links = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
        links = _under_smallest(_under_smallest(links, larger=True), larger=False).checkpoint()

"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize, new_path


def _point_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself:
    the neighbours above the node, or those below it and the node."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger_only:
        both = both.union(both.select("other", "node"))
    # Written first: only a join of two shuffled inputs can split a node with very many links.
    least = materialize(both.groupBy("node").agg(F.min("other").alias("least")), new_path(links.sparkSession, "least-neighbours"))
    joined = both.join(least, "node")
    if larger_only:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.least("node", "least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it can reach, for every node of
    ``links`` (two long columns ``a`` and ``b``) that is not a root itself.

    Alternates two steps that link each node's neighbours to the least of them,
    until all links are stars. Their number never grows. Every step is written
    to the shared folder, so a lost executor costs one step at most.
    """
    spark = links.sparkSession
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(links.where("a != b").select(larger, smaller).distinct(), new_path(spark, "links"))
    state = None
    while True:
        stars = _point_to_least(_point_to_least(links, larger_only=True), larger_only=False)
        links = materialize(stars, new_path(spark, "links"))
        digest = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if digest == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = digest

"""Connected components of graphs held as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.session import ensure_checkpoint_dir


def _settled(edges: DataFrame) -> tuple:
    """Number and digest of the edges; equal for equal sets of distinct edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node: (node, component).

    ``edges`` has two columns of one type that can be ordered, structs included;
    direction, repeats and loops do not matter, but neither end may be null.
    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node it sees. Rounds grow with the square of the logarithm of
    the number of nodes at most, whatever the graph's shape, and end when a
    round changes nothing. The edges never outnumber those given.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    given = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = given.where("a != b")
    before = None
    while (now := _settled(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # All edges now lead from a node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = smaller.where("a != b").distinct().checkpoint()
    component = F.coalesce("b", "node").alias("component")
    return nodes.join(links, F.col("node") == F.col("a"), "left").select("node", component)

"""The haul road network: usual distances and shortest ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.schema import DISTANCE
from haulmart.session import ensure_checkpoint_dir, stored


def shortest_ways(roads: DataFrame) -> DataFrame:
    """The least length over any chain of roads between the ends of each road (a, b, road_m), as shortest_m.

    Ways are lengthened road by road from every area at once. Only those that got
    shorter in the last round go on, and none that is longer than all roads of
    its start, as no road needs it. So rounds end after as many roads as the
    longest useful way has, and ways stay within the neighbourhood of their start.
    """
    ensure_checkpoint_dir(roads.sparkSession)
    both = roads.unionByName(roads.select(F.col("b").alias("a"), F.col("a").alias("b"), "road_m"))
    steps = stored(both.select(F.col("a").alias("at"), F.col("b").alias("to"), "road_m"), "road-steps")
    longest = steps.groupBy(F.col("at").alias("start")).agg(F.max("road_m").alias("most"))
    ways = steps.select(F.col("at").alias("start"), F.col("to").alias("at"), F.col("road_m").alias("m"), F.lit(True).alias("new")).checkpoint()
    while not (ends := ways.where("new")).isEmpty():
        further = ends.join(steps, "at").where("to != start").select("start", F.col("to").alias("at"), (F.col("m") + F.col("road_m")).alias("m"))
        further = further.join(longest, "start").where("m < most").select("start", "at", "m")
        known = ways.select("start", "at", "m", F.col("m").alias("before"))
        merged = known.unionByName(further, allowMissingColumns=True).groupBy("start", "at").agg(F.min("m").alias("m"), F.min("before").alias("before"))
        ways = merged.select("start", "at", "m", F.coalesce(F.col("m") < F.col("before"), F.lit(True)).alias("new")).checkpoint()
    found = ways.select(F.col("start").alias("a"), F.col("at").alias("b"), F.col("m").alias("shortest_m"))
    return roads.join(found, ["a", "b"])


def haul_detours(silver: DataFrame) -> DataFrame:
    """Trips of each route, the length of its road and of the shortest way between its two areas.

    A road's length is the median distance of all trips between its areas, in
    either direction. Trips within an area or without a positive distance are left out.
    """
    between = silver.where((F.col(DISTANCE) > 0) & (F.col("loading_area") != F.col("dumping_area")))
    ends = [F.least("loading_area", "dumping_area").alias("a"), F.greatest("loading_area", "dumping_area").alias("b")]
    counted = stored(between.groupBy("loading_area", "dumping_area", *ends, DISTANCE).agg(F.count("*").alias("n")), "haul-distances")
    roads = stored(counted.groupBy("a", "b").agg(F.percentile(DISTANCE, 0.5, F.col("n")).alias("road_m")), "haul-roads")
    routes = counted.groupBy("loading_area", "dumping_area", "a", "b").agg(F.sum("n").alias("trips"))
    return routes.join(shortest_ways(roads), ["a", "b"]).select("loading_area", "dumping_area", "trips", "road_m", "shortest_m")

"""Proposals for missing links of the river network: the nearest reach that each loose end could drain into."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.functions.geodesic import WGS84_A, WGS84_F, nearest_vertex_m
from riverwatch.operators.geometry import reach_downstream_path
from riverwatch.session import stored

# Space around the Earth's centre is cut into cubes, each level's side being 2^level metres. The top level has eight cubes.
TOP_LEVEL, LEVELS = 24, (21, 18, 15, 12, 9)
_AXES = ("x", "y", "z")
# Smallest radius of curvature of the ellipsoid: no shortest path bends more than a circle of this radius.
_LEAST_RADIUS = WGS84_A * (1 - WGS84_F) ** 2
# Longer than any shortest path on the ellipsoid.
_FARTHEST = 20_100_000.0


def _vertices(reaches: DataFrame) -> DataFrame:
    """(unid, points): the line's [lon, lat] vertices that name a place, of reaches that have any."""
    placed = lambda p: (F.size(p) == 2) & p[0].between(-180, 180) & p[1].between(-90, 90)
    return reaches.select("unid", F.filter("geom", placed).alias("points")).where(F.size("points") > 0)


def _in_space(points: DataFrame) -> DataFrame:
    """Add x, y and z: metres from the Earth's centre to a place on the ellipsoid."""
    squared = WGS84_F * (2 - WGS84_F)
    lon, lat = F.radians("lon"), F.radians("lat")
    across = WGS84_A / F.sqrt(1 - squared * F.sin(lat) ** 2)
    return points.withColumns({"x": across * F.cos(lat) * F.cos(lon), "y": across * F.cos(lat) * F.sin(lon),
                               "z": across * (1 - squared) * F.sin(lat)})


def _cube(level: int) -> Column:
    return F.struct(*(F.floor(F.col(a) / 2.0**level).alias(a) for a in _AXES))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda total, part: total + part * part, parts, F.lit(0.0)))


def _path_at_most(straight: Column) -> Column:
    """Upper bound of the shortest path on the ellipsoid between places `straight` metres apart through the Earth."""
    bent = 2 * _LEAST_RADIUS * F.asin(straight / (2 * _LEAST_RADIUS))
    return F.when(straight < 1.98 * _LEAST_RADIUS, bent).otherwise(_FARTHEST) + 0.01


def _nearest(rows: DataFrame, at_least: Column, at_most: Column) -> DataFrame:
    """Keep the rows of each reach that can hold its nearest place, given bounds of every row's distance."""
    best = F.min("at_most").over(Window.partitionBy("loose"))
    return rows.withColumns({"at_least": at_least, "at_most": at_most}).withColumn("best", best).where(
        "at_least <= best").drop("at_least", "at_most", "best")


def link_proposals(reaches: DataFrame) -> DataFrame:
    """For each reach without a downstream link that works, the nearest reach that doesn't drain into it, and how far it is.

    Distances are those between an end of the reach and any vertex of the other. The search goes down from large cubes of
    space to small ones. A cube stays in a reach's search only while it can hold a place nearer than one already known, so
    each reach meets a few cubes a level, however many reaches there are and however far the nearest is.
    """
    paths = stored(reach_downstream_path(reaches, reaches.sparkSession))
    lines = _vertices(reaches)
    loose = lines.join(paths.where("hops = 0 and not loop").select("unid"), "unid", "left_semi")
    ends = _in_space(loose.select(F.col("unid").alias("loose"), F.explode(F.array_distinct(F.array(
        F.element_at("points", 1), F.element_at("points", -1)))).alias("p")).select("loose", F.col("p")[0].alias("lon"), F.col("p")[1].alias("lat")))

    # Places where lines meet are kept once for each end of the river.
    places = lines.join(paths.select("unid", "terminal_unid"), "unid").select("unid", "terminal_unid", F.explode("points").alias("p"))
    places = stored(_in_space(places.groupBy("terminal_unid", F.col("p")[0].alias("lon"), F.col("p")[1].alias("lat")).agg(
        F.min("unid").alias("unid"))))
    # Of each cube, two places suffice: unless all its places drain into one reach, these two drain into different ones.
    place = F.struct("terminal_unid", *_AXES)
    levels = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), _cube(level).alias("cube"), _cube(above).alias("above"))
                                 for above, level in zip((TOP_LEVEL, *LEVELS), LEVELS, strict=False))))
    cubes = stored(places.select(levels.alias("c"), place.alias("place")).groupBy("c.level", "c.cube", "c.above").agg(
        F.min("place").alias("one"), F.max("place").alias("other")))

    corners = F.array(*(F.struct(*(F.lit(c).cast("long").alias(a) for a, c in zip(_AXES, (k >> 2, k >> 1 & 1, k & 1), strict=True)))
                        for k in range(8)))
    search = ends.withColumn("above", F.explode(F.transform(corners, lambda c: F.struct(*((c[a] - 1).alias(a) for a in _AXES)))))
    for level in LEVELS:
        side = 2.0**level
        rows = search.join(cubes.where(F.col("level") == level).drop("level"), "above")
        outside = [F.greatest(F.lit(0.0), F.col(f"cube.{a}") * side - F.col(a), F.col(a) - (F.col(f"cube.{a}") + 1) * side) for a in _AXES]
        known = [F.when(~F.col(f"{p}.terminal_unid").eqNullSafe(F.col("loose")),
                        _path_at_most(_length([F.col(a) - F.col(f"{p}.{a}") for a in _AXES]))) for p in ("one", "other")]
        rows = rows.withColumn("known", F.least(*known)).where("known is not null")
        search = _nearest(rows, _length(outside), F.col("known")).select("loose", "lon", "lat", *_AXES, F.col("cube").alias("above"))

    found = places.select(_cube(LEVELS[-1]).alias("above"), "terminal_unid", "unid", F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"),
                          *(F.col(a).alias(f"to_{a}") for a in _AXES))
    found = search.join(found, "above").where(~F.col("terminal_unid").eqNullSafe(F.col("loose")))
    straight = _length([F.col(a) - F.col(f"to_{a}") for a in _AXES])
    distance = nearest_vertex_m(F.col("lon"), F.col("lat"), F.array(F.array("to_lon", "to_lat")))
    best = _nearest(found, straight, _path_at_most(straight)).select("loose", "unid", distance.alias("distance_m")).groupBy(
        F.col("loose").alias("unid")).agg(F.min(F.struct("distance_m", "unid")).alias("best"))
    return loose.select("unid").join(best, "unid", "left").select("unid", F.col("best.unid").alias("proposed_unid"), "best.distance_m")

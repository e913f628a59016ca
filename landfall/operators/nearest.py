"""Exact nearest neighbour on the sphere without comparing all pairs.

Points become unit vectors and are bucketed into cubes of side h. A point's
candidates are the points in its 27 surrounding cubes; any point outside
them is more than h away in straight-line (chord) distance, and chord
distance grows with great-circle distance. So when the best candidate lies
within chord h, it is the exact answer. Points not settled at one cube size
move on to a coarser one; the last size covers the whole sphere, so every
point is settled. Exact duplicates of a location are settled first, with
distance zero, so a crowded location never multiplies candidate pairs.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.geo import haversine_km, unit_vector

# Cube sides in chord units of the unit sphere (0.001 is about 6 km; 4.0
# exceeds the sphere's diameter, so its neighbourhood holds every point).
CUBE_SIDES = (0.001, 0.008, 0.064, 0.512, 4.0)
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _cells(h: float, prefix: str) -> list:
    return [F.floor(F.col(f"{prefix}{a}") / h).cast("bigint").alias(f"c{a}") for a in "xyz"]


def nearest_neighbours(points: DataFrame, id_col: str, lat_col: str, lon_col: str,
                       sides: tuple[float, ...] = CUBE_SIDES) -> DataFrame:
    """(id, nearest_id, distance_km): each point's nearest other point, smallest id on ties."""
    x, y, z = unit_vector(F.col(lat_col), F.col(lon_col))
    located = points.select(F.col(id_col).alias("id"), F.col(lat_col).alias("lat"),
                            F.col(lon_col).alias("lon"))
    firsts = located.groupBy("lat", "lon").agg(F.min("id").alias("rep"),
                                               F.count(F.lit(1)).alias("n"))
    seconds = (located.join(firsts.where(F.col("n") > 1), ["lat", "lon"])
               .where(F.col("id") != F.col("rep"))
               .groupBy("lat", "lon").agg(F.min("id").alias("second")))
    locations = (firsts.join(seconds, ["lat", "lon"], "left")
                 .withColumns({"x": x, "y": y, "z": z})).checkpoint()

    # Several points at one location: each one's nearest is another of them.
    shared = (located.join(locations.where(F.col("n") > 1), ["lat", "lon"])
              .select("id", F.when(F.col("id") == F.col("rep"), F.col("second"))
                      .otherwise(F.col("rep")).alias("nearest_id"),
                      F.lit(0.0).alias("distance_km")))

    pending = locations.where(F.col("n") == 1).select("rep", "lat", "lon", "x", "y", "z")
    return shared.unionByName(_settle(pending, locations, sides, F.col("c_rep") != F.col("rep")))


def nearest_of(queries: DataFrame, points: DataFrame, id_cols: tuple[str, ...], lat_col: str, lon_col: str,
               sides: tuple[float, ...] = CUBE_SIDES) -> DataFrame:
    """``queries`` (with ``lat_col`` and ``lon_col``) with the id and distance_km of the nearest of other ``points``.

    On ties the point with the smallest id counts. Without points there are no rows.
    """
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    located = points.select(F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon"), F.struct(*id_cols).alias("id"))
    places = located.groupBy("lat", "lon").agg(F.min("id").alias("rep")).withColumns({"x": x, "y": y, "z": z}).checkpoint()
    asked = (queries.select(F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon")).distinct()
             .withColumns({"x": x, "y": y, "z": z, "rep": F.struct("lat", "lon")}))
    if places.isEmpty():
        asked = asked.limit(0)
    found = _settle(asked.select("rep", "lat", "lon", "x", "y", "z"), places, sides, F.lit(True))
    return queries.join(found.select(F.col("id.lat").alias(lat_col), F.col("id.lon").alias(lon_col), "nearest_id.*", "distance_km"),
                        [lat_col, lon_col])


def _settle(pending: DataFrame, locations: DataFrame, sides: tuple[float, ...], allowed: Column) -> DataFrame:
    """(id, nearest_id, distance_km) of each ``pending`` location among the ``allowed`` ones of ``locations``."""
    settled = []
    for h in sides:
        cand = locations.select(F.col("rep").alias("c_rep"), F.col("lat").alias("c_lat"),
                                F.col("lon").alias("c_lon"), F.col("x").alias("c_x"),
                                F.col("y").alias("c_y"), F.col("z").alias("c_z"))
        cand = cand.select("*", *_cells(h, "c_"))
        offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
        queries = (pending.select("*", *[F.floor(F.col(a) / h).cast("bigint").alias(f"q{a}")
                                         for a in "xyz"])
                   .select("*", F.explode(offsets).alias("o"))
                   .select("rep", "lat", "lon", "x", "y", "z",
                           *[(F.col(f"q{a}") + F.col("o")[i]).alias(f"c{a}")
                             for i, a in enumerate("xyz")]))
        pairs = (queries.join(cand, ["cx", "cy", "cz"])
                 .where(allowed)
                 .select("rep", "c_rep",
                         haversine_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
                         .alias("d"),
                         F.sqrt(F.pow(F.col("x") - F.col("c_x"), 2) + F.pow(F.col("y") - F.col("c_y"), 2)
                                + F.pow(F.col("z") - F.col("c_z"), 2)).alias("chord")))
        best = (pairs.groupBy("rep")
                .agg(F.min(F.struct("d", "c_rep", "chord")).alias("b"))
                .select("rep", F.col("b.d").alias("distance_km"),
                        F.col("b.c_rep").alias("nearest_id"), F.col("b.chord").alias("chord")))
        done = best.where(F.col("chord") <= h).select(
            F.col("rep").alias("id"), "nearest_id", "distance_km").checkpoint()
        settled.append(done)
        pending = pending.join(done.select(F.col("id").alias("rep")), "rep", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled)

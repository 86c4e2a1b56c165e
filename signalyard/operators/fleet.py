"""Vehicle position operators: last write per key, map-tile index,
clusters, tracks and routes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.geo import tile_id
from signalyard.functions.time import bucket_millis

REPORT_COLUMNS = ["id", "time", "longitude", "latitude", "heading", "route_id",
                  "run_id", "seconds_since_report"]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Keeps, for each key, the row that is last in ``order``.

    ``max_by`` aggregates partially before the shuffle, so a key with very
    many rows costs one row per task, unlike a ``row_number`` window."""
    value_cols = [c for c in columns if c not in keys]
    winner = F.max_by(F.struct(*value_cols), F.struct(*order))
    return (df.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols]))


def store_positions(reports: DataFrame) -> DataFrame:
    """The keyed position table: for each (id, time) the report received
    last wins, then the one with the larger ``seconds_since_report``."""
    return latest_by_key(reports, ["id", "time"],
                         ["received_at", "seconds_since_report"], REPORT_COLUMNS)


def index_by_tile(positions: DataFrame, zoom: int = 15, bucket_seconds: int = 60) -> DataFrame:
    """Adds ``tile_id`` (Web Mercator ``zoom/x/y``) and ``time_id`` (start of
    the time bucket in epoch milliseconds)."""
    return positions.withColumns({
        "tile_id": tile_id(F.col("longitude"), F.col("latitude"), zoom),
        "time_id": bucket_millis(F.col("time"), bucket_seconds)})


def cluster_vehicles(positions: DataFrame, zoom: int = 15, bucket_seconds: int = 300,
                     min_size: int = 2) -> tuple[DataFrame, DataFrame]:
    """Clusters of vehicles sharing a tile in a time bucket.

    Each vehicle counts once per bucket, at its latest position there;
    a cluster is a tile holding at least ``min_size`` such positions.
    Returns (clusters, members): clusters have ``id, time_stamp, tile_id,
    longitude, latitude, amount``; members ``id, pos_id, time_stamp,
    longitude, latitude, vehicle_id``."""
    stamped = positions.withColumn("time_stamp", bucket_millis(F.col("time"), bucket_seconds))
    last = latest_by_key(stamped, ["time_stamp", "id"], ["time"],
                         ["time_stamp", "id", "time", "longitude", "latitude"])
    tiled = (last.withColumn("tile_id", tile_id(F.col("longitude"), F.col("latitude"), zoom))
             .filter(F.col("tile_id").isNotNull()))
    clusters = (tiled.groupBy("time_stamp", "tile_id").agg(
        F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"),
        F.count(F.lit(1)).cast("int").alias("amount"))
        .filter(F.col("amount") >= min_size))
    # The tile's number in its zoom level: the same in each run, and no two tiles share one.
    x, y = (F.split_part("tile_id", F.lit("/"), F.lit(i)).cast("long") for i in (2, 3))
    clusters = clusters.withColumn("id", x * F.lit(2 ** zoom).cast("long") + y)
    members = (tiled.join(clusters.select("time_stamp", "tile_id", F.col("id").alias("cluster_id")),
                          ["time_stamp", "tile_id"])
               .withColumn("pos_id", F.row_number().over(
                   Window.partitionBy("cluster_id", "time_stamp").orderBy("id")).cast("int"))
               .select(F.col("cluster_id").alias("id"), "pos_id", "time_stamp",
                       "longitude", "latitude", F.col("id").alias("vehicle_id")))
    return clusters, members


def vehicle_track(positions: DataFrame, ids: Column, start, end) -> DataFrame:
    """Chosen vehicles' positions with ``start <= time < end``, numbered in
    time order per vehicle."""
    picked = positions.filter(ids & (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    seq = F.row_number().over(Window.partitionBy("id").orderBy("time")).cast("int")
    return picked.withColumn("seq", seq)


def newest_in_tiles(index: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest positions per tile and time bucket.  A rank filter
    on a window plans as a group limit, applied before the shuffle too."""
    w = Window.partitionBy("tile_id", "time_id").orderBy(F.col("time").desc(), F.col("id"))
    return (index.filter(F.col("tile_id").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n))


def route_paths(points: DataFrame, infos: DataFrame) -> DataFrame:
    """Each route's points sorted by ``order_id`` then ``id``, with the
    route's display name (null without an info row)."""
    pts = points.dropDuplicates(["id", "order_id", "route_id"])
    paths = pts.groupBy("route_id").agg(F.array_sort(F.collect_list(
        F.struct("order_id", "id", "longitude", "latitude"))).alias("points"))
    names = infos.select(F.col("id").alias("route_id"), "display_name")
    return paths.join(names, "route_id", "left").select("route_id", "display_name", "points")


def invert(df: DataFrame, key: str, value: str) -> DataFrame:
    """Inverted table: distinct (value, key) pairs, such as stop name to
    route."""
    return (df.filter(F.col(value).isNotNull()).select(value, key).distinct())


def csv_field(c: Column) -> Column:
    """A CSV field: quoted (inner quotes doubled) when it holds a comma, a
    quote or a line break; empty for null; spaces kept."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def csv_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("line"))


EARTH_RADIUS_M = 6_371_000.0


def distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres."""
    half = (F.sin(F.radians(lat2 - lat1) / 2) ** 2
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def stop_visits(positions: DataFrame, points: DataFrame, within_m: float = 100.0) -> DataFrame:
    """First and last report of each vehicle run within ``within_m`` of each
    named stop of its route, per day.

    Reports meet the stops of their route in bands of latitude as high as
    the distance; a stop is listed in its own and both neighbouring bands."""
    height = within_m / EARTH_RADIUS_M * 180 / math.pi * 1.001
    band = F.floor(F.col("latitude") / height)
    stops = (points.filter(F.col("display_name").isNotNull())
             .select("route_id", "order_id", F.col("id").alias("stop_id"), "display_name",
                     F.col("longitude").alias("stop_lon"), F.col("latitude").alias("stop_lat"),
                     F.explode(F.sequence(band - 1, band + 1)).alias("band")).distinct())
    near = distance_m(F.col("longitude"), F.col("latitude"), F.col("stop_lon"), F.col("stop_lat")) <= within_m
    return (positions.filter(F.col("run_id").isNotNull())
            .select("id", "time", "route_id", "run_id", "longitude", "latitude", band.alias("band"))
            .join(stops, ["route_id", "band"]).filter(near)
            .groupBy(F.to_date("time").alias("day"), F.col("id").alias("vehicle"), "run_id", "route_id", "order_id",
                     "stop_id", "display_name")
            .agg(F.min("time").alias("arrived_at"), F.max("time").alias("left_at")))

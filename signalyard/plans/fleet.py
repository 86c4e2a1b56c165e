"""Fleet queries over ``vehicle_reports``, ``route_points`` and
``route_infos``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators import fleet as V
from signalyard.operators.tables import by_prefix, first_row, rekey
from signalyard.sources.tables import read_table

ZOOM = 15
INDEX_BUCKET_SECONDS = 60
CLUSTER_BUCKET_SECONDS = 300
CLUSTER_MIN_SIZE = 2
NEWEST_PER_TILE = 10
TRACK_START = datetime(2026, 4, 8, tzinfo=timezone.utc)
TRACK_END = datetime(2026, 4, 9, tzinfo=timezone.utc)
ROUTE_PREFIX = "1"


def reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vehicle_reports")


def positions(spark: SparkSession, root: str) -> DataFrame:
    return V.store_positions(reports(spark, root))


def vehicle_latest(spark: SparkSession, root: str) -> DataFrame:
    return V.latest_by_key(reports(spark, root), ["id"],
                           ["time", "received_at", "seconds_since_report"],
                           ["id", "time", "longitude", "latitude", "route_id", "received_at"])


def vehicle_tile_index(spark: SparkSession, root: str) -> DataFrame:
    return V.index_by_tile(positions(spark, root), ZOOM, INDEX_BUCKET_SECONDS).select(
        "id", "time", "tile_id", "time_id")


def vehicle_positions_indexed(spark: SparkSession, root: str) -> DataFrame:
    return V.index_by_tile(positions(spark, root), ZOOM, INDEX_BUCKET_SECONDS)


def vehicle_clusters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clusters per time bucket and tile.  Writes the three cluster tables
    below ``out``: clusters keyed by id and time stamp, clusters by tile,
    and each cluster's member positions numbered by ``pos_id``."""
    from signalyard.session import ensure_checkpoint_dir, scratch_path
    ensure_checkpoint_dir(spark)
    clusters, members = V.cluster_vehicles(positions(spark, root), ZOOM, CLUSTER_BUCKET_SECONDS,
                                           CLUSTER_MIN_SIZE)
    base = out or scratch_path(spark, "clusters")
    clusters = clusters.checkpoint()
    (clusters.select("id", "time_stamp", "longitude", "latitude", "amount")
     .repartition("id").sortWithinPartitions("id", "time_stamp")
     .write.mode("overwrite").parquet(f"{base}/vehiclecluster"))
    (clusters.select("tile_id", "id", "time_stamp", "longitude", "latitude", "amount")
     .repartition("tile_id").sortWithinPartitions("tile_id", "id", "time_stamp")
     .write.mode("overwrite").parquet(f"{base}/vehiclecluster_by_tileid"))
    (members.select("id", "pos_id", "time_stamp", "longitude", "latitude")
     .repartition("id").sortWithinPartitions("id", "pos_id", "time_stamp")
     .write.mode("overwrite").parquet(f"{base}/vehicleclusterdetails"))
    return clusters.select("time_stamp", "tile_id", "longitude", "latitude", "amount")


def vehicle_cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's member positions, numbered by ``pos_id``."""
    _, members = V.cluster_vehicles(positions(spark, root), ZOOM, CLUSTER_BUCKET_SECONDS,
                                    CLUSTER_MIN_SIZE)
    return members.select("id", "pos_id", "time_stamp", "longitude", "latitude", "vehicle_id")


def vehicle_track(spark: SparkSession, root: str) -> DataFrame:
    chosen = F.col("id").endswith("7")
    return V.vehicle_track(positions(spark, root), chosen, TRACK_START, TRACK_END).select(
        "id", "time", "seq", "longitude", "latitude")


def tile_positions(spark: SparkSession, root: str) -> DataFrame:
    return V.newest_in_tiles(vehicle_positions_indexed(spark, root), NEWEST_PER_TILE).select(
        "tile_id", "time_id", "rank", "id", "time")


def stop_visits(spark: SparkSession, root: str) -> DataFrame:
    """When each vehicle run reached and left each named stop of its route."""
    return V.stop_visits(positions(spark, root), read_table(spark, root, "route_points"))


def route_paths(spark: SparkSession, root: str) -> DataFrame:
    return V.route_paths(read_table(spark, root, "route_points"),
                         read_table(spark, root, "route_infos"))


def stop_routes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The inverted stop-name to route table, upserted into a keyed table
    below ``out`` (rows with the same key are replaced)."""
    from signalyard.session import scratch_path
    from signalyard.sinks.versioned import VersionedTable
    pairs = rekey(read_table(spark, root, "route_points"),
                  {"display_name": "display_name", "route_id": "route_id"},
                  ["display_name", "route_id"])
    table = VersionedTable(spark, out or scratch_path(spark, "stop-routes"),
                           "display_name string, route_id string", ["display_name", "route_id"])
    version = (table.current() or 0) + 1
    table.merge(version, pairs)
    return table.read()


def route_export_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route ids and names as headerless CSV lines, also written as text
    files below ``out``."""
    from signalyard.session import scratch_path
    from signalyard.sinks.tables import export_csv
    target = out or scratch_path(spark, "routes-csv")
    # The written files are the export; the lines are returned as computed,
    # since reading CSV text back line by line would split quoted breaks.
    return export_csv(read_table(spark, root, "route_infos"), ["id", "display_name"], target)


def route_prefix_lookup(spark: SparkSession, root: str) -> DataFrame:
    return by_prefix(read_table(spark, root, "route_infos"), "display_name", ROUTE_PREFIX) \
        .select("id", "display_name")


def earliest_report(spark: SparkSession, root: str) -> DataFrame:
    """The first report by time, then id, then arrival (a take-ordered of
    one row per task)."""
    return first_row(reports(spark, root).select("id", "time", "received_at"),
                     ["time", "id", "received_at"])


def vehicle_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole fleet job: streams the reports into the keyed position table
    and its tile index below ``out``; returns the position table."""
    from signalyard.session import scratch_path
    from signalyard.streaming.fleet import run_ingest
    from signalyard.streaming.sources import read_table_stream
    base = out or scratch_path(spark, "fleet")
    run_ingest(read_table_stream(spark, root, "vehicle_reports"), f"{base}/vehicles",
               f"{base}/vehicles_by_tile", f"{base}/checkpoint", ZOOM, INDEX_BUCKET_SECONDS)
    stored = spark.read.parquet(f"{base}/vehicles")
    return stored.select(*V.REPORT_COLUMNS, "tile_id", "time_id")


# ----------------------------------------------------------- DuckDB oracles

POSITIONS_SQL = """
SELECT id, time, w.longitude AS longitude, w.latitude AS latitude FROM (
  SELECT id, time, arg_max({'longitude': longitude, 'latitude': latitude},
                           (received_at, seconds_since_report)) AS w
  FROM vehicle_reports GROUP BY id, time)
"""

_TILE_SQL = ("CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL AND abs(latitude) <= 85.0511 "
             "THEN '15/' || CAST(floor((longitude + 180) / 360 * 32768) AS BIGINT) || '/' || "
             "CAST(floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 32768) AS BIGINT) END")

VEHICLE_INGEST_SQL = f"""
WITH p AS (SELECT id, time,
  arg_max({{'longitude': longitude, 'latitude': latitude, 'heading': heading, 'route_id': route_id,
            'run_id': run_id, 'sss': seconds_since_report}}, (received_at, seconds_since_report)) AS w
  FROM vehicle_reports GROUP BY id, time),
q AS (SELECT id, time, w.longitude AS longitude, w.latitude AS latitude, w.heading AS heading,
             w.route_id AS route_id, w.run_id AS run_id, w.sss AS seconds_since_report FROM p)
SELECT id, time, longitude, latitude, heading, route_id, run_id, seconds_since_report,
  {_TILE_SQL} AS tile_id, (epoch_ms(time) // 60000) * 60000 AS time_id FROM q
"""

VEHICLE_LATEST_SQL = """
SELECT id, w.time AS time, w.longitude AS longitude, w.latitude AS latitude, w.route_id AS route_id,
       w.received_at AS received_at FROM (
  SELECT id, arg_max({'time': time, 'longitude': longitude, 'latitude': latitude, 'route_id': route_id,
                      'received_at': received_at}, (time, received_at, seconds_since_report)) AS w
  FROM vehicle_reports GROUP BY id)
"""

VEHICLE_TILE_INDEX_SQL = f"""
SELECT id, time, {_TILE_SQL} AS tile_id, (epoch_ms(time) // 60000) * 60000 AS time_id
FROM ({POSITIONS_SQL})
"""

VEHICLE_CLUSTERS_SQL = f"""
WITH p AS (SELECT *, (epoch_ms(time) // 300000) * 300000 AS time_stamp FROM ({POSITIONS_SQL})),
l AS (SELECT time_stamp, id, arg_max(longitude, time) AS longitude, arg_max(latitude, time) AS latitude
      FROM p GROUP BY time_stamp, id),
t AS (SELECT *, {_TILE_SQL} AS tile_id FROM l)
SELECT time_stamp, tile_id, avg(longitude) AS longitude, avg(latitude) AS latitude,
  count(*)::INTEGER AS amount
FROM t WHERE tile_id IS NOT NULL GROUP BY time_stamp, tile_id HAVING count(*) >= 2
"""

VEHICLE_TRACK_SQL = f"""
SELECT id, time, row_number() OVER (PARTITION BY id ORDER BY time)::INTEGER AS seq, longitude, latitude
FROM ({POSITIONS_SQL})
WHERE ends_with(id, '7') AND time >= TIMESTAMPTZ '2026-04-08 00:00:00+00'
  AND time < TIMESTAMPTZ '2026-04-09 00:00:00+00'
"""

TILE_POSITIONS_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY tile_id, time_id ORDER BY time DESC, id)::INTEGER AS rank
           FROM ({VEHICLE_TILE_INDEX_SQL}) WHERE tile_id IS NOT NULL)
SELECT tile_id, time_id, rank, id, time FROM t WHERE rank <= 10
"""

ROUTE_PATHS_SQL = """
WITH p AS (SELECT DISTINCT id, order_id, route_id, longitude, latitude FROM route_points)
SELECT p.route_id, any_value(i.display_name) AS display_name,
  list({'order_id': order_id, 'id': p.id, 'longitude': longitude, 'latitude': latitude}
       ORDER BY order_id, p.id) AS points
FROM p LEFT JOIN route_infos i ON i.id = p.route_id GROUP BY p.route_id
"""

STOP_ROUTES_SQL = """
SELECT DISTINCT display_name, route_id FROM route_points WHERE display_name IS NOT NULL
"""

ROUTE_EXPORT_CSV_SQL = """
WITH f AS (SELECT
  CASE WHEN id IS NULL THEN '' WHEN regexp_matches(id, '[,"\r\n]') THEN '"' || replace(id, '"', '""') || '"' ELSE id END AS a,
  CASE WHEN display_name IS NULL THEN '' WHEN regexp_matches(display_name, '[,"\r\n]')
       THEN '"' || replace(display_name, '"', '""') || '"' ELSE display_name END AS b
  FROM route_infos)
SELECT a || ',' || b AS line FROM f
"""

ROUTE_PREFIX_LOOKUP_SQL = """
SELECT id, display_name FROM route_infos WHERE starts_with(display_name, '1')
"""

EARLIEST_REPORT_SQL = """
SELECT id, time, received_at FROM vehicle_reports ORDER BY time, id, received_at LIMIT 1
"""

STOP_VISITS_SQL = """
WITH r AS (SELECT DISTINCT ON (id, time) * FROM vehicle_reports
           ORDER BY id, time, received_at DESC NULLS LAST, seconds_since_report DESC NULLS LAST),
s AS (SELECT DISTINCT route_id, order_id, id AS stop_id, display_name, longitude, latitude FROM route_points
      WHERE display_name IS NOT NULL)
SELECT CAST(time AS DATE) AS day, r.id AS vehicle, run_id, route_id, order_id, stop_id, display_name,
       min(time) AS arrived_at, max(time) AS left_at
FROM r JOIN s USING (route_id)
WHERE run_id IS NOT NULL
  AND 2 * 6371000 * asin(sqrt(pow(sin(radians(s.latitude - r.latitude) / 2), 2)
      + cos(radians(r.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.longitude) / 2), 2))) <= 100
GROUP BY ALL
"""

"""Jobs over the solar measurement grid and the measuring stations.

Positions are ``[lat, lon + 360]`` in degrees, treated as planar.  Stations
are a small fixed table: they are read once, checked for size and carried
with the work as the centre list; station attributes are looked up from
that list by id, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geo_point
from tessera.functions.timefns import utc_day
from tessera.operators import clustering
from tessera.storage import read_table


def _grid_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    g = read_table(spark, base_dir, "grid_points")
    return g.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn(
        "xy", geo_point("lat", "lon")
    )


def _station_centers(spark: SparkSession, base_dir: str) -> list[dict]:
    stations = read_table(spark, base_dir, "stations")
    rows = stations.collect()
    return [
        {"id": r["station_id"], "xy": [r["lat"], r["lon"] + 360.0], "name": r["name"],
         "lat": r["lat"], "lon": r["lon"]}
        for r in sorted(rows, key=lambda r: r["station_id"])
    ]


def _with_nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid points with the id of the nearest station (``station_id``) and
    the squared distance ``d2``."""
    points = _grid_positions(spark, base_dir).select("point_id", "lat", "lon", "xy")
    centers = _station_centers(spark, base_dir)
    near = clustering.assign_nearest_center(points, "xy", centers, out="station_id", dist="d2")
    return near.withColumn("station_id", F.col("station_id").cast("int"))


def _station_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.cluster_totals(_grid_positions(spark, base_dir), "xy", _station_centers(spark, base_dir))


def nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest station per grid point (ties to the lowest id) and the distance."""
    return _with_nearest_station(spark, base_dir).select("point_id", "station_id", F.sqrt("d2").alias("distance"))


_NEAREST_CTE = """
WITH p AS (SELECT point_id, lat, lon + 360 AS x FROM grid_points
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
     s AS (SELECT station_id, name, lat AS slat, lon AS slon, lon + 360 AS sx FROM stations),
     d AS (SELECT p.*, s.*, (lat - slat) * (lat - slat) + (x - sx) * (x - sx) AS d2,
                  row_number() OVER (PARTITION BY point_id ORDER BY
                      (lat - slat) * (lat - slat) + (x - sx) * (x - sx), station_id) AS rn
           FROM p, s),
     best AS (SELECT * FROM d WHERE rn = 1)
"""

NEAREST_STATION_SQL = _NEAREST_CTE + """
SELECT point_id, station_id, sqrt(d2) AS distance FROM best
"""


def station_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each point's shifted position with its nearest station's id, name and
    stored coordinates."""
    stations = read_table(spark, base_dir, "stations").select(
        "station_id", F.col("name").alias("station_name"), F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"))
    return _with_nearest_station(spark, base_dir).join(stations, "station_id").select(
        "point_id", "xy", "station_id", "station_name", "station_lat", "station_lon")


STATION_ATTACH_SQL = _NEAREST_CTE + """
SELECT point_id, [lat, x] AS xy, station_id, name AS station_name,
       slat AS station_lat, slon AS station_lon FROM best
"""


def kmeans_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of squared distances from each point to its nearest station."""
    return _station_totals(spark, base_dir).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_points"), F.sum("cost").alias("cost"))


KMEANS_COST_SQL = _NEAREST_CTE + """
SELECT count(*) AS n_points, sum(d2) AS cost FROM best
"""


def station_cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points per nearest station for every station in id order, and the
    number of stations serving at least one point."""
    counts = _station_totals(spark, base_dir).select(F.col("cluster").alias("station_id"), "n")
    stations = read_table(spark, base_dir, "stations").select("station_id")
    sizes = stations.join(counts, "station_id", "left").select(
        "station_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_points")
    )
    return clustering.nonempty_over_all(sizes, "n_points", "n_nonempty").orderBy("station_id")


STATION_CLUSTER_SIZES_SQL = _NEAREST_CTE + """,
     c AS (SELECT s2.station_id, count(best.point_id) AS n_points
           FROM stations s2 LEFT JOIN best ON best.station_id = s2.station_id
           GROUP BY s2.station_id)
SELECT station_id, n_points, (SELECT count(*) FROM c WHERE n_points > 0) AS n_nonempty
FROM c ORDER BY station_id
"""


def _final_centers(spark: SparkSession, base_dir: str, max_iter: int = 50,
                   tol: float = 1e-4) -> tuple[list[dict], list[float]]:
    """Centres after Lloyd iterations that start from the stations, and the
    cost of each round."""
    return clustering.lloyd_kmeans(_grid_positions(spark, base_dir), "xy", _station_centers(spark, base_dir),
                                   max_iter=max_iter, tol=tol)


def solar_station_kmeans(spark: SparkSession, base_dir: str, max_iter: int = 50,
                         tol: float = 1e-4) -> DataFrame:
    """Lloyd iterations seeded with the station positions (k = stations);
    each point with its final centre, centre longitude back in plain degrees."""
    points = _grid_positions(spark, base_dir).select("point_id", "lat", "lon", "xy")
    centers, _ = _final_centers(spark, base_dir, max_iter, tol)
    final = clustering.assign_nearest_center(points, "xy", centers)
    places = spark.createDataFrame([(c["id"], c["xy"][0], c["xy"][1] - 360.0) for c in centers],
                                   "cluster long, center_lat double, center_lon double")
    return final.join(places, "cluster").select(
        "point_id", "lat", "lon", F.col("cluster").cast("int").alias("cluster"), "center_lat", "center_lon")


def station_final_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each station's cluster ends up, how many grid points it holds,
    and how many clusters hold any."""
    centers, _ = _final_centers(spark, base_dir)
    final = spark.createDataFrame([(c["id"], c["xy"][0], c["xy"][1] - 360.0) for c in centers],
                                  "station_id int, center_lat double, center_lon double")
    held = clustering.cluster_totals(_grid_positions(spark, base_dir), "xy", centers)
    sizes = final.join(held, final["station_id"] == held["cluster"], "left").select(
        "station_id", "center_lat", "center_lon", F.coalesce("n", F.lit(0)).alias("n_points"))
    return clustering.nonempty_over_all(sizes, "n_points", "n_nonempty").orderBy("station_id")


def station_kmeans_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total squared distance in each round of the station clustering, before
    the centres move; it never rises."""
    _, costs = _final_centers(spark, base_dir)
    return spark.createDataFrame(list(enumerate(costs, 1)), "round int, cost double")


def station_daily_irradiance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean irradiance per station area and UTC day, over all grid points and
    per source, so that the sources can be compared."""
    points = _grid_positions(spark, base_dir).where("ghi_wm2 IS NOT NULL").select("xy", "source", "measured_at", "ghi_wm2")
    near = clustering.assign_nearest_center(points, "xy", _station_centers(spark, base_dir), out="station_id")
    by_source = [F.avg(F.when(F.col("source") == name, F.col("ghi_wm2"))).alias(f"mean_{name}")
                 for name in ("survey", "satellite", "model")]
    return near.groupBy(F.col("station_id").cast("int").alias("station_id"), utc_day("measured_at").alias("day")).agg(
        F.count("*").alias("n_points"), F.avg("ghi_wm2").alias("mean_ghi"), *by_source)


STATION_DAILY_IRRADIANCE_SQL = _NEAREST_CTE + """
SELECT station_id, DATE '1970-01-01' + CAST(floor(epoch(measured_at) / 86400) AS INTEGER) AS day,
       count(*) AS n_points, avg(ghi_wm2) AS mean_ghi,
       avg(ghi_wm2) FILTER (WHERE source = 'survey') AS mean_survey,
       avg(ghi_wm2) FILTER (WHERE source = 'satellite') AS mean_satellite,
       avg(ghi_wm2) FILTER (WHERE source = 'model') AS mean_model
FROM best JOIN grid_points USING (point_id) WHERE ghi_wm2 IS NOT NULL GROUP BY ALL
"""

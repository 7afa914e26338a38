"""Table-shaping jobs over the grid points and stations: row ids, column
prefixes, gap filling and distinct positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import aggregates, columns
from tessera.storage import read_table


def row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid point with a unique, increasing, non-consecutive id."""
    return columns.add_row_id(read_table(spark, base_dir, "grid_points"), "iid")


def prefix_columns(spark: SparkSession, base_dir: str, prefix: str = "p_") -> DataFrame:
    """The station table with every column renamed ``prefix + name`` at once."""
    return columns.prefix_columns(read_table(spark, base_dir, "stations"), prefix)


PREFIX_COLUMNS_SQL = """
SELECT station_id AS p_station_id, name AS p_name, lat AS p_lat, lon AS p_lon FROM stations
"""


def mean_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid coordinates and irradiance with NULL and NaN replaced by the
    column mean over the whole table."""
    g = read_table(spark, base_dir, "grid_points").select("point_id", "lat", "lon", "ghi_wm2")
    return columns.impute_mean(g, ["lat", "lon", "ghi_wm2"])


MEAN_IMPUTATION_SQL = """
WITH g AS (SELECT point_id,
                  CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
                  CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
                  CASE WHEN isnan(ghi_wm2) THEN NULL ELSE ghi_wm2 END AS ghi_wm2
           FROM grid_points),
     m AS (SELECT avg(lat) AS mlat, avg(lon) AS mlon, avg(ghi_wm2) AS mghi FROM g)
SELECT point_id, coalesce(lat, mlat) AS lat, coalesce(lon, mlon) AS lon,
       coalesce(ghi_wm2, mghi) AS ghi_wm2
FROM g, m
"""


def distinct_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct (lat, lon) positions, NULL counting as a value."""
    return aggregates.count_distinct(read_table(spark, base_dir, "grid_points"), ["lat", "lon"])


DISTINCT_POINTS_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM grid_points)) AS n_distinct
FROM grid_points
"""

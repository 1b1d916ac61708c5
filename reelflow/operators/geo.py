"""Distances between countries and delivery servers.

Countries and servers are fixed reference tables (tens of rows each, they do
not grow with the catalog or the audience), so their distance matrix is a
product of two small broadcast tables and is computed once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import haversine_km


def server_points(cdn_servers: DataFrame, countries: DataFrame) -> DataFrame:
    """Servers at the point of their country; servers of unknown countries drop out."""
    pts = F.broadcast(countries.select("country_code", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")))
    return cdn_servers.join(pts, "country_code", "inner").withColumnRenamed("country_code", "server_country")


def server_distances(countries: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """Great-circle km from every country point to every located server.

    Columns: country_code, lon, lat, server_id, server_country, total_bandwidth,
    free_bandwidth, km.
    """
    servers = F.broadcast(
        server_points(cdn_servers, countries).select(
            "server_id", "server_country", "total_bandwidth", "free_bandwidth", "s_lon", "s_lat"
        )
    )
    pairs = countries.select("country_code", "lon", "lat").crossJoin(servers)
    return pairs.withColumn(
        "km", haversine_km(F.col("lon"), F.col("lat"), F.col("s_lon"), F.col("s_lat"))
    ).drop("s_lon", "s_lat")


def nearest_server(countries: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """For every country the servers at its least distance; ``picked`` marks the smallest id."""
    dist = server_distances(countries, cdn_servers)
    by_country = Window.partitionBy("country_code")
    nearest = dist.withColumn("_min", F.min("km").over(by_country)).where(F.col("km") == F.col("_min"))
    ordered = Window.partitionBy("country_code").orderBy("server_id")
    return nearest.select(
        "country_code",
        "server_id",
        "km",
        (F.row_number().over(ordered) == 1).alias("picked"),
    )


def picked_server(countries: DataFrame, cdn_servers: DataFrame) -> DataFrame:
    """One server per country: (country_code, server_id)."""
    return nearest_server(countries, cdn_servers).where("picked").select("country_code", "server_id")

"""Where to put warehouses so that the way to all orders is short.

Starting from the cities with most orders, the best exchange of one warehouse for another city is made
until no exchange helps.  The tasks share out the candidates, and each compares its own with every city.
Every pair of cities is looked at in each round, so the work grows with the square of the city list but
not with the orders, which are counted per city first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.plans.cities import city_sales_map_from_tables
from ordercraft.session import reliable_checkpoint

EARTH_RADIUS_KM = 6371.0
WAREHOUSES = 10
# An exchange must lower the cost by this share.
LEAST_GAIN = 0.0005
# Candidates compared with all cities at a time; bounds a task's memory to some 4 KB a city.
CANDIDATES_AT_ONCE = 128


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """The shortest way over the sphere between two places in degrees, across the date line too."""
    half_lat, half_lng = F.radians(other_lat - lat) / 2, F.radians(other_lng - lng) / 2
    part = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _on_sphere(places: pd.DataFrame) -> np.ndarray:
    lat, lng = np.radians(places["lat"].to_numpy()), np.radians(places["lng"].to_numpy())
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)


def _angles(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ others.T, -1, 1))


def exchange_costs(candidates: DataFrame, places: pd.DataFrame, chosen: pd.DataFrame) -> DataFrame:
    """For each candidate ``site``: the cheapest ``cost`` when it takes the place of a chosen site, and ``leaves``, that site.

    ``places`` holds ``orders``, ``lat`` and ``lng`` of all cities.  The cost is the sum of orders times the
    angle to the nearest site.
    """
    points, orders = _on_sphere(places), places["orders"].to_numpy(float)
    ways = _angles(points, _on_sphere(chosen))
    nearest = ways.argmin(axis=1)
    shortest = ways.min(axis=1)
    # What remains where the nearest site is taken away.
    ways[np.arange(len(ways)), nearest] = np.pi
    second, sites = ways.min(axis=1), chosen["site"].to_numpy()
    served = (nearest[:, None] == np.arange(len(sites))) * 1.0
    shared = candidates.sparkSession.sparkContext.broadcast((points, orders, shortest, second, served, sites))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        points, orders, shortest, second, served, sites = shared.value
        for batch in batches:
            for at in range(0, len(batch), CANDIDATES_AT_ONCE):
                part = batch.iloc[at : at + CANDIDATES_AT_ONCE]
                way = _angles(_on_sphere(part), points)
                added = np.minimum(way, shortest)
                lost = (np.minimum(way, second) - added) * orders
                costs = (added @ orders)[:, None] + lost @ served
                yield pd.DataFrame({"site": part["site"], "leaves": sites[costs.argmin(axis=1)], "cost": costs.min(axis=1)})

    return candidates.select("site", "lat", "lng").mapInPandas(run, "site bigint, leaves bigint, cost double")


def warehouse_locations(sales: DataFrame, warehouses: int = WAREHOUSES) -> DataFrame:
    """Every delivery city of a :func:`~ordercraft.plans.cities.city_sales_map` with its nearest warehouse.

    The ``warehouses`` sites are cities themselves.  Exchanging any one of them for another city would lower
    the sum of orders times distance by less than 0.1%.  Cities without a valid place are left out; with no
    more cities than warehouses, each is its own.
    """
    placed = sales.filter("city IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    cities = reliable_checkpoint(
        placed.select("city", "country", "orders", "lat", "lng").withColumn("site", F.monotonically_increasing_id())
    )
    chosen = cities.orderBy(F.desc("orders"), "city", "country").limit(warehouses).toPandas()
    # One row for each listed city, however many orders there are.
    places = cities.select("site", "orders", "lat", "lng").toPandas()
    if len(places) > warehouses:
        candidates = cities.repartition(cities.sparkSession.sparkContext.defaultParallelism, "site")
        cost = float(places["orders"] @ _angles(_on_sphere(places), _on_sphere(chosen)).min(axis=1))
        while True:
            best = exchange_costs(candidates, places, chosen).orderBy("cost", "site").first()
            if best["cost"] >= cost * (1 - LEAST_GAIN):
                break
            cost = best["cost"]
            new = cities.filter(F.col("site") == best["site"]).toPandas()
            chosen = pd.concat([chosen[chosen["site"] != best["leaves"]], new], ignore_index=True)

    def option(row) -> Column:
        way = distance_km(F.col("lat"), F.col("lng"), F.lit(float(row.lat)), F.lit(float(row.lng)))
        elsewhere = F.col("site") != int(row.site)
        return F.struct(way.alias("km"), elsewhere.alias("elsewhere"), F.lit(row.city).alias("city"), F.lit(row.country).alias("country"))

    if chosen.empty:
        nearest = F.lit(None).cast("struct<km: double, elsewhere: boolean, city: string, country: string>")
    else:
        nearest = F.array_min(F.array(*[option(row) for row in chosen.itertuples()]))
    return cities.withColumn("nearest", nearest).select(
        "city",
        "country",
        "orders",
        F.col("nearest.city").alias("warehouse_city"),
        F.col("nearest.country").alias("warehouse_country"),
        F.col("nearest.km").alias("distance_km"),
    )


def warehouse_locations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten warehouse sites for the orders of ``shop_orders``, among the cities of ``world_cities``."""
    return warehouse_locations(city_sales_map_from_tables(spark, tables_dir))

"""Warehouse sites against a plain search over all exchanges."""

from __future__ import annotations

import math
import random

import pytest

from ordercraft.plans import warehouses as wh
from ordercraft.plans.cities import city_sales_map_from_tables

SALES = "city string, country string, orders bigint, lat double, lng double"


def km(a, b) -> float:
    """Distance by the angle between two places, written another way than in the library."""
    (lat, lng), (lat2, lng2) = [tuple(map(math.radians, p)) for p in (a, b)]
    cosine = math.sin(lat) * math.sin(lat2) + math.cos(lat) * math.cos(lat2) * math.cos(lng - lng2)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def cost(places, sites) -> float:
    return sum(orders * min(km(at, places[s][1]) for s in sites) for orders, at in places.values())


def test_no_exchange_helps(spark):
    rng = random.Random(3)
    rows = [(f"c{k}", "x", rng.randint(1, 50), rng.uniform(-80, 80), rng.uniform(-180, 180)) for k in range(60)]
    # The same place twice, both sides of the date line, and rows without a valid place.
    rows += [("twin", "x", 90, 10.0, 179.9), ("twin", "y", 90, 10.0, 179.9), ("east", "x", 5, 10.0, -179.9)]
    bad = [(None, None, 900, None, None), ("nowhere", "x", 900, None, 1.0), ("far", "x", 900, 91.0, 1.0)]
    found = wh.warehouse_locations(spark.createDataFrame(rows + bad, SALES), warehouses=4).collect()
    places = {(r[0], r[1]): (r[2], (r[3], r[4])) for r in rows}
    assert {(r.city, r.country): r.orders for r in found} == {key: value[0] for key, value in places.items()}

    sites = {(r.warehouse_city, r.warehouse_country) for r in found}
    assert len(sites) == 4
    for r in found:
        here = places[r.city, r.country][1]
        assert r.distance_km == pytest.approx(min(km(here, places[s][1]) for s in sites), abs=0.001)
        assert r.distance_km == pytest.approx(km(here, places[r.warehouse_city, r.warehouse_country][1]), abs=0.001)
        if (r.city, r.country) in sites:
            assert (r.warehouse_city, r.warehouse_country) == (r.city, r.country)
    now = cost(places, sites)
    assert all(cost(places, sites - {old} | {new}) >= 0.999 * now for old in sites for new in places)


def test_few_cities_and_none(spark):
    rows = [("a", "x", 1, 0.0, 0.0), ("b", "x", 1, 0.0, 1.0)]
    found = wh.warehouse_locations(spark.createDataFrame(rows, SALES)).collect()
    assert {(r.city, r.warehouse_city, r.distance_km) for r in found} == {("a", "a", 0.0), ("b", "b", 0.0)}
    assert wh.warehouse_locations(spark.createDataFrame([], SALES)).count() == 0


def test_every_placed_city_gets_one_of_ten(spark, tables):
    found = wh.warehouse_locations_from_tables(spark, tables).collect()
    placed = city_sales_map_from_tables(spark, tables).filter("city IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")
    assert len(found) == placed.count()
    assert len({(r.warehouse_city, r.warehouse_country) for r in found}) == 10

"""Delivery figures by the distance between seller and buyer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.master import delivery_days, geo_centroids, late_delivery_flag

EARTH_RADIUS_KM = 6371


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Kilometres between two points, given in degrees, over the surface of a sphere."""
    lat, lng, other_lat, other_lng = (F.radians(c) for c in (lat, lng, other_lat, other_lng))
    half = F.sin((lat - other_lat) / 2) ** 2 + F.cos(lat) * F.cos(other_lat) * F.sin((lng - other_lng) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def _places(people: DataFrame, kind: str, centroids: DataFrame) -> DataFrame:
    """(kind_id, kind_lat, kind_lng), one row for each id; repeated rows of an id are one place."""
    place = F.max(F.struct(F.col(f"{kind}_state").alias("state"), F.col(f"{kind}_city").alias("city"))).alias("place")
    people = people.groupBy(f"{kind}_id").agg(place).select(f"{kind}_id", "place.*")
    located = centroids.toDF("state", "city", f"{kind}_lat", f"{kind}_lng")
    return people.join(located, ["state", "city"], "left").drop("state", "city")


def delivery_by_distance(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """(distance_km, shipments, avg_delivery_days, late_pct) per 100 km between seller and buyer.

    A shipment is all that one seller sends for one delivered order. Those
    whose seller or buyer has no known place are counted under a null distance.
    """
    centroids = broadcast_if_small(geo_centroids(geolocation).select("geolocation_state", "geolocation_city", "lat", "lng"))
    delivered = orders.where(delivery_days().isNotNull()).select(
        "order_id", F.struct("customer_id", delivery_days().alias("days"), late_delivery_flag().alias("late")).alias("order")
    )
    delivered = delivered.groupBy("order_id").agg(F.max("order").alias("order")).select("order_id", "order.*")
    buyers = _places(customers, "customer", centroids)
    shipments = items.select("order_id", "seller_id").distinct().join(delivered.join(buyers, "customer_id", "left"), "order_id")
    shipments = shipments.join(broadcast_if_small(_places(sellers, "seller", centroids)), "seller_id", "left")
    km = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    return shipments.groupBy((F.floor(km / 100) * 100).cast("int").alias("distance_km")).agg(
        F.count("*").alias("shipments"), F.avg("days").alias("avg_delivery_days"), (F.avg("late") * 100).alias("late_pct")
    )

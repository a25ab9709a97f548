"""Find networks of host accounts connected by listing transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.operators.components import connected_components
from staymill.operators.skew import lookup_join
from staymill.schema import Table
from staymill.sources.scratch import materialise

HOST_NETWORKS = Table(
    "host_networks",
    dict.fromkeys(
        ("host_id", "network_id", "network_hosts", "network_listings"), "bigint"
    ),
    key="host_id",
    restricted=True,
)


def find_transfer_networks(listing_hosts: DataFrame) -> DataFrame:
    """Return one row per host that has shared a listing with another, with its network (connected component).

    `listing_hosts` pairs a `listing_id` with a `host_id` that has held it. Each host of a listing is
    linked to the listing's lowest host id, which gives the same components as linking every pair.
    That host also represents the listing when counting listings per network.
    """
    distinct_pairs = materialise(
        listing_hosts.select("listing_id", "host_id").dropna().distinct()
    )
    listings = materialise(
        distinct_pairs.groupBy("listing_id").agg(
            F.min("host_id").alias("vertex"), F.count("*").alias("holders")
        )
    )
    edges = lookup_join(
        distinct_pairs,
        listings.filter("holders > 1").drop("holders"),
        "listing_id",
        "inner",
    )
    components = connected_components(edges.select("host_id", "vertex"))

    networks = (
        components.join(listings.groupBy("vertex").count(), "vertex", "left")
        .groupBy("label")
        .agg(
            F.min("vertex").alias("network_id"),
            F.count("*").alias("network_hosts"),
            F.sum("count").alias("network_listings"),
        )
    )
    hosts = components.withColumnRenamed("vertex", "host_id")
    return lookup_join(hosts, materialise(networks), "label").drop("label")

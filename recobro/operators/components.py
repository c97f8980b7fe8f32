"""Connected components of customers linked through shared phones or national IDs.

Customers and contact keys form a bipartite graph.  Every customer is linked to the
smallest customer id that shares one of its keys, and these links are contracted to
stars around the smallest id of each component.

Links are checkpointed to the session's checkpoint folder every round, so the plan
stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recobro.operators.reports import padded_dni, phone_key

log = logging.getLogger("recobro")

def contact_edges(clientes_raw: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) links: ``p:`` + last nine phone digits, ``d:`` + padded national ID."""
    rows = clientes_raw.filter(F.col("customer_id").isNotNull())
    phones = rows.select("customer_id", F.concat(F.lit("p:"), phone_key()).alias("key"))
    ids = rows.select("customer_id", F.concat(F.lit("d:"), padded_dni()).alias("key"))
    return phones.unionByName(ids).filter(F.col("key").isNotNull()).distinct()


def linked_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``pairs``; component = smallest node reachable by pairs.

    Each round connects all larger neighbours of a node, and then all smaller ones, to
    its smallest neighbour.  Paths get shorter by a constant factor each time, so the
    rounds grow with the logarithm of the longest path.  It ends when a round changes
    nothing: every link then joins a node to the smallest one of its component.
    """
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(high, low).distinct().checkpoint()
    state, round_no = _fingerprint(links), 0
    while True:
        both = links.where("u != v").unionByName(links.where("u != v").select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Stored first, the minimums are an ordinary join side, so a node with very many links can be split.
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
        stars = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = stars.groupBy("u").agg(F.min("v").alias("m"))
        moved = stars.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = links.where("u = v")
        links = moved.unionByName(smallest.withColumnRenamed("m", "v")).unionByName(own).distinct().checkpoint()
        round_no, previous, state = round_no + 1, state, _fingerprint(links)
        log.info("components round %d: %d links", round_no, state[0])
        if state == previous:
            roots = links.select(F.col("v").alias("u"), "v")
            return links.unionByName(roots).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash sum: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, node: str = "customer_id", key: str = "key") -> DataFrame:
    """(node, component) for every node with at least one edge to a key; component = smallest node id reached."""
    edges = edges.select(node, key).checkpoint()
    hubs = edges.groupBy(key).agg(F.min(node).alias("hub")).checkpoint()
    return linked_components(edges.join(hubs, key), node, "hub").withColumnRenamed("node", node)


def shared_contact_components(clientes_raw: DataFrame) -> DataFrame:
    """Customers in a component of two or more customer ids, with the component id and size."""
    labels = connected_components(contact_edges(clientes_raw))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        labels.join(sizes.filter(F.col("size") >= 2), "component")
        .select("customer_id", F.col("component").alias("component_id"), "size")
    )

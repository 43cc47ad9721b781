"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of `links` (a, b) but the smallest of its component.

    Every node keeps links to smaller nodes only. In turns, a node's other
    neighbours are tied to its smallest one, and each link is led on to the
    neighbour's own smallest neighbour. The number of links never grows and all
    paths get shorter, until each node points at the smallest node it can reach.
    """
    current = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links"
    )
    state = None
    while True:
        least = current.groupBy("node").agg(F.min("to").alias("least"))
        tied = (
            current.join(least, "node")
            .where("to != least")
            .select(F.greatest("to", "least").alias("node"), F.least("to", "least").alias("to"))
            .union(least)
            .distinct()
        )
        tied = saved(tied, "links")
        above = tied.groupBy(F.col("node").alias("to")).agg(F.min("to").alias("above"))
        current = saved(
            tied.join(above, "to", "left").select("node", F.coalesce("above", "to").alias("to")).distinct(), "links"
        )
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == state:
            return current.select("node", F.col("to").alias("component"))
        state = now


def smallest_connected(links: np.ndarray) -> np.ndarray:
    """(node, smallest node connected to it) for all nodes of `links` but the smallest ones themselves.

    Links of one task shrink to one row for each node at most, and connect the same nodes.
    """
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    smallest = np.arange(len(nodes))
    while (smallest[a] != smallest[b]).any():
        low = np.minimum(smallest[a], smallest[b])
        for end in (a, b):
            np.minimum.at(smallest, smallest[end], low)
        while (smallest[smallest] != smallest).any():
            smallest = smallest[smallest]
    others = smallest != np.arange(len(nodes))
    return np.stack([nodes[others], nodes[smallest[others]]], axis=1)

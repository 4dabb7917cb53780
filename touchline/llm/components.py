"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each link u-v with ``low``, the smallest of u and the neighbours listed for it.

    The minimum combines before the shuffle and the join back can be split by
    adaptive execution, so a node with very many links is no hot task.
    """
    low = links.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return links.join(low, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (u, v); component is its smallest node.

    Alternates two steps that hang nodes under ever smaller neighbours until
    nothing changes, which takes a number of rounds logarithmic in practice.
    Links may repeat or join a node to itself; nulls are not allowed.
    """
    links = stored(links.select("u", "v").where("u != v").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _lowest(larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
        smaller = low.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            low.select("u", F.col("low").alias("v"))).where("u != v").distinct()
        links = stored(smaller, "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()

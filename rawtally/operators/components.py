"""Connected components of a graph given as links, or as rows that share keys.

Links are rewired in turns, so that every node points at the smallest node
it knows of and its larger neighbours point there too.  The number of rounds
grows with the logarithm of the longest chain, not with its length.  Each
half round is one grouped minimum, which Spark pre-aggregates per task, and
one join of two stored tables, which adaptive execution splits where one
node has very many links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawtally.storage import stored


def _rewired(links: DataFrame) -> DataFrame:
    """`node, near` pairs (node larger) without repeats and self-links."""
    return links.where(F.col("node") != F.col("near")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.select(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def link_components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of `links` (two columns of one orderable type).

    `component` is the smallest node that can be reached.  Links may repeat,
    point either way, or join a node to itself; a NULL end makes no link.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    links = stored(links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links")
    alone = links.where(F.col("node") == F.col("near")).select("node")
    links = links.where(F.col("node") != F.col("near"))
    before = None
    while before != (now := _fingerprint(links)):
        before = now
        # Larger neighbours of each node move to the smallest node it knows.
        ways = links.union(links.select("near", "node"))
        nearest = stored(ways.groupBy("node").agg(F.min("near").alias("_near")).select(F.col("node").alias("_node"), F.least("node", "_near").alias("_least")), "nearest")
        moved = ways.where(F.col("near") > F.col("node")).join(nearest, F.col("node") == F.col("_node"))
        links = stored(_rewired(moved.select(F.col("near").alias("node"), F.col("_least").alias("near"))), "links")
        # Each node and its smaller neighbours move to the smallest of them.
        nearest = stored(links.groupBy(F.col("node").alias("_node")).agg(F.min("near").alias("_least")), "nearest")
        moved = links.join(nearest, F.col("node") == F.col("_node")).select(F.col("near").alias("node"), F.col("_least").alias("near"))
        links = stored(_rewired(moved.union(nearest)), "links")
    linked = links.select("node", F.col("near").alias("component"))
    roots = links.select(F.col("near").alias("node")).union(alone).distinct().join(links.select("node"), "node", "left_anti")
    return linked.union(roots.select("node", F.col("node").alias("component")))


def connected_components(nodes: DataFrame, node_id: Column, link_keys: Sequence[Column]) -> DataFrame:
    """Label each node with the smallest `node_id` of its component.

    Rows are nodes; every non-NULL link key joins all rows that carry it.
    `node_id` must be orderable and unique per node (a struct works).
    Returns `node, label` where both are values of `node_id`.

    Rows with a common key are linked to the smallest of them only, so a key
    shared by a third of all rows costs one link per row.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("kind"), k.cast("string").alias("key")) for i, k in enumerate(link_keys)])
    ends = nodes.select(node_id.alias("node"), F.explode(F.filter(keys, lambda e: e["key"].isNotNull())).alias("link"))
    ends = stored(ends.select("node", F.xxhash64("link").alias("_bucket"), "link"), "link-ends")
    hubs = stored(ends.groupBy("_bucket", "link").agg(F.min("node").alias("hub")), "link-hubs")
    links = ends.join(hubs, ["_bucket", "link"]).select("node", "hub")
    return link_components(links).withColumnRenamed("component", "label")

"""Connected components by repeated star contraction.

Every round has two steps over the edge list. The first links the larger neighbours of each node
to the smallest node it knows; the second links its smaller neighbours and itself to the smallest
of them. Both keep the components as they are and shorten every path, so that the edges end as one
star around the smallest node of each component after a number of rounds that grows with the
logarithm of the component's size, whatever the order of the ids. Rounds repeat until only stars are
left; there is no limit on them.

Items linked through attributes are first turned into edges to the smallest item of each attribute,
so pairs of items are never materialised: a popular attribute costs one edge per item. The minimum
per node is combined inside each map task, and adaptive execution splits the join on a hot node.
Each round's edges are staged in the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.sinks import discard, materialize


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over ``edges(a, b)`` with ``a > b``."""
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    joined = both.join(smallest.select("a", F.least("a", "low").alias("low")), "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` between nodes of one orderable type -> ``(item, component)`` for every node
    that has a link to another one; ``component`` is the smallest node that can be reached. Links
    with a NULL end and links of a node to itself say nothing and are ignored."""
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        stepped = materialize(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        discard(edges)
        edges = stepped
        ends = edges.select(F.col("b").alias("a")).distinct()
        if edges.join(ends, "a", "left_semi").isEmpty():  # every link now leads to a smallest node
            break
    roots = edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(roots)


def connected_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """``items(item)`` and ``edges(item, attr)`` -> ``(item, component)`` where ``component`` is
    the smallest item id of the item's component; an item without edges is alone."""
    edges = edges.where(F.col("attr").isNotNull() & F.col("item").isNotNull())
    hubs = edges.groupBy("attr").agg(F.min("item").alias("b"))
    links = edges.join(hubs, "attr").select(F.col("item").alias("a"), "b")
    return (items.select("item").distinct().join(linked_components(links), "item", "left")
            .select("item", F.coalesce("component", "item").alias("component")))


def with_component_size(labels: DataFrame) -> DataFrame:
    """Adds ``size``, the number of items in each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")

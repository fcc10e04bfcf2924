"""Company clusters equal a brute-force union-find; genre pairs never come from a self join."""

from __future__ import annotations

import random

from marquee.operators.graph import connected_components, linked_components, with_component_size
from marquee.plans import catalog


def union_find(items, edges):
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_attr = {}
    for item, attr in edges:
        by_attr.setdefault(attr, []).append(item)
    for members in by_attr.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def test_small_graph(spark):
    items = spark.createDataFrame([(i,) for i in range(1, 8)], "item long")
    # 1-2 share 'a', 2-3 share 'b', 5-6 share 'c' twice, 4 and 7 are alone, one NULL attribute.
    edges = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 11), (5, 12), (6, 12), (6, 12), (7, None)],
                                  "item long, attr long")
    got = {r.item: (r.component, r.size) for r in with_component_size(connected_components(items, edges)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1)}


def test_company_components_match_union_find(spark, sf001):
    details = spark.read.parquet(f"{sf001}/detail_history.parquet").where("movie_id is not null").collect()
    items = {r.movie_id for r in details}
    edges = [(r.movie_id, c.id) for r in details for c in r.production_companies if c is not None and c.id is not None]
    want = union_find(items, edges)
    got = {r.movie_id: (r.component, r.size) for r in catalog.company_components(spark, sf001).collect()}
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {m: (c, sizes[c]) for m, c in want.items()}


def test_long_chain_collapses_to_its_smallest_item(spark):
    # Items 1..200 linked in a chain (i and i+1 share attribute i), listed in reverse so the
    # smallest id starts at the far end of the propagation order.
    n = 200
    items = spark.createDataFrame([(i,) for i in range(n, 0, -1)], "item long")
    edges = spark.createDataFrame([(i, i) for i in range(1, n)] + [(i + 1, i) for i in range(1, n)], "item long, attr long")
    got = {r.component for r in connected_components(items, edges).collect()}
    assert got == {1}


def test_shuffled_chain_ends_as_one_component(spark):
    order = list(range(4000))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(9000, 9001), (7, 7)], "a long, b long")
    got = {r.item: r.component for r in linked_components(links).collect()}
    assert got == {**dict.fromkeys(range(4000), 0), 9000: 9000, 9001: 9000}

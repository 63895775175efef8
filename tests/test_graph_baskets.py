import itertools
import random
from collections import defaultdict

import numpy as np

from emporium.operators.graph import connected_components

FACT_SCHEMA = ("salesid long, orderid long, productid long, customerid long, date date, quantity_sold int, "
               "total_sales decimal(10,2)")


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for n, link in edges:
        by_link[link].append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 120))
    edges = [(rnd.choice(nodes), f"v{rnd.randint(0, 80)}") for _ in range(90)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                               spark.createDataFrame(edges, "id long, link string"), "id", "link")
    assert {r.id: r.cluster_id for r in got.collect()} == union_find(nodes, edges)


def facts(spark, baskets):
    rows = []
    sid = 0
    for order, items in baskets.items():
        for p in items:
            sid += 1
            rows.append((sid, order, p, 1, None, 1, None))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def random_baskets(seed=11, orders=150, products=12):
    rnd = random.Random(seed)
    return {o: sorted(rnd.sample(range(1, products + 1), rnd.randint(1, 5))) for o in range(1, orders + 1)}

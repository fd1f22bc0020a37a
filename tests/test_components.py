import random

from credsift.operators.components import connected_components


def test_long_chains_stars_and_loose_nodes(spark):
    rng = random.Random(4)
    chain = list(range(1000))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(2000, n) for n in range(2001, 2300)] + [(5000, 5000), (6001, 6000), (6000, 6001), (None, 3), (7, None)]
    rng.shuffle(edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {n: 0 for n in range(1000)} | {n: 2000 for n in range(2000, 2300)} | {5000: 5000, 6000: 6000, 6001: 6000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0

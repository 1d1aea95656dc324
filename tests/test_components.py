import random

from reviewflow.operators.components import connected_components


def test_a_long_chain_and_random_links(spark):
    drawn = random.Random(4)
    links = [(i, i + 1) for i in range(200, 300)] + [(drawn.randrange(150), drawn.randrange(150)) for _ in range(90)] + [(400, 400)]
    lowest = {node: node for link in links for node in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    alone = {a for a, b in links if a == b and lowest[a] == a and a not in found}
    assert found == {node: root for node, root in lowest.items() if node not in alone}

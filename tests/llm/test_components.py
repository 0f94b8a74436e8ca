"""Connected components against a plain search."""

import random

from oddsmith.llm.components import connected_components


def test_components_have_their_smallest_node(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(500, n) for n in range(501, 560)] + [(7, 7)]
    label = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in label:
        for a, b in edges:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    assert dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect()) == label
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

"""Components of chains, stars, loops and repeated edges."""

import random

from ledgerlens.llm.components import components


def test_components(spark):
    chance = random.Random(8)
    chain = list(range(1000, 1200))
    chance.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((5, i) for i in range(300, 400)), (7, 7), (9, 8), (9, 8), (8, 9)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(chain, 1000), 5: 5, **dict.fromkeys(range(300, 400), 5), 8: 8, 9: 8}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0

import random

import numpy as np

from adledger.llm import components
from adledger.llm.components import connected_components


def test_equals_a_plain_walk(spark):
    rng = random.Random(0)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)]
    links += [(500, i) for i in range(501, 600)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    near = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for node in near:
        seen, todo = {node}, [node]
        while todo:
            todo += [x for x in near[todo.pop()] if x not in seen and not seen.add(x)]
        assert found.get(node, node) == min(seen)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_links_of_a_matrix(monkeypatch):
    rng = np.random.default_rng(4)
    for share in (0, 0.02, 0.1, 0.3, 1):
        for _ in range(40):
            linked = rng.random(rng.integers(1, 15, 2)) < share
            i, j = np.nonzero(linked)
            expected = components.local_components(sum(linked.shape), i, j + len(linked))
            assert components.matrix_components(linked).tolist() == expected.tolist()

    followed = []
    plain = components.local_components
    monkeypatch.setattr(components, "local_components", lambda n, a, b: followed.append(len(a)) or plain(n, a, b))
    assert not components.matrix_components(np.ones((60, 50), bool)).any()
    assert sum(followed) == 60 + 50  # not all 3000

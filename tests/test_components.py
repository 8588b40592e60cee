from random import Random

import pytest

from tests.support import rows
from touchline.operators import components


@pytest.mark.parametrize("few_edges", [0, components.FEW_EDGES])
def test_chain_and_star_components_resolve_to_minimum_node_id(
    spark, monkeypatch, few_edges
):
    monkeypatch.setattr(components, "FEW_EDGES", few_edges)
    chain = Random(1).sample(range(60), 60)
    pairs = [*zip(chain, chain[1:]), *((999, node) for node in range(100, 400))]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs * 2], "node bigint, target bigint"
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 400), 999)
    ]
    assert rows(components.find_connected_components(edges_df)) == expected

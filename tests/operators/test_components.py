from random import Random

import pytest

from streetledger.operators import components
from tests.support.comparing import collect_tuples
from tests.support.graphs import find_connected_components

RANDOM = Random(0)
CHAIN = RANDOM.sample(range(-500, 500), 300)
GRAPHS = {
    "chain": list(zip(CHAIN, CHAIN[1:])),
    "star": [(7, leaf) for leaf in range(300)],
    "scattered": [(RANDOM.randrange(400), RANDOM.randrange(400)) for _ in range(200)]
    * 2,
    "empty": [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference_with_small_chunks(
    frame, configure, monkeypatch, shape
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    monkeypatch.setattr(components, "CHUNK_EDGES", 50)
    edges_df = frame(
        {"source": "bigint", "target": "bigint"},
        *({"source": src, "target": dst} for src, dst in GRAPHS[shape])
    )
    labels = collect_tuples(
        components.connected_components(edges_df).select("node", "component")
    )
    assert len(labels) == len(dict(labels))
    actual_components = {
        frozenset(node for node, label in labels if label == component_id)
        for _, component_id in labels
    }
    assert actual_components == find_connected_components(GRAPHS[shape])

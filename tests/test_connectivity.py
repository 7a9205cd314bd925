"""What is connected, told from cliques alone, equals what the links say."""

import os
from dataclasses import replace

import pytest

from aulagraph.operators import analytics, graphs
from aulagraph.sources.catalog import read_catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("dataset", ["professors", "subjects"])
def test_cliques_tell_what_links_tell(spark, folder, dataset):
    cat = read_catalog(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}")
    linked = replace(graphs.build_graph(cat, dataset, by_degree=True), cliques=None)
    bare = graphs.build_graph(cat, dataset, by_degree=True, pair=False)
    for question in (analytics.connected_nodes, analytics.connected_components):
        want, got = (sorted(map(repr, question(g).drop("extra_list").collect())) for g in (linked, bare))
        assert want and got == want


def test_connected_nodes_are_found_without_pairs(spark):
    cat = read_catalog(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    bare = graphs.build_graph(cat, "professors", by_degree=True, pair=False)
    assert bare.links is None
    with pytest.raises(ValueError):
        graphs.build_graph(cat, "subjects", k=3, by_degree=True, pair=False)

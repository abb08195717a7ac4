"""Test graph algorithms and greedy set cover against reference implementations."""

import math
import random
from collections import defaultdict

import pytest

from milepost.operators import graphs
from milepost.operators.covering import greedy_cover
from milepost.settings import EDGES_PER_BLOCK
from tests import by_hand
from tests.support import assert_same_rows, create_df, collect_sorted_rows

_RNG = random.Random(3)

# A long path, a star, a cycle with a tail, and a random graph, with self-loops and duplicate edges.
EDGES = [
    *((n, n + 1) for n in range(150)),
    *((200, n) for n in range(200, 290)),
    *((300 + n, 300 + (n + 1) % 9) for n in range(9)),
    *[(300, 310), (310, 300), (2**63 - 1, 2**63 - 2), (-(2**63), 310)],
    *((_RNG.randrange(400, 460), _RNG.randrange(400, 460)) for _ in range(70)),
]


@pytest.fixture(params=[40, EDGES_PER_BLOCK.default], ids=["many_blocks", "one_block"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set(EDGES_PER_BLOCK.key, request.param)
    return session


def make_spy(func, calls):
    return lambda *args, **kwargs: calls.append(1) or func(*args, **kwargs)


def test_connected_components(session):
    nodes_by_component = defaultdict(set)
    edges_df = create_df(session, EDGES, "src bigint, dst bigint")
    for node, component in collect_sorted_rows(graphs.connected_components(edges_df)):
        nodes_by_component[component].add(node)
    adjacency = by_hand.build_undirected_graph((a, b) for a, b in EDGES if a != b)
    assert set().union(*nodes_by_component.values()) == set(adjacency)
    assert nodes_by_component == {
        node: by_hand.find_reachable_nodes(adjacency, node)
        for node in nodes_by_component
    }


def test_bridges(spark):
    bridges_df = graphs.find_bridges(create_df(spark, EDGES, "src bigint, dst bigint"))
    assert_same_rows(bridges_df, by_hand.bridges(EDGES))


def test_find_bridges_takes_logarithmic_iterations_on_long_path(
    splitting_spark, monkeypatch
):
    calls = []
    for name in ("counted", "measured"):
        monkeypatch.setattr(graphs, name, make_spy(getattr(graphs, name), calls))
    edges_df = splitting_spark.range(10_000).selectExpr("id AS src", "id + 1 AS dst")
    expected = [(n, n + 1, min(n + 1, 10_000 - n)) for n in range(10_000)]
    assert collect_sorted_rows(graphs.find_bridges(edges_df)) == expected
    assert len(calls) <= 2 * math.log2(10_000)


@pytest.mark.parametrize("shortlist", [2, 62])
def test_greedy_cover_matches_reference_for_any_shortlist_size(spark, shortlist):
    sets = {set_id: set(_RNG.sample(range(30), 9)) for set_id in range(-6, 6)} | {
        2**40: {99}
    }
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    members_df = create_df(spark, rows, "name bigint, item int")
    assert greedy_cover(
        members_df, "name", ["item"], 8, shortlist
    ) == by_hand.greedy_set_cover(sets, 8)

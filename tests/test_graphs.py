"""Check connected components, PageRank, shortest paths and districts against brute-force results."""

import heapq
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbline.city import NEW_YORK
from kerbline.operators.graphs import connected_components, page_rank
from kerbline.plans.flows.districts import build_districts, flow_districts
from kerbline.plans.flows.network import (
    cell_flow_rank,
    shortest_travel_times,
    terminal_reach_times,
)
from kerbline.sources.tables import read_events
from tests.support import (
    TERMINAL_CELLS,
    timestamp_at,
    query_definition,
    make_event,
    make_df,
    make_ride_events,
    collect_sorted_rows,
)


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, n) for n in range(1001, 1100)),
    ]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    members = defaultdict(set)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    for node, component in components_df.collect():
        members[component].add(node)
    expected = [set(range(300)), set(range(1000, 1100)), {2000, 2001}, {3000}]
    assert sorted(members.values(), key=min) == expected


def exact_page_rank(sources, targets):
    nodes, node_indices = np.unique([sources, targets], return_inverse=True)
    sources, targets = node_indices.reshape(2, -1)
    out_degree = np.bincount(sources, minlength=len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            targets, scores[sources] / out_degree[sources], len(nodes)
        )
        scores = (0.15 + 0.85 * scores[out_degree == 0].sum()) / len(
            nodes
        ) + 0.85 * contributions
    return dict(zip(nodes.tolist(), scores, strict=True))


def test_cell_ranks_match_reference_page_rank_within_tolerance(spark, tables):
    rides = query_definition(tables, "city_rides", "start_cell, end_cell")
    scores = dict(cell_flow_rank(spark, tables).collect())
    assert scores == pytest.approx(
        exact_page_rank(rides.start_cell, rides.end_cell), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_page_rank_converges_with_self_loops_cycles_and_dangling_nodes(spark):
    edges = [(0, 0), (1, 2), (2, 1), (3, 0), (3, 1), *((4, n) for n in range(5, 30))]
    edges_df = spark.createDataFrame(edges, "source int, target int").withColumn(
        "weight", lit(1)
    )
    expected = exact_page_rank(*zip(*edges, strict=True))
    assert dict(page_rank(edges_df, max_nodes=10**9).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_reach_times_match_dijkstra(spark, tables):
    adjacency = defaultdict(list)
    trips = query_definition(tables, "timed_trips", "start_cell, end_cell, duration_s")
    for (start, end), durations in trips.groupby(["start_cell", "end_cell"]).duration_s:
        adjacency[start].append(
            (end, sorted(durations)[math.ceil(len(durations) / 2) - 1])
        )
    expected = []
    for terminal, origin in NEW_YORK.terminals.items():
        queue, visited = [(0, 0, origin)], set()
        while queue:
            seconds, hops, cell = heapq.heappop(queue)
            if cell not in visited:
                visited.add(cell)
                expected.append((terminal, cell, seconds, hops))
                for end, duration in adjacency[cell]:
                    heapq.heappush(queue, (seconds + duration, hops + 1, end))
    assert collect_sorted_rows(terminal_reach_times(spark, tables)) == sorted(expected)


def test_shortest_path_minimises_duration_then_hop_count(spark):
    path = [TERMINAL_CELLS[1], *range(20)]
    edges = [(a, b, 10) for a, b in zip(path, path[1:], strict=False)]
    edges += [(TERMINAL_CELLS[1], 19, 201), (TERMINAL_CELLS[1], 2, 30)]
    events = [
        e
        for n, (a, b, seconds) in enumerate(edges)
        for e in make_ride_events(n, a, b, timestamp_at(), seconds)
    ]
    actual = collect_sorted_rows(shortest_travel_times(make_df(spark, events)))
    assert {("TERMINAL_1", 2, 30, 1), ("TERMINAL_1", 19, 200, 18)} <= set(actual)
    assert [row for row in actual if row[0] == "TERMINAL_2"] == [
        ("TERMINAL_2", TERMINAL_CELLS[2], 0, 0)
    ]


def test_districts_recover_separate_clusters(spark):
    rng = random.Random(4)
    corners = [250 * y + x for x, y in [(10, 10), (200, 30), (30, 300), (180, 350)]]
    clusters = [
        [corner + 250 * dy + dx for dx in range(4) for dy in range(4)]
        for corner in corners
    ]
    events = [
        make_event(timestamp_at(), rng.choice(cluster), rng.choice(cluster))
        for cluster in clusters
        for _ in range(200)
    ]
    events += [
        make_event(timestamp_at(), rng.choice(clusters[0]), rng.choice(clusters[3]))
        for _ in range(20)
    ]
    districts_df = build_districts(make_df(spark, events), containment=0.95).where(
        "ride_count > 0"
    )
    district_by_cell = dict(districts_df.select("cell_id", "district_id").collect())
    actual = [
        sorted({district_by_cell[cell] for cell in cluster}) for cluster in clusters
    ]
    assert sorted(actual) == [[1], [2], [3], [4]]


def test_districts_tile_grid_and_meet_containment_target(spark, tables):
    cells = flow_districts(spark, tables).toPandas().set_index("cell_id").sort_index()
    assert cells.index.tolist() == list(range(100_000))
    assert cells.district_id.nunique() > 1
    for _, members in cells.groupby("district_id"):
        y, x = np.divmod(members.index.to_numpy(), 250)
        assert (np.ptp(x) + 1) * (np.ptp(y) + 1) == len(members)
    rides = query_definition(tables, "city_rides", "start_cell, end_cell")
    district_by_cell = cells.district_id.to_numpy()
    is_internal = district_by_cell[rides.start_cell] == district_by_cell[rides.end_cell]
    assert is_internal.mean() >= 0.6
    assert (cells.ride_count.sum(), cells.internal_rides.sum()) == (
        len(rides),
        is_internal.sum(),
    )
    for district_id, reported in cells.groupby("district_id").first().iterrows():
        starts_inside, ends_inside = (
            district_by_cell[rides[cell_col]] == district_id
            for cell_col in ("start_cell", "end_cell")
        )
        assert reported.district_containment == pytest.approx(
            is_internal[starts_inside].mean()
        )
        assert reported.chance_containment == pytest.approx(ends_inside.mean())


def test_balance_limits_largest_district_ride_share(spark, sample_tables):
    districts_df = build_districts(
        read_events(spark, sample_tables), containment=0.45, balance=0.45
    )
    ride_counts = (
        districts_df.groupBy("district_id").sum("ride_count").toPandas().iloc[:, 1]
    )
    assert len(ride_counts) > 1 and ride_counts.max() < 0.6 * ride_counts.sum()

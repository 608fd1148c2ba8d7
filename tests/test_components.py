import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import collect_list

from tests.support import assert_rows, make_df, make_ping
from wakeline.analytics.patterns import group_multi_vessel_incidents
from wakeline.analytics.traffic import find_anchorages
from wakeline.operators.components import with_component
from wakeline.runtime import TASK_ROWS


@pytest.mark.parametrize("task_rows", [TASK_ROWS.default, 60])
def test_finds_connected_components_for_chain_star_pairs_and_isolated_nodes(
    spark, tune, task_rows
):
    tune(TASK_ROWS, task_rows)
    nodes = random.Random(2).sample(range(10**6), 900)
    chain_nodes = nodes[:500]
    star_nodes = nodes[500:800]
    pair_nodes = nodes[800:880]
    isolated_nodes = nodes[880:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *pairwise(chain_nodes),
        *((node, star_nodes[0]) for node in star_nodes),
        *pairs,
        *pairs,
    ]
    labelled = with_component(
        make_df(spark, zip(nodes), "node long"),
        "node",
        make_df(spark, edges, "source long, target long"),
    )
    components = [
        sorted(members)
        for _, members in labelled.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(components) == sorted(
        map(sorted, [chain_nodes, star_nodes, *pairs, *zip(isolated_nodes)])
    )


def test_groups_encounters_sharing_a_vessel_within_the_max_gap(spark):
    encounters = [
        ("a", "b", 0, 10),
        ("b", "c", 610, 5),
        ("c", "d", 1210, 1210),
        ("d", "e", 1811, 0),
        ("x", "y", 10, 10),
    ]
    incidents = group_multi_vessel_incidents(
        make_df(spark, encounters, "mmsi_a string, mmsi_b string, ts_a long, ts_b long")
    )
    assert_rows(
        incidents.select("mmsi_a", "lead_mmsi_a", "encounter_count", "vessel_count"),
        [
            ("a", "a", 3, 4),
            ("b", "a", 3, 4),
            ("c", "a", 3, 4),
            ("d", "d", 1, 2),
            ("x", "x", 1, 2),
        ],
    )


def test_dense_cells_connect_diagonally_but_not_through_sparse_cells(spark):
    mmsis_by_cell = {(0, 0): "ab", (1, -1): "bc", (2, -1): "dd", (3, -1): "ab"}
    pings = [
        make_ping(
            mmsi,
            0,
            (row + 0.5) * 0.005,
            (column + 0.5) * 0.005,
            sog=0.0,
            nav_status="Moored",
        )
        for (row, column), mmsis in mmsis_by_cell.items()
        for mmsi in mmsis
    ]
    assert_rows(
        find_anchorages(make_df(spark, pings)),
        [(0, 0, 2, 0, 0, 2, 3), (1, -1, 2, 0, 0, 2, 3), (3, -1, 2, 3, -1, 1, 2)],
    )

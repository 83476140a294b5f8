"""Tests that the shared DataFrame helpers match plain Python reference results."""

from __future__ import annotations

import bisect
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from frostline.llm.components import connected_components, find_component_roots
from frostline.llm.frames import count_at_most, with_group_totals
from frostline.session import get_shared_dir
from frostline.sources.files import HadoopDirectory
from frostline.sources.workspace import Workspace
from tests.llm.corpora import table
from tests.support import settings


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(1).sample(range(120), 120)
    path = nodes[:60]
    star = nodes[60:100]
    cycle = nodes[100:]
    edges = [
        *itertools.pairwise(path),
        *((star[0], leaf) for leaf in star[1:]),
        *itertools.pairwise([*cycle, cycle[0]]),
    ]
    expected = {
        node: min(component) for component in (path, star, cycle) for node in component
    }

    assert find_component_roots(120, *np.array(edges).T).tolist() == [
        expected[node] for node in range(120)
    ]
    with Workspace(spark) as workspace:
        edges_df = table(
            spark,
            [(max(edge), min(edge)) for edge in edges * 2],
            "node long, peer long",
        )
        roots = sorted(connected_components(edges_df, workspace).collect())
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_workspace_is_cleaned_up_on_exit(spark):
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark))
    with Workspace(spark) as workspace:
        assert workspace.keep(spark.range(5)).count() == 5
        assert any(name.startswith("workspace") for name in shared_dir.names())
    assert not any(name.startswith("workspace") for name in shared_dir.names())


def test_group_totals_are_correct_for_hot_key_spread_across_partitions(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        totals_df = with_group_totals(
            skewed_df, "key", "id", size=F.count("*")
        ).withColumn("task", F.spark_partition_id())
        result = totals_df.collect()
    assert sorted((row.id, row.size) for row in result) == [
        (i, 1 if i % 3 else 1000) for i in range(3000)
    ]
    assert len({row.task for row in result if row.key == -1}) >= 4


def test_count_at_most_matches_bisect_right(spark):
    for bounds in ([], [3], [-(2**63), 0, 2, 2, 7, 2**63 - 1], list(range(8))):
        result = (
            spark.range(-1, 10).select(count_at_most(bounds, F.col("id"))).collect()
        )
        assert [row[0] for row in result] == [
            bisect.bisect_right(bounds, value) for value in range(-1, 10)
        ]

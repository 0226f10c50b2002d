"""Test the helpers for skewed keys and large groups against plain Python reference results."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.operators import quantiles
from casemill.operators.components import find_connected_components
from casemill.operators.joins import (
    HOT_ENTRY_BYTES,
    LookupTable,
    get_broadcast_threshold,
    join_salted,
)
from casemill.operators.ordering import running_sums, running_sums_by_group
from tests.support import make_df, get_physical_plan, values


@pytest.mark.parametrize(
    "add_sums, by",
    [
        (running_sums, []),
        (running_sums, ["group"]),
        (partial(running_sums_by_group, large_group=100), ["group"]),
    ],
)
def test_running_sums_accumulate_across_range_partitions(spark_at_scale, add_sums, by):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(50))]),
            position,
            rng.randint(-5, 9),
        )
        for position in range(900)
    ]
    summed_df = add_sums(
        make_df(spark_at_scale, rows, "group string, place int, amount int"),
        [F.desc("place")],
        {"so_far": F.col("amount")},
        {"in_all": F.col("amount")},
        by,
    )
    totals, cumulative_sums = Counter(), {}
    for group, position, amount in reversed(rows):
        totals[group if by else None] += amount
        cumulative_sums[position] = totals[group if by else None]
    expected = [
        (position, cumulative_sums[position], totals[group if by else None])
        for group, position, _ in rows
    ]
    assert values(summed_df, "place", "so_far", "in_all") == expected
    assert (
        summed_df.select("group", F.spark_partition_id())
        .filter("group = 'hot'")
        .distinct()
        .count()
        > 1
    )


def test_quantiles_mean_and_std_match_numpy(spark_at_scale):
    rng = np.random.default_rng(2)
    columns = {
        "far": 1e9 + rng.random(501),
        "tied": rng.integers(0, 4, 400) * 1.0,
        "two": np.array([1.0, 10.0]),
    }
    counts = [
        (name, float(value), n)
        for name, column in columns.items()
        for value, n in Counter(column).items()
    ]
    probabilities = (0.0, 0.25, 0.5, 0.99, 1.0)
    stats_df = (
        quantiles.with_cumulative_counts(
            make_df(spark_at_scale, counts, "name string, value double, n bigint"),
            ["name"],
        )
        .groupBy("name")
        .agg(
            quantiles.mean(),
            quantiles.sample_std(),
            *[quantiles.quantile(p) for p in probabilities]
        )
    )
    for name, mean, std, *actual_quantiles in stats_df.collect():
        assert [mean, std] == pytest.approx(
            [columns[name].mean(), columns[name].std(ddof=1)], rel=1e-9
        )
        assert actual_quantiles == pytest.approx(
            np.quantile(columns[name], probabilities), rel=1e-14
        )


@pytest.mark.parametrize(
    "session, shuffled", [("spark", False), ("spark_at_scale", True)]
)
def test_lookup_returns_same_rows_for_broadcast_and_shuffle_joins(
    request, session, shuffled
):
    spark = request.getfixturevalue(session)
    oversized_key = "x" * HOT_ENTRY_BYTES
    entries = {"hot": 1, None: 2, "3": 3, oversized_key: 4}
    keys = [
        *[oversized_key] * 60,
        *["hot"] * 50,
        *["hot without entry"] * 40,
        None,
        *map(str, range(9)),
    ]
    lookup = LookupTable(
        make_df(spark, entries.items(), "key string, value int"), ["key"], hot_keys=2
    )
    joined_df = lookup.attach(make_df(spark, enumerate(keys), "id int, key string"))
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == shuffled
    assert values(joined_df) == [
        (row_id, key, entries.get(key)) for row_id, key in enumerate(keys)
    ]


def test_broadcast_threshold_is_read_from_session_config(spark):
    session = spark.newSession()
    for setting, expected_bytes in {
        "64MB": 64 * 2**20,
        "512k": 2**19,
        "1000": 1000,
        "-1": -1,
    }.items():
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
        assert get_broadcast_threshold(session) == expected_bytes


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark_at_scale):
    keys = [*["hot"] * 900, "cold", "absent", None]
    entries = {"hot": 900, "cold": 1}
    df = make_df(spark_at_scale, enumerate(keys), "id int, key string")
    joined_df = join_salted(
        df,
        make_df(spark_at_scale, entries.items(), "key string, n long"),
        ["key"],
        "n",
        "id",
        "left",
    )
    assert values(joined_df, "id", "key", "n") == [
        (row_id, key, entries.get(key)) for row_id, key in enumerate(keys)
    ]
    assert max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        600,
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark_at_scale):
    nodes = random.Random(3).sample(range(1000), 160)
    path = nodes[:60]
    star = nodes[60:150]
    cycle = nodes[150:]
    edges = [
        *zip(path, path[1:]),
        *[(max(star), node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots_df = find_connected_components(make_df(spark_at_scale, edges, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert values(roots_df) == sorted(expected)
    assert roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20

"""Tests comparing skew-resistant operators with brute-force results on multi-partition data."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby, permutations, product
from math import sqrt
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds

from tests.comparing import simulate_large_data, executed_plan, rows
from tillhouse.operators import cooccurrence, graphs, joins, merging, ordering
from tillhouse.operators.rows import (
    create_literal_df,
    repeat_rows,
    repartition_if_small,
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with simulate_large_data(spark):
        yield


def make_df(spark, data, schema):
    names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(names, values, strict=True)) for values in data], schema
    ).repartition(5)


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "id AS amount"
    )
    lookup_df = (
        spark.range(1000)
        .groupBy(expr("id % 400 AS key"))
        .agg(F.min("id").alias("label"))
    )
    lookup_join_df, plain_join_df = (
        df.groupBy("key").agg(F.sum("amount"), F.max("label"))
        for df in (
            joins.lookup_join(facts_df, lookup_df, "key"),
            facts_df.join(lookup_df, "key", "left"),
        )
    )
    assert "skew=true" in executed_plan(lookup_join_df)
    assert "skew=true" not in executed_plan(plain_join_df)
    assert rows(lookup_join_df) == rows(plain_join_df)


@pytest.mark.parametrize("choices", [0, 3, 700])
def test_cross_join_returns_cartesian_product(spark, choices):
    pairs_df = joins.cross_join(
        spark.range(4), spark.range(choices).selectExpr("string(id) AS choice")
    )
    assert rows(pairs_df, "id", "choice") == sorted(
        product(range(4), map(str, range(choices)))
    )


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    tiny_df, small_df, large_df = (
        spark.range(0, count, 1, 1) for count in (10, 300_000, 10**12)
    )
    assert (
        repartition_if_small(tiny_df) is tiny_df
        and repartition_if_small(large_df) is large_df
    )
    assert "RoundRobinPartitioning(2)" in executed_plan(repartition_if_small(small_df))


def test_repeat_rows_across_block_boundaries(spark):
    repeated_df = repeat_rows(
        make_df(spark, [(0,), (1,), (4096,), (9000,)], "times int"),
        col("times"),
        "copy",
    )
    assert rows(repeated_df) == [
        (times, copy) for times in (1, 4096, 9000) for copy in range(times)
    ]


@pytest.mark.parametrize("step, probe_every", [(1, 3), (700, 9)])
def test_asof_join_matches_latest_row_within_tolerance(spark, step, probe_every):
    rng, tolerance = Random(1), 10 * step
    right_rows = [
        (rng.choice("aaab"), rng.randrange(-200, 200) * step, rng.choice("xyz"))
        for _ in range(150)
    ]
    left_rows = [
        (key, ts * step) for key in "abc" for ts in range(-210, 220, probe_every)
    ]
    left_rows += [("a", None), (None, 0), ("a", 0)]
    expected = set()
    for key, left_ts in left_rows:
        key_matches = [
            (ts, value)
            for right_key, ts, value in right_rows
            if right_key == key and left_ts is not None
        ]
        candidates = [
            (-ts, value) for ts, value in key_matches if 0 <= left_ts - ts <= tolerance
        ]
        expected |= {
            (key, left_ts, -neg_ts, value) for neg_ts, value in sorted(candidates)[:1]
        }

    result_df = joins.asof_join(
        make_df(spark, left_rows, "key string, at bigint").withColumn(
            "at", timestamp_seconds("at")
        ),
        make_df(spark, right_rows, "key string, at bigint, value string").withColumn(
            "at", timestamp_seconds("at")
        ),
        seconds=tolerance,
    )
    assert rows(
        result_df.selectExpr(
            "key", "unix_seconds(at)", "unix_seconds(mark.at)", "mark.value"
        )
    ) == sorted(expected)


def test_latest_per_key_keeps_whole_row_including_nulls(spark):
    data = [("a", 1, "old", 2), ("a", 2, None, 3), (None, 1, "x", 1)]
    df = make_df(spark, data, "key string, n int, v string, w int")
    assert rows(merging.latest_per_key(df, "key", ["n"], summed=["w"])) == [
        (None, 1, "x", 1),
        ("a", 2, None, 5),
    ]


def test_value_ranks_with_one_large_group(spark):
    rng = Random(2)
    data = [
        (rng.choice("aaaaaaab"), rng.choice((0, rng.randrange(-300, 300))))
        for _ in range(2000)
    ] + [("c", 5)]
    expected = []
    for group in "abc":
        counts = sorted(
            Counter(value for row_group, value in data if row_group == group).items()
        )
        cumulative = list(accumulate(count for _, count in counts))
        expected += [
            (group, v, n, total - n, cumulative[-1])
            for (v, n), total in zip(counts, cumulative, strict=True)
        ]
    ranked_df = ordering.value_ranks(make_df(spark, data, "g string, v int"), "g", "v")
    assert rows(ranked_df, "g", "v", "copies", "preceding", "group_total") == expected


def test_run_numbering_continues_across_range_slices(spark):
    rng = Random(3)
    values = {
        "calm": [None] * 400 + ["x"] * 300,
        "busy": rng.choices(("x", "y", None), k=300),
        "one": ["x"],
    }
    data = [
        (group, position, value)
        for group in values
        for position, value in enumerate(values[group])
    ]
    sliced_df = ordering.assign_range_slices(
        make_df(spark, data, "g string, place int, v string"), ["g", "place"]
    )
    assert (
        sliced_df.filter("g = 'calm' AND v IS NULL")
        .select(ordering.SLICE_COLUMN)
        .distinct()
        .count()
        > 2
    )

    expected = [
        (group, position, run_number)
        for group in sorted(values)
        for run_number, (_, run) in enumerate(
            groupby(enumerate(values[group]), key=lambda pair: pair[1]), start=1
        )
        for position, _ in run
    ]
    assert (
        rows(ordering.number_runs(sliced_df, "g", ["place"], "v"), "g", "place", "run")
        == expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [f"n{number:04d}" for number in range(700)]
    Random(4).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("z", "z"),
    ]
    expected = sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )
    assert (
        rows(
            graphs.connected_components(make_df(spark, edges * 2, "a string, b string"))
        )
        == expected
    )


def test_transitive_closure_with_a_cycle(spark):
    edges_df = make_df(
        spark, [(n, n + 1) for n in range(9)] + [(9, 7)], "ancestor int, descendant int"
    )
    expected = {
        (a, b) for a, b in product(range(10), repeat=2) if a < b or min(a, b) >= 7
    }
    assert rows(graphs.transitive_closure(edges_df)) == sorted(expected)


def brute_force_neighbours(baskets, top_k):
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    candidates = defaultdict(list)
    for (item, partner), count in pair_counts.items():
        candidates[item].append(
            (
                -round(count / sqrt(item_counts[item] * item_counts[partner]), 9),
                -count,
                partner,
            )
        )
    return sorted(
        (item, partner, position, -neg_count)
        for item, partners in candidates.items()
        for position, (_, neg_count, partner) in enumerate(
            sorted(partners)[:top_k], start=1
        )
    )


@pytest.mark.parametrize("small_basket", [1, 6, 500])
def test_nearest_neighbours_are_exact_for_any_basket_size_threshold(
    spark, small_basket
):
    rng = Random(small_basket)
    items = [f"i{number:03d}" for number in range(150)]
    sizes = [rng.randrange(1, 7) for _ in range(120)] + [7, 9, 20, 20, 45, 130]
    baskets = [rng.sample(items, size) for size in sizes] + [
        items[:90],
        items[:90],
        items[5:95],
    ]
    basket_items = [
        (f"b{number}", item) for number, basket in enumerate(baskets) for item in basket
    ]
    duplicated_df = make_df(spark, basket_items * 2, "basket string, item string")
    result_df = cooccurrence.nearest_neighbours(duplicated_df, 4, small_basket)
    assert rows(
        result_df, "item", "partner", "position", "shared"
    ) == brute_force_neighbours(baskets, 4)


def test_identical_large_baskets_are_not_expanded_into_pairs(spark):
    basket_items_df = spark.range(60_000).selectExpr(
        "id % 3 AS basket", "id div 3 AS item"
    )
    result_df = (
        cooccurrence.nearest_neighbours(basket_items_df, top=2)
        .groupBy("partner", "shared")
        .count()
    )
    assert rows(result_df) == [(0, 3, 19_999), (1, 3, 19_999), (2, 3, 2)]

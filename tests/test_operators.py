"""Test DataFrame operators against native Spark and brute-force Python implementations."""

from __future__ import annotations

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import ordered, relational, series
from tallyhouse.operators.components import connected_components, group_by_shared_values
from tallyhouse.operators.quantiles import with_quantiles
from tallyhouse.operators.skew import salted_join, with_group_aggregates
from tests.helpers import make_df, sorted_rows


def generate_skewed_rows(seed: int, size: int = 150) -> list[tuple]:
    """Generate ``(id, key, time, value)`` rows with hot, null and rare keys and many ties."""
    rng = random.Random(seed)
    keys = ["hot"] * 12 + [None] * 4 + list("abcdefghijkl")
    return [
        (n, rng.choice(keys), rng.randrange(12), rng.choice([None, None, 0, 1, 5, -3]))
        for n in range(size)
    ]


SKEWED_SCHEMA = "id int, key string, time int, value int"


@pytest.mark.parametrize("row_id", ["id", None])
@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(stressed, how, row_id):
    skewed_df = make_df(stressed, generate_skewed_rows(1), SKEWED_SCHEMA)
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)]
    lookup_df = make_df(stressed, lookup_rows, "key string, n int")
    expected_df = skewed_df.join(lookup_df, "key", how)
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how, row_id=row_id)
    assert sorted_rows(salted_df, *expected_df.columns) == sorted_rows(expected_df)


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        salted_join(make_df(spark, [], "k int"), make_df(spark, [], "k bigint"), ["k"])


def test_group_aggregates_match_window_aggregates(stressed):
    df = make_df(stressed, generate_skewed_rows(1), SKEWED_SCHEMA)
    expected_df = df.withColumn(
        "sum", F.sum("value").over(Window.partitionBy("key", "time"))
    )
    result_df = with_group_aggregates(df, ["key", "time"], {"sum": F.sum("value")})
    assert sorted_rows(result_df) == sorted_rows(expected_df)


def test_ordered_scan_matches_per_group_window(either):
    df = make_df(either, generate_skewed_rows(2), SKEWED_SCHEMA)
    value = col("value")
    measures = {
        "number": ordered.row_number(),
        "running": ordered.running_sum(value),
        "whole": ordered.group_sum(value),
        "known": ordered.forward_fill(value),
        "before": ordered.previous(value),
    }
    second_stage = {"twice": ordered.running_sum(col("running"))}
    result_df = ordered.scan_in_order(
        df, ["key"], [-col("time"), "id"], measures, second_stage
    )

    expected, groups = [], {}
    for row in sorted(generate_skewed_rows(2), key=lambda row: (-row[2], row[0])):
        groups.setdefault(row[1], []).append(row)
    for group in groups.values():
        running_sum = 0
        second_stage_sum = 0
        last_value = None
        group_sum = sum(row[3] or 0 for row in group)
        for row_number, row in enumerate(group, start=1):
            prev_value = last_value
            last_value = last_value if row[3] is None else row[3]
            running_sum += row[3] or 0
            second_stage_sum += running_sum
            expected.append(
                (
                    *row,
                    row_number,
                    running_sum,
                    group_sum,
                    last_value,
                    prev_value,
                    second_stage_sum,
                )
            )
    assert sorted_rows(result_df) == sorted(expected)


def test_asof_join_matches_latest_state_even_with_null_value(either):
    events = generate_skewed_rows(3)
    states = generate_skewed_rows(4, size=40)
    joined_df = ordered.asof_join(
        make_df(either, events, SKEWED_SCHEMA),
        make_df(either, states, SKEWED_SCHEMA),
        ["key"],
        event_time="time",
        event_id="id",
        state_time="time",
        state_id="id",
        into="state",
    )

    def get_latest_state(key, time):
        candidates = [
            (t, n, value) for n, k, t, value in states if k == key and t <= time
        ]
        return max(candidates, default=(None, None, None))[1:]

    expected = [(n, *get_latest_state(key, time)) for n, key, time, _ in events]
    assert (
        sorted_rows(joined_df.select("id", col("state.id").alias("n"), "state.value"))
        == expected
    )


def test_quantiles_are_exact(either):
    data = generate_skewed_rows(7)
    probabilities = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    result_df = with_quantiles(
        make_df(either, data, SKEWED_SCHEMA),
        ["key"],
        "value",
        probabilities,
        row_id="id",
    )
    actual = sorted_rows(result_df, "id", "key", "n", *probabilities)
    assert [row[:2] for row in actual] == [
        row[:2] for row in data if row[3] is not None
    ]
    for _, key, n, *quantiles in actual:
        values = sorted(row[3] for row in data if row[1] == key and row[3] is not None)
        assert n == len(values)
        assert quantiles == [
            values[math.ceil(q * n) - 1] for q in probabilities.values()
        ]


def test_connected_components_on_chain_star_and_random_graphs(either):
    rng = random.Random(8)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(900, 999)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    edges += [(700, 700), (900, 999)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if len(nodes) > 1
    )
    assert (
        sorted_rows(connected_components(make_df(either, edges, "a int, b int")))
        == expected
    )


def test_grouping_ignores_null_and_unshared_values(spark):
    data = [("a", None), ("b", None), ("c", "x"), ("c", "x")]
    data += [("e", "y"), ("d", "y"), ("f", "z"), ("e", "z")]
    groups_df = group_by_shared_values(
        make_df(spark, data, "who string, what string"), "who", "what"
    )
    assert sorted_rows(groups_df) == [("d", "d"), ("e", "d"), ("f", "d")]


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        diagonal, costs[0] = costs[0], i
        for j, b in enumerate(target, start=1):
            diagonal, costs[j] = costs[j], min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (a != b)
            )
    return costs[-1]


def test_fill_months(spark):
    jan, feb, mar, apr, may = (date(2024, month, 1) for month in range(1, 6))
    input_rows = [("a", jan, 1), ("a", mar, 2), ("b", may, 3)]
    sparse_df = make_df(spark, input_rows, "k string, month date, v int")

    filled_df = series.fill_months(sparse_df, "k", ["v"], last=apr)
    assert sorted_rows(filled_df) == [
        ("a", jan, 1, False),
        ("a", feb, 0, True),
        ("a", mar, 2, False),
        ("a", apr, 0, True),
        ("b", may, 3, False),
    ]
    feb_filled_df = series.fill_months(sparse_df, "k", ["v"], first=feb, last=feb)
    added_rows = [("a", feb, 0), ("b", feb, 0)]
    assert sorted_rows(feb_filled_df, "k", "month", "v") == sorted(
        input_rows + added_rows
    )
    dense_df = series.densify_months(sparse_df, "k", ["v"], first=feb, last=feb)
    assert sorted_rows(dense_df, "k", "month", "v") == added_rows
    refilled_df = series.fill_months(filled_df, "k", ["v"], last=apr)
    assert sorted_rows(refilled_df, "k", "month", "v") == sorted_rows(
        filled_df, "k", "month", "v"
    )
    missing_df = series.missing_months(sparse_df, "k", feb, mar)
    assert sorted_rows(missing_df) == [("a", feb), ("b", feb), ("b", mar)]


def test_zero_streaks_and_windows(spark):
    df = make_df(
        spark, list(enumerate([5, 0, 0, 7, 0, 0, 0, -1, 1, 9, 0])), "n int, v int"
    )
    value = col("v")
    window = Window.partitionBy(lit(0)).orderBy("n")
    flagged_df = series.flag_zero_windows(df, value, window, (3, 2)).select(
        "n", "warning", series.zero_streak(value, window), series.run_id(value, window)
    )
    _, warnings, streaks, run_ids = zip(*sorted_rows(flagged_df), strict=True)
    assert warnings == (None, 2, 2, None, 3, 3, 3, 3, 3, None, None)
    assert streaks == (0, 1, 2, 0, 1, 2, 3, 0, 0, 0, 1)
    assert run_ids == (1, 1, 1, 2, 2, 2, 2, 3, 4, 5, 5)


def test_lookup_nested_matches_null_keys_and_keeps_unmatched_parents(either):
    parents_df = make_df(either, [("a",), (None,), ("z",)], "k string")
    child_rows = [(3, "a"), (1, "a"), (2, "a"), (4, None), (5, "q")]
    children_df = make_df(either, child_rows, "n int, of string")

    def collect_nested_ids(operator, **options):
        nested_df = operator(
            parents_df, children_df, "k", "of", child_id="n", into="c", **options
        )
        return sorted_rows(nested_df.withColumn("c", col("c.n")))

    assert collect_nested_ids(relational.lookup_nested) == [
        (None, [4]),
        ("a", [1, 2, 3]),
        ("z", []),
    ]
    expected_pages = [(None, 0, [4]), ("a", 0, [1, 2]), ("a", 1, [3]), ("z", 0, [])]
    assert collect_nested_ids(relational.nest_in_pages, page_size=2) == expected_pages
    with pytest.raises(ValueError, match="children of k 'a' take 48 bytes"):
        collect_nested_ids(relational.lookup_nested, max_bytes=40)


def test_lookup_nested_returns_single_row_for_large_group(either):
    children_df = either.range(100_001).withColumn("of", lit("a"))
    parents_df = make_df(either, [("a",)], "k string")
    nested_df = relational.lookup_nested(
        parents_df, children_df, "k", "of", child_id="id", into="c"
    )
    assert sorted_rows(nested_df.withColumn("c", F.size("c"))) == [("a", 100_001)]


def test_top_row_per_group_skips_null_scores_and_all_null_groups(spark):
    data = [("a", 1, None), ("a", 3, -5), ("a", 2, -5), ("a", 4, -9), ("b", 5, None)]
    df = make_df(spark, data, "k string, n int, score int")
    top_df = relational.top_row_per_group(df, ["k"], col("score"), ["n"])
    assert sorted_rows(top_df) == [("a", 2, -5)]


def test_left_join_on_differently_named_keys(spark):
    left_df = make_df(spark, [("a", 1), (None, 1), ("a", 2)], "k string, month int")
    right_df = make_df(
        spark,
        [("a", 1, 10), ("a", 1, 11), (None, 1, 12)],
        "k string, number int, v int",
    )
    joined_df = relational.left_join_keys(
        left_df, right_df, ["k", "month"], ["k", "number"]
    )
    expected = [
        (None, 1, 1, 12),
        ("a", 1, 1, 10),
        ("a", 1, 1, 11),
        ("a", 2, None, None),
    ]
    assert (joined_df.columns, sorted_rows(joined_df)) == (
        ["k", "month", "number", "v"],
        expected,
    )


def test_flatten_drop_and_deduplicate_columns(spark):
    df = spark.sql("SELECT 1 AS a, named_struct('b', 2) AS s, 3 AS a_x, 4 AS max_year")
    assert relational.flatten_struct(df, "s").columns == ["a", "a_x", "max_year", "b"]
    assert (
        relational.flatten_struct(df, "absent")
        is relational.flatten_struct(df, "a")
        is df
    )
    assert relational.drop_columns_matching(df, "_[xy]$").columns == [
        "a",
        "s",
        "max_year",
    ]
    duplicate_columns_df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a")
    assert relational.dedupe_column_names(duplicate_columns_df).first().asDict() == {
        "a": 1,
        "b": 2,
    }

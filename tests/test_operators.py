"""Compare DataFrame operators with brute-force results on synthetic data, with and without key skew."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql.functions import asc, col, count, desc, spark_partition_id, when

from tests.support import to_multiset
from tillhouse.operators import itemsets, ranking, skew, timeline, versions
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.rollups import roll_up
from tillhouse.operators.spelling import find_nearest_spelling

START = datetime(2026, 3, 1)


@pytest.fixture
def dice():
    return random.Random(5)


@pytest.fixture(params=[0, 12_000], ids=["even", "hot key"])
def keys(request, dice):
    all_keys = [f"k{dice.randrange(40)}" for _ in range(800)] + ["hot"] * request.param
    dice.shuffle(all_keys)
    return all_keys


def random_timestamp(dice, step_minutes=10, days=20):
    return START + timedelta(
        minutes=step_minutes * dice.randrange(days * 1440 // step_minutes)
    )


def test_find_hot_keys_matches_only_frequent_keys(spark, keys):
    df = create_literal_df(spark, zip(keys), "key string")
    is_hot = skew.find_hot_keys(df, ["key"])
    hot_keys = (
        set() if is_hot is None else {row.key for row in df.filter(is_hot).collect()}
    )
    assert hot_keys == {"hot"} & set(keys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, keys, how):
    df = create_literal_df(
        spark, [(key, 1) for key in [*keys, None]], "key string, one int"
    )
    lookup = [("hot", "a"), ("hot", "b"), ("k1", "c"), ("absent", "d"), (None, "e")]
    lookup = create_literal_df(spark, lookup, "key string, value string")
    assert to_multiset(skew.salted_join(df, lookup, ["key"], how)) == to_multiset(
        df.join(lookup, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("id")
    skewed_df = session.range(60_000, numPartitions=16).select(join_key)
    joined_df = skew.salted_join(skewed_df, session.range(60_000), ["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 20_000


def test_flag_first_flags_exactly_one_eligible_row_per_key(spark, keys, dice):
    rows = [(key, dice.randrange(5), dice.random() < 0.5) for key in keys] + [
        ("none", 0, False)
    ]
    df = create_literal_df(spark, rows, "key string, value int, eligible boolean")
    order_by = [desc("value")]
    result = versions.flag_first(
        df, ["key"], order_by, "flag", col("eligible")
    ).collect()
    max_by_key = {key: value for key, value, eligible in sorted(rows) if eligible}
    assert to_multiset(row[:3] for row in result) == to_multiset(rows)
    assert to_multiset(row[:3] for row in result if row.flag) == to_multiset(
        (*kv, True) for kv in max_by_key.items()
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_ranks_are_consecutive_across_partitions(spark, keys, dice, by):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (None if key == "k1" else key, dice.randrange(3), n)
        for n, key in enumerate(keys)
    ]
    df = create_literal_df(session, rows, "key string, score int, id int")
    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group = row[0] if by else "all"
        group_counts[group] += 1
        expected.append((*row, group_counts[group]))
    ranked_df = ranking.with_rank(df, "rank", [desc("score"), asc("id")], by)
    assert to_multiset(ranked_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "values", [["a", "b", None], ["a"] * 30 + ["b"]], ids=["flips", "steady"]
)
def test_validity_periods_start_at_each_value_change(spark, keys, dice, values):
    observations = {(key, random_timestamp(dice)): dice.choice(values) for key in keys}
    expected = []
    for key, history in groupby(sorted(observations), key=lambda entry: entry[0]):
        starts = [
            (next(run)[1], value)
            for value, run in groupby(history, key=observations.get)
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, start, end, value) for (start, value), end in zip(starts, ends)
        ]
    rows = [(*entry, value) for entry, value in observations.items()]
    df = create_literal_df(spark, rows, "key string, time timestamp_ntz, value string")
    assert to_multiset(
        timeline.build_validity_periods(df, ["key"], "time", "value")
    ) == to_multiset(expected)


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_latest_entry(spark, keys, dice, strictly_before):
    rows = [(key, random_timestamp(dice, 360)) for key in keys]
    entries = [
        (key, random_timestamp(dice, 360), dice.randrange(9))
        for key in sorted(set(keys)) * 8
    ]
    history = defaultdict(list)
    for key, time, value in entries:
        history[key].append((time, value))

    def get_latest_entry(key, time):
        candidates = [
            e
            for e in history[key]
            if e[0] < time or e[0] == time and not strictly_before
        ]
        return max(candidates, default=None)

    joined_df = timeline.as_of_join(
        create_literal_df(spark, rows, "key string, time timestamp_ntz"),
        create_literal_df(spark, entries, "key string, time timestamp_ntz, value int"),
        ["key"],
        "time",
        "match",
        strictly_before,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, get_latest_entry(*row)) for row in rows
    )


def test_merge_intervals_treats_max_gap_as_inclusive(spark, keys, dice):
    max_gap = timedelta(minutes=30)
    durations = [0] * 500 + [20, 90, 3000]
    starts = [
        (key, random_timestamp(dice, days=200 if key == "hot" else 2)) for key in keys
    ]
    rows = [
        (key, ts, ts + timedelta(minutes=dice.choice(durations)), 1)
        for key, ts in starts
    ]
    expected = []
    for key, start, end, weight in sorted(rows):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + max_gap:
            _, start, prev_end, prev_weight = expected.pop()
            end = max(end, prev_end)
            weight = weight + prev_weight
        expected.append((key, start, end, weight))
    df = create_literal_df(
        spark, rows, "key string, a timestamp_ntz, b timestamp_ntz, n bigint"
    )
    assert to_multiset(
        timeline.merge_intervals(df, ["key"], "a", "b", "n", max_gap)
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark, dice):
    chain = dice.sample(range(200), 200)
    edges = [*pairwise(chain), *((20_000, leaf) for leaf in range(1000, 13_000))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(1001, 13_000), 20_000], 1000),
        **dict.fromkeys([301, 302], 300),
    }
    roots_df = connected_components(create_literal_df(spark, edges, "a int, b int"))
    assert to_multiset(roots_df) == to_multiset(expected.items())


def test_nearest_spelling_matches_brute_force_search(spark, dice):
    def levenshtein_distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, start=1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    def add_typos(word):
        for _ in range(dice.randint(1, 3)):
            pos = dice.randrange(len(word) + 1)
            word = (
                word[:pos]
                + dice.choice(["", "a", "é"])
                + word[pos + dice.randrange(2) :]
            )
        return word

    lengths = [1, 2, 3, 5, 5, 5, 6, 6, 46, 47, 48, 49, 50, 51, 52, 120]
    vocabulary = ["".join(dice.choices("abé-", k=length)) for length in lengths]
    misspellings = {add_typos(word) for word in vocabulary * 8}
    nearest = {
        word: min((levenshtein_distance(word, entry), entry) for entry in vocabulary)
        for word in misspellings
    }
    matches_df = find_nearest_spelling(
        *(
            create_literal_df(spark, zip(w), "w string")
            for w in (misspellings, vocabulary)
        )
    )
    assert to_multiset(matches_df) == to_multiset(
        (word, entry, n) for word, (n, entry) in nearest.items() if n <= 2
    )


def test_itemset_counts_match_brute_force_counts(spark, dice):
    baskets = [sorted(dice.sample("abcdefghé", dice.randint(0, 7))) for _ in range(300)]
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, 8)
        for subset in combinations(items, size)
    )
    df = create_literal_df(spark, zip(baskets), "items array<string>")
    expected_pairs = to_multiset(
        (*subset, n) for subset, n in counts.items() if len(subset) == 2 and n >= 55
    )
    assert to_multiset(itemsets.count_item_pairs(df, 55)) == expected_pairs
    frequent_itemsets = {
        tuple(items): n for items, n in itemsets.find_frequent_itemsets(df, 6).collect()
    }
    assert frequent_itemsets == {subset: n for subset, n in counts.items() if n >= 6}
    assert max(map(len, frequent_itemsets)) >= 5


def test_frequent_itemsets_avoids_enumerating_large_basket_subsets(spark):
    large_basket = [f"i{number:04d}" for number in range(1500)]
    df = create_literal_df(
        spark,
        zip([large_basket, large_basket[:3], large_basket[:3]]),
        "items array<string>",
    )
    assert [n for _, n in itemsets.find_frequent_itemsets(df, 2).collect()] == [3] * 7


def test_roll_up_preserves_null_groups_and_returns_total_for_empty_input(spark):
    def run_rollup(rows):
        df = create_literal_df(spark, rows, "key string, n int")
        return to_multiset(
            roll_up(df, "level", {"key": ["key"], "all": []}, [count("n").alias("n")])
        )

    assert run_rollup([]) == to_multiset([("all", None, 0)])
    expected = [("all", None, 2), ("key", "a", 1), ("key", None, 1)]
    assert run_rollup([("a", 1), (None, 1)]) == to_multiset(expected)

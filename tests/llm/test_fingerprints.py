import random

import pytest
from pyspark.sql.functions import col

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan
from tillhouse.llm import fingerprints
from tillhouse.llm.fingerprints import (
    containment,
    merge,
    resemblance,
    sketch,
    with_fingerprints,
)
from tillhouse.operators.frames import create_literal_df

RNG = random.Random(5)
WORDS = (
    corpora.generate_text(RNG, corpora.generate_vocabulary(RNG, 5_000), 60_000)
    .lower()
    .split()
)


def compute_pair_metrics(spark, left, right, *metrics, **sketch_options):
    pair_df = create_literal_df(spark, [(left, right)], "one string, other string")
    sketches_df = pair_df.select(
        *(sketch(col(name), **sketch_options).alias(name) for name in pair_df.columns)
    )
    return sketches_df.select(
        *(metric(col("one"), col("other")) for metric in metrics)
    ).first()


def make_passage(start, end):
    return " ".join(WORDS[start:end])


def test_estimates_are_exact_at_scale_one(spark):
    def make_shingles(start, end):
        return {tuple(WORDS[i : i + 5]) for i in range(start, end - 4)}

    left = make_shingles(0, 300)
    right = make_shingles(200, 900)
    actual = compute_pair_metrics(
        spark,
        make_passage(0, 300),
        make_passage(200, 900),
        resemblance,
        containment,
        scale=1,
    )
    assert actual == (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
    )


def test_containment_detects_short_text_in_long_text(spark):
    long_text = make_passage(0, 59_000)
    substring_metrics = compute_pair_metrics(
        spark, make_passage(58_000, 58_200), long_text, containment, resemblance
    )
    (partial_containment,) = compute_pair_metrics(
        spark, make_passage(58_500, 59_500), long_text, containment
    )
    assert substring_metrics[0] == 1 and substring_metrics[1] < 0.01
    assert partial_containment == pytest.approx(0.5, abs=0.1)


def test_sketch_keeps_hashes_below_threshold_and_merges_by_union(spark):
    def select_left(left, _):
        return left

    def merge_and_downsample(left, right):
        return merge(left, right, scale=10)

    all_hashes, _ = compute_pair_metrics(
        spark, make_passage(0, 2_000), None, select_left, merge, scale=1
    )
    merged, downsampled = compute_pair_metrics(
        spark,
        make_passage(0, 1_004),
        make_passage(1_000, 2_000),
        merge,
        merge_and_downsample,
    )
    assert merged == [value for value in all_hashes if value < 2**63 // 4]
    assert downsampled == [value for value in all_hashes if value < 2**63 // 10]


def test_short_and_empty_texts(spark):
    assert compute_pair_metrics(spark, "Two  words", "two\nwords ", resemblance) == (1,)
    assert compute_pair_metrics(spark, "two words", "words two", resemblance) == (0,)
    assert compute_pair_metrics(spark, None, " ", resemblance, containment) == (1, 1)
    assert compute_pair_metrics(spark, "word", None, resemblance, containment) == (0, 0)


def test_fingerprints_round_trip_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, make_passage(0, 500)] * 2
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "sketch"
    )
    fingerprints_df = with_fingerprints(docs.repartition(2))
    rows = fingerprints_df.withColumn(
        "again", fingerprints.sketch_from_hex(col("fingerprint"))
    ).collect()
    assert all(row.again == row.sketch and row.row == "own" for row in rows)
    assert {row.text for row in rows if row.fingerprint == ""} == {
        None,
        "",
        " ",
        "\n\n",
    }
    assert len({(row.text, row.fingerprint) for row in rows}) == len(rows) / 2
    assert "Python" not in get_physical_plan(fingerprints_df)
    assert with_fingerprints(docs.limit(0)).collect() == []

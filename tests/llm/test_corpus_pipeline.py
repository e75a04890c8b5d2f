"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.support import to_multiset
from tillhouse.operators.frames import create_literal_df
from tillhouse.scratch import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(9)
WORDS = corpora.generate_vocabulary(RNG, 4_000)
LINES = [corpora.generate_text(RNG, WORDS, 30) for _ in range(9)]
ITEM = corpora.generate_text(RNG, WORDS, 25)
TEXTS = {
    1: "\n".join(LINES[:4]),
    2: "12345",
    3: None,
    4: "\n".join(LINES[:2]),
    5: f"{LINES[4]}\n{LINES[0]} more",
    6: " ".join(LINES[:4]),
    7: f"{LINES[5]} {ITEM} {LINES[6]}",
    8: LINES[7],
    None: " ".join([LINES[8]] * 3_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_literal_df(spark, [], SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    items = create_literal_df(spark, [(1, ITEM)], "item_id long, text string")
    items.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    rows = [
        (doc_id, text, "xx" if doc_id == 1 else None, None, None)
        for doc_id, text in TEXTS.items()
    ]
    docs = create_literal_df(spark, [*rows, rows[7]], SCHEMA)
    docs = corpora.with_conflicting_columns(docs, "score", "lang_pred", "n_removed")
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = written(stage(spark, docs, folder))
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 4, 5, 6, 7, 8, 8],
        [0, 1, 5, 6, 7, 8, 8],
        [0, 1, 5, 7, 8],
        [0, 1, 5, 8],
        [0, 1, 5, 8],
    ]
    result = docs.filter("doc_id = 5").first()
    assert (*result[:5], result.score) == (
        5,
        LINES[4],
        "xx",
        None,
        len(LINES[4]),
        "own",
    )
    assert result.decodes_exactly and len(result.packed_ids) == 4 * result.n_tokens > 0


def test_empty_corpus_produces_empty_output(spark, folder):
    assert (
        corpus_pipeline.run(spark, folder).select("doc_id", "n_tokens").collect() == []
    )


def test_all_stages_handle_nulls_and_blank_texts(spark, folder):
    rows = [(None,) * 5, (None,) * 5, (1, "", None, None, 0), (1, " \n", None, None, 2)]
    docs = create_literal_df(spark, rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert to_multiset(
            stage(spark, docs, folder).select(docs.columns)
        ) == to_multiset(rows)

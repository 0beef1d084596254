"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pytest

import corpus_pipeline
from guestkeep.llm.queries import vocabulary_path
from guestkeep.llm.token_counts import count_tokens
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.sources.scratch import materialize
from tests.llm.support import assert_same_multiset, junk, prose, with_colliding_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "All rights reserved by the makers of this page."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write 200 clean documents with a footer, 50 junk documents, 20 near-duplicates and one footer-only document."""
    rng = random.Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean_texts = [prose(rng, 6) for _ in range(200)]
    texts = [f"{text}\n{FOOTER}" for text in clean_texts] + [
        junk(rng) for _ in range(50)
    ]
    texts += [f"{text} Again." for text in clean_texts[1:21]] + [FOOTER]
    rows = [
        (n, text, "en", "large" if n % 10 else "small", len(text))
        for n, text in enumerate(texts)
    ]
    create_small_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = create_small_df(
        spark, [(n, int(n < 200)) for n in range(250)], "doc_id bigint, quality int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return data_dir, clean_texts


def test_each_stage_produces_expected_output(spark, corpus):
    data_dir, clean_texts = corpus

    def run_stages_individually():
        results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], data_dir)))
        return results

    results, pipeline_output = run_concurrently(
        spark, run_stages_individually, lambda: corpus_pipeline.run(spark, data_dir)
    )
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, line_deduped, doc_deduped, mixed, packed = (
        result.toPandas() for result in results
    )
    assert sorted(filtered.doc_id) == [*range(200), *range(250, 271)]
    assert sorted(line_deduped.doc_id) == [*range(200), *range(250, 270)]
    assert (line_deduped.n_chars == line_deduped.text.str.len()).all()
    assert list(doc_deduped.sort_values("doc_id").text) == [
        f"{clean_texts[0]}\n{FOOTER}",
        *clean_texts[1:],
    ]
    assert (
        set(mixed.text) < set(doc_deduped.text)
        and 0.15 < (mixed.source == "small").mean() < 0.35
    )
    token_counts = count_tokens(results[-2], vocabulary_path()).toPandas()
    assert (
        packed.groupby("doc_id")
        .n_tokens.sum()
        .equals(token_counts.groupby("doc_id").n_tokens.sum())
    )
    assert_same_multiset(pipeline_output.collect(), results[-1].collect())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_edge_case_rows_and_empty_input(spark, corpus, side_by_side, name, stage):
    def check_stage(name, stage):
        rng = random.Random(1)
        rows = [
            (1, None, None, None, None),
            (2, "", "en", "a", 0),
            (None, prose(rng), None, "a", None),
        ]
        rows += [(3, prose(rng), "en", "a", 5)] * 2 + [
            (4, prose(rng, 3000), "en", "a", 1)
        ]
        actual = stage(
            spark,
            with_colliding_columns(
                create_small_df(spark, rows, DOCUMENTS_SCHEMA),
                "score",
                "n_tokens",
                "copy",
            ),
            corpus[0],
        )
        empty_result = stage(
            spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), corpus[0]
        )
        assert empty_result.collect() == [] and empty_result.dtypes == actual.dtypes
        if name == "source_mixing":
            assert set() < set(map(tuple, actual.collect())) <= set(rows)
        elif name == "best_fit_packing":
            assert {row[:2] for row in actual.collect()} == {
                (1, 0),
                (2, 0),
                (None, 0),
                (3, 0),
                (3, 1),
                (4, 0),
            }
        else:
            expected = {
                "quality_classifier": rows[2:],
                "line_dedup": rows,
                "ngram_jaccard_join": set(rows),
            }
            assert_same_multiset(actual.collect(), expected[name])

    side_by_side(check_stage)

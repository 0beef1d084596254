"""Tests that prefix token counts match encoding each prefix separately with the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from guestkeep.llm.byte_bpe import ByteBpe
from guestkeep.llm.queries import read_table, token_counts, vocabulary_path
from guestkeep.llm.token_counts import (
    count_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.llm.support import (
    assert_passed_through,
    assert_same_multiset,
    make_documents_df,
    prose,
    with_colliding_columns,
)

# Fragments whose boundaries trigger special cases in pre-tokenisation or BPE merging.
FRAGMENTS = [
    *[
        "a",
        "aa",
        "the",
        "ing",
        "S",
        "ve",
        "é",
        "日本",
        "😀",
        "\N{COMBINING ACUTE ACCENT}",
        "1",
        "23",
        "²",
        "!",
        "==",
        "_",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        "\x00",
        "\N{IDEOGRAPHIC SPACE}",
    ],
    *["'", "'s", "'l", "'ll", "'re", "<|endoftext|>", "<|end"],
]


@pytest.fixture(scope="module")
def encoded_lengths():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def assert_every_prefix(encoded_lengths):
    bpe = ByteBpe(vocabulary_path())

    def check_prefix_counts(texts):
        prefix_counts, offsets = bpe.prefix_counts(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert prefix_counts[start:end].tolist() == encoded_lengths(
                text[: n + 1] for n in range(len(text))
            ), text

    return check_prefix_counts


def test_prefix_counts_for_edge_case_fragments(assert_every_prefix):
    rng = random.Random(1)
    assert_every_prefix(
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3000)]
    )


def test_prefix_counts_for_long_unbroken_runs(assert_every_prefix):
    rng = random.Random(2)
    assert_every_prefix(
        ["a" * 300, "=" * 257, " " * 70 + "x", "".join(rng.choices("abcehinst", k=400))]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text(st.characters(codec="utf-8"), max_size=12), max_size=30))
def test_prefix_counts_for_arbitrary_unicode(assert_every_prefix, texts):
    assert_every_prefix(texts)


def test_persisted_prefix_table_applies_token_budgets_without_reencoding(
    spark, tmp_path, encoded_lengths
):
    texts = [
        "The international organisation's  \n naïve plan",
        "unbelievably",
        "😀",
        "",
        None,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)),
        vocabulary_path(),
        budget=2,
        keep_table=True,
    )
    counts_df.write.parquet(f"{tmp_path}/tables")
    budgets_df = spark.read.parquet(f"{tmp_path}/tables").withColumn(
        "n", F.explode(F.lit([0, 1, 2, 5, 99]))
    )
    result_df = budgets_df.select(
        "*", truncate_to_budget(F.col("text"), F.col("n")), tokens_in_prefix(F.col("n"))
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for (
        _,
        text,
        _,
        fitting_chars,
        _,
        n,
        truncated,
        prefix_token_count,
    ) in result_df.collect():
        counts = encoded_lengths(
            (text or "")[:chars] for chars in range(len(text or "") + 1)
        )
        max_chars = max(chars for chars, count in enumerate(counts) if count <= n)
        assert (truncated, prefix_token_count) == (
            text and text[:max_chars],
            counts[: n + 1][-1],
        )
        assert n != 2 or fitting_chars == max_chars


def test_edge_case_rows(spark, encoded_lengths):
    long_text = prose(random.Random(3), 20_000) + "z" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (5, "a<|endoftext|>b"),
    ]
    actual = count_tokens(
        with_colliding_columns(make_documents_df(spark, rows), "N_TOKENS"),
        vocabulary_path(),
    ).collect()
    expected = zip(
        [doc_id for doc_id, _ in rows], encoded_lengths(text or "" for _, text in rows)
    )
    assert_same_multiset([(row.doc_id, row.n_tokens) for row in actual], expected)
    assert_passed_through(actual)
    assert (
        count_tokens(make_documents_df(spark, []), vocabulary_path(), 5, True).collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_counts_match_tokenizers_library(spark, medium, encoded_lengths):
    ids, texts = zip(
        *read_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (i, len(text.encode()), n, n > 1024)
        for i, text, n in zip(ids, texts, encoded_lengths(texts))
    ]
    assert_same_multiset(
        [row[:4] for row in token_counts(spark, medium).collect()], expected
    )

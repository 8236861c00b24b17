"""Tests for tokenization, chunking and Bloom filter helpers."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.llm.arrays import record, sum_segments, iter_chunk_slices
from fundlake.llm.bloom import build_bloom_filter
from fundlake.llm.tasks import map_groups, apply_text_kernel
from fundlake.llm.words import Words, ngram_ids


@settings(deadline=None)
@given(st.lists(st.text("ab é😀\n\t\u00a0"), max_size=6))
def test_words_and_spans_match_regex_tokenization(texts):
    actual = Words(pa.array(["sliced off", *texts])[1:])
    matches = [
        (text_index, match)
        for text_index, text in enumerate(texts)
        for match in re.finditer(r"[^ \t-\r]+", text)
    ]
    assert actual.strings.to_pylist() == [match[0] for _, match in matches]
    assert actual.owners.tolist() == [text_index for text_index, _ in matches]
    assert list(zip(*actual.spans(np.arange(len(actual))))) == [
        match.span() for _, match in matches
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 7))
def test_ngram_ids_are_equal_iff_ngrams_are_equal(ids, size):
    ngrams = [tuple(ids[i : i + size]) for i in range(len(ids) - size + 1)]
    actual = ngram_ids(np.array(ids, np.int64), size).tolist()
    assert [actual.index(ngram_id) for ngram_id in actual] == [
        ngrams.index(ngram) for ngram in ngrams
    ]


def test_chunks_cover_input_without_splitting_oversized_items():
    assert list(iter_chunk_slices(np.array([3, 3, 50, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(iter_chunk_slices(np.zeros(0, int), 5)) == []


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    hashes_df = spark.range(4000).select(F.xxhash64("id"))
    members, non_members = np.split(hashes_df.toArrow().column(0).to_numpy(), 2)
    sparse, saturated = (
        build_bloom_filter(spark.range(2000).select(F.xxhash64("id")), size)
        for size in (2**20, 64)
    )
    assert sparse.admits(members).all() and sparse.admits(non_members).mean() < 0.01
    assert saturated.admits(members).all() and saturated.cells.nbytes == 64


def test_map_groups_keeps_groups_intact_across_batches(spark):
    def aggregate_groups(batch, offsets):
        return record(
            size=np.diff(offsets), total=sum_segments(batch["id"].to_numpy(), offsets)
        )

    df = spark.range(60_000).withColumn("group", F.expr("id % 7"))
    actual = map_groups(
        df, ["group"], [], aggregate_groups, "size bigint, total bigint"
    ).collect()
    assert sorted(actual) == sorted(
        (len(ids), sum(ids)) for ids in (range(group, 60_000, 7) for group in range(7))
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        invalid_df.select(apply_text_kernel(lambda texts: texts, "string")).first()[0]
        == "a\ufffdb"
    )


def test_udf_batch_size_is_bounded_for_long_texts(spark):
    texts_df = spark.range(0, 40, 1, 1).selectExpr(
        f"repeat(string(id % 10), {2**20}) AS text"
    )
    batch_size = apply_text_kernel(
        lambda batch: pa.repeat(len(batch), len(batch)), "bigint", chunk_bytes=2**30
    )
    assert max(texts_df.select(batch_size).collect())[0] <= 5

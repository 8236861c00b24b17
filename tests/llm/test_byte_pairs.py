"""Tests for BPE encoder parity with tiktoken and for encode/decode round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    PerfectHash,
    decode,
    encode,
    merge_bytes,
    read_ranks,
    round_trip,
)
from fundlake.llm.queries import RANKS_FILE, load_multilingual_codec
from fundlake.llm.tasks import tokenizer_file
from fundlake.session import create_local_df
from tests.llm.corpus import documents, sort_records, generate_text, with_edge_case_rows

WHITE_SPACE = " \t\n\v\f\r\x1c\x85\u00a0\u1680\u2003\u2028\u2029\u202f\u205f\u3000"
FRAGMENTS = [
    *WHITE_SPACE,
    *"    \n\n'éà漢😀’½\x00",
    "'s",
    "'LL",
    "the",
    "12",
    "..",
    "aaaa",
]


@pytest.fixture(scope="module")
def codec():
    return load_multilingual_codec()


@pytest.fixture(scope="module")
def library():
    ranks = read_ranks(tokenizer_file(RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(codec, library, texts):
    actual = [
        np.frombuffer(packed, "<u4").tolist()
        for packed in codec.encode(pa.array(["", *texts])[1:]).to_pylist()
    ]
    assert actual == [library.encode_ordinary(text) for text in texts]


def test_pre_tokenization_matches_tiktoken_for_every_character(codec, library):
    # The apostrophe attaches to a preceding punctuation character; otherwise it is grouped with the "s".
    text = "".join(
        f"{chr(code)}'s " for code in range(0x40000) if not 0xD800 <= code < 0xE000
    )
    (packed,) = codec.encode(pa.array([text])).to_pylist()
    assert np.array_equal(np.frombuffer(packed, "<u4"), library.encode_ordinary(text))


@settings(deadline=None, max_examples=200)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=30),
    words=st.lists(st.text("abc", min_size=5, max_size=30), min_size=1, max_size=5),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, words):
    vocabulary = [*(bytes([code]) for code in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    merged = [merge_bytes(ranks.get, word.encode()) for word in words]
    assert [np.frombuffer(packed, "<u4").tolist() for packed in merged] == list(
        map(reference.encode_ordinary, words)
    )


def test_token_ids_match_tiktoken_with_huge_pre_tokens_and_full_cache(
    codec, library, monkeypatch
):
    monkeypatch.setattr("fundlake.llm.byte_pairs._REMEMBERED", 4)
    for text in [
        generate_text(50, 1),
        "ab" * 20_000,
        generate_text(50, 2),
        "=" * 30_001,
        generate_text(50, 1),
    ]:
        (packed,) = codec.encode(pa.array([text])).to_pylist()
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("size", [1, 2, 3, 64, 5000])
def test_hash_is_perfect_and_minimal(size):
    keys = np.random.PCG64(size).random_raw(size)
    index = PerfectHash(keys)
    assert sorted(index.slots(keys)) == list(range(size)) and set(
        index.slots(keys + 1)
    ) <= set(range(size))


def test_rejects_vocabulary_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        BytePairCodec({b"a": 0})


@pytest.mark.parametrize(
    ("packed", "in_one_pass"), [(False, False), (True, False), (True, True)]
)
def test_round_trips_edge_case_rows(spark, codec, library, packed, in_one_pass):
    records = with_edge_case_rows(["It's <|endoftext|> here.", "word " * 500_000])
    docs_df = documents(spark, records)
    result_df = (
        round_trip(docs_df, codec)
        if in_one_pass
        else decode(encode(docs_df, codec, packed), codec)
    )
    for (_, count, ids, decoded), (_, text) in zip(
        sort_records(result_df.collect()), sort_records(records), strict=True
    ):
        expected = library.encode_ordinary(text or "")
        assert (count, np.frombuffer(ids, "<u4").tolist() if packed else ids) == (
            len(expected),
            expected,
        )
        assert decoded == (text or "").encode()


def test_decode_handles_null_empty_and_invalid_token_ids(spark, codec):
    def decode_values(values, data_type):
        df = create_local_df(
            spark, enumerate(values), f"place int, ids {data_type}"
        ).coalesce(1)
        return [row.decoded for row in decode(df, codec).orderBy("place").collect()]

    assert decode_values(
        [[64], None, [], [64, None], [-1], [10**6]], "array<int>"
    ) == [b"a", b"", b"", None, None, None]
    assert decode_values([b"@\0\0", b"@\0\0\0", None, b"\xff" * 4], "binary") == [
        None,
        b"a",
        b"",
        None,
    ]


def test_round_trips_empty_input(spark, codec):
    assert decode(encode(documents(spark, []), codec), codec).collect() == []

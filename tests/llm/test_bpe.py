from __future__ import annotations

import os
import random
import string
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm.bpe import (
    Tokenizer,
    audit_round_trip,
    decode,
    encode,
    encode_verified,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    documents,
    edge_case_rows,
    sha256,
)

ASSIGNED_CHARACTERS = st.text(st.characters(exclude_categories=["Cn", "Cs"]))


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return tokenizers.Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(ASSIGNED_CHARACTERS | st.text("aeo st'\n\t\x1c\x850é観-="), min_size=20)
)
def test_encode_matches_reference_tokenizer(tokenizer, library, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_long_words_and_character_runs_match_reference_tokenizer(tokenizer, library):
    rng = random.Random(0)
    texts = [
        "a" * 30_001,
        " " * 999 + "x",
        "ÃÂ" * 701,
        "".join(rng.choices(string.ascii_lowercase, k=50_000)),
    ]
    texts.append(
        "".join(rng.choice("-=*#._") * rng.randint(1, 400) for _ in range(200))
    )
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_falls_back_to_bpe_merges_only_when_greedy_tokenization_is_wrong(
    library, monkeypatch
):
    def tokenize_greedily(word: str) -> list[str]:
        prefix = next(
            word[:end]
            for end in range(len(word), 0, -1)
            if library.token_to_id(word[:end]) is not None
        )
        return (
            [prefix]
            if prefix == word
            else [prefix, *tokenize_greedily(word[len(prefix) :])]
        )

    rng = random.Random(0)
    fresh_tokenizer = Tokenizer()
    merged_lengths = []
    words = sorted(
        {
            "".join(rng.choices(["th", "er", "ing", "on", "a", "s"], k=4))
            for _ in range(300)
        }
    )
    original_merge = fresh_tokenizer._merges._merge
    monkeypatch.setattr(
        fresh_tokenizer._merges,
        "_merge",
        lambda data, lengths: merged_lengths.extend(lengths)
        or original_merge(data, lengths),
    )
    fresh_tokenizer.encode(pa.array(words))
    assert (
        0
        < len(merged_lengths)
        == sum(tokenize_greedily(word) != library.encode(word).tokens for word in words)
        < len(words)
    )


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [*edge_case_rows(), (7, "end<|endoftext|> and  <|endoftext|>")]
    df = documents(spark, rows)
    expected_ids = [library.encode(text or "").ids for _, text in rows]
    audited_df = audit_round_trip(df, tokenizer)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text or ""),
        )
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_same_rows(
        collect_sorted_rows(
            audited_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
        ),
        expected,
    )
    assert_passthrough_columns_preserved(audited_df)
    verified_df = encode_verified(df, tokenizer)
    assert_same_rows(
        collect_sorted_rows(verified_df, "token_ids", "round_trips"),
        [(ids, True) for ids in expected_ids],
    )
    decoded_df = decode(encode(df, tokenizer).drop("text"), tokenizer)
    assert_same_rows(
        collect_sorted_rows(decoded_df, "doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_matches_reference_tokenizer(spark, tokenizer, library):
    rng = random.Random(0)
    sequences = [
        [
            rng.choice([rng.randrange(400), rng.randrange(50_257), 99_999])
            for _ in range(12)
        ]
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [*enumerate(sequences), (200, None), (201, [None, -1])],
        "at int, token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_sorted_rows(decode(df, tokenizer), "at", "text") == list(
        enumerate([*expected, "", ""])
    )


def test_added_tokens_can_be_encoded_as_plain_text(vocabulary, library):
    ids = (
        Tokenizer(str(vocabulary), match_added=False)
        .encode(pa.array(["<|endoftext|>"]))[0]
        .as_py()
    )
    assert len(ids) > 1 and library.decode(ids) == "<|endoftext|>"


def test_rejects_non_byte_level_vocabulary(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(str(vocabulary.with_name("word_bpe_49k.json")))


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert collect_sorted_rows(audit_round_trip(documents(spark, []), tokenizer)) == []

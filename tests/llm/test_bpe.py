"""Tests that trie-based BPE encoding and decoding match the ``tokenizers`` library exactly."""

from __future__ import annotations

import json
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from frostline.llm.bpe import MergeRules, decode_ids, encode_texts, round_trip
from frostline.llm.tokens import TextEncoder, TokenizerFile, make_library_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_reference_token_ids,
    library_tokenizer,
    generate_text,
    table,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aaebs't 1.\n\t<|é日 \u0085 　\x1c\x0b",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
    "===",
    "00",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def file() -> TokenizerFile:
    return TokenizerFile.load()


@pytest.fixture(scope="module", params=["trie", "library"])
def encoder(request, file) -> TextEncoder:
    word_encoder = (
        MergeRules(file).encode_words
        if request.param == "trie"
        else make_library_encoder(file)
    )
    return TextEncoder(file, word_encoder, cache_bytes=20_000)


def encode(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encoding_matches_library_for_arbitrary_texts(encoder, texts):
    assert encode(encoder, texts) == [get_reference_token_ids(text) for text in texts]


def test_encoding_matches_library_for_shuffled_vocabulary(encoder):
    tokens = library_tokenizer().decode_batch(
        [[token_id] for token_id in range(50_256)]
    )
    random.Random(1).shuffle(tokens)
    texts = ["".join(tokens[start : start + 50]) for start in range(0, len(tokens), 50)]
    assert encode(encoder, texts) == [get_reference_token_ids(text) for text in texts]


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    assert len(library_tokenizer().pre_tokenizer.pre_tokenize_str(letters)) == 1


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_are_applied_in_rank_order(file, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 8:
            merges.append(pair)
            tokens.append("".join(pair))
    spec = json.loads(file.content) | {"added_tokens": []}
    spec["model"] |= {
        "merges": merges,
        "vocab": {
            token: i for i, token in enumerate(ByteLevel.alphabet() + tokens[2:])
        },
    }
    words = ["".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(400)]

    reference_tokenizer = Tokenizer.from_str(json.dumps(spec))
    encoded = MergeRules(TokenizerFile(json.dumps(spec), {})).encode_words(words)
    assert encoded == [reference_tokenizer.encode(word).ids for word in words]


def test_shared_prefix_is_encoded_once(file, monkeypatch):
    merge_rules, prefixes = MergeRules(file), []
    original_last_token = merge_rules._last_token
    monkeypatch.setattr(
        merge_rules,
        "_last_token",
        lambda word, n, last: prefixes.append(word[:n])
        or original_last_token(word, n, last),
    )
    words = ["inter", "internal", "international", "interval", "in", "out", "inter"]
    assert merge_rules.encode_words(words) == [
        get_reference_token_ids(word) for word in words
    ]
    assert sorted(prefixes) == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_round_trip_preserves_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000, "cc"), "ab" * 30_000]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result = decode_ids(
        encode_texts(
            with_conflicting_columns(table(spark, rows), "ids", "decoded", "other")
        )
    ).collect()
    assert [tuple(row) for row in result] == [
        (doc_id, text, get_reference_token_ids(text), text or "", "other")
        for doc_id, text in rows
    ]


def test_round_trip_matches_separate_encode_and_decode(spark):
    input_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 500, "bb")]), "ids", "both"
    )
    assert (
        round_trip(input_df).collect() == decode_ids(encode_texts(input_df)).collect()
    )


def test_decoding_matches_library_for_invalid_ids(spark):
    # Synthetic inputs: a truncated multi-byte character, out-of-range IDs, and nulls.
    truncated_ids = get_reference_token_ids("日本")[:-1]
    id_lists = [
        truncated_ids,
        [*truncated_ids, 64],
        [64, 99_999, 65],
        [50_256],
        [None, -1, 64],
        [],
        None,
    ]
    decoded = decode_ids(
        table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    ).collect()
    filtered_id_lists = [
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    ]
    assert [row.decoded for row in decoded] == library_tokenizer().decode_batch(
        filtered_id_lists, skip_special_tokens=False
    )


def test_empty_input_returns_no_rows(spark):
    assert decode_ids(encode_texts(documents(spark, []))).collect() == []


def test_rejects_unsupported_tokenizer(file, tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(json.loads(file.content) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.load(str(path))

"""Byte-level BPE encoding and decoding that reuses work across words with a common prefix.

Dropping the last token of an encoding gives the encoding of the text before that token. It is therefore enough to know
the last token of every prefix, which can be derived from the last tokens of shorter prefixes. Each task inserts its
distinct words into a trie and computes these last tokens in a depth-first traversal. No shuffle is required.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    iter_slice_bounds,
)
from frostline.llm.frames import unique_column_name, text_or_empty
from frostline.llm.tokens import BYTE_ALPHABET, TextEncoder, TokenizerFile

_PAIR_CACHE_SIZE = 1 << 17

# Path-compressed trie. Maps the next character to (prefix, children), where words branch or end at that prefix.
Trie = dict[str, tuple[str, "Trie"]]


def encode_texts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``, matching the ``tokenizers`` library.

    No special tokens are added, but any that appear literally in the text are mapped to their ids. Null or empty text
    gives an empty array. Rows are encoded independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through unchanged, including nulls; an existing ``ids`` column is replaced.
    """
    encode = F.arrow_udf(
        _make_encoder(TokenizerFile.load(tokenizer_path)), "array<int>"
    )
    return documents.withColumn("ids", encode(text_or_empty()))


def decode_ids(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null and out-of-vocabulary ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array decodes to an
    empty string. Other columns pass through unchanged; an existing ``decoded`` column is replaced.
    """
    decode = F.arrow_udf(_make_decoder(TokenizerFile.load(tokenizer_path)), "string")
    return encoded_df.withColumn("decoded", decode("ids"))


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids``, using one Python worker per task instead of two to save memory."""
    file = TokenizerFile.load(tokenizer_path)
    encode = _make_encoder(file)
    decode = _make_decoder(file)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode(batches):
            yield pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    struct_col = unique_column_name(documents, "both")
    result_df = documents.withColumn(struct_col, encode_and_decode(text_or_empty()))
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in ("ids", "decoded")}
    ).drop(struct_col)


def _make_encoder(
    file: TokenizerFile,
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    merges = MergeRules(file)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(file, merges.encode_words)
        for texts in batches:
            for start, stop in iter_slice_bounds(texts):
                ids, offsets = encoder.encode(texts[start:stop])
                yield pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), ids.view(np.int32)
                )

    return encode


def _make_decoder(file: TokenizerFile) -> Callable[[pa.Array], pa.Array]:
    token_bytes = pa.array([*_token_bytes_by_id(file), b""], pa.large_binary())
    unknown_id = len(token_bytes) - 1

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = []
        for start, stop in iter_slice_bounds(id_lists):
            ids, offsets = flatten_lists(id_lists[start:stop], null=unknown_id)
            data, ends = flatten_bytes(
                token_bytes.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
            )
            texts += [
                text.decode(errors="replace")
                for text in to_binary_array(data, ends[offsets]).to_pylist()
            ]
        return pa.array(texts, pa.string())

    return decode


class MergeRules:
    """A tokenizer's BPE merge rules, indexed for finding the last token of a prefix."""

    def __init__(self, file: TokenizerFile):
        model = json.loads(file.content)["model"]
        self._ids = model["vocab"]
        if any(char not in self._ids for char in BYTE_ALPHABET):
            raise ValueError("the vocabulary lacks some of the 256 bytes")
        # Maps each token the encoder can emit to the (rank, left, right) of the merge that produces it.
        self._origins = dict.fromkeys(BYTE_ALPHABET, (-1, "", ""))
        known_tokens = set(self._origins)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in known_tokens or right not in known_tokens:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            known_tokens.add(left + right)
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._origins[left + right] = (rank, left, right)
        # Maps each token suffix to whether that suffix is itself a token.
        self._endings = {
            token[n:]: token[n:] in self._origins
            for token in self._origins
            for n in range(len(token))
        }
        self._pairs: dict[tuple[str, str], bool] = {}

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words in the byte alphabet, computing the last token of each distinct prefix only once."""
        ids_by_word = dict.fromkeys(words)
        last_tokens = [""]
        stack = [(0, child) for child in _build_trie(ids_by_word).values()]
        while stack:
            parent_len, (prefix, children) = stack.pop()
            del last_tokens[parent_len + 1 :]
            for end in range(parent_len + 1, len(prefix) + 1):
                last_tokens.append(self._last_token(prefix, end, last_tokens))
            if prefix in ids_by_word:
                ids_by_word[prefix] = self._read_back(last_tokens)
            stack += [(len(prefix), child) for child in children.values()]
        return [ids_by_word[word] for word in words]

    def _last_token(self, word: str, end: int, last_tokens: list[str]) -> str:
        """Return the unique token ending at ``end`` that is compatible with the token before it."""
        for start in range(end - 2, -1, -1):
            token = word[start:end]
            is_token = self._endings.get(token)
            if is_token is None:
                break
            if is_token:
                pair = last_tokens[start], token
                is_compatible = self._pairs.get(pair)
                if is_compatible is None:
                    is_compatible = self._remember(pair)
                if is_compatible:
                    return token
        return word[end - 1]

    def _remember(self, pair: tuple[str, str]) -> bool:
        if len(self._pairs) >= _PAIR_CACHE_SIZE:
            self._pairs.clear()
        is_compatible = self._pairs[pair] = not pair[0] or self._stay_apart(*pair)
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether two tokens are compatible, i.e. their concatenation encodes to the same two tokens.

        Undoes their merges in reverse order, checking that no merge across the token boundary would have applied first.
        """
        origins, rank_limit = self._origins, math.inf
        while True:
            boundary_merge = origins.get(left + right)
            if (
                boundary_merge
                and boundary_merge[0] < rank_limit
                and boundary_merge[1] == left
            ):
                return False
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True

    def _read_back(self, last_tokens: list[str]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(self._ids[last_tokens[end]])
            end -= len(last_tokens[end])
        return ids[::-1]


def _build_trie(words: Iterable[str]) -> Trie:
    root: Trie = {}
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            char = word[depth]
            prefix, children = node.get(char) or node.setdefault(char, (word, {}))
            if not word.startswith(prefix):
                while depth < len(word) and word[depth] == prefix[depth]:
                    depth += 1
                prefix, children = node[char] = word[:depth], {
                    prefix[depth]: (prefix, children)
                }
            node, depth = children, len(prefix)
    return root


def _token_bytes_by_id(file: TokenizerFile) -> list[bytes]:
    """Return the bytes of every token, indexed by token id."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
    vocabulary = json.loads(file.content)["model"]["vocab"]
    by_id = {n: token.encode() for token, n in file.added_tokens.items()}
    by_id |= {
        n: token.translate(char_to_byte).encode("latin-1")
        for token, n in vocabulary.items()
        if n not in by_id
    }
    return [by_id.get(n, b"") for n in range(max(by_id) + 1)]

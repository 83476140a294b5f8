"""Load byte-level BPE tokenizers and batch-encode texts, caching the token ids of each distinct fragment."""

from __future__ import annotations

import codecs
import itertools
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from frostline.llm.batches import to_binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 96 << 20

_ENTRY_OVERHEAD_BYTES = 130

# Printable bytes map to themselves in a byte-level vocabulary; the rest map to code points starting at 256.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN_BYTES = sorted(set(range(256)) - _VISIBLE_BYTES)
BYTE_ALPHABET = "".join(
    chr(byte if byte in _VISIBLE_BYTES else 256 + _HIDDEN_BYTES.index(byte))
    for byte in range(256)
)

# This byte never occurs in UTF-8, so it is a safe delimiter for batches of fragments and words.
_GAP_BYTE, _GAP = b"\xff", BYTE_ALPHABET[0xFF]

# Maps words in the byte-level alphabet to the token ids of each word.
WordEncoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, read on the driver and serialized with the tasks."""

    content: str
    added_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> TokenizerFile:
        """Load a plain byte-level BPE tokenizer, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        spec = json.loads(content)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(
                f"{path or DEFAULT_TOKENIZER} is not a plain byte-level BPE tokenizer"
            )
        return cls(content, {token["content"]: token["id"] for token in added_tokens})

    @property
    def added_pattern(self) -> str:
        """A regex matching the added tokens, longest first. Never matches if there are none."""
        return (
            "|".join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True)))
            or "(?!)"
        )


def make_library_encoder(file: TokenizerFile) -> WordEncoder:
    """Return a word encoder backed by the BPE model of the ``tokenizers`` library."""
    tokenize = Tokenizer.from_str(file.content).model.tokenize
    return lambda words: [[token.id for token in tokenize(word)] for word in words]


class TextEncoder:
    """Encodes texts by splitting them into fragments and looking each one up in a cache.

    A fragment is roughly one word. Texts are split only where the pre-tokenizer is guaranteed to split, so the token
    ids match those of the unsplit text. Only cache misses are passed to ``encode_words``, and the cache is reset when
    it exceeds ``cache_bytes``.
    """

    def __init__(
        self,
        file: TokenizerFile,
        encode_words: WordEncoder,
        cache_bytes: int = CACHE_BYTES,
    ):
        self._added = re.compile(file.added_pattern.encode())
        self._added_ids = {
            token.encode(): np.array(token_id, TOKEN_ID_DTYPE).tobytes()
            for token, token_id in file.added_tokens.items()
        }
        self._cuts_between = _build_safe_split_table()
        self._splitter = ByteLevel(add_prefix_space=False)
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._known = dict(self._added_ids)
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and each text's start offset followed by the total."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = self._cut(data, text_offsets)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = flatten_bytes(encoded.take(fragments.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        text_spans = zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
        added_spans = [
            match.span()
            for start, stop in text_spans
            for match in self._added.finditer(data.data, start, stop)
        ]
        for start, stop in added_spans:
            is_boundary[start:stop] = False
        is_boundary[np.array(added_spans, np.int64)] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, fragments: list[bytes]) -> pa.Array:
        if self._known_bytes > self._cache_bytes:
            self._known, self._known_bytes = dict(self._added_ids), 0
        if misses := list(itertools.filterfalse(self._known.__contains__, fragments)):
            encoded = self._encode_new(misses)
            self._known.update(zip(misses, encoded.to_numpy(zero_copy_only=False)))
            self._known_bytes += (
                sum(map(len, misses))
                + encoded.nbytes
                + len(misses) * _ENTRY_OVERHEAD_BYTES
            )
        return pa.array(
            list(map(self._known.__getitem__, fragments)), pa.large_binary()
        )

    def _encode_new(self, fragments: list[bytes]) -> pa.Array:
        """Encode uncached fragments. Letters after an optional space are one word, so they skip the pre-tokenizer."""
        mapped = codecs.charmap_decode(
            _GAP_BYTE.join(fragments), "strict", BYTE_ALPHABET
        )[0].split(_GAP)
        word_counts = np.ones(len(fragments), np.int64)
        for index, text in enumerate(map(bytes.decode, fragments)):
            if not text.removeprefix(" ").isalpha():
                words = [word for word, _ in self._splitter.pre_tokenize_str(text)]
                mapped[index], word_counts[index] = _GAP.join(words), len(words)
        encoded = self._encode_words(_GAP.join(mapped).split(_GAP))
        end_offsets = np.cumsum(np.fromiter(map(len, encoded), np.int64))[
            np.cumsum(word_counts) - 1
        ]
        ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_ID_DTYPE)
        return to_binary_array(ids, np.append(0, end_offsets) * TOKEN_ID_DTYPE.itemsize)


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer splits regardless of context.

    It always splits between an ASCII letter or digit and a following non-alphanumeric ASCII character, and before ASCII
    whitespace that follows a non-whitespace character.
    """
    byte_values = np.arange(256)
    is_alnum = np.array([bytes([value]).isalnum() for value in byte_values])
    is_space = np.array([bytes([value]).isspace() for value in byte_values])
    may_end_space = np.isin(
        byte_values,
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
    )
    return (
        np.outer(is_alnum, (byte_values < 128) & ~is_alnum)
        | np.outer(~may_end_space, is_space)
    ).ravel()

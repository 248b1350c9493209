"""Tokenization with the ``tokenizers`` library, caching token ids per distinct word."""

import json
import os
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wikisift.llm.arrays import flatten_to_bytes, lengths_to_offsets

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 2000


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_ALPHANUMERIC = _build_byte_mask(
    bytes(byte for byte in range(128) if chr(byte).isalnum())
)
_IS_SPACE = _build_byte_mask(b" \t\n\r")
_IS_WORD_BOUNDARY = _IS_SPACE | _build_byte_mask(b",.")


class TextEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and encodes each piece
    independently, so texts can be split at guaranteed boundaries and token ids cached per word.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_wordwise_encoding(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the text offsets into that array."""
        if not self._by_word:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets(list(map(len, encoded)))

        data, offsets = flatten_to_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        encoded = pa.array(
            self._encode_words(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        ids, word_offsets = flatten_to_bytes(encoded.take(words.indices))
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        for miss_indices in batched(
            (index for index, ids in enumerate(encoded) if ids is None), _WORDS_PER_CALL
        ):
            uncached = [words[index] for index in miss_indices]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [list(map(bytes.decode, uncached))],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, np.uint32)
            byte_offsets = 4 * np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(list(map(len, uncached))),
            )
            packed = ids.tobytes()
            for index, word, (start, end) in zip(
                miss_indices, uncached, pairwise(byte_offsets.tolist())
            ):
                encoded[index] = packed[start:end]
                # Frequent words appear early, so a full cache needs no eviction.
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[word] = encoded[index]
        return encoded


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder for a ``tokenizer.json``, so that tasks share its word cache."""
    return TextEncoder(definition)


def _supports_wordwise_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_supported = all(
        token["content"].isascii()
        and not _IS_WORD_BOUNDARY[list(token["content"].encode())].any()
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and added_tokens_supported
    )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the byte offsets where the byte-level regex is guaranteed to split.

    It always splits before whitespace that follows non-whitespace, and before a comma or full stop
    that follows a letter or digit. No two-byte character from U+00C0 onwards is whitespace.
    """
    candidates = np.flatnonzero(_IS_WORD_BOUNDARY.take(data[2:])) + 2
    prev_byte = data[candidates - 1]
    second_prev_byte = data[candidates - 2]
    follows_non_space = (prev_byte > 32) & (prev_byte < 128) | (
        second_prev_byte >= 0xC3
    ) & (second_prev_byte < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_SPACE[data[candidates]], follows_non_space, _IS_ALPHANUMERIC[prev_byte]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

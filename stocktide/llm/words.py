"""Vectorized tokenization and n-gram hashing for batches of texts, without creating a Python object per token."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from stocktide.llm.batches import byte_lengths, concat_bytes, lengths_to_offsets

# Token separators: whitespace only, or every non-alphanumeric ASCII byte.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded tokens for a batch of texts, with ASCII letters lowercased.

    ``codes`` index into ``vocabulary``, and the tokens of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``.
    ``starts`` and ``ends`` are byte offsets into the space-joined texts, where text ``i`` begins at ``text_starts[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> TokenizedTexts:
        data = b" " + concat_bytes(texts, b" ") + b" "
        in_token = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(data.translate(_LOWER_CASE_TABLE, separators)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        text_starts = lengths_to_offsets(byte_lengths(texts) + 1)
        offsets = (np.searchsorted(boundaries, text_starts) + 1) // 2
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            starts,
            ends,
            text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]

    def spaced(
        self, values: np.ndarray, pad_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-token ``values`` with ``pad_width`` zeros before each text and at the end.

        Returns the padded array and the start offset of each text in it.
        """
        padded_offsets = self.offsets[:-1] + pad_width * np.arange(1, len(self.offsets))
        return np.insert(values, np.repeat(self.offsets, pad_width), 0), padded_offsets


def extend_ngram_hashes(
    hashes: np.ndarray, next_token_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next token's hash to produce the (n + 1)-gram hash."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_token_hashes
    mixed += _HASH_MULTIPLIER
    mixed *= _HASH_MULTIPLIER
    return mixed

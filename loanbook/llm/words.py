"""Split batches of text into words, stored as offsets into one buffer instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    combine_chunks,
    slice_by_size,
    mix64,
)

# Bytes of text processed per batch, which limits a task's arrays to tens of megabytes.
PORTION_BYTES = 2 << 20

# A `bytes.translate` table that lowercases A-Z and leaves all other bytes unchanged.
LOWER_CASE = bytes(range(256)).lower()

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# Longer words are rare, and faster to hash individually than in the vectorized loop.
_SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, where word `w` is `data[starts[w]:ends[w]]`.

    Text `t` starts at byte offset `origins[t]` and contains words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values within each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(
            first_block + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        pending_indices = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = sizes[pending_indices] - offset
            block = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Return each word's vocabulary index, and the distinct words with a trailing space."""
        encoded = to_binary_array(*self._single_spaced()).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.string())

    def phrases(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the words in each half-open word range, joined by single spaces."""
        data, offsets = self._single_spaced()
        buffer = data.tobytes()
        byte_starts = offsets[word_starts]
        byte_ends = np.maximum(offsets[word_stops] - 1, byte_starts)
        return (
            buffer[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        )

    def only(self, mask: np.ndarray) -> Words:
        """Return the same texts, filtered to the words selected by `mask`."""
        bounds = sizes_to_offsets(self.sum_per_text(mask))
        return Words(
            self.data, self.starts[mask], self.ends[mask], self.origins, bounds
        )

    def _single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        toggles = np.zeros(len(self.data) + 1, bool)
        toggles[self.starts] = True
        toggles[self.ends + 1] ^= True
        data = self.data[np.logical_xor.accumulate(toggles[:-1])]
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = _SPACE
        return data, offsets


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes | None = None
) -> Words:
    """Split on ASCII whitespace, after mapping the UTF-8 bytes through `translation_table`."""
    texts = combine_chunks(texts).cast(pa.string()).fill_null("")
    data, text_offsets = to_byte_buffer(pc.binary_join_element_wise(texts, "", " "))
    if translation_table:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `batch_bytes` of `text`, which must be non-null."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch[rows]

"""Batch tokenization with a `tokenizers` vocabulary, encoding each distinct word only once.

Byte-level BPE pre-tokenizes text with a regex and never merges across those boundaries. A text can
therefore be split wherever the regex is guaranteed to split, and its pieces encoded independently.
Most pieces in a large batch are duplicates, so this is several times faster and produces identical
token ids. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from loanbook.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    slice_by_size,
    ranges,
)
from loanbook.llm.words import PORTION_BYTES

# Possible UTF-8 leading bytes of ASCII and non-ASCII whitespace.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# The string size at which the tokenizer is fastest, and the amount of text passed per call.
_LINE_BYTES, _CALL_BYTES = 2 << 10, 128 << 10


class TextEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, never truncating."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self._byte_level = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, tokenizers.models.BPE)
            and not tokenizer.model.end_of_word_suffix
            and not tokenizer.model.continuing_subword_prefix
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        )
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text offsets for each batch of texts, in order."""
        sizes = pc.binary_length(texts).to_numpy()
        pieces, offsets_by_batch = zip(
            *(self._cut(texts[rows]) for rows in slice_by_size(sizes, PORTION_BYTES))
        )
        dict_encoded = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        del pieces
        ids, starts, counts = self._encode_pieces(
            dict_encoded.dictionary.view(pa.string())
        )
        batch_ends = np.cumsum([offsets[-1] for offsets in offsets_by_batch])
        for piece_indices, text_offsets in zip(
            np.split(dict_encoded.indices.to_numpy(), batch_ends), offsets_by_batch
        ):
            yield ids[
                ranges(starts[piece_indices], counts[piece_indices])
            ], sizes_to_offsets(counts[piece_indices])[text_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before a word's leading space, and where non-letter ASCII follows a letter."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._byte_level:
            is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            space_positions = np.flatnonzero(
                (data[:-1] == ord(" ")) & ~is_boundary[:-2]
            )
            is_boundary[space_positions] = ~_MAY_BEGIN_SPACE[data[space_positions + 1]]
            # Don't split before a text's last byte, where the lookahead reads into the next text.
            is_boundary[text_offsets - 1] = False
            # Added tokens are matched before the regex runs, so don't split texts containing them.
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all pieces, plus each piece's start offset and token count."""
        # Space-prefixed words can be concatenated for encoding, then separated by byte offset.
        is_word = pc.match_substring_regex(pieces, r"^ [\pL\pN.,]+$")
        for token in self._added:
            is_word = pc.and_not(
                is_word, pc.match_substring(pieces, token.strip().split(" ")[0])
            )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._byte_level
        data, byte_offsets = to_byte_buffer(pieces.filter(is_word))
        line_breaks = [
            0,
            *(line.stop for line in slice_by_size(np.diff(byte_offsets), _LINE_BYTES)),
        ]
        word_ids, _ = self._encode_each(
            to_binary_array(data, byte_offsets[line_breaks]).view(pa.string())
        )
        word_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[word_ids]), byte_offsets
        )
        other_ids, other_offsets = self._encode_each(pieces.filter(~is_word))

        starts, counts = np.empty((2, len(pieces)), np.int64)
        starts[is_word], counts[is_word] = word_offsets[:-1], np.diff(word_offsets)
        starts[~is_word], counts[~is_word] = other_offsets[:-1] + len(
            word_ids
        ), np.diff(other_offsets)
        return np.concatenate((word_ids, other_ids)), starts, counts

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for rows in slice_by_size(pc.binary_length(strings).to_numpy(), _CALL_BYTES):
            batch = strings[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return np.concatenate(ids), sizes_to_offsets(counts)

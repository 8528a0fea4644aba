"""Batched SentencePiece normalization that tracks the source offset of each output byte.

A model's character map is a double-array trie from byte strings to their replacements. At each
position, the longest matching key is replaced. If no key matches, one character is copied as is.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    uncovered_mask,
    concat_ranges,
    positions_to_rows,
    to_bytes,
)

SPACE_MARK = "▁"

_SPACE = ord(" ")
# Bit masks for a trie unit: its label (never matches a byte if the top bit marks a value unit), its
# value, the end-of-key flag, and the flag for offsets stored in multiples of 256.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_ENDS_KEY = 1 << 8
_LONG_OFFSET = 1 << 9


class Aligned(NamedTuple):
    """Texts as a ragged byte array, with offsets into the batch's original bytes.

    ``sources`` holds the start offset of the character or key that produced each byte, and
    ``ends`` holds the source end offset of each text's last byte.
    """

    data: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    ends: np.ndarray

    def only(self, mask: np.ndarray) -> "Aligned":
        """Filter the texts to the bytes selected by ``mask``."""
        offsets = lengths_to_offsets(mask)[self.bounds]
        return Aligned(self.data[mask], offsets, self.sources[mask], self.ends)


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's precompiled character map (possibly empty) and whitespace rules."""

    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, texts: pa.Array) -> Aligned:
        """Normalize texts for segmentation, escaping spaces as ``SPACE_MARK``."""
        data, offsets = to_bytes(texts)
        text = self._replace(data, offsets)
        if self.remove_extra_spaces:
            text = _collapse_spaces(text)
            offsets = text.bounds
        if self.add_dummy_prefix:
            text = _prefix_space(text, np.diff(offsets) > 0)
        text = _escape_spaces(text)
        return _trim_trailing_space_marks(text) if self.remove_extra_spaces else text

    def _replace(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        widths = np.diff(starts, append=len(data))
        if not self.character_map:
            return Aligned(data, offsets, np.repeat(starts, widths), offsets[1:])

        trie_bytes = int.from_bytes(self.character_map[:4], "little")
        trie = np.frombuffer(self.character_map, "<u4", trie_bytes // 4, 4)
        replacements = np.frombuffer(
            self.character_map, np.uint8, offset=4 + trie_bytes
        )
        text_ends = offsets[positions_to_rows(offsets, starts) + 1]
        match_lengths, values = _find_longest_matches(trie, data, starts, text_ends)
        keep_mask = _non_overlapping_mask(starts, match_lengths, widths)
        starts = starts[keep_mask]
        widths = widths[keep_mask]
        values = values[keep_mask]
        has_match = match_lengths[keep_mask] > 0

        nul_idx = np.flatnonzero(replacements == 0)
        lengths = np.where(
            has_match, nul_idx[np.searchsorted(nul_idx, values)] - values, widths
        )
        copy_starts = np.where(has_match, len(data) + values, starts)
        output = np.concatenate([data, replacements])[
            concat_ranges(copy_starts, copy_starts + lengths)
        ]
        new_offsets = lengths_to_offsets(lengths)[np.searchsorted(starts, offsets)]
        return Aligned(output, new_offsets, np.repeat(starts, lengths), offsets[1:])


def _find_longest_matches(
    trie: np.ndarray, data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest key's length and value at each start, by vectorized trie traversal."""

    def decode_offset(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & _LONG_OFFSET) >> 6)

    lengths = np.zeros(len(starts), np.int64)
    values = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    nodes = np.full(len(starts), decode_offset(trie[0]))
    depth = 0
    while len(active):
        labels = data[starts[active] + depth]
        depth += 1
        units = trie[nodes ^ labels]
        nodes = nodes ^ labels ^ decode_offset(units)
        is_prefix = units & _LABEL == labels
        is_match = is_prefix & (units & _ENDS_KEY > 0)
        lengths[active[is_match]], values[active[is_match]] = (
            depth,
            trie[nodes[is_match]] & _VALUE,
        )
        can_advance = is_prefix & (starts[active] + depth < text_ends[active])
        active = active[can_advance]
        nodes = nodes[can_advance]
    return lengths, values


def _non_overlapping_mask(
    starts: np.ndarray, match_lengths: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Flag characters not consumed by an earlier match. Only loops over rare multi-character keys."""
    keep_mask = np.ones(len(starts), bool)
    multi_char_idx = np.flatnonzero(match_lengths > widths)
    end_idx = np.searchsorted(starts, (starts + match_lengths)[multi_char_idx])
    for start, end in zip(multi_char_idx.tolist(), end_idx.tolist()):
        if keep_mask[start]:
            keep_mask[start + 1 : end] = False
    return keep_mask


def _collapse_spaces(text: Aligned) -> Aligned:
    is_space = text.data == _SPACE
    after_space = np.append(True, is_space)
    after_space[text.bounds] = True
    return text.only(~(is_space & after_space[:-1]))


def _prefix_space(text: Aligned, needs_prefix: np.ndarray) -> Aligned:
    starts = text.bounds[:-1]
    is_empty = np.diff(text.bounds) == 0
    source_offsets = np.where(is_empty, text.ends, np.append(text.sources, 0)[starts])
    return Aligned(
        np.insert(text.data, starts[needs_prefix], _SPACE),
        text.bounds + lengths_to_offsets(needs_prefix),
        np.insert(text.sources, starts[needs_prefix], source_offsets[needs_prefix]),
        text.ends,
    )


def _escape_spaces(text: Aligned) -> Aligned:
    mark = SPACE_MARK.encode()
    data, offsets = to_bytes(
        pc.replace_substring(from_bytes(text.data, text.bounds), b" ", mark)
    )
    widths = np.where(text.data == _SPACE, len(mark), 1)
    return Aligned(data, offsets, np.repeat(text.sources, widths), text.ends)


def _trim_trailing_space_marks(text: Aligned) -> Aligned:
    strings = from_bytes(text.data, text.bounds).cast(pa.large_string())
    trim_idx = (
        text.bounds[:-1]
        + pc.binary_length(pc.utf8_rtrim(strings, SPACE_MARK)).to_numpy()
    )
    ends = np.where(
        trim_idx < text.bounds[1:], np.append(text.sources, 0)[trim_idx], text.ends
    )
    return text.only(
        uncovered_mask(trim_idx, text.bounds[1:], len(text.data))
    )._replace(ends=ends)

"""Vectorized word tokenization and 64-bit hashing of byte spans and phrases for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.batches import lengths_to_offsets, concat_ranges, to_bytes

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def short_hashes(values: np.ndarray, bits: int) -> np.ndarray:
    """Return a fast multiplicative hash of up to 32 bits for each uint64 value."""
    return ((values * _GOLDEN_GAMMA) >> (64 - bits)).astype(np.uint32)


def byte_ngrams(data: np.ndarray, size: int = 8) -> np.ndarray:
    """Pack the ``size`` bytes (at most 8) at each offset into a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ngrams = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return ngrams if size == 8 else ngrams & ((1 << 8 * size) - 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) // 8
    offsets = lengths_to_offsets(chunk_counts)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunks = byte_ngrams(data)[np.repeat(starts, chunk_counts) + 8 * chunk_idx]
    chunks[offsets[1:] - 1] <<= (-lengths % 8 * 8).astype(np.uint64)
    sums = np.add.reduceat(
        mix64(chunks + chunk_idx.view(np.uint64) * _GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(sums + lengths.astype(np.uint64))


class TokenizedTexts:
    """A batch of texts as a flat array of words, split on spaces and U+0009 to U+000D."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        self.values = (
            tokens.values if non_empty.all() else tokens.values.filter(non_empty)
        )
        self.bounds = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        data, offsets = to_bytes(self.values)
        return span_hashes(data, offsets[:-1], offsets[1:])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        starts = self.bounds[:-1]
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            starts, starts + counts
        )

    def join(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the space-joined words for each row of a ragged array of word indices."""
        word_lists = pa.ListArray.from_arrays(
            offsets, self.values.take(indices).cast(pa.string())
        )
        return pc.binary_join(word_lists, " ")

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each word span."""
        return self.join(concat_ranges(starts, ends), lengths_to_offsets(ends - starts))


class PhraseHashes:
    """Polynomial rolling hash that uses prefix sums to hash any word span in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.append(
            np.uint64(0), np.cumsum(word_hashes * compute_powers(_GOLDEN_GAMMA))
        )
        self._inverses = compute_powers(pow(_GOLDEN_GAMMA, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span as a signed int64, matching Spark's BIGINT."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)

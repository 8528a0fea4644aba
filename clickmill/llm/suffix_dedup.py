"""Exact substring deduplication using a suffix array built by distributed prefix doubling.

Suffixes are first ranked by their leading few dozen bytes. Each pass then pairs a suffix's rank
with the rank one prefix length ahead, sorts the pairs and reranks them, which doubles the prefix
length that equal ranks guarantee to match. A suffix is dropped once its rank is unique, and the
passes stop at the length threshold. Ranks compare bytes and ranks, never hashes, so they are exact.

Ranking every byte would shuffle a few hundred times the corpus size, so the suffix array is
sparse. It covers only the candidate spans that ``anchors`` cannot rule out, and within them only
sampled positions, which are at most a *gap* apart and identical in all copies of a string. Hence:

- A suffix's partner is the last sampled suffix within one prefix length. The few remaining bytes
  that the pair does not cover are appended to the sort key.
- Doubling stops one gap short of the threshold. Every window contains a *core* of that length, and
  the last pass ranks windows by their core's rank and the remaining *gap* flanking bytes.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.anchors import (
    sample_syncmer_positions,
    find_candidate_spans,
    texts_with_unique_anchors,
)
from clickmill.llm.batches import (
    lengths_to_offsets,
    slice_bytes,
    from_bytes,
    from_lists,
    map_slices,
    merge_spans,
    uncovered_mask,
    concat_ranges,
    positions_to_rows,
    to_bytes,
    to_lists,
)
from clickmill.llm.fingerprints import byte_ngrams, short_hashes, span_hashes
from clickmill.llm.frames import (
    TEXT_KEY,
    PassthroughColumns,
    join_to_documents,
    sanitize_text,
)
from clickmill.sources.scratch import ScratchSpace

# Whether a position is sampled depends on the next ``gap`` bytes plus this many more.
_SAMPLING_BYTES = 5
_SORT_KEY = ["own_rank", "partner_rank", "rest"]
_SUFFIXES_SCHEMA = (
    "stretch BIGINT, place INT, own_rank BIGINT, partner_rank BIGINT, rest BINARY"
)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of at least ``min_bytes``.

    All occurrences are removed, including the first, both within and across documents. They may
    overlap but never cross document boundaries. Repeats are detected on the original input.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (the ``start`` and ``end`` of each merged span) and
    ``kept_bytes``, which is binary because a span may end inside a multi-byte character.

    Null text is treated as empty. IDs are ignored, so duplicate rows count as repeats too.
    """
    if min_bytes < 4 * _SAMPLING_BYTES:
        raise ValueError(f"Repeats must be at least {4 * _SAMPLING_BYTES} bytes long")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    sizes = _ByteSizes(min_bytes)
    with ScratchSpace() as scratch:
        candidates = scratch.store(_build_candidate_spans(passthrough.rows, sizes))
        cores = _rank_cores(candidates, sizes, scratch)
        spans = _find_repeated_spans(
            candidates, cores, _find_unique_windows(cores, sizes, scratch), sizes
        )
        docs_with_spans = join_to_documents(passthrough.rows, spans)
    return passthrough.restore(
        _remove_matched_spans(docs_with_spans, min_bytes),
        "n_bytes",
        "n_removed",
        "removed",
        "kept_bytes",
    )


@dataclass(frozen=True)
class _ByteSizes:
    """Byte lengths derived from ``window``, the minimum repeat length."""

    window: int

    @property
    def anchor(self) -> int:
        return self.window - self.window * 3 // 8

    @property
    def gap(self) -> int:
        return self.window // 10

    @property
    def core(self) -> int:
        return self.window - self.gap

    @property
    def prefixes(self) -> list[int]:
        """Prefix length per pass. The first is long enough to decide if a position is sampled."""
        lengths = [self.core]
        while (half := (lengths[0] + 1) // 2) >= self.gap + _SAMPLING_BYTES:
            lengths.insert(0, half)
        return lengths


def _sample_suffix_positions(data: np.ndarray, gap: int) -> np.ndarray:
    return sample_syncmer_positions(
        short_hashes(byte_ngrams(data, _SAMPLING_BYTES), 32), gap
    )


def _build_candidate_spans(docs: DataFrame, sizes: _ByteSizes) -> DataFrame:
    """Return the spans of distinct texts that may contain a repeat, keyed by ``stretch``."""

    def find_anchors(texts: pa.Array) -> tuple:
        data, offsets = to_bytes(texts)
        starts = _sample_suffix_positions(data, sizes.window - sizes.anchor)
        starts = starts[
            starts + sizes.anchor <= offsets[positions_to_rows(offsets, starts) + 1]
        ]
        rows = positions_to_rows(offsets, starts)
        fingerprints = span_hashes(data, starts, starts + sizes.anchor)
        return rows, starts - offsets[rows], fingerprints.view(np.int64)

    def extract_candidates(batch: pa.RecordBatch) -> list:
        data, offsets = to_bytes(batch["text"])
        rows, starts, ends = find_candidate_spans(
            batch["lone"], np.diff(offsets), sizes.anchor, sizes.window
        )
        texts = slice_bytes(data, offsets[rows] + starts, offsets[rows] + ends)
        return [batch["text_key"].take(rows), starts, texts]

    schema = f"{TEXT_KEY}, start BIGINT, text BINARY"
    candidates = map_slices(
        texts_with_unique_anchors(docs, find_anchors), extract_candidates, schema
    )
    return candidates.withColumn("stretch", F.monotonically_increasing_id())


class _Suffixes:
    """Sampled suffixes of a batch of candidate spans, indexed by byte position in the batch."""

    def __init__(self, batch: pa.RecordBatch, gap: int) -> None:
        self._batch = batch
        self.data, self._bounds = to_bytes(batch["text"])
        self.places = _sample_suffix_positions(self.data, gap)
        self._rows = positions_to_rows(self._bounds, self.places)
        self.stretch_starts = self._bounds[self._rows]
        self.stretch_ends = self._bounds[self._rows + 1]

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank from the previous pass, or -1 if it was dropped."""
        rows, positions, previous_ranks = from_lists(
            self._batch["ranked"], "place", "rank"
        )
        ranks = np.full(len(self.places), -1)
        ranks[np.searchsorted(self.places, self._bounds[rows] + positions)] = (
            previous_ranks
        )
        return ranks

    def positions(self, selected: np.ndarray, batch_positions: np.ndarray) -> list:
        """Return the selected suffixes' span IDs and their positions relative to the span start."""
        span_ids = self._batch["stretch"].take(self._rows[selected])
        return [span_ids, (batch_positions - self.stretch_starts)[selected]]


def _rank_cores(
    candidates: DataFrame, sizes: _ByteSizes, scratch: ScratchSpace
) -> DataFrame:
    """Run prefix doubling and return each repeated core's ``rank`` and flanking bytes."""
    texts = candidates.select("stretch", "text")
    suffixes = scratch.store(_build_initial_sort_keys(texts, sizes))
    for length, next_length in pairwise([*sizes.prefixes, None]):
        ranks = scratch.store(_rerank(suffixes))
        # Both sides are materialized, so AQE can split partitions skewed by a very common prefix.
        ranked = (
            suffixes.join(ranks, _SORT_KEY)
            .groupBy("stretch")
            .agg(F.collect_list(F.struct("place", "rank")).alias("ranked"))
            .join(texts, "stretch")
        )
        next_suffixes = (
            _extend_sort_keys(ranked, length, next_length, sizes)
            if next_length
            else _with_flanking_bytes(ranked, sizes)
        )
        next_suffixes = scratch.store(next_suffixes)
        scratch.free(suffixes, ranks)
        suffixes = next_suffixes
    return suffixes


def _rerank(suffixes: DataFrame) -> DataFrame:
    """Assign ascending ranks to the sort keys shared by more than one suffix."""
    shared_keys = suffixes.groupBy(*_SORT_KEY).count().filter("count > 1").drop("count")
    return shared_keys.orderBy(*_SORT_KEY).withColumn(
        "rank", F.monotonically_increasing_id()
    )


def _build_initial_sort_keys(texts: DataFrame, sizes: _ByteSizes) -> DataFrame:
    """Build first-pass sort keys from each suffix's leading bytes, with both ranks set to zero."""

    def build_keys(batch: pa.RecordBatch) -> list:
        suffixes = _Suffixes(batch, sizes.gap)
        starts = suffixes.places
        ends = suffixes.places + sizes.prefixes[0]
        valid = np.flatnonzero(ends <= suffixes.stretch_ends)
        prefixes = slice_bytes(suffixes.data, starts[valid], ends[valid])
        return [
            *suffixes.positions(valid, starts),
            np.zeros_like(valid),
            np.zeros_like(valid),
            prefixes,
        ]

    return map_slices(texts, build_keys, _SUFFIXES_SCHEMA)


def _extend_sort_keys(
    ranked: DataFrame, length: int, next_length: int, sizes: _ByteSizes
) -> DataFrame:
    """Build sort keys for prefixes of ``next_length`` bytes from the ranks for ``length`` bytes."""

    def build_keys(batch: pa.RecordBatch) -> list:
        suffixes = _Suffixes(batch, sizes.gap)
        positions = suffixes.places
        ranks = suffixes.ranks()
        partners = (
            np.searchsorted(positions, positions + next_length - length, side="right")
            - 1
        )
        active = (
            (ranks >= 0)
            & (ranks[partners] >= 0)
            & (positions + next_length <= suffixes.stretch_ends)
        )
        remainder = slice_bytes(
            suffixes.data,
            positions[partners[active]] + length,
            positions[active] + next_length,
        )
        return [
            *suffixes.positions(active, positions),
            ranks[active],
            ranks[partners[active]],
            remainder,
        ]

    return map_slices(ranked, build_keys, _SUFFIXES_SCHEMA)


def _with_flanking_bytes(ranked: DataFrame, sizes: _ByteSizes) -> DataFrame:
    """For each repeated core, count the ``windows`` in which it is the first core.

    The first window starts at ``place``. ``flanks`` holds the bytes of these windows that lie
    outside the core, of which the first ``lead`` precede it.
    """

    def extract_flanks(batch: pa.RecordBatch) -> list:
        suffixes = _Suffixes(batch, sizes.gap)
        positions = suffixes.places
        ranks = suffixes.ranks()
        first_starts = np.maximum(
            np.append(0, positions + 1)[:-1], suffixes.stretch_starts
        )
        last_starts = np.minimum(positions, suffixes.stretch_ends - sizes.window)
        active = (ranks >= 0) & (first_starts <= last_starts)
        starts = np.column_stack([first_starts, positions + sizes.core])[active].ravel()
        ends = np.column_stack([positions, last_starts + sizes.window])[active].ravel()
        flanks = from_bytes(
            suffixes.data[concat_ranges(starts, ends)],
            lengths_to_offsets(ends - starts)[::2],
        )
        window_counts = (last_starts - first_starts + 1)[active]
        lead_lengths = (positions - first_starts)[active]
        return [
            *suffixes.positions(active, first_starts),
            window_counts,
            ranks[active],
            lead_lengths,
            flanks,
        ]

    schema = (
        "stretch BIGINT, place INT, windows INT, rank BIGINT, lead INT, flanks BINARY"
    )
    return map_slices(ranked, extract_flanks, schema)


def _find_unique_windows(
    cores: DataFrame, sizes: _ByteSizes, scratch: ScratchSpace
) -> DataFrame:
    """Return, per candidate span, the start positions of unique windows with a repeated core.

    Cores with identical flanking bytes are aggregated first. Only ranks with a variant that occurs
    once are exploded into individual windows; these lie near the boundaries of a repeat.
    """
    position_aggs = [F.max("stretch").alias("stretch"), F.max("place").alias("place")]
    variants = cores.groupBy("rank", "lead", "flanks", "windows")
    variants = scratch.store(variants.agg(F.count("*").alias("copies"), *position_aggs))
    candidate_ranks = variants.filter("copies = 1").select("rank")
    return (
        variants.join(scratch.store(candidate_ranks.distinct()), "rank")
        .selectExpr("*", "explode(sequence(0, windows - 1)) AS shift")
        .selectExpr(
            "rank",
            "lead - shift AS lead",
            f"substring(flanks, shift + 1, {sizes.gap}) AS flanks",
            "copies",
            "stretch",
            "place + shift AS place",
        )
        .groupBy("rank", "lead", "flanks")
        .agg(F.sum("copies").alias("copies"), *position_aggs)
        .filter("copies = 1")
        .groupBy("stretch")
        .agg(F.collect_list("place").alias("unique"))
    )


def _find_repeated_spans(
    candidates: DataFrame,
    cores: DataFrame,
    unique_windows: DataFrame,
    sizes: _ByteSizes,
) -> DataFrame:
    """Merge the non-unique windows with a repeated core into each text's ``found`` spans."""

    def merge_windows(batch: pa.RecordBatch) -> list:
        rows, positions, window_counts = from_lists(batch["cores"], "place", "windows")
        packed_starts = (rows << 32) + positions
        rows, positions = from_lists(batch["unique"])
        repeated = np.setdiff1d(
            concat_ranges(packed_starts, packed_starts + window_counts),
            (rows << 32) + positions,
            True,
        )
        rows, positions = np.divmod(repeated, 1 << 32)
        starts = batch["start"].to_numpy()[rows] + positions
        rows, starts, ends = merge_spans(rows, starts, starts + sizes.window)
        return [batch["text_key"].take(rows), starts, ends]

    windows = (
        cores.groupBy("stretch")
        .agg(F.collect_list(F.struct("place", "windows")).alias("cores"))
        .join(unique_windows, "stretch", "left")
        .join(candidates.drop("text"), "stretch")
    )
    spans = map_slices(
        windows,
        merge_windows,
        f"{TEXT_KEY}, start BIGINT, end BIGINT",
        by="cores",
        size=1 << 15,
    )
    return spans.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "end")).alias("found")
    )


def _remove_matched_spans(docs_with_spans: DataFrame, min_bytes: int) -> DataFrame:
    """Remove the ``found`` spans, or the whole text for exact duplicates of ``min_bytes`` or more."""

    def remove_spans(batch: pa.RecordBatch) -> list:
        data, offsets = to_bytes(batch["whole"])
        rows, starts, ends = merge_spans(*from_lists(batch["found"], "start", "end"))
        n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        kept_data = data[
            uncovered_mask(offsets[rows] + starts, offsets[rows] + ends, len(data))
        ]
        removed = to_lists(rows, len(batch), start=starts, end=ends)
        kept_bytes = from_bytes(kept_data, offsets - lengths_to_offsets(n_removed))
        return [np.diff(offsets), n_removed, removed, kept_bytes]

    full_span = "array(struct(0L AS start, bigint(octet_length(whole)) AS end))"
    spans = F.expr(
        f"IF(copies > 1 AND octet_length(whole) >= {min_bytes}, {full_span}, found)"
    )
    schema = """n_bytes BIGINT, n_removed BIGINT,
        removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"""
    prepared = docs_with_spans.withColumn("whole", sanitize_text()).withColumn(
        "found", spans
    )
    return map_slices(
        prepared, remove_spans, schema, keep=docs_with_spans.drop("found").columns
    )

"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. *Verify.* Count sliding word windows across the corpus. Consecutive windows found in multiple
   documents are merged into *passages* as long as all their occurrences continue with the same
   word, so any occurrence of such a window implies an occurrence of the whole passage.
2. *Shard.* Assign each passage to a shard by the anchor of its first window. Only text containing
   that anchor can contain the passage, so each shard receives just those document excerpts. The
   work therefore scales with corpus size, not with corpus size times shard count.
3. *Match.* Each task builds one shard's automaton at a time and streams the excerpts through it.

Fingerprints only generate candidates. A word is removed only after an exact match on the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import ahocorasick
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
    arrow_schema,
    from_lists,
    map_slices,
    merge_spans,
    uncovered_mask,
    concat_ranges,
    positions_to_rows,
    to_lists,
)
from clickmill.llm.fingerprints import PhraseHashes, TokenizedTexts, mix64
from clickmill.llm.frames import (
    TEXT_KEY,
    PassthroughColumns,
    join_to_documents,
    join_lookup_table,
    sanitize_text,
)
from clickmill.sources.scratch import ScratchSpace

# Maximum windows per passage. Longer repeats are split to keep the excerpts short.
_PASSAGE_WINDOWS = 200
# An anchor whose passages exceed this fraction of a shard is split across multiple shards.
_ANCHOR_SHARE = 1 / 16
# Excerpt text to search per shard replica, as a multiple of the shard size.
_SEARCH_FACTOR = 4
_OUTPUT_ROWS = 10_000
_OCCURRENCES_SCHEMA = "stretch BIGINT, start BIGINT, end BIGINT, first_doc_id BIGINT"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_chars: int = 1 << 19
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Matching uses the original text, so the first document keeps each passage. Text repeated only
    within a single document is not removed. Each shard holds about ``shard_chars`` characters of
    passages and needs roughly 100 bytes of memory per character.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces)
    and ``repeats``: the ``start`` and ``end`` word offsets of each removed passage, with the
    ``first_doc_id`` containing it. Passages may overlap; an exact duplicate of an earlier text is
    reported as a single passage.

    Null text has no words. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are excluded from matching entirely.
    """
    if window < 6:
        raise ValueError("The window must be at least six words long")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    sizes = _PhraseSizes(window)
    with ScratchSpace() as scratch:
        docs_with_id = passthrough.rows.filter("doc_id IS NOT NULL")
        candidate_spans = scratch.store(_build_candidate_spans(docs_with_id, sizes))
        passages = scratch.store(_verify_passages(candidate_spans, sizes))
        occurrences = _find_occurrences(
            *_assign_shards(passages, candidate_spans, sizes, shard_chars, scratch)
        )
        repeats = (
            occurrences.join(
                candidate_spans.select("stretch", "text_key", "first_id"), "stretch"
            )
            .filter("first_doc_id < first_id")
            .groupBy("text_key")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, end, first_doc_id))) AS found"
                )
            )
        )
        annotated_docs = join_to_documents(passthrough.rows, repeats)
    return passthrough.restore(
        _remove_matched_words(annotated_docs, window),
        "n_words",
        "n_removed",
        "kept_text",
        "repeats",
    )


class _Windows:
    """Sliding windows and anchors for a text batch. ``anchors`` has each window's first anchor."""

    def __init__(self, texts: pa.Array, size: int, anchor_size: int) -> None:
        self.words = TokenizedTexts(texts)
        self.word_hashes = self.words.hashes()
        self.rows, self.starts = self.words.windows(size)
        fingerprint = PhraseHashes(self.word_hashes)
        self.hashes = fingerprint(self.starts, self.starts + size)
        bigram_hashes = mix64(self.word_hashes[:-1]) ^ self.word_hashes[1:]
        sampled = sample_syncmer_positions(bigram_hashes, size - anchor_size)
        bounds = self.words.bounds
        self.anchor_starts = sampled[
            sampled + anchor_size <= bounds[positions_to_rows(bounds, sampled) + 1]
        ]
        self.anchor_hashes = fingerprint(
            self.anchor_starts, self.anchor_starts + anchor_size
        )
        anchor_indices = np.searchsorted(self.anchor_starts, self.starts)
        self.anchors = self.anchor_hashes[anchor_indices]
        self.opens_anchor = np.diff(anchor_indices, prepend=-1) > 0


@dataclass(frozen=True)
class _PhraseSizes:
    """Window and anchor lengths, in words."""

    window: int

    @property
    def anchor(self) -> int:
        return self.window - self.window * 2 // 5

    def windows_of(self, texts: pa.Array) -> _Windows:
        return _Windows(texts, self.window, self.anchor)


def _build_candidate_spans(docs: DataFrame, sizes: _PhraseSizes) -> DataFrame:
    """Return spans of distinct texts that may contain a repeated window, keyed by ``stretch``."""

    def find_anchors(texts: pa.Array) -> tuple:
        windows = sizes.windows_of(texts)
        rows = positions_to_rows(windows.words.bounds, windows.anchor_starts)
        return (
            rows,
            windows.anchor_starts - windows.words.bounds[rows],
            windows.anchor_hashes,
        )

    def extract_spans(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        rows, starts, ends = find_candidate_spans(
            batch["lone"], words.counts, sizes.anchor, sizes.window
        )
        texts = words.phrases(words.bounds[rows] + starts, words.bounds[rows] + ends)
        return [
            batch["text_key"].take(rows),
            batch["first_id"].take(rows),
            starts,
            texts,
        ]

    schema = f"{TEXT_KEY}, first_id BIGINT, start BIGINT, text STRING"
    candidate_spans = map_slices(
        texts_with_unique_anchors(docs, find_anchors), extract_spans, schema
    )
    return candidate_spans.withColumn("stretch", F.monotonically_increasing_id())


def _verify_passages(candidate_spans: DataFrame, sizes: _PhraseSizes) -> DataFrame:
    """Return each passage shared by multiple documents, extracted from the earliest one."""

    def merge_windows(batch: pa.RecordBatch) -> list:
        windows = sizes.windows_of(batch["text"])
        rows, offsets, same_before, same_after = from_lists(
            batch["recurring"], "place", "same_before", "same_after"
        )
        starts = windows.words.bounds[rows] + offsets
        extends_previous = (
            (np.diff(starts, prepend=-2) == 1) & same_before & np.roll(same_after, 1)
        )
        indices = np.arange(len(starts))
        run_offsets = indices - np.maximum.accumulate(
            np.where(extends_previous, 0, indices)
        )
        first_indices = np.flatnonzero(run_offsets % _PASSAGE_WINDOWS == 0)
        lengths = np.diff(first_indices, append=len(starts)) + sizes.window - 1
        first_windows = np.searchsorted(windows.starts, starts[first_indices])
        return [
            windows.anchors[first_windows],
            windows.hashes[first_windows],
            batch["first_id"].take(rows[first_indices]),
            lengths,
            windows.words.phrases(
                starts[first_indices], starts[first_indices] + lengths
            ),
        ]

    schema = "anchor BIGINT, head BIGINT, first_doc_id BIGINT, words INT, text STRING"
    source_spans = candidate_spans.join(
        _find_repeated_windows(candidate_spans, sizes), "stretch"
    )
    return map_slices(source_spans, merge_windows, schema)


def _find_repeated_windows(
    candidate_spans: DataFrame, sizes: _PhraseSizes
) -> DataFrame:
    """For each span, return the windows that first occur there and recur in a later document.

    ``same_before`` and ``same_after`` indicate whether all occurrences of a window share the same
    preceding word and the same following word, respectively.
    """

    def list_windows(batch: pa.RecordBatch) -> list:
        windows = sizes.windows_of(batch["text"])
        rows, bounds = windows.rows, windows.words.bounds
        starts = windows.starts
        ends = windows.starts + sizes.window
        word_hashes = np.append(windows.word_hashes.view(np.int64), 0)
        return [
            windows.hashes,
            batch["first_id"].take(rows),
            batch["stretch"].take(rows),
            starts - bounds[rows],
            np.where(starts > bounds[rows], word_hashes[starts - 1], 0),
            np.where(ends < bounds[rows + 1], word_hashes[ends], 0),
        ]

    schema = "hash BIGINT, doc_id BIGINT, stretch BIGINT, place INT, before BIGINT, after BIGINT"
    entry = F.struct("first.place", "same_before", "same_after")
    return (
        map_slices(candidate_spans, list_windows, schema)
        .groupBy("hash")
        .agg(
            F.expr("min(struct(doc_id, stretch, place)) AS first"),
            F.expr("max(doc_id) AS last_id"),
            F.expr("min(before) = max(before) AS same_before"),
            F.expr("min(after) = max(after) AS same_after"),
        )
        .filter("first.doc_id < last_id")
        .groupBy("first.stretch")
        .agg(F.sort_array(F.collect_list(entry)).alias("recurring"))
    )


def _assign_shards(
    passages: DataFrame,
    candidate_spans: DataFrame,
    sizes: _PhraseSizes,
    shard_chars: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the passages and the excerpts to search, both keyed by ``shard`` and ``lane``.

    To limit skew, an anchor with many passages is split into ``parts`` by first-window hash. A
    shard with many excerpts is salted by ``lane``, with its passages replicated to every lane.
    """
    total_chars = F.sum(F.length("text"))
    n_shards = math.ceil((passages.select(total_chars).first()[0] or 1) / shard_chars)
    routes = scratch.store(
        passages.groupBy("anchor").agg(
            F.ceil(total_chars / (shard_chars * _ANCHOR_SHARE)).alias("parts"),
            F.max("words").alias("longest"),
        )
    )
    excerpts = scratch.store(
        _extract_excerpts(candidate_spans, routes, sizes, n_shards)
    )
    replica_counts = F.ceil(total_chars / (shard_chars * _SEARCH_FACTOR)).alias("lanes")
    replica_counts = scratch.store(excerpts.groupBy("shard").agg(replica_counts))

    shard = F.expr(f"(pmod(anchor, {n_shards}) + pmod(head, parts)) % {n_shards}")
    passages = join_lookup_table(passages, routes, ["anchor"]).withColumn(
        "shard", shard
    )
    return (
        join_lookup_table(passages, replica_counts, ["shard"]).selectExpr(
            "shard", "explode(sequence(0, lanes - 1)) AS lane", "text", "first_doc_id"
        ),
        join_lookup_table(excerpts, replica_counts, ["shard"]).selectExpr(
            "shard",
            "pmod(xxhash64(stretch, start), lanes) AS lane",
            "text",
            "stretch",
            "start",
        ),
    )


def _extract_excerpts(
    candidate_spans: DataFrame, routes: DataFrame, sizes: _PhraseSizes, n_shards: int
) -> DataFrame:
    """For each shard, return the text excerpts that may contain one of its passages."""

    def list_anchors(batch: pa.RecordBatch) -> list:
        windows = sizes.windows_of(batch["text"])
        first_windows = np.flatnonzero(windows.opens_anchor)
        rows = windows.rows[first_windows]
        starts = windows.starts[first_windows] - windows.words.bounds[rows]
        counts = np.diff(first_windows, append=len(windows.starts))
        return [
            windows.anchors[first_windows],
            batch["stretch"].take(rows),
            starts,
            counts,
        ]

    def slice_excerpts(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["text"])
        fields = ("first", "parts", "longest", "anchor", "count")
        *route_columns, counts = from_lists(batch["routes"], *fields)
        rows, offsets, n_parts, max_lengths, anchors = (
            np.repeat(column, counts) for column in route_columns
        )
        starts = (
            words.bounds[rows] + offsets + concat_ranges(np.zeros_like(counts), counts)
        )
        window_hashes = PhraseHashes(words.hashes())(starts, starts + sizes.window)
        row_shard_keys = (
            rows * n_shards + (anchors % n_shards + window_hashes % n_parts) % n_shards
        )
        ends = np.minimum(starts + max_lengths, words.bounds[rows + 1])
        row_shard_keys, starts, ends = merge_spans(row_shard_keys, starts, ends)
        rows, shard = np.divmod(row_shard_keys, n_shards)
        doc_offsets = batch["start"].to_numpy()[rows] + starts - words.bounds[rows]
        return [
            shard,
            batch["stretch"].take(rows),
            doc_offsets,
            words.phrases(starts, ends),
        ]

    schema = "anchor BIGINT, stretch BIGINT, first INT, count INT"
    span_routes = (
        join_lookup_table(
            map_slices(candidate_spans, list_anchors, schema), routes, ["anchor"]
        )
        .groupBy("stretch")
        .agg(
            F.expr(
                "collect_list(struct(first, count, anchor, parts, longest)) AS routes"
            )
        )
    )
    schema = "shard BIGINT, stretch BIGINT, start BIGINT, text STRING"
    return map_slices(
        candidate_spans.join(span_routes, "stretch"), slice_excerpts, schema
    )


def _find_occurrences(passages: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Find all passage matches in each shard's excerpts, as word offsets within the document."""
    schema = arrow_schema(_OCCURRENCES_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        lanes = groupby(rows, itemgetter(0, 1))
        occurrences = (
            occurrence for _, lane in lanes for occurrence in _search_lane(lane)
        )
        while output_rows := list(islice(occurrences, _OUTPUT_ROWS)):
            yield pa.record_batch(list(zip(*output_rows)), schema=schema)

    # Passages have a null ``stretch``, so they sort before the excerpts in each lane.
    return (
        passages.unionByName(excerpts, allowMissingColumns=True)
        .select("shard", "lane", "text", "first_doc_id", "stretch", "start")
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", "stretch")
        .mapInArrow(search_partition, _OCCURRENCES_SCHEMA)
        .distinct()
    )


def _search_lane(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Build an automaton from a lane's passages, then search its excerpts.

    Text is padded with spaces so matches align with word boundaries.
    """
    automaton = ahocorasick.Automaton()
    for _, _, text, first_doc_id, span_id, word_offset in rows:
        padded = f" {text} "
        if span_id is None:
            automaton.add_word(padded, (text.count(" ") + 1, first_doc_id))
        elif len(automaton):
            if automaton.kind == ahocorasick.TRIE:
                automaton.make_automaton()
            previous_end = 0
            for match_end, (length, first_id) in automaton.iter(padded):
                word_offset += padded.count(" ", previous_end, match_end)
                previous_end = match_end
                yield span_id, word_offset - length, word_offset, first_id


def _remove_matched_words(annotated_docs: DataFrame, window: int) -> DataFrame:
    """Remove the ``found`` passages, and empty later exact duplicates of ``window``+ words."""

    def remove_words(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts(batch["whole"])
        rows, starts, ends, first_ids = from_lists(
            batch["found"], "start", "end", "first_doc_id"
        )
        ends = np.minimum(ends, words.counts[rows])
        is_long_enough = ends - starts >= window
        rows = rows[is_long_enough]
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        repeats = to_lists(
            rows,
            len(batch),
            start=starts,
            end=ends,
            first_doc_id=first_ids[is_long_enough],
        )
        rows, starts, ends = merge_spans(rows, starts, ends)
        row_offsets = words.bounds[rows]
        kept_indices = np.flatnonzero(
            uncovered_mask(row_offsets + starts, row_offsets + ends, words.bounds[-1])
        )
        bounds = np.searchsorted(kept_indices, words.bounds)
        return [
            words.counts,
            words.counts - np.diff(bounds),
            words.join(kept_indices, bounds),
            repeats,
        ]

    full_text_span = (
        "array(struct(0L AS start, length(whole) AS end, first_id AS first_doc_id))"
    )
    matched_spans = F.expr(
        f"IF(doc_id = first_id, found, IF(doc_id > first_id, {full_text_span}, NULL))"
    )
    schema = """n_words BIGINT, n_removed BIGINT, kept_text STRING,
        repeats ARRAY<STRUCT<start: BIGINT, end: BIGINT, first_doc_id: BIGINT>>"""
    prepared = annotated_docs.withColumn("whole", sanitize_text()).withColumn(
        "found", matched_spans
    )
    return map_slices(
        prepared, remove_words, schema, keep=annotated_docs.drop("found").columns
    )

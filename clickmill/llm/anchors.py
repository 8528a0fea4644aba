"""A cheap, lossless prefilter that drops text that cannot be part of a long repeated substring.

An *anchor* is a fixed-length substring that starts at a content-defined position, so all copies of
a window contain the same anchors. An anchor that occurs only once across all distinct texts is
*unique*, and no window containing it can be repeated. The text between unique anchors, usually a
small part of the corpus, forms the *candidate spans* for the exact search. Fingerprint collisions
only make candidate spans longer.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.batches import from_lists, map_slices
from clickmill.llm.frames import TEXT_KEY, distinct_texts, text_key, sanitize_text

AnchorFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sample_syncmer_positions(values: np.ndarray, gap: int) -> np.ndarray:
    """Return the start of each window of ``gap + 1`` values whose minimum is at either end.

    Any ``gap`` consecutive positions include at least one sample, and about two on average. This
    is a string synchronizing set (Kempa and Kociumaka, 2019).
    """
    if len(values) <= gap:
        return np.empty(0, np.int64)
    window_min, width = values, 1
    while width <= gap:
        step = min(width, gap + 1 - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width += step
    return np.flatnonzero((window_min == values[:-gap]) | (window_min == values[gap:]))


def texts_with_unique_anchors(docs: DataFrame, find_anchors: AnchorFinder) -> DataFrame:
    """Return distinct texts with their sorted unique anchor positions in ``lone`` (null if none).

    ``find_anchors`` takes texts and returns the row index, position and fingerprint of each anchor.
    """

    def extract_anchors(batch: pa.RecordBatch) -> list:
        rows, positions, fingerprints = find_anchors(batch["text"])
        return [batch["text_key"].take(rows), positions, fingerprints]

    texts = docs.select(text_key(), sanitize_text().alias("text"))
    anchors = map_slices(
        texts, extract_anchors, f"{TEXT_KEY}, place INT, anchor BIGINT"
    )
    # Collecting unique anchors instead of shared ones avoids a join skewed by frequent anchors.
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.expr(
                "struct(max(text_key.hash) AS hash, max(text_key.crc) AS crc) AS text_key"
            ),
            F.expr("max(place) AS place"),
            F.expr(
                "min(text_key.hash) = max(text_key.hash) AND min(place) = max(place) AS lone"
            ),
        )
        .filter("lone")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list("place")).alias("lone"))
    )
    return distinct_texts(docs).join(unique_anchors, "text_key", "left")


def find_candidate_spans(
    unique_anchors: pa.Array, lengths: np.ndarray, anchor_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows, starts and ends of maximal spans that fit a window and have no unique anchor."""
    anchor_rows, positions = from_lists(unique_anchors)
    text_rows = np.arange(len(lengths))
    list_starts = np.searchsorted(anchor_rows, text_rows)
    list_ends = np.searchsorted(anchor_rows, text_rows, side="right")
    rows = np.insert(anchor_rows, list_starts, text_rows)
    starts = np.insert(positions.astype(np.int64) + 1, list_starts, 0)
    ends = np.insert(positions.astype(np.int64) + anchor_size - 1, list_ends, lengths)
    fits_window = ends - starts >= window_size
    return rows[fits_window], starts[fits_window], ends[fits_window]

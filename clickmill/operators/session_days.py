"""Propagate session state across days so that all days can be labelled in parallel.

Each day is reduced to one row holding the epoch seconds that bound its gaps. Each key's days are
processed in order, in Arrow batches. Idle timeouts divide a batch into independent runs, and a
vectorized search advances all runs from one cap split (a session start forced by the length cap) to
the next. Only the current key's state is carried between batches.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from clickmill.functions.times import DAY
from clickmill.operators.session_rule import STATE, CAP_SPLIT_POINTS, SessionRule
from clickmill.operators.sizing import repartition_by_keys

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The session state after a day's last click.
CLOSING_STATE = "_closing_state"

# The state before a key's first click. The sentinel time makes the first gap exceed any idle limit.
_INITIAL_STATE = {"last_second": -(1 << 62), "session_number": 0, "session_time": 0}
# Seconds per word when a day is encoded as a bitmap.
_WORD_BITS = 64


class _Gaps(NamedTuple):
    """Flattened gaps of sorted days. ``bounds`` holds the days' offsets into the gap arrays."""

    ends: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    begins_history: np.ndarray


class _FoldResult(NamedTuple):
    """Per-day states and totals, plus the gap indices of the cap splits (``strikes``)."""

    opening: np.ndarray
    closing: np.ndarray
    sessions: np.ndarray
    earned: np.ndarray
    strikes: np.ndarray


def propagate_session_state(
    days: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rule: SessionRule,
    tasks: int = 1,
) -> DataFrame:
    """Compute each day's opening ``session_state``, closing state and totals.

    Each row of ``days`` is a full or partial day of the history identified by ``keys``. It holds
    the sorted ``_seconds`` of its clicks and the history's initial state, or null. The totals are
    ``sessions`` started and active time (``earned``) from ``first_second`` onward. ``_strikes``
    holds the epoch seconds of the cap splits. See :func:`repartition_by_keys` for ``tasks``.
    """
    names = [*keys, *order_by]
    limits = [(rule.idle, rule.cap)]
    unit = rule.unit

    def propagate_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, gaps, [fold] in _fold_batches(batches, keys, limits, unit):
            offsets = np.searchsorted(fold.strikes, gaps.bounds).astype(np.int32)
            cap_splits = pa.ListArray.from_arrays(offsets, gaps.ends[fold.strikes])
            first_seconds = gaps.ends[gaps.bounds[:-1]]
            results = [
                *fold.opening,
                *fold.closing,
                fold.sessions,
                fold.earned,
                first_seconds,
                cap_splits,
            ]
            yield pa.record_batch(
                [*batch.select(names).columns, *results], schema.names
            )

    def state_sql(prefix: str) -> str:
        return f"struct({', '.join(f'_{prefix}_{field} AS {field}' for field in _INITIAL_STATE)})"

    sorted_days = _partition_and_sort_days(days, keys, order_by, unit, tasks)
    quoted_cols = [f"`{name}`" for name in names]
    summary_cols = ["sessions", "earned", "first_second"]
    numeric_cols = [
        f"{prefix}_{field}"
        for prefix in ("opening", "closing")
        for field in _INITIAL_STATE
    ] + summary_cols
    schema = sorted_days.selectExpr(
        *quoted_cols,
        *[f"_seconds[0] AS _{name}" for name in numeric_cols],
        f"_seconds AS {CAP_SPLIT_POINTS}",
    ).schema
    return sorted_days.mapInArrow(propagate_state, schema).selectExpr(
        *quoted_cols,
        f"{state_sql('opening')} AS {STATE}",
        f"{state_sql('closing')} AS {CLOSING_STATE}",
        *[f"_{name} AS {name}" for name in summary_cols],
        CAP_SPLIT_POINTS,
    )


def aggregate_by_limits(
    days: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limits: Sequence[tuple[int, int]],
    unit: int,
) -> DataFrame:
    """Return partial sums of ``sessions``, ``cap_splits`` and ``earned`` time per pair of limits.

    See :func:`propagate_session_state` for ``days``, which is shuffled once for all pairs. Each
    pair is an ``idle_limit`` and a ``length_cap``, in multiples of ``unit`` seconds.
    """
    names = ["idle_limit", "length_cap", "sessions", "cap_splits", "earned"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, folds in _fold_batches(batches, keys, limits, unit):
            rows = [
                (*pair, fold.sessions.sum(), len(fold.strikes), fold.earned.sum())
                for pair, fold in zip(limits, folds, strict=True)
            ]
            yield pa.record_batch(list(np.array(rows, np.int64).T), names)

    schema = ", ".join(f"{name} BIGINT" for name in names)
    return _partition_and_sort_days(days, keys, order_by, unit).mapInArrow(
        aggregate_batches, schema
    )


def _partition_and_sort_days(
    days: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    unit: int,
    tasks: int = 1,
) -> DataFrame:
    """Compact each day to at most a few thousand values, then partition by key and sort."""
    summaries = days.selectExpr(
        *[f"`{name}`" for name in (*keys, *order_by)],
        *(_pack_seconds_sql() if unit == 1 else [_boundary_seconds_sql(unit)]),
        *[
            f"nvl({STATE}.{field}, {default}L) AS _{field}"
            for field, default in _INITIAL_STATE.items()
        ],
    )
    return repartition_by_keys(summaries, tasks, keys).sortWithinPartitions(
        *keys, *order_by
    )


def _boundary_seconds_sql(unit: int) -> str:
    """Return SQL that reduces a dense day's ``_seconds`` to the first and last of each unit."""
    prev_unit, next_unit = (
        f"floor(get(_seconds, place {offset}) / {unit})" for offset in ("- 1", "+ 1")
    )
    boundaries = (
        f"filter(_seconds, (second, place) -> nvl({prev_unit} != {next_unit}, true))"
    )
    return f"IF(size(_seconds) > {2 * DAY // unit}, {boundaries}, _seconds) AS _seconds"


def _pack_seconds_sql() -> list[str]:
    """Return SQL that encodes a dense day's ``_seconds`` as a bitmap in ``_words``.

    Used when a cap split can occur at any second. ``_words`` holds flattened (word index, bitmask)
    pairs, with one bit set for each second that has a click.
    """

    def word_sql(index: str) -> str:
        return f"floor(get(_seconds, {index}) / {_WORD_BITS})"

    is_word_start = f"nvl({word_sql('place - 1')} != {word_sql('place')}, true)"
    word_starts = f"filter(sequence(0, size(_seconds) - 1), place -> {is_word_start})"
    bit = f"shiftleft(1L, int(pmod(get(_seconds, place), {_WORD_BITS})))"
    bitmask = f"""aggregate(sequence(head, head + {_WORD_BITS - 1}), 0L,
        (bits, place) -> IF({word_sql("place")} = {word_sql("head")}, bits | {bit}, bits))"""
    words = f"flatten(transform({word_starts}, head -> array({word_sql('head')}, {bitmask})))"
    is_dense = f"size(_seconds) > {2 * DAY // _WORD_BITS}"
    # Leave the unused array empty, because long runs of null arrays are slow to convert to Arrow.
    return [
        f"IF({is_dense}, array(), _seconds) AS _seconds",
        f"IF({is_dense}, {words}, array()) AS _words",
    ]


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield days in order, decoding each bitmap-encoded day to ``_seconds`` in its own batch."""
    for batch in batches:
        start = 0
        for index in np.flatnonzero(pc.list_value_length(batch["_words"]).to_numpy()):
            if start < index:
                yield batch[start:index]
            day, start = batch[index : index + 1], index + 1
            word_indices, bitmasks = day["_words"].flatten().to_numpy().reshape(-1, 2).T
            rows, offsets = np.nonzero(
                bitmasks[:, np.newaxis] >> np.arange(_WORD_BITS) & 1
            )
            seconds = pa.array([word_indices[rows] * _WORD_BITS + offsets])
            yield day.drop_columns("_seconds").append_column("_seconds", seconds)
        if start < len(batch):
            yield batch[start:]


def _fold_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    limits: Sequence[tuple[int, int]],
    unit: int,
) -> Iterator[tuple[pa.RecordBatch, _Gaps, list[_FoldResult]]]:
    """Fold sorted days for each (idle limit, cap) pair, carrying state across batches."""
    prev_key, folds = None, []
    for batch in _unpack_batches(batches) if unit == 1 else batches:
        first_key, last_key = batch.select(keys).take([0, len(batch) - 1]).to_pylist()
        input_states = np.stack(
            [batch[f"_{field}"].to_numpy() for field in _INITIAL_STATE]
        )
        states = np.repeat(input_states[np.newaxis], len(limits), axis=0)
        if first_key == prev_key:
            states[:, :, 0] = [fold.closing[:, -1] for fold in folds]
        gaps = _compute_gaps(batch, keys, states[0, 0], unit)
        folds = [
            _fold_gaps(gaps, state, *pair)
            for state, pair in zip(states, limits, strict=True)
        ]
        prev_key = last_key
        yield batch, gaps, folds


def _compute_gaps(
    batch: pa.RecordBatch, keys: Sequence[str], last_seconds: np.ndarray, unit: int
) -> _Gaps:
    """Compute the gap before each second. A key's first gap is measured from ``last_seconds``."""
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    is_new_key = np.append(True, np.logical_or.reduce(key_changes))
    ends = batch["_seconds"].flatten().to_numpy()
    bounds = np.append(0, np.cumsum(pc.list_value_length(batch["_seconds"]).to_numpy()))
    previous = np.roll(ends, 1)
    previous[bounds[:-1][is_new_key]] = last_seconds[is_new_key]
    return _Gaps(ends, (ends - previous) // unit, bounds, is_new_key)


def _fold_gaps(
    gaps: _Gaps, initial_states: np.ndarray, idle_limit: int, cap: int
) -> _FoldResult:
    """Apply one idle limit and length cap to the gaps, starting each key from ``initial_states``."""
    is_new_key = gaps.begins_history
    first_idx = gaps.bounds[:-1]
    last_idx = gaps.bounds[1:] - 1
    is_start = gaps.lengths > idle_limit
    lengths = np.where(is_start, 0, gaps.lengths)
    elapsed = np.cumsum(np.maximum(lengths, 0))

    # A new or resumed session's origin is the elapsed time its active time is measured from.
    key_starts = first_idx[is_new_key]
    origins = elapsed.copy()
    is_origin = is_start.copy()
    origins[key_starts] -= np.where(
        is_start[key_starts], 0, lengths[key_starts] + initial_states[2, is_new_key]
    )
    is_origin[key_starts] = True
    run_starts = np.flatnonzero(is_origin)
    cap_splits = _strikes(elapsed, run_starts, origins[run_starts], cap)
    is_start[cap_splits] = is_origin[cap_splits] = True
    origins[cap_splits] = elapsed[cap_splits]

    sessions = np.add.reduceat(is_start, first_idx, dtype=np.int64)
    active_time = np.add.reduceat(np.where(is_start, 0, lengths), first_idx)
    cum_sessions = np.cumsum(sessions)
    session_numbers = (
        cum_sessions
        + (initial_states[1] - cum_sessions + sessions)[is_new_key][
            np.cumsum(is_new_key) - 1
        ]
    )
    session_times = (
        elapsed[last_idx] - origins[is_origin][np.cumsum(is_origin)[last_idx] - 1]
    )
    closing = np.stack([gaps.ends[last_idx], session_numbers, session_times])
    opening = np.where(is_new_key, initial_states, np.roll(closing, 1, axis=1))
    return _FoldResult(opening, closing, sessions, active_time, cap_splits)


def _strikes(
    elapsed: np.ndarray, run_starts: np.ndarray, origins: np.ndarray, cap: int
) -> np.ndarray:
    """Return the sorted indices of the cap splits in the runs that begin at ``run_starts``."""
    indices = run_starts
    run_ends = np.append(run_starts[1:], len(elapsed))
    splits = []
    while len(indices):
        indices = np.maximum(
            indices, np.searchsorted(elapsed, origins + cap, side="right")
        )
        in_run = indices < run_ends
        indices = indices[in_run]
        run_ends = run_ends[in_run]
        splits.append(indices)
        indices, origins = indices + 1, elapsed[indices]
    return np.sort(np.concatenate(splits))

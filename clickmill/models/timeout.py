"""A model of within-session and between-session click gaps, for choosing the session timeout.

Following Halfaker et al., "User session identification based on strong regularities in
inter-activity time" (2015), a two-component Gaussian mixture is fitted to the log gaps. A good
timeout lies where the two components are equally likely.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.operators.history import with_gaps
from clickmill.operators.sessions import TIME, USER
from clickmill.sources.scratch import materialize

_RESULT_SCHEMA = """
    component STRING, weight DOUBLE, mean_log DOUBLE, sd_log DOUBLE, gap_count BIGINT,
    log_likelihood DOUBLE"""
_MIN_GAPS = 100
# Without a lower bound, one component would collapse onto a bot's fixed click interval.
_MIN_STDDEV = 0.5
# Even gaps of thousands of years fit into fewer than 3,000 bins of this width.
_BIN_WIDTH = 0.01
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8


class _GaussianMixture(NamedTuple):
    log_likelihood: float
    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray


def fit_gap_mixture(clicks: DataFrame) -> DataFrame:
    """Fit the ``within`` and ``between`` mixture components to all positive click gaps.

    Spark aggregates the gaps into a fine-grained histogram, which is sufficient for fitting, then
    evaluates the log-likelihood on the unbinned gaps. Returns no rows if there are too few gaps.
    """
    gaps = with_gaps(clicks.select(USER, TIME)).filter("gap_seconds > 0")
    gap_counts = materialize(
        gaps.groupBy("gap_seconds").count().selectExpr("ln(gap_seconds) AS x", "count")
    )
    bins = (
        gap_counts.groupBy(F.floor(F.col("x") / _BIN_WIDTH))
        .agg(F.expr("sum(x * count) / sum(count)"), F.sum("count"))
        .collect()
    )
    _, bin_centers, counts = np.array(sorted(bins), dtype=float).reshape(-1, 3).T
    if counts.sum() < _MIN_GAPS:
        return clicks.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    best = _fit_best_mixture(bin_centers, counts / counts.sum())
    components = [
        (
            name,
            float(best.weights[idx]),
            float(best.means[idx]),
            float(best.deviations[idx]),
        )
        for name, idx in zip(("within", "between"), np.argsort(best.means))
    ]
    density = sum(
        _weighted_normal_pdf(F.col("x"), *parameters) for _, *parameters in components
    )
    fit_stats = gap_counts.agg(
        F.sum("count").alias("gap_count"),
        (F.sum(F.ln(density) * F.col("count")) / F.sum("count")).alias(
            "log_likelihood"
        ),
    )
    rows = F.array([F.struct(*map(F.lit, component)) for component in components])
    return fit_stats.select(
        F.inline(rows).alias("component", "weight", "mean_log", "sd_log"), "*"
    )


def _weighted_normal_pdf(
    x: Column, weight: float, mean: float, stddev: float
) -> Column:
    scale = weight / (stddev * float(np.sqrt(2 * np.pi)))
    return F.exp(((x - mean) / stddev) ** 2 * -0.5) * scale


def _fit_best_mixture(
    bin_centers: np.ndarray, bin_weights: np.ndarray
) -> _GaussianMixture:
    """Return the best EM fit over initializations that split the range or isolate a narrow band."""
    pivots = np.linspace(bin_centers[0], bin_centers[-1], 16)
    initial_masks = [bin_centers <= pivot for pivot in pivots]
    initial_masks += [np.abs(bin_centers - pivot) <= _MIN_STDDEV for pivot in pivots]
    return max(
        (_fit_em(bin_centers, bin_weights, mask) for mask in initial_masks),
        key=lambda fit: fit.log_likelihood,
    )


def _fit_em(
    bin_centers: np.ndarray, bin_weights: np.ndarray, initial_mask: np.ndarray
) -> _GaussianMixture:
    """Run expectation-maximization on weighted bins; ``initial_mask`` seeds the first component."""
    responsibilities = np.stack([initial_mask, ~initial_mask]).astype(float)
    prev_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        mass = responsibilities.clip(1e-12) * bin_weights
        component_mass = mass.sum(axis=1)
        means = mass @ bin_centers / component_mass
        squared_diffs = (bin_centers - means[:, None]) ** 2
        stddevs = np.sqrt((mass * squared_diffs).sum(axis=1) / component_mass).clip(
            _MIN_STDDEV
        )
        weights = component_mass / component_mass.sum()
        log_scales = np.log(weights / (stddevs * np.sqrt(2 * np.pi)))
        log_joint = log_scales[:, None] - squared_diffs / (2 * stddevs[:, None] ** 2)
        log_density = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_density)
        log_likelihood = log_density @ bin_weights
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
    return _GaussianMixture(log_likelihood, weights, means, stddevs)

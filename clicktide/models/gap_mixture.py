"""Separate within-session from between-session pauses to help choose the session gap.

A two-component Gaussian mixture is fitted to the log pause durations. Spark aggregates the pauses
into a fixed number of narrow bins (about 18,000), each with a count, sum and sum of squares.
Expectation maximisation (EM) then iterates on these statistics instead of the raw events.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.journeys import with_next_event
from clicktide.settings import DAY_MS

MIN_STDDEV = 0.1

_SCHEMA = "component string, gap_count bigint, weight double, log_mean double, log_stddev double"
_BINS_PER_LOG_UNIT = 1_000
_INITIAL_QUANTILES = (0.1, 0.5, 0.9)
_TOLERANCE = 1e-9


class Mixture(NamedTuple):
    """Per-component parameters and mean log-likelihood of a fitted Gaussian mixture."""

    weights: np.ndarray
    means: np.ndarray
    stddevs: np.ndarray
    log_likelihood: float


def fit_gap_mixture(events: DataFrame, max_pause_ms: int = DAY_MS) -> DataFrame:
    """Fit the mixture and return its ``short`` and ``long`` components.

    The result is empty if there are fewer than two distinct pause durations.
    """
    log_pause = F.log("pause_ms")
    bins = (
        with_next_event(events)
        .where(F.col("pause_ms").between(1, max_pause_ms))
        .groupBy(F.floor(log_pause * _BINS_PER_LOG_UNIT).alias("bin"))
        .agg(
            F.count("*").alias("count"),
            F.sum(log_pause).alias("sum"),
            F.sum(log_pause * log_pause).alias("squares"),
            (F.min("pause_ms") < F.max("pause_ms")).alias("varies"),
        )
        .toArrow()
        .sort_by("bin")
    )
    if bins.num_rows <= 1 and not any(bins["varies"].to_pylist()):
        return events.sparkSession.createDataFrame([], _SCHEMA)

    bin_stats = np.array(
        [bins[name].to_numpy() for name in ("count", "sum", "squares")], float
    )
    fits = [
        _run_em(bin_stats, _init_responsibilities(bin_stats[0], quantile))
        for quantile in _INITIAL_QUANTILES
    ]
    best_fit = max(fits, key=lambda fit: fit.log_likelihood)
    component_order = best_fit.means.argsort()
    components = {
        "component": ["short", "long"],
        "gap_count": [int(bin_stats[0].sum())] * 2,
        "weight": best_fit.weights[component_order],
        "log_mean": best_fit.means[component_order],
        "log_stddev": best_fit.stddevs[component_order],
    }
    return events.sparkSession.createDataFrame(pa.table(components), _SCHEMA)


def _init_responsibilities(counts: np.ndarray, quantile: float) -> np.ndarray:
    """Initialise component responsibilities by splitting the pauses at ``quantile``."""
    preceding_counts = np.cumsum(counts) - counts
    short_probs = np.where(preceding_counts < quantile * counts.sum(), 0.99, 0.01)
    short_probs[-1] = 0.01
    return np.array([short_probs, 1 - short_probs])


def _run_em(bin_stats: np.ndarray, responsibilities: np.ndarray) -> Mixture:
    """Run expectation maximisation on per-bin statistics until the likelihood stops improving."""
    counts, sums, sums_of_squares = bin_stats
    prev_log_likelihood = -np.inf
    while True:
        weighted_counts, weighted_sums, weighted_squares = (
            bin_stats @ responsibilities.T
        )
        weights = weighted_counts / counts.sum()
        means = weighted_sums / weighted_counts
        variances = np.maximum(
            weighted_squares / weighted_counts - means**2, MIN_STDDEV**2
        )

        mean_sq_distances = (
            sums_of_squares - 2 * np.outer(means, sums)
        ) / counts + means[:, None] ** 2
        log_scale = np.log(weights) - np.log(2 * np.pi * variances) / 2
        log_joint = log_scale[:, None] - mean_sq_distances / (2 * variances[:, None])
        log_density = np.logaddexp(*log_joint)
        log_likelihood = float(np.average(log_density, weights=counts))
        if not log_likelihood - prev_log_likelihood > _TOLERANCE:
            return Mixture(weights, means, np.sqrt(variances), log_likelihood)
        prev_log_likelihood = log_likelihood
        responsibilities = np.exp(log_joint - log_density)

"""Univariate linear and logistic regression with bootstrap confidence bands.

All trends and their resamples are fitted together in shared passes over the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
    when,
)

from hashmark.conventions import TOLERANCE
from hashmark.functions.numeric import zero_if_tiny
from hashmark.operators.relational import explode_records, build_struct
from hashmark.session import register_module_by_value, create_small_dataframe
from hashmark.stats.bootstrap import BootstrapSamples, resampled
from hashmark.stats.distributions import has_variance

register_module_by_value(__name__)

MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so the error left after a step this small is far below the tolerance.
CONVERGENCE_TOLERANCE = 1e-6


class Trend(NamedTuple):
    """A regression of `response` on `predictor`, over rows that match `where` and have both values non-null."""

    predictor: str
    response: str
    where: Column | bool = True


def fit_linear_trends(df: DataFrame, trends: Sequence[Trend]) -> DataFrame:
    """Fit a least-squares line per trend. Estimates are null if the predictor is constant."""
    fits_df = (
        _stack_observations(df, trends)
        .groupBy("series")
        .agg(
            count("*").alias("n"),
            zero_if_tiny(when(has_variance("x"), regr_slope("y", "x"))).alias("slope"),
            zero_if_tiny(when(has_variance("x"), regr_intercept("y", "x"))).alias(
                "intercept"
            ),
            zero_if_tiny(
                when(has_variance("x") & has_variance("y"), regr_r2("y", "x"))
            ).alias("r_squared"),
        )
    )
    trend_rows = [
        (series, trend.predictor, trend.response) for series, trend in enumerate(trends)
    ]
    trends_df = create_small_dataframe(
        df.sparkSession, trend_rows, "series int, predictor string, response string"
    )
    return trends_df.join(fits_df, "series", "left").fillna({"n": 0}).drop("series")


def fit_logistic_trends(df: DataFrame, trends: Sequence[Trend]) -> DataFrame:
    """Fit an unpenalised logistic regression per trend (0/1 response). Estimates are null without class overlap."""
    extents, fit = _fit(df, trends, _fit_logistic, resamples=0, seed=0)
    slopes = fit.slope[:, 0] / extents.spread
    estimates = np.column_stack(
        [fit.intercept[:, 0] - slopes * extents.mean, slopes, fit.log_likelihood[:, 0]]
    )
    results = [
        (
            trend.predictor,
            trend.response,
            int(n),
            *(estimate if has_fit else [None] * 3),
        )
        for trend, n, estimate, has_fit in zip(
            trends, extents.n, estimates.tolist(), fit.exists[:, 0]
        )
    ]
    schema = "predictor string, response string, n bigint, intercept double, slope double, log_likelihood double"
    return create_small_dataframe(df.sparkSession, results, schema)


def compute_confidence_bands(
    df: DataFrame,
    trends: Sequence[Trend],
    logistic: bool = False,
    resamples: int = 1000,
    confidence: float = 0.95,
    grid_size: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Evaluate each trend and its bootstrap percentile band on an evenly spaced grid over the predictor's range.

    Trends and resamples that cannot be fitted are skipped.
    """
    extents, fit = _fit(
        df, trends, _fit_logistic if logistic else _fit_line, resamples, seed
    )
    results = []
    for series in np.flatnonzero(fit.exists[:, 0]):
        grid = np.linspace(extents.low[series], extents.high[series], grid_size)
        has_fit = fit.exists[series]
        standardised = (grid - extents.mean[series]) / extents.spread[series]
        curves = (
            fit.intercept[series, has_fit, None]
            + fit.slope[series, has_fit, None] * standardised
        )
        fitted, *bootstrap_fits = _sigmoid(curves) if logistic else curves
        low, high = np.quantile(
            bootstrap_fits or [fitted],
            [(1 - confidence) / 2, (1 + confidence) / 2],
            axis=0,
        )
        for point, values in enumerate(
            np.column_stack([grid, fitted, low, high]).tolist()
        ):
            results.append(
                (trends[series].predictor, trends[series].response, point, *values)
            )
    schema = """predictor string, response string, point int, value double, fitted double,
        band_low double, band_high double"""
    return create_small_dataframe(df.sparkSession, results, schema)


class _PredictorStats(NamedTuple):
    """The predictor's count, minimum, maximum, mean and standard deviation, each an array indexed by series."""

    n: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


@dataclass(frozen=True)
class _Fit:
    """Coefficients for the standardised predictor, each with shape (series, sample)."""

    exists: np.ndarray
    intercept: np.ndarray
    slope: np.ndarray
    log_likelihood: np.ndarray | None = None


def _stack_observations(df: DataFrame, trends: Sequence[Trend]) -> DataFrame:
    stacked = explode_records(
        build_struct(
            series=series,
            x=col(x).cast("double"),
            y=col(y).cast("double"),
            included=condition,
        )
        for series, (x, y, condition) in enumerate(trends)
    )
    return df.select(stacked).filter("included").drop("included").dropna()


def _fit(
    df: DataFrame,
    trends: Sequence[Trend],
    fit_fn: Callable[[BootstrapSamples, _PredictorStats], _Fit],
    resamples: int,
    seed: int,
) -> tuple[_PredictorStats, _Fit]:
    observations = _stack_observations(df, trends)
    stats_df = observations.groupBy("series").agg(
        count("*"), F.min("x"), F.max("x"), avg("x"), stddev_pop("x")
    )
    stats_matrix = np.zeros((len(_PredictorStats._fields), len(trends)))
    for series, *statistics in stats_df.collect():
        stats_matrix[:, series] = statistics
    extents = _PredictorStats(
        *stats_matrix[:-1], spread=np.maximum(stats_matrix[-1], TOLERANCE)
    )
    with resampled(observations, len(trends), resamples, seed) as samples:
        return extents, fit_fn(samples, extents)


def _fit_line(samples: BootstrapSamples, extents: _PredictorStats) -> _Fit:
    mean, stddev = extents.mean, extents.spread

    def compute_moments(series: int, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        z = (x - mean[series]) / stddev[series]
        return [y, y * z, np.ones_like(z), z, z * z]

    max_x, neg_min_x = samples.maxima(lambda _series, x, _y: [x, -x], 2)
    is_solvable = max_x + neg_min_x >= TOLERANCE
    return _Fit(
        is_solvable,
        *_solve_symmetric_2x2(samples.sums(compute_moments, 5), is_solvable)
    )


def _fit_logistic(samples: BootstrapSamples, extents: _PredictorStats) -> _Fit:
    """Fit by Newton's method with step halving. Reject fits that do not converge, as with a nearly flat likelihood."""
    mean = extents.mean
    stddev = extents.spread
    is_solvable = _classes_overlap(samples)
    coefs, step = np.zeros((2, 2, *is_solvable.shape))
    best_log_likelihood = np.full(is_solvable.shape, -np.inf)

    def compute_newton_terms(
        series: int, x: np.ndarray, y: np.ndarray
    ) -> list[np.ndarray]:
        z = (x - mean[series]) / stddev[series]
        intercept, slope = coefs[:, series] + step[:, series]
        margin = intercept + slope * z
        softplus = np.logaddexp(0, margin)
        probability = np.exp(margin - softplus)
        residual = y - probability
        hessian = probability * (1 - probability)
        return [
            y * margin - softplus,
            residual,
            residual * z,
            hessian,
            hessian * z,
            hessian * z * z,
        ]

    for _ in range(MAX_NEWTON_STEPS):
        log_likelihood, *system = samples.sums(compute_newton_terms, 6)
        improved = log_likelihood >= best_log_likelihood - TOLERANCE * np.abs(
            log_likelihood
        )
        coefs, best_log_likelihood = coefs + improved * step, np.where(
            improved, log_likelihood, best_log_likelihood
        )
        step = np.where(improved, _solve_symmetric_2x2(system, is_solvable), step / 2)
        converged = np.all(
            np.abs(step) <= CONVERGENCE_TOLERANCE * (1 + np.abs(coefs)), axis=0
        )
        if converged.all():
            break
    return _Fit(is_solvable & converged, *(coefs + step), best_log_likelihood)


def _classes_overlap(samples: BootstrapSamples) -> np.ndarray:
    """Check that each class's maximum exceeds the other's minimum; otherwise the likelihood has no finite maximum."""

    def compute_bound_terms(
        _series: int, x: np.ndarray, y: np.ndarray
    ) -> list[np.ndarray]:
        return [
            np.where(y == label, signed_x, -np.inf)
            for label in (0, 1)
            for signed_x in (x, -x)
        ]

    max_0, neg_min_0, max_1, neg_min_1 = samples.maxima(compute_bound_terms, 4)
    return np.minimum(max_0 + neg_min_1, max_1 + neg_min_0) >= TOLERANCE


def _solve_symmetric_2x2(
    system: Sequence[np.ndarray], is_solvable: np.ndarray
) -> np.ndarray:
    """Solve a batch of symmetric 2 x 2 systems, returning zeros for those that are singular or masked out.

    `system` holds the right-hand side followed by the upper triangle of the matrix.
    """
    rhs_0, rhs_1, a, b, d = system
    determinant = a * d - b * b
    divisor = np.where(is_solvable & (determinant > 0), determinant, np.inf)
    return np.array([d * rhs_0 - b * rhs_1, a * rhs_1 - b * rhs_0]) / divisor


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))

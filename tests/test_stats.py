"""Tests for distributions on degenerate input, and for trends and confidence bands against NumPy references."""

import numpy as np
import pyarrow as pa
import pytest
from hashmark.session import create_small_dataframe
from hashmark.stats import distributions
from hashmark.stats.trends import (
    Trend,
    fit_linear_trends,
    fit_logistic_trends,
    compute_confidence_bands,
)
from tests import brute_force
from tests.support import assert_same_rows, run_sql


def with_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def test_degenerate_distributions(spark):
    values = [(2.0, 1.0, None), (2.0, 3.0, None), (None, 4.0, None)]
    df = create_small_dataframe(spark, values, "same double, v double, none double")
    bin_counts = distributions.histogram(df, "same", bins=2).orderBy("bin").collect()
    assert bin_counts == [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 2)]
    assert distributions.histogram(df, "none").isEmpty()
    correlations_df = distributions.correlations(df, [("same", "v"), ("v", "none")])
    assert sorted(correlations_df.collect()) == [
        ("same", "v", 2, None),
        ("v", "none", 0, None),
    ]
    trends_df = fit_linear_trends(
        df, [Trend("same", "v"), Trend("v", "same"), Trend("none", "v")]
    )
    fits = [row[2:] for row in sorted(trends_df.collect())]
    assert fits == [(0, None, None, None), (2, None, None, None), (2, 0, 2, None)]

    density_pdf = (
        distributions.density(df, df.columns).orderBy("point").toArrow().to_pandas()
    )
    assert set(density_pdf.feature) == {"v"}
    assert np.trapezoid(density_pdf.density, density_pdf.value) == pytest.approx(
        1, abs=0.005
    )


def test_logistic_trend_requires_overlapping_classes(spark):
    columns = {
        "y": [0, 0, 0, 1, 1, 1],
        "apart": [1, 2, 3, 4, 5, 6],
        "touching": [6, 5, 3, 3, 2, 1],
        "one_class": [None, None, None, 1, 2, 3],
        "barely": [-900, 2, 3.001, 3, 5, 6],
    }
    trends = [Trend(name, "y") for name in list(columns)[1:]]
    df = spark.createDataFrame(pa.table(columns))
    fits = {row.predictor: row for row in fit_logistic_trends(df, trends).collect()}
    assert [name for name, fit in fits.items() if fit.slope is not None] == ["barely"]
    x = np.array(columns["barely"])
    probabilities = np.exp(
        -np.logaddexp(0, -(fits["barely"].intercept + fits["barely"].slope * x))
    )
    assert with_intercept(x).T @ (columns["y"] - probabilities) == pytest.approx(
        [0, 0], abs=1e-7
    )
    bands_df = compute_confidence_bands(df, trends, logistic=True).where(
        "0 <= band_low AND band_low <= band_high AND band_high <= 1"
    )
    assert bands_df.groupBy("predictor").count().collect() == [("barely", 100)]


@pytest.mark.parametrize("logistic", [False, True])
def test_confidence_bands_match_standard_bootstrap_regardless_of_partitioning(
    spark, logistic
):
    rng = np.random.default_rng(4)
    x = np.concatenate([np.full(130, 2.0), rng.gamma(4, 0.6, 270).round(1)])
    y = (
        (rng.random(400) < brute_force.sigmoid(2 - x)) * 1.0
        if logistic
        else x * rng.normal(1, 1, 400)
    )
    grid = with_intercept(np.linspace(x.min(), x.max(), 100))

    def fit_curve(indices):
        if logistic:
            return brute_force.sigmoid(
                grid
                @ brute_force.fit_logistic_weights(
                    with_intercept(x[indices]), y[indices]
                )
            )
        return grid @ np.linalg.lstsq(with_intercept(x[indices]), y[indices])[0]

    low, high = np.percentile(
        [fit_curve(rng.integers(400, size=400)) for _ in range(3000)],
        [2.5, 97.5],
        axis=0,
    )
    df = spark.createDataFrame(pa.table({"x": [*x, None], "y": [*y, 1.0]}))
    bands_df = compute_confidence_bands(df, [Trend("x", "y")], logistic)
    bands_pdf = bands_df.orderBy("point").toArrow().to_pandas()
    assert bands_pdf.fitted.to_numpy() == pytest.approx(fit_curve(np.arange(400)))
    assert np.all(
        np.abs([bands_pdf.band_low - low, bands_pdf.band_high - high])
        < 0.1 * (high - low)
    )
    assert_same_rows(
        compute_confidence_bands(df.repartition(5), [Trend("x", "y")], logistic),
        bands_df,
    )

"""Chart data for the receiver study. Each chart function takes a persisted `receiver_geometry` table."""

from itertools import combinations

from pyspark.sql import DataFrame

from hashmark.plans.models import GEOMETRY_FEATURES, LABEL
from hashmark.plans.receivers import explode_cohorts, cohort_flags
from hashmark.stats import distributions, trends
from hashmark.stats.trends import Trend

EPA_RESPONSES = ["play_epa", "play_comp_air_epa", "play_comp_yac_epa"]
STUDY_FEATURES = ["pass_time", "snap_coord_area", "pass_coord_area", *EPA_RESPONSES]
STUDY_PAIRS = list(combinations(STUDY_FEATURES, 2))
FORMATION_PAIRS = [
    ("snap_y_diff", "pass_coord_area"),
    ("snap_coord_area", "pass_coord_area"),
    ("snap_y_diff", "pass_x_diff"),
]
COMPLETION_TRENDS = [Trend(feature, LABEL) for feature in GEOMETRY_FEATURES]

# Input columns for the cohort and EPA charts, and for the formation and completion charts, respectively.
COHORT_INPUTS = [*STUDY_FEATURES, "receiver_count", "down"]
FORMATION_INPUTS = [*GEOMETRY_FEATURES, "snap_coord_area", LABEL]


def epa_trends() -> list[Trend]:
    """Define trends of each EPA metric on time to throw, and of completed air EPA on hull area (narrow cohort)."""
    pass_time_trends = [Trend("pass_time", response) for response in EPA_RESPONSES]
    return [
        *pass_time_trends,
        Trend("pass_coord_area", "play_comp_air_epa", cohort_flags()["narrow"]),
    ]


def pass_time_histogram(geometry: DataFrame) -> DataFrame:
    """Count passes in 30 equal-width bins of time to throw."""
    return _rename_to_play_count(distributions.histogram(geometry, "pass_time"))


def feature_density(geometry: DataFrame) -> DataFrame:
    """Estimate the densities of time to throw, hull areas and EPA within each cohort."""
    return distributions.density(explode_cohorts(geometry), STUDY_FEATURES, ["cohort"])


def feature_pair_grid(geometry: DataFrame) -> DataFrame:
    """Compute a 2D histogram for every pair of study features, using the same bins for all cohorts."""
    ranges = distributions.compute_value_ranges(geometry, STUDY_FEATURES)
    return _rename_to_play_count(
        distributions.pairwise_histograms(
            explode_cohorts(geometry), STUDY_PAIRS, ["cohort"], ranges=ranges
        )
    )


def feature_correlations(geometry: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the study features within each cohort."""
    return distributions.correlations(
        explode_cohorts(geometry), STUDY_PAIRS, ["cohort"]
    )


def binned_scatter(geometry: DataFrame) -> DataFrame:
    """Compute the mean time to throw per 2D bin for each pair in `FORMATION_PAIRS`."""
    return _rename_to_play_count(
        distributions.pairwise_histograms(
            geometry, FORMATION_PAIRS, means=["pass_time"]
        )
    )


def epa_linear_trends(geometry: DataFrame) -> DataFrame:
    """Fit a linear regression for each trend in `epa_trends`."""
    return trends.fit_linear_trends(geometry, epa_trends())


def epa_trend_bands(geometry: DataFrame) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each linear trend in `epa_trends`."""
    return trends.compute_confidence_bands(geometry, epa_trends())


def completion_logistic_trends(geometry: DataFrame) -> DataFrame:
    """Fit a univariate logistic regression of pass completion on each model feature."""
    return trends.fit_logistic_trends(geometry, COMPLETION_TRENDS).drop("response")


def completion_trend_bands(geometry: DataFrame) -> DataFrame:
    """Compute a 95% bootstrap confidence band for each curve in `completion_logistic_trends`."""
    return trends.compute_confidence_bands(
        geometry, COMPLETION_TRENDS, logistic=True
    ).drop("response")


def _rename_to_play_count(counts: DataFrame) -> DataFrame:
    return counts.withColumnRenamed("count", "play_count")

"""Receiver study job: build receiver geometry, chart data and classifier evaluations from the raw tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from hashmark.conventions import PLAY
from hashmark.ml.harness import (
    compare_models,
    union_holdout_scores,
    build_score_reports,
)
from hashmark.operators.relational import union_all, union_with_source_label
from hashmark.plans import charts
from hashmark.plans.models import (
    GEOMETRY_MODELS,
    LABEL,
    evaluate_geometry_models,
    select_model_plays,
)
from hashmark.plans.receivers import find_route_runners, receiver_geometry
from hashmark.session import run_concurrently, create_small_dataframe
from hashmark.sources.catalog import Database
from hashmark.sources.tables import RawTables

CHART_TABLES = (
    charts.feature_density,
    charts.feature_pair_grid,
    charts.feature_correlations,
    charts.pass_time_histogram,
    charts.binned_scatter,
    charts.completion_logistic_trends,
    charts.completion_trend_bands,
    charts.epa_linear_trends,
    charts.epa_trend_bands,
)


def run_study(tables: RawTables, database: Database) -> DataFrame:
    """Overwrite all study tables and return the written `study_contents` table.

    Tracking data is read only to build `receiver_geometry`; all other outputs derive from that table.
    """
    geometry = database.save(
        "receiver_geometry", receiver_geometry(find_route_runners(tables))
    )

    def write_chart(chart: Callable[[DataFrame], DataFrame]) -> None:
        database.save(chart.__name__, chart(geometry))

    jobs = {"models": partial(_write_models, geometry, database)}
    run_concurrently(
        database.spark,
        jobs | {chart.__name__: partial(write_chart, chart) for chart in CHART_TABLES},
    )
    return database.save("study_contents", _build_contents(database))


def _write_models(geometry: DataFrame, database: Database) -> None:
    evaluations = evaluate_geometry_models(select_model_plays(geometry))
    scores_df = union_with_source_label(
        {name: evaluation.scored for name, evaluation in evaluations.items()}, "model"
    )
    reports = {
        "scores": scores_df.select(
            "model", *PLAY, LABEL, "is_test", "probability", "prediction"
        ),
        "coefficients": evaluations["logistic"].coefficients(),
        "comparison": compare_models(evaluations),
        **build_score_reports(union_holdout_scores(evaluations), ["model"]),
    }
    write_jobs = {
        name: partial(database.save, f"model_{name}", report)
        for name, report in reports.items()
    }
    run_concurrently(database.spark, write_jobs)


def _build_contents(database: Database) -> DataFrame:
    """Return one row per chart and classifier with its output tables, play count and headline metric."""
    format_trend = "{0.response} on {0.predictor}".format
    sections = [
        _build_contents_section(
            database,
            kind="pair plot",
            tables=["feature_correlations", "feature_pair_grid", "feature_density"],
            subjects=["three_plus", "timed"],
            subject=regexp_replace("cohort", r"_\d+$", ""),
            plays=F.sum(when(col("feature_y") == charts.STUDY_FEATURES[1], col("n"))),
            headline=(
                "strongest correlation",
                max_by("correlation", F.abs("correlation")),
            ),
        ),
        _build_contents_section(
            database,
            kind="histogram",
            tables=["pass_time_histogram"],
            subjects=["pass_time"],
            subject=lit("pass_time"),
            plays=F.sum("play_count"),
            headline=(
                "start of the fullest bin",
                max_by("bin_low", struct("play_count", "bin")),
            ),
        ),
        _build_contents_section(
            database,
            kind="scatter",
            tables=["binned_scatter"],
            subjects=[f"{y} on {x}" for x, y in charts.FORMATION_PAIRS],
            subject=concat_ws(" on ", "feature_y", "feature_x"),
            plays=F.sum("play_count"),
            headline=(
                "mean pass_time",
                F.sum(col("mean_pass_time") * col("play_count")) / F.sum("play_count"),
            ),
        ),
        _build_contents_section(
            database,
            kind="logistic trend",
            tables=["completion_logistic_trends", "completion_trend_bands"],
            subjects=list(map(format_trend, charts.COMPLETION_TRENDS)),
            subject=concat_ws(" on ", lit(LABEL), "predictor"),
            plays=F.max("n"),
            headline=("slope", F.max("slope")),
        ),
        _build_contents_section(
            database,
            kind="linear trend",
            tables=["epa_linear_trends", "epa_trend_bands"],
            subjects=list(map(format_trend, charts.epa_trends())),
            subject=concat_ws(" on ", "response", "predictor"),
            plays=F.max("n"),
            headline=("slope", F.max("slope")),
        ),
        _build_contents_section(
            database,
            kind="classifier",
            tables=[
                "model_comparison",
                "model_scores",
                "model_roc_curve",
                "model_precision_recall_curve",
            ],
            subjects=list(GEOMETRY_MODELS),
            subject=col("model"),
            plays=F.max("total_rows"),
            headline=("held-out ROC area", F.max("roc_area")),
        ),
    ]
    return union_all(sections)


def _build_contents_section(
    database: Database,
    kind: str,
    tables: list[str],
    subjects: list[str],
    subject: Column,
    plays: Column,
    headline: tuple[str, Column],
) -> DataFrame:
    """Return one row per entry in `subjects`, with metrics aggregated by `subject` from the first table in `tables`."""
    metric_name, metric_expr = headline
    subject_rows = [(kind, name, ", ".join(tables), metric_name) for name in subjects]
    by_subject = database.table(tables[0]).groupBy(subject.alias("subject"))
    metrics_df = by_subject.agg(plays.alias("plays"), metric_expr.alias("value"))
    return (
        create_small_dataframe(
            database.spark,
            subject_rows,
            "kind string, subject string, tables string, measure string",
        )
        .join(metrics_df, "subject", "left")
        .select(
            "kind",
            "subject",
            "tables",
            zeroifnull("plays").alias("plays"),
            "measure",
            "value",
        )
    )

"""Train a completion classifier once and use it to score later deliveries."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from hashmark.conventions import PLAY
from hashmark.ml.harness import score
from hashmark.plans.models import LABEL, build_model_plays, build_geometry_model_spec
from hashmark.sources.catalog import Database
from hashmark.sources.folders import materialize
from hashmark.sources.tables import RawTables


def train_model(tables: RawTables, path: str, model_name: str = "logistic") -> bool:
    """Fit the scaler and classifier on all model plays and save to a new path. Return False if a class is missing."""
    model = build_geometry_model_spec(model_name).fit(
        materialize(build_model_plays(tables), "model-plays")
    )
    if model is not None:
        model.save(path)
    return model is not None


def score_plays(
    tables: RawTables, model_path: str | None, database: Database
) -> DataFrame:
    """Overwrite `completion_scores` with each model play's predicted probability, or null if no model is given."""
    model = PipelineModel.load(model_path) if model_path else None
    scored_df = score(model, build_model_plays(tables))
    return database.save(
        "completion_scores", scored_df.select(*PLAY, LABEL, "probability")
    )

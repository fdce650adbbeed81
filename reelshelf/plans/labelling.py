"""Jobs that predict missing genres and ratings, and evaluate the models on the most recently added titles."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelshelf.operators import labelling
from reelshelf.sources.store import Store
from reelshelf.sources.versions import Versions, resolve_output
from reelshelf.sources.workspace import scratch

log = logging.getLogger(__name__)


def _publish_predictions(
    examples_df: DataFrame, target: Versions, output_col: str, n_features: int
) -> DataFrame:
    with scratch(examples_df.sparkSession) as persist, target.new() as version:
        predictions_df = version.write(
            "predictions", labelling.predict(persist(examples_df), n_features)
        )
        metrics = version.write(
            "evaluation", labelling.evaluate(predictions_df)
        ).first()
    log.info("Tested %s: %s", output_col, metrics.asDict())
    return predictions_df.selectExpr(
        "show_id", "split", f"predicted AS {output_col}", "confidence"
    )


def suggest_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = labelling.N_FEATURES,
) -> DataFrame:
    """Train a genre classifier on descriptions, and predict a genre for unlabelled and held-out titles."""
    examples_df = labelling.build_genre_examples(Store.read(spark, data_dir))
    return _publish_predictions(
        examples_df,
        resolve_output(spark, out_dir, "genres"),
        "suggested_genre",
        n_features,
    )


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_features: int = labelling.N_FEATURES,
) -> DataFrame:
    """Train a classifier on genres and descriptions, and predict maturity ratings for unrated and held-out titles."""
    examples_df = labelling.build_rating_examples(Store.read(spark, data_dir))
    return _publish_predictions(
        examples_df,
        resolve_output(spark, out_dir, "ratings"),
        "predicted_rating",
        n_features,
    )

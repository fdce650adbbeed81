"""Predict missing genres and ratings with a classifier evaluated on the most recently added titles.

The model is multinomial naive Bayes over hashed tokens: it is fitted in one aggregation, and its size
depends on the number of labels but not on the size of the catalog or its vocabulary.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    concat,
    concat_ws,
    expr,
    lit,
)

from reelshelf.catalog import GENRE, NOT_RATED, UNKNOWN
from reelshelf.functions.formulas import literal, aliased_columns, isin_expr, percent
from reelshelf.functions.text import words
from reelshelf.operators.corpus import with_names
from reelshelf.operators.tfidf import STOP_WORDS
from reelshelf.sources.store import Store

UNRATED = (NOT_RATED, "UR")
N_FEATURES = 2**14
SMOOTHING = 0.01

# Combined weight of a title's genres when predicting its rating, measured in description tokens.
GENRE_WEIGHT = 6


def _build_examples(
    store: Store, tokens: Column, labels_expr: str, unlabelled_split: str
) -> DataFrame:
    """Return ``show_id, tokens, labels, split``, holding out labelled titles of the latest year added as ``test``."""
    last_year = store.titles.agg(F.max("year_added")).scalar()
    split_expr = f"""
        CASE WHEN size(labels) = 0 THEN {literal(unlabelled_split)}
             WHEN year_added = last_year THEN 'test'
             ELSE 'train' END"""
    titles = with_names(store.titles, store, [GENRE])
    examples = titles.withColumns(
        {"tokens": tokens, "labels": expr(labels_expr), "last_year": last_year}
    )
    return examples.select(
        "show_id", "tokens", "labels", *aliased_columns(split=split_expr)
    )


def build_genre_examples(store: Store) -> DataFrame:
    """Build examples with title words, description words and type as tokens, and known genres as labels."""
    tokens = array_append(
        words(concat_ws(" ", "title", "description"), STOP_WORDS),
        expr("'type=' || type"),
    )
    labels_expr = f"array_distinct(array_remove(genres, {literal(UNKNOWN)}))"
    return _build_examples(store, array_distinct(tokens), labels_expr, "unlabelled")


def build_rating_examples(store: Store) -> DataFrame:
    """Build examples with genres and description words as tokens, and the rating as the label."""
    repeat_count = f"int(ceil({GENRE_WEIGHT} / greatest(size(genres), 1)))"
    genre_tokens = expr(
        f"flatten(array_repeat(transform(genres, genre -> 'genre=' || genre), {repeat_count}))"
    )
    tokens = concat(genre_tokens, array_distinct(words("description", STOP_WORDS)))
    return _build_examples(
        store,
        tokens,
        f"if(NOT {isin_expr('rating', UNRATED)}, array(rating), array())",
        "unrated",
    )


def predict(examples: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Fit on the ``train`` split and return a ``predicted`` label and its ``confidence`` for all other examples.

    ``baseline`` is the most common training label. Both labels are null if there are no training examples.
    Tokens are hashed to ``n_features``; more features reduce hash collisions, at 8 bytes per feature per label.
    """
    term_counts = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=n_features
    ).transform(examples)
    # Normalize to unit length so that long descriptions neither dominate training nor make the model overconfident.
    features = Normalizer(inputCol="counts", outputCol="features").transform(
        term_counts
    )
    train_df = features.filter("split = 'train'").selectExpr(
        "features", "explode(labels) AS name"
    )
    inference_df = features.filter("split != 'train'")
    indexer = StringIndexer(inputCol="name", outputCol="label").fit(train_df)
    label_names = indexer.labels
    base_columns = ("show_id", "split", "labels")
    if not label_names:
        return inference_df.select(
            *base_columns,
            *aliased_columns(
                predicted="string(NULL)", confidence="0D", baseline="string(NULL)"
            ),
        )
    scored = (
        NaiveBayes(smoothing=SMOOTHING)
        .fit(indexer.transform(train_df))
        .transform(inference_df)
    )
    predictions = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_names
    ).transform(scored)
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    return predictions.select(
        *base_columns, "predicted", confidence, lit(label_names[0]).alias("baseline")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute model and baseline hit rates: the percentage of test titles whose labels include the prediction."""
    hit_rates = {
        metric: percent(f"count_if(array_contains(labels, {column}))", "count(*)")
        for metric, column in (
            ("hit_pct", "predicted"),
            ("baseline_hit_pct", "baseline"),
        )
    }
    return predictions.filter("split = 'test'").agg(
        *aliased_columns(n_test_titles="count(*)", **hit_rates)
    )

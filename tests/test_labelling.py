from collections import Counter, defaultdict

from reelshelf.operators import labelling
from reelshelf.plans import labelling as jobs
from reelshelf.sources.versions import Versions
from tests.catalogs import build_store, sorted_tuples
from tests.comparing import connect, run_reference_query


def splits(
    data_dir: str, labels: dict[str, set], unlabelled_split: str
) -> dict[str, str]:
    years = dict(
        connect(data_dir).execute("SELECT show_id, year_added FROM titles").fetchall()
    )
    latest_year = max(filter(None, years.values()))
    return {
        show_id: (
            unlabelled_split
            if not labels[show_id]
            else "test" if year == latest_year else "train"
        )
        for show_id, year in years.items()
    }


def compute_holdout_accuracies(
    predictions_df, labels: dict[str, set], split_by_id: dict[str, str]
) -> tuple[float, float]:
    """Return the test-set accuracy, in percent, of the predictions and of the majority-class baseline."""
    rows = sorted_tuples(predictions_df)
    train_label_counts = Counter(
        label
        for show_id, split in split_by_id.items()
        if split == "train"
        for label in labels[show_id]
    )
    assert [row[:2] for row in rows] == sorted(
        item for item in split_by_id.items() if item[1] != "train"
    )
    assert all(
        label in train_label_counts and 0 <= confidence <= 1
        for _, _, label, confidence in rows
    )
    test_hits = [
        (
            label in labels[show_id],
            train_label_counts.most_common(1)[0][0] in labels[show_id],
        )
        for show_id, split, label, _ in rows
        if split == "test"
    ]
    assert len(test_hits) >= 300
    return tuple(100 * sum(hits) / len(test_hits) for hits in zip(*test_hits))


def test_genre_suggestions_meet_holdout_accuracy_threshold(spark, medium_dir, tmp_path):
    genres = defaultdict(set)
    for show_id, genre in run_reference_query(medium_dir, "genre_tags"):
        genres[show_id] |= {genre} - {"Unknown"}
    suggestions_df = jobs.suggest_genres(spark, medium_dir, str(tmp_path))
    accuracies = compute_holdout_accuracies(
        suggestions_df, genres, splits(medium_dir, genres, "unlabelled")
    )
    assert accuracies[0] >= 50
    assert sorted_tuples(
        Versions(spark, str(tmp_path)).current().read("evaluation"),
        "hit_pct",
        "baseline_hit_pct",
    ) == [accuracies]


def test_rating_predictions_beat_majority_class_baseline_on_holdout(spark, medium_dir):
    rating_rows = (
        connect(medium_dir).execute("SELECT show_id, rating FROM titles").fetchall()
    )
    ratings = {
        show_id: {rating} - {None, "NR", "UR"} for show_id, rating in rating_rows
    }
    accuracy, baseline = compute_holdout_accuracies(
        jobs.predict_ratings(spark, medium_dir),
        ratings,
        splits(medium_dir, ratings, "unrated"),
    )
    assert accuracy >= baseline + 10


def test_holdout_labels_do_not_leak_into_training(spark):
    titles = [
        {"year_added": 2019, "description": "ghost attic", "genres": ["Chills"]},
        {
            "year_added": None,
            "description": "wedding cake",
            "genres": ["Romance", "Unknown"],
        },
        {"year_added": 2019, "description": "wedding kiss", "genres": ["Romance"]},
        {"year_added": 2020, "description": "ghost attic", "genres": ["Only In Test"]},
        {"year_added": 2020, "description": None, "genres": ["Unknown"]},
    ]
    predictions_df = labelling.predict(
        labelling.build_genre_examples(build_store(spark, titles))
    )
    assert sorted_tuples(predictions_df, "show_id", "split", "predicted") == [
        ("s4", "test", "Chills"),
        ("s5", "unlabelled", "Romance"),
    ]


def test_predicts_null_without_training_data(spark):
    store = build_store(spark, [{"year_added": 2020, "rating": "R"}, {"rating": "UR"}])
    predictions_df = labelling.predict(labelling.build_rating_examples(store))
    assert sorted_tuples(predictions_df, "split", "predicted", "confidence") == [
        ("test", None, 0.0),
        ("unrated", None, 0.0),
    ]


def test_predicts_only_training_label_without_text_features(spark):
    store = build_store(
        spark, [{"year_added": 2019, "rating": "R"}, {"year_added": 2020}]
    )
    assert sorted_tuples(
        labelling.predict(labelling.build_rating_examples(store)),
        "predicted",
        "confidence",
    ) == [("R", 1.0)]

"""Test batch scoring of boosted trees against MLlib's scoring. All books are synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorIndexer

from shelfspark.ml.features import LABEL
from shelfspark.ml.learners import GRADIENT_BOOSTING
from shelfspark.ml.model import BookModel
from shelfspark.ml.training import Experiment, TrainingSet
from shelfspark.ml.tuning import Hyperparameters, score_param_grid
from shelfspark.schemas import LABELED_BOOKS
from shelfspark.storage import stored


@pytest.fixture(scope="module")
def books(spark):
    records = [
        {
            "row_id": n,
            "author": f"Author {n % 5}" if n % 9 else None,
            "publisher": f"House {n // 100}",
            "page_count": 100 + n * 37 % 61 if n % 6 else None,
            "publish_year": 1990 + n // 15,
            "ol_subjects": f"['topic {n % 3}']" if n % 4 else None,
            LABEL: int(n % 3 == 0 or n % 5 == 0 or n * n % 11 == 4),
        }
        for n in range(400)
    ]
    return stored(
        spark.createDataFrame(records, LABELED_BOOKS.ddl).coalesce(2), "books"
    )


@pytest.fixture(scope="module")
def training(books) -> TrainingSet:
    return TrainingSet.of_books(books.filter("row_id < 300"))


def scores(model, books) -> dict[int, float]:
    return dict(
        model.with_probability(books)
        .select("row_id", "bestseller_probability")
        .collect()
    )


def mllib_scores(model, books) -> dict[int, float]:
    encoded = model.preprocessor.encode(model.features(books, ["row_id"]))
    return {
        row.row_id: row.probability[1]
        for row in model.classifier.transform(encoded).collect()
    }


def test_reloaded_model_scores_identically_without_per_row_vectors(
    spark, books, training, tmp_path, capsys
):
    trained = training.fit(GRADIENT_BOOSTING.tuned(maxIter=5))
    trained.save(spark, str(tmp_path))
    loaded = BookModel.load(spark, str(tmp_path))
    actual = scores(loaded, books)
    assert actual == scores(trained, books)
    assert actual == pytest.approx(mllib_scores(trained, books), abs=1e-14)
    assert scores(loaded, books.filter("row_id < 0")) == {}
    loaded.with_probability(books).explain()
    assert "UDF(" not in capsys.readouterr().out


@pytest.mark.parametrize("depth", [0, 6, 9])
def test_scores_match_mllib_at_any_tree_depth(books, training, depth):
    model = training.fit(GRADIENT_BOOSTING.tuned(maxIter=2, maxDepth=depth))
    assert scores(model, books) == pytest.approx(mllib_scores(model, books), abs=1e-14)


@pytest.mark.parametrize("depths", [[3, 7], [7]])
def test_param_grid_scores_match_individual_model_scores(books, training, depths):
    learner = GRADIENT_BOOSTING.tuned(maxIter=6)
    models = {
        Hyperparameters(depth, 6): training.fit(learner.tuned(maxDepth=depth))
        for depth in depths
    }
    rows = score_param_grid(Experiment.of(books), models).collect()
    for (depth, _), model in models.items():
        grid_scores = {
            row.row_id: row.probability for row in rows if row.max_depth == depth
        }
        assert grid_scores == scores(model, books)


def test_scores_match_mllib_with_categorical_splits(books, training):
    indexer = VectorIndexer(maxCategories=2, inputCol="inputs", outputCol="indexed")
    indexed = indexer.fit(training.encoded).transform(training.encoded)
    encoded = indexed.selectExpr("id", LABEL, "indexed AS inputs")
    model = replace(training, encoded=encoded).fit(GRADIENT_BOOSTING.tuned(maxIter=2))
    assert " in {" in model.classifier.toDebugString
    assert scores(model, books) == mllib_scores(model, books)

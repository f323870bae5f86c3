"""Test batch encoding against the preprocessing pipeline stages. All books are synthetic."""

import json

import pytest
from pyspark.ml import PipelineModel

from shelfspark.ml.features import derive_features
from shelfspark.ml.preprocessing import Preprocessor
from shelfspark.schemas import LABELED_BOOKS
from shelfspark.storage import stored


@pytest.fixture(scope="module")
def features(spark):
    records = [
        {
            "row_id": n,
            "author": f" Authör {n % 70}" if n % 9 else None,
            "publisher": f"House {n // 40}",
            "page_count": 100 + n % 7 if n % 5 else None,
            "publish_year": 2001,
            "ol_edition_count": n if n >= 150 else None,
            "ol_ebook_access": f"code {n // 60}" if n else "Other",
            "ol_subjects": (
                str([f"topic {n % 90}", "ships", " ships"]) if n % 4 else None
            ),
        }
        for n in range(200)
    ]
    books = spark.createDataFrame(records, LABELED_BOOKS.ddl).coalesce(2)
    return stored(derive_features(books, ["row_id"]), "features")


@pytest.fixture(scope="module")
def fitted(features) -> Preprocessor:
    return Preprocessor.fit(features.filter("row_id < 150"))


@pytest.fixture(scope="module")
def expected(fitted, features) -> dict:
    transformed = PipelineModel(fitted.fitted_stages()).transform(features)
    return dict(transformed.select("row_id", "inputs").collect())


def test_sparse_encoding_matches_pipeline_without_joins(
    fitted, features, expected, capsys
):
    encoded = fitted.encode(features)
    assert dict(encoded.collect()) == expected
    encoded.explain()
    assert "Join" not in capsys.readouterr().out


def test_dense_encoding_matches_pipeline_without_joins(
    fitted, features, expected, capsys
):
    encoded = fitted.encode_for_trees(features)
    actual = {row_id: list(inputs.values) for row_id, inputs in encoded.collect()}
    assert actual == {
        row_id: list(inputs.toArray()) for row_id, inputs in expected.items()
    }
    encoded.explain()
    assert "Join" not in capsys.readouterr().out


def test_later_batch_reuses_cached_categories(spark, fitted, features):
    sc = spark.sparkContext
    fitted.encode_for_trees(features)
    sc.setLocalProperty("spark.jobGroup.id", "later-batch")
    try:
        assert len(fitted.encode_for_trees(features).collect()) == 200
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("later-batch")) <= 1


def test_reloaded_preprocessor_encodes_identically_without_joins(
    spark, fitted, features, expected, tmp_path, capsys
):
    metadata = json.loads(json.dumps(fitted.save(spark, str(tmp_path))))
    encoded = Preprocessor.load(spark, str(tmp_path), metadata).encode(features)
    assert dict(encoded.collect()) == expected
    encoded.explain()
    assert "Join" not in capsys.readouterr().out

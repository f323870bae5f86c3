"""Test explaining a model on high-cardinality synthetic data without collecting feature names."""

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import expr

from shelfspark.ml.features import LABEL, derive_features
from shelfspark.ml.model import BookModel
from shelfspark.ml.preprocessing import Preprocessor
from shelfspark.schemas import LABELED_BOOKS
from shelfspark.sources.writers import write_tables
from shelfspark.storage import stored

NUM_CODES = 50_000


@pytest.fixture(scope="module")
def model(spark) -> BookModel:
    column_exprs = {
        "ol_ebook_access": "'code' || id",
        "ol_subjects": "'Ships'",
        "page_count": "100 + id % 3",
        LABEL: "id % 3 = 0",
    }
    dtypes = LABELED_BOOKS.types.items()
    columns = (
        expr(column_exprs.get(name, "NULL")).cast(dtype).alias(name)
        for name, dtype in dtypes
    )
    books_df = stored(spark.range(NUM_CODES).select(*columns), "books")
    features_df = stored(derive_features(books_df, [LABEL]), "features")
    preprocessor = Preprocessor.fit(features_df)
    estimator = LogisticRegression(featuresCol="inputs", labelCol=LABEL, maxIter=2)
    return BookModel(preprocessor, estimator.fit(preprocessor.encode(features_df)))


def test_explain_names_and_ranks_all_coefficients_without_large_collect(
    spark, model, monkeypatch
):
    row_counts, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def spy_collect(df):
        row_counts.append(len(rows := original_collect(df)))
        return rows

    with monkeypatch.context() as patch:
        patch.setattr(df_class, "collect", spy_collect)
        ranked_df = model.explain(spark)
    assert sum(row_counts) < 100

    names = [row.name for row in model.preprocessor.named_inputs().collect()]
    weights = [*model.classifier.coefficients.toArray(), model.classifier.intercept]
    named_weights = zip([*names, "intercept"], weights, strict=True)
    expected = enumerate(
        sorted(named_weights, key=lambda pair: (-abs(pair[1]), pair[0])), start=1
    )
    actual = ranked_df.select("place", "feature", "coefficient").collect()
    assert (
        actual == [(rank, *pair) for rank, pair in expected] and len(actual) > NUM_CODES
    )


def test_each_vector_index_maps_to_its_source_feature(model):
    for index, name in model.preprocessor.named_inputs().collect():
        feature = model.preprocessor.feature_at(index)
        assert name.startswith(feature) or (
            name == "subject_ships" and "subjects" in feature
        )


def test_coefficients_are_written_in_rank_order(spark, model, tmp_path):
    row_count = write_tables(
        spark, {"weights.csv": model.explain(spark)}, str(tmp_path)
    )["weights.csv"]
    part_files = sorted((tmp_path / "weights.csv").glob("part-*"))
    assert pd.concat(map(pd.read_csv, part_files)).place.tolist() == list(
        range(1, row_count + 1)
    )

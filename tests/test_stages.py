"""Tests for preprocessing stages: standalone use, pipeline composition and persistence."""

import json
import math
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql.functions import array, explode, unwrap_udt

from shelfspark.errors import InputError
from shelfspark.ml import stages
from shelfspark.ml.features import derive_features
from shelfspark.ml.preprocessing import Preprocessor, build_preprocessing_stages
from shelfspark.schemas import LABELED_BOOKS
from shelfspark.sources.readers import load
from tests.support import assert_scalable_plan, make_df, physical_plan


def values(df, col_name: str) -> list:
    return [row[col_name] for row in df.collect()]


def test_imputation_and_scaling_use_training_statistics(spark):
    schema = "`a.b` double, same int, never int"
    train_df = make_df(
        spark, schema, ({"a.b": x, "same": 7} for x in (1, 2, 4, 9, None, math.nan))
    )
    test_df = make_df(spark, schema, [{"same": 9, "never": 1}, {"a.b": 8}])
    imputed = (
        stages.MedianFiller(inputCols=train_df.columns).fit(train_df).transform(test_df)
    )
    assert imputed.collect() == [(3, 9, None), (8, 7, None)]
    scaler = stages.Standardizer(inputCols=train_df.columns, outputCols=["x", "y", "z"])
    scaled = scaler.fit(train_df).transform(test_df).select("x", "y", "z").collect()
    assert scaled == [(None, 2, None), (pytest.approx(4 / math.sqrt(9.5)), None, None)]
    with pytest.raises(InputError, match="as many outputCols"):
        scaler.fit(train_df, {scaler.outputCols: ["x"]}).transform(test_df)


def test_rare_category_grouper_breaks_ties_lexicographically(spark):
    def make_names_df(*names):
        return make_df(spark, "name string", ({"name": name} for name in names))

    grouper = stages.RareCategoryGrouper(inputCols=["name"], keep=3, other="Rest")
    model = grouper.fit(make_names_df(" c", "c\xa0", None, " ", "b", "a"))
    grouped = model.transform(make_names_df("a ", "b", "c", "", "new"))
    assert values(grouped, "name") == ["a", "Rest", "c", "Unknown", "Rest"]


def test_pipeline_with_builtin_stages_round_trips_and_exposes_feature_names(
    spark, tmp_path
):
    df = spark.range(40).selectExpr(
        "int(id % 2) AS label",
        "nullif(id, 3) AS pages",
        "int(NULL) AS never",
        "if(id % 2 = 0, 'é', nullif(elt(int(id % 3) + 1, 'Z', 'a', ''), '')) AS code",
        """if(id < 30, "['Cats', ' cats', 'cats', '']", 'Dogs') AS tags""",
    )
    pipeline = Pipeline(
        stages=[
            SQLTransformer(
                statement="SELECT *, array('w') AS words, 5 AS five FROM __THIS__"
            ),
            HashingTF(inputCol="words", outputCol="hashed", numFeatures=1),
            VectorAssembler(inputCols=["five", "five"], outputCol="dense"),
            stages.MedianFiller(inputCols=["pages", "never"]),
            stages.CategoryEncoder(inputCols=["code"], outputCol="one_hot"),
            stages.TopItemsEncoder(inputCol="tags", outputCol="multi_hot", keep=2),
            stages.InputAssembler(
                inputCols=["never", "one_hot", "pages", "hashed", "dense", "multi_hot"],
                outputCol="features",
            ),
            LogisticRegression(maxIter=10),
        ]
    )
    pipeline.save(str(tmp_path / "unfitted"))
    Pipeline.load(str(tmp_path / "unfitted")).fit(df).save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    feature_names = "code_Unknown code_Z code_a code_é pages hashed_0 dense_0 dense_1"
    feature_names += " item_cats item_cats__2"
    assert stages.input_names(loaded_model).collect() == list(
        enumerate(feature_names.split())
    )
    scored = loaded_model.transform(df).collect()
    assert all(row.prediction == row.label for row in scored)
    assert list(scored[3].features.toArray()) == [0, 1, 0, 0, 20, 1, 5, 5, 1, 1]
    assert list(scored[35].features.toArray()) == [1, 0, 0, 0, 35, 1, 5, 5, 0, 0]


def test_pipeline_fitted_on_empty_data_produces_no_features(spark, tiny):
    books = load(spark, tiny, LABELED_BOOKS)
    model = Pipeline(stages=build_preprocessing_stages()).fit(books.limit(0))
    assert stages.input_names(model).isEmpty()
    assert {len(vector) for vector in values(model.transform(books), "inputs")} == {0}


def test_high_cardinality_categories_are_not_inlined_or_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    df = spark.range(1_500_000).selectExpr(
        "id", "format_string('%07d', least(id, 999999)) AS c"
    )
    pipeline_stages = [
        stages.CategoryEncoder(inputCols=["c"], outputCol="flags"),
        stages.InputAssembler(inputCols=["flags"], outputCol="inputs"),
    ]
    encoded = Pipeline(stages=pipeline_stages).fit(df).transform(df)
    assert len(encoded.schema.json()) < 2_000 and "Broadcast" not in physical_plan(
        encoded
    )
    assert_scalable_plan(encoded)
    vectors = encoded.select("id", explode(array(unwrap_udt("inputs"))).alias("vector"))
    is_correct = (
        "vector.size = 1000000 AND vector.indices = array(int(least(id, 999999)))"
    )
    assert vectors.filter(is_correct).count() == 1_500_000


def test_pipeline_stages_match_preprocessor_output(spark, roughened):
    books = load(spark, roughened, LABELED_BOOKS)
    model = Pipeline(stages=build_preprocessing_stages()).fit(books)
    features = derive_features(books, ["row_id"])
    preprocessor = Preprocessor.fit(features)
    assert stages.input_names(model).collect() == preprocessor.named_inputs().collect()
    expected = dict(preprocessor.encode(features).collect())
    for row_id, vector in model.transform(books).select("row_id", "inputs").collect():
        assert vector.squared_distance(expected.pop(row_id)) < 1e-16
    assert not expected


NEW_SESSION_SCORING_SCRIPT = """
import sys
from pyspark.ml import PipelineModel
from shelfspark.session import build_session

pipeline, books, output = sys.argv[1:]
rows = build_session("local[2]").read.parquet(books)
PipelineModel.load(pipeline).transform(rows).write.parquet(output)
"""

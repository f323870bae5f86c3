"""Tests for the dense feature vectors used in tree model scoring. All rows are synthetic."""

from pyspark.ml import Pipeline
from pyspark.ml.linalg import DenseVector, Vectors

from shelfspark.ml import learners, stages
from shelfspark.ml.training import TrainingSet
from shelfspark.schemas import LABELED_BOOKS


def test_dense_vector_matches_sparse_vector(spark):
    def make_input_df(*rows):
        return spark.createDataFrame(rows, ["a", "b", "items", "given", "c"])

    vector = Vectors.sparse(3, [1], [7.0])
    df = make_input_df(
        (0.1, 2, ["z", "x", "y"], vector, -1), (1e300, 0, ["new"], vector, 5)
    )
    pipeline_model = Pipeline(
        stages=[
            stages.TopItemsEncoder(inputCol="items", outputCol="flags"),
            stages.InputAssembler(
                inputCols=["a", "b", "flags", "given", "c"], outputCol="inputs"
            ),
        ]
    ).fit(df)
    encoded = pipeline_model.transform(
        df.union(make_input_df((0.0, 1, ["unseen"], vector, 0)))
    )
    pairs = encoded.select("inputs", pipeline_model.stages[-1].dense_vector()).collect()
    assert len(pairs) == 3 and all(isinstance(dense, DenseVector) for _, dense in pairs)
    assert [list(dense) for _, dense in pairs] == [
        list(sparse.toArray()) for sparse, _ in pairs
    ]


def test_tree_scores_match_for_dense_and_sparse_inputs(spark):
    records = [
        {
            "row_id": n,
            "author": f"Author {n % 5}",
            "page_count": 100 + n % 7,
            "ol_subjects": f"['topic {n % 3}']" if n % 4 else None,
            "is_bestseller": int(n % 3 == 0 or n % 5 == 0),
        }
        for n in range(120)
    ]
    books = spark.createDataFrame(records, LABELED_BOOKS.ddl)
    model = TrainingSet.of_books(books).fit(learners.RANDOM_FOREST.tuned(numTrees=5))
    features = model.features(books, ["row_id"])
    assert isinstance(
        model.preprocessor.encode_for_trees(features).first().inputs, DenseVector
    )
    sparse_predictions = model.classifier.transform(
        model.preprocessor.encode(features)
    ).collect()
    expected = {row.row_id: row.probability[1] for row in sparse_predictions}
    assert dict(model.probabilities(features).collect()) == expected

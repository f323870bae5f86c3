"""Pipeline stages that derive features from raw book records and format user-facing predictions."""

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfspark.defaults import AS_OF_YEAR, THRESHOLD
from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS
from shelfspark.ml.features import FEATURE_COLUMNS, derive_features
from shelfspark.ml.stages.base import Stage, column, declare_param


class BookFeatures(Transformer, Stage):
    """Adds feature columns to book records, replacing existing columns with the same names."""

    asOfYear = declare_param("asOfYear", "the year from which ages are counted")
    leakTerms = declare_param(
        "leakTerms", "subjects that hold one of these terms are removed"
    )
    defaults = {"asOfYear": AS_OF_YEAR, "leakTerms": list(LABEL_LEAKAGE_TERMS)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            column(name) for name in dataset.columns if name not in FEATURE_COLUMNS
        ]
        return derive_features(
            dataset, passthrough_cols, self["asOfYear"], self["leakTerms"]
        )


class BestsellerProbability(Transformer, Stage):
    """Replaces the classifier's output columns with the unrounded ``bestseller_probability``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positive_probability = vector_to_array(col("probability"))[1]
        return dataset.withColumn("bestseller_probability", positive_probability).drop(
            "rawPrediction", "probability", "prediction"
        )


class Answer(Transformer, Stage):
    """Adds user-facing prediction columns, thresholding the probability before it is rounded."""

    threshold = declare_param(
        "threshold", "the probability from which a book is called likely"
    )
    modelName = declare_param("modelName", "the name under which the model answers")
    defaults = {"threshold": THRESHOLD, "modelName": "unknown"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_likely = col("bestseller_probability") >= self["threshold"]
        return dataset.withColumns(
            {
                "bestseller_probability": F.round("bestseller_probability", 4),
                "prediction": is_likely.cast("int"),
                "label": when(is_likely, "likely_bestseller").otherwise(
                    "unlikely_bestseller"
                ),
                "threshold": lit(float(self["threshold"])),
                "model_name": lit(self["modelName"]),
            }
        )

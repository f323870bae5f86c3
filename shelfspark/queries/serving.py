"""Train and cache the model used by the scoring queries.

The model is reused within a Spark application as long as the training table is unchanged, so
submissions, streams and catalogs are all scored by the same model.
"""

from hashlib import sha256
from posixpath import join

from pyspark.sql import SparkSession

from shelfspark import storage
from shelfspark.ml.learners import GRADIENT_BOOSTING
from shelfspark.ml.model import BookModel
from shelfspark.ml.training import Experiment
from shelfspark.schemas import LABELED_BOOKS
from shelfspark.sources.readers import load, table_path


def get_serving_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the directory of the gradient boosting model for ``data_dir``."""
    data_fingerprint = storage.fingerprint(spark, table_path(data_dir, LABELED_BOOKS))
    cache_key = f"{spark.sparkContext.applicationId} {data_fingerprint} {GRADIENT_BOOSTING.settings}"
    version = sha256(cache_key.encode()).hexdigest()
    return join(storage.get_shared_dir(spark), f"serving-model-{version}")


def ensure_serving_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the serving model if it does not exist, and return its directory."""
    model_dir = get_serving_model_dir(spark, data_dir)
    if not BookModel.is_saved(spark, model_dir):
        experiment = Experiment.of(load(spark, data_dir, LABELED_BOOKS))
        experiment.training_set().fit(GRADIENT_BOOSTING).save(spark, model_dir)
    return model_dir

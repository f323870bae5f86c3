"""Models trained on the starter datasets. Each is trained lazily, once per session."""

from functools import lru_cache

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfspark.llm.boosted_trees import BoostedTrees
from shelfspark.llm.extraction import train_extractor
from shelfspark.llm.pii import train_tagger
from shelfspark.llm.pii_tagger import Tagger
from shelfspark.llm.starter import pages, personal_data, urls
from shelfspark.llm.urls import train_url_model


@lru_cache(maxsize=1)
def url_model(spark: SparkSession) -> PipelineModel:
    """Return a classifier that blocks gambling, pharmacy, adult, tracking, fraud and piracy URLs."""
    return train_url_model(_table(spark, urls.generate_labelled_urls(), urls.SCHEMA))


@lru_cache(maxsize=1)
def extractor(spark: SparkSession) -> BoostedTrees:
    """Return a model that separates main content from menus, notices, ads, forms and comments."""
    return train_extractor(_table(spark, pages.generate_labelled_pages(), pages.SCHEMA))


@lru_cache(maxsize=1)
def tagger(spark: SparkSession) -> Tagger:
    """Return a tagger for the kinds of PII in :data:`personal_data.VALUE_TEMPLATES`."""
    return train_tagger(
        _table(spark, personal_data.generate_labelled_lines(), personal_data.SCHEMA)
    )


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Load a few thousand rows into one partition, so training does not depend on cluster size."""
    records = pa.array(rows, to_arrow_type(DataType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records)).coalesce(1)

"""Stages for categorical columns. Values are compared by exact string match."""

from posixpath import join
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    when,
)

from shelfspark.functions.literals import constant
from shelfspark.functions.text import strip_or_default
from shelfspark.ml.stages.base import (
    MultiColumnStage,
    Stage,
    column,
    indicator,
    declare_param,
    with_width_metadata,
)
from shelfspark.ml.vocabulary import Vocabulary
from shelfspark.operators.ranking import most_common, value_counts

OTHER = "Other"
UNKNOWN = "Unknown"


class _GroupingParams(MultiColumnStage):
    keep = declare_param("keep", "how many values of a column keep their name")
    other = declare_param("other", "the category of all other values")
    unknown = declare_param("unknown", "what null and blank values are called")
    defaults = {"keep": 40, "other": OTHER, "unknown": UNKNOWN}


class RareCategoryGrouper(Estimator, _GroupingParams):
    """Learns the most frequent stripped values of each column. Ties go to the smaller value."""

    def _fit(self, dataset: DataFrame) -> "RareCategoryGrouperModel":
        input_df = self.sources(dataset)
        top_values = {name: [] for name in input_df.columns}
        cleaned_df = input_df.select(
            [strip_or_default(name, self["unknown"]).alias(name) for name in top_values]
        )
        for row in sorted(
            most_common(
                value_counts(cleaned_df, cleaned_df.columns), self["keep"]
            ).collect()
        ):
            top_values[row.column_name].append(row.value)
        return self._copyValues(
            RareCategoryGrouperModel(kept=list(top_values.values()))
        )


class RareCategoryGrouperModel(Model, _GroupingParams):
    """Strips each value and replaces it with ``other`` unless it was frequent in training."""

    kept = declare_param("kept", "the values of each column that keep their name")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def group_rare_values(input_col: str, top_values: list[str]) -> Column:
            category = strip_or_default(column(input_col), self["unknown"])
            is_frequent = array_contains(
                constant(top_values, "array<string>"), category
            )
            return when(is_frequent, category).otherwise(self["other"])

        grouped_cols = map(group_rare_values, self["inputCols"], self["kept"])
        return dataset.withColumns(dict(zip(self.targets(), grouped_cols)))


class _EncodingParams(Stage, HasInputCols, HasOutputCol):
    unknown = declare_param("unknown", "the category of null")
    defaults = {"unknown": UNKNOWN}

    def values(self) -> list[Column]:
        """Return each input column cast to string, with nulls replaced by ``unknown``."""
        unknown = lit(self["unknown"])
        return [
            coalesce(column(name).cast("string"), unknown) for name in self["inputCols"]
        ]


class CategoryEncoder(Estimator, _EncodingParams):
    """One-hot encoder that learns each column's distinct values, with no cardinality limit."""

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        return self._copyValues(
            CategoryEncoderModel.of(Vocabulary.fit(dataset, self.values()))
        )


class CategoryEncoderModel(Model, _EncodingParams):
    """Encodes each row as indicators named like ``language_en``. Unseen values are ignored.

    Positions are ordered by input column, then by value in code point order. They are stored in a
    lookup table that is saved with the model and joined to the input.
    """

    sizes = declare_param("sizes", "how many values each column has")
    entries: DataFrame

    @classmethod
    def of(cls, vocabulary: Vocabulary, **settings: Any) -> "CategoryEncoderModel":
        """Create a model from a fitted vocabulary."""
        model = cls(sizes=vocabulary.sizes, **settings)
        model.entries = vocabulary.entries
        return model

    def vocabulary(self) -> Vocabulary:
        """Return the fitted vocabulary."""
        return Vocabulary(self.entries, self["sizes"])

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` of every indicator."""
        col_name = get(constant(self["inputCols"], "array<string>"), "field")
        return self.entries.select(
            "position", concat_ws("_", col_name, "value").alias("name")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = self.values()
        output_col = self["outputCol"]
        position_cols = [f"{self.uid}_{i}" for i in range(len(values))]
        indicators = [
            when(isnotnull(pos), indicator(col(pos), concat(lit(f"{name}_"), value)))
            for name, value, pos in zip(self["inputCols"], values, position_cols)
        ]
        indexed_df = self.vocabulary().with_positions(
            dataset, dict(zip(position_cols, values))
        )
        encoded_df = indexed_df.withColumn(
            output_col, array_compact(array(indicators))
        ).drop(*position_cols)
        return with_width_metadata(encoded_df, output_col, sum(self["sizes"]))

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params and the vocabulary table."""
        return _VocabularyModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved by :meth:`write`."""
        return _VocabularyModelReader(cls)


class _VocabularyModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.vocabulary().save(join(path, "vocabulary"))
        super().saveImpl(path)


class _VocabularyModelReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryEncoderModel:
        model = super().load(path)
        vocabulary = Vocabulary.load(
            self.sparkSession, join(path, "vocabulary"), model["sizes"]
        )
        model.entries = vocabulary.entries
        return model

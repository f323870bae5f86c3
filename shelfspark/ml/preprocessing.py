"""Fit and apply feature preprocessing: imputation, scaling and categorical encoding."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from posixpath import basename, join
from typing import Self

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, sqrt, when, zeroifnull

from shelfspark.defaults import AS_OF_YEAR
from shelfspark.functions.literals import is_one_of, create_literal_df
from shelfspark.functions.subjects import LABEL_LEAKAGE_TERMS
from shelfspark.ml import stages
from shelfspark.ml.batch_encoding import BatchEncoder
from shelfspark.ml.book_stages import BookFeatures
from shelfspark.ml.features import (
    CODE_FEATURES,
    FEATURE_COLUMNS,
    NAME_FEATURES,
    NUMERIC_FEATURES,
    SUBJECT_FEATURE,
)
from shelfspark.ml.stages.assembly import INDICATORS, NUMBER
from shelfspark.ml.stages.categories import OTHER
from shelfspark.ml.stages.items import top_items
from shelfspark.ml.stages.numbers import round_moments
from shelfspark.ml.vocabulary import Vocabulary
from shelfspark.operators.ranking import most_common, value_counts
from shelfspark.operators.statistics import describe_value_counts, tally
from shelfspark.session import run_concurrently, ship_package
from shelfspark.storage import checkpoint_rows, new_unique_dir

TOP_NAME_COUNT = 50
TOP_SUBJECT_COUNT = 75

# Batch encoding time grows with the number of inputs, including zeros. Above this limit,
# categories are encoded with a join and all vectors are sparse.
_MAX_BATCHED_INPUTS = 1_000

_CATEGORICAL_FEATURES = (*NAME_FEATURES, *CODE_FEATURES)
_INDICATOR_COLUMNS = ("category_flags", "subject_flags")

# Parameters for the preprocessing stages.
_GROUPING_PARAMS = {"inputCols": NAME_FEATURES, "keep": TOP_NAME_COUNT}
_SCALING_PARAMS = {"inputCols": NUMERIC_FEATURES}
_ONE_HOT_PARAMS = {"inputCols": _CATEGORICAL_FEATURES, "outputCol": "category_flags"}
_MULTI_HOT_PARAMS = {
    "inputCol": SUBJECT_FEATURE,
    "outputCol": "subject_flags",
    "keep": TOP_SUBJECT_COUNT,
    "prefix": "subject_",
}
_ASSEMBLER_PARAMS = {
    "inputCols": (*NUMERIC_FEATURES, *_INDICATOR_COLUMNS),
    "outputCol": "inputs",
}


def compute_scaling_stats(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's median and its post-imputation mean and standard deviation.

    The median-imputed rows form a second, constant sample, so the combined mean and population
    standard deviation can be derived from the observed rows' statistics without another pass.
    """
    n_observed = col("value_count")
    n_missing = col("missing_count")
    median = col("median")
    n_total = n_observed + n_missing
    delta = median - col("mean")
    sum_sq_within = zeroifnull(F.pow("std", 2)) * (n_observed - 1)
    sum_sq_between = delta * delta * n_observed * n_missing / n_total
    stats_df = describe_value_counts(checkpoint_rows(tally(features, NUMERIC_FEATURES)))
    return stats_df.filter(n_observed > 0).select(
        "feature",
        n_missing,
        median.alias("fill_value"),
        (col("mean") + delta * n_missing / n_total).alias("mean"),
        sqrt((sum_sq_within + sum_sq_between) / n_total).alias("std"),
    )


def subject_vocabulary(features: DataFrame, size: int = TOP_SUBJECT_COUNT) -> DataFrame:
    """Return the most frequent subjects and their feature names, numbering names that collide."""
    top_subjects = top_items(
        features, SUBJECT_FEATURE, size, _MULTI_HOT_PARAMS["prefix"]
    )
    return top_subjects.withColumnsRenamed(
        {"item": "subject", "row_count": "book_count"}
    )


def fit_name_categories(
    features: DataFrame, top_n: int = TOP_NAME_COUNT
) -> dict[str, list[str]]:
    """Return the ``top_n`` publishers and authors, sorted, plus ``Other`` if there are more."""
    categories = {column: set() for column in NAME_FEATURES}
    for row in most_common(value_counts(features, NAME_FEATURES), top_n + 1).collect():
        categories[row.column_name].add(row.value if row.place <= top_n else OTHER)
    return {column: sorted(names) for column, names in categories.items()}


def group_rare_names(
    features: DataFrame, categories: dict[str, list[str]]
) -> DataFrame:
    """Replace publishers and authors not selected by :func:`fit_name_categories` with ``Other``."""
    return features.withColumns(
        {
            column: when(is_one_of(column, categories[column]), col(column)).otherwise(
                OTHER
            )
            for column in NAME_FEATURES
        }
    )


def build_preprocessing_stages(
    as_of_year: int = AS_OF_YEAR, leak_terms: Sequence[str] = LABEL_LEAKAGE_TERMS
) -> list[Estimator | Transformer]:
    """Build the unfitted stages that transform raw book records into a classifier's ``inputs``."""
    return [
        BookFeatures(asOfYear=as_of_year, leakTerms=list(leak_terms)),
        stages.RareCategoryGrouper(**_GROUPING_PARAMS),
        stages.MedianFiller(**_SCALING_PARAMS),
        stages.Standardizer(**_SCALING_PARAMS),
        stages.TopItemsEncoder(**_MULTI_HOT_PARAMS),
        stages.CategoryEncoder(**_ONE_HOT_PARAMS),
        stages.InputAssembler(**_ASSEMBLER_PARAMS),
    ]


@dataclass(frozen=True)
class Preprocessor:
    """The fitted state of :func:`build_preprocessing_stages`, computed concurrently.

    A book's encoding is the same for single-record, batch and streaming input. Only the
    ``categories`` table grows with the data, and it is collected to the driver only when small.
    """

    scaling: dict[str, dict[str, float]]
    names: dict[str, list[str]]
    categories: Vocabulary
    subjects: dict[str, str]

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit on the training features. They are scanned four times, so materialize them first."""

        def fit_categories() -> tuple[dict[str, list[str]], Vocabulary]:
            names = fit_name_categories(features)
            return names, Vocabulary.fit(
                group_rare_names(features, names), _CATEGORICAL_FEATURES
            )

        scaling_rows, (names, categories), subject_rows = run_concurrently(
            features.sparkSession,
            lambda: compute_scaling_stats(features).collect(),
            fit_categories,
            lambda: subject_vocabulary(features).collect(),
            # Spark evaluates in-memory data during planning, and its lambdas are not thread-safe.
            limit=3 if features.inputFiles() else 1,
        )
        scaling = {}
        for row in sorted(
            scaling_rows, key=lambda row: NUMERIC_FEATURES.index(row.feature)
        ):
            mean, std = round_moments(row.mean, row.std)
            scaling[row.feature] = {"fill": row.fill_value, "mean": mean, "std": std}
        subject_feature_names = {
            row.subject: row.feature_name for row in sorted(subject_rows)
        }
        return cls(scaling, names, categories, subject_feature_names)

    def save(self, spark: SparkSession, model_dir: str) -> dict:
        """Write the categories under ``model_dir`` and return the metadata :meth:`load` needs."""
        self.categories.save(
            categories_dir := new_unique_dir(spark, "categories", model_dir)
        )
        vocab_metadata = {
            "folder": basename(categories_dir),
            "sizes": self.categories.sizes,
        }
        fitted_params = {
            name: getattr(self, name) for name in ("scaling", "names", "subjects")
        }
        return fitted_params | {"vocabulary": vocab_metadata}

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, metadata: dict) -> Self:
        """Load from :meth:`save` metadata, or from the legacy format with inline categories."""
        if inline_categories := metadata.get("categories"):
            values = [
                (index, value)
                for index, name in enumerate(_CATEGORICAL_FEATURES)
                for value in inline_categories[name]
            ]
            rows = [
                {"field": f, "value": v, "position": n}
                for n, (f, v) in enumerate(values)
            ]
            entries = create_literal_df(
                spark, rows, "field int, value string, position int"
            )
            categories = Vocabulary(
                entries,
                [len(inline_categories[name]) for name in _CATEGORICAL_FEATURES],
            )
        else:
            vocab_metadata = metadata["vocabulary"]
            categories = Vocabulary.load(
                spark,
                join(model_dir, vocab_metadata["folder"]),
                vocab_metadata["sizes"],
            )
        names = {
            name: (inline_categories or metadata["names"])[name]
            for name in NAME_FEATURES
        }
        return cls(metadata["scaling"], names, categories, metadata["subjects"])

    def fitted_stages(self) -> list[Transformer]:
        """Return the fitted stages that transform derived features into ``inputs``."""
        scaling_stats = list(map(self.scaling.get, NUMERIC_FEATURES))
        moments = [stats and [stats["mean"], stats["std"]] for stats in scaling_stats]
        blocks = [[NUMBER, int(stats is not None)] for stats in scaling_stats]
        blocks += [
            [INDICATORS, sum(self.categories.sizes)],
            [INDICATORS, len(self.subjects)],
        ]
        return [
            stages.RareCategoryGrouperModel(
                kept=list(self.names.values()), **_GROUPING_PARAMS
            ),
            stages.MedianFillerModel(
                medians=[stats and stats["fill"] for stats in scaling_stats],
                **_SCALING_PARAMS,
            ),
            stages.StandardizerModel(moments=moments, **_SCALING_PARAMS),
            stages.TopItemsEncoderModel(
                named=list(self.subjects.items()), **_MULTI_HOT_PARAMS
            ),
            stages.CategoryEncoderModel.of(self.categories, **_ONE_HOT_PARAMS),
            stages.InputAssemblerModel(blocks=blocks, **_ASSEMBLER_PARAMS),
        ]

    def named_inputs(self) -> DataFrame:
        """Return the ``name`` of each ``position`` in ``inputs``, for interpreting model weights."""
        return stages.input_names(PipelineModel(self.fitted_stages()))

    def feature_at(self, position: int) -> str:
        """Return the source feature for a position in the ``inputs`` vector."""
        widths = dict.fromkeys(self.scaling, 1) | dict(
            zip(_CATEGORICAL_FEATURES, self.categories.sizes)
        )
        widths[SUBJECT_FEATURE] = len(self.subjects)
        return list(widths)[bisect_right(list(accumulate(widths.values())), position)]

    def design_matrix(self, features: DataFrame) -> DataFrame:
        """Replace the features with standardized values and the names of active ``indicators``."""
        indicators = concat(*(f"{column}.name" for column in _INDICATOR_COLUMNS)).alias(
            "indicators"
        )
        encoded_df = PipelineModel(self.fitted_stages()[:-1]).transform(features)
        return encoded_df.select(
            *_non_feature_columns(features), *NUMERIC_FEATURES, indicators
        )

    def encode(self, features: DataFrame) -> DataFrame:
        """Replace the features with ``inputs``, the design matrix as a sparse vector column."""
        if encoder := self.batch_encoder:
            return features.select(
                *_non_feature_columns(features), encoder.vector().alias("inputs")
            )
        encoded_df = PipelineModel(self.fitted_stages()).transform(features)
        return encoded_df.select(*_non_feature_columns(features), "inputs")

    def encode_for_trees(self, features: DataFrame) -> DataFrame:
        """Encode like :meth:`encode`, but use dense vectors when the input dimension is small.

        A tree ensemble makes hundreds of index lookups per row, and each lookup in a sparse vector
        requires a search.
        """
        if encoder := self.batch_encoder:
            return features.select(
                *_non_feature_columns(features),
                encoder.vector(dense=True).alias("inputs"),
            )
        return self.encode(features)

    @cached_property
    def batch_encoder(self) -> BatchEncoder | None:
        """The :meth:`fitted_stages` as one executor-side step, or None if there are too many inputs."""
        num_inputs = len(self.scaling) + sum(self.categories.sizes) + len(self.subjects)
        if num_inputs > _MAX_BATCHED_INPUTS:
            return None
        ship_package(self.categories.entries.sparkSession)
        return BatchEncoder(
            {
                name: self.scaling[name]
                for name in NUMERIC_FEATURES
                if name in self.scaling
            },
            dict(zip(_CATEGORICAL_FEATURES, self.categories.values())),
            [subject.encode() for subject in self.subjects],
        )


def _non_feature_columns(features: DataFrame) -> list[str]:
    return [column for column in features.columns if column not in FEATURE_COLUMNS]

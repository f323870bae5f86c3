"""Stages for numeric columns. Both NaN and null are treated as missing.

A column that is entirely missing in training is output as null and contributes no features.
"""

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, nanvl

from shelfspark.ml.stages.base import (
    MultiColumnStage,
    column,
    declare_param,
    with_width_metadata,
)
from shelfspark.operators.statistics import medians

# The last digits of a floating-point sum depend on summation order, which varies by cluster.
_STABLE_DIGITS = 12


def round_moments(mean: float, std: float) -> list[float]:
    """Round the mean and standard deviation for reproducibility, unless the column is constant."""
    return [
        float(f"{stat:.{_STABLE_DIGITS}e}") if std else stat for stat in (mean, std)
    ]


class MedianFiller(Estimator, MultiColumnStage):
    """Computes each column's exact median for imputation. Even counts average the middle pair."""

    def _fit(self, dataset: DataFrame) -> "MedianFillerModel":
        numeric_df = _numbers(self.sources(dataset))
        median_by_col = dict(medians(numeric_df, numeric_df.columns).collect())
        return self._copyValues(
            MedianFillerModel(medians=list(map(median_by_col.get, numeric_df.columns)))
        )


class MedianFillerModel(Model, MultiColumnStage):
    """Imputes missing values with the training medians."""

    medians = declare_param("medians", "each column's median, or None")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _transform_columns(
            self, dataset, "medians", lambda x, median: coalesce(x, lit(median))
        )


class Standardizer(Estimator, MultiColumnStage):
    """Computes each column's mean and population standard deviation."""

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        numeric_df = _numbers(self.sources(dataset))
        # Special-case constant columns: summing doubles may not give an exact mean or zero stddev.
        agg_exprs = (
            f"if(min({c}) = max({c}), array(min({c}), 0D), array(avg({c}), stddev_pop({c})))"
            for c in numeric_df.columns
        )
        moments = [
            None if mean is None else round_moments(mean, std)
            for mean, std in numeric_df.selectExpr(*agg_exprs).first()
        ]
        return self._copyValues(StandardizerModel(moments=moments))


class StandardizerModel(Model, MultiColumnStage):
    """Computes ``(x - mean) / std``. Constant columns are only centered, and nulls stay null."""

    moments = declare_param("moments", "each column's mean and deviation, or None")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def standardize(value: Column, moments: list[float]) -> Column:
            mean, std = moments
            return (value - mean) / (std or 1.0)

        return _transform_columns(self, dataset, "moments", standardize)


def _nan_to_null(name: str) -> Column:
    return nanvl(column(name).cast("double"), lit(None))


def _numbers(df: DataFrame) -> DataFrame:
    return df.select([_nan_to_null(name).alias(name) for name in df.columns])


def _transform_columns(
    model: MultiColumnStage, df: DataFrame, stats_param: str, func: Callable
) -> DataFrame:
    column_specs = list(zip(model["inputCols"], model.targets(), model[stats_param]))
    null_double = lit(None).cast("double")
    df = df.withColumns(
        {
            output_col: (
                null_double if stats is None else func(_nan_to_null(input_col), stats)
            )
            for input_col, output_col, stats in column_specs
        }
    )
    for _, output_col, stats in column_specs:
        if stats is None:
            df = with_width_metadata(df, output_col, 0)
    return df

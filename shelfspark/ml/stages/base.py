"""Shared base classes, persisted params and column helpers for pipeline stages."""

from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from shelfspark.errors import InputError

# Column metadata key for the number of features that the column contributes.
WIDTH_METADATA_KEY = "input_count"


def declare_param(name: str, doc: str) -> Param:
    """Declare a stage param. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def indicator(position: Column, name: Column) -> Column:
    """Build an active binary feature. Encoders emit arrays of these, sorted by ``position``."""
    return struct(position.cast("int").alias("position"), name.alias("name"))


def with_width_metadata(df: DataFrame, name: str, width: int) -> DataFrame:
    """Record a column's feature count in its metadata."""
    annotated = {name: column(name).alias(name, metadata={WIDTH_METADATA_KEY: width})}
    return df.select(
        [annotated[c] if c in annotated else column(c) for c in df.columns]
    )


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose params are passed by keyword and persisted with the stage."""

    defaults: dict[str, Any] = {}

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class MultiColumnStage(Stage, HasInputCols, HasOutputCols):
    """Applies the same transformation to each of ``inputCols``, in place or into ``outputCols``."""

    def sources(self, df: DataFrame) -> DataFrame:
        """Select the input columns, aliased as ``c0``, ``c1`` and so on."""
        return df.select(
            [column(c).alias(f"c{i}") for i, c in enumerate(self["inputCols"])]
        )

    def targets(self) -> list[str]:
        """Return the output column names, which default to the input column names."""
        inputs = self["inputCols"]
        outputs = self["outputCols"] if self.isDefined("outputCols") else inputs
        if len(outputs) != len(inputs):
            raise InputError(
                f"{len(inputs)} inputCols need as many outputCols, not {len(outputs)}"
            )
        return outputs

"""Assemble numeric, indicator and vector columns into one sparse vector, and list feature names.

MLlib's ``VectorAssembler`` stores every feature name in the query plan. Here the plan holds only
each column's width, so its size does not grow with the number of indicators.
"""

from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    raise_error,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfspark.errors import InputError
from shelfspark.ml.stages.base import WIDTH_METADATA_KEY, Stage, column, declare_param

NUMBER = "number"
INDICATORS = "indicators"
VECTOR = "vector"


class InputAssembler(Estimator, Stage, HasInputCols, HasOutputCol):
    """Infers each column's feature count. Only vector columns require reading a row."""

    def _fit(self, dataset: DataFrame) -> "InputAssemblerModel":
        blocks = [
            _infer_block_spec(dataset, dataset.schema[name])
            for name in self["inputCols"]
        ]
        return self._copyValues(InputAssemblerModel(blocks=blocks))


def _infer_block_spec(df: DataFrame, field: StructField) -> list:
    match field.dataType:
        case VectorUDT():
            first_row = df.select(column(field.name).alias("vector")).dropna().first()
            return [VECTOR, len(first_row.vector) if first_row else 0]
        case ArrayType() if WIDTH_METADATA_KEY in field.metadata:
            return [INDICATORS, field.metadata[WIDTH_METADATA_KEY]]
        case ArrayType():
            raise InputError(
                f"the list {field.name} must be encoded before it is assembled"
            )
        case _:
            return [NUMBER, field.metadata.get(WIDTH_METADATA_KEY, 1)]


class InputAssemblerModel(Model, Stage, HasInputCols, HasOutputCol):
    """Adds the feature vector column. A null in a numeric input fails the job."""

    blocks = declare_param("blocks", "each column's kind and number of inputs")

    def size(self) -> int:
        """Return the total number of features."""
        return sum(width for _, width in self["blocks"])

    def layout(self) -> list[tuple[str, str, int, int]]:
        """Return the name, kind, offset and width of each column that contributes features."""
        offsets = accumulate((width for _, width in self["blocks"]), initial=0)
        specs = zip(self["inputCols"], self["blocks"], offsets)
        return [
            (name, kind, offset, width)
            for name, (kind, width), offset in specs
            if width
        ]

    def dense_vector(self) -> Column:
        """Return the same features as a dense vector, which allows constant-time indexing."""
        parts = []
        for kind, blocks in groupby(self.layout(), itemgetter(1)):
            if kind == NUMBER:
                parts.append(array([_to_double(name) for name, *_ in blocks]))
            elif kind == INDICATORS:
                parts += [
                    _densify_indicators(name, width) for name, *_, width in blocks
                ]
            else:
                parts += [vector_to_array(column(name)) for name, *_ in blocks]
        return array_to_vector(concat(array().cast("array<double>"), *parts))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts = []
        for kind, blocks in groupby(self.layout(), itemgetter(1)):
            if kind == NUMBER:
                entries = [
                    (lit(offset), _to_double(name)) for name, _, offset, _ in blocks
                ]
                parts.append([array(*cols) for cols in zip(*entries)])
            else:
                parts += [
                    _sparse_entries(name, kind, offset) for name, _, offset, _ in blocks
                ]
        indices, values = zip((array(), array()), *parts)
        vector = sparse_vector(self.size(), concat(*indices), concat(*values))
        return dataset.withColumn(self["outputCol"], vector)


def _to_double(name: str) -> Column:
    null_error = raise_error(
        f"the input {name} is null; fill it before it is assembled"
    )
    return coalesce(column(name).cast("double"), null_error)


def _densify_indicators(name: str, width: int) -> Column:
    """Expand an indicator column to a dense array by zero-filling between its active indices."""
    indices = column(name)["position"]

    def zeros(previous: Column, following: Column) -> Column:
        return array_repeat(lit(0.0), following - coalesce(previous, lit(-1)) - 1)

    runs = transform(
        indices, lambda x, i: array_append(zeros(get(indices, i - 1), x), 1.0)
    )
    return concat(flatten(runs), zeros(array_max(indices), lit(width)))


def _sparse_entries(name: str, kind: str, offset: int) -> tuple[Column, Column]:
    """Return the indices, shifted by ``offset``, and values of an indicator or vector column."""
    col = column(name)
    if kind == INDICATORS:
        indices = col["position"]
        values = array_repeat(lit(1.0), F.size(col))
    else:
        values = unwrap_udt(col)["values"]
        indices = coalesce(
            unwrap_udt(col)["indices"], transform(values, lambda _, i: i)
        )
    return transform(indices, lambda index: index + offset), values


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    Spark has no built-in function for this, so the vector is parsed from JSON, which is lossless
    and stays within the JVM.
    """
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": indices.cast("array<int>"),
        "values": values.cast("array<double>"),
    }
    udt_struct = struct([value.alias(name) for name, value in fields.items()])
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(udt_struct.alias("vector"))), schema)["vector"]


def input_names(pipeline: PipelineModel) -> DataFrame:
    """Return the ``position`` and ``name`` of each feature of the last assembler, in order."""
    assemblers = [
        stage for stage in pipeline.stages if isinstance(stage, InputAssemblerModel)
    ]
    if not assemblers:
        raise InputError("the chain has no InputAssembler")
    encoders = {
        stage.getOutputCol(): stage
        for stage in pipeline.stages
        if hasattr(stage, "names")
    }
    spark = SparkSession.active()

    def get_names(name: str, kind: str, offset: int, width: int) -> DataFrame:
        if name in encoders:
            names_df = encoders[name].names()
        else:
            name_col = lit(name) if kind == NUMBER else concat_ws("_", lit(name), "id")
            names_df = (
                spark.range(0, width, 1, 1)
                .select("id", name_col)
                .toDF("position", "name")
            )
        return names_df.withColumn("position", (F.col("position") + offset).cast("int"))

    block_dfs = [get_names(*block) for block in assemblers[-1].layout()]
    return reduce(DataFrame.union, block_dfs, get_names("", NUMBER, 0, 0)).orderBy(
        "position"
    )

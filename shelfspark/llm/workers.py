"""Apply Python functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfspark.llm.corpus import text_or_empty
from shelfspark.llm.worker_memory import serving
from shelfspark.session import ship_package

# Limit the text passed per call, since operators need many times their input size in memory.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    spark: SparkSession,
    compute: Callable[[list[str]], Sequence],
    result_type: str,
    column: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` as an Arrow UDF. It takes a list of texts and returns a value for each."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    operator_id = uuid4().hex

    @arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with serving(operator_id):
            for texts in batches:
                for chunk in slice_by_size(
                    pc.binary_length(texts).to_numpy(), slice_bytes
                ):
                    yield pa.array(compute(texts[chunk].to_pylist()), arrow_type)

    return process_batches(text_or_empty(column))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices that each total under ``target_size``, excluding their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``(start, length)`` ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, (starts - np.cumsum(lengths) + lengths)[range_idx] + np.arange(
        len(range_idx)
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    ship_package(spark)

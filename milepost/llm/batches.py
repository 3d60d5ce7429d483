"""Apply vectorised Python functions to a column in chunks of about one megabyte."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.arrays import slice_by_size
from milepost.llm.columns import with_struct_fields

# Bytes of text, or array elements, processed per chunk. This bounds a worker's memory usage.
CHUNK_SIZE = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.Array], Sequence]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    Spark's default is 64 MB, and the executor and the Python worker each hold several copies of a batch per task.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_SIZE * 7 // 8)


def annotate(
    df: DataFrame,
    value: Column,
    make_batch_fn: Callable[[], BatchFunction],
    columns: str,
) -> DataFrame:
    """Add ``columns`` (a DDL schema) computed from ``value``, which must be a non-null string or array column.

    Each task calls ``make_batch_fn`` once. The returned function maps a chunk of values to one sequence per column.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_schema(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for chunk in slice_by_size(_sizes(batch), CHUNK_SIZE):
                results = zip(batch_fn(batch[chunk]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_cast_to_field_type(*result) for result in results], fields=fields
                )

    return with_struct_fields(df, F.arrow_udf(compute, schema)(value))


def _sizes(values: pa.Array) -> np.ndarray:
    return (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values).to_numpy()


def _cast_to_field_type(values: Sequence, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )

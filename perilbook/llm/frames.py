"""Arrow helpers for passing text to Python UDFs in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from perilbook.llm.arrays import slices_by_size

# Approximate number of bytes a task processes at once. A longer text gets its own chunk.
CHUNK_BYTES = 2**19


def chunked_udf_column(
    func: Callable[..., Iterable], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` in chunks as an Arrow UDF. It takes one list per column and returns one value per row.

    The first column must contain non-null bytes or lists, whose lengths determine the chunk boundaries.
    Numeric lists in that column are passed as NumPy arrays.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk_slice in slices_by_size(lengths(batch.field(0)) + 1, CHUNK_BYTES):
            first_column, *other_columns = batch[chunk_slice].flatten()
            values = func(
                list(first_column.to_numpy(False)),
                *(column.to_pylist() for column in other_columns),
            )
            results.append(pa.array(list(values), arrow_type))
        return pa.concat_arrays(results)

    arguments = struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    return arrow_udf(apply_in_chunks, spark_type)(arguments)


def chunks(
    batches: Iterable[pa.RecordBatch], column_name: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold about ``chunk_bytes`` bytes of the given column."""
    for batch in batches:
        for chunk_slice in slices_by_size(lengths(batch[column_name]) + 1, chunk_bytes):
            yield batch[chunk_slice]


def lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each byte string or list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).to_numpy().astype(np.int64)


def flatten_lists(lists: pa.Array) -> np.ndarray:
    """Flatten an Arrow array of numeric lists into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )

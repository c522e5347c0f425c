"""Helpers for applying Arrow kernels to DataFrames and joining lookup tables to a corpus."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, expr, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.words import counts_to_offsets, run_start_mask
from riskloom.sources.tables import materialize_with_count

# Approximate input size per kernel call, which bounds the kernel's working memory.
SLICE_BYTES = 1 << 20
# With a few numeric columns per row, this is a hash table of tens of megabytes.
MOST_BROADCAST_ROWS = 1_000_000
# Config key and default for the size of Arrow batches sent to Python. A task holds several
# off-heap copies of each batch, so Spark's 64 MB default is too large for text data.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = 2 * SLICE_BYTES


def slice_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield array slices of about ``limit`` bytes or list elements each, without splitting values."""
    slice_starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(_value_sizes(values))[:-1] // limit)
    )
    for start, stop in itertools.pairwise([*slice_starts.tolist(), len(values)]):
        yield values[start:stop]


def _value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_value_sizes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def with_kernel_columns(
    rows: DataFrame,
    source: str,
    kernel: Callable[[pa.Array], pa.StructArray],
    fields: str,
) -> DataFrame:
    """Add the columns in ``fields`` by applying a row-wise Arrow kernel to the expression ``source``.

    Only that expression is sent from the JVM to Python. Existing columns with the same names are
    replaced. If ``ARROW_BATCH_BYTES`` is unset in the session, it is set to this module's default.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_BYTES, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_BYTES, DEFAULT_ARROW_BATCH_BYTES)
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slice_by_size(batch):
                yield kernel(values).cast(arrow_type)
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Use a generator so the UDF runs once; Catalyst would duplicate a projection in downstream filters.
    kernel_columns = inline(array(arrow_udf(compute, schema)(expr(source))))
    return rows.drop(*schema.names).select("*", kernel_columns)


def save_lookup_table_with_count(keys: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialise and count a narrow lookup table for joining with text or other wide rows.

    If the row count is small enough, add a broadcast hint to avoid shuffling the other side.
    """
    lookup_df, count = materialize_with_count(keys, name)
    return broadcast(lookup_df) if count <= MOST_BROADCAST_ROWS else lookup_df, count


def save_lookup_table(keys: DataFrame, name: str) -> DataFrame:
    """Call :func:`save_lookup_table_with_count` and return only the DataFrame."""
    return save_lookup_table_with_count(keys, name)[0]

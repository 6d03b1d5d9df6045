"""Helpers for running Python code over Arrow batches with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 20


def _iter_slices(batches: Iterable[pa.Array | pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        slice_rows = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), slice_rows):
            yield batch.slice(start, slice_rows).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows from Arrow batches, converting about 1 MB to Python objects at a time."""
    for rows in _iter_slices(batches):
        yield from rows


def map_values(
    column: Column, function: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply ``function`` to each value of a column. It should return structs as tuples.

    Results are yielded after about 1 MB of input, so they can be much larger than the input.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_slices(batches):
            yield pa.array([function(value) for value in values], arrow_type)

    return arrow_udf(map_batches, spark_type)(column)

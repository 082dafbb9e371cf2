"""Fixed-size aggregations over numeric columns represented as a distributed matrix."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]
_BLOCK_SCHEMA = "block binary"
_CELLS_PER_ROW = 16


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors need
    NumPy and Arrow but do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


pickle_module_by_value(__name__)


def _pack(block: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [block.tobytes()]})


def _unpack(batches: Batches, width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed in batch.column(0):
            yield np.frombuffer(packed.as_py()).reshape(-1, width)


def _as_blocks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert non-null numeric columns to dense row blocks, one per Arrow batch."""

    def stack_columns(batches: Batches) -> Batches:
        for batch in batches:
            yield _pack(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )

    return rows.selectExpr(*(f"double(`{name}`)" for name in columns)).mapInArrow(
        stack_columns, _BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class RowBlocks:
    """A matrix with ``width`` columns, stored on the executors as dense row blocks."""

    blocks: DataFrame
    width: int

    def sum(
        self, block_fn: Callable[[np.ndarray], np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Sum ``block_fn(block)``, an array of the given shape, over all blocks.

        Each task computes a partial sum and Spark aggregates these element-wise, so the driver
        collects only one array's worth of data regardless of the row or partition count.
        """
        width, size = self.width, math.prod(shape)
        # Spread the elements over a few columns, which Spark sums faster than one long column.
        height = math.ceil(size / _CELLS_PER_ROW)
        value_cols = [f"c{i}" for i in range(_CELLS_PER_ROW)]

        def sum_partition(batches: Batches) -> Batches:
            total = np.zeros(height * len(value_cols))
            for block in _unpack(batches, width):
                total[:size] += block_fn(block).ravel()
            yield pa.record_batch(
                [np.arange(height), *total.reshape(-1, height)], ["row", *value_cols]
            )

        schema = ", ".join(["row bigint", *(f"{name} double" for name in value_cols)])
        sums = (
            self.blocks.mapInArrow(sum_partition, schema)
            .groupBy("row")
            .sum(*value_cols)
            .toArrow()
        )
        result = np.zeros((len(value_cols), height))
        result[:, sums["row"].to_numpy()] = [
            column.to_numpy() for column in sums.columns[1:]
        ]
        return result.ravel()[:size].reshape(shape)


@contextmanager
def row_blocks(rows: DataFrame, columns: Sequence[str]) -> Iterator[RowBlocks]:
    """Pack columns into row blocks and cache them for repeated passes.

    ``rows`` should be materialized, since blocks are recomputed from it if an executor is lost.
    """
    blocks = _as_blocks(rows, columns).persist()
    try:
        yield RowBlocks(blocks, len(columns))
    finally:
        blocks.unpersist()


def triangular_factor(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the square R factor of the columns' QR decomposition in one pass (TSQR).

    Least squares on R matches least squares on the full matrix and avoids the precision loss of
    the normal equations. Factorizing stacked R factors gives the R of their combined rows, so
    partial results are merged in a tree reduction.
    """
    width = len(columns)

    def merge_factors(batches: Batches) -> Batches:
        factor = np.zeros((width, width))
        for block in _unpack(batches, width):
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        yield _pack(factor)

    num_reducers = math.isqrt(rows.sparkSession.sparkContext.defaultParallelism)
    partial_factors = _as_blocks(rows, columns).mapInArrow(merge_factors, _BLOCK_SCHEMA)
    merged = (
        partial_factors.repartition(num_reducers)
        .mapInArrow(merge_factors, _BLOCK_SCHEMA)
        .toArrow()
    )
    return next(_unpack(merge_factors(merged.to_batches()), width))

"""Distributed sample sort of one record per corpus symbol, shuffling a few bytes per record.

One Spark row per symbol would cost about fifty bytes, so symbols are stored in *blocks*: rows of
packed integer arrays. Each block sorts its records and range-partitions them at shared splitters.
Spark shuffles matching ranges into a *bucket*, and the ranks computed in each bucket are shuffled
back to the blocks. Every step is deterministic, so any task can be retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.batches import iter_rows
from tallyhouse.llm.substrings.keys import lexical_order

# A block's unpacked arrays, by column name.
Block = dict[str, list[np.ndarray]]
# One array per field, each in the narrowest dtype that fits: block id, offset, then the values.
Records = list[np.ndarray]

_SAMPLES_PER_BUCKET = 32
_BLOCKS_PER_TASK = 4
# Sorted fields are mostly runs and the others are near random, so entropy coding would gain little.
_FAST_LEVEL = -1


@dataclass(frozen=True)
class BlockTable:
    """A table of ``block`` ids and packed arrays, with its approximate symbol count."""

    rows: DataFrame
    n_symbols: int
    block_size: int

    def spread(self, df: DataFrame, key: str) -> GroupedData:
        """Repartition and group a table of similar size by integer key, a few groups per task."""
        n_blocks = self.n_symbols / self.block_size
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = math.ceil(
            max(1, min(n_cores, n_blocks), n_blocks / _BLOCKS_PER_TASK)
        )
        return df.repartitionById(n_partitions, key).groupBy(key)


@dataclass(frozen=True)
class SortSpec:
    """Callbacks that define how records are built, sorted and ranked.

    Attributes:
        select: returns the offsets in a block that produce a record.
        describe: returns the record values at the given offsets of a block.
        order: returns the indexes that sort the records. The sort must be stable.
        grade: returns non-decreasing ranks from 0 for sorted records, with -1 for unranked ones.
    """

    select: Callable[[Block], np.ndarray]
    describe: Callable[[Block, np.ndarray], Sequence[np.ndarray]]
    order: Callable[[Records], np.ndarray]
    grade: Callable[[Records], np.ndarray]

    def records(self, block_id: int, block: Block, offsets: np.ndarray) -> Records:
        block_ids = np.full(len(offsets), block_id, np.min_scalar_type(block_id))
        return [block_ids, offsets.astype(np.uint32), *self.describe(block, offsets)]


def sort_and_rank(blocks: BlockTable, spec: SortSpec) -> DataFrame:
    """Sort and rank the records of all blocks. Pass each block's output rows to ``gather_ranks``.

    Each bucket includes both boundary splitters, so any two adjacent records share a bucket.
    Ties are broken by block id, so that a frequent value cannot skew a bucket.
    """
    splitters = blocks.rows.sparkSession.sparkContext.broadcast(
        _sample_splitters(blocks, spec)
    )

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_blocks(batches):
            block_records = spec.records(block_id, block, spec.select(block))
            packed_parts = [
                pack(part)
                for part in _split_into_buckets(
                    block_records, block_id, splitters.value, spec
                )
            ]
            bucket_ids = np.arange(len(packed_parts), dtype=np.int32)
            block_ids = np.full_like(bucket_ids, block_id)
            yield pa.record_batch(
                {"bucket": bucket_ids, "block": block_ids, "records": packed_parts}
            )

    def rank_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        records = _concat_records([unpack(part.as_py()) for part in bucket["records"]])
        records = _take_records(records, spec.order(records))
        ranks = spec.grade(records)
        ranked_indexes = np.flatnonzero(ranks >= 0)
        ranked_indexes = ranked_indexes[
            np.argsort(records[0][ranked_indexes], kind="stable")
        ]
        boundaries = records[0][ranked_indexes].searchsorted(
            bucket["block"].to_numpy()[1:]
        )
        packed_ranks = [
            pack([records[1][indexes], ranks[indexes]])
            for indexes in np.split(ranked_indexes, boundaries)
        ]
        max_rank = np.full(len(bucket), ranks.max(initial=0), np.int64)
        return pa.table(
            {
                "bucket": bucket["bucket"],
                "block": bucket["block"],
                "top": max_rank,
                "grades": packed_ranks,
            }
        )

    partitioned = blocks.rows.mapInArrow(
        partition_blocks, "bucket int, block int, records binary"
    )
    return blocks.spread(partitioned, "bucket").applyInArrow(
        rank_bucket, "bucket int, block int, top long, grades binary"
    )


def gather_ranks(bucket_ranks: pa.Table, n_offsets: int) -> np.ndarray:
    """Convert a block's per-bucket ranks to 1-based global ranks by offset; 0 means unranked."""
    global_ranks = np.zeros(n_offsets, np.int64)
    base_rank = 1
    for row in bucket_ranks.sort_by("bucket").to_pylist():
        offsets, ranks = unpack(row["grades"])
        global_ranks[offsets] = ranks.astype(np.int64) + base_rank
        base_rank += row["top"]
    return global_ranks


def _sample_splitters(blocks: BlockTable, spec: SortSpec) -> Records:
    """Choose splitters for roughly block-sized buckets, sampling 32 records per bucket."""
    fraction = min(1.0, _SAMPLES_PER_BUCKET / blocks.block_size)

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_blocks(batches):
            offsets = spec.select(block)
            rng = np.random.default_rng(block_id)
            sampled_offsets = rng.choice(
                offsets, rng.binomial(len(offsets), fraction), replace=False
            )
            yield pa.record_batch(
                {"records": [pack(spec.records(block_id, block, sampled_offsets))]}
            )

    sampled_rows = blocks.rows.mapInArrow(sample_blocks, "records binary").collect()
    records = _concat_records([unpack(row.records) for row in sampled_rows])
    records = _take_records(records, lexical_order(records[:2]))
    return _take_records(
        records, spec.order(records)[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
    )


def _split_into_buckets(
    block_records: Records, block_id: int, splitters: Records, spec: SortSpec
) -> Iterator[Records]:
    is_earlier = splitters[0] < block_id
    records = _concat_records(
        [
            _take_records(splitters, is_earlier),
            block_records,
            _take_records(splitters, ~is_earlier),
        ]
    )
    order = spec.order(records)
    records = _take_records(records, order)
    block_start = int(is_earlier.sum())
    boundaries = np.flatnonzero(
        (order < block_start) | (order >= block_start + len(block_records[0]))
    ).tolist()
    for first, last in zip([0, *boundaries], [*boundaries, len(order)], strict=True):
        yield _take_records(records, slice(first, last + 1))


def _concat_records(parts: Sequence[Records]) -> Records:
    return [np.concatenate(field) for field in zip(*parts, strict=True)]


def _take_records(records: Records, indexer: np.ndarray | slice) -> Records:
    return [field[indexer] for field in records]


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """Yield the id and unpacked arrays of each block."""
    for row in iter_rows(batches):
        yield row.pop("block"), {name: unpack(packed) for name, packed in row.items()}


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Split equal-length arrays of non-negative integers into byte planes and compress them."""
    planes, widths = [], []
    for array in arrays:
        values = np.ascontiguousarray(array, array.dtype.newbyteorder("<"))
        widths.append(math.ceil(int(values.max(initial=1)).bit_length() / 8))
        planes.append(
            values.view(np.uint8).reshape(-1, values.itemsize).T[: widths[-1]].copy()
        )
    return zstandard.compress(
        b"".join([bytes([len(widths), *widths]), *planes]), _FAST_LEVEL
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack``, using the narrowest unsigned dtype that fits each array."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    widths = data[1 : 1 + data[0]].tolist()
    planes = data[1 + len(widths) :].reshape(sum(widths), -1)
    arrays, plane_iter = [], iter(planes)
    for width in widths:
        itemsize = 1 << (width - 1).bit_length()
        value_bytes = np.zeros((planes.shape[1], itemsize), np.uint8)
        for byte in range(width):
            value_bytes[:, byte] = next(plane_iter)
        arrays.append(value_bytes.view(f"<u{itemsize}").ravel())
    return arrays

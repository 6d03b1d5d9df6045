"""Distributed suffix sorting with the difference cover modulo 3 (DC3) algorithm.

Follows Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006):

1. Sort the triples at the *sample* positions, 1 and 2 modulo 3, and name each by its rank.
2. Rank the sample suffixes by recursing on the reduced strings of names, two thirds as long.
3. Merge in the non-sample suffixes: any two suffixes align on samples within two symbols.

Only the first ``length`` bytes of a suffix matter here, so the recursion ends in a direct sort
once a few names cover that many bytes. Each block recurses on its own string, but names and ranks
are global across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.llm.substrings.blocks import (
    Block,
    BlockTable,
    Records,
    SortSpec,
    iter_blocks,
    gather_ranks,
    sort_and_rank,
    pack,
)
from tallyhouse.llm.substrings.keys import count_below, lexical_order
from tallyhouse.session import ScratchTable, materialize

# ``symbols`` packs two arrays: the symbols, numbered from 1, and a mask of the suffixes to sort.
_STRINGS_SCHEMA = "block int, symbols binary"
_ALPHABET_SIZE = 257
_PASSAGE_ORDER = [("key", "ascending"), ("offset", "ascending")]

# Base case: prefixes of up to this many symbols are sorted directly, without further recursion.
_DIRECT_SYMBOLS = 6

_DIGEST_BATCH_SIZE = 1 << 14
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def find_repeated_windows(
    passages: DataFrame, length: int, min_block_size: int
) -> DataFrame:
    """Find the windows of ``length`` bytes that occur more than once in ``passages``.

    Each passage has ``content`` of at least ``length`` bytes, taken at an ``offset`` of the text
    identified by a binary ``key``. Returns ``key`` with the ``start`` and exclusive ``end`` of each
    run of repeated windows.

    A task needs about 200 bytes of memory per symbol in a block. The block size is at least
    ``min_block_size`` and grows with the square root of the input size, which limits the number of
    splitters to an eighth of that square root.
    """
    n_bytes = passages.agg(F.sum(F.length("content"))).first()[0]
    if not n_bytes:
        zero = lit(0).cast("long")
        return materialize(
            passages.select("key", zero.alias("start"), zero.alias("end"))
        )
    blocks = BlockTable(passages, n_bytes, max(min_block_size, 8 * math.isqrt(n_bytes)))
    block_id = pmod(
        xxhash64("key", "offset"), lit(math.ceil(n_bytes / blocks.block_size))
    )
    assigned = passages.withColumn("block", block_id.cast("int"))

    def build_block(block_passages: pa.Table) -> pa.Table:
        contents = block_passages.sort_by(_PASSAGE_ORDER)["content"].to_pylist()
        symbols = np.frombuffer(b"".join(contents), np.uint8).astype(np.uint16) + 1
        sizes = [len(content) for content in contents]
        has_window = np.cumsum(sizes).repeat(sizes) - np.arange(len(symbols)) >= length
        return pa.table(
            {
                "block": block_passages["block"][:1],
                "symbols": [pack([symbols, has_window])],
            }
        )

    def build_spans(block_passages: pa.Table, bucket_ranks: pa.Table) -> pa.Table:
        block_passages = block_passages.sort_by(_PASSAGE_ORDER)
        boundaries = np.append(0, np.cumsum(block_passages["size"]))
        offsets = np.flatnonzero(gather_ranks(bucket_ranks, boundaries[-1]))
        passage_indexes = boundaries.searchsorted(offsets, "right") - 1
        run_starts = np.flatnonzero(np.diff(offsets + passage_indexes, prepend=-2) > 1)
        start = (
            offsets[run_starts]
            + (block_passages["offset"].to_numpy() - boundaries[:-1])[
                passage_indexes[run_starts]
            ]
        )
        end = start + np.diff(run_starts, append=len(offsets)) + length - 1
        return pa.table(
            {
                "key": block_passages["key"].take(passage_indexes[run_starts]),
                "start": start,
                "end": end,
            }
        )

    with ScratchTable(
        blocks.spread(assigned, "block").applyInArrow(build_block, _STRINGS_SCHEMA)
    ) as rows:
        ranked = rank_samples(replace(blocks, rows=rows), length)
    with ranked as rows:
        bucket_ranks = sort_and_rank(
            replace(blocks, rows=rows), _neighbour_check(length)
        )
        passage_sizes = assigned.select(
            "block", "key", "offset", F.length("content").alias("size")
        )
        cogrouped = blocks.spread(passage_sizes, "block").cogroup(
            blocks.spread(bucket_ranks, "block")
        )
        return materialize(
            cogrouped.applyInArrow(build_spans, "key binary, start long, end long")
        )


def rank_samples(
    blocks: BlockTable, length: int, symbol_bytes: int = 1
) -> ScratchTable:
    """Add ``ranks``, which order the sample suffixes by at least their first ``length`` bytes."""
    n_symbols = math.ceil(length / (3 * symbol_bytes))
    reduced_strings = ScratchTable(_name_triples(blocks, symbol_bytes))
    reduced_blocks = replace(
        blocks, rows=reduced_strings.rows, n_symbols=blocks.n_symbols * 2 // 3
    )
    if n_symbols <= _DIRECT_SYMBOLS:
        spec = _direct_sort(n_symbols)
    else:
        with reduced_strings:
            spec, reduced_strings = _MERGE_SORT, rank_samples(
                reduced_blocks, length, 3 * symbol_bytes
            )

    def attach_ranks(block_row: pa.Table, bucket_ranks: pa.Table) -> pa.Table:
        ((_, block),) = iter_blocks(block_row.to_batches())
        ranks = gather_ranks(bucket_ranks, 2 * _samples_per_residue(block))
        return block_row.append_column("ranks", [[pack([ranks])]])

    with reduced_strings as rows:
        bucket_ranks = sort_and_rank(replace(reduced_blocks, rows=rows), spec)
        cogrouped = blocks.spread(blocks.rows, "block").cogroup(
            blocks.spread(bucket_ranks, "block")
        )
        return ScratchTable(
            cogrouped.applyInArrow(attach_ranks, f"{_STRINGS_SCHEMA}, ranks binary")
        )


def _name_triples(blocks: BlockTable, symbol_bytes: int) -> DataFrame:
    """Build each block's reduced string: the triple names at 1 modulo 3, then at 2 modulo 3."""

    def encode_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in iter_blocks(batches):
            a, b, c = (
                symbol.astype(np.uint32)
                for symbol in _triples(block, _all_samples(block))
            )
            yield _build_reduced_string(
                block_id, block, (a * _ALPHABET_SIZE + b) * _ALPHABET_SIZE + c + 1
            )

    def gather_names(block_row: pa.Table, bucket_ranks: pa.Table) -> pa.Table:
        ((block_id, block),) = iter_blocks(block_row.to_batches())
        return pa.table(
            _build_reduced_string(
                block_id,
                block,
                gather_ranks(bucket_ranks, 2 * _samples_per_residue(block)),
            )
        )

    # A triple of bytes fits in a small integer that can serve as its name, so no sort is needed.
    if symbol_bytes == 1:
        return blocks.rows.mapInArrow(encode_triples, _STRINGS_SCHEMA)
    grouped_ranks = blocks.spread(sort_and_rank(blocks, _NAMING_SORT), "block")
    return (
        blocks.spread(blocks.rows, "block")
        .cogroup(grouped_ranks)
        .applyInArrow(gather_names, _STRINGS_SCHEMA)
    )


def _build_reduced_string(
    block_id: int, block: Block, names: np.ndarray
) -> pa.RecordBatch:
    needs_rank = np.zeros(len(names), bool)
    for samples in _next_samples(block, _wanted(block)):
        needs_rank[samples] = True
    return pa.record_batch(
        {"block": np.int32([block_id]), "symbols": [pack([names, needs_rank])]}
    )


def _samples_per_residue(block: Block) -> int:
    """Return the sample count per residue, including a sentinel past the end of the string."""
    return len(block["symbols"][0]) // 3 + 2


def _all_samples(block: Block) -> np.ndarray:
    return np.arange(2 * _samples_per_residue(block))


def _wanted(block: Block) -> np.ndarray:
    return np.flatnonzero(block["symbols"][1])


def _pad_symbols(block: Block) -> np.ndarray:
    return np.pad(block["symbols"][0], (0, 8))


def _triples(block: Block, samples: np.ndarray) -> list[np.ndarray]:
    n_per_residue = _samples_per_residue(block)
    symbols = _pad_symbols(block)
    positions = 3 * samples + np.where(
        samples < n_per_residue, 1, 2 - 3 * n_per_residue
    )
    return [symbols[shift:][positions] for shift in range(3)]


def _next_samples(block: Block, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the reduced-string indexes of the first two samples at or after each offset."""
    in_text_order = _all_samples(block).reshape(2, -1).T.ravel()
    n_preceding = 2 * offsets.astype(np.uint32) // 3
    return [in_text_order[n_preceding], in_text_order[1:][n_preceding]]


def _differs(fields: Records) -> np.ndarray:
    """Return a mask of the records that differ from the previous record."""
    differs = np.zeros(len(fields[0]), bool)
    for field in fields:
        differs[1:] |= field[1:] != field[:-1]
    return differs


def _suffix_keys(block: Block, offsets: np.ndarray) -> list[np.ndarray]:
    symbols = _pad_symbols(block)
    ranks = block["ranks"][0]
    first_sample, second_sample = _next_samples(block, offsets)
    return [
        symbols[offsets],
        symbols[1:][offsets],
        ranks[first_sample],
        ranks[second_sample],
    ]


def _suffix_order(records: Records) -> np.ndarray:
    """Sort sample suffixes by rank and the rest by (symbol, next rank); return the merged order."""
    _, offsets, first_symbol, second_symbol, first_rank, second_rank = records[:6]
    residues = (offsets % 3).astype(np.int8)
    samples = np.flatnonzero(residues != 0)
    non_samples = np.flatnonzero(residues == 0)
    samples = samples[lexical_order([first_rank[samples]])]
    non_samples = non_samples[
        lexical_order([first_symbol[non_samples], first_rank[non_samples]])
    ]

    # A non-sample and a sample suffix both reach sample positions after one or two symbols.
    is_mod1 = residues[samples] == 1
    mod1 = samples.compress(is_mod1)
    mod2 = samples.compress(~is_mod1)
    leading_symbols = first_symbol[non_samples]
    n_mod1_below = count_below(
        [first_symbol[mod1], second_rank[mod1]],
        [leading_symbols, first_rank[non_samples]],
    )
    n_mod2_below = count_below(
        [first_symbol[mod2], second_symbol[mod2], second_rank[mod2]],
        [leading_symbols, second_symbol[non_samples], second_rank[non_samples]],
    )
    # Suffixes that tie on the relevant prefix may compare either way, so force increasing positions.
    positions = np.maximum.accumulate(n_mod1_below + n_mod2_below) + np.arange(
        len(non_samples)
    )
    order = np.full(len(offsets), -1)
    order[positions] = non_samples
    order[np.flatnonzero(order < 0)] = samples
    return order


def _order_by_values(records: Records) -> np.ndarray:
    return lexical_order(records[2:])


def _ordinal_ranks(records: Records) -> np.ndarray:
    return np.arange(len(records[0]), dtype=np.int32)


_NAMING_SORT = SortSpec(
    _all_samples,
    _triples,
    _order_by_values,
    lambda records: np.cumsum(_differs(records[2:])),
)
_MERGE_SORT = SortSpec(_wanted, _suffix_keys, _suffix_order, _ordinal_ranks)


def _direct_sort(n_symbols: int) -> SortSpec:
    def get_prefix_symbols(block: Block, offsets: np.ndarray) -> list[np.ndarray]:
        symbols = _pad_symbols(block)
        return [symbols[shift:][offsets] for shift in range(n_symbols)]

    return SortSpec(_wanted, get_prefix_symbols, _order_by_values, _ordinal_ranks)


def _neighbour_check(length: int) -> SortSpec:
    """Build the final merge, which flags adjacent suffixes that share a ``length``-byte prefix."""

    def get_keys_and_digests(block: Block, offsets: np.ndarray) -> list[np.ndarray]:
        digests = _prefix_digests(block["symbols"][0], offsets, length)
        return [*_suffix_keys(block, offsets), digests]

    def flag_duplicates(records: Records) -> np.ndarray:
        matches = np.flatnonzero(_differs(records[:2]) & ~_differs(records[-1:]))
        flags = np.full(len(records[0]), -1, np.int8)
        flags[matches] = flags[matches - 1] = 0
        return flags

    return SortSpec(_wanted, get_keys_and_digests, _suffix_order, flag_duplicates)


def _prefix_digests(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Hash each prefix to 64 bits, so adjacent suffixes can be compared without their text.

    Only neighbours are compared, so the chance of a false match is 2^-64 per suffix, not per pair.
    """
    if len(offsets) * length < len(symbols):
        symbols = symbols[offsets[:, None] + np.arange(length)].ravel()
        offsets = np.arange(len(offsets)) * length
    digest_batches = [
        _window_digests(
            symbols[start : start + _DIGEST_BATCH_SIZE + length - 1], length
        )
        for start in range(0, len(symbols) + 1, _DIGEST_BATCH_SIZE)
    ]
    return np.concatenate(digest_batches)[offsets]


def _window_digests(symbols: np.ndarray, length: int) -> np.ndarray:
    digests, width = symbols.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        mixed = digests[:-step] * _MULTIPLIERS[0]
        mixed ^= mixed >> np.uint64(31)
        mixed *= _MULTIPLIERS[1] + np.uint64(2 * width)
        mixed += digests[step:]
        digests, width = mixed, width + step
    return digests

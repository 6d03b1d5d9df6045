"""Lexicographic sorting and searching on composite keys, most significant key first.

Keys are arrays of non-negative integers. They are bit-packed into as few 64-bit integers as
possible, which NumPy sorts and searches several times faster than structured records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def lexical_order(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indexes that sort the records lexicographically. The sort is stable."""
    indexes = order = np.arange(len(keys[0]))
    index_bits = len(indexes).bit_length()
    for digit in _radix_digits(keys, 63 - index_bits):
        packed = digit if order is indexes else digit[order]
        packed <<= index_bits
        packed |= indexes
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed if order is indexes else order[packed]
    return order


def count_below(
    sorted_keys: Sequence[np.ndarray], query_keys: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the sorted records that are strictly less than each query record."""
    n = len(sorted_keys[0])
    keys = [np.concatenate(pair) for pair in zip(sorted_keys, query_keys, strict=True)]
    digit_bits = 62 - n.bit_length()
    *lower_digits, packed = _radix_digits(keys, digit_bits, last_room=63)
    for digit in reversed(lower_digits):
        # Replace the prefix with its rank among the sorted records to free bits for the next digit.
        distinct = packed[:n][np.diff(packed[:n], prepend=-1) != 0]
        rank = distinct.searchsorted(packed)
        is_match = np.append(distinct, -1)[rank] == packed
        packed = (2 * rank + is_match) << digit_bits | digit
    return packed[:n].searchsorted(packed[n:])


def _radix_digits(
    keys: Sequence[np.ndarray], digit_bits: int, last_room: int = 0
) -> Iterator[np.ndarray]:
    """Yield the keys as digits of ``digit_bits`` bits, least significant first.

    The last digit may be wider, up to ``last_room`` bits.
    """
    minimums = [int(key.min()) if len(key) else 0 for key in keys]
    widths = [
        (int(key.max(initial=0)) - minimum).bit_length()
        for key, minimum in zip(keys, minimums)
    ]
    digit = np.zeros(len(keys[0]), np.int64)
    used_bits = 0
    remaining_bits = sum(widths)
    for key, minimum, key_bits in reversed(
        list(zip(keys, minimums, widths, strict=True))
    ):
        values = (key - minimum).astype(np.int64, copy=False)
        while used_bits + key_bits > digit_bits and remaining_bits > last_room:
            yield digit | (values & (1 << digit_bits - used_bits) - 1) << used_bits
            values >>= digit_bits - used_bits
            key_bits = key_bits - (digit_bits - used_bits)
            remaining_bits = remaining_bits - digit_bits
            digit, used_bits = np.zeros_like(digit), 0
        values <<= used_bits
        digit |= values
        used_bits += key_bits
    yield digit

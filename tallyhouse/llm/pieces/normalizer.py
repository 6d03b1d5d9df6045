"""SentencePiece text normalization that tracks the source offset of each output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()
_SPACE = ord(" ")


class CharacterMap:
    """Precompiled normalization rules: a double-array trie followed by the replacement strings."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").tolist()
        self._replacements = compiled[4 + trie_size :]

    def _children(self, node: int) -> int:
        unit = self._units[node]
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def _step(self, node: int, byte: int) -> int | None:
        child = self._children(node) ^ byte
        return child if byte and self._units[child] & 0x800000FF == byte else None

    def _ends_rule(self, node: int) -> bool:
        return bool(self._units[node] & 0x100)

    def openings(self) -> np.ndarray:
        """Return a 256x256 mask of the two-byte prefixes at which a rule may match."""
        prefix_mask = np.zeros((256, 256), bool)
        for first in range(256 if self._units else 0):
            if (node := self._step(0, first)) is not None:
                has_transition = [
                    self._step(node, second) is not None for second in range(256)
                ]
                prefix_mask[first] = self._ends_rule(node) or has_transition
        return prefix_mask

    def longest_match(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and replacement of the longest match at ``start``, or None."""
        node, match = 0, None
        for pos in range(start, len(text) if self._units else 0):
            if (node := self._step(node, text[pos])) is None:
                break
            if self._ends_rule(node):
                offset = self._units[self._children(node)] & 0x7FFFFFFF
                match = (
                    pos + 1,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return match


class Normalizer:
    """Applies a model's character map and whitespace rules, leaving ``symbols`` unchanged."""

    def __init__(
        self,
        rules: CharacterMap,
        symbols: Sequence[bytes],
        *,
        add_space: bool,
        space_last: bool,
        squeeze_spaces: bool,
        mark_spaces: bool,
    ) -> None:
        self._rules = rules
        longest_first = sorted(symbols, key=len, reverse=True)
        self._symbol = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._openings = rules.openings()
        for symbol in symbols:
            self._openings[tuple(symbol[:2])] = True
        self._replaces = bool(self._openings.any())
        self._add_space = add_space
        self._space_last = space_last
        self._squeeze_spaces = squeeze_spaces
        self._mark_spaces = mark_spaces

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized UTF-8 and each byte's offset in ``text``, plus the end offset."""
        segments, segment_offsets = zip(*self._replace(text), strict=True)
        data = np.frombuffer(b"".join(segments), np.uint8)
        offsets = np.concatenate(segment_offsets)
        offsets = np.append(offsets, np.int32(len(text)))
        is_blank = not text
        if self._squeeze_spaces:
            data, offsets = self._squeeze(data, offsets)
            is_blank = len(data) == 0
            if is_blank and self._space_last:
                # Any non-space input gets a trailing space, even if the rules removed all of it.
                is_blank = set(segments[1::2]) <= {b" "} and not b"".join(
                    segments
                ).strip(b" ")
        if self._add_space and not is_blank:
            pos = len(data) if self._space_last else 0
            data = np.concatenate([data[:pos], np.uint8([_SPACE]), data[pos:]])
            offsets = np.concatenate([offsets[: pos + 1], offsets[pos:]])
        if not self._mark_spaces:
            return data.tobytes(), offsets
        byte_lengths = np.append(np.where(data == _SPACE, len(SPACE_MARK), 1), 1)
        return data.tobytes().replace(b" ", SPACE_MARK), offsets.repeat(byte_lengths)

    def _replace(self, text: bytes) -> Iterator[tuple[bytes, np.ndarray]]:
        """Yield alternating unchanged and replaced segments with their source offsets.

        Every byte of a replacement maps to the start of its match.
        """
        cursor = 0
        if self._replaces:
            data = np.frombuffer(text + b"\0", np.uint8)
            for start in np.flatnonzero(self._openings[data[:-1], data[1:]]).tolist():
                if start >= cursor and (match := self._match(text, start)):
                    yield text[cursor:start], np.arange(cursor, start, dtype=np.int32)
                    cursor, replacement = match
                    yield replacement, np.full(len(replacement), start, np.int32)
        yield text[cursor:], np.arange(cursor, len(text), dtype=np.int32)

    def _match(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        symbol = self._symbol.match(text, start)
        return (
            (symbol.end(), symbol[0])
            if symbol
            else self._rules.longest_match(text, start)
        )

    def _squeeze(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Trim spaces, and collapse each run to the spaces that share its first source offset."""
        is_space = data == _SPACE
        is_run_start = is_space & ~np.append(True, is_space)[:-1]
        run_offsets = np.maximum.accumulate(np.where(is_run_start, offsets[:-1], -1))
        keep_mask = ~is_space | (offsets[:-1] == run_offsets)
        data = data[keep_mask]
        offsets = offsets[np.append(keep_mask, True)]
        content, end = data.tobytes(), len(data)
        while content.endswith(
            (b" ", SPACE_MARK) if self._mark_spaces else b" ", 0, end
        ):
            end -= 1 if content[end - 1] == _SPACE else len(SPACE_MARK)
        return data[:end], offsets[: end + 1]

"""Wavelet matrix: a sequence of token ids as bit-planes that can be searched.

The ids that occur are numbered in ascending order, so each takes as few bits as
their number allows. The first plane holds the highest bit of every token. For the
next plane, tokens with a 0 there move to the front and those with a 1 behind them,
both in their old order, and so on down to the lowest bit. Following one position
through the planes gives its token; following a token's bits gives the range of
places where its occurrences end up, and with it their number; following these
back up gives their positions. All of it takes a step per plane, whatever the
length.

A step counts the ones before a position (rank) or finds the k-th one (select).
``counts`` holds the ones before every block of 512 bits for that, a sixteenth of
the planes' size.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512  # bits between two stored counts
_WORDS = BLOCK // 64
# Positions that select unpacks at a time.
_STEP = 1 << 14


class WaveletMatrix:
    """A sequence of token ids; ``of`` builds it, ``to_bytes`` and ``from_bytes`` store it."""

    def __init__(self, size: int, symbols: np.ndarray, zeros: np.ndarray, planes: np.ndarray, counts: np.ndarray):
        self.size = size
        self.symbols = symbols  # the distinct ids, ascending
        self.zeros = zeros  # per plane, the number of 0 bits
        self.planes = planes  # (planes, 64-bit words)
        self.counts = counts  # (planes, blocks): ones before each block

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        present = np.zeros(int(ids.max()) + 1 if len(ids) else 0, dtype=bool)
        present[ids] = True
        symbols = np.flatnonzero(present).astype(np.uint32)
        kind = np.uint16 if len(symbols) <= 1 << 16 else np.uint32
        code = np.zeros(len(present), dtype=kind)
        code[symbols] = np.arange(len(symbols), dtype=kind)
        codes = code[ids]
        levels = max(len(symbols) - 1, 0).bit_length()
        blocks = len(ids) // BLOCK + 1
        planes = np.zeros((levels, blocks * BLOCK // 8), dtype=np.uint8)
        zeros = np.zeros(levels, dtype=np.int64)
        for level in range(levels):
            ones = (codes & kind(1 << (levels - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            # Positions are several times quicker than masks here.
            front = codes.take(np.flatnonzero(~ones))
            zeros[level] = len(front)
            codes = np.concatenate([front, codes.take(np.flatnonzero(ones))])
        planes = planes.view(np.uint64)
        inside = np.bitwise_count(planes).reshape(levels, blocks, _WORDS).sum(axis=2, dtype=np.int64)
        counts = (np.cumsum(inside, axis=1) - inside).astype(np.uint32)
        return cls(len(ids), symbols, zeros, planes, counts)

    def to_bytes(self) -> bytes:
        head = np.array([self.size, len(self.symbols), len(self.zeros)], dtype=np.int64)
        return b"".join(a.tobytes() for a in (head, self.zeros, self.planes, self.counts, self.symbols))

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> WaveletMatrix:
        """The matrix stored in ``data`` from byte ``at`` on; its planes are used in place."""

        def take(kind: type, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += part.nbytes
            return part

        size, symbols, levels = take(np.int64, 3).tolist()
        blocks = size // BLOCK + 1
        zeros = take(np.int64, levels)
        planes = take(np.uint64, levels * blocks * _WORDS).reshape(levels, blocks * _WORDS)
        counts = take(np.uint32, levels * blocks).reshape(levels, blocks)
        return cls(size, take(np.uint32, symbols), zeros, planes, counts)

    def _bits(self, level: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[level][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        total = self.counts[level][at // BLOCK].astype(np.int64)
        first = at // BLOCK * _WORDS
        for i in range(_WORDS):
            ahead = np.clip(at - (first + i) * 64, 0, 64)
            word = self.planes[level][first + i]
            part = np.where(ahead == 64, word, word & ((np.uint64(1) << (ahead % 64).astype(np.uint64)) - np.uint64(1)))
            total += np.bitwise_count(part)
        return total

    def _select(self, level: int, one: bool, nth: np.ndarray) -> np.ndarray:
        """Position of the n-th (from 0) bit that is 1, or 0."""
        before = self.counts[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        found = []
        for some in np.split(nth, range(_STEP, len(nth), _STEP)):
            block = np.searchsorted(before, some, "right") - 1
            words = self.planes[level].reshape(-1, _WORDS)[block]
            bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little") == one
            reached = np.cumsum(bits, axis=1, dtype=np.int32) > (some - before[block])[:, None]
            found.append(block * BLOCK + reached.argmax(axis=1))
        return np.concatenate(found)

    def tokens(self) -> np.ndarray:
        """The whole sequence; quicker than asking for every position."""
        kind = np.uint16 if len(self.symbols) <= 1 << 16 else np.uint32
        codes = np.zeros(self.size, dtype=kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty_like(codes)
            above[np.flatnonzero(~ones)] = codes[: self.zeros[level]]
            above[np.flatnonzero(ones)] = codes[self.zeros[level] :] | kind(1 << (len(self.zeros) - 1 - level))
            codes = above
        return self.symbols[codes] if len(self.symbols) else codes.astype(np.uint32)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given positions."""
        at = np.asarray(at, dtype=np.int64)
        code = np.zeros(len(at), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            one, rank = self._bits(level, at), self._rank(level, at)
            code = code * 2 + one
            at = np.where(one, zeros + rank, at - rank)
        return self.symbols[code]

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int, int]:
        """The token's code and the range that its occurrences in start..stop reach below the last plane."""
        code = int(np.searchsorted(self.symbols, token))
        if code == len(self.symbols) or self.symbols[code] != token:
            return 0, 0, 0
        ends = np.array([start, stop], dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            rank = self._rank(level, ends)
            ends = zeros + rank if code >> (len(self.zeros) - 1 - level) & 1 else ends - rank
        return code, int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often the token occurs between two positions."""
        _, low, high = self._range(token, start, self.size if stop is None else stop)
        return high - low

    def find(self, token: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """All positions of the token between two positions, ascending."""
        code, low, high = self._range(token, start, self.size if stop is None else stop)
        at = np.arange(low, high)
        for level in range(len(self.zeros) - 1, -1, -1):
            one = bool(code >> (len(self.zeros) - 1 - level) & 1)
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

"""Hashes of words and byte windows, computed for many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20_240_517)
BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 2**64))
PLACES = _RANDOM.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2**64; only the longest table so far is kept."""
    if len(_POWERS.get(int(base), ())) < size:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        _POWERS[int(base)] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[int(base)][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any spans of a byte string; equal spans have equal hashes wherever they lie."""

    def __init__(self, raw: np.ndarray):
        # In steps of 64 KB, so that texts of about one size share a table.
        size = (len(raw) >> 16) + 1 << 16
        self.back = powers(BACK, size)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE[raw] * powers(STEP, size)[: len(raw)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64)
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + length * PLACES[7])


def portions(sizes: list[int], most: int) -> Iterator[slice]:
    """Slices of a list whose sizes add up to about ``most``, with one item at least."""
    start = 0
    while start < len(sizes):
        end, total = start + 1, sizes[start]
        while end < len(sizes) and total + sizes[end] <= most:
            total += sizes[end]
            end += 1
        yield slice(start, end)
        start = end


def few_texts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The rows of all batches with their ``text``, about ``most`` bytes of it at a time.

    A batch may hold thousands of long texts; only those of one part become Python strings.
    """
    for batch in batches:
        for part in portions(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), most):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows, rows["text"].to_pylist()


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers in rising order; sorts ``numbers`` itself."""
    numbers.sort()
    new = np.ones(len(numbers), bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    return numbers[new]


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words, A-Z read as a-z.

    A text of fewer words has its whole word sequence as its one shingle, and
    a text without words has none.
    """
    raw = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    ends_of = np.cumsum([len(text) + 1 for text in texts])
    blank = (raw == 32) | (raw - np.uint8(9) < 5)
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(raw) and not blank[0]:
        edge = np.append(0, edge)
    starts, ends = edge[0::2], edge[1::2]
    words = Spans(raw).hashes(starts, ends)
    to = np.searchsorted(starts, ends_of)
    n = max(0, len(words) - width + 1)
    together = np.zeros(n, np.uint64)
    for k in range(width):
        together += words[k : n + k] * PLACES[k]
    together = mixed(together)
    out, start = [], 0
    for end in to.tolist():
        if end - start >= width:
            out.append(distinct(together[start : end - width + 1]))
        elif end > start:
            few = words[start:end]
            out.append(mixed((few * PLACES[: len(few)]).sum(keepdims=True) + np.uint64(len(few))))
        else:
            out.append(words[:0])
        start = end
    return out

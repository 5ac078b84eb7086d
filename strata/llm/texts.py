"""Bytes, words and shingles of Arrow text columns as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
#: Texts are worked on in groups of about this many bytes, so that memory doesn't depend on a batch's length.
GROUP_BYTES = 2_000_000

#: Stands for a missing id while documents are compared; it comes after all others.
NO_ID = (1 << 63) - 1

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def whole_id(id: str) -> Column:
    """An integer id without nulls; ``or_null`` turns it back."""
    return F.coalesce(F.col(id).cast("long"), F.lit(NO_ID))


def or_null(id: str | Column) -> Column:
    return F.nullif(F.col(id) if isinstance(id, str) else id, F.lit(NO_ID))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes laid end to end, and where each text starts (plus the end). Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def groups(batches: Iterable[pa.RecordBatch], text: str, most: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, and always whole rows."""
    for batch in batches:
        _, starts = flat(batch.column(text))
        first = 0
        while first < len(batch):
            after = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
            yield batch.slice(first, after - first)
            first = after


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_borders(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and the number of each text's first word (plus the total)."""
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    begins = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))[:len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True]))[:len(data)])) + 1
    return begins, ends, np.searchsorted(begins, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the number of each text's first word (plus the total).

    A word's polynomial is a difference of running sums, divided by the power at its start.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    begins, ends, first = word_borders(data, starts)
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * np.cumprod(powers), out=sums[1:])
    powers.fill(_INVERSE)
    powers[0] = 1
    words = (sums[ends] - sums[begins]) * np.cumprod(powers)[begins]
    return mix(words + (ends - begins).astype(np.uint64)), first


def shingle_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` words, repeats kept, and the number of each text's first one (plus the total).

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words, first = word_hashes(data, starts)
    n_words = np.diff(first)
    count = np.where(n_words == 0, 0, np.maximum(1, n_words - size + 1))
    begin = np.concatenate(([0], np.cumsum(count)))
    at = np.repeat(first[:-1] - begin[:-1], count) + np.arange(begin[-1])
    length = np.repeat(np.minimum(n_words, size), count)
    out = length.astype(np.uint64)
    for k in range(size):
        here = length > k
        out[here] = out[here] * np.uint64(_BASE) + words[at[here] + k]
    return mix(out), begin
